import os
import tempfile

from clicktrail.plans.campaigns import audit_media_files
from clicktrail.sources.media import list_media


def test_listing_feeds_the_audit(spark):
    # Files of zero bytes made up for the test, named to exercise the extension rules.

    folder = tempfile.mkdtemp(prefix="media-")
    os.makedirs(os.path.join(folder, "acct"))
    for name, size in [("a.JPG", 10), ("b.gif", 10), ("acct/c d.mp4", 5 * 1024 * 1024 + 1)]:
        with open(os.path.join(folder, name), "wb") as f:
            f.write(b"\0" * size)
    listing = list_media(spark, folder)
    assert listing.columns == ["path", "length", "modification_time"]
    got = {r.path.rsplit("/", 1)[1]: (r.extension, r.reason) for r in audit_media_files(listing).collect()}
    assert got == {"a.JPG": ("jpg", None), "b.gif": ("gif", "bad_extension"), "c d.mp4": ("mp4", "too_large")}
