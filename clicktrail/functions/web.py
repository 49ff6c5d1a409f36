"""HTTP-shaped inputs: absolute URLs, query strings and request headers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from clicktrail.functions.text import js_trim, percent_decode

# A URL scheme: a letter, then letters, digits, "+", "-" or ".", then a colon.
_SCHEME = r"^[A-Za-z][A-Za-z0-9+.\-]*:"
# Schemes that must be followed by "//" and a non-empty host.
HOST_SCHEMES = ("http", "https", "ftp", "ws", "wss")


def _col(column: Column | str) -> Column:
    return F.col(column) if isinstance(column, str) else column


def is_absolute_url(column: Column | str) -> Column:
    """True for an absolute URL: a scheme and a colon, plus ``//host`` for web schemes.

    Spaces and non-ASCII text in the rest of the URL are allowed, and ``mailto:`` and
    other schemes need nothing after the colon.
    """
    url = _col(column)
    scheme = F.lower(F.regexp_extract(url, r"^([A-Za-z][A-Za-z0-9+.\-]*):", 1))
    has_scheme = url.rlike(_SCHEME)
    has_host = url.rlike(r"^[A-Za-z][A-Za-z0-9+.\-]*://([^/?#]*@)?[^/?#:@]+([:/?#]|$)")
    return F.coalesce(has_scheme & (~scheme.isin(*HOST_SCHEMES) | has_host), F.lit(False))


def query_param(query: Column | str, name: str) -> Column:
    """First value of parameter ``name`` in a form-encoded query string.

    The string is split on ``&``, each pair at its first ``=``; keys and values have
    ``+`` read as a space and are then percent-decoded, malformed escapes kept.  A
    key with no ``=`` has the empty value.  NULL when the parameter is absent.
    """
    pairs = F.split(F.coalesce(_col(query), F.lit("")), "&")
    decoded = F.transform(
        pairs,
        lambda p: F.struct(
            percent_decode(F.substring_index(p, "=", 1), plus_is_space=True).alias("k"),
            F.when(
                F.instr(p, "=") > 0,
                percent_decode(F.substr(p, F.instr(p, "=") + 1), plus_is_space=True),
            )
            .otherwise(F.lit(""))
            .alias("v"),
        ),
    )
    hit = F.filter(decoded, lambda kv: kv["k"] == F.lit(name))
    return F.get(hit, 0)["v"]


def header(headers: Column | str, name: str) -> Column:
    """Value of header ``name`` (matched ignoring case) from a name/value list; NULL when absent."""
    wanted = name.lower()
    hit = F.filter(_col(headers), lambda h: F.lower(h["name"]) == F.lit(wanted))
    return F.get(hit, 0)["value"]


def client_ip(headers: Column | str) -> Column:
    """The first ``x-forwarded-for`` entry, trimmed; if empty, a non-empty ``x-real-ip``."""
    forwarded = js_trim(F.substring_index(header(headers, "x-forwarded-for"), ",", 1))
    real = header(headers, "x-real-ip")
    return F.coalesce(F.nullif(forwarded, F.lit("")), F.nullif(real, F.lit("")))
