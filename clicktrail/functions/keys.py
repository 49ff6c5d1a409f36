"""Deterministic keys and short-link codes.

New rows get keys derived from the request that created them, never from
``uuid()`` or ``rand()``: a retried task or a replayed request must produce the same
key, which is what lets reruns skip rows they already stored.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The 56 characters of a short-link code: digits and letters without 0, 1, l, o, I, O.
CODE_ALPHABET = "23456789abcdefghijkmnpqrstuvwxyzABCDEFGHJKLMNPQRSTUVWXYZ"
CODE_LENGTH = 7


def uuid_from(*parts: Column | str) -> Column:
    """A UUID-shaped key (8-4-4-4-12 hex digits) hashed from the given columns."""
    cols = [F.col(p) if isinstance(p, str) else p for p in parts]
    h = F.sha2(F.concat_ws("\u0001", *[F.coalesce(c.cast("string"), F.lit("\u0000")) for c in cols]), 256)
    return F.concat_ws(
        "-",
        F.substr(h, F.lit(1), F.lit(8)),
        F.substr(h, F.lit(9), F.lit(4)),
        F.substr(h, F.lit(13), F.lit(4)),
        F.substr(h, F.lit(17), F.lit(4)),
        F.substr(h, F.lit(21), F.lit(12)),
    )


def code_candidate(seed: str, key: Column | str, attempt: Column | int, length: int = CODE_LENGTH) -> Column:
    """Candidate code number ``attempt`` for a request, from a keyed hash.

    Each character comes from its own 16 bits of SHA-256 over (seed, request key,
    attempt), taken modulo 56 into :data:`CODE_ALPHABET`.  The same inputs always give
    the same code, so a retried task cannot hand out a different one.
    """
    if not 1 <= length <= 16:
        raise ValueError("code length must be between 1 and 16")
    key_col = F.col(key) if isinstance(key, str) else key
    att = F.lit(attempt) if isinstance(attempt, int) else attempt
    digest = F.sha2(F.concat_ws(":", F.lit(seed), key_col, att.cast("string")), 256)
    base = len(CODE_ALPHABET)
    digits = [
        F.substr(
            F.lit(CODE_ALPHABET),
            (F.conv(F.substr(digest, F.lit(4 * i + 1), F.lit(4)), 16, 10).cast("int") % base + 1),
            F.lit(1),
        )
        for i in range(length)
    ]
    return F.concat(*digits)
