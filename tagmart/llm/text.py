"""Column helpers for splitting texts into words and shingles."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

# Everything in ASCII that is neither a digit nor a lower-case letter.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def ascii_lower(text: Column) -> Column:
    """``text`` with only A-Z lower-cased. ``lower`` does just that to pure
    ASCII, and is much faster there than a translation."""
    return F.when(F.octet_length(text) == F.char_length(text), F.lower(text)) \
        .otherwise(F.translate(text, string.ascii_uppercase, string.ascii_lowercase))


def words(text: Column) -> Column:
    """Lower-cased words: runs of digits, a-z and non-ASCII characters."""
    return F.array_remove(F.split(ascii_lower(F.coalesce(text, F.lit(""))), SEPARATORS), "")


def hashed(array: Column) -> Column:
    return F.transform(array, lambda w: F.xxhash64(w))


def slices(array: Column, size: int, value) -> Column:
    """``value`` of every run of ``size`` neighbours; [] for shorter arrays.
    ``array`` must be a plain column: it is read once per run."""
    starts = F.when(F.size(array) >= size, F.sequence(F.lit(1), F.size(array) - (size - 1)))
    return F.coalesce(F.transform(starts, lambda i: value(F.slice(array, i, size))),
                      F.array().cast("array<bigint>"))
