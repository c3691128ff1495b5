"""Tag-string helpers.

Tags travel as one string joined by ``|``. ``split`` takes a regular
expression in Spark, so the separator is matched as a character class.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SEP = "|"
SEP_RE = "[|]"


def tag_pieces(tags: Column) -> Column:
    """Every piece of a tag string, empty pieces and repeats kept."""
    return F.split(tags, SEP_RE, -1)


def canonical_group(tags: Column) -> Column:
    """The canonical form of a tag string.

    Non-empty pieces sorted by code point (Spark compares strings by their
    UTF-8 bytes, which orders them by code point) and joined with ``|``;
    repeated pieces and inner spaces stay. NULL when no piece is left.
    """
    pieces = F.filter(tag_pieces(tags), lambda t: t != F.lit(""))
    return F.nullif(F.array_join(F.array_sort(pieces), SEP), F.lit(""))


def tag_set(tags: Column) -> Column:
    """Distinct non-empty pieces of a tag string, sorted; empty for NULL."""
    pieces = F.filter(tag_pieces(tags), lambda t: t != F.lit(""))
    return F.coalesce(F.array_sort(F.array_distinct(pieces)),
                      F.array().cast("array<string>"))
