"""Document fingerprints that compare texts of very unequal length.

Every word shingle is hashed, and all hashes below a fixed fraction of the hash
range are kept. The sketch grows with the text, so the share of a short text inside
a long one can be told, and the sketch of two joined texts follows from theirs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagmart.llm.text import hashed, slices, words


# One hash in so many is kept.
SCALE = 2


def kept(hashes: Column, scale: int) -> Column:
    """The hashes in the lowest 1/``scale`` of the range, or the lowest of all if
    none is there, sorted."""
    low = F.filter(hashes, lambda h: h < (1 << 64) // scale - (1 << 63)) if scale > 1 else hashes
    return F.sort_array(F.array_distinct(F.when(F.size(low) > 0, low).when(
        F.size(hashes) > 0, F.array(F.array_min(hashes))).otherwise(low)))


def with_fingerprint(df: DataFrame, text_col: str, name: str, shingle: int = 5, scale: int = SCALE) -> DataFrame:
    """Add ``name``, the text's fingerprint: the sorted hashes (longs) of its word
    shingles that lie in the lowest 1/``scale`` of the range. Fewer words than a
    shingle make one shingle. A text whose hashes all lie higher keeps its lowest, so
    only a text without words (or NULL) has an empty fingerprint."""
    w = F.col(f"{name} words")
    grams = F.when(F.size(w) >= shingle, slices(w, shingle, F.xxhash64)) \
        .when(F.size(w) > 0, F.array(F.xxhash64(w)))
    return df.withColumn(f"{name} words", hashed(words(F.col(text_col)))) \
        .withColumn(f"{name} grams", F.coalesce(grams, F.array().cast("array<bigint>"))) \
        .withColumn(name, kept(F.col(f"{name} grams"), scale)).drop(f"{name} words", f"{name} grams")


def containment(a: Column, b: Column) -> Column:
    """Share of the smaller text's shingles that the other has too, estimated
    if the fingerprints leave some out: 0 to 1; 1 if both are empty, 0 if one is."""
    smaller = F.least(F.size(a), F.size(b))
    return F.when(smaller > 0, F.size(F.array_intersect(a, b)) / smaller) \
        .otherwise((F.size(a) == F.size(b)).cast("double"))


def merged(a: Column, b: Column, scale: int = SCALE) -> Column:
    """Fingerprint of both texts together."""
    return kept(F.array_union(a, b), scale)


def compared(texts: DataFrame, text_col: str, *others: str) -> DataFrame:
    """Add ``fingerprint``, that of ``text_col``, and for each of the ``others``
    ``<other>_fingerprint`` and ``near_<other>``, the share of the smaller text's
    shingles that both have. NULL texts have no words; rows may repeat."""
    out = with_fingerprint(texts, text_col, "fingerprint")
    for other in others:
        out = with_fingerprint(out, other, f"{other}_fingerprint")
    return out.withColumns({f"near_{other}": containment(F.col("fingerprint"), F.col(f"{other}_fingerprint")) for other in others})


def as_text(fingerprint: Column) -> Column:
    return F.array_join(F.transform(fingerprint, lambda h: F.lower(F.lpad(F.hex(h), 16, "0"))), "")
