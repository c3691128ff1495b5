"""Deterministic surrogate keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Stand-in hashed for a NULL key part, the string used by the common
# surrogate-key convention for SQL models.
NULL_SENTINEL = "_dbt_utils_surrogate_key_null_"


def surrogate_key(*cols: Column) -> Column:
    """Lower-case hex MD5 of the parts as strings, joined by ``-``.

    A NULL part is replaced by a fixed sentinel first, since ``concat_ws``
    would otherwise skip it and let different keys collide.
    """
    parts = [F.coalesce(c.cast("string"), F.lit(NULL_SENTINEL)) for c in cols]
    return F.md5(F.concat_ws("-", *parts))
