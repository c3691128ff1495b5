"""Column-level helpers shared by the models: tags, keys, ratios and time."""

from tagmart.functions.keys import NULL_SENTINEL, surrogate_key
from tagmart.functions.ratios import round_ratio_half_away, safe_ratio
from tagmart.functions.tags import (
    SEP, SEP_RE, canonical_group, tag_pieces, tag_set)
from tagmart.functions.time import GRAINS, truncate_to, utc_instant

__all__ = [
    "NULL_SENTINEL", "surrogate_key", "round_ratio_half_away", "safe_ratio",
    "SEP", "SEP_RE", "canonical_group", "tag_pieces", "tag_set",
    "GRAINS", "truncate_to", "utc_instant",
]
