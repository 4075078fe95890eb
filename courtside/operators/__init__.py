"""DataFrame-level operators: projections, filters, casts, deduplication, joins, ranking."""

from courtside.operators.columns import cast_columns, rename_columns, select_columns
from courtside.operators.dedupe import dedupe_by_key
from courtside.operators.filters import filter_not_in, filter_not_null
from courtside.operators.joins import (
    DEFAULT_BROADCAST_LIMIT,
    fits_broadcast,
    hot_keys,
    left_join,
    measure,
    salted_left_join,
    semi_or_anti,
    sized,
)
from courtside.operators.materialize import materialize
from courtside.operators.ranking import top_k, top_k_per_group

__all__ = [
    "DEFAULT_BROADCAST_LIMIT",
    "cast_columns",
    "dedupe_by_key",
    "filter_not_in",
    "filter_not_null",
    "fits_broadcast",
    "hot_keys",
    "left_join",
    "materialize",
    "measure",
    "salted_left_join",
    "sized",
    "rename_columns",
    "select_columns",
    "semi_or_anti",
    "top_k",
    "top_k_per_group",
]
