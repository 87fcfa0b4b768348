"""Scalar and aggregate column expressions."""

from tabula.functions.expressions import (
    TIER_BOUNDS,
    TIER_LABELS,
    any_flag,
    distinct_count_of_set,
    exact_mean,
    mean_of_ints,
    nights,
    round_half_up,
    sorted_distinct_list,
    stay_cost,
    text_order,
    tier_label,
    tier_of_mean,
    tier_of_value,
    tier_rank,
    typed_null,
)

__all__ = [
    "TIER_BOUNDS",
    "TIER_LABELS",
    "any_flag",
    "distinct_count_of_set",
    "exact_mean",
    "mean_of_ints",
    "nights",
    "round_half_up",
    "sorted_distinct_list",
    "stay_cost",
    "text_order",
    "tier_label",
    "tier_of_mean",
    "tier_of_value",
    "tier_rank",
    "typed_null",
]
