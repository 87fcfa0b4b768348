"""Generic relational operators that Spark does not offer as one call."""

from tabula.operators.hierarchy import (
    CycleError,
    ancestor_pairs,
    chain_depths,
    descendant_counts,
    direct_report_counts,
    subtree_members,
    subtree_sizes,
)
from tabula.operators.ordering import with_row_numbers
from tabula.operators.ranking import (
    rows_at_extreme_of_small_table,
    rows_at_global_extreme,
    rows_at_group_extreme,
    top_row,
)

__all__ = [
    "CycleError",
    "ancestor_pairs",
    "chain_depths",
    "descendant_counts",
    "direct_report_counts",
    "rows_at_extreme_of_small_table",
    "rows_at_global_extreme",
    "rows_at_group_extreme",
    "subtree_members",
    "subtree_sizes",
    "top_row",
    "with_row_numbers",
]
