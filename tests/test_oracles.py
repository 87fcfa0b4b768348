"""Each query against its DuckDB statement, on the regular tables and on the copy with
NULLs, repeated rows and repeated keys."""

import pytest
from compare import assert_same_rows

from tabula.plans import hotels, occupancy, organisation, racing

CASES = [
    (racing, name, name.upper() + "_SQL")
    for name in [
        "best_car_overall", "cars_in_best_classes",
        "car_race_stats", "class_position_summary",
        "class_low_finisher_counts", "mean_of_means", "scan_table", "project_rename", "filter_equals",
        "inner_join", "count_rows", "avg_by_group", "count_distinct", "join_back_aggregate",
        "top_overall_with_ties", "sort_by_hidden_column",
    ]
] + [
    (hotels, name, name.upper() + "_SQL")
    for name in [
        "repeat_guests", "guest_hotel_preference", "hotel_price_tiers",
        "guest_stay_summary", "group_by_dedupe", "multi_count_distinct", "sum_by_group", "global_min",
        "conditional_any", "count_non_null", "join_chain", "join_with_inequality", "scalar_subquery_filter",
        "top_per_group_with_ties", "top_row_with_tiebreak", "sort_by_keys", "sort_nulls_last",
        "sort_by_category_order", "days_between", "price_times_nights", "band_by_thresholds",
        "highest_priority_label", "map_label_to_ordinal", "coalesce_default", "literal_tag",
        "filter_threshold", "filter_conjunction", "between_inclusive", "null_test", "having_filter",
        "duplicate_guests",
    ]
] + [
    (hotels, "round_half_up_prices", "ROUND_HALF_UP_SQL"),
    (hotels, "typed_null_padding", "TYPED_NULL_SQL"),
    (occupancy, "double_bookings", "DOUBLE_BOOKINGS_SQL"),
    (occupancy, "hotel_monthly_occupancy", "HOTEL_MONTHLY_OCCUPANCY_SQL"),
] + [
    (organisation, name, name.upper() + "_SQL")
    for name in [
        "org_roster", "org_workload", "managers_with_reports", "employee_project_lists",
        "employee_task_summary", "subordinate_totals", "subtree", "transitive_closure",
        "direct_report_count", "descendant_count", "group_by_keys", "left_join_lookup",
        "left_join_children", "semi_join", "distinct_string_list", "union_all", "reporting_depth",
    ]
]


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("module,fn,sql", CASES, ids=[c[1] for c in CASES])
def test_matches_duckdb(spark, data_root, folder_name, module, fn, sql):
    folder = str(data_root / folder_name)
    assert_same_rows(getattr(module, fn)(spark, folder), folder, getattr(module, sql))
