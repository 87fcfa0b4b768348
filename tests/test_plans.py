"""Physical plan checks: no Cartesian products, no Python evaluation, pushed filters."""

import pytest

from tabula.plans import hotels, organisation, racing, vehicles

QUERIES = [
    getattr(m, n)
    for m, names in [
        (racing, ["best_car_per_class", "best_car_overall", "cars_in_best_classes", "cars_beating_class_average",
                  "classes_with_most_low_finishers", "class_position_summary", "sort_by_hidden_column"]),
        (hotels, ["repeat_guests", "high_spend_guests", "guest_hotel_preference", "join_chain",
                  "join_with_inequality", "top_per_group_with_ties", "sort_by_keys", "coalesce_default"]),
        (organisation, ["org_roster", "org_workload", "managers_with_reports", "subordinate_totals"]),
    ]
    for n in names
]

FORBIDDEN = ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython", "PythonUDF"]


def plan_text(df, capsys):
    df.explain("formatted")
    return capsys.readouterr().out


@pytest.mark.parametrize("fn", QUERIES, ids=[q.__name__ for q in QUERIES])
def test_no_cartesian_product_or_python(spark, data_root, capsys, fn):
    text = plan_text(fn(spark, str(data_root / "sf0.001")), capsys)
    for word in FORBIDDEN:
        assert word not in text, word


def test_filter_reaches_the_scan(spark, data_root, capsys):
    text = plan_text(racing.filter_equals(spark, str(data_root / "sf0.001")), capsys)
    assert "EqualTo(class,GT 1)" in text


def test_only_needed_columns_are_read(spark, data_root, capsys):
    text = plan_text(racing.best_car_per_class(spark, str(data_root / "sf0.001")), capsys)
    assert "ReadSchema: struct<car:string,position:int>" in text


@pytest.mark.parametrize(
    "report",
    [
        racing.best_car_per_class,
        racing.best_car_overall,
        racing.cars_in_best_classes,
        racing.cars_beating_class_average,
        racing.classes_with_most_low_finishers,
    ],
)
def test_race_reports_read_results_once(spark, data_root, report):
    df = report(spark, str(data_root / "sf0.001"))
    df.collect()  # the adaptive plan shows reused exchanges once it has run
    final = df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert final.count("ReadSchema: struct<car:string") == 1


def test_capacity_bound_reaches_the_scan(spark, data_root, capsys):
    text = plan_text(vehicles.vehicle_catalog(spark, str(data_root / "sf0.001")), capsys)
    assert "LessThan(engine_capacity,3.0" in text


def test_guest_columns_not_needed_are_not_read(spark, data_root, capsys):
    text = plan_text(hotels.high_spend_guests(spark, str(data_root / "sf0.001")), capsys)
    assert "ReadSchema: struct<id_customer:bigint,name:string>" in text
    assert "email" not in text


def test_price_bound_reaches_the_scan(spark, data_root, capsys):
    text = plan_text(hotels.filter_threshold(spark, str(data_root / "sf0.001")), capsys)
    assert "LessThan(price,175" in text
