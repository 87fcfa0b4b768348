"""Generic operators against plain-Python versions on random rows with NULLs and ties."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tabula.operators import (
    rows_at_extreme_of_small_table,
    rows_at_global_extreme,
    rows_at_group_extreme,
    top_row,
    with_row_numbers,
)

SETTINGS = settings(max_examples=10, deadline=None, suppress_health_check=list(HealthCheck))

keys = st.one_of(st.none(), st.sampled_from(["x", "y", "X", "x "]))
values = st.one_of(st.none(), st.integers(min_value=-3, max_value=3))
rows_strategy = st.lists(st.tuples(keys, values), max_size=40)


def frame(spark, rows, partitions):
    data = [(i, k, v) for i, (k, v) in enumerate(rows)]
    return spark.createDataFrame(data, "id long, k string, v int").repartition(partitions)


@SETTINGS
@given(rows_strategy, st.integers(min_value=1, max_value=5))
def test_row_numbers_follow_the_total_order(spark, rows, partitions):
    df = frame(spark, rows, partitions)
    numbered = with_row_numbers(df, F.col("k").asc_nulls_last(), F.col("v").desc_nulls_last(), F.col("id").asc())
    got = sorted((r.row_no, r.id) for r in numbered.collect())
    data = [(i, k, v) for i, (k, v) in enumerate(rows)]
    order = sorted(
        data,
        key=lambda r: (r[1] is None, r[1] or "", r[2] is None, -(r[2] or 0), r[0]),
    )
    assert got == [(n + 1, r[0]) for n, r in enumerate(order)]


@SETTINGS
@given(rows_strategy, st.booleans())
def test_group_extreme_keeps_every_tie_and_null_groups(spark, rows, largest):
    df = frame(spark, rows, 3)
    got = sorted(r.id for r in rows_at_group_extreme(df, ["k"], "v", largest=largest).collect())
    groups = {}
    for i, (k, v) in enumerate(rows):
        groups.setdefault(k, []).append((i, v))
    expected = []
    for members in groups.values():
        present = [v for _, v in members if v is not None]
        if present:
            best = max(present) if largest else min(present)
            expected += [i for i, v in members if v == best]
        else:
            expected += [i for i, _ in members]
    assert got == sorted(expected)


@SETTINGS
@given(rows_strategy)
def test_global_extreme_and_top_row(spark, rows):
    df = frame(spark, rows, 2)
    got = sorted(r.id for r in rows_at_global_extreme(df, "v").collect())
    present = [v for _, v in rows if v is not None]
    expected = sorted(i for i, (_, v) in enumerate(rows) if present and v == min(present))
    assert got == expected
    small = sorted(r.id for r in rows_at_extreme_of_small_table(df, "v").collect())
    assert small == expected
    most = sorted(r.id for r in rows_at_extreme_of_small_table(df, "v", largest=True).collect())
    assert most == sorted(i for i, (_, v) in enumerate(rows) if present and v == max(present))
    first = [r.id for r in top_row(df, F.col("v").asc_nulls_last(), F.col("id").asc()).collect()]
    if rows:
        ranked = sorted(range(len(rows)), key=lambda i: (rows[i][1] is None, rows[i][1] or 0, i))
        assert first == ranked[:1]
    else:
        assert first == []
