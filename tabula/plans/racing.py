"""Race results: per-car statistics, class comparisons and tie-aware winners.

Tables: ``cars(name, class)``, ``results(car, race, position)`` (no key; repeats are
real rows) and ``classes(class, country)``.

Plan shape shared by every report: ``results`` is reduced to one row per car value
with a partial aggregate *before* it meets ``cars`` (``car_statistics``). The only
fact-sized work is therefore one scan and one map-side-combined shuffle, whatever
the skew between cars; everything after works on car-sized or class-sized tables.
Means are computed once from exact integer sums, so equal fractions tie exactly.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabula.functions import mean_of_ints, round_half_up
from tabula.operators import (
    rows_at_extreme_of_small_table,
    rows_at_global_extreme,
    rows_at_group_extreme,
    top_row,
    with_row_numbers,
)
from tabula.sources import Source, open_tables


# --------------------------------------------------------------------------- building blocks


def results_by_car(results: DataFrame) -> DataFrame:
    """``(car, race_count, finished_count, position_sum)`` per distinct ``results.car``.

    A car has raced if it has a result; stating so keeps the count in every use of this
    table, so that reports which use it twice read and shuffle the results once.
    """
    return results.groupBy("car").agg(
        F.count(F.lit(1)).alias("race_count"),
        F.count("position").alias("finished_count"),
        F.sum("position").alias("position_sum"),
    ).where("race_count > 0")


def car_statistics(cars: DataFrame, results: DataFrame) -> DataFrame:
    """One row per raced car (a car named exactly by at least one result).

    Columns: car_name, car_class (as stored), race_count (result rows, repeats
    included), finished_count (non-NULL positions), position_sum, mean_position
    (unrounded double; NULL without a finish).
    """
    per_car = results_by_car(results)
    named = cars.select(F.col("name").alias("car_name"), F.col("class").alias("car_class"))
    return named.join(per_car, named["car_name"] == per_car["car"], "inner").select(
        "car_name",
        "car_class",
        "race_count",
        "finished_count",
        "position_sum",
        mean_of_ints("position_sum", "finished_count").alias("mean_position"),
    )


def known_class_statistics(cars: DataFrame, results: DataFrame, classes: DataFrame) -> DataFrame:
    """:func:`car_statistics` of cars whose class is a ``classes`` row, plus car_country."""
    cls = classes.select(F.col("class").alias("_class"), F.col("country").alias("car_country"))
    stats = car_statistics(cars, results)
    return stats.join(cls, stats["car_class"] == cls["_class"], "inner").drop("_class")


def class_mean_of_means(stats: DataFrame) -> DataFrame:
    """Per class: the mean of its cars' means (each car weighs the same) and result totals.

    Car means enter as decimal(28,15), so the class sum is exact and the class mean
    does not depend on the order in which partitions are added up.
    """
    return stats.groupBy("car_class").agg(
        F.avg(F.col("mean_position").cast("decimal(28,15)")).alias("mean_of_means"),
        F.sum("race_count").alias("total_races"),
        F.sum("finished_count").alias("finished_total"),
        F.sum("position_sum").alias("position_total"),
        F.count(F.lit(1)).alias("raced_cars"),
    )


def low_finisher_counts(stats: DataFrame, mean_over: float = 3.0) -> DataFrame:
    """Per class: cars whose mean is strictly above ``mean_over``, and their result rows.

    The test ``position_sum > mean_over * finished_count`` is exact decimal arithmetic.
    """
    bound = F.lit(Decimal(str(mean_over)))
    low = stats.where(
        (F.col("finished_count") > 0)
        & (F.col("position_sum").cast("decimal(20,0)") > bound * F.col("finished_count"))
    )
    return low.groupBy("car_class").agg(
        F.count(F.lit(1)).alias("low_position_count"),
        F.sum("race_count").alias("total_races"),
    )


def _report(stats: DataFrame, *extra: str) -> DataFrame:
    return stats.select(
        "car_name",
        "car_class",
        round_half_up("mean_position", 4).alias("average_position"),
        "race_count",
        *extra,
    )


# --------------------------------------------------------------------------- reports


def best_car_per_class(spark: SparkSession, source: Source) -> DataFrame:
    """For each class value in ``cars`` (NULL and unknown classes included), the raced
    cars with the lowest mean position; ties kept, NULL means rank last."""
    t = open_tables(spark, source)
    stats = car_statistics(t["cars"], t["results"])
    best = rows_at_group_extreme(stats, ["car_class"], "mean_position")
    return _report(best).orderBy(F.col("average_position").asc_nulls_last(), "car_name")


def best_car_overall(spark: SparkSession, source: Source) -> DataFrame:
    """The single raced car of a known class with the lowest mean; the smaller name wins ties."""
    t = open_tables(spark, source)
    stats = known_class_statistics(t["cars"], t["results"], t["classes"])
    best = top_row(stats, F.col("mean_position").asc_nulls_last(), F.col("car_name").asc())
    return _report(best, "car_country")


def cars_in_best_classes(spark: SparkSession, source: Source, tie_places: int = 10) -> DataFrame:
    """Every raced car of the classes whose mean of per-car means is lowest.

    Class means that agree to ``tie_places`` decimals tie. ``total_races`` is the
    result count of all raced cars of the class.
    """
    t = open_tables(spark, source)
    stats = known_class_statistics(t["cars"], t["results"], t["classes"])
    classes = class_mean_of_means(stats).select(
        F.col("car_class").alias("_class"),
        F.round("mean_of_means", tie_places).alias("class_mean"),
        "total_races",
    )
    # One row per known class: bounded by the classes table, not by the results.
    best = rows_at_extreme_of_small_table(classes.where(F.col("class_mean").isNotNull()), "class_mean")
    joined = stats.join(best, stats["car_class"] == best["_class"], "inner")
    return _report(joined, "car_country", "total_races").orderBy("car_class", "car_name")


def cars_beating_class_average(spark: SparkSession, source: Source, min_cars: int = 2) -> DataFrame:
    """Raced cars whose mean is strictly below the pooled mean of all results of their
    class, in classes with at least ``min_cars`` cars (raced or not).

    The comparison ``car_sum / car_n < class_sum / class_n`` is done by exact
    cross-multiplication.
    """
    t = open_tables(spark, source)
    cars = t["cars"]
    stats = known_class_statistics(cars, t["results"], t["classes"])
    pooled = stats.groupBy(F.col("car_class").alias("_class")).agg(
        F.sum("position_sum").alias("class_sum"), F.sum("finished_count").alias("class_n")
    )
    sizes = cars.groupBy(F.col("class").alias("_size_class")).agg(F.count_distinct("name").alias("class_size"))
    dec = "decimal(19,0)"
    beating = (
        stats.join(pooled, stats["car_class"] == pooled["_class"])
        .join(sizes, F.col("car_class") == sizes["_size_class"])
        .where(
            (F.col("class_size") >= min_cars)
            & (F.col("finished_count") > 0)
            & (
                F.col("position_sum").cast(dec) * F.col("class_n").cast(dec)
                < F.col("class_sum").cast(dec) * F.col("finished_count").cast(dec)
            )
        )
    )
    report = _report(beating, "car_country", "mean_position")
    return report.orderBy("car_class", "mean_position", "car_name").drop("mean_position")


def classes_with_most_low_finishers(spark: SparkSession, source: Source, mean_over: float = 3.0) -> DataFrame:
    """Every raced car of the classes holding the most cars with a mean above ``mean_over``.

    ``total_races`` counts the results of the low finishers only. Empty when no car
    averages above the bound.
    """
    t = open_tables(spark, source)
    stats = known_class_statistics(t["cars"], t["results"], t["classes"])
    counts = low_finisher_counts(stats, mean_over).withColumnRenamed("car_class", "_class")
    # One row per known class: bounded by the classes table, not by the results.
    winners = rows_at_extreme_of_small_table(counts, "low_position_count", largest=True)
    joined = stats.join(winners, stats["car_class"] == winners["_class"], "inner")
    return _report(joined, "car_country", "total_races", "low_position_count").orderBy(
        F.col("low_position_count").desc(), "car_class", "car_name"
    )


def car_race_stats(spark: SparkSession, source: Source) -> DataFrame:
    """Per raced car: entries, finishes, unrounded mean and the country of its class."""
    t = open_tables(spark, source)
    stats = car_statistics(t["cars"], t["results"])
    cls = t["classes"].select(F.col("class").alias("_class"), F.col("country").alias("car_country"))
    return stats.join(cls, stats["car_class"] == cls["_class"], "left").select(
        "car_name",
        "car_class",
        "car_country",
        "race_count",
        "finished_count",
        F.col("mean_position").alias("average_position"),
    )


def class_position_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Per known class with a raced car: car counts, results, pooled mean and mean of means."""
    t = open_tables(spark, source)
    cars = t["cars"]
    stats = known_class_statistics(cars, t["results"], t["classes"])
    per_class = class_mean_of_means(stats)
    sizes = cars.groupBy(F.col("class").alias("_size_class")).agg(F.count_distinct("name").alias("cars_in_class"))
    countries = t["classes"].select(F.col("class").alias("_class"), "country")
    return (
        per_class.join(countries, per_class["car_class"] == countries["_class"])
        .join(sizes, F.col("car_class") == sizes["_size_class"])
        .select(
            F.col("car_class").alias("class"),
            "country",
            "cars_in_class",
            "raced_cars",
            "total_races",
            mean_of_ints("position_total", "finished_total").alias("pooled_mean"),
            F.col("mean_of_means").cast("double").alias("mean_of_means"),
        )
    )


def class_low_finisher_counts(spark: SparkSession, source: Source, mean_over: float = 3.0) -> DataFrame:
    """Per known class with a low finisher: how many, and their result rows."""
    t = open_tables(spark, source)
    stats = known_class_statistics(t["cars"], t["results"], t["classes"])
    return low_finisher_counts(stats, mean_over).select("car_class", "low_position_count", "total_races")


def mean_of_means(spark: SparkSession, source: Source) -> DataFrame:
    """Per known class with a raced car: the mean of its cars' means, each car weighted equally."""
    t = open_tables(spark, source)
    stats = known_class_statistics(t["cars"], t["results"], t["classes"])
    return class_mean_of_means(stats).select(
        "car_class", F.col("mean_of_means").cast("double").alias("avg_class_position")
    )


# --------------------------------------------------------------------------- single operators over race data


def scan_table(spark: SparkSession, source: Source) -> DataFrame:
    """The results table read with its declared schema, every stored row once."""
    return open_tables(spark, source)["results"]


def project_rename(spark: SparkSession, source: Source) -> DataFrame:
    """``cars`` with its columns renamed for the race reports."""
    cars = open_tables(spark, source)["cars"]
    return cars.select(F.col("name").alias("car_name"), F.col("class").alias("car_class"))


def filter_equals(spark: SparkSession, source: Source, value: str = "GT 1") -> DataFrame:
    """Cars whose class equals ``value`` exactly (pushed down to the Parquet scan)."""
    cars = open_tables(spark, source)["cars"]
    return cars.where(F.col("class") == value).select("name", "class")


def inner_join(spark: SparkSession, source: Source) -> DataFrame:
    """Every pair of a car and a result naming it exactly; repeats give repeated rows."""
    t = open_tables(spark, source)
    cars, results = t["cars"], t["results"]
    return cars.join(results, cars["name"] == results["car"], "inner").select(
        F.col("name").alias("car_name"), F.col("class").alias("car_class"), "race", "position"
    )


def count_rows(spark: SparkSession, source: Source) -> DataFrame:
    """Result rows per race, repeats and NULL positions included."""
    results = open_tables(spark, source)["results"]
    return results.groupBy("race").agg(F.count(F.lit(1)).alias("entries"))


def avg_by_group(spark: SparkSession, source: Source) -> DataFrame:
    """Unrounded mean of the non-NULL positions of each race."""
    results = open_tables(spark, source)["results"]
    return results.groupBy("race").agg(F.avg("position").alias("average_position"))


def count_distinct(spark: SparkSession, source: Source) -> DataFrame:
    """Distinct car names per stored class value, NULL class included."""
    cars = open_tables(spark, source)["cars"]
    return cars.groupBy(F.col("class").alias("car_class")).agg(F.count_distinct("name").alias("cars_in_class"))


def join_back_aggregate(spark: SparkSession, source: Source) -> DataFrame:
    """Each raced car with a class, with the number of raced cars in that class."""
    t = open_tables(spark, source)
    stats = car_statistics(t["cars"], t["results"]).where(F.col("car_class").isNotNull())
    sizes = stats.groupBy(F.col("car_class").alias("_class")).agg(F.count(F.lit(1)).alias("class_raced_cars"))
    return stats.join(sizes, stats["car_class"] == sizes["_class"]).select("car_name", "car_class", "class_raced_cars")


def top_overall_with_ties(spark: SparkSession, source: Source) -> DataFrame:
    """All races with the largest number of result rows, ties kept."""
    results = open_tables(spark, source)["results"]
    entries = results.groupBy("race").agg(F.count(F.lit(1)).alias("entries"))
    return rows_at_global_extreme(entries, "entries", largest=True)


def sort_by_hidden_column(spark: SparkSession, source: Source) -> DataFrame:
    """Car names numbered by result count descending, then name; the count is not returned."""
    t = open_tables(spark, source)
    cars = t["cars"]
    per_car = results_by_car(t["results"]).select("car", "race_count")
    counted = cars.join(per_car, cars["name"] == per_car["car"], "left").select(
        F.col("name").alias("car_name"), F.coalesce("race_count", F.lit(0)).alias("_entries")
    )
    numbered = with_row_numbers(counted, F.col("_entries").desc(), F.col("car_name").asc())
    return numbered.select("car_name", "row_no")


# --------------------------------------------------------------------------- DuckDB statements of the same results

CAR_STATS_SQL = """
WITH per_car AS (
  SELECT c.name AS car_name, c.class AS car_class, count(*) AS race_count,
         count(r.position) AS finished_count, sum(r.position) AS position_sum,
         avg(r.position) AS mean_position
  FROM cars c JOIN results r ON r.car = c.name
  GROUP BY c.name, c.class
)
"""

KNOWN_CAR_STATS_SQL = CAR_STATS_SQL + """
, known AS (
  SELECT p.*, k.country AS car_country FROM per_car p JOIN classes k ON k.class = p.car_class
)
"""

BEST_CAR_OVERALL_SQL = KNOWN_CAR_STATS_SQL + """
SELECT car_name, car_class, round(mean_position, 4) AS average_position, race_count, car_country
FROM known ORDER BY mean_position ASC NULLS LAST, car_name LIMIT 1
"""

CARS_IN_BEST_CLASSES_SQL = KNOWN_CAR_STATS_SQL + """
, class_avg AS (
  SELECT car_class, round(avg(CAST(mean_position AS DECIMAL(28,15))), 10) AS class_mean,
         sum(race_count) AS total_races
  FROM known GROUP BY car_class
)
SELECT k.car_name, k.car_class, round(k.mean_position, 4) AS average_position, k.race_count,
       k.car_country, CAST(a.total_races AS BIGINT) AS total_races
FROM known k JOIN class_avg a ON a.car_class = k.car_class
WHERE a.class_mean = (SELECT min(class_mean) FROM class_avg)
ORDER BY k.car_class, k.car_name
"""

LOW_FINISHERS_SQL = KNOWN_CAR_STATS_SQL + """
, low AS (
  SELECT car_class, count(*) AS low_position_count, CAST(sum(race_count) AS BIGINT) AS total_races
  FROM known WHERE mean_position > 3.0 GROUP BY car_class
)
"""

CLASS_LOW_FINISHER_COUNTS_SQL = LOW_FINISHERS_SQL + """
SELECT car_class, low_position_count, total_races FROM low
"""

CAR_RACE_STATS_SQL = CAR_STATS_SQL + """
SELECT p.car_name, p.car_class, k.country AS car_country, p.race_count, p.finished_count,
       p.mean_position AS average_position
FROM per_car p LEFT JOIN classes k ON k.class = p.car_class
"""

CLASS_POSITION_SUMMARY_SQL = KNOWN_CAR_STATS_SQL + """
, per_class AS (
  SELECT car_class, count(*) AS raced_cars, CAST(sum(race_count) AS BIGINT) AS total_races,
         CAST(sum(position_sum) AS DOUBLE) / nullif(sum(finished_count), 0) AS pooled_mean,
         CAST(avg(CAST(mean_position AS DECIMAL(28,15))) AS DOUBLE) AS mean_of_means
  FROM known GROUP BY car_class
), sizes AS (
  SELECT class AS car_class, count(DISTINCT name) AS cars_in_class FROM cars GROUP BY class
)
SELECT p.car_class AS class, k.country, s.cars_in_class, p.raced_cars, p.total_races,
       p.pooled_mean, p.mean_of_means
FROM per_class p JOIN classes k ON k.class = p.car_class JOIN sizes s ON s.car_class = p.car_class
"""

MEAN_OF_MEANS_SQL = KNOWN_CAR_STATS_SQL + """
SELECT car_class, CAST(avg(CAST(mean_position AS DECIMAL(28,15))) AS DOUBLE) AS avg_class_position
FROM known GROUP BY car_class
"""

SCAN_TABLE_SQL = "SELECT car, race, position FROM results"

PROJECT_RENAME_SQL = "SELECT name AS car_name, class AS car_class FROM cars"

FILTER_EQUALS_SQL = "SELECT name, class FROM cars WHERE class = 'GT 1'"

INNER_JOIN_SQL = """
SELECT c.name AS car_name, c.class AS car_class, r.race, r.position
FROM cars c JOIN results r ON r.car = c.name
"""

COUNT_ROWS_SQL = "SELECT race, count(*) AS entries FROM results GROUP BY race"

AVG_BY_GROUP_SQL = "SELECT race, avg(position) AS average_position FROM results GROUP BY race"

COUNT_DISTINCT_SQL = "SELECT class AS car_class, count(DISTINCT name) AS cars_in_class FROM cars GROUP BY class"

JOIN_BACK_AGGREGATE_SQL = """
WITH raced AS (SELECT DISTINCT c.name, c.class FROM cars c JOIN results r ON r.car = c.name)
SELECT name AS car_name, class AS car_class, count(*) OVER (PARTITION BY class) AS class_raced_cars
FROM raced WHERE class IS NOT NULL
"""

TOP_OVERALL_WITH_TIES_SQL = """
WITH e AS (SELECT race, count(*) AS entries FROM results GROUP BY race)
SELECT race, entries FROM e WHERE entries = (SELECT max(entries) FROM e)
"""

SORT_BY_HIDDEN_COLUMN_SQL = """
WITH n AS (SELECT car, count(*) AS k FROM results GROUP BY car)
SELECT c.name AS car_name,
       row_number() OVER (ORDER BY coalesce(n.k, 0) DESC, c.name ASC) AS row_no
FROM cars c LEFT JOIN n ON n.car = c.name
"""
