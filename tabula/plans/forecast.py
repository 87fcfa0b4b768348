"""How many guests to expect: arrivals per hotel and month, from past bookings.

Tables: ``booking(id_booking, id_customer, id_room, check_in_date, check_out_date)``,
``room(id_room, id_hotel, price)`` and ``hotel(id_hotel, name)``.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabula.sources import Source, open_tables

AS_OF = datetime.date(2026, 1, 1)
MONTHS = 12
YEARLY_WEIGHT = 0.8
SEASON_YEARS = 3


def arrivals_forecast(
    spark: SparkSession, source: Source, as_of: datetime.date = AS_OF, months: int = MONTHS, yearly_weight: float = YEARLY_WEIGHT
) -> DataFrame:
    """Expected arrivals for each of the ``months`` from ``as_of`` on, per hotel with an arrival before.

    A forecast is the hotel's level times the month's season. Single hotels have few arrivals a
    month, so the season is taken from all hotels together: the calendar month's share in the
    last three years, 1 for an average month. The level is the hotel's arrivals over the seasons
    since its first one, where a year counts ``yearly_weight`` times as much as the year after
    it. Bookings that arrive on or after ``as_of`` aren't read.
    """
    t = open_tables(spark, source)
    rooms = t["room"].join(t["hotel"].select("id_hotel"), "id_hotel").select("id_room", "id_hotel")
    start = F.lit(as_of)
    arrivals = (
        t["booking"]
        .where(F.col("check_in_date") < start)
        .join(rooms, "id_room")
        .groupBy("id_hotel", F.trunc("check_in_date", "month").alias("month"))
        .agg(F.count(F.lit(1)).alias("arrivals"))
        .withColumn("age", F.months_between(start, "month").cast("int"))
    )
    total = arrivals.groupBy("month", "age").agg(F.sum("arrivals").alias("arrivals"))
    recent = total.where(F.col("age") <= 12 * SEASON_YEARS).groupBy(F.month("month").alias("of_year")).agg(F.avg("arrivals").alias("mean"))
    # One row per calendar month, and below one per month of history: both tables are small.
    season = recent.select("of_year", (F.col("mean") / F.avg("mean").over(Window.partitionBy())).alias("season"))

    weight = F.pow(F.lit(yearly_weight), F.col("age") / 12)
    oldest = total.agg(F.max("age").alias("oldest"))
    history = oldest.select(F.explode(F.expr("sequence(1, oldest)")).alias("age")).withColumn("of_year", F.month(F.add_months(start, -F.col("age"))))
    exposure = (
        history.join(season, "of_year", "left")
        .withColumn("exposure", F.sum(weight * F.coalesce("season", F.lit(1.0))).over(Window.orderBy("age")))
        .select(F.col("age").alias("first_age"), "exposure")
    )
    levels = (
        arrivals.groupBy("id_hotel")
        .agg(F.max("age").alias("first_age"), F.sum(F.col("arrivals") * weight).alias("weighted"))
        .join(exposure, "first_age")
        .select("id_hotel", (F.col("weighted") / F.col("exposure")).alias("level"))
    )
    ahead = levels.withColumn("month", F.explode(F.array(*[F.add_months(start, i) for i in range(months)])))
    return ahead.join(season.withColumnRenamed("of_year", "m"), F.month("month") == F.col("m"), "left").select(
        "id_hotel", "month", (F.col("level") * F.coalesce("season", F.lit(1.0))).alias("arrivals")
    )
