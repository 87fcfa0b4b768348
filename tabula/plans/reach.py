"""How many different guests hotels reach, from stored monthly sketches.

Tables: ``booking(id_booking, id_customer, id_room, check_in_date, check_out_date)``,
``guest(id_customer, ...)``, ``room(id_room, id_hotel, price)`` and ``hotel(id_hotel, name)``.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabula.session import materialize
from tabula.sources import Source, open_tables

SKETCH_BITS = 13  # 2 ** 13 registers: a standard error of about 1%, and small counts are exact


def monthly_guest_sketches(spark: SparkSession, source: Source) -> DataFrame:
    """``(id_hotel, month, guests)``: a sketch of the guests whose visit to the hotel began in the month.

    Sketches of several months merge into that of all their guests, so this table answers for
    any span of months without the bookings. A visit needs a known guest, room and hotel.
    """
    tables = open_tables(spark, source)
    guests = tables["guest"].select(F.col("id_customer").alias("known_guest"))
    hotels = tables["hotel"].select(F.col("id_hotel").alias("known_hotel"))
    rooms = tables["room"].select(F.col("id_room").alias("known_room"), "id_hotel")
    rooms = rooms.join(hotels, F.col("id_hotel") == F.col("known_hotel"), "left_semi")
    month = F.trunc("check_in_date", "month").alias("month")
    # A guest counts once a month: later joins and sketches don't see every booking of a busy guest.
    visits = tables["booking"].select("id_customer", "id_room", month).join(rooms, F.col("id_room") == F.col("known_room"))
    visits = visits.select("id_hotel", "month", "id_customer").where("month is not null").distinct()
    visits = visits.join(guests, F.col("id_customer") == F.col("known_guest"), "left_semi")
    return visits.groupBy("id_hotel", "month").agg(F.hll_sketch_agg("id_customer", F.lit(SKETCH_BITS)).alias("guests"))


def guests_between(sketches: DataFrame, first: datetime.date, last: datetime.date) -> DataFrame:
    """``(id_hotel, guests)``: about how many different guests each hotel had in the months from ``first`` to ``last``."""
    chosen = sketches.where(F.col("month").between(F.trunc(F.lit(first), "month"), F.lit(last)))
    return chosen.groupBy("id_hotel").agg(F.hll_sketch_estimate(F.hll_union_agg("guests")).alias("guests"))


def hotel_reach(spark: SparkSession, source: Source, summary: str | None = None) -> DataFrame:
    """Per hotel and month with a visit: different guests of the month, and of the year that ends with it.

    The monthly sketches are written to the folder ``summary``, or to a new table under
    ``spark.checkpoint.dir``, and both counts come from them. They are approximate, within
    about 3% nearly always; small counts are exact.
    """
    sketches = monthly_guest_sketches(spark, source)
    if summary:
        sketches.write.mode("overwrite").parquet(summary)
        sketches = spark.read.schema(sketches.schema).parquet(summary)
    else:
        sketches = materialize(sketches)
    ahead = F.explode(F.sequence(F.lit(0), F.lit(11))).alias("ahead")
    years = sketches.select("id_hotel", "month", "guests", ahead).select("id_hotel", F.add_months("month", F.col("ahead")).alias("month"), "guests", "ahead")
    own = F.max(F.when(F.col("ahead") == 0, F.hll_sketch_estimate("guests")))
    reach = years.groupBy("id_hotel", "month").agg(own.alias("month_guests"), F.hll_sketch_estimate(F.hll_union_agg("guests")).alias("year_guests"))
    return reach.where("month_guests is not null")
