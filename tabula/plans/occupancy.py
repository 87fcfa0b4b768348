"""Room occupancy: which nights are sold, which are sold twice, and what they earn.

Tables: ``booking(id_booking, id_customer, id_room, check_in_date, check_out_date)``,
``room(id_room, id_hotel, price)`` and ``hotel(id_hotel, name)``. A booking covers each
night from its arrival up to, but not including, its departure. Open stays and stays
without a night cover none.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabula.session import spread
from tabula.sources import Source, open_tables


def _with_nights(booking: DataFrame) -> DataFrame:
    return booking.where(F.col("id_room").isNotNull() & (F.col("check_out_date") > F.col("check_in_date")))


def double_bookings(spark: SparkSession, source: Source) -> DataFrame:
    """Bookings that share a room and at least one night with others, and how many others.

    The others are counted, not paired: those of the room that arrived before this one
    leaves, less those that had left when it arrived. Arrivals and departures are first
    added up per room and day, so a room's running totals cover its days, however many
    bookings it has.
    """
    booked = _with_nights(open_tables(spark, source)["booking"]).select(
        "id_booking", "id_room", "check_in_date", "check_out_date"
    )
    moves = booked.select("id_room", F.col("check_in_date").alias("day"), F.lit(1).alias("arrived"), F.lit(0).alias("left")).unionAll(
        booked.select("id_room", "check_out_date", F.lit(0), F.lit(1))
    )
    days = Window.partitionBy("id_room").orderBy("day")
    totals = (
        moves.groupBy("id_room", "day")
        .agg(F.sum("arrived").alias("arrived"), F.sum("left").alias("left"))
        .select(
            "id_room",
            "day",
            (F.sum("arrived").over(days) - F.col("arrived")).alias("arrived_before"),
            F.sum("left").over(days).alias("left_by"),
        )
    )
    at_departure = totals.select("id_room", F.col("day").alias("check_out_date"), "arrived_before")
    at_arrival = totals.select("id_room", F.col("day").alias("check_in_date"), "left_by")
    return (
        booked.join(at_departure, ["id_room", "check_out_date"])
        .join(at_arrival, ["id_room", "check_in_date"])
        .withColumn("conflicts", F.col("arrived_before") - F.col("left_by") - 1)
        .where(F.col("conflicts") > 0)
        .select("id_booking", "id_room", "check_in_date", "check_out_date", "conflicts")
    )


def hotel_monthly_occupancy(spark: SparkSession, source: Source) -> DataFrame:
    """Per hotel and month with a sold night: nights sold, share of room nights occupied, and revenue.

    A stay across months is split between them. A room night sold twice counts twice in
    ``nights_booked`` and ``revenue`` but once in ``nights_occupied``, so ``occupancy``
    never exceeds 1. Nights without a price add nothing to the revenue, which is NULL if
    no night of the month has one.
    """
    t = open_tables(spark, source)
    rooms = t["room"].join(t["hotel"].select("id_hotel"), "id_hotel").select("id_hotel", "id_room", "price")
    sizes = rooms.groupBy("id_hotel").agg(F.count(F.lit(1)).alias("room_count"))
    stays = _with_nights(t["booking"]).select("id_room", "check_in_date", "check_out_date")
    months = F.sequence(F.trunc("check_in_date", "month"), F.date_sub("check_out_date", 1), F.expr("interval 1 month"))
    parts = stays.withColumn("month", F.explode(months)).select(
        "id_room",
        "month",
        F.greatest("check_in_date", "month").alias("first"),
        F.least("check_out_date", F.date_add(F.last_day("month"), 1)).alias("end"),
    )
    # Of a stay's nights, those after every earlier stay's last one are newly occupied.
    earlier = Window.partitionBy("id_room", "month").orderBy("first").rowsBetween(Window.unboundedPreceding, -1)
    nights = spread(parts, "id_room", "month").withColumn("taken", F.max("end").over(earlier)).select(
        "id_room",
        "month",
        F.datediff("end", "first").alias("sold"),
        F.greatest(F.datediff("end", F.greatest("first", "taken")), F.lit(0)).alias("occupied"),
    )
    return (
        spread(nights, "id_room").join(rooms, "id_room")
        .groupBy("id_hotel", "month")
        .agg(
            F.sum("sold").alias("nights_booked"),
            F.sum("occupied").alias("nights_occupied"),
            F.sum(F.col("price") * F.col("sold")).cast("decimal(38,2)").alias("revenue"),
        )
        .join(sizes, "id_hotel")
        .select(
            "id_hotel",
            "month",
            "room_count",
            "nights_booked",
            "nights_occupied",
            (F.col("nights_occupied") / (F.col("room_count") * F.dayofmonth(F.last_day("month")))).alias("occupancy"),
            "revenue",
        )
    )


# --------------------------------------------------------------------------- DuckDB statements of the same results

DOUBLE_BOOKINGS_SQL = """
SELECT a.id_booking, a.id_room, a.check_in_date, a.check_out_date, count(*) AS conflicts
FROM booking a JOIN booking b ON a.id_room = b.id_room AND a.id_booking <> b.id_booking
 AND a.check_in_date < b.check_out_date AND b.check_in_date < a.check_out_date
WHERE a.check_in_date < a.check_out_date AND b.check_in_date < b.check_out_date
GROUP BY ALL
"""

HOTEL_MONTHLY_OCCUPANCY_SQL = """
WITH nights AS (
  SELECT r.id_hotel, r.id_room, r.price,
         CAST(unnest(generate_series(b.check_in_date, b.check_out_date - 1, INTERVAL 1 DAY)) AS DATE) AS night
  FROM booking b JOIN room r USING (id_room) JOIN hotel h ON h.id_hotel = r.id_hotel
  WHERE b.check_out_date > b.check_in_date
), monthly AS (
  SELECT id_hotel, CAST(date_trunc('month', night) AS DATE) AS month, count(*) AS nights_booked,
         count(DISTINCT (id_room, night)) AS nights_occupied, sum(price) AS revenue
  FROM nights GROUP BY ALL
)
SELECT id_hotel, month, room_count, nights_booked, nights_occupied,
       nights_occupied / (room_count * day(last_day(month))) AS occupancy, revenue
FROM monthly JOIN (SELECT id_hotel, count(*) AS room_count FROM room GROUP BY id_hotel) USING (id_hotel)
"""
