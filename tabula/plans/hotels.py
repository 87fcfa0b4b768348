"""Hotel bookings: guest activity, spend and price-tier reports.

Tables: ``hotel(id_hotel, name)``, ``room(id_room, id_hotel, price)``,
``guest(id_customer, name, email, phone)`` and
``booking(id_booking, id_customer, id_room, check_in_date, check_out_date)``.

A *visit* is a booking whose guest, room and the room's hotel all exist. The
per-guest reports aggregate ``booking ⋈ room ⋈ hotel`` by ``id_customer`` first and
only then join ``guest``: guest keys are unique, so this drops exactly the bookings
of unknown guests, and the join with ``guest`` sees one row per guest instead of one
per booking. A guest who books a large share of all stays (a travel desk) is then
just a partial aggregate, never a hot join key.

Money stays decimal end to end; means of prices are compared with tier bounds as
``sum`` against ``bound * count`` so the tier never depends on rounding.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabula.functions import (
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
    tier_label,
    tier_of_mean,
    tier_of_value,
    tier_rank,
    typed_null,
)
from tabula.operators import rows_at_global_extreme, rows_at_group_extreme, top_row, with_row_numbers
from tabula.session import spread
from tabula.sources import Source, open_tables

# --------------------------------------------------------------------------- building blocks


def room_price_summary(room: DataFrame) -> DataFrame:
    """Per ``room.id_hotel`` (NULL included): rooms, priced rooms and the exact price sum."""
    return room.groupBy("id_hotel").agg(
        F.count(F.lit(1)).alias("room_count"),
        F.count("price").alias("priced_rooms"),
        F.sum("price").alias("price_sum"),
    )


def hotel_tiers(hotel: DataFrame, room: DataFrame, bounds: tuple = TIER_BOUNDS) -> DataFrame:
    """Per hotel with at least one room: room count, mean price and tier 1-3 of that mean.

    The tier uses every room of the hotel, booked or not; a hotel without any priced
    room has a NULL mean and falls into the top tier.
    """
    per_hotel = room_price_summary(room).where(F.col("id_hotel").isNotNull())
    return hotel.join(per_hotel, "id_hotel").select(
        "id_hotel",
        F.col("name").alias("hotel_name"),
        "room_count",
        "priced_rooms",
        "price_sum",
        tier_of_mean("price_sum", "priced_rooms", bounds).alias("tier"),
    )


def stays(booking: DataFrame, room: DataFrame, hotel: DataFrame) -> DataFrame:
    """Bookings walked to their room and the room's hotel (guest not yet checked).

    Rooms meet their hotels first, a room-sized join, so the bookings take part in a
    single join whatever the size of the hotel table.

    Columns: id_booking, id_customer, id_room, id_hotel, hotel_name, price,
    check_in_date, check_out_date, nights, cost.
    """
    hotels = hotel.select("id_hotel", F.col("name").alias("hotel_name"))
    rooms = room.select("id_room", "id_hotel", "price").join(hotels, "id_hotel")
    return (
        booking.join(rooms, "id_room")
        .select(
            "id_booking",
            "id_customer",
            "id_room",
            "id_hotel",
            "hotel_name",
            "price",
            "check_in_date",
            "check_out_date",
            nights("check_in_date", "check_out_date").alias("nights"),
            stay_cost("price", "check_in_date", "check_out_date").alias("cost"),
        )
    )


def guest_hotel_visits(booking: DataFrame, room: DataFrame, hotel: DataFrame) -> DataFrame:
    """Visits reduced to one row per (guest, hotel): visits, nights and spend sums.

    A hotel key fixes its name, so later per-guest distinct counts of hotels and of
    names work on these pairs instead of on every booking. The partial aggregate
    keeps a guest with a large share of all bookings from concentrating rows.
    """
    visits = stays(booking, room, hotel).where(F.col("id_customer").isNotNull())
    return (
        spread(visits.select("id_customer", "id_hotel", "hotel_name", "nights", "cost"), "id_customer", "id_hotel")
        .groupBy("id_customer", "id_hotel", "hotel_name")
        .agg(
            F.count(F.lit(1)).alias("visits"),
            F.sum("nights").alias("nights_sum"),
            F.count("nights").alias("nights_known"),
            F.sum("cost").alias("spend"),
        )
    )


def guest_visit_totals(booking: DataFrame, room: DataFrame, hotel: DataFrame, guest: DataFrame) -> DataFrame:
    """One row per guest with at least one visit, with every per-guest figure the
    reports use. Catalyst prunes the aggregates a report does not read.

    Booking keys are unique, so ``total_bookings`` (a row count) is also the number
    of distinct bookings; each (guest, hotel) pair is one row of
    :func:`guest_hotel_visits`, so counting pairs counts distinct hotels.
    """
    per_guest = guest_hotel_visits(booking, room, hotel).groupBy("id_customer").agg(
        F.sum("visits").alias("total_bookings"),
        F.count(F.lit(1)).alias("distinct_hotels"),
        F.count_distinct("hotel_name").alias("distinct_hotel_names"),
        mean_of_ints(F.sum("nights_sum"), F.sum("nights_known")).alias("avg_stay"),
        F.sum("spend").alias("spend"),
    )
    people = guest.select("id_customer", "name", "email", "phone")
    return people.join(per_guest, "id_customer")


# --------------------------------------------------------------------------- reports


def repeat_guests(
    spark: SparkSession,
    source: Source,
    bookings_over: int = 2,
    hotels_over: int = 1,
    collation: str | None = None,
) -> DataFrame:
    """Guests with more than ``bookings_over`` visits across more than ``hotels_over``
    distinct hotel names, with the sorted name list and mean stay in nights."""
    t = open_tables(spark, source)
    per_guest = (
        stays(t["booking"], t["room"], t["hotel"])
        .where(F.col("id_customer").isNotNull())
        .groupBy("id_customer", "hotel_name")
        .agg(F.count(F.lit(1)).alias("visits"), F.sum("nights").alias("nights"), F.count("nights").alias("stays"))
        .groupBy("id_customer")
        .agg(
            F.sum("visits").alias("total_bookings"),
            distinct_count_of_set("hotel_name").alias("hotel_names"),
            sorted_distinct_list("hotel_name", collation=collation).alias("hotel_list"),
            F.try_divide(F.sum("nights"), F.sum("stays")).alias("avg_stay"),
        )
        .where((F.col("total_bookings") > bookings_over) & (F.col("hotel_names") > hotels_over))
    )
    people = t["guest"].select("id_customer", "name", "email", "phone")
    return (
        people.join(per_guest, "id_customer")
        .orderBy(F.col("total_bookings").desc(), "id_customer")
        .select(
            "name",
            "email",
            "phone",
            "total_bookings",
            "hotel_list",
            round_half_up("avg_stay", 4).alias("avg_stay_duration"),
        )
    )


def high_spend_guests(
    spark: SparkSession,
    source: Source,
    bookings_over: int = 2,
    hotels_over: int = 1,
    spent_over: int = 500,
) -> DataFrame:
    """Guests with more than ``bookings_over`` bookings, more than ``hotels_over``
    distinct hotels (by key) and exact room spend above ``spent_over``."""
    t = open_tables(spark, source)
    totals = guest_visit_totals(t["booking"], t["room"], t["hotel"], t["guest"])
    return (
        totals.where(
            (F.col("total_bookings") > bookings_over)
            & (F.col("distinct_hotels") > hotels_over)
            & (F.col("spend") > spent_over)
        )
        .select(
            "id_customer",
            "name",
            "total_bookings",
            round_half_up("spend", 2).cast("decimal(38,2)").alias("total_spent"),
            F.col("distinct_hotels").alias("unique_hotels"),
        )
        .orderBy("total_spent", "id_customer")
    )


def guest_hotel_preference(
    spark: SparkSession,
    source: Source,
    bounds: tuple = TIER_BOUNDS,
    labels: tuple = TIER_LABELS,
    collation: str | None = None,
) -> DataFrame:
    """Each visiting guest with the highest price tier among hotels visited and the
    sorted list of their names; ordered cheap, mid, expensive.

    ``labels`` names the three tiers, cheapest first."""
    t = open_tables(spark, source)
    tiers = hotel_tiers(t["hotel"], t["room"], bounds).select("id_hotel", "hotel_name", "tier")
    rooms = t["room"].select("id_room", "id_hotel").join(tiers, "id_hotel")
    per_guest = (
        t["booking"]
        .where(F.col("id_customer").isNotNull())
        .join(rooms, "id_room")
        .groupBy("id_customer", "hotel_name")
        .agg(F.max("tier").alias("tier"))
        .groupBy("id_customer")
        .agg(
            F.max("tier").alias("tier"),
            sorted_distinct_list("hotel_name", collation=collation).alias("visited_hotels"),
        )
    )
    people = t["guest"].select("id_customer", "name")
    return (
        people.join(per_guest, "id_customer")
        .orderBy("tier", "id_customer")
        .select("id_customer", "name", tier_label("tier", labels).alias("preferred_hotel_type"), "visited_hotels")
    )


def hotel_price_tiers(
    spark: SparkSession, source: Source, bounds: tuple = TIER_BOUNDS, labels: tuple = TIER_LABELS
) -> DataFrame:
    """Per hotel with a room: room count, unrounded mean price and its tier label."""
    t = open_tables(spark, source)
    return hotel_tiers(t["hotel"], t["room"], bounds).select(
        "id_hotel",
        "hotel_name",
        "room_count",
        exact_mean("price_sum", "priced_rooms").cast("double").alias("avg_price"),
        tier_label("tier", labels).alias("hotel_category"),
    )


def guest_stay_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Per visiting guest: visits, distinct hotel names and keys, mean stay, total spend."""
    t = open_tables(spark, source)
    totals = guest_visit_totals(t["booking"], t["room"], t["hotel"], t["guest"])
    return totals.select(
        "id_customer",
        "name",
        "total_bookings",
        "distinct_hotel_names",
        "distinct_hotels",
        "avg_stay",
        F.col("spend").cast("decimal(38,2)").alias("total_spent"),
    )


def duplicate_guests(spark: SparkSession, source: Source) -> DataFrame:
    """Guests registered more than once: each (name, e-mail) shared by two or more guest
    keys, exact text and a non-NULL e-mail, with how many keys share it and the first
    and last of them.

    Such guests split one person's visits over several keys in the guest reports.
    Only counts and bounds are kept per group, so a very large group never has to be
    collected into one row.
    """
    guest = open_tables(spark, source)["guest"]
    return (
        guest.where(F.col("email").isNotNull())
        .groupBy("name", "email")
        .agg(
            F.count(F.lit(1)).alias("registrations"),
            F.min("id_customer").alias("first_id"),
            F.max("id_customer").alias("last_id"),
        )
        .where(F.col("registrations") > 1)
    )


# --------------------------------------------------------------------------- single operators over booking data


def group_by_dedupe(spark: SparkSession, source: Source) -> DataFrame:
    """Distinct (guest, hotel name) pairs over visits; a NULL name is a value of its own."""
    t = open_tables(spark, source)
    pairs = stays(t["booking"], t["room"], t["hotel"]).select("id_customer", "hotel_name").distinct()
    return pairs.join(t["guest"].select("id_customer"), "id_customer", "left_semi")


def multi_count_distinct(spark: SparkSession, source: Source) -> DataFrame:
    """Per visiting guest: distinct bookings, hotel keys and hotel names in one aggregation.

    Spark expands each row once per distinct column and aggregates the expanded rows
    in two phases, so no group's distinct values are ever held in one buffer.
    """
    t = open_tables(spark, source)
    visits = stays(t["booking"], t["room"], t["hotel"]).where(F.col("id_customer").isNotNull())
    per_guest = (
        spread(visits.select("id_customer", "id_booking", "id_hotel", "hotel_name"), "id_customer", "id_hotel")
        .groupBy("id_customer")
        .agg(
            F.count_distinct("id_booking").alias("distinct_bookings"),
            F.count_distinct("id_hotel").alias("distinct_hotels"),
            F.count_distinct("hotel_name").alias("distinct_hotel_names"),
        )
    )
    return t["guest"].select("id_customer").join(per_guest, "id_customer")


def sum_by_group(spark: SparkSession, source: Source) -> DataFrame:
    """Exact room money per guest key over bookings whose room exists."""
    t = open_tables(spark, source)
    rooms = t["room"].select("id_room", "price")
    return (
        t["booking"]
        .where(F.col("id_customer").isNotNull())
        .join(rooms, "id_room")
        .groupBy("id_customer")
        .agg(F.sum(stay_cost("price", "check_in_date", "check_out_date")).cast("decimal(38,2)").alias("total_spent"))
    )


def global_min(spark: SparkSession, source: Source) -> DataFrame:
    """The lowest room price as one row (NULL when no room has a price)."""
    room = open_tables(spark, source)["room"]
    return room.agg(F.min("price").alias("min_price"))


def conditional_any(spark: SparkSession, source: Source) -> DataFrame:
    """Per guest with a booking: 1 if any of the guest's bookings is still open, else 0."""
    t = open_tables(spark, source)
    flags = t["booking"].groupBy("id_customer").agg(any_flag(F.col("check_out_date").isNull()).alias("has_open_stay"))
    return t["guest"].select("id_customer").join(flags, "id_customer")


def count_non_null(spark: SparkSession, source: Source) -> DataFrame:
    """Per id_hotel value in ``room`` (NULL included): how many of its rooms have a price."""
    room = open_tables(spark, source)["room"]
    return room.groupBy("id_hotel").agg(F.count("price").alias("priced_rooms"))


def join_chain(spark: SparkSession, source: Source) -> DataFrame:
    """Each booking walked to its guest, room and hotel, one row per booking."""
    t = open_tables(spark, source)
    guests = t["guest"].select("id_customer", F.col("name").alias("guest_name"))
    return stays(t["booking"], t["room"], t["hotel"]).join(guests, "id_customer").select(
        "id_booking",
        "id_customer",
        "guest_name",
        "id_room",
        "id_hotel",
        "hotel_name",
        "price",
        "check_in_date",
        "check_out_date",
    )


def join_with_inequality(spark: SparkSession, source: Source) -> DataFrame:
    """Rooms priced strictly below the mean price of their own hotel's rooms."""
    room = open_tables(spark, source)["room"]
    means = (
        room_price_summary(room)
        .where(F.col("id_hotel").isNotNull() & (F.col("priced_rooms") > 0))
        .select(F.col("id_hotel").alias("_hotel"), "priced_rooms", "price_sum")
    )
    return (
        room.join(means, room["id_hotel"] == means["_hotel"])
        .where(F.col("price") * F.col("priced_rooms") < F.col("price_sum"))
        .select(
            "id_room",
            "id_hotel",
            "price",
            exact_mean("price_sum", "priced_rooms").cast("double").alias("hotel_avg_price"),
        )
    )


def scalar_subquery_filter(spark: SparkSession, source: Source) -> DataFrame:
    """Every room at the lowest room price, ties kept."""
    room = open_tables(spark, source)["room"]
    return rows_at_global_extreme(room, "price").select("id_room", "id_hotel", "price")


def top_per_group_with_ties(spark: SparkSession, source: Source) -> DataFrame:
    """For each id_hotel value in ``room`` (NULL included), its cheapest rooms, ties kept."""
    room = open_tables(spark, source)["room"]
    return rows_at_group_extreme(room, ["id_hotel"], "price").select("id_hotel", "id_room", "price")


def top_row_with_tiebreak(spark: SparkSession, source: Source) -> DataFrame:
    """The hotel with the highest mean room price; the smaller key wins ties."""
    t = open_tables(spark, source)
    priced = hotel_tiers(t["hotel"], t["room"]).where(F.col("priced_rooms") > 0)
    ranked = priced.withColumn("_mean", exact_mean("price_sum", "priced_rooms"))
    best = top_row(ranked, F.col("_mean").desc(), F.col("id_hotel").asc())
    return best.select("id_hotel", "hotel_name", F.col("_mean").cast("double").alias("avg_price"))


def sort_by_keys(spark: SparkSession, source: Source) -> DataFrame:
    """Hotels numbered by name (code point order, NULL last), then key descending."""
    hotel = open_tables(spark, source)["hotel"]
    numbered = with_row_numbers(hotel, F.col("name").asc_nulls_last(), F.col("id_hotel").desc())
    return numbered.select("id_hotel", "name", "row_no")


def sort_nulls_last(spark: SparkSession, source: Source) -> DataFrame:
    """Rooms numbered by price descending, unpriced rooms last, then room key."""
    room = open_tables(spark, source)["room"]
    numbered = with_row_numbers(room, F.col("price").desc_nulls_last(), F.col("id_room").asc())
    return numbered.select("id_room", "price", "row_no")


def sort_by_category_order(spark: SparkSession, source: Source, bounds: tuple = TIER_BOUNDS) -> DataFrame:
    """Hotels numbered in the business order of their tier (cheap, mid, expensive), then key."""
    t = open_tables(spark, source)
    tiers = hotel_tiers(t["hotel"], t["room"], bounds).select(
        "id_hotel", tier_label("tier").alias("hotel_category")
    )
    numbered = with_row_numbers(tiers, tier_rank("hotel_category").asc(), F.col("id_hotel").asc())
    return numbered.select("id_hotel", "hotel_category", "row_no")


def round_half_up_prices(spark: SparkSession, source: Source) -> DataFrame:
    """Per non-NULL id_hotel in ``room``: the exact mean price rounded to cents, halves up."""
    room = open_tables(spark, source)["room"]
    per_hotel = room_price_summary(room).where(F.col("id_hotel").isNotNull())
    return per_hotel.select(
        "id_hotel",
        round_half_up(exact_mean("price_sum", "priced_rooms"), 2).cast("decimal(16,2)").alias("avg_price"),
    )


def days_between(spark: SparkSession, source: Source) -> DataFrame:
    """Nights of every booking as calendar days (NULL for an open stay)."""
    booking = open_tables(spark, source)["booking"]
    return booking.select("id_booking", nights("check_in_date", "check_out_date").alias("nights"))


def price_times_nights(spark: SparkSession, source: Source) -> DataFrame:
    """Exact cost of every booking whose room exists: price times nights."""
    t = open_tables(spark, source)
    rooms = t["room"].select("id_room", "price")
    return t["booking"].join(rooms, "id_room").select(
        "id_booking",
        stay_cost("price", "check_in_date", "check_out_date").cast("decimal(38,2)").alias("cost"),
    )


def band_by_thresholds(
    spark: SparkSession, source: Source, bounds: tuple = TIER_BOUNDS, labels: tuple = TIER_LABELS
) -> DataFrame:
    """Each room's price tier label; an unpriced room falls into the top tier."""
    room = open_tables(spark, source)["room"]
    return room.select("id_room", tier_label(tier_of_value("price", bounds), labels).alias("price_band"))


def highest_priority_label(spark: SparkSession, source: Source, bounds: tuple = TIER_BOUNDS) -> DataFrame:
    """Per guest with a booking of an existing room: the top price tier among those rooms."""
    t = open_tables(spark, source)
    rooms = t["room"].select("id_room", tier_of_value("price", bounds).alias("tier"))
    per_guest = (
        t["booking"]
        .where(F.col("id_customer").isNotNull())
        .join(rooms, "id_room")
        .groupBy("id_customer")
        .agg(F.max("tier").alias("tier"))
    )
    return t["guest"].select("id_customer").join(per_guest, "id_customer").select(
        "id_customer", tier_label("tier").alias("top_band")
    )


def map_label_to_ordinal(spark: SparkSession, source: Source, bounds: tuple = TIER_BOUNDS) -> DataFrame:
    """Each room's tier label turned into its business rank 1, 2 or 3."""
    room = open_tables(spark, source)["room"]
    labelled = room.select("id_room", tier_label(tier_of_value("price", bounds)).alias("_band"))
    return labelled.select("id_room", tier_rank("_band").cast("int").alias("band_no"))


def coalesce_default(spark: SparkSession, source: Source) -> DataFrame:
    """Every hotel with its number of bookings, 0 when nobody booked it.

    Bookings are counted per room first, so the join with ``room`` sees one row per
    booked room rather than one per booking.
    """
    t = open_tables(spark, source)
    per_room = t["booking"].groupBy("id_room").agg(F.count(F.lit(1)).alias("n"))
    per_hotel = (
        t["room"].select("id_room", "id_hotel").join(per_room, "id_room")
        .groupBy("id_hotel").agg(F.sum("n").alias("n"))
    )
    return t["hotel"].select("id_hotel").join(per_hotel, "id_hotel", "left").select(
        "id_hotel", F.coalesce("n", F.lit(0)).cast("bigint").alias("bookings")
    )


def typed_null_padding(spark: SparkSession, source: Source) -> DataFrame:
    """Hotel rows padded with typed NULL room columns to line up with a room listing."""
    hotel = open_tables(spark, source)["hotel"]
    return hotel.select(
        typed_null("bigint").alias("id_room"), "id_hotel", typed_null("decimal(10,2)").alias("price")
    )


def literal_tag(spark: SparkSession, source: Source, tag: str = "Hotel") -> DataFrame:
    """Hotel rows tagged with a constant text naming their source."""
    hotel = open_tables(spark, source)["hotel"]
    return hotel.select("id_hotel", "name", F.lit(tag).alias("type"))


def filter_threshold(spark: SparkSession, source: Source, price_under: int = 175) -> DataFrame:
    """Rooms priced strictly below ``price_under``."""
    room = open_tables(spark, source)["room"]
    return room.where(F.col("price") < price_under).select("id_room", "id_hotel", "price")


def filter_conjunction(
    spark: SparkSession,
    source: Source,
    nights_over: int = 2,
    from_date: datetime.date = datetime.date(2024, 1, 1),
) -> DataFrame:
    """Bookings longer than ``nights_over`` nights that start on or after ``from_date``."""
    booking = open_tables(spark, source)["booking"]
    return booking.where(
        (nights("check_in_date", "check_out_date") > nights_over) & (F.col("check_in_date") >= F.lit(from_date))
    )


def between_inclusive(spark: SparkSession, source: Source, low: int = 175, high: int = 300) -> DataFrame:
    """Rooms whose price lies in the closed range [low, high]."""
    room = open_tables(spark, source)["room"]
    return room.where(F.col("price").between(low, high)).select("id_room", "price")


def null_test(spark: SparkSession, source: Source) -> DataFrame:
    """Every booking flagged true when its check-out date is missing."""
    booking = open_tables(spark, source)["booking"]
    return booking.select("id_booking", F.col("check_out_date").isNull().alias("open_stay"))


def having_filter(spark: SparkSession, source: Source, bookings_over: int = 2) -> DataFrame:
    """Guest keys (NULL as one group) on more than ``bookings_over`` bookings."""
    booking = open_tables(spark, source)["booking"]
    return (
        booking.groupBy("id_customer")
        .agg(F.count(F.lit(1)).alias("bookings"))
        .where(F.col("bookings") > bookings_over)
    )


# --------------------------------------------------------------------------- DuckDB statements of the same results

VISITS_SQL = """
WITH visits AS (
  SELECT b.*, g.name AS guest_name, g.email, g.phone, r.id_hotel, r.price, h.name AS hotel_name,
         b.check_out_date - b.check_in_date AS nights
  FROM booking b
  JOIN guest g ON g.id_customer = b.id_customer
  JOIN room r ON r.id_room = b.id_room
  JOIN hotel h ON h.id_hotel = r.id_hotel
)
"""

REPEAT_GUESTS_SQL = VISITS_SQL + """
SELECT guest_name AS name, email, phone, count(*) AS total_bookings,
       string_agg(DISTINCT hotel_name, ', ' ORDER BY hotel_name) AS hotel_list,
       round(avg(nights), 4) AS avg_stay_duration
FROM visits
GROUP BY id_customer, guest_name, email, phone
HAVING count(*) > 2 AND count(DISTINCT hotel_name) > 1
ORDER BY total_bookings DESC, id_customer
"""

HOTEL_TIERS_SQL = """
WITH tiers AS (
  SELECT h.id_hotel, h.name AS hotel_name, count(*) AS room_count, avg(r.price) AS avg_price,
         CASE WHEN avg(r.price) < 175 THEN 1
              WHEN avg(r.price) BETWEEN 175 AND 300 THEN 2
              ELSE 3 END AS tier
  FROM hotel h JOIN room r ON r.id_hotel = h.id_hotel
  GROUP BY h.id_hotel, h.name
)
"""

GUEST_HOTEL_PREFERENCE_SQL = HOTEL_TIERS_SQL + """
SELECT g.id_customer, g.name,
       CASE max(t.tier) WHEN 1 THEN 'Дешевый' WHEN 2 THEN 'Средний' ELSE 'Дорогой' END AS preferred_hotel_type,
       string_agg(DISTINCT t.hotel_name, ', ' ORDER BY t.hotel_name) AS visited_hotels
FROM booking b
JOIN guest g ON g.id_customer = b.id_customer
JOIN room r ON r.id_room = b.id_room
JOIN tiers t ON t.id_hotel = r.id_hotel
GROUP BY g.id_customer, g.name
ORDER BY max(t.tier), g.id_customer
"""

HOTEL_PRICE_TIERS_SQL = HOTEL_TIERS_SQL + """
SELECT id_hotel, hotel_name, room_count, avg_price,
       CASE tier WHEN 1 THEN 'Дешевый' WHEN 2 THEN 'Средний' ELSE 'Дорогой' END AS hotel_category
FROM tiers
"""

GUEST_STAY_SUMMARY_SQL = VISITS_SQL + """
SELECT id_customer, guest_name AS name, count(*) AS total_bookings,
       count(DISTINCT hotel_name) AS distinct_hotel_names, count(DISTINCT id_hotel) AS distinct_hotels,
       avg(nights) AS avg_stay, CAST(sum(price * nights) AS DECIMAL(38,2)) AS total_spent
FROM visits GROUP BY id_customer, guest_name
"""

DUPLICATE_GUESTS_SQL = """
SELECT name, email, count(*) AS registrations, min(id_customer) AS first_id, max(id_customer) AS last_id
FROM guest WHERE email IS NOT NULL GROUP BY name, email HAVING count(*) > 1
"""

GROUP_BY_DEDUPE_SQL = VISITS_SQL + "SELECT DISTINCT id_customer, hotel_name FROM visits"

MULTI_COUNT_DISTINCT_SQL = VISITS_SQL + """
SELECT id_customer, count(DISTINCT id_booking) AS distinct_bookings, count(DISTINCT id_hotel) AS distinct_hotels,
       count(DISTINCT hotel_name) AS distinct_hotel_names
FROM visits GROUP BY id_customer
"""

SUM_BY_GROUP_SQL = """
SELECT b.id_customer,
       CAST(sum(r.price * (b.check_out_date - b.check_in_date)) AS DECIMAL(38,2)) AS total_spent
FROM booking b JOIN room r ON r.id_room = b.id_room
WHERE b.id_customer IS NOT NULL
GROUP BY b.id_customer
"""

GLOBAL_MIN_SQL = "SELECT min(price) AS min_price FROM room"

CONDITIONAL_ANY_SQL = """
SELECT g.id_customer, CAST(max(CASE WHEN b.check_out_date IS NULL THEN 1 ELSE 0 END) AS INTEGER) AS has_open_stay
FROM guest g JOIN booking b ON b.id_customer = g.id_customer
GROUP BY g.id_customer
"""

COUNT_NON_NULL_SQL = "SELECT id_hotel, count(price) AS priced_rooms FROM room GROUP BY id_hotel"

JOIN_CHAIN_SQL = VISITS_SQL + """
SELECT id_booking, id_customer, guest_name, id_room, id_hotel, hotel_name, price, check_in_date, check_out_date
FROM visits
"""

JOIN_WITH_INEQUALITY_SQL = """
WITH m AS (SELECT id_hotel, avg(price) AS hotel_avg_price, sum(price) AS s, count(price) AS n
           FROM room WHERE id_hotel IS NOT NULL GROUP BY id_hotel)
SELECT r.id_room, r.id_hotel, r.price, m.hotel_avg_price
FROM room r JOIN m ON m.id_hotel = r.id_hotel
WHERE r.price * m.n < m.s
"""

SCALAR_SUBQUERY_FILTER_SQL = """
SELECT id_room, id_hotel, price FROM room WHERE price = (SELECT min(price) FROM room)
"""

TOP_PER_GROUP_WITH_TIES_SQL = """
SELECT id_hotel, id_room, price FROM (
  SELECT *, rank() OVER (PARTITION BY id_hotel ORDER BY price ASC NULLS LAST) AS rk FROM room
) WHERE rk = 1
"""

TOP_ROW_WITH_TIEBREAK_SQL = """
SELECT h.id_hotel, h.name AS hotel_name, avg(r.price) AS avg_price
FROM hotel h JOIN room r ON r.id_hotel = h.id_hotel
WHERE r.price IS NOT NULL
GROUP BY h.id_hotel, h.name
ORDER BY sum(r.price) / count(r.price) DESC, h.id_hotel
LIMIT 1
"""

SORT_BY_KEYS_SQL = """
SELECT id_hotel, name, row_number() OVER (ORDER BY name ASC NULLS LAST, id_hotel DESC) AS row_no FROM hotel
"""

SORT_NULLS_LAST_SQL = """
SELECT id_room, price, row_number() OVER (ORDER BY price DESC NULLS LAST, id_room) AS row_no FROM room
"""

SORT_BY_CATEGORY_ORDER_SQL = HOTEL_TIERS_SQL + """
SELECT id_hotel, CASE tier WHEN 1 THEN 'Дешевый' WHEN 2 THEN 'Средний' ELSE 'Дорогой' END AS hotel_category,
       row_number() OVER (ORDER BY tier, id_hotel) AS row_no
FROM tiers
"""

ROUND_HALF_UP_SQL = """
SELECT id_hotel, CAST(round(sum(price) / count(price), 2) AS DECIMAL(16,2)) AS avg_price
FROM room WHERE id_hotel IS NOT NULL GROUP BY id_hotel
"""

DAYS_BETWEEN_SQL = """
SELECT id_booking, CAST(check_out_date - check_in_date AS INTEGER) AS nights FROM booking
"""

PRICE_TIMES_NIGHTS_SQL = """
SELECT b.id_booking, CAST(r.price * (b.check_out_date - b.check_in_date) AS DECIMAL(38,2)) AS cost
FROM booking b JOIN room r ON r.id_room = b.id_room
"""

ROOM_BANDS_SQL = """
WITH bands AS (
  SELECT id_room, CASE WHEN price < 175 THEN 1 WHEN price BETWEEN 175 AND 300 THEN 2 ELSE 3 END AS tier FROM room
)
"""

BAND_BY_THRESHOLDS_SQL = ROOM_BANDS_SQL + """
SELECT id_room, CASE tier WHEN 1 THEN 'Дешевый' WHEN 2 THEN 'Средний' ELSE 'Дорогой' END AS price_band FROM bands
"""

HIGHEST_PRIORITY_LABEL_SQL = ROOM_BANDS_SQL + """
SELECT g.id_customer, CASE max(t.tier) WHEN 1 THEN 'Дешевый' WHEN 2 THEN 'Средний' ELSE 'Дорогой' END AS top_band
FROM booking b JOIN guest g ON g.id_customer = b.id_customer JOIN bands t ON t.id_room = b.id_room
GROUP BY g.id_customer
"""

MAP_LABEL_TO_ORDINAL_SQL = ROOM_BANDS_SQL + "SELECT id_room, CAST(tier AS INTEGER) AS band_no FROM bands"

COALESCE_DEFAULT_SQL = """
SELECT h.id_hotel, count(b.id_booking) AS bookings
FROM hotel h LEFT JOIN room r ON r.id_hotel = h.id_hotel LEFT JOIN booking b ON b.id_room = r.id_room
GROUP BY h.id_hotel
"""

TYPED_NULL_SQL = """
SELECT CAST(NULL AS BIGINT) AS id_room, id_hotel, CAST(NULL AS DECIMAL(10,2)) AS price FROM hotel
"""

LITERAL_TAG_SQL = "SELECT id_hotel, name, 'Hotel' AS type FROM hotel"

FILTER_THRESHOLD_SQL = "SELECT id_room, id_hotel, price FROM room WHERE price < 175"

FILTER_CONJUNCTION_SQL = """
SELECT * FROM booking WHERE check_out_date - check_in_date > 2 AND check_in_date >= DATE '2024-01-01'
"""

BETWEEN_INCLUSIVE_SQL = "SELECT id_room, price FROM room WHERE price BETWEEN 175 AND 300"

NULL_TEST_SQL = "SELECT id_booking, check_out_date IS NULL AS open_stay FROM booking"

HAVING_FILTER_SQL = """
SELECT id_customer, count(*) AS bookings FROM booking GROUP BY id_customer HAVING count(*) > 2
"""
