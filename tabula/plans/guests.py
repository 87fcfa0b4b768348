"""Who the guests are and how they travel: registrations of one person, and stays that make one trip.

Tables: ``guest(id_customer, name, email, phone)``, ``booking(id_booking, id_customer, id_room,
check_in_date, check_out_date)`` and ``room(id_room, id_hotel, price)``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabula.operators.grouping import linked_groups
from tabula.sources import Source, open_tables


def _plain(column: str) -> Column:
    return F.lower(F.trim(column))


def _filled(value: Column) -> Column:
    return F.when(value != "", value)


def merged_guests(spark: SparkSession, source: Source) -> DataFrame:
    """Every guest row with its person: the smallest key of all registrations that belong together.

    Registrations match if their names agree and their e-mails or phones do, apart from case,
    outer spaces and the punctuation and leading zeros of phone numbers; a match of a match is the same
    person. Each registration is linked to the first one with its name and contact, so a
    contact shared by many guests makes one link each, not one per pair. ``registrations``
    and ``person_bookings`` add up all guest rows and bookings of the person.
    """
    tables = open_tables(spark, source)
    guest, booking = tables["guest"], tables["booking"]
    phone = F.ltrim(F.regexp_replace("phone", "[^0-9]", ""), F.lit("0"))
    contacts = guest.select(
        "id_customer", _plain("name").alias("name"), F.posexplode(F.array(_filled(_plain("email")), _filled(phone))).alias("kind", "contact")
    ).where("contact is not null and name is not null")
    first = contacts.groupBy("name", "kind", "contact").agg(F.min("id_customer").alias("first"), F.max("id_customer").alias("last"))
    links = contacts.join(first.where("first < last"), ["name", "kind", "contact"]).select("id_customer", "first")
    groups = linked_groups(links, "id_customer", "first")
    booked = booking.groupBy("id_customer").agg(F.count(F.lit(1)).alias("bookings")).toDF("booker", "bookings")
    rows = guest.groupBy("id_customer").agg(F.count(F.lit(1)).alias("rows"))
    people = (
        rows.join(groups, rows["id_customer"] == groups["node"], "left")
        .join(booked, rows["id_customer"] == booked["booker"], "left")
        .select("id_customer", "rows", F.coalesce("first", "id_customer").alias("person_id"), F.coalesce("bookings", F.lit(0)).alias("bookings"))
    )
    totals = people.groupBy("person_id").agg(F.sum("rows").alias("registrations"), F.sum("bookings").alias("person_bookings"))
    return (
        people.withColumn("row", F.explode(F.sequence(F.lit(1).cast("long"), "rows")))
        .join(totals, "person_id")
        .select("id_customer", "person_id", "registrations", "person_bookings")
    )


def guest_trips(spark: SparkSession, source: Source) -> DataFrame:
    """Stays of a guest that share a day, directly or through other stays, as one trip.

    A stay covers its arrival and departure day; an open or reversed one covers its arrival
    day. Stays are first added up per guest and arrival day, so a guest with very many
    bookings is a walk over calendar days. ``bookings`` counts the trip's stays, ``hotels``
    the different known hotels among them, ``open_stays`` those without a departure.
    """
    tables = open_tables(spark, source)
    room = tables["room"].select(F.col("id_room").alias("room"), "id_hotel")
    last = F.greatest("check_in_date", F.coalesce("check_out_date", "check_in_date"))
    stays = tables["booking"].where("id_customer is not null and check_in_date is not null")
    stays = stays.join(room, stays["id_room"] == room["room"], "left").groupBy("id_customer", "check_in_date", "id_hotel").agg(
        F.max(last).alias("last"), F.count(F.lit(1)).alias("bookings"), F.count_if(F.col("check_out_date").isNull()).alias("open_stays")
    )
    by_day = Window.partitionBy("id_customer").orderBy("check_in_date")
    days = stays.groupBy("id_customer", "check_in_date").agg(F.max("last").alias("last"))
    before = F.max("last").over(by_day.rowsBetween(Window.unboundedPreceding, -1))
    starts = days.withColumn("before", before).withColumn(
        "start_date", F.when(F.col("before").isNull() | (F.col("check_in_date") > F.col("before")), F.col("check_in_date"))
    )
    starts = starts.select("id_customer", "check_in_date", F.max("start_date").over(by_day).alias("start_date"))
    per_hotel = stays.join(starts, ["id_customer", "check_in_date"]).groupBy("id_customer", "start_date", "id_hotel").agg(
        F.max("last").alias("last"), F.sum("bookings").alias("bookings"), F.sum("open_stays").alias("open_stays")
    )
    return per_hotel.groupBy("id_customer", "start_date").agg(
        F.max("last").alias("end_date"), F.sum("bookings").alias("bookings"), F.count("id_hotel").alias("hotels"), F.sum("open_stays").alias("open_stays")
    )
