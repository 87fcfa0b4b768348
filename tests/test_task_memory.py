"""Hotel reports over many bookings: their memory per task, and the nights that stays share."""

import datetime
from decimal import Decimal

import pytest

from tabula.plans.hotels import guest_stay_summary, multi_count_distinct
from tabula.plans.occupancy import hotel_monthly_occupancy
from tabula.plans.rooms import room_reassignment
from tabula.sources import SCHEMAS


@pytest.mark.parametrize("query", [hotel_monthly_occupancy, multi_count_distinct, guest_stay_summary, room_reassignment])
def test_large_steps_use_every_shuffle_partition(spark, query):
    """Steps with about as many groups as bookings aren't merged into a few tasks, whose memory would grow with the table."""
    source = {name: spark.createDataFrame([], SCHEMAS[name]) for name in ("booking", "room", "hotel", "guest")}
    assert "REPARTITION_BY_NUM" in query(spark, source)._jdf.queryExecution().executedPlan().toString()


def test_occupancy_counts_shared_nights_once(spark):
    day = datetime.date.fromisoformat
    stays = [("2024-01-30", "2024-03-02"), ("2024-01-31", "2024-02-02"), ("2024-02-28", "2024-03-04"), ("2024-03-04", "2024-03-05"), ("2024-03-09", "2024-03-09")]
    source = {
        "hotel": spark.createDataFrame([(1, "h")], SCHEMAS["hotel"]),
        "room": spark.createDataFrame([(7, 1, Decimal("10.00"))], SCHEMAS["room"]),
        "booking": spark.createDataFrame([(i, 1, 7, day(a), day(b)) for i, (a, b) in enumerate(stays)], SCHEMAS["booking"]),
    }
    rows = {r["month"].month: (r["nights_booked"], r["nights_occupied"], r["revenue"]) for r in hotel_monthly_occupancy(spark, source).collect()}
    assert rows == {1: (3, 2, Decimal("30.00")), 2: (32, 29, Decimal("320.00")), 3: (5, 4, Decimal("50.00"))}
