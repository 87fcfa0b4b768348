"""Fronts, forecasts and room swaps against plain Python over small made-up tables."""

import datetime
import random
from collections import defaultdict
from decimal import Decimal

from compare import assert_same_rows

from tabula.operators.fronts import unbeaten
from tabula.plans.forecast import arrivals_forecast
from tabula.plans.rooms import _Desk, room_reassignment
from tabula.plans.vehicles import UNBEATEN_VEHICLES_SQL, unbeaten_vehicles
from tabula.sources import SCHEMAS

DAY = datetime.date(2024, 2, 20)


def beats(a, b):
    good = a[0] == b[0] and a[1] >= b[1] and a[2] <= b[2] and a[3] <= b[3]
    return good and a != b


def test_front_equals_comparing_all_pairs(spark):
    rng = random.Random(5)
    rows = [("a", rng.randint(-20, 20), rng.randint(0, 20), rng.randint(0, 60)) for _ in range(300)]
    rows += [("b", i, i, rng.randint(0, 5)) for i in range(100)]  # hardly any beats another
    rows += [("c", 2**31 - 1, 0, 7), ("c", -(2**31), 0, 7), ("c", 0, -1, 7), ("d", 1, 1, 1), ("d", 1, 1, 1)]
    got = unbeaten(spark.createDataFrame(rows, "g string, high int, low int, cost int"), "g", "high", "low", "cost").collect()
    want = {r for r in rows if not any(beats(o, r) for o in rows)}
    assert len(got) == len(want) and {tuple(r) for r in got} == want


def test_unbeaten_vehicles(spark):
    D = Decimal
    source = {
        "vehicle": [("M", m, "Car") for m in "abcdefg"] + [(None, "h", None)],
        "car": [("a", 100, D("2.00"), D(900)), ("a", 100, D("2.00"), D(900)), ("b", 100, D("2.00"), D(900)), ("c", 99, D("2.00"), D(900)),
                ("d", 50, D("1.00"), D(901)), ("e", None, D("1.00"), D(1)), ("unknown", 999, D("0.10"), D(1))],
        "motorcycle": [("f", 10, D("0.50"), D(5), "Sport"), ("f", 10, D("0.50"), D(5), "Naked")],
        "bicycle": [("g", 21, D(300)), ("h", 21, D(200)), ("h", 3, D(100)), ("g", 3, D(101)), ("g", 50, None)],
    }
    source = {name: spark.createDataFrame(rows, SCHEMAS[name]) for name, rows in source.items()}
    got = sorted((tuple(r) for r in unbeaten_vehicles(spark, source).collect()), key=str)
    assert got == sorted([
        ("Car", "M", "a", 100, D("2.00"), None, D(900)), ("Car", "M", "b", 100, D("2.00"), None, D(900)), ("Car", "M", "d", 50, D("1.00"), None, D(901)),
        ("Motorcycle", "M", "f", 10, D("0.50"), None, D(5)), ("Bicycle", None, "h", None, None, 21, D(200)), ("Bicycle", None, "h", None, None, 3, D(100)),
    ], key=str)


def test_unbeaten_vehicles_over_whole_tables(spark, sf001):
    assert_same_rows(unbeaten_vehicles(spark, sf001), sf001, UNBEATEN_VEHICLES_SQL)


def most_stays(stays, rooms):
    """The largest number of stays of which never more than ``rooms`` share a night."""
    best = 0
    for chosen in range(1 << len(stays)):
        some = [s for i, s in enumerate(stays) if chosen >> i & 1]
        if len(some) > best and all(sum(a <= start < b for a, b in some) <= rooms for start, _ in some):
            best = len(some)
    return best


def test_as_few_guests_as_possible_are_turned_away(spark):
    rng = random.Random(7)
    rooms = [(i, rng.choice([None, *range(12)]), rng.choice([None, Decimal(10), Decimal(10), Decimal(20)])) for i in range(60)]
    bookings = []
    for i in range(260):
        start = DAY + datetime.timedelta(rng.randint(0, 25))
        bookings.append((i, 1, rng.choice([None, 99, *range(60)]), start, rng.choice([None, *(start + datetime.timedelta(n) for n in (-1, 0, 1, 2, 4, 9))])))
    source = {"room": spark.createDataFrame(rooms, SCHEMAS["room"]), "booking": spark.createDataFrame(bookings, SCHEMAS["booking"])}
    got = {r["id_booking"]: r for r in room_reassignment(spark, source).collect()}
    group = {i: (hotel, price) if hotel is not None and price is not None else i for i, hotel, price in rooms}
    stays = {b[0]: b for b in bookings if b[2] in group and b[4] and b[4] > b[3]}
    assert set(got) == set(stays) and all(got[i]["booked_room"] == b[2] for i, b in stays.items())
    nights, members = set(), defaultdict(list)
    for i, (_, _, booked, start, end) in stays.items():
        members[group[booked]].append(i)
        given = got[i]["given_room"]
        if given is not None:
            assert group[given] == group[booked]
            some = {(given, start + datetime.timedelta(n)) for n in range((end - start).days)}
            assert not some & nights
            nights |= some
    compared = 0
    for key, ids in members.items():
        seated = sum(got[i]["given_room"] is not None for i in ids)
        as_booked = defaultdict(list)
        for i in ids:
            as_booked[stays[i][2]].append(stays[i][3:5])
        if all(a[1] <= b[0] for some in as_booked.values() for a, b in zip(sorted(some), sorted(some)[1:])):
            assert all(got[i]["given_room"] == stays[i][2] for i in ids)
        if len(ids) <= 14:
            compared += 1
            assert seated == most_stays([stays[i][3:5] for i in ids], sum(g == key for g in group.values()))
    assert compared > 20


def test_stays_are_dealt_out_by_group_once(spark):
    source = {name: spark.createDataFrame([], SCHEMAS[name]) for name in ("room", "booking")}
    plan = room_reassignment(spark, source)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("REPARTITION_BY_NUM") == 1


def test_rooms_are_given_despite_odd_rows(spark):
    """Large keys stay exact, rooms listed twice count once, and rooms without a hotel or price are groups of their own."""
    big, ten = 2**60 + 1, Decimal(10)
    rooms = [(big, 1, ten), (big, 1, ten), (big + 2, 1, ten), (None, 1, ten), (5, None, ten), (6, None, ten), (7, 1, None)]
    nights = [(big, 3), (big, 3), (big, 3), (5, 2), (5, 1), (6, 0), (6, None), (7, 1), (None, 1)]
    bookings = [(big + i, None, room, DAY, None if n is None else DAY + datetime.timedelta(n)) for i, (room, n) in enumerate(nights)]
    source = {"room": spark.createDataFrame(rooms, SCHEMAS["room"]), "booking": spark.createDataFrame(bookings, SCHEMAS["booking"])}
    got = sorted(((i - big, booked, given) for i, booked, given in room_reassignment(spark, source).collect()), key=str)
    # A room listed twice brings its stays twice.
    assert [g[:2] for g in got] == [(0, big)] * 2 + [(1, big)] * 2 + [(2, big)] * 2 + [(3, 5), (4, 5), (7, 7)]
    assert sorted((g[2] for g in got[:6]), key=str) == sorted([big, big + 2, None, None, None, None], key=str)
    assert [g[2] for g in got[6:]] == [None, 5, 7]


def test_forecast_beats_the_same_month_a_year_earlier(spark, sf001):
    table = {name: spark.read.parquet(f"{sf001}/{name}.parquet") for name in ("booking", "room", "hotel")}
    as_of = datetime.date(2026, 1, 1)
    hotels = {r[0] for r in table["hotel"].select("id_hotel").collect()}
    hotel_of = {r["id_room"]: r["id_hotel"] for r in table["room"].collect() if r["id_hotel"] in hotels}
    true = defaultdict(int)
    known = set()
    for room, day in table["booking"].select("id_room", "check_in_date").collect():
        if room in hotel_of:
            true[hotel_of[room], day.year, day.month] += 1
            known |= {hotel_of[room]} if day < as_of else set()
    got = {(r["id_hotel"], r["month"].year, r["month"].month): r["arrivals"] for r in arrivals_forecast(spark, table, as_of).collect()}
    assert set(got) == {(h, 2026, m) for h in known for m in range(1, 13)} and min(got.values()) >= 0
    error = sum(abs(n - true[k]) for k, n in got.items())
    assert error < 0.9 * sum(abs(true[h, y - 1, m] - true[h, y, m]) for h, y, m in got)
    past = {**table, "booking": table["booking"].where(table["booking"]["check_in_date"] < as_of)}
    assert {(r[0], r[1].year, r[1].month): r[2] for r in arrivals_forecast(spark, past, as_of).collect()} == got


def test_forecast_follows_seasons_and_new_hotels(spark):
    days = [datetime.date(y, m, 1) for y in (2023, 2024, 2025) for m in range(1, 13) for _ in range(300 if m == 7 else 100)]  # hotel 1
    days += [datetime.date(2025, m, 5) for m in (11, 12) for _ in range(2)]  # hotel 2, two a month
    bookings = [(i, 1, 1 if day.day == 1 else 2, day, None) for i, day in enumerate(days)]
    rows = {"booking": bookings, "room": [(1, 1, None), (2, 2, None)], "hotel": [(1, "a"), (2, "b"), (3, "c")]}
    for some, hotels in ((rows, {1, 2}), ({**rows, "booking": []}, set())):
        source = {name: spark.createDataFrame(r, SCHEMAS[name]) for name, r in some.items()}
        got = {(r["id_hotel"], r["month"].month): r["arrivals"] for r in arrivals_forecast(spark, source, datetime.date(2026, 1, 1), 12).collect()}
        assert {h for h, _ in got} == hotels
        if hotels:
            assert abs(got[1, 7] / got[1, 1] - 3) < 0.01 and abs(got[1, 1] - 100) < 2 and abs(got[2, 2] - 2) < 0.1


def test_guests_without_their_room_get_the_lowest_free_one():
    """Also after rooms were left and taken again, in any order."""
    rng = random.Random(3)
    rooms = rng.sample(range(1000), 40)
    desk, free = _Desk(rooms), set(rooms)
    for day in range(400):
        free |= {given for _, _, given in desk.left_by(day)}
        for _ in range(min(len(free), rng.randint(0, 5))):
            booked = rng.choice(rooms)
            assert not list(desk.arrive(day, booked, day + rng.randint(1, 20)))
            given = desk.inside[desk.arrived][2]
            assert given == (booked if booked in free else min(free))
            free.remove(given)
        assert free == desk.free and len(desk.lowest) == len(desk.listed) <= len(rooms)
