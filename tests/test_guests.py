"""Merged registrations, trips and link checks against plain Python over small made-up tables."""

import datetime
import random
from collections import Counter, defaultdict

from tabula.operators.grouping import linked_groups
from tabula.plans.guests import guest_trips, merged_guests
from tabula.plans.links import LINKS, link_audit, mended_links
from tabula.plans.reach import guests_between, hotel_reach
from tabula.sources import SCHEMAS, schema_of

DAY = datetime.date(2024, 2, 20)


def components(nodes, links):
    first = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(first[a], first[b])
            changed |= first[a] != low or first[b] != low
            first[a] = first[b] = low
    return first


def test_chains_stars_and_loops_become_one_group(spark):
    rng = random.Random(2)
    chain = list(range(100, 400))
    rng.shuffle(chain)
    links = [*zip(chain, chain[1:]), *((900, i) for i in range(901, 960)), (5, 5), (7, None), (1, 2), (2, 3), (3, 1)]
    links += [(rng.randint(1000, 1200), rng.randint(1000, 1200)) for _ in range(150)]
    real = [(a, b) for a, b in links if b is not None and a != b]
    got = {r["node"]: r["first"] for r in linked_groups(spark.createDataFrame(links, "a long, b long"), "a", "b").collect()}
    assert got == components({x for p in real for x in p}, real)


def plain_phone(phone):
    return "".join(c for c in phone or "" if c in "0123456789").lstrip("0")


def test_registrations_of_a_person(spark):
    rng = random.Random(3)
    names, mails, phones = ["Ana", " ana ", "BO", "bo", "Cy"], [None, "", " ", "a@x", " A@X ", "b@x", "c@x"], [None, "--", "+00 12-3", "123", "45", "045"]
    guests = [(i, rng.choice(names), rng.choice(mails), rng.choice(phones)) for i in range(40)]
    guests += [(i, "Desk", "desk@x", None) for i in range(100, 300)]  # many share one address
    bookings = [(i, rng.choice([None, 999, *range(30), 100, 299]), 1, DAY, None) for i in range(300)]
    source = {"guest": spark.createDataFrame(guests, SCHEMAS["guest"]), "booking": spark.createDataFrame(bookings, SCHEMAS["booking"])}

    def match(a, b):
        mail = [x[2].strip().lower() if x[2] else "" for x in (a, b)]
        phone = [plain_phone(x[3]) for x in (a, b)]
        return a[1].strip().lower() == b[1].strip().lower() and (mail[0] == mail[1] != "" or phone[0] == phone[1] != "")

    person = components([g[0] for g in guests], [(a[0], b[0]) for a in guests for b in guests if match(a, b)])
    size, booked = Counter(person.values()), Counter(person[b[1]] for b in bookings if b[1] in person)
    want = {(i, p, size[p], booked[p]) for i, p in person.items()}
    rows = [tuple(r) for r in merged_guests(spark, source).collect()]
    assert len(rows) == len(guests) and set(rows) == want


def test_trips_join_stays_that_share_a_day(spark):
    rng = random.Random(4)
    rooms = [(i, rng.choice([None, 1, 2, 3]), None) for i in range(8)]
    bookings = []
    for i in range(400):
        start = DAY + datetime.timedelta(rng.randint(0, 90))
        end = rng.choice([None, start + datetime.timedelta(rng.randint(-2, 4))])
        bookings.append((i, rng.choice([None, *range(12)]), rng.choice([None, 99, *range(8)]), start, end))
    source = {"room": spark.createDataFrame(rooms, SCHEMAS["room"]), "booking": spark.createDataFrame(bookings, SCHEMAS["booking"])}
    hotel_of, stays, want = {r[0]: r[1] for r in rooms}, defaultdict(list), set()
    for _, guest, room, start, end in bookings:
        if guest is not None:
            stays[guest].append((start, max(start, end or start), hotel_of.get(room), end is None))
    for guest, some in stays.items():
        trips = []
        for stay in sorted(some, key=lambda s: s[:2]):
            if trips and stay[0] <= max(s[1] for s in trips[-1]):
                trips[-1].append(stay)
            else:
                trips.append([stay])
        for trip in trips:
            want.add((guest, trip[0][0], max(s[1] for s in trip), len(trip), len({s[2] for s in trip} - {None}), sum(s[3] for s in trip)))
    rows = [tuple(r) for r in guest_trips(spark, source).collect()]
    assert len(rows) == len(want) and set(rows) == want


def test_every_link_is_counted_and_unmatched_rows_are_set_aside(spark, tmp_path):
    rows = {name: [] for name in SCHEMAS}
    rows["cars"] = [("a", "GT"), ("b", None), ("c", "gt"), ("d", "gt")]
    rows["classes"] = [("GT", None), ("GT 2", None)]
    rows["results"] = [("a", "R", 1), ("a", "R", 1), ("A", "R", 2), ("a ", "R", None), (None, "R", 3)]
    rows["employees"] = [(1, "x", None, None, None), (2, "y", 1, None, None), (3, "z", 9, None, None)]
    source = {name: spark.createDataFrame(some, schema_of(name)) for name, some in rows.items()}
    got = {r["child"]: tuple(r)[1:] for r in link_audit(spark, source, str(tmp_path)).collect()}
    assert got.pop("results.car") == ("cars.name", 5, 1, 2, 3)
    assert got.pop("cars.class") == ("classes.class", 4, 1, 2, 1)
    assert got.pop("employees.managerid") == ("employees.employeeid", 3, 1, 1, 2)
    assert got.pop("tasks.assignedto") == ("employees.employeeid", 0, 0, 0, 3)
    assert set(got) == set(LINKS) - {"results.car", "cars.class", "employees.managerid", "tasks.assignedto"}
    aside = spark.read.parquet(f"{tmp_path}/results.car")
    assert sorted(r["car"] for r in aside.collect()) == ["A", "a "] and aside.columns == ["car", "race", "position"]
    assert spark.read.parquet(f"{tmp_path}/cars.class").count() == 2


def test_mistyped_names_are_mended_where_one_parent_is_meant(spark, tmp_path):
    rows = {name: [] for name in SCHEMAS}
    rows["classes"] = [("GT", None), ("Élan", None), ("Sport", None), ("SPORT", None)]
    rows["cars"] = [("a", "GT"), ("b", " gt"), ("c", "ÉLAN "), ("d", "sport"), ("e", None), ("f", "elan"), ("b", " gt")]
    source = {name: spark.createDataFrame(some, schema_of(name)) for name, some in rows.items()}
    got = {tuple(r) for r in mended_links(spark, source, str(tmp_path)).collect()}
    assert got == {("cars.class", " gt", 2, "GT"), ("cars.class", "ÉLAN ", 1, "Élan"), ("cars.class", "sport", 1, None), ("cars.class", "elan", 1, None)}
    copy = Counter(tuple(r) for r in spark.read.parquet(f"{tmp_path}/cars").collect())
    assert copy == Counter([("a", "GT"), ("b", "GT"), ("c", "Élan"), ("d", "sport"), ("e", None), ("f", "elan"), ("b", "GT")])
    assert spark.read.parquet(f"{tmp_path}/bicycle").count() == 0


def test_reach_from_monthly_sketches(spark, tmp_path):
    rng = random.Random(6)
    rooms = [(1, 1, None), (2, 2, None), (3, 77, None), (4, None, None)]
    bookings = [(i, rng.choice([None, 9_999, *range(3_000)]), rng.choice([None, 1, 1, 1, 2, 3, 4]), datetime.date(2023, 1, 1) + datetime.timedelta(rng.randint(0, 700)), None) for i in range(30_000)]
    bookings += [(0, 5, 2, datetime.date(2025, 6, 30), None)]
    source = {
        "booking": spark.createDataFrame(bookings, SCHEMAS["booking"]),
        "guest": spark.createDataFrame([(i, "x", None, None) for i in range(3_000)], SCHEMAS["guest"]),
        "room": spark.createDataFrame(rooms, SCHEMAS["room"]),
        "hotel": spark.createDataFrame([(1, "a"), (2, "b"), (3, "c")], SCHEMAS["hotel"]),
    }
    months = defaultdict(set)
    for _, guest, room, day, _ in bookings:
        if guest is not None and guest < 3_000 and room in (1, 2):
            months[room, day.year * 12 + day.month - 1].add(guest)
    got = {(r["id_hotel"], r["month"].year * 12 + r["month"].month - 1): r for r in hotel_reach(spark, source, f"{tmp_path}/reach").collect()}
    assert set(got) == set(months)
    for (hotel, month), guests in months.items():
        year = set().union(*(months.get((hotel, m), ()) for m in range(month - 11, month + 1)))
        for found, exact in ((got[hotel, month]["month_guests"], len(guests)), (got[hotel, month]["year_guests"], len(year))):
            assert abs(found - exact) <= max(1, 0.05 * exact)
    between = guests_between(spark.read.parquet(f"{tmp_path}/reach"), datetime.date(2023, 3, 9), datetime.date(2023, 5, 2))
    exact = {h: len(set().union(*(months[h, 2023 * 12 + m] for m in (2, 3, 4)))) for h in (1, 2)}
    assert {r["id_hotel"]: abs(r["guests"] - exact[r["id_hotel"]]) <= 0.05 * exact[r["id_hotel"]] for r in between.collect()} == {1: True, 2: True}
