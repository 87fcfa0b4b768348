"""Randomised checks against brute-force Python versions of the same reports."""

from collections import defaultdict
from decimal import Decimal
from fractions import Fraction

from fixtures import frames
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tabula.plans import hotels, racing

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))

names = st.sampled_from(["a", "b", "c", "d", "e", "f", "A", "a ", "ж"])
classes = st.one_of(st.none(), st.sampled_from(["K", "L", "M", "k"]))
positions = st.one_of(st.none(), st.integers(min_value=1, max_value=6))


@st.composite
def race_tables(draw):
    car_names = draw(st.lists(names, min_size=1, max_size=7, unique=True))
    cars = [(n, draw(classes)) for n in car_names]
    results = draw(st.lists(st.tuples(names, st.sampled_from(["R1", "R2", "R3"]), positions), max_size=30))
    known = [("K", "X"), ("L", "Y"), ("M", None)]
    return {"cars": cars, "results": results, "classes": known}


def car_means(tables):
    cls = dict(tables["cars"])
    runs, finishes = defaultdict(int), defaultdict(list)
    for car, _, pos in tables["results"]:
        if car in cls:
            runs[car] += 1
            if pos is not None:
                finishes[car].append(pos)
    return {c: (cls[c], runs[c], Fraction(sum(finishes[c]), len(finishes[c])) if finishes[c] else None)
            for c in runs}


def rank_key(mean):
    return (mean is None, mean if mean is not None else 0)


@SETTINGS
@given(race_tables())
def test_best_car_per_class_matches_brute_force(spark, tables):
    stats = car_means(tables)
    by_class = defaultdict(list)
    for car, (cls, n, mean) in stats.items():
        by_class[cls].append((car, n, mean))
    expected = set()
    for cls, members in by_class.items():
        best = min(rank_key(m) for _, _, m in members)
        for car, n, mean in members:
            if rank_key(mean) == best:
                expected.add((car, cls, None if mean is None else round(float(mean), 4), n))
    got = {tuple(r) for r in racing.best_car_per_class(spark, frames(spark, tables)).collect()}
    assert got == expected


@SETTINGS
@given(race_tables())
def test_overall_winner_is_a_class_winner_and_partitioning_does_not_matter(spark, tables):
    src = frames(spark, tables)
    overall = [tuple(r)[:4] for r in racing.best_car_overall(spark, src).collect()]
    per_class = {tuple(r) for r in racing.best_car_per_class(spark, src).collect()}
    assert len(overall) <= 1
    assert set(overall) <= per_class
    spread = {k: v.repartition(3) for k, v in src.items()}
    again = {tuple(r) for r in racing.best_car_per_class(spark, spread).collect()}
    assert again == per_class


@SETTINGS
@given(race_tables())
def test_cars_beating_class_average_matches_brute_force(spark, tables):
    stats = car_means(tables)
    known = {c for c, _ in tables["classes"]}
    size = defaultdict(set)
    for name, cls in tables["cars"]:
        size[cls].add(name)
    pooled = defaultdict(list)
    cls_of = dict(tables["cars"])
    for car, _, pos in tables["results"]:
        if car in cls_of and cls_of[car] in known and pos is not None:
            pooled[cls_of[car]].append(pos)
    expected = set()
    for car, (cls, n, mean) in stats.items():
        if cls in known and len(size[cls]) >= 2 and mean is not None and pooled[cls]:
            if mean < Fraction(sum(pooled[cls]), len(pooled[cls])):
                expected.add(car)
    got = {r.car_name for r in racing.cars_beating_class_average(spark, frames(spark, tables)).collect()}
    assert got == expected


prices = st.one_of(st.none(), st.decimals(min_value=100, max_value=400, places=2, allow_nan=False))


@st.composite
def hotel_tables(draw):
    hotels_ = [(i, draw(st.sampled_from(["Alder", "Birch", "ALDER", None]))) for i in range(1, 5)]
    rooms = [(10 + i, draw(st.one_of(st.none(), st.integers(1, 5))), draw(prices)) for i in range(8)]
    return {"hotel": hotels_, "room": rooms}


@SETTINGS
@given(hotel_tables())
def test_hotel_tiers_match_exact_means(spark, tables):
    per = defaultdict(list)
    count = defaultdict(int)
    for _, h, p in tables["room"]:
        count[h] += 1
        if p is not None:
            per[h].append(p)
    expected = {}
    for h, _ in tables["hotel"]:
        if count[h]:
            mean = sum(per[h], Decimal(0)) / len(per[h]) if per[h] else None
            tier = "Дорогой" if mean is None or mean > 300 else ("Дешевый" if mean < 175 else "Средний")
            expected[h] = tier
    got = {r.id_hotel: r.hotel_category for r in hotels.hotel_price_tiers(spark, frames(spark, tables)).collect()}
    assert got == expected
