"""The analyses on small hand-made tables: ties, exact bounds, NULLs, shared names."""

from decimal import Decimal as D

import pytest
from fixtures import HOTELS, ORGANISATION, RACING, VEHICLES, frames

from tabula.plans import hotels, organisation, racing, vehicles


def rows(df):
    return [tuple(r) for r in df.collect()]


def as_set(df):
    return sorted(rows(df), key=repr)


# --------------------------------------------------------------------------- vehicles


def test_sport_motorcycles_order_and_bounds(spark):
    src = frames(spark, VEHICLES)
    assert rows(vehicles.sport_motorcycles(spark, src)) == [("Corvo", "M1"), ("Corvo", "M2")]


def test_vehicle_catalog_order_bounds_and_padding(spark):
    src = frames(spark, VEHICLES)
    df = vehicles.vehicle_catalog(spark, src)
    assert rows(df) == [
        ("Corvo", "M1", 200, D("1.00"), "Motorcycle"),
        ("Dray", "M4", 190, D("0.90"), "Motorcycle"),
        ("Arden", "A1", 180, D("2.50"), "Car"),
        ("Dray", "M3", 170, D("1.20"), "Motorcycle"),
        ("Elm", "B1", None, None, "Bicycle"),
    ]
    assert df.schema["engine_capacity"].dataType.simpleString() == "decimal(4,2)"
    assert df.schema["horsepower"].dataType.simpleString() == "int"


# --------------------------------------------------------------------------- racing


def test_best_car_per_class_keeps_ties_and_unknown_classes(spark):
    src = frames(spark, RACING)
    assert rows(racing.best_car_per_class(spark, src)) == [
        ("g1", "GT", 1.0, 1),
        ("t1", "Truck", 1.0, 1),
        ("r1", "Rally", 2.0, 2),
        ("r2", "Rally", 2.0, 1),
        ("x1", None, 2.0, 1),
        ("v3", "Van", 3.0, 1),
        ("s1", "Solo", 4.0, 1),
    ]


def test_best_car_overall_name_breaks_tie(spark):
    src = frames(spark, RACING)
    assert rows(racing.best_car_overall(spark, src)) == [("g1", "GT", 1.0, 1, "Italy")]


def test_cars_in_best_classes_uses_mean_of_means(spark):
    src = frames(spark, RACING)
    assert rows(racing.cars_in_best_classes(spark, src)) == [
        ("g1", "GT", 1.0, 1, "Italy", 4),
        ("g2", "GT", 3.0, 3, "Italy", 4),
        ("r1", "Rally", 2.0, 2, "Finland", 3),
        ("r2", "Rally", 2.0, 1, "Finland", 3),
    ]


def test_cars_beating_class_average_uses_pooled_mean(spark):
    src = frames(spark, RACING)
    assert rows(racing.cars_beating_class_average(spark, src)) == [
        ("g1", "GT", 1.0, 1, "Italy"),
        ("t1", "Truck", 1.0, 1, "USA"),
        ("t2", "Truck", 4.3333, 3, "USA"),
        ("v3", "Van", 3.0, 1, "Spain"),
    ]


def test_classes_with_most_low_finishers(spark):
    src = frames(spark, RACING)
    assert rows(racing.classes_with_most_low_finishers(spark, src)) == [
        ("t1", "Truck", 1.0, 1, "USA", 7, 2),
        ("t2", "Truck", 4.3333, 3, "USA", 7, 2),
        ("t3", "Truck", 6.0, 4, "USA", 7, 2),
        ("v1", "Van", 4.0, 1, "Spain", 3, 2),
        ("v2", "Van", 5.0, 2, "Spain", 3, 2),
        ("v3", "Van", 3.0, 1, "Spain", 3, 2),
    ]


def test_no_low_finisher_gives_empty_result(spark):
    tables = dict(RACING, results=[r for r in RACING["results"] if r[2] is not None and r[2] <= 3])
    src = frames(spark, tables)
    assert rows(racing.classes_with_most_low_finishers(spark, src)) == []


def test_all_null_class_wins_only_when_whole_class_is_null(spark):
    tables = {
        "cars": [("a", "K"), ("b", "K"), ("c", "L"), ("d", "L")],
        "results": [("a", "1", None), ("b", "1", None), ("c", "1", None), ("d", "1", 2)],
    }
    src = frames(spark, tables)
    assert as_set(racing.best_car_per_class(spark, src)) == sorted(
        [("a", "K", None, 1), ("b", "K", None, 1), ("d", "L", 2.0, 1)], key=repr
    )


def test_means_differing_past_fourth_decimal_do_not_tie(spark):
    # a: 10001 / 10000 = 1.0001; b: 1 + 1/10001 rounds to the same 1.0001 but is lower.
    results = [("a", f"r{i}", 1) for i in range(9999)] + [("a", "x", 2)]
    results += [("b", f"r{i}", 1) for i in range(10000)] + [("b", "x", 2)]
    src = frames(spark, {"cars": [("a", "K"), ("b", "K")], "results": results})
    assert rows(racing.best_car_per_class(spark, src)) == [("b", "K", 1.0001, 10001)]


def test_min_cars_counts_unraced_cars(spark):
    tables = {
        "classes": [("K", "X")],
        "cars": [("a", "K"), ("b", "K"), ("c", "K")],
        "results": [("a", "1", 1), ("b", "1", 3)],
    }
    src = frames(spark, tables)
    assert rows(racing.cars_beating_class_average(spark, src, min_cars=3)) == [("a", "K", 1.0, 1, "X")]


# --------------------------------------------------------------------------- hotels


def test_repeat_guests_counts_hotel_names(spark):
    src = frames(spark, HOTELS)
    assert rows(hotels.repeat_guests(spark, src)) == [
        ("Cy", "cy@example.com", "555-3", 4, "Alder, Birch, Cedar", 0.75),
        ("Ana", "ana@example.com", "555-1", 3, "Birch, Dune", 1.3333),
    ]


def test_high_spend_guests_counts_hotel_keys_and_strict_spend(spark):
    src = frames(spark, HOTELS)
    df = hotels.high_spend_guests(spark, src)
    assert rows(df) == [(2, "Bo", 3, D("549.98"), 2), (1, "Ana", 3, D("800.01"), 2)]
    assert df.schema["total_spent"].dataType.simpleString() == "decimal(38,2)"


def test_guest_hotel_preference_uses_highest_tier(spark):
    src = frames(spark, HOTELS)
    got = rows(hotels.guest_hotel_preference(spark, src))
    assert got == [
        (2, "Bo", "Дешевый", "Alder"),
        (3, "Cy", "Средний", "Alder, Birch, Cedar"),
        (6, "Flo", "Средний", "Birch"),
        (1, "Ana", "Дорогой", "Birch, Dune"),
        (4, "Di", "Дорогой", "Alder, Fjord"),
    ]


def test_hotel_price_tiers_bounds_are_mid(spark):
    src = frames(spark, HOTELS)
    got = {r[0]: r[4] for r in rows(hotels.hotel_price_tiers(spark, src))}
    assert got == {1: "Дешевый", 2: "Средний", 3: "Средний", 4: "Дорогой", 5: "Дешевый", 6: "Дорогой"}


def test_round_half_up_rounds_away_from_zero(spark):
    tables = {"room": [(1, 1, D("100.00")), (2, 1, D("100.01")), (3, 2, D("100.00")), (4, 2, D("100.00")),
                       (5, 2, D("100.01")), (6, 3, None)]}
    src = frames(spark, tables)
    got = dict(rows(hotels.round_half_up_prices(spark, src)))
    assert got == {1: D("100.01"), 2: D("100.00"), 3: None}


def test_duplicate_guests_match_exact_name_and_email(spark):
    # Made-up guests: 1 and 4 share name and e-mail; 2 differs only by case; 5 has no e-mail.
    tables = {"guest": [(1, "Ana", "ana@example.com", None), (2, "Ana", "ANA@example.com", None),
                        (3, "Bo", "bo@example.com", None), (4, "Ana", "ana@example.com", "555"),
                        (5, "Bo", None, None), (6, "Bo", None, None), (7, "Ana", "ana@example.com", None)]}
    src = frames(spark, tables)
    assert rows(hotels.duplicate_guests(spark, src)) == [("Ana", "ana@example.com", 3, 1, 7)]


def test_days_between_counts_leap_day_and_negative(spark):
    tables = {"booking": [(1, 1, 1, HOTELS["booking"][0][3], HOTELS["booking"][0][4]),
                          (2, 1, 1, HOTELS["booking"][0][4], HOTELS["booking"][0][3]),
                          (3, 1, 1, HOTELS["booking"][0][3], None)]}
    src = frames(spark, tables)
    assert dict(rows(hotels.days_between(spark, src))) == {1: 2, 2: -2, 3: None}


# --------------------------------------------------------------------------- organisation


ROSTER = [
    (6, "Ike", 2, "Sales", "Manager", "Alpha, Beta", None),
    (5, "Joy", 1, None, None, None, None),
    (4, "Kai", 3, "Ops", "Analyst", None, "Deploy"),
    (3, "Lev", 2, "Ops", "Manager", None, None),
    (2, "Mia", 1, "Sales", "Manager", "Alpha, Beta", "Audit, Review"),
    (1, "Noa", None, "Sales", "Director", "Alpha, Beta", None),
]


def test_org_roster_includes_root_and_excludes_other_trees(spark):
    src = frames(spark, ORGANISATION)
    assert rows(organisation.org_roster(spark, src)) == ROSTER


def test_org_workload_counts_tasks_and_direct_reports(spark):
    src = frames(spark, ORGANISATION)
    extra = {6: (0, 0), 5: (0, 0), 4: (1, 0), 3: (0, 1), 2: (3, 2), 1: (0, 2)}
    assert rows(organisation.org_workload(spark, src)) == [r + extra[r[0]] for r in ROSTER]


def test_managers_with_reports_counts_all_depths_in_every_tree(spark):
    src = frames(spark, ORGANISATION)
    assert rows(organisation.managers_with_reports(spark, src)) == [
        (2, "Mia", 1, "Sales", "Manager", "Alpha, Beta", "Audit, Review", 3),
        (3, "Lev", 2, "Ops", "Manager", None, None, 1),
        (7, "Hal", None, "Ops", "Manager", None, None, 1),
    ]


def test_missing_root_gives_empty_roster(spark):
    src = frames(spark, ORGANISATION)
    assert rows(organisation.org_roster(spark, src, root_id=99)) == []
    assert rows(organisation.subtree(spark, src, root_id=99)) == []


@pytest.mark.parametrize(
    "fn",
    [
        hotels.repeat_guests,
        hotels.high_spend_guests,
        hotels.guest_hotel_preference,
        racing.best_car_per_class,
        racing.cars_in_best_classes,
        racing.classes_with_most_low_finishers,
        organisation.org_workload,
        organisation.managers_with_reports,
    ],
)
def test_empty_tables_give_empty_results(spark, fn):
    src = frames(spark, {name: [] for name in list(RACING) + list(HOTELS) + list(ORGANISATION)})
    df = fn(spark, src)
    assert df.count() == 0 and len(df.columns) > 0


def test_names_sort_by_code_point_or_by_a_collation(spark):
    names = ["Ёж", "Жук", "Ель", "арка", "Яма"]
    tables = dict(ORGANISATION)
    tables["employees"] = [(1, "Boss", None, 1, 1)] + [(i + 2, n, 1, 1, 3) for i, n in enumerate(names)]
    tables["tasks"] = [(i, n, 1) for i, n in enumerate(names)]
    src = frames(spark, tables)
    binary = rows(organisation.org_roster(spark, src))
    assert [r[1] for r in binary] == ["Boss", "Ёж", "Ель", "Жук", "Яма", "арка"]
    assert binary[0][6] == "Ёж, Ель, Жук, Яма, арка"
    ordered = rows(organisation.org_roster(spark, src, collation="UNICODE"))
    assert [r[1] for r in ordered] == ["Boss", "арка", "Ёж", "Ель", "Жук", "Яма"]
    assert ordered[0][6] == "арка, Ёж, Ель, Жук, Яма"


def test_tier_bounds_and_labels_are_parameters(spark):
    src = frames(spark, HOTELS)
    got = rows(hotels.guest_hotel_preference(spark, src, bounds=(100, 200), labels=("low", "mid", "high")))
    assert {r[0]: r[2] for r in got} == {1: "high", 2: "mid", 3: "high", 4: "high", 6: "mid"}
