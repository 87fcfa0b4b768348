"""Small hand-made tables whose expected report rows were worked out by hand.

All names, e-mail addresses and phone numbers here are made up for the tests.
"""

from __future__ import annotations

import datetime
from decimal import Decimal as D

from tabula.sources import schema_of


def frames(spark, rows_by_table: dict[str, list[tuple]]):
    return {name: spark.createDataFrame(rows, schema_of(name)) for name, rows in rows_by_table.items()}


def d(text: str) -> datetime.date:
    return datetime.date.fromisoformat(text)


# A2, A3, A4, M5, B2 and B3 each sit exactly on one strict bound. M2 passes the sport
# listing but sits on the catalogue's capacity bound. M4 is a motorcycle whose
# vehicle row says Car: the sport listing drops it, the catalogue keeps it.
VEHICLES = {
    "vehicle": [
        ("Arden", "A1", "Car"), ("Arden", "A2", "Car"), ("Borel", "A3", "Car"), ("Borel", "A4", "Car"),
        ("Corvo", "M1", "Motorcycle"), ("Corvo", "M2", "Motorcycle"), ("Dray", "M3", "Motorcycle"),
        ("Dray", "M4", "Car"), ("Dray", "M5", "Motorcycle"), ("Elm", "B1", "Bicycle"),
        ("Elm", "B2", "Bicycle"), ("Elm", "B3", "Bicycle"),
    ],
    "car": [
        ("A1", 180, D("2.50"), D("30000.00")), ("A2", 150, D("2.00"), D("20000.00")),
        ("A3", 200, D("3.00"), D("30000.00")), ("A4", 200, D("2.00"), D("35000.00")),
    ],
    "motorcycle": [
        ("M1", 200, D("1.00"), D("18000.00"), "Sport"), ("M2", 160, D("1.50"), D("19999.99"), "Sport"),
        ("M3", 170, D("1.20"), D("15000.00"), "Touring"), ("M4", 190, D("0.90"), D("12000.00"), "Sport"),
        ("M5", 210, D("1.00"), D("20000.00"), "Sport"),
    ],
    "bicycle": [("B1", 21, D("900.00")), ("B2", 18, D("500.00")), ("B3", 24, D("4000.00"))],
}

# r1 and r2 tie inside a class. g1 and t1 tie overall and the name decides. GT and
# Rally tie on the mean of means while a pooled mean would pick Rally alone. t2 beats
# its class's pooled mean but not its mean of means; v1 equals its class mean. v3
# averages exactly 3.0. x1 has no class, s2 no results, v2 one NULL position.
RACING = {
    "classes": [("GT", "Italy"), ("Rally", "Finland"), ("Solo", "Japan"), ("Truck", "USA"), ("Van", "Spain")],
    "cars": [
        ("g1", "GT"), ("g2", "GT"), ("r1", "Rally"), ("r2", "Rally"), ("s1", "Solo"), ("s2", "Solo"),
        ("t1", "Truck"), ("t2", "Truck"), ("t3", "Truck"), ("v1", "Van"), ("v2", "Van"), ("v3", "Van"),
        ("x1", None),
    ],
    "results": [
        ("g1", "R1", 1), ("g2", "R1", 3), ("g2", "R2", 3), ("g2", "R3", 3), ("r1", "R1", 1), ("r1", "R2", 3),
        ("r2", "R1", 2), ("s1", "R1", 4), ("t1", "R1", 1), ("t2", "R1", 4), ("t2", "R2", 4), ("t2", "R3", 5),
        ("t3", "R1", 6), ("t3", "R2", 6), ("t3", "R3", 6), ("t3", "R4", 6), ("v1", "R1", 4), ("v2", "R1", 5),
        ("v2", "R2", None), ("v3", "R1", 3), ("x1", "R1", 2),
    ],
}

# Hotels 1-4 average 174.99, 175, 300 and 300.01. Hotels 1 and 5 share a name. Cy
# spends exactly 500 and has a zero-night stay. Ana mostly stays mid-tier but ranks
# top-tier. Di has exactly two bookings and ranks top-tier through a NULL price. Ed
# has no bookings. Two-night stays cross a leap day.
HOTELS = {
    "hotel": [(1, "Alder"), (2, "Birch"), (3, "Cedar"), (4, "Dune"), (5, "Alder"), (6, "Fjord")],
    "room": [
        (10, 1, D("174.99")), (20, 2, D("150.00")), (21, 2, D("200.00")), (30, 3, D("300.00")),
        (40, 4, D("300.01")), (50, 5, D("50.00")), (60, 6, None),
    ],
    "guest": [
        (1, "Ana", "ana@example.com", "555-1"), (2, "Bo", "bo@example.com", "555-2"),
        (3, "Cy", "cy@example.com", "555-3"), (4, "Di", "di@example.com", "555-4"),
        (5, "Ed", "ed@example.com", "555-5"), (6, "Flo", "flo@example.com", "555-6"),
    ],
    "booking": [
        (1, 1, 20, d("2024-02-28"), d("2024-03-01")), (2, 1, 21, d("2024-02-28"), d("2024-02-29")),
        (3, 1, 40, d("2024-02-28"), d("2024-02-29")), (4, 2, 10, d("2024-02-28"), d("2024-03-01")),
        (5, 2, 50, d("2024-02-28"), d("2024-03-01")), (6, 2, 50, d("2024-02-28"), d("2024-03-01")),
        (7, 3, 30, d("2024-02-28"), d("2024-02-29")), (8, 3, 20, d("2024-02-28"), d("2024-02-29")),
        (9, 3, 50, d("2024-02-28"), d("2024-02-29")), (10, 3, 50, d("2024-02-28"), d("2024-02-28")),
        (11, 4, 60, d("2024-02-28"), d("2024-02-29")), (12, 4, 50, d("2024-02-28"), d("2024-02-29")),
        (13, 6, 20, d("2024-02-28"), d("2024-02-29")),
    ],
}

# Hal roots a second tree. Mia has two direct and three total reports, and three
# tasks with two names. Ike has the manager role but no reports. Joy has no
# department or role. Ops has no projects.
ORGANISATION = {
    "employees": [
        (1, "Noa", None, 1, 2), (2, "Mia", 1, 1, 1), (3, "Lev", 2, 2, 1), (4, "Kai", 3, 2, 3),
        (5, "Joy", 1, None, None), (6, "Ike", 2, 1, 1), (7, "Hal", None, 2, 1), (8, "Gus", 7, 2, 3),
    ],
    "departments": [(1, "Sales"), (2, "Ops")],
    "roles": [(1, "Manager"), (2, "Director"), (3, "Analyst")],
    "projects": [("Beta", 1), ("Alpha", 1), ("Alpha", 1)],
    "tasks": [(1, "Review", 2), (2, "Review", 2), (3, "Audit", 2), (4, "Deploy", 4), (5, "Spare", None)],
}


def chain(depth: int, start: int = 1) -> list[tuple]:
    """Employees start..start+depth-1, each managed by the previous one."""
    rows = [(start, f"E{start}", None, 1, 1)]
    rows += [(i, f"E{i}", i - 1, 1, 1) for i in range(start + 1, start + depth)]
    return rows
