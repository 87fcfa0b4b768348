"""Vehicle catalogue: a supertype table and one table per kind, linked by model.

Tables: ``vehicle(maker, model, type)``, ``car(model, horsepower, engine_capacity,
price)``, ``motorcycle(model, horsepower, engine_capacity, price, type)`` and
``bicycle(model, gear_count, price)``.

Every bound is applied to the kind table before it meets ``vehicle``, so the joins
only see qualifying models and the Parquet scans receive the bounds as pushed
filters. The catalogue branches are concatenated with ``unionByName`` (a narrow
operation) and joined to ``vehicle`` once.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabula.functions import typed_null
from tabula.operators.fronts import unbeaten
from tabula.sources import Source, open_tables

CAR_BOUNDS = {"hp_over": 150, "capacity_under": 3.0, "price_under": 35000}
MOTORCYCLE_BOUNDS = {"hp_over": 150, "capacity_under": 1.5, "price_under": 20000}
BICYCLE_BOUNDS = {"gears_over": 18, "price_under": 4000}


def sport_motorcycles(
    spark: SparkSession,
    source: Source,
    kind: str = "Sport",
    hp_over: int = 150,
    price_under: int = 20000,
) -> DataFrame:
    """Maker and model of motorcycles of ``kind`` with more than ``hp_over`` horsepower
    and a price below ``price_under``, listed as motorcycles in ``vehicle``; strongest first."""
    t = open_tables(spark, source)
    bikes = t["motorcycle"].where(
        (F.col("type") == kind) & (F.col("horsepower") > hp_over) & (F.col("price") < price_under)
    ).select("model", "horsepower")
    listed = t["vehicle"].where(F.col("type") == "Motorcycle").select("maker", "model")
    return (
        listed.join(bikes, "model")
        .orderBy(F.col("horsepower").desc(), "model")
        .select("maker", "model")
    )


def vehicle_catalog(
    spark: SparkSession,
    source: Source,
    car_bounds: dict | None = None,
    motorcycle_bounds: dict | None = None,
    bicycle_bounds: dict | None = None,
) -> DataFrame:
    """One list of qualifying cars, motorcycles and bicycles, each tagged with its kind.

    Bicycles have no horsepower or engine capacity; those columns are typed NULLs and
    sort after every powered vehicle.
    """
    cb = {**CAR_BOUNDS, **(car_bounds or {})}
    mb = {**MOTORCYCLE_BOUNDS, **(motorcycle_bounds or {})}
    bb = {**BICYCLE_BOUNDS, **(bicycle_bounds or {})}
    t = open_tables(spark, source)

    def powered(table: str, bounds: dict, label: str) -> DataFrame:
        return t[table].where(
            (F.col("horsepower") > bounds["hp_over"])
            & (F.col("engine_capacity") < F.lit(Decimal(str(bounds["capacity_under"]))))
            & (F.col("price") < bounds["price_under"])
        ).select("model", "horsepower", "engine_capacity", F.lit(label).alias("type"))

    bicycles = t["bicycle"].where(
        (F.col("gear_count") > bb["gears_over"]) & (F.col("price") < bb["price_under"])
    ).select(
        "model",
        typed_null("int").alias("horsepower"),
        typed_null("decimal(4,2)").alias("engine_capacity"),
        F.lit("Bicycle").alias("type"),
    )
    branches = (
        powered("car", cb, "Car")
        .unionByName(powered("motorcycle", mb, "Motorcycle"))
        .unionByName(bicycles)
    )
    makers = t["vehicle"].select("maker", "model")
    return (
        makers.join(branches, "model")
        .orderBy(F.col("horsepower").desc_nulls_last(), "model", "type")
        .select("maker", "model", "horsepower", "engine_capacity", "type")
    )


def unbeaten_vehicles(spark: SparkSession, source: Source) -> DataFrame:
    """Offers worth a look whatever the budget: none of their kind is as good in every figure and better in one.

    Cars and motorcycles compare by power (more is better), engine capacity and price (less is
    better), bicycles by gears and price. Offers that lack a compared figure or name no vehicle
    are left out and beat nothing. Equal figures don't beat each other; an offer entered twice
    is listed once.
    """
    t = open_tables(spark, source)
    figures = {"Car": ("car", "horsepower"), "Motorcycle": ("motorcycle", "horsepower"), "Bicycle": ("bicycle", "gear_count")}
    offers = None
    for kind, (table, strength) in figures.items():
        capacity = F.col("engine_capacity") if strength == "horsepower" else F.lit(0).cast("decimal(4,2)")
        some = t[table].select(F.lit(kind).alias("type"), "model", F.col(strength).alias("strength"), capacity.alias("capacity"), "price")
        offers = some if offers is None else offers.unionByName(some)
    listed = t["vehicle"].select("maker", "model")
    offers = offers.dropna().join(listed, "model")
    front = unbeaten(offers, "type", "strength", "capacity", "price")
    powered = F.col("type") != "Bicycle"
    return (
        offers.join(front, ["type", "strength", "capacity", "price"])
        .select(
            "type",
            "maker",
            "model",
            F.when(powered, F.col("strength")).alias("horsepower"),
            F.when(powered, F.col("capacity")).alias("engine_capacity"),
            F.when(~powered, F.col("strength")).alias("gear_count"),
            "price",
        )
        .distinct()
    )


# --------------------------------------------------------------------------- DuckDB statements of the same results

VEHICLE_CATALOG_SQL = """
SELECT v.maker, a.model, a.horsepower, a.engine_capacity, a.type
FROM (
  SELECT model, horsepower, engine_capacity, 'Car' AS type FROM car
  WHERE horsepower > 150 AND engine_capacity < 3.0 AND price < 35000
  UNION ALL
  SELECT model, horsepower, engine_capacity, 'Motorcycle' AS type FROM motorcycle
  WHERE horsepower > 150 AND engine_capacity < 1.5 AND price < 20000
  UNION ALL
  SELECT model, CAST(NULL AS INTEGER), CAST(NULL AS DECIMAL(4,2)), 'Bicycle' AS type FROM bicycle
  WHERE gear_count > 18 AND price < 4000
) a JOIN vehicle v ON v.model = a.model
ORDER BY a.horsepower DESC NULLS LAST, a.model, a.type
"""

UNBEATEN_VEHICLES_SQL = """
WITH offers AS (
  SELECT 'Car' AS type, model, horsepower, engine_capacity, CAST(NULL AS INTEGER) AS gear_count, price FROM car
  WHERE horsepower IS NOT NULL AND engine_capacity IS NOT NULL AND price IS NOT NULL
  UNION SELECT 'Motorcycle', model, horsepower, engine_capacity, NULL, price FROM motorcycle
  WHERE horsepower IS NOT NULL AND engine_capacity IS NOT NULL AND price IS NOT NULL
  UNION SELECT 'Bicycle', model, NULL, NULL, gear_count, price FROM bicycle
  WHERE gear_count IS NOT NULL AND price IS NOT NULL
), listed AS (
  SELECT offers.type, maker, model, horsepower, engine_capacity, gear_count, price,
         coalesce(horsepower, gear_count) AS strength, coalesce(engine_capacity, 0) AS capacity
  FROM offers JOIN vehicle v USING (model)
)
SELECT DISTINCT type, maker, model, horsepower, engine_capacity, gear_count, price FROM listed a
WHERE NOT EXISTS (
  SELECT 1 FROM listed b
  WHERE b.type = a.type AND b.strength >= a.strength AND b.capacity <= a.capacity AND b.price <= a.price
    AND (b.strength > a.strength OR b.capacity < a.capacity OR b.price < a.price)
)
"""
