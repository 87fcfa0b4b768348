"""The results feed: repeats, rejected rows, restarts and a batch that runs twice."""

import glob
import os
from collections import defaultdict

from tabula.sources import schema_of
from tabula.streaming import race_board, race_results_feed, start_results_feed, stored_results

CARS = [("Kite", "GT"), ("Älva", "GT"), ("Elk", None)]
FIRST = [("Kite", "R1", 1), ("Kite", "R1", 1), ("Älva", "R1", 1), ("kite", "R1", 2), ("Elk", "R1", None), ("Elk", "R2", 3)]
SECOND = [("Kite", "R1", 1), ("Elk", "R1", None), ("Kite", "R1", 2), ("kite", "R1", 2), ("Ghost", "R3", 1), (None, "R3", None)]


def expected_board(rows):
    races = defaultdict(list)
    for row in set(rows):
        races[row[1]].append(row)
    names = {c[0] for c in CARS}
    board = set()
    for race, some in races.items():
        valid = [r for r in some if r[0] in names]
        winners = ", ".join(sorted({r[0] for r in valid if r[2] == 1})) or None
        board.add((race, len(valid), sum(r[2] is not None for r in valid), winners, len(some) - len(valid)))
    return board


def test_results_are_stored_once_across_restarts(spark, tmp_path):
    incoming, feed = f"{tmp_path}/in", f"{tmp_path}/feed"
    cars = spark.createDataFrame(CARS, schema_of("cars"))

    def deliver(rows):
        spark.createDataFrame(rows, schema_of("results")).repartition(2).write.mode("append").parquet(incoming)
        start_results_feed(spark, incoming, cars, feed).awaitTermination()
        tables = [stored_results(spark, feed, t) for t in ("accepted", "rejected")]
        return {tuple(r) for r in race_board(*tables).collect()}, sum(t.count() for t in tables)

    assert deliver(FIRST) == (expected_board(FIRST), len(set(FIRST)))
    assert deliver(SECOND) == (expected_board(FIRST + SECOND), len({*FIRST, *SECOND}))
    # As if the last start had failed after writing its results: without its commit the batch runs again.
    last = max(glob.glob(f"{feed}/_progress/commits/[0-9]*"), key=lambda p: int(os.path.basename(p)))
    os.remove(last)
    for crc in glob.glob(f"{feed}/_progress/commits/.*.crc"):
        os.remove(crc)
    assert deliver(FIRST) == (expected_board(FIRST + SECOND), len({*FIRST, *SECOND}))


def test_board_of_a_table_folder(spark, tmp_path):
    spark.createDataFrame(CARS, schema_of("cars")).write.parquet(f"{tmp_path}/cars.parquet")
    spark.createDataFrame(FIRST, schema_of("results")).write.parquet(f"{tmp_path}/results.parquet")
    board = race_results_feed(spark, str(tmp_path))
    assert board.dtypes == [("race", "string"), ("entries", "bigint"), ("finishers", "bigint"), ("winners", "string"), ("rejected", "bigint")]
    assert {tuple(r) for r in board.collect()} == expected_board(FIRST)


def test_state_lies_on_disk(spark, tmp_path):
    """The feed's state must not fill the executors' memory; the session's own setting stays as it was."""
    name = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(name)
    spark.createDataFrame([("a", "r1", 1)], "car string, race string, position int").write.parquet(f"{tmp_path}/results.parquet")
    spark.createDataFrame([("a", None)], "name string, class string").write.parquet(f"{tmp_path}/cars.parquet")
    assert race_results_feed(spark, str(tmp_path), f"{tmp_path}/feed").count() == 1
    assert "RocksDBStateStoreProvider" in (tmp_path / "feed/_progress/offsets/0").read_text()
    assert spark.conf.get(name) == before
