"""Which room each stay gets: clearing up rooms that were booked twice.

Tables: ``booking(id_booking, id_customer, id_room, check_in_date, check_out_date)`` and
``room(id_room, id_hotel, price)``.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabula.session import spread
from tabula.sources import Source, open_tables

GIVEN = "id_booking long, booked_room long, given_room long"


class _Desk:
    """Hands out the rooms of one group to stays in order of arrival."""

    def __init__(self, rooms: list[int]):
        self.free = set(rooms)
        self.lowest = sorted(self.free)  # a heap of every free room, and of some taken since
        self.listed = set(self.free)  # the rooms in that heap
        self.leaving: list[tuple] = []  # (departure, booking's number), first to leave on top
        self.longest: list[tuple] = []  # the same stays, last to leave on top
        self.inside: dict[int, tuple] = {}  # number -> (booking, booked room, given room)
        self.arrived = 0

    def left_by(self, day: int) -> Iterator[tuple]:
        """Stays that have left by ``day``; their rooms are free again."""
        while self.leaving and self.leaving[0][0] <= day:
            stay = self.inside.pop(heapq.heappop(self.leaving)[1], None)
            if stay:
                self._vacate(stay[2])
                yield stay

    def _vacate(self, room: int) -> None:
        self.free.add(room)
        if room not in self.listed:
            self.listed.add(room)
            heapq.heappush(self.lowest, room)

    def _lowest_free(self) -> int:
        while True:
            room = heapq.heappop(self.lowest)
            self.listed.remove(room)
            if room in self.free:
                return room

    def arrive(self, booking: int, booked: int, departure: int) -> Iterator[tuple]:
        """Give the stay a room. If all are taken, whoever would leave last is turned away."""
        if self.free:
            room = booked if booked in self.free else self._lowest_free()
            self.free.remove(room)
        else:
            while self.longest[0][1] not in self.inside:
                heapq.heappop(self.longest)
            last, number = self.longest[0]
            if -last <= departure:
                yield booking, booked, None
                return
            heapq.heappop(self.longest)
            turned_away = self.inside.pop(number)
            room = turned_away[2]
            yield turned_away[0], turned_away[1], None
        self.arrived += 1
        self.inside[self.arrived] = booking, booked, room
        heapq.heappush(self.leaving, (departure, self.arrived))
        heapq.heappush(self.longest, (-departure, self.arrived))
        if len(self.longest) > 2 * len(self.inside) + 16:  # forget those who have left
            self.longest = [x for x in self.longest if x[1] in self.inside]
            heapq.heapify(self.longest)


def _hand_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Groups one after the other: a row with the group's rooms, then its stays by arrival."""
    desk = _Desk([])
    for batch in batches:
        done: list[tuple] = []
        for rooms, booking, booked, arrival, departure in zip(*(batch[c].to_pylist() for c in ("rooms", "id_booking", "id_room", "arrival", "departure"))):
            if rooms is not None:
                done += desk.left_by(1 << 62)
                desk = _Desk(rooms)
            else:
                done += desk.left_by(arrival)
                done += desk.arrive(booking, booked, departure)
        yield _table(done)
    yield _table(list(desk.left_by(1 << 62)))


def _table(rows: list[tuple]) -> pa.RecordBatch:
    columns = zip(*rows) if rows else ((), (), ())
    return pa.record_batch([pa.array(c, pa.int64()) for c in columns], names=["id_booking", "booked_room", "given_room"])


def room_reassignment(spark: SparkSession, source: Source) -> DataFrame:
    """A room of the same hotel and price for every stay, so that as few as possible are turned away.

    A stay is a booking of a known room with at least one night. ``given_room`` is null for those
    turned away. A room without a hotel or price can only be swapped for itself.

    A group's stays take rooms by arrival, their own one if it is free. When none is free, the stay
    that would leave last is turned away, which keeps the greatest possible number. Stays that
    never clash so keep their rooms. A task holds only the stays that are in the house at a time,
    and every stay is dealt out by group only once.
    """
    t = open_tables(spark, source)
    sole = F.when(F.col("id_hotel").isNull() | F.col("price").isNull(), F.col("id_room"))
    shared = sole.isNull()
    group = ["hotel", "rate", "sole"]
    rooms = t["room"].where("id_room is not null").select(
        "id_room", F.when(shared, F.col("id_hotel")).alias("hotel"), F.when(shared, F.col("price")).alias("rate"), sole.alias("sole")
    )
    stays = t["booking"].where(F.col("check_out_date") > F.col("check_in_date")).join(rooms, "id_room").select(
        *group,
        "id_room",
        "id_booking",
        F.unix_date("check_in_date").alias("arrival"),
        F.unix_date("check_out_date").alias("departure"),
    )
    house = rooms.groupBy(*group).agg(F.collect_set("id_room").alias("rooms"))
    queue = spread(house.unionByName(stays, allowMissingColumns=True), *group)
    ordered = queue.sortWithinPartitions(*group, F.col("arrival").asc_nulls_first(), "id_booking")
    return ordered.drop(*group).mapInArrow(_hand_out, GIVEN)
