"""Visits kept current in batches, against the visits of all lines so far; the lines are made up for the tests."""

from __future__ import annotations

import os
import random

from logtally.operators import requests, visits
from logtally.streaming.visits import HostVisitsTable, start_host_visits_stream

from test_streaming import SCHEMA, land


def lines_at(host, *minutes):
    return [f'{host} - - [{5 + m // 1440:02}/Jul/2025:{m // 60 % 24:02}:{m % 60:02}:00 +0000] "GET / HTTP/1.0" 200 1' for m in minutes]


def expected(spark, lines):
    return sorted(map(tuple, visits.host_visits(visits.active_slots(requests.typed_requests(spark.createDataFrame([(x,) for x in lines], "line string")))).collect()))


def test_late_requests_begin_extend_and_join_visits(spark, scratch):
    batches = [lines_at("h", 600, 660) + lines_at("g", 10), lines_at("h", 630), lines_at("h", 580, 3000) + ["junk", None], ["junk"], lines_at("g", 0, 2000), lines_at("h", 580)]
    table = HostVisitsTable(os.path.join(scratch, "visits"), batches_per_span=2)
    for number, batch in enumerate(batches):
        rows = spark.createDataFrame([(x,) for x in batch], "line string")
        table.publish(rows, number)
        HostVisitsTable(os.path.join(scratch, "visits"), batches_per_span=2).publish(rows, number)  # repeated after a failure
        assert sorted(map(tuple, table.read(spark).collect())) == expected(spark, sum(batches[: number + 1], []))


def test_any_order_of_arrival_gives_the_same_visits(spark, scratch):
    draw = random.Random(5)
    lines = [x for host in "abc" for x in lines_at(host, *(draw.randrange(4000) for _ in range(120)))]
    draw.shuffle(lines)
    start = lambda: start_host_visits_stream(
        spark.readStream.schema(SCHEMA).option("maxFilesPerTrigger", 1).parquet(os.path.join(scratch, "landing")),
        HostVisitsTable(os.path.join(scratch, "visits"), batches_per_span=3), os.path.join(scratch, "ckpt"), available_now=True,
    )
    for half in (0, 1):
        for k in range(half * 3, half * 3 + 3):
            land(os.path.join(scratch, "landing"), k, lines[k::6])
        query = start()
        query.awaitTermination()
        assert query.exception() is None
    assert sorted(map(tuple, HostVisitsTable(os.path.join(scratch, "visits")).read(spark).collect())) == expected(spark, lines)
