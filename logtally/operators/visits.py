"""Visits: a host's requests, as long as each comes soon enough after the one before.

Time is cut into slots as long as the idle time that ends a visit.  All requests
that a host sends within one slot belong to the same visit, so a slot needs only
its first and last instant and its number of requests.  These are summed where
the lines are read: even a host that sends most of the lines reaches the next
task as 48 rows a day, not as its requests.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

IDLE_SECONDS = 30 * 60


def slot_of(instant: Column | str, idle_seconds: int = IDLE_SECONDS) -> Column:
    """The number of the slot that an instant falls into."""
    return F.floor(F.unix_seconds(instant) / F.lit(idle_seconds))


def active_slots(requests: DataFrame, idle_seconds: int = IDLE_SECONDS, by: tuple[str, ...] = ()) -> DataFrame:
    """(hostname, slot, by..., first_at, last_at, requests) of the rows whose ``requested_at`` is known.

    Columns named in ``by`` split a slot into several rows.
    """
    timed = requests.where(F.col("requested_at").isNotNull())
    return timed.groupBy("hostname", slot_of("requested_at", idle_seconds).alias("slot"), *by).agg(
        F.min("requested_at").alias("first_at"), F.max("requested_at").alias("last_at"), F.count(F.lit(1)).alias("requests")
    )


def visit_slots(slots: DataFrame, idle_seconds: int = IDLE_SECONDS) -> DataFrame:
    """``slots`` with ``visit``, the number of the visit among its host's, from 1."""
    in_order = Window.partitionBy("hostname").orderBy("slot", "first_at")
    before = F.max("last_at").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.when(F.unix_micros("first_at") - F.unix_micros(before) <= idle_seconds * 1_000_000, 0).otherwise(1)
    return slots.withColumn("__begins", begins).withColumn("visit", F.sum("__begins").over(in_order.rowsBetween(Window.unboundedPreceding, 0))).drop("__begins")


def host_visits(slots: DataFrame, idle_seconds: int = IDLE_SECONDS) -> DataFrame:
    """(hostname, started_at, ended_at, requests) of every visit, from the hosts' active slots.

    A request exactly ``idle_seconds`` after the one before still belongs to its visit.
    """
    return visit_slots(slots, idle_seconds).groupBy("hostname", "visit").agg(
        F.min("first_at").alias("started_at"), F.max("last_at").alias("ended_at"), F.sum("requests").alias("requests")
    ).drop("visit")


def host_peaks(requests: DataFrame, seconds: int = 60, slice_seconds: int = 3600) -> DataFrame:
    """Each host's busiest stretch of ``seconds``: (hostname, requests, peak_requests, peak_started_at).

    ``requests`` holds (hostname, requested_at), instants in whole seconds; rows
    without an instant are left out.  A stretch includes its first instant but not
    the one ``seconds`` later; of equal ones the earliest counts.  Requests are
    summed by second, and every host's time is cut into slices that overlap by one
    stretch, so that no host has to fit into one task.
    """
    at = F.unix_seconds("requested_at")
    by_second = requests.where(F.col("requested_at").isNotNull()).groupBy("hostname", at.alias("at")).agg(F.count(F.lit(1)).alias("n"))
    own = F.floor(F.col("at") / F.lit(slice_seconds))
    # The first seconds of a slice also end stretches that begin in the slice before.
    earlier = F.floor((F.col("at") - (seconds - 1)) / F.lit(slice_seconds))
    sliced = by_second.withColumn("own", own).withColumn("slice", F.explode(F.when(earlier < own, F.sequence(earlier, own)).otherwise(F.array(own))))
    stretch = Window.partitionBy("hostname", "slice").orderBy("at").rangeBetween(0, seconds - 1)
    peaks = sliced.withColumn("within", F.sum("n").over(stretch)).where("slice = own")
    best = F.max(F.struct("within", -F.col("at"))).alias("best")
    return peaks.groupBy("hostname").agg(F.sum("n").alias("requests"), best).select(
        "hostname", "requests", F.col("best.within").alias("peak_requests"), F.timestamp_seconds(-F.col("best.col2")).alias("peak_started_at")
    )
