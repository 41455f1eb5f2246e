"""Frequent paths: sequences of pages that many visits follow, of any length.

Paths are found length by length.  A path can only be frequent if the paths
without its last and without its first page are, so each pass joins the frequent
paths that overlap in all but one page, and few places of the log are left after
the first pass.  Requests are put in order per host and minute and places per run
of steps, never per visit: a host that sends a tenth of all lines in one endless
visit is spread like any other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logtally.operators.requests import POSITION, once_per_position
from logtally.operators.visits import slot_of, visit_slots
from logtally.session import new_work_dir

# Requests are put in order within stretches of so many seconds.
ORDER_SECONDS = 60
# Steps of a visit that are looked at together when paths are made longer.
RUN_STEPS = 1000
IMAGE_PATTERN = r"(?i)\.(gif|jpg|jpeg|png|xbm)\z"
MIN_VISITS = 2


def is_image(url: Column | str) -> Column:
    """True for a URL whose part before the first ``?`` ends like an image file."""
    return F.substring_index(url, "?", 1).rlike(IMAGE_PATTERN)


def page_steps(requests: DataFrame) -> DataFrame:
    """(visit, step, url): every page request of the visits with two or more, ``step`` rising by one from 1 within a visit.

    ``requests`` holds (file_name, line_no, hostname, requested_at, url); copies of
    one position count once.  Images and all else keep a visit going, but images are
    no steps, so only their time is kept.  Requests of the same instant follow each
    other by file name, then line number.  ``visit`` is a number that no other host's
    visit has.
    """
    slot = slot_of("requested_at", ORDER_SECONDS).alias("slot")
    of_page = [F.when(~is_image("url"), F.col(name)).alias(name) for name in (*POSITION, "url")]
    timed = once_per_position(requests.select("hostname", slot, "requested_at", *of_page).where("slot IS NOT NULL"), together=("hostname", "slot"))
    slots = timed.groupBy("hostname", "slot").agg(
        F.min("requested_at").alias("first_at"), F.max("requested_at").alias("last_at"), F.count("url").alias("pages")
    )
    in_visit = Window.partitionBy("hostname", "visit").orderBy("slot")
    before, whole = in_visit.rowsBetween(Window.unboundedPreceding, -1), in_visit.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    placed = visit_slots(slots).withColumn("id", F.monotonically_increasing_id()).select(
        "hostname",
        "slot",
        "pages",
        F.min("id").over(whole).alias("visit"),
        F.coalesce(F.sum("pages").over(before), F.lit(0)).alias("earlier"),
        F.sum("pages").over(whole).alias("visit_pages"),
    ).where("pages > 0 AND visit_pages > 1").select("hostname", "slot", "visit", "earlier")
    in_slot = Window.partitionBy("hostname", "slot").orderBy("requested_at", *POSITION).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    pages = timed.withColumn("nth", F.count("url").over(in_slot)).where(F.col("url").isNotNull())
    return pages.join(placed, ["hostname", "slot"]).select("visit", (F.col("earlier") + F.col("nth")).alias("step"), "url")


def _saved(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` as a working table, so that Spark knows its size and need not shuffle what is joined with a small one."""
    path = new_work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _longer(places: DataFrame) -> DataFrame:
    """Places where one path begins and another one a step later, in the same visit: (visit, step, head, tail)."""
    own, earlier = (F.floor((F.col("step") - back) / F.lit(RUN_STEPS)) for back in (0, 1))
    # The first step of a run also follows the last one of the run before.
    in_runs = places.withColumn("run", F.explode(F.when(earlier < own, F.array(earlier, own)).otherwise(F.array(own))))
    following = Window.partitionBy("visit", "run").orderBy("step")
    return in_runs.select(
        "visit", "step", F.col("path_id").alias("head"), F.lead("path_id").over(following).alias("tail"), F.lead("step").over(following).alias("next_step")
    ).where("next_step = step + 1").drop("next_step")


def frequent_paths(steps: DataFrame, one_in: int = 1000, min_visits: int = MIN_VISITS) -> DataFrame:
    """(path, visits) of every sequence of two or more pages that enough visits contain.

    Enough are ``min_visits`` and one in ``one_in`` of the visits with two or more
    pages.  ``path`` is the URLs joined by spaces; ``steps`` comes from
    ``page_steps``.  There is one pass for each page of the longest path, and each
    pass keeps its places in the checkpoint folder.
    """
    steps = _saved(steps, "page-steps")
    least = max(min_visits, -(-steps.where("step = 2").count() // one_in))

    # Single pages are the paths of length one; those requested too few times are in too few visits and begin or end no frequent path.
    urls = steps.groupBy("url").count().where(F.col("count") >= least)
    known = _saved(urls.select(F.monotonically_increasing_id().alias("path_id"), F.col("url").alias("path")), "frequent-pages")
    places = steps.join(known.withColumnRenamed("path", "url"), "url").select("visit", "step", "path_id")
    found = []
    while True:
        longer = _saved(_longer(places), "path-places")
        visits = longer.select("visit", "head", "tail").distinct().groupBy("head", "tail").agg(F.count(F.lit(1)).alias("visits"))
        heads, tails = known.toDF("head", "path"), known.toDF("tail", "tail_path")
        text = F.concat_ws(" ", "path", F.substring_index("tail_path", " ", -1))
        frequent = _saved(visits.where(F.col("visits") >= least).join(heads, "head").join(tails, "tail").select(
            F.monotonically_increasing_id().alias("path_id"), "head", "tail", text.alias("path"), "visits"
        ), "frequent-paths")
        found.append(frequent.select("path", "visits"))
        if frequent.isEmpty():
            break
        known = frequent.select("path_id", "path")
        places = longer.join(frequent.select("path_id", "head", "tail"), ["head", "tail"]).select("visit", "step", "path_id")
    paths = found[0]
    for level in found[1:]:
        paths = paths.unionByName(level)
    return paths
