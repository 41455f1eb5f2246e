"""How days compare: what rises against the day before, and which hosts come back."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logtally.operators.ranking import check_top_n, top_n_per_day


def rising_per_day(counts: DataFrame, n: int, key: str = "url") -> DataFrame:
    """Each day's ``n`` keys whose count rose most: (key, accessDate, count, previous_count, rise).

    ``counts`` holds (key, accessDate, count); undated rows are left out.  A key
    without requests on the calendar day before rises from 0, but a day that
    follows one without any requests has nothing to be compared with and gives no
    rows.  The counts are read once.
    """
    n = check_top_n(n)
    by_day = Window.partitionBy(key).orderBy("accessDate")
    before = F.when(F.lag("accessDate").over(by_day) == F.date_sub("accessDate", 1), F.lag("count").over(by_day))
    compared = counts.where(F.col("accessDate").isNotNull()).withColumn("previous_count", F.coalesce(before, F.lit(0).cast("bigint")))
    rises = compared.withColumnRenamed("count", "requests").withColumn("count", F.col("requests") - F.col("previous_count"))
    # Keys that did not rise are ranked too, so every day with requests keeps a row until its neighbour has been looked up.
    top = top_n_per_day(rises, n, (key,))
    day_before = Window.orderBy(F.unix_date("accessDate")).rangeBetween(-1, -1)  # over n rows a day
    known = top.withColumn("__known", F.count(F.lit(1)).over(day_before) > 0).where("__known AND count > 0")
    return known.select(key, "accessDate", F.col("requests").alias("count"), "previous_count", F.col("count").alias("rise"))


def return_cohorts(host_days: DataFrame) -> DataFrame:
    """(first_day, days_later, hosts): how many of the hosts first seen on a day were active so many days later.

    ``host_days`` holds one row for each host and day with requests, as
    ``daily_counts`` gives it; undated rows are left out.
    """
    dated = host_days.where(F.col("accessDate").isNotNull())
    first = dated.withColumn("first_day", F.min("accessDate").over(Window.partitionBy("hostname")))
    return first.groupBy("first_day", F.date_diff("accessDate", "first_day").alias("days_later")).agg(F.count(F.lit(1)).alias("hosts"))
