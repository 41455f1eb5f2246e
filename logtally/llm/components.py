"""Connected components of a link table too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtally.llm.work import WorkingTables


def connected_components(links: DataFrame, work: WorkingTables) -> DataFrame:
    """(id, component) for every id of ``links`` (a, b); the component is its smallest id.

    Each pass gives every id the smallest label among its neighbours and then
    follows the label's own label, so long chains shorten by half each time.
    Labels are aggregated before they are shuffled; a hub costs one row a task.
    """
    both = work.saved(links.select("a", "b").union(links.select("b", "a")).filter("a <> b").distinct(), "links")
    labels = work.saved(both.groupBy(F.col("a").alias("id")).agg(F.least("id", F.min("b")).alias("component")), "labels")
    while True:
        near = both.join(labels, both.b == labels.id).groupBy(F.col("a").alias("id")).agg(F.min("component").alias("near"))
        lower = labels.join(near, "id").select("id", F.col("component").alias("old"), F.least("component", "near").alias("component"))
        root = labels.select(F.col("id").alias("component"), F.col("component").alias("root"))
        after = work.saved(lower.join(root, "component").select("id", "old", F.least("component", "root").alias("component")), "labels")
        labels = after.select("id", "component")
        if after.filter("old <> component").isEmpty():
            return labels
