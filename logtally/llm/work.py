"""Working tables of multi-step jobs, kept in the folder that the cluster shares."""

from __future__ import annotations

from pyspark.sql import DataFrame

from logtally.session import new_work_dir


class WorkingTables:
    """Tables that one job writes for itself and deletes once it has its result.

    As a context manager it deletes them at the end of the block; what is read
    later must have been saved elsewhere by then.
    """

    def __init__(self):
        self._tables: list[tuple] = []

    def saved(self, df: DataFrame, purpose: str) -> DataFrame:
        """``df`` written once as Parquet in the shared folder and read back.

        This cuts the lineage, survives lost executors, and tells Spark the size of
        the table, so that it broadcasts only what is measured to be small.
        """
        spark = df.sparkSession
        path = new_work_dir(spark, purpose)
        self._tables.append((spark, path))
        df.write.parquet(path)
        return spark.read.schema(df.schema).parquet(path)

    def delete(self) -> None:
        while self._tables:
            spark, path = self._tables.pop()
            folder = spark._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)

    def __enter__(self) -> WorkingTables:
        return self

    def __exit__(self, *_) -> None:
        self.delete()


def saved(df: DataFrame, purpose: str) -> DataFrame:
    """As ``WorkingTables.saved``, for a table that stays."""
    return WorkingTables().saved(df, purpose)
