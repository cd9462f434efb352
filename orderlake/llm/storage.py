"""Intermediate tables in the folder that the whole cluster shares."""

from __future__ import annotations

from pyspark.sql import DataFrame

from orderlake.session import new_run_dir

# Spark then deletes a query's shuffle files once it has ended.
DROP_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet in a new folder below ``spark.checkpoint.dir``
    and read again.

    It cuts the lineage, survives the loss of executors, and gives the planner
    a measured size to choose join strategies by.  What was shuffled to make the
    table is not needed again and leaves the executors' disks at once.
    """
    spark = df.sparkSession
    path = new_run_dir(spark, name)
    before = spark.conf.get(DROP_SHUFFLES)
    spark.conf.set(DROP_SHUFFLES, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(DROP_SHUFFLES, before)
    return spark.read.schema(df.schema).parquet(path)
