"""Where jobs keep their tables, checkpoints and progress.

Everything a job writes lives under one folder per run, taken from the
cluster's shared checkpoint folder (``spark.checkpoint.dir``), so that a
restarted driver or a replacement executor sees the same files.  A session
without that setting uses its warehouse folder, which Spark shares as well.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def shared_root(spark: SparkSession) -> str:
    """The session's shared folder: its checkpoint folder, or else its warehouse folder."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    return (root or spark.conf.get("spark.sql.warehouse.dir")).rstrip("/")


def run_folder(spark: SparkSession, name: str) -> str:
    """A new folder for one run of a job, under the shared root."""
    return f"{shared_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def materialised(df: DataFrame, name: str, partition: str | None = None, file_rows: int = 0) -> DataFrame:
    """``df`` written once to a shared folder and read back, which cuts its lineage.

    Later steps read the files, so a lost executor costs no recomputation of
    what came before.  With a column ``partition``, the last one, a filter on it
    leaves out whole files.  ``file_rows`` bounds the rows of a file, so that many
    tasks can read a small part of the table.
    """
    spark = df.sparkSession
    path = run_folder(spark, name)
    df.write.option("maxRecordsPerFile", file_rows).parquet(path, partitionBy=partition)
    return spark.read.schema(df.schema).parquet(path)


def table_at(spark: SparkSession, path: str, schema: StructType) -> DataFrame | None:
    """The Parquet table at ``path``, or None if nothing is there."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def overwrite_partitions(rows: DataFrame, path: str, column: str) -> None:
    """Write ``rows`` into a Parquet table partitioned by ``column``.

    Partitions that ``rows`` holds are replaced, the others stay.  Spark swaps
    them once all tasks have ended, so ``rows`` may come from the table itself.
    """
    (
        rows.hint("rebalance", column)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(column)
        .parquet(path)
    )
