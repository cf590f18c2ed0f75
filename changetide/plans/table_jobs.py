"""Jobs on keyed tables and the progress table: sliced applies and offset commits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.apply import apply_changes
from ..operators.changes import applied
from ..operators.ranges import assign_ranges, distinct_key_bounds
from ..sinks.progress import ProgressStore
from ..sinks.storage import materialised, run_folder
from ..sources.tables import read_table
from ..spec import ADJUSTMENT_KEYS, ADJUSTMENT_SPEC

# Billing-entity ranges of the sliced apply.
RANGE_SLICES = 16


def apply_by_key_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the changes to the snapshot slice by slice over billing-entity ranges.

    Changes and snapshot are cut into 16 ranges at the same bounds.  The range is
    part of every key, so each range is applied on its own, and only ranges that
    hold changes are rewritten.  The result equals a single apply.
    """
    base = read_table(spark, data_dir, "adjustment_base")
    changes = read_table(spark, data_dir, "adjustment_changes")
    bounds = distinct_key_bounds(changes.select("bill_ent_id"), "bill_ent_id", RANGE_SLICES)
    cut = assign_ranges("bill_ent_id", bounds)
    changes, base = changes.withColumn("__range", cut), base.withColumn("__range", cut)
    touched = [r[0] for r in applied(changes, ADJUSTMENT_SPEC).select("__range").distinct().collect()]
    changed = F.col("__range").isin(touched)
    spec = ADJUSTMENT_SPEC.with_keys("__range", *ADJUSTMENT_KEYS)
    rewritten = materialised(apply_changes(base.where(changed), changes, spec), "applied-ranges")
    return base.where(~changed).unionByName(rewritten).drop("__range")


# Application and table whose offset is committed after a full replication.
COMMIT_APP = "adj-replica"
COMMIT_TABLE = "adjustment_changes"


def commit_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the newest offset read for one application and table in the progress table.

    The progress table is created from the stored rows if missing; the
    commit upserts one row, leaves the others untouched and raises (failing
    the batch) if the write fails.
    """
    folder = run_folder(spark, "commit-offsets")
    store = ProgressStore(spark, f"{folder}/progress")
    store.create_if_missing(read_table(spark, data_dir, "cdc_progress"))
    newest = read_table(spark, data_dir, COMMIT_TABLE).agg(F.max("cdc_start_lsn")).first()[0]
    if newest is not None:
        store.commit(COMMIT_APP, COMMIT_TABLE, bytes(newest))
    return store.read()
