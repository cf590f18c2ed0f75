"""Streaming replication jobs.

Each job reads its change table as a stream, builds its replica, progress table
and checkpoints in a new folder under the session's shared folder, catches up
with everything that has landed and returns the resulting table.  A replica that
is applied in offset order does not depend on how the stream was cut into
batches, on late rows or on a batch that is delivered again.
"""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.offsets import offset_to_text
from ..sinks.keyed_table import KeyedTable, slices_for
from ..sinks.progress import ProgressStore
from ..sinks.storage import overwrite_partitions, run_folder
from ..sources.tables import ADJUSTMENT_CHANGES, CUSTOMER_CHANGES, CUSTOMER_PAYLOAD, read_table
from ..spec import ADJUSTMENT_KEYS, ADJUSTMENT_SPEC, CUSTOMER_SPEC, parse_key_list
from ..streaming.batches import DEFAULT_MAX_EVENTS, Cut, Sink, TransactionBatches
from ..streaming.replication import Replication, await_all, replicate_many
from ..streaming.sinks import (
    append_sink,
    callback_sink,
    console_sink,
    counts_sink,
    fan_out,
    replica_sink,
    split_sink,
    totals_of,
    totals_sink,
)
from ..streaming.source import change_rows, run_to_end, start

LSN = "cdc_start_lsn"
BUCKETS = 32

# Columns of the person and address tables split from the customer stream.
PERSON_COLUMNS = ["c_custkey", "c_name", "c_acctbal", "c_mktsegment"]
ADDRESS_COLUMNS = ["c_custkey", "c_address", "c_nationkey", "c_phone"]

log = logging.getLogger(__name__)


def _adjustment_replica(spark, data_dir, folder) -> KeyedTable:
    """The replica seeded from the snapshot, whose keys are unique by construction."""
    base = read_table(spark, data_dir, "adjustment_base")
    return KeyedTable.create(
        spark, f"{folder}/replica", base, ADJUSTMENT_KEYS, "bill_ent_id", slices_for(base), validate=False
    )[0]


def _progress(spark, folder, seed: DataFrame | None = None) -> ProgressStore:
    store = ProgressStore(spark, f"{folder}/progress")
    store.create_if_missing(seed)
    return store


def _deliver(spark, data_dir, table, sink: Sink, folder, app_name, cut=Cut(LSN)) -> TransactionBatches:
    """Stream a whole change table into ``sink``."""
    checkpoint = f"{folder}/checkpoint"
    batches = TransactionBatches(
        spark, sink, cut, f"{folder}/batches", checkpoint, _progress(spark, folder), app_name, table
    )
    run_to_end(change_rows(spark, data_dir, table), batches, checkpoint)
    return batches


def load_adjustment_replica(spark: SparkSession, data_dir: str) -> DataFrame:
    """The keyed adjustment replica seeded from the snapshot, 32 buckets by billing entity.

    Rows with a null key column or a repeated key are refused; their number and
    the folder that keeps them are logged as a warning.
    """
    folder = run_folder(spark, "load-adjustment-replica")
    base = read_table(spark, data_dir, "adjustment_base")
    table, refused = KeyedTable.create(spark, f"{folder}/replica", base, ADJUSTMENT_KEYS, "bill_ent_id", BUCKETS)
    reasons = {r["reject_reason"]: r["count"] for r in refused.groupBy("reject_reason").count().collect()}
    if reasons:
        log.warning("snapshot rows not loaded: %s; see %s/_rejected", reasons, table.path)
    return table.read()


def _replication(spark, data_dir, folder, app_name, store, **settings) -> Replication:
    """The adjustment stream into the replica in ``folder``."""
    return Replication(
        name=f"replicate_{app_name}",
        source=change_rows(spark, data_dir, "adjustment_changes"),
        cut=Cut(LSN),
        change_spec=ADJUSTMENT_SPEC,
        target=KeyedTable.open(spark, f"{folder}/replica"),
        folder=folder,
        progress=store,
        app_name=app_name,
        table_name="adjustment_changes",
        **settings,
    )


def _replicated(spark, data_dir, name, app_name, seed=None, **settings) -> DataFrame:
    folder = run_folder(spark, name)
    table = _adjustment_replica(spark, data_dir, folder)
    store = _progress(spark, folder, seed)
    replicate_many(spark, [_replication(spark, data_dir, folder, app_name, store, **settings)])
    return table.read()


def replicate_adjustments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the adjustment changes into a replica seeded from the snapshot."""
    return _replicated(spark, data_dir, "replicate-adjustments", "adj-replica")


def replicate_order_blind(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replicate adjustments without looking at the order inside a batch.

    Each batch removes all keys that it deletes, then puts its newest upserts.
    For tables whose keys never change twice in one batch; here keys do, so the
    result depends on where batches end, which is why their bounds are stored
    before the first of them runs.
    """
    return _replicated(spark, data_dir, "replicate-order-blind", "adj-order-blind", mode="deletes_first")


# Application whose stored progress a resumed replication continues from.
RESUME_APP = "adj-replica"


def resume_from_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Continue replication after the stored offset, applying only later changes."""
    return _replicated(
        spark, data_dir, "resume-from-progress", RESUME_APP, read_table(spark, data_dir, "cdc_progress")
    )


# Application name of the interrupted run, and the batch after which it stops.
RESTART_APP = "adj-replica-restart"
RESTART_AFTER_BATCH = 3


def restart_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop after the third batch (applied, offset not stored), restart with an empty checkpoint.

    A table with fewer batches stops after its last.  The second run resumes from
    the stored offset, so it applies the last batch again, which changes nothing.
    """
    folder = run_folder(spark, "restart-after-stop")
    table = _adjustment_replica(spark, data_dir, folder)
    store = _progress(spark, folder, read_table(spark, data_dir, "cdc_progress"))
    for run, stop_after in (("first", RESTART_AFTER_BATCH), ("second", None)):
        job = _replication(
            spark, data_dir, folder, RESTART_APP, store, checkpoint=f"checkpoint-{run}", stop_after=stop_after
        )
        replicate_many(spark, [job])
    return table.read()


def entity_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each billing entity's number of adjustments and balance, kept current by the change stream.

    After each batch only the entities that it changed get new totals.
    """
    folder = run_folder(spark, "entity-balances")
    replica = _adjustment_replica(spark, data_dir, folder)
    base = read_table(spark, data_dir, "adjustment_base").groupBy(F.col("bill_ent_id").alias("entity"))
    totals, _ = KeyedTable.create(
        spark, f"{folder}/totals", base.agg(*totals_of("adj_amt")), ("entity",), "entity", replica.n_slices,
        validate=False, position="struct<offset:bigint,sequence:bigint,operation:int>",
    )
    sink = totals_sink(replica, ADJUSTMENT_SPEC, totals, "adj_amt")
    _deliver(spark, data_dir, "adjustment_changes", sink, folder, "entity-balances")
    return totals.read().select(
        F.col("entity").alias("bill_ent_id"), F.col("n_rows").alias("n_adjustments"), F.col("total").alias("balance")
    )


ENTITY_BALANCES_SQL = """
WITH last AS (
  SELECT * FROM (SELECT client_id, bill_ent_id, adj_id, adj_amt, cdc_operation,
      row_number() OVER (PARTITION BY client_id, bill_ent_id, adj_id
                         ORDER BY cdc_start_lsn DESC, cdc_seqval DESC, cdc_operation DESC) AS rn
    FROM adjustment_changes WHERE cdc_operation IN (1, 2, 4)) t WHERE rn = 1),
current AS (
  SELECT bill_ent_id, adj_amt FROM last WHERE cdc_operation <> 1
  UNION ALL
  SELECT bill_ent_id, adj_amt FROM adjustment_base b WHERE NOT EXISTS (
    SELECT 1 FROM last l WHERE l.client_id = b.client_id AND l.bill_ent_id = b.bill_ent_id AND l.adj_id = b.adj_id))
SELECT bill_ent_id, count(*) AS n_adjustments, CAST(sum(adj_amt) AS DECIMAL(38, 4)) AS balance
FROM current GROUP BY bill_ent_id
"""


def _customer_table(spark, data_dir, path, columns=None) -> KeyedTable:
    """An empty table with room for as many customers as there are changes."""
    fields = [f for f in CUSTOMER_PAYLOAD.fields if columns is None or f.name in columns]
    rows = spark.createDataFrame([], T.StructType(fields))
    n_slices = slices_for(read_table(spark, data_dir, "cust_changes"))
    return KeyedTable.create(spark, path, rows, ("c_custkey",), "c_custkey", n_slices, validate=False)[0]


def replicate_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the customer changes into an initially empty customer replica."""
    folder = run_folder(spark, "replicate-customers")
    table = _customer_table(spark, data_dir, f"{folder}/replica")
    sink = replica_sink(table, CUSTOMER_SPEC, f"{folder}/rejected")
    _deliver(spark, data_dir, "cust_changes", sink, folder, "cust-replica")
    return table.read()


def customer_split(spark: SparkSession, data_dir: str) -> dict[str, KeyedTable]:
    """One customer stream feeding three replicas: full row, person and address columns."""
    folder = run_folder(spark, "customer-split")
    columns = {"full": None, "person": PERSON_COLUMNS, "address": ADDRESS_COLUMNS}
    tables = {name: _customer_table(spark, data_dir, f"{folder}/{name}", c) for name, c in columns.items()}
    sink = split_sink(tables, CUSTOMER_SPEC, f"{folder}/rejected")
    _deliver(spark, data_dir, "cust_changes", sink, folder, "cust-split")
    return tables


def split_customer_person(spark: SparkSession, data_dir: str) -> DataFrame:
    """The person table (key, name, balance, segment) of the three-way customer split."""
    return customer_split(spark, data_dir)["person"].read().select(*PERSON_COLUMNS)


def split_customer_address(spark: SparkSession, data_dir: str) -> DataFrame:
    """The address table (key, address, nation, phone) of the three-way customer split."""
    return customer_split(spark, data_dir)["address"].read().select(*ADDRESS_COLUMNS)


def change_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The customer change table as a streaming DataFrame, drained into a table by Spark's own sink.

    Files are taken whole, and a capture process never writes half of a
    transaction into a file, so each micro-batch holds whole transactions.
    """
    folder = run_folder(spark, "change-stream")
    rows = change_rows(spark, data_dir, "cust_changes")
    writer = rows.writeStream.format("parquet").option("path", f"{folder}/rows")
    writer.option("checkpointLocation", f"{folder}/checkpoint").trigger(availableNow=True).start().awaitTermination()
    return spark.read.schema(CUSTOMER_CHANGES).parquet(f"{folder}/rows")


def append_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every adjustment change appended, metadata included, to an audit table."""
    folder = run_folder(spark, "append-change-log")
    sink = append_sink(f"{folder}/audit", LSN)
    _deliver(spark, data_dir, "adjustment_changes", sink, folder, "audit-append")
    return spark.read.schema(ADJUSTMENT_CHANGES).parquet(f"{folder}/audit").select(*ADJUSTMENT_CHANGES.fieldNames())


def print_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Print each micro-batch to the console while replicating; return the batch log."""
    folder = run_folder(spark, "print-batches")
    table = _adjustment_replica(spark, data_dir, folder)
    sink = fan_out(console_sink(), replica_sink(table, ADJUSTMENT_SPEC, f"{folder}/rejected"))
    batches = _deliver(spark, data_dir, "adjustment_changes", sink, folder, "console")
    return batches.log().select(
        "batch_no",
        offset_to_text("start_offset").alias("start_offset"),
        offset_to_text("end_offset").alias("end_offset"),
        "n_rows",
    )


def normalize_source_codes(batch: DataFrame) -> DataFrame:
    """A user transformation: source-system codes trimmed and without leading zeros."""
    code = F.trim(F.col("src_sys_ref_id"))
    stripped = F.regexp_replace(code, r"^0+(?=.)", "")
    return batch.withColumn("src_sys_ref_id", stripped)


def custom_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replicate adjustments with a user transformation between source and replica.

    The transformation normalizes source-system codes of the change rows, so
    rows written by the stream carry canonical codes while untouched snapshot
    rows keep theirs.
    """
    return _replicated(
        spark, data_dir, "custom-transform", "adj-normalized", transform=normalize_source_codes
    )


_CALLBACK_LOG = T.StructType(
    [
        T.StructField("batch_id", T.LongType()),
        T.StructField("target", T.StringType()),
        T.StructField("n_rows", T.LongType()),
        T.StructField("first_offset", T.StringType()),
        T.StructField("last_offset", T.StringType()),
    ]
)


def audit_batch(rows: DataFrame, batch_id: int, options: dict) -> None:
    """User code: one audit row per batch, with its size and offset bounds.

    The row has a partition of its own, so a repeated batch is listed once.
    """
    found = rows.agg(
        F.count(F.lit(1)).alias("n_rows"),
        offset_to_text(F.min(LSN)).alias("first_offset"),
        offset_to_text(F.max(LSN)).alias("last_offset"),
    )
    named = found.withColumn("target", F.lit(options["target"])).withColumn("batch_id", F.lit(batch_id))
    overwrite_partitions(named, options["log_path"], "batch_id")


def batch_callback(spark: SparkSession, data_dir: str) -> DataFrame:
    """User code receives each micro-batch, its id and the sink options."""
    folder = run_folder(spark, "batch-callback")
    options = {"target": "adjustment_audit", "log_path": f"{folder}/callback_log"}
    _deliver(spark, data_dir, "adjustment_changes", callback_sink(audit_batch, options), folder, "callback")
    return spark.read.schema(_CALLBACK_LOG).parquet(options["log_path"]).select(*_CALLBACK_LOG.fieldNames())


def fan_out_sinks(spark: SparkSession, data_dir: str) -> DataFrame:
    """One change stream feeding three independent queries, each with its own checkpoint.

    The append log, the keyed replica and the per-batch operation counts
    run as three streaming queries and record three progress rows.
    """
    folder = run_folder(spark, "fan-out")
    store = _progress(spark, folder)
    table = _adjustment_replica(spark, data_dir, folder)
    rows = change_rows(spark, data_dir, "adjustment_changes")
    sinks = {
        "append": append_sink(f"{folder}/append", LSN),
        "replica": replica_sink(table, ADJUSTMENT_SPEC, f"{folder}/rejected"),
        "counts": counts_sink(f"{folder}/counts", ADJUSTMENT_SPEC),
    }
    queries = []
    for name, sink in sinks.items():
        checkpoint = f"{folder}/checkpoint-{name}"
        batches = TransactionBatches(
            spark, sink, Cut(LSN, rule="soft"), f"{folder}/batches-{name}", checkpoint,
            store, f"fan-out-{name}", "adjustment_changes",
        )
        queries.append(start(rows, batches, checkpoint, name=f"fan_out_{name}"))
    await_all(queries)
    tables = {
        "append": spark.read.parquet(f"{folder}/append"),
        "replica": table.read(),
        "counts": spark.read.parquet(f"{folder}/counts"),
    }
    counts = [t.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(n).alias("sink"), "row_count") for n, t in tables.items()]
    return reduce(DataFrame.unionByName, counts)


# Snapshot that seeds the replicas of each change table; others start empty.
SEEDS = {"adjustment_changes": "adjustment_base"}
# Amount column summed per source table in the replication report.
AMOUNTS = {"adjustment_changes": "adj_amt", "cust_changes": "c_acctbal"}


def replicate_all_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """One replication stream per table-map row, each into its own target; a size report.

    Key columns, row budget, slicing column and poll interval come from the
    map (blank or missing values take the defaults).  All streams run
    together and are stopped together.
    """
    folder = run_folder(spark, "replicate-all")
    store = _progress(spark, folder)
    jobs = []
    for row in read_table(spark, data_dir, "replication_map").collect():
        source, target = row["source_table"], row["target_table"]
        changes = read_table(spark, data_dir, source)
        payload = [c for c in changes.columns if not c.startswith("cdc_")]
        keys = parse_key_list(row["key_columns"], payload)
        if source in SEEDS:
            seed = read_table(spark, data_dir, SEEDS[source])
        else:
            seed = spark.createDataFrame([], changes.select(*payload).schema)
        slice_column = (row["partition_by"] or "").strip()
        if slice_column not in keys:  # an update could move a row to another slice
            slice_column = keys[0]
        table, _ = KeyedTable.create(
            spark, f"{folder}/{target}/replica", seed, keys, slice_column, slices_for(changes), validate=False
        )
        jobs.append(
            Replication(
                name=f"replicate_{target}",
                source=change_rows(spark, data_dir, source),
                cut=Cut(LSN, row["max_events"] or DEFAULT_MAX_EVENTS),
                change_spec=ADJUSTMENT_SPEC.with_keys(*keys),
                target=table,
                folder=f"{folder}/{target}",
                progress=store,
                app_name=target,
                table_name=source,
                poll_seconds=row["poll_seconds"] or 60,
            )
        )
    replicate_many(spark, jobs)
    reports = [
        job.target.read().agg(
            F.lit(job.app_name).alias("target_table"),
            F.count(F.lit(1)).alias("row_count"),
            F.sum(AMOUNTS[job.table_name]).cast("decimal(38,4)").alias("amount_total"),
        )
        for job in jobs
    ]
    return reduce(DataFrame.unionByName, reports)
