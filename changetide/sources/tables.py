"""Reading change tables, snapshots and the offset-to-time map from Parquet.

Change tables are read with their declared schema, never inferred, so a
batch job and a stream over the same table see identical types.  All reads
are lazy: Catalyst pushes offset and key filters into the Parquet scan and
prunes columns that the query does not use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_META = [
    T.StructField("cdc_start_lsn", T.BinaryType()),
    T.StructField("cdc_end_lsn", T.BinaryType()),
    T.StructField("cdc_seqval", T.BinaryType()),
    T.StructField("cdc_operation", T.IntegerType()),
    T.StructField("cdc_update_mask", T.BinaryType()),
]
_COMMAND = [T.StructField("cdc_command_id", T.IntegerType())]

# Row image of the adjustment table, in table order.
ADJUSTMENT_PAYLOAD = T.StructType(
    [
        T.StructField("bill_ent_id", T.LongType()),
        T.StructField("adj_id", T.LongType()),
        T.StructField("ver", T.LongType()),
        T.StructField("client_id", T.LongType()),
        T.StructField("adj_typ_ref_id", T.LongType()),
        T.StructField("is_cr_adj", T.IntegerType()),
        T.StructField("bill_ent_schd_id", T.LongType()),
        T.StructField("adj_amt", T.DecimalType(18, 4)),
        T.StructField("descr", T.StringType()),
        T.StructField("post_dt", T.DateType()),
        T.StructField("orig_rcpt_id", T.LongType()),
        T.StructField("nsf_rsn_ref_id", T.LongType()),
        T.StructField("whld_typ_ref_id", T.LongType()),
        T.StructField("src_typ_ref_id", T.LongType()),
        T.StructField("bill_src_id", T.LongType()),
        T.StructField("vld_frm_dt", T.TimestampNTZType()),
        T.StructField("vld_to_dt", T.TimestampNTZType()),
        T.StructField("src_sys_ref_id", T.StringType()),
        T.StructField("src_sys_rec_id", T.StringType()),
    ]
)

# Row image of the customer master, in table order.
CUSTOMER_PAYLOAD = T.StructType(
    [
        T.StructField("c_custkey", T.LongType()),
        T.StructField("c_name", T.StringType()),
        T.StructField("c_address", T.StringType()),
        T.StructField("c_nationkey", T.IntegerType()),
        T.StructField("c_phone", T.StringType()),
        T.StructField("c_acctbal", T.DecimalType(12, 2)),
        T.StructField("c_mktsegment", T.StringType()),
        T.StructField("c_comment", T.StringType()),
    ]
)

ADJUSTMENT_CHANGES = T.StructType(_META + list(ADJUSTMENT_PAYLOAD.fields) + _COMMAND)
CUSTOMER_CHANGES = T.StructType(_META + list(CUSTOMER_PAYLOAD.fields) + _COMMAND)

LSN_TIME_MAPPING = T.StructType(
    [
        T.StructField("start_lsn", T.BinaryType()),
        T.StructField("tran_begin_time", T.TimestampNTZType()),
        T.StructField("tran_end_time", T.TimestampNTZType()),
        T.StructField("tran_id", T.BinaryType()),
        T.StructField("tran_begin_lsn", T.BinaryType()),
    ]
)

PROGRESS = T.StructType(
    [
        T.StructField("app_name", T.StringType()),
        T.StructField("table_name", T.StringType()),
        T.StructField("last_offset", T.StringType()),
    ]
)

REPLICATION_MAP = T.StructType(
    [
        T.StructField("source_table", T.StringType()),
        T.StructField("target_table", T.StringType()),
        T.StructField("key_columns", T.StringType()),
        T.StructField("max_events", T.IntegerType()),
        T.StructField("partition_by", T.StringType()),
        T.StructField("poll_seconds", T.IntegerType()),
    ]
)

# Declared schema of each known table; others are read with the file's schema.
SCHEMAS = {
    "adjustment_changes": ADJUSTMENT_CHANGES,
    "adjustment_base": ADJUSTMENT_PAYLOAD,
    "cust_changes": CUSTOMER_CHANGES,
    "lsn_time_mapping": LSN_TIME_MAPPING,
    "cdc_progress": PROGRESS,
    "replication_map": REPLICATION_MAP,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A table of ``data_dir`` by name, with its declared schema when known."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(data_dir, name))
