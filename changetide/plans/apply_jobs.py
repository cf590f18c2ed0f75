"""Jobs that apply the adjustment change table to its snapshot in one batch.

The snapshot (``adjustment_base``) is the table as it stood before the first
captured change.  Applying the change table gives the current table; the
order-blind variants, the pure upsert and pure delete show the building
blocks.  ``*_SQL`` constants state the results in plain SQL.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.offsets import offset_bytes
from ..operators import changes as ch
from ..operators.apply import apply_changes, delete_keys, upsert
from ..operators.reconcile import reconcile, row_counts
from ..sources.changelog import between
from ..sources.tables import read_table
from ..spec import ADJUSTMENT_SPEC

log = logging.getLogger(__name__)

PAYLOAD_COLUMNS = (
    "bill_ent_id, adj_id, ver, client_id, adj_typ_ref_id, is_cr_adj, bill_ent_schd_id, "
    "adj_amt, descr, post_dt, orig_rcpt_id, nsf_rsn_ref_id, whld_typ_ref_id, src_typ_ref_id, "
    "bill_src_id, vld_frm_dt, vld_to_dt, src_sys_ref_id, src_sys_rec_id"
)


def _inputs(spark, data_dir):
    return (
        read_table(spark, data_dir, "adjustment_base"),
        read_table(spark, data_dir, "adjustment_changes"),
    )


def current_adjustments(spark: SparkSession, data_dir: str, end=None) -> DataFrame:
    """The adjustment table after every change up to ``end`` (all if None)."""
    base, changes = _inputs(spark, data_dir)
    return apply_changes(base, between(changes, "cdc_start_lsn", None, end), ADJUSTMENT_SPEC)


def apply_adjustment_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The snapshot after applying the whole change table as one ordered batch."""
    return current_adjustments(spark, data_dir)


def _latest_sql(ops: str, where: str = "") -> str:
    return f"""
SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY client_id, bill_ent_id, adj_id
            ORDER BY cdc_start_lsn DESC, cdc_seqval DESC, cdc_operation DESC) AS rn
  FROM adjustment_changes WHERE cdc_operation IN ({ops}) {where}) t
WHERE rn = 1
"""


def _applied_sql(where: str = "") -> str:
    return f"""
WITH last AS ({_latest_sql("1, 2, 4", where)})
SELECT {PAYLOAD_COLUMNS} FROM adjustment_base b
WHERE NOT EXISTS (SELECT 1 FROM last l WHERE l.client_id = b.client_id
                  AND l.bill_ent_id = b.bill_ent_id AND l.adj_id = b.adj_id)
UNION ALL
SELECT {PAYLOAD_COLUMNS} FROM last WHERE cdc_operation <> 1
"""


APPLY_ADJUSTMENT_CHANGES_SQL = _applied_sql()


def apply_deletes_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order-blind: remove every deleted key, then put each key's newest upsert."""
    base, changes = _inputs(spark, data_dir)
    return apply_changes(base, changes, ADJUSTMENT_SPEC, mode="deletes_first")


_DELETED_KEY = """EXISTS (SELECT 1 FROM adjustment_changes d WHERE d.cdc_operation = 1
    AND d.client_id = {t}.client_id AND d.bill_ent_id = {t}.bill_ent_id AND d.adj_id = {t}.adj_id)"""
_PUT_KEY = """EXISTS (SELECT 1 FROM ups u WHERE u.client_id = {t}.client_id
    AND u.bill_ent_id = {t}.bill_ent_id AND u.adj_id = {t}.adj_id)"""

APPLY_DELETES_FIRST_SQL = f"""
WITH ups AS ({_latest_sql("2, 4")})
SELECT {PAYLOAD_COLUMNS} FROM adjustment_base b
WHERE NOT {_DELETED_KEY.format(t="b")} AND NOT {_PUT_KEY.format(t="b")}
UNION ALL
SELECT {PAYLOAD_COLUMNS} FROM ups
"""


def apply_upserts_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order-blind: put each key's newest upsert, then remove every deleted key."""
    base, changes = _inputs(spark, data_dir)
    return apply_changes(base, changes, ADJUSTMENT_SPEC, mode="upserts_first")


APPLY_UPSERTS_FIRST_SQL = f"""
WITH ups AS ({_latest_sql("2, 4")}),
put AS (
  SELECT {PAYLOAD_COLUMNS} FROM adjustment_base b WHERE NOT {_PUT_KEY.format(t="b")}
  UNION ALL SELECT {PAYLOAD_COLUMNS} FROM ups)
SELECT * FROM put p WHERE NOT {_DELETED_KEY.format(t="p")}
"""


def upsert_latest_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace snapshot rows by key with each key's newest upsert image; insert new keys."""
    base, changes = _inputs(spark, data_dir)
    rows = ch.conflate(ch.upserts(changes, ADJUSTMENT_SPEC), ADJUSTMENT_SPEC)
    return upsert(base, rows.select(*base.columns), ADJUSTMENT_SPEC.keys)


UPSERT_LATEST_IMAGES_SQL = f"""
WITH ups AS ({_latest_sql("2, 4")})
SELECT {PAYLOAD_COLUMNS} FROM adjustment_base b WHERE NOT {_PUT_KEY.format(t="b")}
UNION ALL SELECT {PAYLOAD_COLUMNS} FROM ups
"""


def delete_changed_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot rows whose key never occurs in a delete change row."""
    base, changes = _inputs(spark, data_dir)
    return delete_keys(base, ch.deletes(changes, ADJUSTMENT_SPEC), ADJUSTMENT_SPEC.keys)


DELETE_CHANGED_KEYS_SQL = f"""
SELECT {PAYLOAD_COLUMNS} FROM adjustment_base b WHERE NOT {_DELETED_KEY.format(t="b")}
"""


# Billing entity and adjustment-id window of the replica lookup.
LOOKUP_ENTITY = 4471902
LOOKUP_ADJ_FROM = 61999990000
LOOKUP_ADJ_TO = 62099999999


def replica_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current rows of one billing entity in an adjustment-id window, ordered by id.

    The key predicates are applied to the snapshot and the changes before
    the apply (they are on key columns, so filtering first is exact), which
    lets the scan skip everything else.
    """
    base, changes = _inputs(spark, data_dir)
    pred = (F.col("bill_ent_id") == LOOKUP_ENTITY) & F.col("adj_id").between(
        LOOKUP_ADJ_FROM, LOOKUP_ADJ_TO
    )
    current = apply_changes(base.where(pred), changes.where(pred), ADJUSTMENT_SPEC)
    return current.orderBy("adj_id", "client_id")


REPLICA_LOOKUP_SQL = f"""
SELECT * FROM ({_applied_sql()}) r
WHERE bill_ent_id = {LOOKUP_ENTITY} AND adj_id BETWEEN {LOOKUP_ADJ_FROM} AND {LOOKUP_ADJ_TO}
ORDER BY adj_id, client_id
"""

# As-of offset of the point-in-time view (inclusive).
AS_OF_OFFSET = "0x000003268c7331000000"


def state_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """The adjustment table as it stood at an offset: snapshot plus changes up to it."""
    return current_adjustments(spark, data_dir, end=AS_OF_OFFSET)


STATE_AS_OF_SQL = _applied_sql(
    f"AND cdc_start_lsn <= unhex('{offset_bytes(AS_OF_OFFSET).hex()}')"
)


def reconcile_adjustments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot versus a replica built from the change table alone, key by key.

    Row counts are compared first (two cheap counts, logged), then every
    cell through one full outer join on the key.
    """
    base, changes = _inputs(spark, data_dir)
    empty = base.where(F.lit(False))
    replica = apply_changes(empty, changes, ADJUSTMENT_SPEC)
    n_source, n_replica = row_counts(base, replica)
    log.info("reconcile adjustments: %d source rows, %d replica rows", n_source, n_replica)
    return reconcile(base, replica, ADJUSTMENT_SPEC.keys)
