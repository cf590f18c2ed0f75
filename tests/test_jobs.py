"""Jobs over the sf0.001 tables, checked against SQL or brute force in DuckDB and Python."""

import glob
import os
from decimal import Decimal

import duckdb
import pytest

from changetide.plans import apply_jobs, change_jobs, feed_jobs, health_jobs, history_jobs, offset_jobs, range_jobs, stream_jobs, table_jobs


@pytest.fixture(scope="module")
def sf(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="module")
def con(sf):
    c = duckdb.connect()
    for p in glob.glob(f"{sf}/*.parquet"):
        c.execute(f"CREATE VIEW {os.path.basename(p)[:-8]} AS SELECT * FROM '{p}'")
    return c


def _norm(v):
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v).hex()
    if isinstance(v, float):
        return round(v, 6)
    return v


def _rows(rows):
    return sorted(
        (tuple(_norm(x) for x in r) for r in rows),
        key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in r),
    )


def _greedy(sizes, cap):
    """Soft-capped drain: first batch is the first offset alone."""
    batches, i = [], 0
    if sizes:
        batches.append((None, sizes[0][0], sizes[0][1]))
        i = 1
    while i < len(sizes):
        start, before, j = batches[-1][1], 0, i
        while j < len(sizes) and before + 1 <= cap:
            before += sizes[j][1]
            j += 1
        batches.append((start, sizes[j - 1][0], before))
        i = j
    return batches


def test_bounded_batches_match_greedy_drain(spark, sf, con):
    sizes = con.execute(
        "SELECT cdc_start_lsn, count(*) FROM adjustment_changes GROUP BY 1 ORDER BY 1"
    ).fetchall()
    sizes = [(bytes(o), n) for o, n in sizes]
    for cap in (50000, 700):
        want = [
            (k + 1, None if s is None else "0x" + s.hex(), "0x" + e.hex(), n)
            for k, (s, e, n) in enumerate(_greedy(sizes, cap))
        ]
        if cap == 50000:
            got = offset_jobs.bounded_batches(spark, sf).orderBy("batch_no").collect()
        else:
            got = offset_jobs.batch_bounds(spark, sf, cap).orderBy("batch_no").collect()
        assert [tuple(r) for r in got] == want


def test_events_batches_and_markers_match_brute_force(spark, sf, con):
    sizes = con.execute("SELECT ts, count(*) FROM events WHERE ts IS NOT NULL GROUP BY 1 ORDER BY 1").fetchall()
    want = [(k + 1, e, n) for k, (_, e, n) in enumerate(_greedy(sizes, 500))]
    got = offset_jobs.events_as_change_source(spark, sf).orderBy("batch_no").collect()
    assert [tuple(r) for r in got] == want

    lsn_sizes = [
        (bytes(o), n)
        for o, n in con.execute(
            "SELECT cdc_start_lsn, count(*) FROM adjustment_changes GROUP BY 1 ORDER BY 1"
        ).fetchall()
    ]
    ends = [e for _, e, _ in _greedy(lsn_sizes, 50000)]
    markers = con.execute(
        "SELECT adj_id, min(cdc_start_lsn) FROM adjustment_changes WHERE cdc_operation = 2 "
        "AND bill_ent_id = 99990 AND client_id = 990 GROUP BY 1"
    ).fetchall()
    want = sorted(
        (a, next(k + 1 for k, e in enumerate(ends) if bytes(o) <= e), "0x" + bytes(o).hex())
        for a, o in markers
    )
    got = sorted(tuple(r) for r in offset_jobs.await_markers(spark, sf).collect())
    assert got == want


def test_approx_ranges_within_tolerance(spark, sf, con):
    n = con.execute("SELECT count(*) FROM adjustment_changes").fetchone()[0]
    r = range_jobs.key_ranges_approx(spark, sf).orderBy("range_no").collect()
    assert len(r) == 16 and r[0].lo is None and r[-1].hi is None
    for a, b in zip(r, r[1:]):
        assert a.hi == b.lo
    assert sum(x.n_rows for x in r) == n
    for x in r:
        lo = "TRUE" if x.lo is None else f"adj_id >= {x.lo}"
        hi = "TRUE" if x.hi is None else f"adj_id < {x.hi}"
        exact = con.execute(f"SELECT count(*) FROM adjustment_changes WHERE {lo} AND {hi}").fetchone()[0]
        assert x.n_rows == exact


def test_scan_partitioned_tags_every_row_once(spark, sf, con):
    tagged = range_jobs.scan_partitioned(spark, sf)
    ranges = range_jobs.key_ranges_distinct(spark, sf).collect()
    assert tagged.count() == con.execute("SELECT count(*) FROM adjustment_changes").fetchone()[0]
    per_range = {r.range_no: r.n_rows for r in tagged.groupBy("range_no").count().withColumnRenamed("count", "n_rows").collect()}
    assert {r.range_no: r.n_rows for r in ranges if r.n_rows} == per_range


def test_reconcile_labels_every_difference(spark, sf, con):
    got = {(r.client_id, r.bill_ent_id, r.adj_id): (r.status, r.n_diff)
           for r in apply_jobs.reconcile_adjustments(spark, sf).collect()}
    replica_sql = (
        "WITH last AS (" + apply_jobs._latest_sql("1, 2, 4") + ") SELECT "
        + apply_jobs.PAYLOAD_COLUMNS + " FROM last WHERE cdc_operation <> 1"
    )
    replica = {(r[3], r[0], r[1]): r for r in con.execute(replica_sql).fetchall()}
    source = {(r[3], r[0], r[1]): r for r in con.execute(
        "SELECT " + apply_jobs.PAYLOAD_COLUMNS + " FROM adjustment_base").fetchall()}
    want = {}
    for k in set(source) | set(replica):
        if k not in replica:
            want[k] = ("missing", 0)
        elif k not in source:
            want[k] = ("extra", 0)
        else:
            diff = sum(1 for a, b in zip(source[k], replica[k]) if a != b)
            if diff:
                want[k] = ("different", diff)
    assert got == want


def test_streamed_replicas_match_sql(spark, sf, con):
    want = _rows(con.execute(apply_jobs.APPLY_ADJUSTMENT_CHANGES_SQL).fetchall())
    assert _rows(stream_jobs.replicate_adjustments(spark, sf).collect()) == want
    assert _rows(stream_jobs.restart_after_stop(spark, sf).collect()) == want
    assert _rows(table_jobs.apply_by_key_range(spark, sf).collect()) == want


def test_resume_applies_only_changes_after_stored_offset(spark, sf, con):
    stored = con.execute(
        "SELECT last_offset FROM cdc_progress WHERE app_name = 'adj-replica' "
        "AND table_name = 'adjustment_changes'"
    ).fetchone()[0]
    sql = apply_jobs._applied_sql(f"AND cdc_start_lsn > unhex('{stored[2:]}')")
    assert _rows(stream_jobs.resume_from_progress(spark, sf).collect()) == _rows(con.execute(sql).fetchall())


def test_customer_replica_and_split_match_sql(spark, sf, con):
    latest = """SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY c_custkey ORDER BY
        cdc_start_lsn DESC, cdc_seqval DESC, cdc_operation DESC) AS rn
        FROM cust_changes WHERE cdc_operation IN (1, 2, 4)) t WHERE rn = 1 AND cdc_operation <> 1"""
    full = con.execute(f"SELECT c_custkey, c_name, c_address, c_nationkey, c_phone, c_acctbal, "
                   f"c_mktsegment, c_comment FROM ({latest})").fetchall()
    assert _rows(stream_jobs.replicate_customers(spark, sf).collect()) == _rows(full)
    person = con.execute(f"SELECT c_custkey, c_name, c_acctbal, c_mktsegment FROM ({latest})").fetchall()
    assert _rows(stream_jobs.split_customer_person(spark, sf).collect()) == _rows(person)


def test_logs_keep_every_row(spark, sf, con):
    n_cust = con.execute("SELECT count(*) FROM cust_changes").fetchone()[0]
    streamed = stream_jobs.change_stream(spark, sf)
    assert streamed.count() == n_cust
    raw = offset_jobs.read_table(spark, sf, "cust_changes")
    assert streamed.exceptAll(raw).count() == 0 and raw.exceptAll(streamed).count() == 0


def test_fan_out_and_all_tables_report_sizes(spark, sf, con):
    n = con.execute("SELECT count(*) FROM adjustment_changes").fetchone()[0]
    replica = con.execute(f"SELECT count(*), sum(adj_amt) FROM ({apply_jobs.APPLY_ADJUSTMENT_CHANGES_SQL})").fetchone()
    fan = {r.sink: r.row_count for r in stream_jobs.fan_out_sinks(spark, sf).collect()}
    sizes = [(bytes(o), c) for o, c in con.execute(
        "SELECT cdc_start_lsn, count(*) FROM adjustment_changes GROUP BY 1 ORDER BY 1").fetchall()]
    assert fan == {"append": n, "replica": replica[0], "counts": len(_greedy(sizes, 50000))}
    report = {r.target_table: (r.row_count, r.amount_total)
              for r in stream_jobs.replicate_all_tables(spark, sf).collect()}
    assert report["adjustment_replica"] == (replica[0], Decimal(replica[1]).quantize(Decimal("0.0001")))
    assert report["adjustment_audit"] == report["adjustment_replica"]
    assert report["cust_replica"] == report["cust_person"]


def test_load_refuses_nothing_on_clean_snapshot(spark, sf, con):
    base = con.execute("SELECT count(*) FROM adjustment_base").fetchone()[0]
    assert stream_jobs.load_adjustment_replica(spark, sf).count() == base


def test_commit_offsets_moves_one_row(spark, sf, con):
    newest = con.execute("SELECT '0x' || lower(hex(max(cdc_start_lsn))) FROM adjustment_changes").fetchone()[0]
    rows = {(r.app_name, r.table_name): r.last_offset for r in table_jobs.commit_offsets(spark, sf).collect()}
    stored = {(a, t): o for a, t, o in con.execute("SELECT * FROM cdc_progress").fetchall()}
    assert rows[("adj-replica", "adjustment_changes")] == newest
    del rows[("adj-replica", "adjustment_changes")], stored[("adj-replica", "adjustment_changes")]
    assert rows == stored


def test_hot_keys_match_sql(spark, sf, con):
    got = [tuple(r) for r in change_jobs.hot_keys(spark, sf).collect()]
    assert got == [tuple(r) for r in con.execute(change_jobs.HOT_KEYS_SQL).fetchall()]


@pytest.mark.parametrize("job, sql", [
    (history_jobs.adjustment_history, history_jobs.ADJUSTMENT_HISTORY_SQL),
    (history_jobs.field_audit_trail, history_jobs.FIELD_AUDIT_TRAIL_SQL),
    (history_jobs.lost_changes, history_jobs.LOST_CHANGES_SQL),
    (history_jobs.undo_changes, history_jobs.UNDO_CHANGES_SQL),
    (health_jobs.late_arrivals, health_jobs.LATE_ARRIVALS_SQL),
    (health_jobs.replica_freshness, health_jobs.REPLICA_FRESHNESS_SQL),
    (health_jobs.repair_replicas, health_jobs.REPAIR_REPLICAS_SQL),
    (health_jobs.stalled_streams, health_jobs.STALLED_STREAMS_SQL),
    (history_jobs.daily_closing_balances, history_jobs.DAILY_CLOSING_BALANCES_SQL),
    (feed_jobs.transaction_feed, feed_jobs.TRANSACTION_FEED_SQL),
    (stream_jobs.entity_balances, stream_jobs.ENTITY_BALANCES_SQL),
])
def test_history_and_health_jobs_match_sql(spark, sf, con, job, sql):
    got = job(spark, sf).collect()
    assert got and _rows(got) == _rows(con.execute(sql).fetchall())


def test_versions_at_an_offset_are_the_table_as_of_it(spark, sf):
    versions = history_jobs.adjustment_history(spark, sf).collect()
    starts = sorted(v.valid_from_offset for v in versions if v.valid_from_offset)
    middle = starts[len(starts) // 2]
    valid = [v[:19] for v in versions
             if (v.valid_from_offset or "") <= middle and (v.valid_to_offset or "1") > middle]
    changes = offset_jobs.between(offset_jobs.read_table(spark, sf, "adjustment_changes"), "cdc_start_lsn", None, middle)
    base = offset_jobs.read_table(spark, sf, "adjustment_base")
    assert _rows(valid) == _rows(apply_jobs.apply_changes(base, changes, apply_jobs.ADJUSTMENT_SPEC).collect())


def test_all_kinds_of_lost_changes_are_found(spark, tmp_path):
    """A made-up log in which one insert, update and delete each do not fit."""
    from decimal import Decimal

    from changetide.sources.tables import ADJUSTMENT_CHANGES, ADJUSTMENT_PAYLOAD

    def row(key, amount, schema, **meta):
        values = {"client_id": 1, "bill_ent_id": 2, "adj_id": key, "adj_amt": Decimal(amount), **meta}
        return tuple(values.get(name) for name in schema.fieldNames())

    story = [(1, 2, 10, 5), (2, 4, 11, 5), (3, 1, 12, 7), (4, 3, 13, 7), (4, 4, 13, 8), (5, 1, 13, 8), (6, 1, 13, 8)]
    changes = [row(key, amount, ADJUSTMENT_CHANGES, cdc_start_lsn=bytes([at]), cdc_seqval=b"s", cdc_operation=op)
               for at, op, key, amount in story]
    spark.createDataFrame(changes + changes[:2], ADJUSTMENT_CHANGES).write.parquet(f"{tmp_path}/adjustment_changes.parquet")
    base = [row(key, 5, ADJUSTMENT_PAYLOAD) for key in (10, 12, 13)]
    spark.createDataFrame(base, ADJUSTMENT_PAYLOAD).write.parquet(f"{tmp_path}/adjustment_base.parquet")
    found = {(r.adj_id, r.cdc_operation, r.status) for r in history_jobs.lost_changes(spark, str(tmp_path)).collect()}
    assert found == {(10, 2, "present"), (11, 4, "absent"), (12, 1, "different"), (13, 4, "different"), (13, 1, "absent")}


def test_replication_batches_follow_each_target_budget(spark, sf, con):
    got = {}
    for r in offset_jobs.replication_batches(spark, sf).collect():
        got.setdefault(r.target_table, []).append((r.batch_no, r.end_offset, r.n_rows))
    want = {}
    for source, target, cap in con.execute(
        "SELECT source_table, target_table, coalesce(max_events, 50000) FROM replication_map").fetchall():
        sizes = con.execute(f"SELECT cdc_start_lsn, count(*) FROM {source} GROUP BY 1 ORDER BY 1").fetchall()
        ends, rows = [], 0
        for i, (offset, n) in enumerate(sizes):
            if i == 1 or i and rows + n > cap:
                ends.append((len(ends) + 1, "0x" + bytes(sizes[i - 1][0]).hex(), rows))
                rows = 0
            rows += n
        want[target] = [*ends, (len(ends) + 1, "0x" + bytes(sizes[-1][0]).hex(), rows)]
    assert {t: sorted(batches) for t, batches in got.items()} == want
