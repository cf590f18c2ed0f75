"""Ranged reads of a change table through JDBC, on an embedded in-memory Derby database."""

from pyspark.sql import functions as F
from pyspark.sql import types as T

from changetide.operators.ranges import assign_ranges
from changetide.sources.changelog import JdbcChangeSource

URL = "jdbc:derby:memory:changetide_test;create=true"
PROPS = {"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver"}


def test_offset_and_key_ranges_read_every_row_once(spark):
    rows = [(lsn, lsn * 10 + i, 2 if i else 1, (lsn * 7 + i) % 23, f"v{lsn}-{i}")
            for lsn in range(1, 40) for i in range(3)]
    rows.append((41, 410, 2, None, "null key"))
    df = spark.createDataFrame(rows, "lsn long, seq long, op int, k long, v string")
    df.write.jdbc(URL, "CHANGES", mode="overwrite", properties=PROPS)
    src = JdbcChangeSource(URL, "CHANGES", "\"lsn\"", properties=PROPS)
    assert "driver" not in repr(src)

    whole = src.read(spark, start=5, end=30)
    assert whole.count() == df.where((F.col("lsn") > 5) & (F.col("lsn") <= 30)).count()

    bounds = [6, 12, 18]
    ranged = src.read(spark, start=None, end=50, bounds=bounds, key_sql="\"k\"")
    assert ranged.rdd.getNumPartitions() == len(bounds) + 1
    assert ranged.count() == df.count()
    per_part = ranged.withColumn("p", F.spark_partition_id()).withColumn(
        "r", assign_ranges(F.col("k"), bounds)
    )
    assert per_part.where(F.col("p") + 1 != F.col("r")).count() == 0


def test_a_stream_follows_a_database_table(spark, tmp_path):
    from changetide.operators.apply import apply_changes
    from changetide.sinks.keyed_table import KeyedTable
    from changetide.spec import ChangeSpec
    from changetide.streaming.batches import Cut, TransactionBatches
    from changetide.streaming.markers import await_markers
    from changetide.streaming.sinks import replica_sink
    from changetide.streaming.source import follow_database

    rows = [(lsn, i, [2, 4, 1][(lsn + i) % 3], (lsn * 3 + i) % 11, f"v{lsn}-{i}")
            for lsn in range(1, 30) for i in range(4)]
    schema = "lsn long, seq long, op int, k long, v string"
    write = lambda part, mode: spark.createDataFrame(part, schema).write.jdbc(
        URL, "FOLLOWED", mode=mode, properties=PROPS)
    write(rows[:60], "overwrite")
    src = JdbcChangeSource(URL, "FOLLOWED", "\"lsn\"", properties=PROPS)
    spec = ChangeSpec(keys=("k",), offset="lsn", sequence="seq", operation="op", metadata=("lsn", "seq", "op"))
    empty = spark.createDataFrame([], "k long, v string")
    table, _ = KeyedTable.create(spark, str(tmp_path / "replica"), empty, ("k",), "k", 2,
                                 position="struct<offset:bigint,sequence:bigint,operation:int>")
    batches = TransactionBatches(spark, replica_sink(table, spec), Cut("lsn", 25), str(tmp_path / "batches"),
                                 str(tmp_path / "checkpoint"))
    delivered = lambda: batches.log(T.LongType()).agg(F.max("end_offset")).first()[0]
    query = follow_database(spark, src, delivered, batches, str(tmp_path / "checkpoint"), 0)
    try:
        write([*rows[60:], (99, 0, 2, 99, "marker")], "append")
        marker = spark.createDataFrame([(99,)], "k long")
        assert await_markers(table.read, marker, ["k"], retries=60, interval_seconds=1)
    finally:
        query.stop()
    want = {(r.k, r.v) for r in apply_changes(empty, src.read(spark), spec).collect()}
    assert {(r.k, r.v) for r in table.read().collect()} == want
    assert all(b.n_rows <= 25 for b in batches.log(T.LongType()).collect())
