import random

from pyspark.sql import functions as F

from changetide.functions.offsets import (
    bytes_to_text,
    offset_bytes,
    offset_increment,
    offset_to_text,
    text_to_offset,
)


def test_text_round_trip_and_order_law(spark):
    rng = random.Random(7)
    values = [bytes(10), b"\xff" * 10, b"\x7f" + b"\xff" * 9, b"\x80" + bytes(9)]
    values += [rng.randbytes(10) for _ in range(40)]
    df = spark.createDataFrame([(v,) for v in values], "o binary")
    rows = df.select("o", offset_to_text("o").alias("t")).collect()
    for r in rows:
        assert r.t == "0x" + bytes(r.o).hex()
    back = df.select(text_to_offset(offset_to_text("o")).alias("b")).collect()
    assert sorted(bytes(r.b) for r in back) == sorted(values)
    by_text = [r.o for r in df.orderBy(offset_to_text("o")).collect()]
    by_bytes = [r.o for r in df.orderBy("o").collect()]
    assert by_text == by_bytes == sorted(values)


def test_parse_rejects_malformed_text(spark):
    texts = ["0x0000032622D686480000", "0X00000326d9fb89c20000", "00000326d9fb89c20000",
             "0x123", "0x0000032622D68648000g", None, " 0x00000326d9fb89c20000"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.b for r in df.select(text_to_offset("t").alias("b")).collect()]
    assert bytes(got[0]).hex() == "0000032622d686480000"
    assert bytes(got[1]).hex() == "00000326d9fb89c20000"
    assert got[2:] == [None] * 5


def test_increment_carries_across_all_bytes(spark):
    rng = random.Random(3)
    values = [bytes(10), b"\xff" * 10, bytes(5) + b"\xff" * 5, b"\x01" + b"\xff" * 9]
    values += [rng.randbytes(10) for _ in range(30)]
    df = spark.createDataFrame([(v,) for v in values], "o binary")
    for r in df.select("o", offset_increment("o").alias("n")).collect():
        want = (int.from_bytes(r.o, "big") + 1) % (1 << 80)
        assert r.n == "0x" + want.to_bytes(10, "big").hex()


def test_python_twins():
    assert offset_bytes("0x00000326D9FB89C20000") == bytes.fromhex("00000326d9fb89c20000")
    assert bytes_to_text(bytes.fromhex("00000326d9fb89c20000")) == "0x00000326d9fb89c20000"
    assert offset_bytes(None) is None


def test_offset_text_with_a_final_newline_is_refused(spark):
    df = spark.createDataFrame([("0x" + "0a" * 10 + "\n",)], "t string")
    assert df.select(text_to_offset("t").alias("b")).first().b is None
