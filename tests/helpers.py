"""Small helpers shared by the tests: made-up change logs and a brute-force replay."""

from __future__ import annotations

import random

from pyspark.sql import types as T

CHANGE_SCHEMA = T.StructType(
    [
        T.StructField("lsn", T.BinaryType()),
        T.StructField("seq", T.BinaryType()),
        T.StructField("op", T.IntegerType()),
        T.StructField("k1", T.LongType()),
        T.StructField("k2", T.StringType()),
        T.StructField("amount", T.DecimalType(18, 4)),
        T.StructField("note", T.StringType()),
    ]
)
PAYLOAD_SCHEMA = T.StructType([f for f in CHANGE_SCHEMA.fields if f.name in ("k1", "k2", "amount", "note")])


def lsn(n: int) -> bytes:
    """A 10-byte offset; high bytes set so that signed and unsigned order differ."""
    return (n + (0xF0 << 72)).to_bytes(10, "big") if n % 7 == 0 else n.to_bytes(10, "big")


def random_log(seed: int, n_keys: int = 12, n_events: int = 120):
    """Made-up change rows over a few keys: inserts, updates, deletes, copies, shared offsets."""
    rng = random.Random(seed)
    rows = []
    offsets = sorted(rng.sample(range(1, 10_000), n_events // 3))
    for i in range(n_events):
        o = offsets[rng.randrange(len(offsets))]
        k = rng.randrange(n_keys)
        op = rng.choice([1, 2, 2, 3, 4, 4, 5])
        note = rng.choice(["a", " b ", "", None, "Ünï", "東京"])
        row = (o, i % 5, op, k % 4, f"key{k // 4}", rng.randint(-10**6, 10**6), note)
        rows.append(row)
        if rng.random() < 0.1:
            rows.append(row)  # an exact copy delivered twice
    return rows


def to_spark_rows(rows):
    from decimal import Decimal

    out = []
    for o, s, op, k1, k2, amt, note in rows:
        out.append((lsn(o), s.to_bytes(10, "big"), op, k1, k2, Decimal(amt) / 10000, note))
    return out


def replay(base: dict, rows) -> dict:
    """Apply events one by one in offset order: the definition of the ordered apply."""
    table = dict(base)
    ordered = sorted(rows, key=lambda r: (lsn(r[0]), r[1].to_bytes(10, "big") if isinstance(r[1], int) else r[1], r[2]))
    for o, s, op, k1, k2, amt, note in ordered:
        key = (k1, k2)
        if op in (2, 4):
            table[key] = (amt, note)
        elif op == 1:
            table.pop(key, None)
    return table
