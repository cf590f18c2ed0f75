"""The manifest against a tree built in one piece, on rows made up for these tests."""

from hashlib import sha256

from pyspark.sql import functions as F

from changetide.llm import manifest as m

SCHEMA = "id long, part string, value string, digest string"


def digest(text):
    return sha256(text.encode()).hexdigest()


def tree(leaves):
    """The top of a tree and the siblings of every leaf, level by level."""
    siblings, level, size = [[] for _ in leaves], leaves, 1
    while len(level) > 1:
        for i, found in enumerate(siblings):
            at = i // size
            run = level[at // 16 * 16 : at // 16 * 16 + 16]
            found.append((run[: at % 16], run[at % 16 + 1 :]))
        level = [digest("".join(level[i : i + 16])) for i in range(0, len(level), 16)]
        size *= 16
    return level[0], siblings


def field(value):
    return "-" if value is None else f"{len(str(value).encode())}:{value}"


def expected(rows):
    groups = {}
    for row in rows:
        groups.setdefault(row[1], []).append((row[0], digest("".join(map(field, row[:3])))))
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    for name in names:
        groups[name].sort(key=lambda leaf: (leaf[0] is not None, leaf[0] or 0, leaf[1]))
    tops = {name: tree([leaf for _, leaf in groups[name]]) for name in names}
    root, upper = tree([tops[name][0] for name in names])
    out = []
    for name, above in zip(names, upper):
        top, siblings = tops[name]
        for (row_id, leaf), own in zip(groups[name], siblings):
            proof = "".join("".join(before + after) for before, after in own + above)
            out.append((row_id, leaf, top, root, digest(proof)))
    return out


def proofs(spark, rows, changed=()):
    table = spark.createDataFrame([(*r, "clash") for r in rows], SCHEMA)
    leaves = table.withColumn("leaf", m.row_digest(F.col("id"), F.col("part"), F.col("value")))
    claimed = F.when(F.col("id").isin(*changed), m.row_digest(F.col("id"), F.col("part"), F.lit("forged")))
    leaves = leaves.withColumn("claimed", claimed if changed else F.lit(None))
    return m.manifest(leaves, "leaf", "part", "id", ["id", "digest"], "claimed").collect()


def test_large_small_and_null_groups(spark):
    rows = [(i, "large", f"v{i}") for i in range(4400)]  # more than two levels of superblocks would hold
    rows += [(i, f"g{i % 20}", "é" * (i % 5)) for i in range(300)]
    rows += [(2**60 + 1, None, None), (None, None, "x"), (7, "single", ""), (8, "twice", "a"), (8, "twice", "a")]
    got = proofs(spark, rows, changed=[5, 4399, 7])
    assert sorted(((r["id"], r["leaf"], r["subroot"], r["root"], r["proof_sha256"]) for r in got), key=str) == sorted(
        expected(rows), key=str
    )
    assert {r["id"] for r in got if r["folded_root"] != r["root"]} == {5, 4399, 7}
    assert all(m.fold(r["leaf"], r["proof"]) == r["root"] and r["digest"] == "clash" for r in got)


def test_many_groups_one_row_and_none(spark):
    many = [(i, f"g{i}", "x") for i in range(600)]  # the tree over the groups has superblocks of its own
    got = proofs(spark, many)
    assert sorted((r["id"], r["leaf"], r["subroot"], r["root"], r["proof_sha256"]) for r in got) == sorted(expected(many))
    (only,) = proofs(spark, [(1, "g", "x")])
    assert only["leaf"] == only["subroot"] == only["root"] == only["folded_root"]
    assert only["proof_sha256"] == digest("")
    assert proofs(spark, []) == []
