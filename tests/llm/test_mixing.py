"""Targets, flow and selection of the source mix."""

from pyspark.sql import functions as F

from changetide.llm import mixing


def test_targets_reshare_what_a_full_source_cannot_take():
    got = mixing.targets({"a": 10, "b": 100, "c": 90}, {"a": 5, "b": 2, "c": 1}, 200)
    assert got["a"] == 30 and abs(sum(got.values()) - 200) < 1e-9
    assert abs(got["b"] - 2 * got["c"]) < 1e-9
    assert mixing.targets({}, {}, 0) == {}


def test_flow_reroutes_a_shared_pattern():
    patterns, members = {"a": 10, "ab": 10}, {"a": ["a"], "ab": ["a", "b"]}
    assert mixing.flow(patterns, members, {"a": 10, "b": 10}, 3) == {"a": 10, "ab": 10}
    assert mixing.flow(patterns, members, {"a": 20, "b": 10}, 3) == {"a": 20, "ab": 10}
    assert mixing.flow(patterns, members, {"a": 100, "b": 100}, 3) == {"a": 30, "ab": 30}


def test_mix_meets_targets_and_repeats_itself(spark):
    rows = [(i, None if i % 7 == 0 else f"s{i % 3}", "w " * (i % 50), "x") for i in range(600)]
    docs = spark.createDataFrame(rows + [(1, "s1", "w", "x"), (None, "s0", "a b", "x"), (700, "s0", None, "x")],
                                 "doc_id long, source string, text string, size string")
    sized = docs.select("doc_id", "source", mixing.word_count(F.col("text")).alias("size"))
    sizes, quotas = mixing.source_plan(sized, [5, 2, 1])
    assert list(sorted(sizes, key=str)) == [None, "s0", "s1", "s2"]
    run = lambda: mixing.with_uses(docs, F.array("source"), mixing.word_count(F.col("text")), quotas)
    used = run().collect()
    assert len(used) == len(rows) + 3 and max(r._uses for r in used) <= 3
    assert sorted(map(str, used)) == sorted(map(str, run().collect()))
    for source, target in quotas.items():
        taken = sum(len((r.text or "").split()) * r._uses for r in used if r.source == source)
        assert abs(taken - target) < 0.02 * target
    empty = mixing.with_uses(docs.limit(0), F.array("source"), F.col("doc_id"), {})
    assert empty.count() == 0


def test_overlapping_sources(spark):
    docs = spark.createDataFrame([(i, ["a"] if i % 2 else ["b", "a"]) for i in range(400)], "doc_id long, s array<string>")
    used = mixing.with_uses(docs, F.col("s"), F.lit(10).cast("long"), {"a": 3000, "b": 1000}).collect()
    assert sum(10 * r._uses for r in used) == 4000


def test_long_documents_do_not_end_the_mix(spark):
    sizes = {i: 100 for i in range(1000)} | {i: 100_000 for i in range(1000, 1010)}
    docs = spark.createDataFrame([*sizes.items()], "doc_id long, size long")
    used = mixing.with_uses(docs, F.array(F.lit("a")), F.col("size"), {"a": 90_000}).collect()
    assert sum(r.size * r._uses for r in used) == 90_000


def test_mix_takes_every_document_that_still_fits(spark):
    rows = [(i % 900, "ab"[i % 2], 1 + i * i % 997) for i in range(1000)] + [(None, "a", 400)] * 3
    docs = spark.createDataFrame(rows, "doc_id long, source string, size long")
    place = F.shiftright(F.xxhash64(F.lit(1), F.col("doc_id")), 1)
    quotas = {"a": 30_011, "b": 777}
    used = mixing.with_uses(docs, F.array("source"), F.col("size"), quotas).withColumn("place", place).collect()
    for source, gap in quotas.items():
        units = {}
        for r in used:
            if r.source == source:
                units.setdefault(r.place, []).append(r)
        for _, same in sorted(units.items()):
            fits = sum(r.size for r in same) <= gap
            gap -= fits * sum(r.size for r in same)
            assert {r._uses for r in same} == {int(fits)}
