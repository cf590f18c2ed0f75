"""Mixing sources to target sizes by min-cost flow.

A document may belong to several sources.  Documents are first added up by
membership pattern, which leaves a small table.  A min-cost flow routes the
words of each pattern to the sources' targets; the second and third use of a
text cost more than the first, so repetition is spread before it deepens.
Each pattern then takes whole passes over its documents and, for what is
left, goes through them in the order of a seeded hash and takes every one that
still fits.  This comes down to a few stretches of the order with a greatest
size each.  The decision for a document needs only its pattern's row, so texts
are never shuffled.
"""

from __future__ import annotations

import json
from collections import deque

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from changetide.sinks.storage import materialised

#: Places in the seeded order have 63 bits; their first 13 name a bucket, in which the cut is found.
_BUCKET_BITS = 50
_FIRST, _LAST = -(2**63), 2**63 - 1


def word_count(text: Column) -> Column:
    """Runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def targets(sizes: dict, weights: dict, total: float, max_repeats: int = 3) -> dict[object, float]:
    """Shares of ``total`` by weight, none above ``max_repeats`` times its source's size.

    What a source cannot take is shared out again among the others.
    """
    share, open_ = {s: 0.0 for s in sizes}, set(sizes)
    while open_:
        left = total - sum(v for s, v in share.items() if s not in open_)
        weight = sum(weights[s] for s in open_)
        for s in open_:
            share[s] = left * weights[s] / weight
        full = {s for s in open_ if share[s] > max_repeats * sizes[s]}
        for s in full:
            share[s] = float(max_repeats * sizes[s])
        if not full:
            break
        open_ -= full
    return share


def flow(patterns: dict[str, int], members: dict[str, list], quotas: dict, repeats: int) -> dict:
    """Words that each pattern gives, by successive cheapest paths.

    Arcs lead from a pattern to its sources.  The k-th use of a pattern's
    words costs k - 1, and a path may take back words that a source got from
    one pattern in order to replace them from another.
    """
    given = {p: 0 for p in patterns}
    sent = {p: {s: 0 for s in members[p]} for p in patterns}
    users: dict[object, list] = {}
    for p in patterns:
        for s in members[p]:
            users.setdefault(s, []).append(p)
    open_ = {s: int(round(quotas.get(s, 0))) for s in users}
    for level in range(1, repeats + 1):  # cheaper uses first: costs are convex
        for start in sorted(patterns):
            while (room := patterns[start] * level - given[start]) > 0:
                came: dict = {("p", start): None}
                queue, end = deque([("p", start)]), None
                while queue and end is None:
                    kind, node = at = queue.popleft()
                    if kind == "s" and open_[node] > 0:
                        end = at
                    steps = members[node] if kind == "p" else [q for q in users[node] if sent[q][node]]
                    for step in steps:
                        key = ("s" if kind == "p" else "p", step)
                        if key not in came:
                            came[key] = at
                            queue.append(key)
                if end is None:
                    break
                path = [end]
                while came[path[-1]]:
                    path.append(came[path[-1]])
                arcs = list(zip(path[1:], path))
                amount = min([room, open_[end[1]]] + [sent[b[1]][a[1]] for a, b in arcs if a[0] == "s"])
                for a, b in arcs:
                    if a[0] == "p":
                        sent[a[1]][b[1]] += amount
                    else:
                        sent[b[1]][a[1]] -= amount
                given[start] += amount
                open_[end[1]] -= amount
    return given


def _next_cuts(units: DataFrame, gaps: DataFrame) -> DataFrame:
    """How far each pattern can go on before a unit that fits its gap alone no longer fits.

    ``gaps`` has pattern, after and gap.  The result has pattern, cut (the last
    place reached) and words; patterns without a fitting unit have no row.
    """
    fitting = units.join(F.broadcast(gaps), "pattern").where("place > after and size <= gap")
    filled = fitting.groupBy("pattern", "bucket", "gap").agg(F.sum("size").alias("size"))
    up_to = Window.partitionBy("pattern")
    reached = filled.withColumn("upto", F.sum("size").over(up_to.orderBy("bucket")))
    edges = reached.groupBy("pattern").agg(
        F.min(F.when(F.col("upto") > F.col("gap"), F.col("bucket"))).alias("edge"),
        F.coalesce(F.max(F.when(F.col("upto") <= F.col("gap"), F.col("upto"))), F.lit(0)).alias("words"),
    )
    edges = materialised(edges, "mix-edges")
    inside = fitting.join(F.broadcast(edges), "pattern").where("bucket = edge")
    inside = inside.withColumn("upto", F.sum("size").over(up_to.orderBy("place")))
    taken = inside.where("words + upto <= gap").groupBy("pattern")
    taken = taken.agg(F.max("place").alias("cut"), F.max("upto").alias("upto"))
    before = F.col("edge") * F.lit(2**_BUCKET_BITS) - 1
    return edges.join(F.broadcast(taken), "pattern", "left").select(
        "pattern",
        F.coalesce("cut", before, F.lit(_LAST)).alias("cut"),
        (F.col("words") + F.coalesce("upto", F.lit(0))).alias("words"),
    )


def _stretches(units: DataFrame, needs: dict[str, int]) -> dict[str, list[tuple[int, int, int]]]:
    """Stretches (after, cut, most) of the order, in which a pattern takes all units up to size ``most``.

    Together they are what one walk through the order takes if it skips each
    unit that is larger than what is still needed.
    """
    found: dict[str, list] = {p: [] for p in needs}
    open_ = {p: (_FIRST, need) for p, need in needs.items() if need > 0}
    while open_:
        gaps = [(p, *at) for p, at in open_.items()]
        gaps = units.sparkSession.createDataFrame(gaps, "pattern string, after long, gap long")
        before, open_ = open_, {}
        for row in _next_cuts(units, gaps).collect():
            after, gap = before[row.pattern]
            found[row.pattern].append((after, row.cut, gap))
            if row.words < gap and row.cut < _LAST:
                open_[row.pattern] = (row.cut, gap - row.words)
    return found


def with_uses(
    docs: DataFrame, sources: Column, size: Column, quotas: dict, max_repeats: int = 3, seed: int = 1
) -> DataFrame:
    """``docs`` with a last column ``_uses``: how often the mix takes each row.

    ``sources`` is the array of sources a row belongs to, ``size`` its words.
    Rows are picked by a hash of doc_id and seed, so reruns agree and repeated
    ids share their fate.  Rows of size 0 and rows outside every quota give 0.
    """
    key = F.to_json(F.array_sort(F.array_distinct(sources)))
    order = F.shiftright(F.xxhash64(F.lit(seed), F.col("doc_id")), 1)
    rows = docs.select(key.alias("pattern"), order.alias("place"), size.alias("size")).where("size > 0")
    units = rows.groupBy("pattern", "place").agg(F.sum("size").alias("size"), F.min("size").alias("least"))
    units = materialised(units.withColumn("bucket", F.shiftright("place", _BUCKET_BITS)), "mix-sizes")
    sums = units.groupBy("pattern").agg(F.sum("size").alias("size")).collect()
    patterns = {r.pattern: r.size for r in sums}
    given = flow(patterns, {p: json.loads(p) for p in patterns}, quotas, max_repeats)
    found = _stretches(units, {p: given[p] % n for p, n in patterns.items()})

    def inside(place: Column, size: Column) -> Column:
        return F.exists("_taken", lambda t: (place > t.after) & (place <= t.cut) & (size <= t.most))

    spark = docs.sparkSession
    schema = "_pattern string, _passes long, _taken array<struct<after: long, cut: long, most: long>>"
    rules = spark.createDataFrame([(p, given[p] // n, found[p]) for p, n in patterns.items()], schema)
    # Rows of a repeated id may each be small enough where all of them together are not.
    repeated = units.where("least < size").join(F.broadcast(rules), F.col("pattern") == F.col("_pattern"))
    apart = repeated.where(inside(F.col("place"), F.col("least")) & ~inside(F.col("place"), F.col("size")))
    skipped: dict[str, list[int]] = {p: [] for p in patterns}
    for row in apart.select("pattern", "place").collect():
        skipped[row.pattern].append(row.place)
    rules = spark.createDataFrame(
        [(p, given[p] // n, found[p], skipped[p]) for p, n in patterns.items()], f"{schema}, _skipped array<long>"
    )
    extra = (inside(order, size) & ~F.array_contains("_skipped", order)).cast("long")
    uses = F.when(size > 0, F.col("_passes") + extra)
    joined = docs.join(F.broadcast(rules), key == F.col("_pattern"), "left")
    return joined.select(*[docs[f"`{c}`"] for c in docs.columns], F.coalesce(uses, F.lit(0)).alias("_uses"))


def source_plan(docs: DataFrame, weights: list[int], max_repeats: int = 3) -> tuple[dict, dict]:
    """Words and target of every source, from columns source and size.

    The weights go round the sources in code-point order, null last.
    """
    rows = docs.groupBy("source").agg(F.sum("size").alias("size")).collect()
    sizes = {r.source: r.size for r in rows}
    ordered = sorted(sizes, key=lambda s: (s is None, s or ""))
    shares = {s: weights[i % len(weights)] for i, s in enumerate(ordered)}
    return sizes, targets(sizes, shares, sum(sizes.values()), max_repeats)
