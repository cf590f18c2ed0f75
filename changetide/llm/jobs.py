"""Jobs that run the operators of this package over a folder of tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changetide.llm import (
    contamination,
    embeddings,
    jaccard,
    licenses,
    line_frequency,
    manifest,
    mixing,
    repeats,
    token_files,
    toxicity,
    whitening,
)
from changetide.llm import token_counts as token_counting
from changetide.sinks.storage import materialised, run_folder


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _held_out(doc_id) -> F.Column:
    """Every fourth id or so, by checksum, stays out of training."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2


def labelled_for_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """The labels that are not held out."""
    return _table(spark, data_dir, "labels").where(~_held_out(F.col("doc_id")))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, by a network trained on labels that are not held out."""
    docs = _table(spark, data_dir, "documents")
    model = toxicity.train(docs, labelled_for_training(spark, data_dir))
    scored = toxicity.score_documents(docs, model)
    return scored.select(
        "doc_id",
        _held_out(F.col("doc_id")).alias("held_out"),
        "score",
        (F.col("score") >= 0.3).cast("int").alias("predicted"),
    )


def benchmark_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document lies in passages of the benchmark items, and in which."""
    docs, items = _table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark")
    report = contamination.contamination(docs, items)
    return report.select(
        "doc_id",
        "n_words",
        F.size("hits").cast("long").alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        contamination.is_contaminated(report).alias("contaminated"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document a mix by source weights 5, 2, 1 takes."""
    docs = _table(spark, data_dir, "documents").select(
        "doc_id", "source", mixing.word_count(F.col("text")).alias("size")
    )
    sizes, quotas = mixing.source_plan(docs, [5, 2, 1])
    mixed = mixing.with_uses(docs, F.array("source"), F.col("size"), quotas)
    plan = spark.createDataFrame(
        [(s, sizes[s], float(quotas[s])) for s in sizes],
        "_source string, source_size long, target double",
    )
    return mixed.join(F.broadcast(plan), F.col("source").eqNullSafe(F.col("_source"))).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("_uses")).alias("taken")
    )


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Position, length and checksum of every document's token ids, as read from ORC files."""
    path = run_folder(spark, "tokens")
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    token_files.write_tokens(_table(spark, data_dir, "documents"), tokenizer, path, end_id=2)
    return token_files.digests(token_files.read_tokens(spark, path))


def shingle_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose five-word shingle sets overlap by 75 percent or more."""
    return jaccard.jaccard_groups(_table(spark, data_dir, "documents"))


def vector_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embeddings with a cosine of 0.95 or more to others, and their groups."""
    return embeddings.near_copies(_table(spark, data_dir, "embeddings"))


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """License notices in all documents."""
    return licenses.license_notices(_table(spark, data_dir, "documents"))


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts of all documents under a unigram vocabulary of 32,000 pieces."""
    pieces = token_counting.ranked_pieces(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return token_counting.count_tokens(_table(spark, data_dir, "documents"), pieces)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What remains of every document without the passages of earlier ones."""
    cut = repeats.without_repeats(_table(spark, data_dir, "documents"))
    removed = F.aggregate(
        F.zip_with("begins", "ends", lambda a, b: b - a), F.lit(0).cast("long"), lambda x, y: x + y
    )
    return cut.select(
        "doc_id",
        (F.length("kept") + removed).alias("n_bytes"),
        removed.alias("n_removed"),
        F.size("begins").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def line_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of every document and whether it stands without the lines its source repeats."""
    report = line_frequency.line_report(_table(spark, data_dir, "documents"))
    return report.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "n_removed_words",
    )


_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def manifest_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's proof in the manifest of its table, checked against a copy with altered texts.

    In the copy about a fifth of the documents, chosen by checksum, have their
    text in lower case; the manifest must find just those that this changes.
    """
    docs = _table(spark, data_dir, "documents")
    row = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    altered = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    digests = docs.select(
        "doc_id",
        "source",
        manifest.row_digest(*row, F.col("text")).alias("leaf"),
        F.when(
            altered, manifest.row_digest(*row, F.translate("text", _UPPER, _LOWER))
        ).alias("claimed"),
    )
    proofs = manifest.manifest(digests, "leaf", "source", "doc_id", ["doc_id"], "claimed")
    return proofs.select(
        "doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root",
        (F.col("folded_root") == F.col("root")).alias("verified"),
    )


#: Whitened coordinates that are returned for each embedding.
COMPONENTS = 16
WHITENED = """vec_id long, component int, n long, deviation long,
    whitened double, explained double, identity_error double"""


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first 16 whitened coordinates of every embedding, a row for each."""
    vectors = materialised(whitening.usable_vectors(_table(spark, data_dir, "embeddings")).select("vec_id", "x"), "vectors")
    model = whitening.fit(vectors)
    if model is None:
        return spark.createDataFrame([], WHITENED)
    k = min(COMPONENTS, len(model.variances))
    shares = F.array(*[F.lit(float(v / model.total_variance)) for v in model.variances[:k]])
    coordinates = whitening.whitened(vectors, model, k, ["vec_id"])
    return coordinates.select("vec_id", "deviation", F.posexplode("whitened").alias("_at", "whitened")).select(
        "vec_id",
        (F.col("_at") + 1).alias("component"),
        F.lit(model.n).cast("long").alias("n"),
        "deviation",
        "whitened",
        shares[F.col("_at")].alias("explained"),
        F.lit(whitening.identity_error(vectors, model, k)).alias("identity_error"),
    )
