"""From raw documents to token files: the stages of a training corpus.

Each stage takes (spark, docs, data_dir) and works on everything the one
before it kept.  Its result is written as Parquet and read back, so a stage
never recomputes its predecessors and survives lost executors.  All stages
but the last return the columns of ``documents``.

The filtering stages keep documents without text, as nothing speaks against
them, and keep or drop equal rows together.  The source
mix counts no words in a document without text; the token files hold its end
token alone, and one entry for every row.  An empty table gives an empty result.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changetide.llm import contamination, jaccard, mixing, token_files, toxicity
from changetide.llm.jobs import labelled_for_training
from changetide.sinks.storage import materialised, run_folder


def without_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the toxicity network does not reject."""
    model = toxicity.train(docs, labelled_for_training(spark, data_dir))
    return toxicity.non_toxic(docs, model)


def without_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document, the one with the smallest id, of each group of near copies."""
    return jaccard.one_of_each_group(docs)


def without_benchmark(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that are not contaminated by benchmark items."""
    return contamination.decontaminated(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def mixed_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents as often as the source mix takes them, repeats as rows of their own."""
    sized = docs.select("doc_id", "source", mixing.word_count(F.col("text")).alias("size"))
    quotas = mixing.source_plan(sized, [5, 2, 1])[1]
    used = mixing.with_uses(docs, F.array("source"), mixing.word_count(F.col("text")), quotas)
    copies = F.explode(F.sequence(F.lit(1), F.col("_uses")))
    return used.where("_uses > 0").withColumn("_copy", copies).select(docs.columns)


def token_table(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Position, length and checksum of every document's ids in the token files."""
    path = run_folder(spark, "tokens")
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    token_files.write_tokens(docs, tokenizer, path, end_id=2)
    return token_files.digests(token_files.read_tokens(spark, path))


STAGES = [
    ("toxicity", without_toxic),
    ("n-gram Jaccard join", without_near_copies),
    ("benchmark decontamination", without_benchmark),
    ("source mix", mixed_sources),
    ("token files", token_table),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents table in ``data_dir``."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialised(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
