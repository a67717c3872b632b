"""Prepares a corpus for training: STAGES in order, each over all that the last one kept.

Each stage is a function of (spark, docs, folder) that returns a DataFrame; all but the
last keep the columns of ``docs``. The folder holds the labels that the toxicity model
learns from and the benchmark that must not occur in the corpus.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm import credentials, leaks, near_copies, sentence_pieces, toxicity
from panelcast.llm.jobs import tokenizer_file
from panelcast.llm.storage import stored


def _by_text(docs: DataFrame) -> DataFrame:
    """``docs`` with a hash of each text; merged sources may use an id for several texts."""
    return docs.withColumn("_text_hash", F.xxhash64(F.coalesce("text", F.lit(""))))


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Removes documents that the toxicity model gives 0.5 or more.

    The model learns from the labelled documents that reach this stage. Without labels
    nothing is known to be toxic, so every document stays. Null and empty texts score as texts
    without words.
    """
    weights = toxicity.train(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    if not weights.any():
        return docs
    hashed = _by_text(docs)
    # Only hashes of toxic texts leave the scoring, so no task holds whole rows beside it.
    scores = toxicity.score(hashed.select("_text_hash", "text"), weights)
    toxic = stored(scores.where("toxicity >= 0.5").select("_text_hash").distinct(), "toxic-texts")
    return hashed.join(toxic, "_text_hash", "left_anti").select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps the document with the smallest id of each group of near copies.

    Rows that repeat an id and its text are reduced to one; different texts with one id are
    different documents. Rows without an id stay, as does every text without words.
    """
    hashed = _by_text(docs)
    known, keys = hashed.where("doc_id is not null"), ["doc_id", "_text_hash"]
    groups = near_copies.link_near_copies(known.select(F.col("_text_hash").alias("doc_id"), "text"))
    groups = stored(groups.withColumnRenamed("doc_id", "_text_hash").distinct(), "near-copy-groups")
    least = known.groupBy("_text_hash").agg(F.min("doc_id").alias("doc_id")).join(groups.where("n_shingles > 0"), "_text_hash")
    first = least.groupBy("component_id").agg(F.min(F.struct(*keys)).alias("first")).select("first.*")
    wordless = known.join(groups.where("n_shingles = 0"), "_text_hash", "left_semi").select(*keys)
    kept = known.join(first.union(wordless), keys, "left_semi").dropDuplicates(keys)
    return kept.unionByName(hashed.where("doc_id is null")).select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Removes documents that contain an item of the benchmark, with or without an id."""
    hashed = _by_text(docs)
    found = leaks.find_leaks(hashed.select(F.col("_text_hash").alias("doc_id"), "text"), spark.read.parquet(f"{folder}/benchmark.parquet"))
    leaking = found.select(F.col("doc_id").alias("_text_hash")).distinct()
    return hashed.join(leaking, "_text_hash", "left_anti").select(*docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replaces every credential in the texts by ``[secret]``; all documents stay."""
    return credentials.mask(docs)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Turns the texts into token ids."""
    return sentence_pieces.encode_documents(docs, tokenizer_file("piece_bpe_32k.model").read_bytes())


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("benchmark leaks", drop_benchmark_leaks),
    ("secrets", mask_secrets),
    ("token ids", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Applies all stages to the documents of a folder; each result is stored first."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
