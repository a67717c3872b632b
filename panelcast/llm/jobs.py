"""Corpus jobs over a folder of Parquet tables, each a function of (spark, folder).

Tokenizer files are read from the folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import hashlib
import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from panelcast.llm import (
    collocations,
    divergence,
    leaks,
    licenses,
    merkle,
    near_copies,
    credentials,
    sentence_pieces,
    token_blocks,
    toxicity,
    vector_search,
    virtual_slots,
)
from panelcast.llm.encoding import worker_encoder
from panelcast.llm.storage import stored
from panelcast.sources.store import default_store

#: Token that ends each document in packed files.
END_ID = 2
SHARDS = 24


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file(name: str) -> Path:
    return Path(os.environ["TOKENIZER_DIR"], name)


def packed_token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Tokenizes all documents into bit-packed blocks and reads the index of the files."""
    text = tokenizer_file("word_bpe_49k.json").read_text()
    size = Tokenizer.from_str(text).get_vocab_size()

    blocks = token_blocks.pack_documents(_table(spark, folder, "documents"), lambda: worker_encoder(text), size, END_ID)
    return token_blocks.read_documents(stored(blocks, "token-blocks"))


def distribution_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Judges every document by its distance from its language."""
    return divergence.judge(_table(spark, folder, "documents"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Lists the benchmark items that occur in documents."""
    return leaks.find_leaks(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def near_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups documents that share 85 % of their four-word shingles."""
    return near_copies.link_near_copies(_table(spark, folder, "documents"), shingle=4, percent=85)


def balanced_shards(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Puts all documents into shards of near-equal size through virtual slots.

    The slot map is kept in ``store``, by default one for each folder, so that a later run
    moves only what balancing needs.
    """
    store = store or default_store(spark, f"slot-map-{hashlib.sha1(folder.rstrip('/').encode()).hexdigest()[:12]}")
    records = virtual_slots.document_records(_table(spark, folder, "documents"))
    slot_map = virtual_slots.edit_stored_map(virtual_slots.slot_sizes(records), SHARDS, store)
    return virtual_slots.place(records, slot_map).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        F.col("position").cast("long").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
        "virtual_slot",
    )


def credential_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Finds credentials in every document and digests the spans."""
    found = credentials.scan(_table(spark, folder, "documents"))
    count = lambda kind: F.size(F.filter("strong", lambda s: s["kind"] == kind)).cast("long")
    return found.select(
        "doc_id",
        count("assign").alias("n_assign"),
        count("access").alias("n_access"),
        count("hex").alias("n_hex"),
        F.sha2(credentials.listed(F.col("strong")), 256).alias("base_sha256"),
        credentials.listed(F.col("spans")).alias("spans"),
    )


def license_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Labels every document with the licenses its text names."""
    return licenses.scan(_table(spark, folder, "documents"))


def sentence_piece_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Encodes every document with a SentencePiece model and decodes it again."""
    model = tokenizer_file("piece_bpe_32k.model").read_bytes()
    return sentence_pieces.encode_documents(_table(spark, folder, "documents"), model)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Scores every document with a model trained on four fifths of the labelled ids."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    weights = toxicity.train(docs.where(~toxicity.held_out()), _table(spark, folder, "labels"))
    return toxicity.score(docs, weights).select(
        "doc_id",
        toxicity.held_out().alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"),
    )


def dataset_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Hashes all documents into one root and checks every row against it.

    To show that changes are noticed, about a seventh of the rows are checked with a wrong
    ``n_chars``; they must fail, unless the value is missing.
    """
    docs = _table(spark, folder, "documents")
    altered = F.crc32(F.col("doc_id").cast("string")) % 7 == 0
    digest = lambda n_chars: merkle.row_digest(F.col("doc_id"), F.col("source"), F.col("lang"), n_chars, F.col("text"))
    changed = F.when(altered & F.col("n_chars").isNotNull(), digest(F.col("n_chars") + 1))
    leaves = docs.select("doc_id", "lang", digest(F.col("n_chars")).alias("digest"), changed.alias("changed"))
    return merkle.manifest(leaves, "lang", "doc_id").select(
        "doc_id",
        F.col("digest").alias("leaf"),
        "subroot",
        "root",
        merkle.proof_digest(F.col("path")).alias("proof_sha256"),
        merkle.fold(F.coalesce("changed", "digest"), F.col("path")).alias("folded_root"),
    ).withColumn("verified", F.col("folded_root") == F.col("root"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Finds the 20 nearest vectors of every row whose id is divisible by 20."""
    vectors = vector_search.usable(_table(spark, folder, "embeddings"), "vec_id", "embedding")
    return vector_search.nearest(vectors.where("vec_id % 20 = 0"), vectors, k=20)


def common_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """Finds the 2,000 phrases of each language whose words belong together most."""
    return collocations.best_phrases(_table(spark, folder, "documents"))
