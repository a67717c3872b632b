"""Benchmark passages inside documents, by SimHash over windows of an item's size.

A passage can only reach the similarity asked for if it shares a word shingle with the
item. Such a shared shingle says where the item would start, so windows are laid there
and nowhere else. Fingerprints are cut into blocks: if two differ in at most RADIUS bits,
one of their blocks differs in at most BLOCK_BITS. Every item is therefore listed under all
values that near each of its blocks, and a window meets only the items listed under one of
its own. An exact weighted shingle similarity then decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.llm.expressions import let, windows
from panelcast.llm.storage import stored

SHINGLE = 5
MIN_SIMILARITY = 0.8
#: Blocks of a 64-bit fingerprint, and the bits in which a block may differ.
BLOCKS, BLOCK_BITS = 4, 4
WIDTH = 64 // BLOCKS
#: Largest Hamming distance at which the blocks are sure to find every pair.
RADIUS = BLOCKS * (BLOCK_BITS + 1) - 1
#: Pairs that share a block are compared further up to this distance. Unrelated fingerprints
#: differ in about 32 bits; passages cut off as far as MIN_SIMILARITY allows seldom in over 20.
FARTHEST = 24


def _words(text: str) -> Column:
    """Lower-cased runs of letters and digits."""
    parts = F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+")
    return F.filter(parts, lambda w: w != "")


def fingerprint(words: Column) -> Column:
    """64-bit SimHash of an array: each bit is its majority over the words' hashes."""
    one = F.lit(1).cast("long")
    bit = lambda x, b: F.call_function("shiftright", x, b).bitwiseAND(one)

    def merged(h: Column) -> Column:
        votes = lambda b: F.aggregate(h, F.lit(0).cast("long"), lambda n, x: n + 2 * bit(x, b) - 1)
        value = lambda b: F.when(votes(b) > 0, F.call_function("shiftleft", one, b)).otherwise(F.lit(0).cast("long"))
        bits = F.transform(F.sequence(F.lit(0), F.lit(63)), value)
        return F.aggregate(bits, F.lit(0).cast("long"), lambda a, x: a.bitwiseOR(x))

    return let(F.transform(words, lambda w: F.xxhash64(w)), merged)


def _blocks(print_: str) -> Column:
    """The blocks of a fingerprint as an array of ``(block, value)``."""
    value = lambda b: F.call_function("shiftrightunsigned", F.col(print_), b * WIDTH).bitwiseAND(F.lit(2**WIDTH - 1))
    return F.transform(F.sequence(F.lit(0), F.lit(BLOCKS - 1)), lambda b: F.struct(b.alias("block"), value(b).alias("value")))


def near_prints(prints: DataFrame, items: DataFrame) -> DataFrame:
    """Pairs ``n, print, item_id`` of near fingerprints among windows and items of one size.

    ``prints (n, print)`` and ``items (item_id, n, item_print)`` that differ in at most RADIUS
    bits are all found; so are most pairs up to FARTHEST, and none beyond.
    """
    masks = ",".join(str(m) for m in range(2**WIDTH) if m.bit_count() <= BLOCK_BITS)
    masks = F.split(F.lit(masks), ",").cast("array<bigint>")
    listed = items.select("item_id", "n", "item_print", F.explode(_blocks("item_print")).alias("x"))
    listed = listed.select("item_id", "n", "item_print", "x.block", "x.value", F.explode(masks).alias("mask"))
    listed = stored(listed.withColumn("value", F.col("value").bitwiseXOR(F.col("mask"))).drop("mask"), "item-blocks")
    met = prints.select("n", "print").distinct().select("n", "print", F.explode(_blocks("print")).alias("x"))
    met = met.select("n", "print", "x.block", "x.value").join(listed, ["n", "block", "value"])
    near = F.bit_count(F.col("print").bitwiseXOR(F.col("item_print"))) <= FARTHEST
    return met.where(near).select("n", "print", "item_id").distinct()


def _weighted(words: Column) -> Column:
    """Distinct shingles with their weights: longer words say more."""
    def shingles(w: Column) -> Column:
        size = lambda i: F.aggregate(F.slice(w, i + 1, SHINGLE), F.lit(0), lambda n, x: n + F.char_length(x))
        return F.transform(windows(w, SHINGLE), lambda h, i: F.struct(h.alias("h"), size(i).alias("weight")))

    return F.array_distinct(let(words, shingles))


def _weight(shingles: Column) -> Column:
    return F.aggregate(shingles, F.lit(0), lambda n, x: n + x["weight"])


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Items of ``benchmark (item_id, text)`` that occur in ``docs (doc_id, text)``.

    Returns one row per document and item: ``doc_id, item_id, start_word, similarity``
    of the most similar window, at least MIN_SIMILARITY. Words are runs of letters and
    digits in lower case, so punctuation and line breaks make no difference. Null and
    empty texts, and items under SHINGLE words, match nothing. Repeated rows give their
    match once; rows without an id are left out, since no result could name them.
    """
    items = benchmark.select("item_id", _words("text").alias("item_words")).where(F.size("item_words") >= SHINGLE)
    items = stored(
        items.distinct().select(
            "item_id",
            F.size("item_words").alias("n"),
            windows(F.col("item_words"), SHINGLE).alias("hashes"),
            fingerprint(F.col("item_words")).alias("item_print"),
            _weighted(F.col("item_words")).alias("item_shingles"),
        ),
        "benchmark-items",
    )
    # The planner broadcasts the items' shingles only if their measured size allows it.
    seeds = stored(
        items.select(F.posexplode("hashes").alias("offset", "h"), "n").distinct(), "benchmark-shingles"
    )
    known = docs.where(F.col("doc_id").isNotNull()).select("doc_id", "text")
    placed = (
        known.select("doc_id", F.posexplode(windows(_words("text"), SHINGLE)).alias("place", "h"))
        .join(seeds, "h")
        .select("doc_id", (F.col("place") - F.col("offset")).alias("start"), "n")
    )
    places = stored(
        placed.where("start > -n").distinct().groupBy("doc_id").agg(F.collect_list(F.struct("start", "n")).alias("places")),
        "windows",
    )
    part = lambda w, p: F.slice(w, F.greatest(p["start"], F.lit(0)) + 1, p["n"] + F.least(p["start"], F.lit(0)))
    laid = (
        known.join(places, "doc_id")
        .select("doc_id", let(_words("text"), lambda w: F.transform("places", lambda p: F.struct(p["start"].alias("start"), p["n"].alias("n"), part(w, p).alias("words")))).alias("laid"))
        .select("doc_id", F.explode("laid").alias("window"))
        .select("doc_id", F.greatest("window.start", F.lit(0)).alias("start_word"), "window.n", "window.words")
    )
    prints = stored(
        laid.select("doc_id", "start_word", "n", fingerprint(F.col("words")).alias("print"), _weighted(F.col("words")).alias("shingles")),
        "fingerprints",
    )
    shared = _weight(F.array_intersect("shingles", "item_shingles"))
    similarity = shared / (_weight(F.col("shingles")) + _weight(F.col("item_shingles")) - shared)
    return (
        prints.join(near_prints(prints, items), ["n", "print"])
        .join(items.select("item_id", "item_shingles"), "item_id")
        .withColumn("similarity", similarity)
        .where(F.col("similarity") >= MIN_SIMILARITY)
        .groupBy("doc_id", "item_id")
        .agg(F.max(F.struct("similarity", -F.col("start_word"))).alias("best"))
        .select("doc_id", "item_id", (-F.col("best.col2")).alias("start_word"), "best.similarity")
    )
