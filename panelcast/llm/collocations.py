"""Phrases whose words occur together far more often than apart, for every language.

A phrase of two to four words scores by its count against the counts of its two parts, at the
cut where that is worst. Phrases that nearly always stand in a longer one give way to it. The
search returns each language's best phrases without counting all phrases:

- The count of a phrase's beginning bounds the score of everything that continues it, because
  no continuation occurs more often: with f(q) for the beginning and f(w) for its first word,
  no score exceeds 2,000,000 f(q) / (f(w) + f(q)). The same holds for endings.
- Word pairs are counted first. Those with the best bounds are grown to longer phrases, from
  both ends. All phrases that could reach the threshold are then known, with their parts and
  the longer phrases they may give way to.
- A language is settled once enough phrases at or above its threshold survive, ties included.
  Otherwise its threshold falls and more pairs are grown, in the end all of them.

Each count is a pass over the texts that adds up partial counts. Tasks skip what cannot matter
by a table of marks of fixed size. Phrases that share a mark are merely counted in vain, so the
results don't depend on its size; ``SLOTS`` should grow with very large vocabularies.

Odd rows: null and empty texts have no words, a null language is ``und``, repeated rows count
each time, and without candidates there are no results.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from panelcast.llm.storage import stored
from panelcast.llm.words import STEP, mixed

LONGEST = 4
SLOTS = 1 << 24
#: Marks of a phrase: it is frequent, its continuations may score enough, or its beginnings may.
FREQUENT, OPENS, CLOSES = 1, 2, 4
#: Words counted together in a task, and texts and bytes cut into words at once.
WORDS_AT_ONCE = 3_000_000
TEXTS, PIECE = 1_000, 4_000_000
#: Pairs whose marks are looked up at once.
BLOCK = 200_000
#: Pairs above the first threshold, as a multiple of the phrases wanted, and its growth.
FIRST, GROWTH = 2, 8

SEPARATORS = re.compile(rb"[.,;:!?\n-\r]+")
BREAK = b"."
COUNTS = "lang string, phrase string, size int, count long"
SCORE = "(2000000 * cast({a} as decimal(20,0))) div (cast({l} as decimal(20,0)) + cast({r} as decimal(20,0)))"


class _Words:
    """Numbers for the words of one language in a task, and its texts as these numbers.

    Number 0 stands between pieces, so no phrase contains it.
    """

    def __init__(self) -> None:
        self.numbers: dict[bytes, int] = defaultdict()
        self.numbers.default_factory = self.numbers.__len__
        self.numbers[BREAK]
        self.texts: list[np.ndarray] = []

    def add(self, raw: bytes) -> int:
        size, start = 0, 0
        while start < len(raw):
            end = raw.find(b" ", start + PIECE)
            end = len(raw) if end < 0 else end
            words = SEPARATORS.sub(b" . ", raw[start:end].lower()).split()
            self.texts.append(np.fromiter(map(self.numbers.__getitem__, words), np.int32, len(words)))
            size, start = size + len(words), end
        self.texts.append(np.zeros(1, np.int32))
        return size

    def hashes(self, lang: str) -> np.ndarray:
        seed = xxh3_64_intdigest(lang)
        return np.fromiter((xxh3_64_intdigest(w, seed) for w in self.numbers), np.uint64, len(self.numbers))


def _slots(hashes: list[np.ndarray], count: int) -> np.ndarray:
    """The places of marks for words or pairs in a table of ``count``, from the words' hashes."""
    total = hashes[0]
    for more in hashes[1:]:
        total = total * STEP + more
    return (mixed(total) % np.uint64(count)).astype(np.int64)


def _gapless(numbers: np.ndarray) -> np.ndarray:
    """Numbers from 0 in place of others, so that two of them fit one key."""
    return np.unique(numbers, return_inverse=True)[1]


def _keys(text: np.ndarray, at: np.ndarray, size: int, count: int) -> np.ndarray:
    """One number for each phrase of ``size`` words (of ``count``) that starts at ``at``."""
    pair = lambda start: text[start].astype(np.int64) * count + text[start + 1]
    if size == 1:
        return text[at]
    if size == 2:
        return pair(at)
    if size == 3:
        return _gapless(pair(at)) * count + text[at + 2]
    return _gapless(pair(at)) * len(at) + _gapless(pair(at + 2))


def _all_words(words: _Words, lang: str, text: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    yield 1, text > 0


def _frequent_pairs(marks: np.ndarray) -> Callable:
    def starts(words: _Words, lang: str, text: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        frequent = marks[_slots([words.hashes(lang)], len(marks))] > 0
        frequent[0] = False
        known = frequent[text]
        yield 2, known[:-1] & known[1:]

    return starts


def _grown_pairs(marks: np.ndarray) -> Callable:
    def starts(words: _Words, lang: str, text: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        hashes = words.hashes(lang)
        pair = np.empty(len(text) - 1, np.uint8)
        for start in range(0, len(pair), BLOCK):
            here = hashes[text[start : start + BLOCK + 1]]
            pair[start : start + BLOCK] = marks[_slots([here[:-1], here[1:]], len(marks))]
        pair[(text[:-1] == 0) | (text[1:] == 0)] = 0
        inner = pair[:-1] & pair[1:] & FREQUENT > 0
        yield 3, inner & ((pair[:-1] & OPENS) | (pair[1:] & CLOSES) > 0)
        yield 4, inner[:-1] & inner[1:] & ((pair[:-2] & OPENS) | (pair[2:] & CLOSES) > 0)

    return starts


def _count(docs: DataFrame, starts: Callable) -> DataFrame:
    """Counts of the phrases that ``starts`` selects in docs (lang, text as bytes)."""

    def counted(all_words: dict[str, _Words]) -> Iterator[pa.RecordBatch]:
        for lang, words in all_words.items():
            text = np.concatenate([*words.texts, np.zeros(LONGEST, np.int32)])
            names = pa.array(list(words.numbers), pa.binary()).cast(pa.string())
            for size, selected in starts(words, lang, text):
                at = np.flatnonzero(selected)
                _, first, count = np.unique(_keys(text, at, size, len(names)), return_index=True, return_counts=True)
                parts = [names.take(pa.array(text[at[first] + k])) for k in range(size)]
                phrase = pc.binary_join_element_wise(*parts, " ") if size > 1 else parts[0]
                columns = [pa.array([lang] * len(first), pa.string()), phrase, pa.array(np.full(len(first), size, np.int32)), pa.array(count)]
                yield pa.RecordBatch.from_arrays(columns, ["lang", "phrase", "size", "count"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        all_words: dict[str, _Words] = defaultdict(_Words)
        size = 0
        for batch in batches:
            for start in range(0, batch.num_rows, TEXTS):
                part = batch.slice(start, TEXTS)
                texts = defaultdict(list)
                for lang, text in zip(part["lang"].to_pylist(), part["text"].to_pylist()):
                    texts[lang].append(text)
                size += sum(all_words[lang].add(BREAK.join(own)) for lang, own in texts.items())
                if size > WORDS_AT_ONCE:
                    yield from counted(all_words)
                    all_words, size = defaultdict(_Words), 0
        yield from counted(all_words)

    partial = docs.mapInArrow(count, COUNTS)
    return partial.groupBy("lang", "phrase", "size").agg(F.sum("count").alias("count"))


def _marks(phrases: DataFrame, count: int) -> np.ndarray:
    """The table of marks for phrases (lang, phrase, mark): one byte a slot, however many there are."""

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seeds: dict[str, int] = {}
        for batch in batches:
            hashes = [[], []]
            for lang, phrase in zip(batch["lang"].to_pylist(), batch["phrase"].to_pylist()):
                seed = seeds.setdefault(lang, xxh3_64_intdigest(lang))
                for k, word in enumerate(phrase.split(" ")):
                    hashes[k].append(xxh3_64_intdigest(word, seed))
            slots = _slots([np.array(h, dtype=np.uint64) for h in hashes if h], count)
            yield pa.RecordBatch.from_arrays([pa.array(slots), batch["mark"]], ["slot", "mark"])

    slots = phrases.select("lang", "phrase", F.col("mark").cast("int")).mapInArrow(place, "slot long, mark int")
    found = slots.groupBy("slot").agg(F.bit_or("mark").cast("tinyint").alias("mark")).toArrow()  # at most one row a slot
    marks = np.zeros(count, dtype=np.uint8)
    marks[found["slot"].to_numpy()] = found["mark"].to_numpy()
    return marks


def _scored(phrases: DataFrame, known: DataFrame) -> DataFrame:
    """Phrases with their worst cut: score, l and r; none of those with an uncounted part."""
    words = F.split("phrase", " ")
    part = lambda start, length: F.array_join(F.slice(words, start, length), " ")
    cut = phrases.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("size") - 1)))
    cut = cut.withColumns({"left": part(F.lit(1), F.col("k")), "right": part(F.col("k") + 1, F.col("size") - F.col("k"))})
    for side, name in (("left", "l"), ("right", "r")):
        cut = cut.join(known.select("lang", F.col("phrase").alias(side), F.col("count").alias(name)), ["lang", side])
    cut = cut.withColumn("score", F.expr(SCORE.format(a="count", l="l", r="r")))
    worst = cut.groupBy("lang", "phrase", "size", "count").agg(F.min(F.struct("score", "k", "l", "r")).alias("worst"), F.count("*").alias("cuts"))
    return worst.where("cuts = size - 1").select("lang", "phrase", "size", "count", "worst.score", "worst.l", "worst.r")


def _surviving(phrases: DataFrame, longer: DataFrame, percent: int) -> DataFrame:
    """Phrases that don't nearly always stand in a longer one.

    If a phrase stands in one that is two words longer, it also stands in the one between.
    """
    words = F.split("phrase", " ")
    inner = F.array(F.slice(words, 1, F.col("size") - 1), F.slice(words, 2, F.col("size") - 1))
    around = longer.select("lang", F.explode(inner).alias("inner"), "count")
    around = around.groupBy("lang", F.array_join("inner", " ").alias("phrase")).agg(F.max("count").alias("around"))
    gives_way = F.expr(f"100 * cast(around as decimal(20,0)) >= {percent} * cast(count as decimal(20,0))")
    return phrases.join(around, ["lang", "phrase"], "left").where(~F.coalesce(gives_way, F.lit(False))).drop("around")


def _first(phrases: DataFrame, limit: int) -> DataFrame:
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("count"), "phrase")
    return phrases.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= limit)


def best_phrases(docs: DataFrame, limit: int = 2_000, least: int = 30, percent: int = 80, slots: int = SLOTS) -> DataFrame:
    """Each language's first ``limit`` phrases: lang, rank, phrase, a, l, r, n, score.

    ``docs`` hold lang and text. A phrase counts if it occurs ``least`` times, and gives way to
    a longer one that has ``percent`` of its occurrences. ``a`` is its count, ``l`` and ``r``
    are those of its parts at the worst cut, ``n`` is the number of words of the language.
    """
    docs = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.col("text").cast("binary").alias("text")).where("length(text) > 0")
    words = stored(_count(docs, _all_words), "words")
    totals = words.groupBy("lang").agg(F.sum("count").alias("n"))
    words = words.where(F.col("count") >= least)
    marks = _marks(words.withColumn("mark", F.lit(FREQUENT)), slots)
    pairs = stored(_count(docs, _frequent_pairs(marks)).where(F.col("count") >= least), "pairs")
    pairs = stored(_scored(pairs, words), "scored-pairs")
    # A pair has one cut, so l and r are the counts of its first and last word.
    bound = lambda other: F.expr(SCORE.format(a="count", l="count", r=other))
    pairs = pairs.withColumns({"opens": bound("l"), "closes": bound("r")})

    settled, wanted = None, FIRST * limit
    unsettled = pairs.select("lang").distinct()
    while not unsettled.isEmpty():
        own = pairs.join(unsettled, "lang", "left_semi")
        reached = _first(own, wanted).groupBy("lang").agg(F.count("*").alias("pairs"), F.min("score").alias("least"))
        threshold = reached.select("lang", F.when(F.col("pairs") < wanted, 0).otherwise(F.col("least")).alias("threshold"))
        threshold = stored(threshold, "thresholds")
        grown = own.join(threshold, "lang")
        mark = lambda name, value: F.when(F.col(name) >= F.col("threshold"), value).otherwise(0)
        marks = _marks(grown.withColumn("mark", F.lit(FREQUENT) + mark("opens", OPENS) + mark("closes", CLOSES)), slots)
        longer = stored(_count(docs, _grown_pairs(marks)).where(F.col("count") >= least), "longer-phrases")
        columns = ["lang", "phrase", "size", "count"]
        known = words.select(columns).union(own.select(columns)).union(longer.select(columns))
        scored = own.select(*columns, "score", "l", "r").union(_scored(longer, known))
        contenders = scored.join(threshold, "lang").where("score >= threshold")
        found = stored(_surviving(contenders, longer, percent), "phrases")
        enough = found.groupBy("lang").count().where(F.col("count") >= limit).select("lang")
        done = threshold.where("threshold = 0").select("lang").union(enough).distinct()
        best = _first(found.join(done, "lang", "left_semi"), limit)
        settled = best if settled is None else settled.union(best)
        unsettled = stored(unsettled.join(done, "lang", "left_anti"), "unsettled")
        wanted *= GROWTH
    if settled is None:
        settled = _first(pairs, 0)
    return settled.join(totals, "lang").select("lang", "rank", "phrase", F.col("count").alias("a"), "l", "r", "n", "score")
