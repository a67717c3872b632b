"""Near copies by an exact Jaccard join of word-shingle sets, through prefix trees.

Most documents have no near copy, and it shows cheaply: their sets are cut into parts by
hash, and sets that are similar enough differ in few shingles, so some parts are equal. Other
documents may share many common shingles, but hardly ever a whole part. Among those that
remain, documents go if too many of their shingles occur nowhere else; they are counted again
until hardly any go. Their sets follow one global order, rarest shingle first. Read from that end, two sets that are similar enough share a shingle among their first few, so only
documents that meet there can be linked. Such documents are put in prefix trees read from
the frequent end, where near copies run along the same branches: a branch's overlap with a
document is counted once for all sets below it, and branches that can no longer reach the
asked similarity are left out.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from panelcast.llm.components import components
from panelcast.llm.storage import stored
from panelcast.llm.words import mixed, shingle_hashes, word_hashes

#: Parts of a set for each shingle in which a similar set may differ. Over 1, so that some
#: parts are equal; more parts tell sets apart better and take more room.
PARTS = 1.14
#: Another count pays as long as the last one left at most this share of the sets.
SHRINKING = 0.9
#: Texts whose sets a task holds at once.
ROWS = 500
#: About as many sets of one group make a block; a task compares two blocks.
BLOCK = 3000


def shingle_set(text: str | None, shingle: int) -> np.ndarray:
    """A text's distinct shingles as signed 64-bit hashes in ascending order."""
    return np.unique(shingle_hashes(word_hashes(text), shingle).view(np.int64))


def _set_id(tokens: np.ndarray) -> int:
    return xxh3_64_intdigest(tokens.tobytes()) - (1 << 63)


def _cuts(size: int, percent: int) -> int:
    """How often a set of ``size`` shingles is halved to get its parts."""
    return max(0, math.ceil(math.log2(max(1.0, PARTS * (size * (100 - percent) // percent)))))


def part_hashes(tokens: np.ndarray, percent: int) -> tuple[np.ndarray, int]:
    """Hashes of a set's parts, and how many of them a similar set may lack.

    ``tokens`` ascend. Two sets of a and b >= a shingles that reach ``percent`` differ in at
    most ``a * (100 - percent) / percent``, and each difference changes one part. The parts
    are ranges of hashes, twice as many when sets get twice as large. A set whose larger
    partners are cut more finely is cut in their way too.
    """
    size = len(tokens)
    if size == 0:
        return tokens, 0
    differing = size * (100 - percent) // percent
    place = tokens.view(np.uint64) ^ np.uint64(1 << 63)
    spread = mixed(place)
    found = []
    for cuts in range(_cuts(size, percent), _cuts(size * 100 // percent, percent) + 1):
        part = (place >> np.uint64(1)) >> np.uint64(63 - cuts)
        starts = np.flatnonzero(np.concatenate(([True], part[1:] != part[:-1])))
        found.append(mixed(np.add.reduceat(spread, starts) + np.uint64(cuts)))
    equal = min(len(x) for x in found) - differing
    parts = np.concatenate(found)
    return parts.view(np.int64), len(parts) - max(0, equal)


def in_parts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The rows of ``batches`` in frames of at most ``ROWS``; sets take more room than their texts."""
    for batch in batches:
        for start in range(0, len(batch), ROWS):
            yield batch.iloc[start : start + ROWS]


class Tree:
    """Sets of one component in a prefix tree with shared runs of shingles.

    A node is ``[run, children, smallest, largest, member]``: the shingles that follow its
    parent's, nodes by the first shingle of their runs, the sizes of the sets below, and the
    set that ends here.
    """

    def __init__(self, tokens: tuple, member: int):
        self.root = [(), {}, len(tokens), len(tokens), None]
        self.add(tokens, member)

    def add(self, tokens: tuple, member: int) -> None:
        node, at, size = self.root, 0, len(tokens)
        while True:
            node[2], node[3] = min(node[2], size), max(node[3], size)
            if at == size:
                node[4] = member
                return
            child = node[1].get(tokens[at])
            if child is None:
                node[1][tokens[at]] = [tokens[at:], {}, size, size, member]
                return
            run = child[0]
            same = 1
            most = min(len(run), size - at)
            while same < most and run[same] == tokens[at + same]:
                same += 1
            if same < len(run):  # the run forks: its rest becomes a node below
                below = [run[same:], child[1], child[2], child[3], child[4]]
                child[0], child[1], child[4] = run[:same], {run[same]: below}, None
            node, at = child, at + same

    def similar(self, places: dict[int, int], percent: int) -> int | None:
        """A set whose similarity with another reaches ``percent``, if there is one.

        ``places`` maps the other's shingles to their positions. With an overlap of o, sets
        of sizes a and b are similar enough if (100 + percent) * o >= percent * (a + b).
        """
        size = len(places)
        stack = [(self.root, 0, 0, 0)]
        while stack:
            (run, children, smallest, largest, member), overlap, depth, passed = stack.pop()
            hits = [places[x] for x in run if x in places]
            if hits:
                overlap += len(hits)
                passed = hits[-1] + 1
            depth += len(run)
            # What is still to come on either side bounds the overlap.
            reach = overlap + min(size - passed, largest - depth)
            if (100 + percent) * reach < percent * (size + smallest):
                continue
            if member is not None and (100 + percent) * overlap >= percent * (size + depth):
                return member
            stack.extend((child, overlap, depth, passed) for child in children.values())
        return None


def join_sets(sets: list[tuple[int, np.ndarray]], percent: int) -> Iterator[tuple[int, int]]:
    """Links that connect all similar sets among ``(id, shingles, rarest first)`` rows.

    A set is compared with one connected group at a time and only until it finds a link
    there, so many near copies of one text cost little more than their number.
    """
    groups: list[list[Tree]] = []
    for set_id, values in sets:
        tokens = tuple(values[::-1].tolist())
        places = {token: i for i, token in enumerate(tokens)}
        joined, rest = [], []
        for trees in groups:
            found = (tree.similar(places, percent) for tree in trees)
            other = next((x for x in found if x is not None), None)
            if other is None:
                rest.append(trees)
            else:
                yield set_id, other
                joined += trees
        if joined:
            joined[0].add(tokens, set_id)
        groups = [*rest, joined or [Tree(tokens, set_id)]]


def link_near_copies(docs: DataFrame, shingle: int = 5, percent: int = 80) -> DataFrame:
    """Groups ``docs (doc_id, text)`` by links between texts with similar shingle sets.

    Two texts are linked when ``100 * shared >= percent * united`` distinct shingles of
    ``shingle`` words; a shorter text is one shingle. Returns one row per input row:
    ``doc_id, n_shingles, component_id``, the smallest id that links reach. Texts without
    words, null ones included, link with nothing. Rows without an id take part in no group
    and have no component. The result is exact: the order of shingles and the blocks only
    decide how much work it takes.
    """
    allowed = lambda n: n - F.ceil(n * percent / 100)  # shingles a partner may lack

    def described(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in in_parts(batches):
            found = [shingle_set(text, shingle) for text in batch["text"]]
            parts = [part_hashes(x, percent) for x in found]
            yield batch[["known", "doc_id"]].assign(
                n_shingles=[len(x) for x in found],
                set_id=[_set_id(x) for x in found],
                parts=[x for x, _ in parts],
                may_lack=[n for _, n in parts],
            )

    plain = docs.select(
        F.col("doc_id").isNotNull().alias("known"), F.coalesce("doc_id", F.lit(0)).cast("long").alias("doc_id"), "text"
    )
    columns = "known boolean, doc_id long, n_shingles long, set_id long, parts array<long>, may_lack long"
    sets = stored(plain.mapInPandas(described, columns), "shingle-sets")
    usable = sets.where("known and n_shingles > 0")
    # Equal sets are one node from here on; its text is read again from its smallest id.
    nodes = usable.groupBy("set_id").agg(F.min("doc_id").alias("least_id"), F.min("may_lack").alias("may_lack"))
    alone = _alone(usable.select("set_id", F.explode("parts").alias("token")))
    partnered = nodes.join(alone, "set_id", "left").where(F.coalesce("n_own", F.lit(0)) <= F.col("may_lack"))
    candidates = stored(partnered.select("set_id", "least_id"), "candidates")

    ordered = _rarest_first(_partnered(_candidate_sets(plain, candidates, shingle), allowed))
    start = F.slice("ordered", 1, (allowed(F.size("ordered")) + 1).cast("int"))
    first = ordered.select("set_id", F.explode(start).alias("x")).where("x.df > 1").select("set_id", "x.token")
    meeting = first.groupBy("token").agg(F.min("set_id").alias("b"))
    meetings = first.join(meeting, "token").where("set_id > b").select(F.col("set_id").alias("a"), "b").distinct()
    links = _similar(ordered, components(meetings), percent)

    linked = components(links).withColumnRenamed("node", "set_id")
    named = nodes.join(linked, "set_id", "left").withColumn("component", F.coalesce("component", "set_id"))
    smallest = named.groupBy("component").agg(F.min("least_id").alias("component_id"))
    result = sets.join(named.join(smallest, "component").select("set_id", "component_id"), "set_id", "left")
    group = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    return result.select(
        F.when(F.col("known"), F.col("doc_id")).alias("doc_id"),
        "n_shingles",
        F.when(F.col("known"), group).alias("component_id"),
    )


def _alone(tokens: DataFrame) -> DataFrame:
    """How many shingles of each set in ``tokens (set_id, token)`` no other set there holds."""
    holders = tokens.groupBy("token").agg(F.min("set_id").alias("set_id"), F.max("set_id").alias("other"))
    return holders.where("set_id = other").groupBy("set_id").agg(F.count("*").alias("n_own"))


def _candidate_sets(docs: DataFrame, candidates: DataFrame, shingle: int) -> DataFrame:
    """The candidates' whole sets as ``set_id, tokens``, read again from their smallest ids."""

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in in_parts(batches):
            found = [shingle_set(text, shingle) for text in batch["text"]]
            yield pd.DataFrame({"set_id": [_set_id(x) for x in found], "tokens": found})

    ids = candidates.select(F.col("least_id").alias("doc_id")).distinct()
    texts = docs.where("known").join(ids, "doc_id", "left_semi").select("text")
    sets = texts.mapInPandas(read, "set_id long, tokens array<long>")
    # An id may stand for several texts, and a text may be repeated.
    sets = sets.join(candidates.select("set_id"), "set_id", "left_semi").dropDuplicates(["set_id"])
    return stored(sets, "candidate-sets")


def _partnered(sets: DataFrame, allowed: Callable[[Column], Column]) -> DataFrame:
    """``sets (set_id, tokens)`` without those that can have no partner among the others.

    A set's partner may lack ``allowed`` of its shingles, so a set with more of its own goes.
    """
    before = sets.count()
    while True:
        alone = _alone(sets.select("set_id", F.explode("tokens").alias("token")))
        enough = F.coalesce("n_own", F.lit(0)) <= allowed(F.size("tokens"))
        sets = stored(sets.join(alone, "set_id", "left").where(enough).select("set_id", "tokens"), "partnered-sets")
        left = sets.count()
        if left >= SHRINKING * before:
            return sets
        before = left


def _rarest_first(sets: DataFrame) -> DataFrame:
    """``sets (set_id, tokens)`` as ``set_id, ordered``, an array of (df, token) in order."""
    tokens = sets.select("set_id", F.explode("tokens").alias("token"))
    counts = tokens.groupBy("token").agg(F.count("*").alias("df")).where("df > 1")
    known = tokens.join(counts, "token", "left").withColumn("x", F.struct(F.coalesce("df", F.lit(1)).alias("df"), "token"))
    return stored(known.groupBy("set_id").agg(F.sort_array(F.collect_list("x")).alias("ordered")), "ordered-sets")


def _similar(ordered: DataFrame, groups: DataFrame, percent: int) -> DataFrame:
    """Links ``a, b`` between similar sets of each group in ``groups (node, component)``.

    Groups over BLOCK sets are dealt into blocks, and every pair of blocks is one task's
    work, so no task takes a whole large group.
    """

    def joined(rows: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame(join_sets(list(zip(rows["set_id"], rows["tokens"])), percent), columns=["a", "b"], dtype="int64")

    sizes = groups.groupBy("component").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    members = groups.join(sizes, "component").withColumnRenamed("node", "set_id")
    block = F.pmod(F.xxhash64("set_id"), F.col("blocks")).cast("int")
    all_blocks = F.sequence(F.lit(0), F.col("blocks") - 1)
    pairs = F.transform(all_blocks, lambda k: F.struct(F.least(k, block).alias("i"), F.greatest(k, block).alias("j")))
    # A group of one block is compared once; otherwise each pair of different blocks is.
    pairs = F.filter(pairs, lambda p: (p["i"] < p["j"]) | (F.col("blocks") == 1))
    tokens = stored(ordered.select("set_id", F.col("ordered.token").alias("tokens")), "tokens")
    dealt = members.withColumn("pair", F.explode(pairs)).join(tokens, "set_id")
    return dealt.groupBy("component", "pair").applyInPandas(joined, "a long, b long")
