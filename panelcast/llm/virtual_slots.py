"""Balanced shards through a fixed number of virtual slots.

Every record hashes into one of ``SLOTS`` slots for good. A versioned map says which
shard holds each slot. Balancing or adding shards edits the map, and only the records of
the slots it moves change place.
"""

from __future__ import annotations

import heapq
import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.sources.store import read_version, write_version

#: Number of virtual slots. It never changes, so the map stays small whatever the data.
SLOTS = 8192


def slot_of(key: str, content: Column) -> Column:
    """The virtual slot of a key; records without one are spread by their content."""
    return F.pmod(F.xxhash64(key, F.when(F.col(key).isNull(), content)), F.lit(SLOTS)).cast("int")


def slot_sizes(records: DataFrame) -> DataFrame:
    """Bytes and rows per slot of ``records (virtual_slot, size)``."""
    return records.groupBy("virtual_slot").agg(F.sum("size").alias("bytes"), F.count("*").alias("n_rows"))


def edit_map(sizes: dict[int, int], shards: int, current: dict[int, int] | None = None) -> dict[int, int]:
    """The next slot-to-shard map: near-equal bytes per shard with few slots moved.

    ``sizes`` maps slots to bytes. Slots without a valid shard go, largest first, to the
    lightest shard. Then slots move from the heaviest to the lightest shard as long as
    that narrows the gap between the two.
    """
    placed = {slot: shard for slot, shard in (current or {}).items() if shard < shards}
    load = [0] * shards
    held: list[list[tuple[int, int]]] = [[] for _ in range(shards)]
    for slot, shard in placed.items():
        load[shard] += sizes.get(slot, 0)
        held[shard].append((sizes.get(slot, 0), slot))
    heap = [(total, shard) for shard, total in enumerate(load)]
    heapq.heapify(heap)
    for slot in sorted(set(range(SLOTS)) - set(placed), key=lambda s: (-sizes.get(s, 0), s)):
        total, shard = heapq.heappop(heap)
        placed[slot] = shard
        load[shard] = total + sizes.get(slot, 0)
        held[shard].append((sizes.get(slot, 0), slot))
        heapq.heappush(heap, (load[shard], shard))
    while True:
        heavy = max(range(shards), key=load.__getitem__)
        light = min(range(shards), key=load.__getitem__)
        fitting = [x for x in held[heavy] if 0 < x[0] < load[heavy] - load[light]]
        if not fitting:
            return placed
        gap = load[heavy] - load[light]
        size, slot = min(fitting, key=lambda x: (abs(gap - 2 * x[0]), x[1]))
        held[heavy].remove((size, slot))
        held[light].append((size, slot))
        placed[slot] = light
        load[heavy] -= size
        load[light] += size


def next_map(sizes: DataFrame, shards: int, current: DataFrame | None = None) -> DataFrame:
    """A new version of the slot map, to be stored beside the earlier ones.

    ``sizes`` comes from ``slot_sizes``; ``current`` is the version to edit, if any. Both
    have ``SLOTS`` rows at most, which the driver reads. Returns ``version, virtual_slot,
    shard`` with one row per slot.
    """
    spark = sizes.sparkSession
    weight = {row.virtual_slot: row.bytes for row in sizes.select("virtual_slot", "bytes").collect()}
    rows = current.collect() if current is not None else []
    version = max((row.version for row in rows), default=0) + 1
    placed = edit_map(weight, shards, {row.virtual_slot: row.shard for row in rows})
    text = json.dumps([placed[slot] for slot in range(SLOTS)])
    return spark.range(1).select(
        F.lit(version).alias("version"),
        F.posexplode(F.from_json(F.lit(text), "array<int>")).alias("virtual_slot", "shard"),
    )


def edit_stored_map(sizes: DataFrame, shards: int, store: str) -> DataFrame:
    """Edits the newest slot map in the folder ``store`` and returns the version it adds.

    The first run makes version 1. Earlier versions stay, and a run that is stopped midway
    leaves the newest complete one in place.
    """
    found = read_version(sizes.sparkSession, store, ["slot_map"])
    edited = next_map(sizes, shards, found["slot_map"] if found else None)
    folder = write_version(sizes.sparkSession, store, {"slot_map": edited})
    return sizes.sparkSession.read.schema(edited.schema).parquet(f"{store}/{folder}/slot_map")


def place(records: DataFrame, slot_map: DataFrame) -> DataFrame:
    """``records`` with ``shard`` and the gapless ``position`` of each row in its shard.

    Rows are numbered within their virtual slot, by ``doc_id`` and then content; each slot
    starts where the slots before it in the shard end. No shard is gathered in one task.
    """
    counts = records.groupBy("virtual_slot").agg(F.count("*").alias("n_rows"))
    offsets = counts.join(F.broadcast(slot_map), "virtual_slot").selectExpr(
        "virtual_slot",
        "shard",
        "sum(n_rows) over (partition by shard order by virtual_slot) - n_rows as offset",
    )
    numbered = records.selectExpr(
        "*", "row_number() over (partition by virtual_slot order by doc_id, size, text_crc32) as n"
    )
    # At most one row per virtual slot.
    return (
        numbered.join(F.broadcast(offsets), "virtual_slot")
        .withColumn("position", F.col("offset") + F.col("n") - 1)
        .drop("offset", "n")
    )


def document_records(docs: DataFrame) -> DataFrame:
    """``doc_id, size, text_crc32, virtual_slot`` of documents; texts are not carried along.

    The size is the text's UTF-8 bytes plus 8 for the id; a null text has no bytes and the
    checksum of an empty one.
    """
    text = F.coalesce("text", F.lit(""))
    crc32 = F.crc32(text.cast("binary"))
    return docs.select(
        "doc_id",
        (F.octet_length(text) + 8).cast("long").alias("size"),
        crc32.alias("text_crc32"),
        slot_of("doc_id", crc32).alias("virtual_slot"),
    )
