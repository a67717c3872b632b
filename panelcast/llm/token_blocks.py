"""Token ids of a corpus in bit-packed blocks.

A packed table holds one row per block of whole documents, ordered by document id:

- ``part, block``: position of the block; parts hold ascending ranges of ids.
- ``first``: ids of the same part before this block.
- ``doc_ids``: the documents' ids; ``ends``: where each one's ids end in the block.
- ``bits, packed``: every id in ``bits`` bits, lowest bit first, without padding between
  ids, so id ``k`` starts at bit ``k * bits``.

Any range of ids can be read by itself: the block offsets say which rows hold it, and
``unpack`` reads only the bytes that cover it.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A block closes after the document with which it reaches this many ids.
BLOCK_IDS = 1 << 18
#: Texts encoded at once, which bounds the words held in memory.
TEXTS = 500
BLOCK_SCHEMA = (
    "part int, block int, first long, doc_ids array<long>, ends array<long>, bits int, packed binary"
)


def bits_for(vocabulary_size: int) -> int:
    """The fewest bits that hold every id of a vocabulary."""
    return max(1, (vocabulary_size - 1).bit_length())


def pack(ids: np.ndarray, bits: int) -> bytes:
    """Packs ids below ``2 ** bits`` without gaps."""
    if bits == 16:  # the same layout, without going through single bits
        return ids.astype("<u2").tobytes()
    planes = (ids.astype(np.uint32)[:, None] >> np.arange(bits, dtype=np.uint32)) & np.uint32(1)
    return np.packbits(planes.astype(np.uint8).ravel(), bitorder="little").tobytes()


def unpack(packed: bytes, bits: int, start: int, stop: int) -> np.ndarray:
    """Ids ``start`` to ``stop`` (exclusive) of a block as 32-bit integers."""
    if bits == 16:
        return np.frombuffer(packed, "<u2", stop - start, 2 * start).astype("<u4")
    low, high = start * bits // 8, -(-stop * bits // 8)
    flat = np.unpackbits(np.frombuffer(packed, np.uint8, high - low, low), bitorder="little")
    skip = start * bits - 8 * low
    planes = flat[skip : skip + (stop - start) * bits].reshape(-1, bits).astype(np.uint32)
    return (planes << np.arange(bits, dtype=np.uint32)).sum(axis=1, dtype=np.uint32)


def pack_documents(
    docs: DataFrame, make_encoder: Callable[[], Callable], vocabulary_size: int, end_id: int
) -> DataFrame:
    """Blocks of the token ids of ``docs (doc_id, text)`` in ascending order of doc_id.

    ``make_encoder`` is called once per task and gives a function from texts to arrays of
    ids. ``end_id`` follows each document, so a null or empty text is that id alone. Rows
    with equal ids are all kept, in the order of their texts; null ids come first.
    """
    bits = bits_for(vocabulary_size)

    def blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = make_encoder()
        part, block, first = TaskContext.get().partitionId(), 0, 0
        doc_ids: list = []
        held: list[np.ndarray] = []
        size = 0

        def closed() -> pd.DataFrame:
            ids = np.concatenate(held)
            ends = np.cumsum([len(x) for x in held])
            row = (part, block, first, doc_ids, ends.tolist(), bits, pack(ids, bits))
            return pd.DataFrame([row], columns=["part", "block", "first", "doc_ids", "ends", "bits", "packed"])

        for batch in (whole.iloc[k : k + TEXTS] for whole in batches for k in range(0, len(whole), TEXTS)):
            known = batch["known"].to_numpy()
            for doc_id, is_known, ids in zip(batch["doc_id"].tolist(), known, encode(batch["text"].tolist())):
                doc_ids.append(doc_id if is_known else None)
                held.append(np.append(ids, np.uint32(end_id)))
                size += len(held[-1])
                if size >= BLOCK_IDS:
                    yield closed()
                    first, block = first + size, block + 1
                    doc_ids, held, size = [], [], 0
        if held:
            yield closed()

    rows = docs.select(F.coalesce("doc_id", F.lit(0)).cast("long").alias("doc_id"), "text", F.col("doc_id").isNotNull().alias("known"))
    order = [F.col("known"), F.col("doc_id")]
    rows = rows.repartitionByRange(*order).sortWithinPartitions(*order, "text")
    return rows.mapInPandas(blocks, BLOCK_SCHEMA)


def read_documents(blocks: DataFrame) -> DataFrame:
    """One row per packed document: where its ids start, how many they are, their CRC-32.

    ``blocks`` is a packed table as ``pack_documents`` makes it, read back from its files.
    ``start`` counts the ids of all documents before it. Returns ``doc_id, start,
    n_tokens, ids_crc32``; an empty table gives no rows.
    """

    def documents(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples(index=False):
                ends = np.asarray(row.ends, dtype=np.int64)
                starts = np.append(0, ends[:-1])
                ids = unpack(row.packed, row.bits, 0, int(ends[-1]))
                yield pd.DataFrame(
                    {
                        "part": row.part,
                        "doc_id": pd.array([None if pd.isna(x) else int(x) for x in row.doc_ids], dtype="Int64"),
                        "start": starts + row.first,
                        "n_tokens": ends - starts,
                        "ids_crc32": [zlib.crc32(ids[a:b].tobytes()) for a, b in zip(starts, ends)],
                    }
                )

    sizes = blocks.groupBy("part").agg(F.max(F.col("first") + F.element_at("ends", -1)).alias("size"))
    # One row per part: as many as there were write tasks.
    before = sizes.select(
        F.col("part").alias("p"),
        F.expr("sum(size) over (order by part rows between unbounded preceding and current row) - size").alias("before"),
    )
    found = blocks.mapInPandas(documents, "part int, doc_id long, start long, n_tokens long, ids_crc32 long")
    return found.join(F.broadcast(before), F.col("part") == F.col("p")).select(
        "doc_id", (F.col("start") + F.col("before")).alias("start"), "n_tokens", "ids_crc32"
    )
