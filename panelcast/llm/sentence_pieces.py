"""SentencePiece models on the tokenizers library.

Rebuilds a model's normaliser, white-space marker, scores and byte fallback from its
protobuf, so that batches are encoded with several threads, and checks the result
against the original library.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2
from tokenizers import Regex, Tokenizer, decoders, models, normalizers

from panelcast.llm.encoding import PieceEncoder

MARKER = "▁"
NORMAL, BYTE = 1, 6
UNIGRAM, BPE = 1, 2
#: Documents encoded at once.
ROWS = 500


def _merges(scores: dict[str, float]) -> list[tuple[str, str]]:
    """Every way to join two pieces into a third, best result first."""
    found = []
    for piece, score in scores.items():
        for cut in range(1, len(piece)):
            left, right = piece[:cut], piece[cut:]
            if left in scores and right in scores:
                found.append((-score, scores[left] + scores[right], left, right))
    return [(left, right) for _, _, left, right in sorted(found, key=lambda x: (x[0], -x[1]))]


def build_tokenizer(model: bytes) -> Tokenizer:
    """A tokenizer with the pieces, normalisation and byte fallback of a serialised model."""
    proto = sentencepiece_model_pb2.ModelProto.FromString(model)
    trainer, rules = proto.trainer_spec, proto.normalizer_spec
    if trainer.model_type == UNIGRAM:
        pieces = [(p.piece, p.score) for p in proto.pieces]
        tokenizer = Tokenizer(models.Unigram(pieces, trainer.unk_id, trainer.byte_fallback))
    elif trainer.model_type == BPE:
        ids = {p.piece: i for i, p in enumerate(proto.pieces)}
        scores = {p.piece: p.score for p in proto.pieces if p.type == NORMAL}
        unknown = proto.pieces[trainer.unk_id].piece
        tokenizer = Tokenizer(
            models.BPE(ids, _merges(scores), unk_token=unknown, fuse_unk=True, byte_fallback=trainer.byte_fallback)
        )
    else:
        raise ValueError("only unigram and BPE models are supported")
    steps = []
    if rules.precompiled_charsmap:
        steps.append(normalizers.Precompiled(rules.precompiled_charsmap))
    if rules.remove_extra_whitespaces:
        steps += [normalizers.Strip(), normalizers.Replace(Regex(" {2,}"), " ")]
    if rules.add_dummy_prefix:
        steps.append(normalizers.Prepend(MARKER))
    steps.append(normalizers.Replace(" ", MARKER))
    tokenizer.normalizer = normalizers.Sequence(steps)
    parts = [decoders.Replace(MARKER, " "), decoders.ByteFallback(), decoders.Fuse()]
    tokenizer.decoder = decoders.Sequence(parts + [decoders.Strip(" ", 1, 0)] * rules.add_dummy_prefix)
    return tokenizer


class SentencePieces:
    """Encodes and decodes batches of texts with a serialised SentencePiece model."""

    def __init__(self, model: bytes):
        proto = sentencepiece_model_pb2.ModelProto.FromString(model)
        rules = proto.normalizer_spec
        names = [p.piece for p in proto.pieces if p.type == NORMAL]
        # No token spans the place before a marker or around a line break unless a piece
        # does; rules that look at the whole text also forbid cutting it. Without byte
        # fallback, neighbouring unknown characters are one token wherever they stand.
        self.whole = bool(
            not proto.trainer_spec.byte_fallback
            or rules.precompiled_charsmap
            or rules.remove_extra_whitespaces
            or any(re.search(f"[^{MARKER}]{MARKER}|\\n", name) for name in names)
        )
        self.dummy_prefix = rules.add_dummy_prefix
        if not self.whole and self.dummy_prefix:
            # The space that the model puts before a text belongs to its first part only,
            # so ``split`` adds it and both libraries take the parts as they are.
            rules.add_dummy_prefix = False
            model = proto.SerializeToString()
        self.original = SentencePieceProcessor(model_proto=model)
        self.encoder = PieceEncoder(build_tokenizer(model), self.split, self.compare)
        self.differing: set[str] = set()
        self.bytes = [
            bytes([int(p.piece[3:5], 16)]) if p.type == BYTE else p.piece.replace(MARKER, " ").encode() if p.type == NORMAL else b""
            for p in proto.pieces
        ]

    def split(self, text: str) -> list[str]:
        if self.whole:
            return [text]
        if MARKER in text:  # the model can't tell a marker in a text from a space
            text = text.replace(MARKER, " ")
        if self.dummy_prefix and text:
            text = " " + text
        if "  " in text or "\0" in text:
            return re.findall(r"\n| *[^ \n]+| +", text)
        return text.replace("\n", "\0\n\0").replace(" ", "\0 ").split("\0")

    def compare(self, pieces: list[str], ids: list[list[int]]) -> None:
        """Notes the pieces that the original library encodes otherwise."""
        expected = self.original.encode(pieces, num_threads=1)
        self.differing.update(p for p, a, b in zip(pieces, ids, expected) if a != b)

    def encode(self, texts: Sequence[str | None]) -> list[np.ndarray]:
        if self.whole:  # whole texts seldom repeat
            self.forget()
        return self.encoder(texts)

    def forget(self) -> None:
        """Frees the memory of the parts encoded so far."""
        self.encoder.cache = {}
        self.differing = set()

    def agrees(self, text: str | None) -> bool:
        """Whether the original library gives the same ids for an encoded text."""
        return not self.differing or self.differing.isdisjoint(self.split(text or ""))

    def decode(self, ids: np.ndarray) -> str:
        text = b"".join(map(self.bytes.__getitem__, ids.tolist())).decode("utf-8", "replace")
        return text[1:] if self.dummy_prefix and text.startswith(" ") else text


@lru_cache(maxsize=1)
def worker_pieces(model: bytes) -> SentencePieces:
    """One encoder per Python worker, so that each of its tasks needn't build one."""
    return SentencePieces(model)


def encode_documents(docs: DataFrame, model: bytes) -> DataFrame:
    """Token ids of ``docs (doc_id, text)`` by a serialised model, one row per row.

    Returns ``doc_id, token_ids, n_tokens``, ``parity`` (the original library gives the
    same ids) and ``round_trip`` (decoding gives the text back). Null texts count as empty
    and have no ids. Nothing is shuffled.
    """

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = worker_pieces(model)
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS):
                part = batch.slice(start, ROWS)
                texts = [text or "" for text in part.column("text").to_pylist()]
                ids = pieces.encode(texts)
                ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
                flat = np.concatenate(ids).astype(np.int32)
                columns = {
                    "doc_id": part.column("doc_id"),
                    "token_ids": pa.ListArray.from_arrays(pa.array(ends), pa.array(flat)),
                    "n_tokens": pa.array(np.diff(ends)),
                    "parity": pa.array([pieces.agrees(text) for text in texts]),
                    "round_trip": pa.array([pieces.decode(x) == text for x, text in zip(ids, texts)]),
                }
                yield pa.RecordBatch.from_pydict(columns)
        pieces.forget()  # the worker outlives its task and may serve other jobs next

    schema = "doc_id long, token_ids array<int>, n_tokens int, parity boolean, round_trip boolean"
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(encoded, schema)
