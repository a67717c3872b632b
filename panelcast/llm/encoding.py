"""Batch encoding with the tokenizers library through a bounded cache of text pieces."""

from __future__ import annotations

import re
from array import array
from collections.abc import Callable, Sequence
from functools import lru_cache

import numpy as np
from tokenizers import Tokenizer, pre_tokenizers

#: Pieces kept between batches; beyond it the cache starts anew, which changes no result.
CACHED_PIECES = 1_000_000
#: Letters, then signs. Neither changes before it reaches the model, and each run is whole.
PLAIN = re.compile("([a-zß-öø-ÿ]*)([!-&(-/:-@[-`{-~]*)")
BYTE_LEVEL = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
#: Pieces handed to the tokenizer at once; its answers take far more room than their ids.
BATCH = 10_000


class PieceEncoder:
    """Encodes texts piece by piece, each distinct piece once while it is cached.

    ``split`` cuts a text at places no token can span, so the ids of a text are those of
    its pieces in order. All pieces a batch needs go to the tokenizer in one call, which
    it spreads over its threads. ``check`` is given the new pieces and their ids.
    """

    def __init__(self, tokenizer: Tokenizer, split: Callable[[str], Sequence], check: Callable | None = None):
        self.tokenizer = tokenizer
        self.split = split
        self.check = check
        self.cache: dict = {}

    def __call__(self, texts: Sequence[str | None]) -> list[np.ndarray]:
        """The ids of each text as an array of 32-bit integers; a missing text has none."""
        pieces = [self.split(text) if text else () for text in texts]
        if len(self.cache) > CACHED_PIECES:
            self.cache = {}
        new = list(set().union(*pieces).difference(self.cache))
        as_text = [p.decode("utf-8", "replace") if isinstance(p, bytes) else p for p in new]
        for start in range(0, len(new), BATCH):
            texts_now = as_text[start : start + BATCH]
            ids = [x.ids for x in self.tokenizer.encode_batch_fast(texts_now, add_special_tokens=False)]
            if self.check:
                self.check(texts_now, ids)
            self.cache.update(zip(new[start : start + BATCH], (np.array(x, dtype="<u4").tobytes() for x in ids)))
        lookup = self.cache.__getitem__
        return [np.frombuffer(b"".join(map(lookup, p)), dtype="<u4") for p in pieces]


def word_pieces(text: str) -> list[bytes]:
    """Cuts a text for tokenizers that ignore case and drop white space.

    Such a tokenizer splits at white space before it looks for tokens. Texts with the
    bracket of special tokens keep their case.
    """
    raw = text.encode("utf-8", "replace")
    if b"<|" not in raw:
        raw = raw.lower()
    return raw.split()


class WordEncoder(dict):
    """Encodes texts word by word; maps each word met so far to its ids.

    For byte-level tokenizers that fit ``word_pieces`` and part letters from signs. A word
    of lower-case letters, with signs behind them or not, goes straight to the tokenizer's
    model: the steps before it cost several times as much and would only part the two.
    """

    def __init__(self, tokenizer: Tokenizer):
        super().__init__()
        self.tokenizer = tokenizer
        self.model = tokenizer.model

    def __missing__(self, word: bytes) -> bytes:
        bare = word.rstrip(b".,")
        if len(bare) < len(word) and bare[-1:].isalpha():  # not kept, so a word takes one place
            return self[bare] + self[word[len(bare) :]]
        text = word.decode("utf-8", "replace")
        plain = PLAIN.fullmatch(text)
        if plain:
            letters, signs = plain.groups()
            if not letters.isascii():
                letters = BYTE_LEVEL.pre_tokenize_str(letters)[0][0]
            ids = [token.id for part in (letters, signs) if part for token in self.model.tokenize(part)]
        else:
            ids = self.tokenizer.encode(text, add_special_tokens=False).ids
        self[word] = found = array("I", ids).tobytes()
        return found

    def __call__(self, texts: Sequence[str | None]) -> list[np.ndarray]:
        """The ids of each text as an array of 32-bit integers; a missing text has none."""
        if len(self) > CACHED_PIECES:
            self.clear()
        return [np.frombuffer(b"".join(map(self.__getitem__, word_pieces(text or ""))), dtype="<u4") for text in texts]


@lru_cache(maxsize=1)
def worker_encoder(tokenizer: str) -> WordEncoder:
    """One word encoder per Python worker, so its tasks share the cache of encoded words."""
    return WordEncoder(Tokenizer.from_str(tokenizer))
