"""License notices in texts, found despite small edits.

A notice that may differ by k edits is cut into k + 1 pieces, of which at least one must
occur unchanged. Plain substring search for those pieces rules out nearly all texts; the
``regex`` library then matches the whole notice with at most k errors around each hit.
Only the common wording may differ: the words that tell licenses apart must stand as they are.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

#: Phrases that name a license, as words, with their labels. They must match exactly.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}
#: Short notices that are searched with tolerance, with their labels. The words in brackets
#: tell the license from others and must match exactly.
NOTICES = {
    "released under the [mit] license": "mit",
    "licensed under the [apache] license version [2] 0": "apache-2",
    "licensed under the [gnu] general public license version [3]": "gpl-3",
    "licensed under cc by [nc] 4 0": "cc-by-nc",
    "licensed under the [mozilla] public license version [2] 0": "mpl-2",
    "redistribution and use in source and binary forms": "bsd",
}
#: One edit is allowed per this many characters of a notice.
LETTERS_PER_EDIT = 12
#: ASCII letters and digits stay, as do the bytes of all other scripts; the rest separates words.
WORDS = bytes(c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))


def _pattern(notice: str, edits: int) -> regex.Pattern:
    """The best match of a notice, with up to ``edits`` edits in each stretch of common wording."""
    parts = regex.split(r"\[(\w+)\]", notice)
    pattern = "(?b)"
    for common, exact in zip(parts[::2], [*parts[1::2], ""]):
        # No other number may slip in before a version number.
        letters = r":\D" if exact.isdigit() else ""
        other = r"\d" if exact.isdigit() else r"\w"
        pattern += f"(?:{regex.escape(common)}){{e<={edits}{letters}}}" if common else ""
        pattern += f"(?<!{other}){exact}(?!{other})" if exact else ""
    return regex.compile(pattern)


class NoticeSearch:
    """Fuzzy search for one notice in a text of words joined by single spaces."""

    def __init__(self, notice: str, label: str):
        plain = notice.replace("[", "").replace("]", "")
        self.label, self.size = label, len(plain)
        self.edits = len(plain) // LETTERS_PER_EDIT
        cuts = [len(plain) * k // (self.edits + 1) for k in range(self.edits + 2)]
        self.seeds = [(start, plain[start:end]) for start, end in zip(cuts, cuts[1:])]
        self.pattern = _pattern(notice, self.edits)

    def __call__(self, text: str) -> list[tuple[int, int, int]]:
        """Spans of the matches and their numbers of edits, in order of their starts."""
        found = set()
        for offset, seed in self.seeds:
            at = text.find(seed)
            while at >= 0:
                low = max(0, at - offset - self.edits)
                # One character more shows whether the last word ends there.
                match = self.pattern.search(text, low, at - offset + self.size + self.edits + 1)
                if match and sum(match.fuzzy_counts) <= self.edits:
                    found.add((*match.span(), sum(match.fuzzy_counts)))
                at = text.find(seed, at + 1)
        return sorted(found)


def _places(text: str, phrase: str) -> list[int]:
    """Word numbers at which a phrase's words stand in a row."""
    padded, sought = f" {text} ", f" {phrase} "
    places, at = [], padded.find(sought)
    while at >= 0:
        places.append(padded.count(" ", 0, at))
        at = padded.find(sought, at + 1)
    return places


def read_notices(text: str | None) -> dict:
    """Words, exact phrases and fuzzy notices of one text; a missing one counts as empty.

    ``notices`` lists label, first word, end word (exclusive) and edits of every match.
    """
    words = (text or "").encode("utf-8", "replace").translate(WORDS).lower().split()
    plain = b" ".join(words).decode("utf-8", "replace")
    places = {label: _places(plain, phrase) for phrase, label in PHRASES.items()}
    notices, best = [], 0.0
    for search in SEARCHES:
        for start, end, edits in search(plain):
            notices.append((search.label, plain.count(" ", 0, start), plain.count(" ", 0, end) + 1, edits))
            best = max(best, 1 - edits / search.size)
    exact = [place for found in places.values() for place in found]
    labels = {label for label, found in places.items() if found}
    return {
        "n_words": len(words),
        "n_base": len(exact),
        "first_word": min(exact, default=None),
        "last_word": max(exact, default=None),
        "base_labels": ",".join(sorted(labels)),
        "labels": ",".join(sorted(labels | {notice[0] for notice in notices})),
        "score": 1.0 if labels else best,
        "notices": notices,
    }


SEARCHES = [NoticeSearch(notice, label) for notice, label in NOTICES.items()]
NOTICE = pa.struct([("label", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("edits", pa.int32())])
RESULT = pa.schema(
    [("doc_id", pa.int64())]
    + [(name, pa.int64()) for name in ("n_words", "n_base", "first_word", "last_word")]
    + [("base_labels", pa.string()), ("labels", pa.string()), ("score", pa.float64()), ("notices", pa.list_(NOTICE))]
)


def scan(docs: DataFrame) -> DataFrame:
    """License phrases and notices of ``docs (doc_id, text)``, one result row per row.

    ``base_labels`` come from exact phrases, ``labels`` also from notices with small
    edits. ``score`` is 1 for an exact phrase, otherwise the share of the best notice left
    unedited, 0 without any. No row is dropped and nothing is shuffled.
    """

    def scanned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [read_notices(text) for text in batch.column("text").to_pylist()]
            for doc_id, row in zip(batch.column("doc_id").to_pylist(), rows):
                row["doc_id"] = doc_id
                row["notices"] = [dict(zip(("label", "start", "end", "edits"), n)) for n in row["notices"]]
            yield pa.RecordBatch.from_pylist(rows, schema=RESULT)

    return docs.select("doc_id", "text").mapInArrow(scanned, from_arrow_schema(RESULT))
