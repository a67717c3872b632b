"""Collocation mining against counts of all phrases, over made-up texts."""

import random
import re
from collections import Counter, defaultdict

import pytest

from panelcast.llm import collocations

SCHEMA = "doc_id long, text string, lang string, count int"
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def plain_phrases(rows, limit, least):
    texts = defaultdict(list)
    for lang, text in rows:
        texts[lang or "und"].append((text or "").translate(LOWER))
    out = []
    for lang, own in texts.items():
        counts = Counter()
        for piece in re.split("[.,;:!?\n-\r]", "\n".join(own)):
            words = [w for w in re.split("[ \t]+", piece) if w]
            for size in range(1, 5):
                counts.update(zip(*[words[k:] for k in range(size)]))
        frequent = {p: a for p, a in counts.items() if a >= least and len(p) > 1}
        inside = {p[i:j] for p, a in frequent.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1) if j - i < len(p) and 100 * a >= 80 * counts[p[i:j]]}
        found = []
        for p in frequent.keys() - inside:
            score, k = min((2_000_000 * counts[p] // (counts[p[:k]] + counts[p[k:]]), k) for k in range(1, len(p)))
            found.append((-score, -counts[p], " ".join(p).encode(), counts[p[:k]], counts[p[k:]]))
        n = sum(a for p, a in counts.items() if len(p) == 1)
        out += [(lang, i, p.decode(), -a, l, r, n, -s) for i, (s, a, p, l, r) in enumerate(sorted(found)[:limit], 1)]
    return sorted(out)


def mined(spark, rows, limit, least, **options):
    docs = spark.createDataFrame([(i, text, lang, 1) for i, (lang, text) in enumerate(rows)], SCHEMA)
    return sorted(tuple(r) for r in collocations.best_phrases(docs, limit, least, **options).collect())


@pytest.fixture(scope="module")
def rows():
    draw = random.Random(5)
    words = [f"w{k}" for k in range(40)]
    passages = [draw.choices(words, k=6) for _ in range(12)]
    out = []
    for i in range(120):
        text = []
        for _ in range(12):
            text += draw.choice(passages) if draw.random() < 0.5 else draw.choices(words, k=draw.randint(1, 9))
            text[-1] += draw.choice(["", ".", ",", " \n", "\t", "\x0b", "É"])
        out.append((["en", "de", None][i % 3], " ".join(text).title() if i % 2 else " ".join(text)))
    return out + [("en", None), ("fr", ""), ("fr", " .,\n"), out[0], out[0], ("es", "long text " * 450_000)]


@pytest.mark.parametrize("limit, least", [(2_000, 4), (3, 4), (25, 8)])
def test_the_best_phrases_are_those_of_a_full_count(spark, rows, limit, least):
    assert mined(spark, rows, limit, least) == plain_phrases(rows, limit, least)


def test_marks_that_collide_and_small_tasks_change_nothing(spark, rows, monkeypatch):
    monkeypatch.setattr(collocations, "WORDS_AT_ONCE", 50)
    assert mined(spark, rows[:60], 20, 3, slots=16) == plain_phrases(rows[:60], 20, 3)


def test_texts_without_phrases(spark):
    assert mined(spark, [], 5, 1) == []
    assert mined(spark, [("en", None), ("en", "one. two. three")], 5, 1) == []
