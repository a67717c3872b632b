"""Corpus operators on small tables against plain restatements.

All texts, credentials and tool calls here are made up for the tests.
"""

import collections
import os
import random
import zlib
from pathlib import Path

import numpy as np
import pandas as pd
import pytest

import corpus_pipeline
from panelcast.llm import (
    components,
    credentials,
    divergence,
    leaks,
    licenses,
    near_copies,
    sentence_pieces,
    storage,
    token_blocks,
    toxicity,
    virtual_slots,
)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, set_id string"
WORDS = [a + b for a in ("ba", "ke", "lo", "mi", "su", "ra") for b in ("ton", "vel", "dir", "mas", "nok", "pul")]


def prose(seed, size=120):
    return " ".join(random.Random(seed).choices(WORDS, k=size)) + "."


def table(spark, texts):
    """Documents with nulls and a column whose name operators also use."""
    rows = [(i, text, "en" if (i or 0) % 3 else None, None, None, "x") for i, text in texts]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def odd(spark):
    """Null, empty, blank and very long texts, a repeated row and a missing id."""
    long = " ".join(prose(s) for s in range(300))
    return table(spark, [(1, None), (2, ""), (3, " \n\t"), (4, long), (5, prose(5)), (5, prose(5)), (None, prose(6)), (7, "one")])


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def near_copy(text, changes, seed):
    words = text.split()
    for place in random.Random(seed).sample(range(len(words)), changes):
        words[place] = f"new{seed}x{place}"
    return " ".join(words)


def brute_groups(texts, size, percent):
    sets = {}
    for i, text in texts:
        w = (text or "").lower().split()
        sets[i] = {tuple(w[k : k + size]) for k in range(max(1, len(w) - size + 1))} if w else set()
    group = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]) and group[a] > group[b]:
                    group[a], changed = group[b], True
    return group


def test_near_copies_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(near_copies, "BLOCK", 10)  # large groups are compared in several blocks
    texts = [(i, near_copy(prose(i // 20), i % 5, i)) for i in range(80)]
    texts += [(100, "two words"), (101, "Two  words"), (102, ""), (103, None), (104, prose(9) + " " + prose(0, 60))]
    found = {r.doc_id: r.component_id for r in near_copies.link_near_copies(table(spark, texts)).collect()}
    assert found == brute_groups(texts, 5, 80)


def test_sets_are_made_for_few_texts_at_once():
    rows = pd.DataFrame({"text": [f"text {i}" for i in range(2 * near_copies.ROWS + 1)]})
    parts = list(near_copies.in_parts(iter([rows, rows[:0], rows[:3]])))
    assert [len(x) for x in parts] == [near_copies.ROWS, near_copies.ROWS, 1, 3]
    assert pd.concat(parts[:3]).equals(rows)


def test_shared_passages_alone_make_no_candidates(spark, monkeypatch):
    """Every passage occurs in two texts, so no shingle tells that the texts have no near copy."""
    kept = {}

    def counted(df, purpose):
        kept[purpose] = storage.stored(df, purpose)
        return kept[purpose]

    monkeypatch.setattr(near_copies, "stored", counted)
    texts = [(i, prose(i, 200) + " " + prose((i + 1) % 20, 200)) for i in range(20)]
    texts += [(50, near_copy(texts[3][1], 4, 1))]
    groups = near_copies.link_near_copies(table(spark, texts), shingle=4, percent=85)
    assert {r.doc_id: r.component_id for r in groups.collect()} == {**{i: i for i in range(20)}, 50: 3}
    assert {r.least_id for r in kept["candidates"].collect()} == {3, 50}


def test_near_copies_of_odd_rows(odd, empty):
    rows = near_copies.link_near_copies(odd).collect()
    assert sorted((r.doc_id, r.component_id) for r in rows if r.doc_id) == [(i, i) for i in (1, 2, 3, 4, 5, 5, 7)]
    assert [r.component_id for r in rows if r.doc_id is None] == [None]
    assert near_copies.link_near_copies(empty).count() == 0


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 90), (5, 5), (None, 3)], "a long, b long")
    found = {r.node: r.component for r in components.components(links).collect()}
    assert found == {**{i: 0 for i in range(41)}, 90: 90, 100: 90}


@pytest.mark.parametrize("bits", [1, 7, 16, 17])
def test_packed_ids_can_be_read_from_any_place(bits):
    ids = np.random.default_rng(bits).integers(0, 2**bits, 1000).astype(np.uint32)
    packed = token_blocks.pack(ids, bits)
    assert len(packed) == -(-1000 * bits // 8)
    assert (token_blocks.unpack(packed, bits, 333, 777) == ids[333:777]).all()


def test_packed_documents_are_in_order(odd, empty):
    def letters():
        return lambda texts: [np.frombuffer((t or "").encode(), np.uint8).astype(np.uint32) for t in texts]

    blocks = token_blocks.pack_documents(odd, letters, 128, 2)
    rows = sorted(token_blocks.read_documents(blocks).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in rows] == [None, 1, 2, 3, 4, 5, 5, 7]
    assert [r.start for r in rows] == [0, *np.cumsum([r.n_tokens for r in rows])[:-1]]
    ids = np.append(np.frombuffer(b"one", np.uint8), 2).astype("<u4")
    assert rows[-1].ids_crc32 == zlib.crc32(ids.tobytes())
    assert token_blocks.read_documents(token_blocks.pack_documents(empty, letters, 128, 2)).count() == 0


def test_quality_counts(spark, odd, empty):
    repeated = "a b c d e f a b c d e g\nx\nx\n \n#%"
    row = divergence.judge(table(spark, [(1, repeated)])).first()
    assert (row.n_words, row.n_repeat_words, row.n_dup_lines, row.n_symbols, row.word_chars) == (15, 10, 1, 2, 16)
    assert row.base_failed and not row.kept
    kept = {r.doc_id: r.kept for r in divergence.judge(odd).collect()}
    assert kept[5] and not kept[1] and not kept[2] and not kept[7]
    assert divergence.judge(empty).count() == 0


def test_quality_refuses_what_is_not_prose(spark):
    texts = [(3 * i + 1, "the " + prose(i)) for i in range(30)]
    texts += [(1000, prose(50).upper()), (1003, prose(51).replace(" ", " ### "))]
    kept = {r.doc_id: r.kept for r in divergence.judge(table(spark, texts)).collect()}
    assert [i for i, k in kept.items() if not k] == [1000, 1003]


def test_leaks_are_found_with_small_edits(spark, odd, empty):
    item = prose(7777, 60)
    benchmark = spark.createDataFrame([(9, item), (8, None), (7, "too short"), (9, item)], "item_id long, text string")
    edited = item.split()
    edited[1] = "changed"
    texts = [
        (1, f"{prose(1)}\n{item.upper()} {prose(2)}"),
        (2, f"{prose(3)} {' '.join(edited)}"),
        (3, f"{prose(4)} {' '.join(item.split()[:30])}"),
        (4, prose(4)),
    ]
    found = leaks.find_leaks(table(spark, texts), benchmark).collect()
    assert sorted((r.doc_id, r.item_id, r.start_word) for r in found) == [(1, 9, 120), (2, 9, 120)]
    assert leaks.find_leaks(odd, benchmark).count() == 0
    assert leaks.find_leaks(empty, benchmark).count() == leaks.find_leaks(odd, benchmark.limit(0)).count() == 0


def test_blocks_find_every_fingerprint_within_the_radius(spark):
    random = np.random.default_rng(5)
    items = [(i, 20 + i % 2, int(x)) for i, x in enumerate(random.integers(-(2**63), 2**63 - 1, 30))]
    prints = []
    for i, n, value in items:
        for flips in range(0, 25):
            mask = sum(1 << int(b) for b in random.choice(64, flips, replace=False))
            prints.append((n, int(np.uint64((value % 2**64) ^ mask).astype(np.int64))))
    apart = lambda a, b: ((a ^ b) % 2**64).bit_count()
    within = lambda most: {(n, p, i) for n, p in prints for i, m, q in items if n == m and apart(p, q) <= most}
    found = leaks.near_prints(
        spark.createDataFrame(prints, "n int, print long"), spark.createDataFrame(items, "item_id long, n int, item_print long")
    )
    rows = [tuple(r) for r in found.collect()]
    assert len(within(leaks.RADIUS)) >= 600 and len(rows) == len(set(rows))
    assert within(leaks.RADIUS) <= set(rows) <= within(leaks.FARTHEST)


def test_every_similar_enough_truncated_passage_is_found(spark):
    def shingles(words):
        return {tuple(words[i : i + 5]): len("".join(words[i : i + 5])) for i in range(len(words) - 4)}

    def similarity(a, b):
        a, b = shingles(a), shingles(b)
        shared = sum(a[s] for s in a.keys() & b.keys())
        return shared / (sum(a.values()) + sum(b.values()) - shared)

    items, texts, expected = [], [], set()
    for i in range(400):
        size = 15 + i % 45
        item, other = ([f"{kind}{i}x{k}" for k in range(size)] for kind in "io")
        items.append((i, " ".join(item)))
        for cut in range(1, 8):
            for end, window in enumerate((item[:-cut] + other[:cut], other[:cut] + item[cut:])):
                texts.append((len(texts), " ".join(other[cut:] * (1 - end) + window + other[cut:])))
                if similarity(item, window) >= leaks.MIN_SIMILARITY:
                    expected.add((len(texts) - 1, i))
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in leaks.find_leaks(table(spark, texts), benchmark).collect()}
    assert len(expected) > 1000 and found == expected


def test_pipeline_judges_texts_that_share_an_id_one_by_one(spark, tmp_path):
    item = prose(7777, 60)
    spark.createDataFrame([(9, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    texts = [(1, prose(1)), (2, prose(2)), (2, prose(3)), (2, prose(3)), (2, prose(1)), (3, f"{prose(4)} {item}"), (3, prose(5))]
    texts += [(4, ""), (5, ""), (None, prose(1)), (None, item)]
    rows = lambda df: collections.Counter((r.doc_id, r.text) for r in df.collect())
    kept = corpus_pipeline.drop_near_copies(spark, table(spark, texts), str(tmp_path))
    assert rows(kept) == collections.Counter(texts[:3] + texts[5:])
    clean = corpus_pipeline.drop_benchmark_leaks(spark, kept, str(tmp_path))
    assert rows(clean) == collections.Counter(texts[:3] + texts[6:-1])


def test_shards_are_near_equal_and_gapless(spark, odd, empty):
    docs = table(spark, [(i, "x" * (i % 50)) for i in range(3000)])
    records = virtual_slots.document_records(docs)
    first = virtual_slots.next_map(virtual_slots.slot_sizes(records), 7)
    rows = virtual_slots.place(records, first).collect()
    size, places = collections.Counter(), collections.defaultdict(list)
    for r in rows:
        size[r.shard] += r.size
        places[r.shard].append(r.position)
    assert max(size.values()) - min(size.values()) < 100
    assert all(sorted(p) == list(range(len(p))) for p in places.values())
    second = virtual_slots.next_map(virtual_slots.slot_sizes(records), 8, first)
    old, new = ({r.virtual_slot: r.shard for r in m.collect()} for m in (first, second))
    moved = sum(old[s] != new[s] for s in old)
    assert second.first().version == 2 and 0 < moved < len(old) / 4
    for docs in (odd, empty):
        records = virtual_slots.document_records(docs)
        assert virtual_slots.place(records, first).count() == docs.count()


def test_credentials_and_their_partners(spark, odd, empty):
    key = "Ab3" * 13 + "Z"
    texts = [
        (1, 'é𝄞 Password = "abcdefghijkl" token: short'),
        (2, f"account_id: bob77 \x01 {key} https://store.example.com/x"),
        (3, f"{key} {'z ' * 300} https://store.example.com/x"),
        (4, "AKIA" + "B" * 14 + " " + "0f" * 8),
    ]
    found = {r.doc_id: r for r in credentials.scan(table(spark, texts)).collect()}
    spans = {i: [(s.kind, s.start, s.end) for s in r.spans] for i, r in found.items()}
    assert spans[1] == [("assign", 3, 27)]
    assert [s[0] for s in spans[2]] == ["identifier", "key", "endpoint"]
    assert spans[3] == []
    assert spans[4] == [("access", 0, 18), ("hex", 19, 35)]
    masked = {r.doc_id: r for r in credentials.mask(table(spark, texts)).collect()}
    assert masked[1].text == 'é𝄞 [secret]" token: short' and masked[3].text == texts[2][1]
    assert credentials.mask(odd).exceptAll(odd).count() == 0 and credentials.mask(odd).count() == odd.count()
    assert credentials.scan(empty).count() == 0


def test_linked_keys_without_a_document_id_are_masked(spark):
    text = f"account_id: bob77 {'Ab3' * 13}Z"  # made up for this test
    docs = table(spark, [(None, text), (1, text)])
    assert [[s.kind for s in r.spans] for r in credentials.scan(docs).collect()] == [["identifier", "key"]] * 2
    assert [r.text for r in credentials.mask(docs).collect()] == ["[secret] [secret]"] * 2


def test_parts_are_linked_across_the_gap_between_them(spark):
    # Keys and addresses are made up for this test.
    key, address = "Ab3" * 13 + "Z", "https://store.example.com/x?" + "signature-" * 70
    texts = [(1, f"{address} {key}"), (2, f"{address} {'z ' * 99} {key}"), (3, f"{address} {'z ' * 100} {key}"), (4, f"{key} {address}")]
    found = {r.doc_id: [s.kind for s in r.spans] for r in credentials.scan(table(spark, texts)).collect()}
    assert found == {1: ["endpoint", "key"], 2: ["endpoint", "key"], 3: [], 4: ["key", "endpoint"]}


def test_word_lists_and_wrongly_labelled_languages_are_refused(spark):
    def written(seed, common):
        draw = random.Random(seed)
        words = [draw.choice(common if draw.random() < 0.45 else WORDS) for _ in range(300)]
        return ". ".join(" ".join(words[i : i + 12]).capitalize() for i in range(0, 300, 12)) + "."

    english, german = divergence.COMMON_WORDS[:21], divergence.COMMON_WORDS[22:44]
    rows = [(i, written(i, german if i % 2 else english), "de" if i % 2 else "en") for i in range(60)]
    rows += [(100, written(100, german), "en"), (101, written(101, WORDS), "en"), (102, written(102, english), "de")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert {r.doc_id for r in divergence.judge(docs).where("not kept").collect()} == {100, 101, 102}


def test_license_notices(spark, odd, empty):
    texts = [
        (1, "x Released under the MIT-License. under the mit license"),
        (2, "Licenced under the GNU Genral Public License, version 3"),
        (3, "permit license"),
    ]
    one, two, three = sorted(licenses.scan(table(spark, texts)).collect(), key=lambda r: r.doc_id)
    assert (one.n_base, one.first_word, one.last_word, one.labels, one.score) == (2, 2, 6, "mit", 1.0)
    assert (two.n_base, two.first_word, two.base_labels, two.labels) == (0, None, "", "gpl-3") and 0.9 < two.score < 1
    assert (three.labels, three.score) == ("", 0.0)
    assert licenses.scan(odd).count() == odd.count() and licenses.scan(empty).count() == 0


def test_sentence_pieces_match_the_original_library(spark, odd, empty):
    model = Path(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model").read_bytes()
    texts = ["", " a", "a  b   c ", "line\n\nbreak\n", "naïve 日本 🙂 \0 x", "<s> 12345", prose(1)]
    rows = sentence_pieces.encode_documents(table(spark, list(enumerate(texts))), model).collect()
    original = sentence_pieces.SentencePieceProcessor(model_proto=model)
    assert [r.token_ids for r in sorted(rows, key=lambda r: r.doc_id)] == original.encode(texts)
    assert all(r.parity and r.round_trip for r in rows)
    markers = ["▁", "a▁ b", "a ▁b", " ▁\n▁ x"]  # read as spaces, so decoding gives other texts
    assert [x.tolist() for x in sentence_pieces.SentencePieces(model).encode(markers)] == original.encode(markers)
    assert sentence_pieces.encode_documents(odd, model).count() == odd.count()
    assert sentence_pieces.encode_documents(empty, model).count() == 0


@pytest.mark.parametrize("kind", [sentence_pieces.UNIGRAM, sentence_pieces.BPE])
def test_models_without_byte_fallback_take_whole_texts(spark, kind):
    # A tiny model made up for the test; it knows neither tabs nor line breaks.
    proto = sentence_pieces.sentencepiece_model_pb2.ModelProto()
    proto.trainer_spec.model_type = kind
    proto.normalizer_spec.remove_extra_whitespaces = False
    for rank, piece in enumerate(["<unk>", "<s>", "</s>", "▁t", "ab", "in", *"▁tablinex"]):
        proto.pieces.add(piece=piece, score=-float(rank), type=1 if rank > 2 else 2 if rank == 0 else 3)
    texts = ["tab\tx\nline", "tab\n\t\nline", "", "line"]
    model = proto.SerializeToString()
    rows = sentence_pieces.encode_documents(table(spark, list(enumerate(texts))), model).collect()
    original = sentence_pieces.SentencePieceProcessor(model_proto=model)
    assert [r.token_ids for r in sorted(rows, key=lambda r: r.doc_id)] == original.encode(texts)
    assert all(r.parity for r in rows)


@pytest.mark.parametrize(
    "text, labels",
    [
        ("licensed under the GNU General Public License version 2", ""),
        ("licensed under the GNU General Public License version 2, 3 files", ""),
        ("licensed under the GNU General Public License version 30", ""),
        ("licensed under CC BY-SA 4.0", ""),
        ("licensed under CC BY-ND 4.0", ""),
        ("released under the MIR license", ""),
        ("licensed under the Mozilla Public License version 1.1", ""),
        ("licensed under the Apache License version 1.1", ""),
        ("licenced under the GNU Genral Public License version 3", "gpl-3"),
        ("licenced under CC-BY NC 4.0", "cc-by-nc"),
        ("relesed under teh MIT license", ""),
        ("relesed under the MIT licence", "mit"),
        ("licenced under the Mozilla Public Licence version 2.0", "mpl-2"),
        ("licenced under the Apache Licence version 2.0", "apache-2"),
        ("redistribution and use in sources and binary form", "bsd"),
    ],
)
def test_notices_tolerate_edits_only_in_common_wording(text, labels):
    # The notices are made up for this test, misspellings included.
    for around in ("{}", "some words {} and more"):
        assert licenses.read_notices(around.format(text))["labels"] == labels


def test_toxicity_on_held_out_texts(spark, odd, empty):
    texts = [(i, prose(i) + (" you vile wretch" if i % 4 == 0 else "")) for i in range(400)]
    docs = table(spark, texts)
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(300)] + [(1, None)], "doc_id long, toxic int")
    weights = toxicity.train(docs, labels)
    scores = {r.doc_id: r.toxicity for r in toxicity.score(docs, weights).where("doc_id >= 300").collect()}
    assert np.mean([(s >= 0.5) == (i % 4 == 0) for i, s in scores.items()]) > 0.95
    assert all(0 <= r.toxicity <= 1 for r in toxicity.score(odd, weights).collect())
    assert not toxicity.train(empty, labels).any()


def test_later_runs_edit_the_stored_slot_map(spark, tmp_path):
    docs = spark.range(3000).selectExpr("id as doc_id", "repeat('x', cast(id % 50 as int)) as text")
    sizes = virtual_slots.slot_sizes(virtual_slots.document_records(docs))
    read = lambda shards: virtual_slots.edit_stored_map(sizes, shards, str(tmp_path / "map")).collect()
    first, again, grown = read(5), read(5), read(6)
    assert [{r.version for r in rows} for rows in (first, again, grown)] == [{1}, {2}, {3}]
    shards = [{r.virtual_slot: r.shard for r in rows} for rows in (first, again, grown)]
    assert shards[0] == shards[1] and len(shards[2]) == virtual_slots.SLOTS
    # A sixth of the bytes fills the new shard; hardly anything else changes place.
    weight = {r.virtual_slot: r.bytes for r in sizes.collect()}
    moved = sum(size for slot, size in weight.items() if shards[2][slot] != shards[0][slot])
    load = [sum(size for slot, size in weight.items() if shards[2][slot] == shard) for shard in range(6)]
    assert max(load) - min(load) <= max(weight.values()) and moved < 1.1 * sum(load) / 6


def test_records_without_an_id_are_spread_over_slots(spark):
    docs = spark.range(400).selectExpr("cast(null as long) as doc_id", "concat('text ', id) as text")
    records = virtual_slots.document_records(docs)
    assert records.select("virtual_slot").distinct().count() > 350


def test_words_sent_straight_to_the_model_get_the_tokenizers_ids():
    from tokenizers import Tokenizer

    from panelcast.llm.encoding import WordEncoder
    from panelcast.llm.jobs import tokenizer_file

    tokenizer = Tokenizer.from_file(str(tokenizer_file("word_bpe_49k.json")))
    words = "plain Words, naïve straße. é., it's. a.b 3.5. x&&& (y) ... <|endoftext|>. ǅ é. word gap œuf, ½ 'tis --"
    encode = WordEncoder(tokenizer)
    texts = [words, words.replace(" <|endoftext|>.", ""), "", None]
    expected = [tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts]
    assert [ids.tolist() for ids in encode(texts)] == expected
    encode.tokenizer = None  # plain words don't need the steps before the model
    assert encode(["unseen wörter, withoutsteps."])[0].tolist() == tokenizer.encode("unseen wörter, withoutsteps.").ids
