"""Corpus operators against brute force and exact round trips. All texts are made up for the tests."""

import gzip
import os
import random
import re
import time
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from milemarts.llm import chats, grammar, licences, mixing, near_duplicates, nearest, passages, quality, templates, token_files, tokens, warc
from milemarts.llm.words import NOT_BLANK, find_words, hash_words, texts_of

DOCUMENTS = "doc_id long, text string, source string, size string"
ODD = [(None, None, None, "x"), (1, "", "b", None), (2, " \n\t", "b", "x"), (3, None, "a", "x"), (4, "one", "a", "x"), (4, "one", "a", "x")]


def _vocabulary(seed=3):
    rng = random.Random(seed)
    return ["".join(rng.choice("abcdefghij") for _ in range(rng.randint(2, 8))) for _ in range(400)]


@pytest.fixture(scope="module")
def documents(spark):
    rng, words = random.Random(5), _vocabulary()
    rows = list(ODD)
    for i in range(10, 60):
        text = [rng.choice(words) for _ in range(rng.randint(5, 200))]
        rows.append((i, " ".join(text), f"s{i % 4}", "x"))
        for copy in range(i % 3):  # near and exact copies
            changed = list(text)
            for _ in range(copy * len(text) // 30):
                changed[rng.randrange(len(text))] = rng.choice(words)
            rows.append((100 + 10 * i + copy, " ".join(changed), "s0", "x"))
    return spark.createDataFrame(rows, DOCUMENTS).repartition(3)


def test_words_stay_inside_their_text():
    texts = texts_of(pa.array(["ab cd", None, "EF", "", " gh\x0bi"]))
    words = find_words(texts, NOT_BLANK)
    assert words.counts().tolist() == [2, 0, 1, 0, 2]
    again = texts_of(pa.array(["xx ef"]))
    assert hash_words(texts, words)[2] == hash_words(again, find_words(again, NOT_BLANK))[1]


def test_mix_reaches_targets_and_agrees_with_itself(documents):
    first, second = (sorted(map(str, mixing.mixed_sizes(documents).collect())) for _ in range(2))
    assert first == second
    rows = mixing.mixed_sizes(documents).collect()
    for source in {r["source"] for r in rows}:
        own = [r for r in rows if r["source"] == source]
        assert abs(sum(r["taken"] for r in own) - own[0]["target"]) <= max(r["size"] for r in own)
        assert own[0]["target"] <= 3 * own[0]["source_size"] + 1e-6
    assert all(r["taken"] <= 3 * r["size"] for r in rows)
    assert abs(sum({r["source"]: r["target"] for r in rows}.values()) - sum(r["size"] for r in rows)) < 1e-3
    mixed = mixing.mix_sources(documents)
    assert mixed.columns == documents.columns and mixed.count() == sum(r["copies"] for r in rows if r["size"])


def test_longer_documents_have_higher_odds_in_the_mix(spark):
    # The second source grows at the cost of the first, half of which is left out.
    rows = [(i, "b", f"w{i} " * (10 if i % 2 else 40)) for i in range(6000)] + [(10_000 + i, "a", "x " * 25) for i in range(2000)]
    documents = spark.createDataFrame(rows, "doc_id long, source string, text string")
    for power in (0.5, 0.0):
        taken = [r for r in mixing.mixed_sizes(documents, length_power=power).collect() if r["source"] == "b"]
        assert abs(sum(r["taken"] for r in taken) - taken[0]["target"]) <= 40
        shares = [np.mean([r["taken"] > 0 for r in taken if r["size"] == size]) for size in (10, 40)]
        low, high = (p / (1 - p) for p in shares)
        assert high / low == pytest.approx(4**power, rel=0.2)


def test_source_targets_share_what_is_cut_off(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 1000), (None, 500)], "source string, source_size long")
    found = {r["source"]: r["target"] for r in mixing.source_targets(sizes).collect()}
    assert found == pytest.approx({"a": 30.0, "b": 1480 * 2 / 3, None: 1480 / 3})


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="no tokenizer files")
def test_encoder_forgets_only_words_that_did_not_come_up_again(monkeypatch):
    from tokenizers import Tokenizer

    monkeypatch.setattr(tokens, "REMEMBERED", 40)
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    encoder, tokenizer = tokens.WordEncoder(path), Tokenizer.from_file(path)
    learnt, learn = [], encoder._learn
    monkeypatch.setattr(encoder, "_learn", lambda joined, *rest: (learnt.extend(joined), learn(joined, *rest)))
    for n in range(12):
        text = "the common words stay known " + " ".join(f"rare{n}x{i}" for i in range(15))
        ids, _ = encoder.encode(texts_of(pa.array([text])))
        assert ids.tolist() == tokenizer.encode(text, add_special_tokens=False).ids
    assert learnt.count(" common") == 1
    assert len(encoder.known) < 100 and " rare0" not in encoder.known


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="no tokenizer files")
def test_token_shards_hold_the_ids_of_whole_texts(spark, documents, tmp_path):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    encoder, tokenizer = tokens.WordEncoder(path), Tokenizer.from_file(path)
    texts = ["", "  a  b\n\n c\t d ", "é é　x été à", "don't  's's\n 's", "a.b, c!! d?e", "x" * 500, "1 2 3\r\nx  "]
    texts += ["<|endoftext|>", "a <|endoftext|>  b<|endoftext|><|endoftext|>'s\n", "x <|endof", "text|> y", "<|endoftext|"]
    ids, at = encoder.encode(texts_of(pa.array(texts)))
    for i, text in enumerate(texts):
        assert ids[at[i] : at[i + 1]].tolist() == tokenizer.encode(text, add_special_tokens=False).ids
    documents = documents.union(spark.createDataFrame([(15, "one text <|endoftext|> and another", "a", "x")], DOCUMENTS))
    token_files.write_tokens(documents, str(tmp_path / "t"), path)
    found = token_files.read_digests(spark.read.parquet(str(tmp_path / "t"))).orderBy("start").collect()
    rows, start = sorted((r["doc_id"] is not None, r["doc_id"] or 0, r["text"] or "") for r in documents.collect()), 0
    for row, (_, doc_id, text) in zip(found, rows, strict=True):
        ids = [*tokenizer.encode(text, add_special_tokens=False).ids, 2]
        assert (row["doc_id"] or 0, row["start"], row["n_tokens"], row["ids_crc32"]) == (doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)


def test_grammar_decodes_every_document_alone():
    rng = np.random.default_rng(1)
    ids = np.concatenate([np.tile([5, 6, 7, 5, 5], 400), rng.integers(0, 50, 3000), np.full(999, 9)])
    starts = np.array([0, 0, 7, 1500, 1500, 4000, len(ids)])
    shard = grammar.Shard.from_bytes(grammar.compress(ids, starts, 50, 2).to_bytes())
    assert len(shard.left) and len(shard.symbols) < len(ids) / 1.5
    for i in range(len(starts) - 1):
        assert shard.decode(i).tolist() == [*ids[starts[i] : starts[i + 1]], 2]


def test_grammar_leaves_no_frequent_pair():
    rng = np.random.default_rng(2)
    ids = np.minimum(rng.geometric(0.05, 60_000), 3000)
    ids[rng.integers(0, 59_000, 2000)[:, None] + np.arange(3)] = [7, 8, 7]
    starts = np.sort(np.concatenate([[0, len(ids)], rng.integers(0, len(ids), 40)]))
    shard = grammar.compress(ids, starts, 3001, 2, least=32)
    pairs = Counter()
    for a, b in zip(shard.starts[:-1], shard.starts[1:]):
        pairs.update(zip(shard.symbols[a : b - 1].tolist(), shard.symbols[a + 1 : b].tolist()))
    assert len(shard.left) > 20 and max(pairs.values()) < 32
    assert all(shard.decode(i).tolist() == [*ids[a:b], 2] for i, (a, b) in enumerate(zip(starts[:-1], starts[1:])))


def test_reparameterised_question_is_found():
    item = pa.array(["Tom has 12 apples and gives 3.5 kg to his friend Anna before he walks 12 miles home, how many are left?"])
    texts = ["So. Ben has 1,200 apples and gives 7 pounds to his friend Zoe before he walks 1,200 km home, how many are left? Ok", "Ben has 15 apples and gives 7 pounds to his friend Zoe before he walks 99 km home, how many are left?", None, ""]
    batch = pa.RecordBatch.from_arrays([pa.array([1, 2, 3, 4]), pa.array(texts)], names=["doc_id", "text"])
    found = [r for b in templates._find([7], item)(iter([batch])) for r in b.to_pylist()]
    assert [(r["doc_id"], r["item_id"]) for r in found] == [(1, 7)]  # the second text fills one slot in two ways


def _items_in(items, texts):
    """(text, item) pairs that are found, by position."""
    batch = pa.RecordBatch.from_arrays([pa.array(range(len(texts))), pa.array(texts)], names=["doc_id", "text"])
    return {(r["doc_id"], r["item_id"]) for b in templates._find(list(range(len(items))), pa.array(items))(iter([batch])) for r in b.to_pylist()}


def test_question_with_a_changed_word_or_cut_short_is_found():
    words = _vocabulary()
    for size in (7, 9, 12, 16, 20, 28, 60):
        item = words[:size]
        changed = [" ".join(["so", *item[:i], "other", *item[i + 1 :], "end"]) for i in range(size)]
        longer = " ".join([*item[: size // 2], "one", "more", *item[size // 2 :]])
        assert _items_in([" ".join(item)], [*changed, longer]) == {(i, 0) for i in range(size + 1)}
        quoted, half = -(-3 * size // 4), min(size // 2, 12)
        texts = [" ".join([*words[100:150], *item[a : a + n], *words[200:250]]) for n in (quoted, half) for a in (0, size - n)]
        assert _items_in([" ".join(item)], texts) == {(0, 0), (1, 0)}


def test_short_items_and_items_of_numbers_are_found_as_they_are():
    items = ["What is 12 + 30 - 7 * 3?", "Define entropy.", "Is 3.5 > 3.25?", "17 + 4", "Paris"]
    texts = [f"What is 9 + 31 - 8 * 2? Now {item} And some after." for item in items]
    others = ["What is 9 + 31 - 8 * 2? Define it. Is 3.5 > 3.75? 17 + 5", "12 + 31 - 7 * 4, define the entropy"]
    assert _items_in(items, [*texts, *others]) == {(i, i) for i in range(len(items))}


def test_many_items_with_a_common_opening_take_little_time():
    rng, words = random.Random(8), _vocabulary()
    opening = "which of the following statements is true about"
    own = lambda: " ".join(rng.choice(words) + rng.choice(words) for _ in range(14))
    items = [f"{opening} {own()}" for _ in range(4000)]
    text = f"So {opening} these. " * 20_000
    began = time.monotonic()
    assert _items_in(items, [text, f"{text} {items[1234]} {text}", items[77]]) == {(1, 1234), (2, 77)}
    assert time.monotonic() - began < 60


def test_changed_names_that_open_sentences_are_found():
    items = ["Tom ran home. Tom ate lunch. Tom slept well.", "Yesterday Tom ran. Tom fell. Tom cried. Tom left."]
    texts = [item.replace("Tom", "Ben") for item in items] + [f"We know that {items[0].replace('Tom', 'Ben')}", "Ben ran home. Zoe ate lunch. Kim slept well."]
    assert _items_in(items, texts) == {(0, 0), (1, 1), (2, 0)}


def test_repeated_passage_goes_from_all_but_the_first(spark):
    passage = "The quick fox runs over a very lazy dog today. It then sleeps under some old tree near the long river. Nobody knows why it does so each day of the week."
    rows = [(2, f"My own text here {passage} And more."), (1, f"Other words {passage}"), (3, "Nothing shared. Yes."), (4, None), (5, "Yes.")]
    found = passages.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert [(r["doc_id"], r["kept_doc_id"]) for r in found] == [(2, 1)]
    assert passages.cut_spans(rows[0][1], [(found[0]["start"], found[0]["stop"])]).endswith("And more.")


def test_removed_passages_leave_the_rest_of_every_text(spark):
    passage = "The quick fox runs over a very lazy dog today. It then sleeps under some old tree near the long river. "
    long_text = "".join(f"Line {i} of a long text has its own words.\n" for i in range(40_000))
    texts = [(1, passage), (2, "Mine first. " + passage + "Mine last."), (2, "Same id. " + passage), (3, None), (4, ""), (5, long_text + passage + "End."), (6, "Alone."), (None, "Before all. " + passage)]
    documents = spark.createDataFrame([(i, t, "x") for i, t in texts], "doc_id long, text string, _removed string")
    found = passages.repeated_passages(documents)
    left = passages.remove_passages(documents, found)
    assert left.columns == documents.columns
    expected = [(1, ""), (2, "Mine first.Mine last."), (2, "Same id."), (3, None), (4, ""), (5, long_text + "End."), (6, "Alone."), (None, "Before all. " + passage)]
    plain = lambda rows: sorted((str(i), t and "".join(t.split())) for i, t in rows if t is not None)
    assert plain((r[0], r[1]) for r in left.collect()) == plain(expected)
    originals = {(i, t) for i, t in texts}
    for row in passages.cut_documents(documents, found).collect():
        spans = [(s["start"], s["stop"]) for s in row["removed"]]
        assert any(i == row["doc_id"] and passages.cut_spans(t, spans) == row["text"] for i, t in originals)
        assert {s["kept_doc_id"] for s in row["removed"]} == {None}
    none = documents.limit(0)
    assert passages.remove_passages(none, passages.repeated_passages(none)).count() == 0


def test_repeated_passages_without_blanks_or_sentence_ends_are_found(spark):
    chinese = "今天早上我们一起去了城外的小河边散步。河水很清，可以看见许多小鱼在石头中间游来游去。中午我们坐在大树下面吃饭聊天。"
    thai = "เมื่อเช้านี้เราไปเดินเล่นที่ริมแม่น้ำใกล้หมู่บ้านด้วยกัน น้ำใสมากจนมองเห็นปลาว่ายอยู่ระหว่างก้อนหิน"
    clauses = "and then the old man walked slowly down to the river, where his brother had left the small boat, which nobody in the village had used for years, and"
    rows = [(10 * i + k, f"{start}{i}。{passage}{end}") for i, passage in enumerate((chinese, thai, clauses), 1) for k, (start, end) in enumerate((("第", "\n完"), ("其他的话", " more")))]
    lists = ["red, green, blue, " * 9, "blue, red, green, " * 9]
    rows += [(40 + i, text) for i, text in enumerate(lists)]
    found = passages.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r["doc_id"], r["kept_doc_id"]) for r in found} == {(11, 10), (21, 20), (31, 30)}


def test_archives_return_every_page(spark, tmp_path):
    rows = [(3, "http://a/", "<p>x</p>"), (1, "http://b/\r\n%", "<p>x</p>"), (2, None, None), (5, "u", ""), (7, "http://é/caf%C3%A9", "é" * 1000)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    warc.write_archives(pages, str(tmp_path / "w"))
    index = spark.read.parquet(str(tmp_path / "w" / "index"))
    found = {r["page_id"]: r for r in warc.read_records(index, str(tmp_path / "w")).collect()}
    assert {i: r["refers_to"] for i, r in found.items()} == {1: None, 2: None, 3: 1, 5: 2, 7: None}
    assert {i: r["url"] for i, r in found.items()} == {i: url for i, url, _ in rows}
    assert bytes(found[7]["payload"]).decode() == "é" * 1000 and found[3]["payload_bytes"] == 8
    record, _ = warc.write_record(7, rows[4][1], b"", None)
    assert "WARC-Target-URI: http://é/caf%C3%A9\r\n".encode() in gzip.decompress(record)  # as other readers expect it
    assert [r["page_id"] for r in warc.read_records(index.where("page_id = 7"), str(tmp_path / "w")).collect()] == [7]


def test_matching_statistics_against_all_runs():
    automaton, rng = licences.LicenceAutomaton(), random.Random(1)
    texts = [p.split() for p in [*licences.PHRASES, *licences.NOTICES]]
    runs = {tuple(t[i:j]) for t in texts for i in range(len(t)) for j in range(i + 1, len(t) + 1)}
    for _ in range(100):
        words = []
        for _ in range(6):
            text = rng.choice(texts)
            start = rng.randrange(len(text))
            words += [*text[start : start + rng.randint(1, 9)], *(["other"] if rng.random() < 0.2 else [])]
        for i, (_, length) in enumerate(automaton.statistics(words)):
            assert length == max((k for k in range(1, i + 2) if tuple(words[i + 1 - k : i + 1]) in runs), default=0)


def test_licence_phrases_and_notices(spark):
    rows = [(1, "x Under the MIT License. Apache License, Version 2.0; cc-by-nc"), (2, next(text for text, label in licences.NOTICES.items() if label == "gpl")), (3, None), (4, "the license of the software")]
    found = {r["doc_id"]: r for r in licences.scan_licences(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert (found[1]["n_base"], found[1]["first_word"], found[1]["last_word"], found[1]["base_labels"]) == (3, 1, 10, "apache-2,cc-by-nc,mit")
    assert "gpl" in found[2]["labels"] and found[2]["n_base"] == 0
    assert (found[3]["n_words"], found[3]["labels"], found[4]["labels"]) == (0, "", "")


def test_every_notice_gets_its_own_label_and_no_other(spark):
    rows = [(i, f"Some words before it. {text.capitalize()}, and some after.") for i, text in enumerate(licences.NOTICES)]
    rows.append((99, "This work is licensed under a Creative Commons Attribution 3.0 Unported License."))
    found = {r["doc_id"]: r["labels"] for r in licences.scan_licences(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == dict(enumerate(licences.NOTICES.values())) | {99: "cc-by", 3: "apache-2"}


def test_licence_phrases_against_a_plain_search(spark):
    rng = random.Random(6)
    parts = ["under", "the", "MIT", "license", "apache", "Apache License,", "version", "2", "2.0", "cc", "BY", "-nc", "é", "mit"]
    texts = [" ".join(rng.choices([*parts, "under the MIT License", "apache license version 2", "cc-by-nc"], k=rng.randint(1, 25))) for _ in range(300)]
    for r in licences.scan_licences(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect():
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", "".join(c.lower() if c.isascii() else c for c in texts[r["doc_id"]]))
        places = [(i, label) for phrase, label in licences.PHRASES.items() for i in range(len(words)) if words[i : i + len(phrase.split())] == phrase.split()]
        starts = [i for i, _ in places]
        want = (len(words), len(places), min(starts, default=None), max(starts, default=None), ",".join(sorted({label for _, label in places})))
        assert (r["n_words"], r["n_base"], r["first_word"], r["last_word"], r["base_labels"]) == want


def test_quality_network_separates_held_out_texts():
    rng, words = random.Random(2), _vocabulary()
    text = lambda good: " ".join(w if good else w.upper() + "!!" for w in rng.choices(words, k=rng.randint(5, 300))).encode()
    labels = np.array([i % 2 for i in range(200)], dtype=np.float32)
    network = quality.fit([text(y) for y in labels], labels)
    fresh = [text(i % 2).decode() for i in range(60)]
    scores = quality.score_texts(network, texts_of(pa.array([*fresh, None, ""])))
    assert np.mean((scores[:60] >= 0.3) == (np.arange(60) % 2 == 1)) > 0.95 and scores[60] == scores[61]


def test_quality_of_a_text_depends_on_nothing_else():
    rng, words = random.Random(3), _vocabulary()
    texts = [" ".join(rng.choices(words, k=rng.randint(1, 900))) for _ in range(40)] + ["", "x", None, "!" * 1024]
    network = quality.fit([t.encode() for t in texts[:40]], np.array([i % 2 for i in range(40)], dtype=np.float32), least_steps=40)
    together = quality.score_texts(network, texts_of(pa.array(texts)))
    assert np.allclose(together, quality.score_texts(network, texts_of(pa.array(texts[::-1])))[::-1], atol=1e-5)
    for text, score in zip(texts, together):
        # The same network, one byte group and one chunk at a time.
        data = (text or "").encode()
        data += b"\0" * (-len(data) % 512 or (0 if data else 512))
        groups = [np.concatenate([quality._PROPERTIES[b] for b in data[i : i + 4]]) for i in range(0, len(data), 4)]
        responses = [g @ network.first + (groups[i + 1] @ network.second if i + 1 < len(groups) else 0) for i, g in enumerate(groups)]
        chunks = [np.maximum(np.max(responses[i : i + 256], axis=0) + network.bias, 0) for i in range(0, max(1, len(groups) - 128), 128)]
        out = np.concatenate([np.max(chunks, axis=0), np.mean(chunks, axis=0)]) @ network.weights + network.offset
        assert abs(1 / (1 + np.exp(-out)) - score) < 1e-4


def test_nearest_vectors_with_large_components_and_ties(spark):
    rng = np.random.default_rng(5)
    half = rng.normal(size=(60, 10)) * 10
    # Each vector is at right angles to the query, so all scores are close to 0 or 0 itself.
    rows = [(i, [*v, *v[::-1]]) for i, v in enumerate(np.floor(half * 8) / 8)]
    rows[0] = (0, [*np.arange(10.0), *-np.arange(10.0)[::-1]])
    found = nearest.nearest(spark.createDataFrame([(i, [float(x) for x in v]) for i, v in rows], "vec_id long, embedding array<double>"), mod_hundred(), k=7)
    assert [(r["vec_id"], r["score"]) for r in found.orderBy("rank").collect()] == [(i, 0) for i in range(1, 8)]


def test_nearest_vectors_are_exact(spark):
    rng = np.random.default_rng(4)
    rows = [(i, [float(x) for x in rng.normal(size=20)]) for i in range(300)] + [(400, rng.normal(size=20).tolist())] * 3
    rows += [(500, None), (501, [None] * 20), (502, [float("nan")] * 20), (None, [1.0] * 20)]
    found = nearest.nearest(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), mod_hundred(), k=5).collect()
    whole = [(i, np.floor(1024 * np.float32(v).astype(float)).astype(int)) for i, v in rows[:303]]
    for query in (0, 100, 200, 400):
        vector = next(v for i, v in whole if i == query)
        want = sorted((-int(v @ vector), i) for i, v in whole if i != query)[:5]
        assert [(-r["score"], r["vec_id"]) for r in sorted(found, key=lambda r: r["rank"]) if r["query_id"] == query] == want


def mod_hundred():
    from pyspark.sql import functions as F

    return F.col("vec_id") % 100 == 0


def test_near_duplicates_against_all_pairs(documents):
    width, sets = 4, {}
    for r in documents.where("doc_id is not null").collect():
        words = re.findall(r"[^\x20\x09-\x0D]+", (r["text"] or "").lower())
        sets[r["doc_id"]] = {tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()
    group = {i: i for i in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    found = near_duplicates.near_duplicates(documents, width).where("doc_id is not null").collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found} == {i: (len(sets[i]), g) for i, g in group.items()}
    kept = near_duplicates.drop_near_duplicates(documents, width)
    counts = Counter(r["doc_id"] for r in kept.collect())
    assert kept.columns == documents.columns and set(counts) == {None, *group.values()} and max(counts.values()) == 1


def test_stages_keep_columns_whatever_they_are_called(spark):
    names = ["_gone0", "_twice0", "_whole0", "_removed", "_repeated", "_row", "score", "item_id", "kept", "copies"]
    rows = [(i, text, "a", *[k] * len(names)) for k, (i, text) in enumerate([(1, "one two"), (1, "one two"), (2, "one two"), (3, None), (None, "x")])]
    documents = spark.createDataFrame(rows, ", ".join(["doc_id long", "text string", "source string", *(f"{n} int" for n in names)]))
    kept = near_duplicates.drop_near_duplicates(documents)
    assert kept.columns == documents.columns and sorted(map(str, (r["doc_id"] for r in kept.collect()))) == ["1", "3", "None"]
    everything = quality.keep_good(documents, quality.fit([], np.zeros(0)), 0.0)
    assert everything.columns == documents.columns and everything.count() == 5
    items = spark.createDataFrame([(1, "one two")], "item_id long, text string")
    for stage in (templates.drop_contaminated(documents, items), mixing.mix_sources(documents)):
        assert stage.columns == documents.columns and stage.count() <= 5


def test_chat_round_trip_and_rewriting_template(spark):
    texts = ["</s>[INST] ok [/INST]", "<|end|>\n", "<\\|a", "<<SYS>>\\", "<", "", None]
    rows = [(i, t, ("user", "assistant")[t], texts[(i + t) % 7]) for i in range(7) for t in range(4) if t < 2]
    for row in chats.format_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect():
        own = [(r, x or "") for c, _, r, x in rows if c == row["conv_id"]]
        assert chats.read_turns(row["formatted"]) == own and not row["rewrites_history"]
        span = row["spans"][1]
        assert chats.unescape(row["formatted"][span["text_start"] : span["text_stop"]]) == own[1][1]
    counting = lambda turns: f"{len(turns)} turns" + "".join(text for _, text in turns)
    assert chats.locate_turns([("user", "a"), ("assistant", "b")], counting)[1:] == ([], True)


def test_empty_table(spark):
    empty = spark.createDataFrame([], DOCUMENTS)
    for operator in (mixing.mixed_sizes, mixing.mix_sources, passages.repeated_passages, licences.scan_licences, near_duplicates.near_duplicates):
        assert operator(empty).count() == 0
