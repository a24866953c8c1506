"""Tokenizer alignment against plain loops over all token pairs. All texts are made up for the tests."""

import hashlib
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from milemarts.llm import alignment

pytestmark = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="no tokenizer files")


def _paths():
    return [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def _by_loops(texts):
    """Measures of each text from every pair of tokens whose bytes overlap."""
    pair = alignment.TokenizerPair(*_paths())
    places, links, encoded = [], [], pair.encode(pa.array(texts))
    for text in range(len(texts)):
        spans = []
        for ids, spelling in zip(encoded, (pair.a_spelling, pair.b_spelling)):
            end = 0
            spans.append([(i, end, end := end + int(spelling.sizes[i])) for i in ids.values[ids.at[text] : ids.at[text + 1]].tolist()])
        places.append(spans)
        links.append([(i, j) for i, s, e in spans[0] for j, t, f in spans[1] if s < f and t < e])
    held = Counter(p for own in links for p in set(own))
    best = defaultdict(int)
    for (a, _), n in held.items():
        best[a] = max(best[a], n)
    out = []
    for spans, own in zip(places, links):
        ends = sorted({e for _, _, e in spans[0]} & {e for _, _, e in spans[1]})
        groups = ["|".join(",".join(str(i) for i, _, e in side if low < e <= high) for side in spans) for low, high in zip([0, *ends], ends)]
        written = hashlib.sha256(";".join(groups).encode()).hexdigest() if own else ""
        out.append((len(spans[0]), len(spans[1]), len(groups), len(own), sum(held[p] == best[p[0]] for p in own), sum(held[p] for p in own), written))
    return out


def test_measures_against_all_token_pairs(spark):
    rng = random.Random(4)
    words = ["the", "counter", "été", "数据", "🙂", "x_1", "don't", "3.14", "<|endoftext|>", "<s>", "\n\n", "  ", "\t", "a b", "internationalisation"]
    texts = [rng.choice(("", " ")).join(rng.choices(words, k=rng.randint(1, 30))) for _ in range(80)]
    texts += [*texts[:20], *[texts[0]] * 30, None, "", " ", "kept ▁ apart", "\x00", "a"]
    rows = [(i if i % 9 else None, text, 1) for i, text in enumerate(texts)]
    found = alignment.alignment_measures(spark.createDataFrame(rows, "doc_id int, text string, copies int").repartition(3), *_paths())
    assert found.columns == ["doc_id", *alignment.MEASURES, "groups_sha256"]
    want = [(rows[i][0], *measures) for i, measures in enumerate(_by_loops(texts))]
    assert sorted(map(tuple, found.collect()), key=str) == sorted(want, key=str)


def test_text_that_a_tokenizer_changes_has_no_tokens():
    for ids in alignment.TokenizerPair(*_paths()).encode(pa.array(["<s> and <|endoftext|>", "a▁b", "b"])):
        plain, changed, last = np.diff(ids.at)
        assert plain > 5 and changed == 0 and last > 0


def test_ids_are_those_of_the_tokenizers():
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    a, b = Tokenizer.from_file(_paths()[0]), SentencePieceProcessor(model_file=_paths()[1])
    a.encode_special_tokens = True
    texts = ["  a  b\n\n c\t d ", "é é　x été à", "don't  's's\n 's", "a.b, c!! d?e", "x" * 500, "a <|endoftext|>  b<|endoftext|><|endoftext|>'s\n", "<s> </s>", "🙂數"]
    of_a, of_b = alignment.TokenizerPair(*_paths()).encode(pa.array(texts))
    for i, text in enumerate(texts):
        assert of_a.values[of_a.at[i] : of_a.at[i + 1]].tolist() == a.encode(" " + text, add_special_tokens=False).ids
        assert of_b.values[of_b.at[i] : of_b.at[i + 1]].tolist() == b.encode(text)


def test_very_long_text_and_empty_table(spark):
    text = "one and two, " * 100_000
    found = alignment.alignment_measures(spark.createDataFrame([(1, text), (2, "one")], "doc_id long, text string"), *_paths()).collect()
    assert {r["doc_id"]: r["n_a"] for r in found} == {1: 400_001, 2: 1}
    assert alignment.alignment_measures(spark.createDataFrame([], "doc_id long, text string"), *_paths()).count() == 0
