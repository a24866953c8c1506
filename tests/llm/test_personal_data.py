"""Personal data against plain patterns and exact probabilities. All addresses and numbers are made up for the tests."""

import hashlib
import itertools
import random
import re
import time

import numpy as np
import pyarrow as pa
import pytest

from milemarts.llm import personal_data
from milemarts.llm.words import texts_of

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def _luhn(digits):
    doubled = [int(d) if i % 2 == 0 else sum(map(int, str(2 * int(d)))) for i, d in enumerate(reversed(digits))]
    return sum(doubled) % 10 == 0


def _plainly(text):
    """The spans of each kind, straight from the patterns."""
    good = {
        "email": lambda m: True,
        "ip": lambda m: all(int(p) <= 255 for p in m.split(".")),
        "card": lambda m: 16 <= len(re.sub(r"\D", "", m)) <= 19 and _luhn(re.sub(r"\D", "", m)),
        "phone": lambda m: 8 <= len(re.sub(r"\D", "", m)) <= 15,
    }
    return [f"{kind}:{m.start()}:{m.end()}" for kind, pattern in PATTERNS.items() for m in re.finditer(pattern, text) if good[kind](m[0])]


@pytest.fixture(scope="module")
def field():
    rng = random.Random(1)
    number = lambda n: "".join(rng.choice("0123456789") for _ in range(n))
    valid = lambda: next(n for n in iter(lambda: number(16), None) if _luhn(n))
    make = [
        lambda: f"a.{number(2)}@mail.example.com", lambda: ".".join(str(rng.randrange(256)) for _ in range(4)), valid,
        lambda: f"+1 ({number(3)}) 555-{number(4)}", lambda: f"in {number(4)}", lambda: f"about {number(2)}%", lambda: f"no {number(16)}",
        lambda: f"room {number(3)}-{number(4)}",
    ]
    return personal_data.fit([" so ".join(rng.choice(make)() for _ in range(5)).encode() for _ in range(300)])


def test_patterns_find_what_they_say(spark, field):
    rng = random.Random(2)
    parts = ["a", "Z.9", "@", "@b.c", ".", "..", "-", "+", "+1", " ", " (", ") ", "1", "23", "255", "256", "0007", "4539578763621486", "4539 5787-6362 1486", "é", "数", "\n", "555", "x@y-z.com", "1.2.3.4", "%"]
    texts = ["".join(rng.choices(parts, k=rng.randint(1, 14))) for _ in range(3000)] + [None, "", "a@b.c@d.e", "1.2.3.4.5.6.7.8"]
    rows = [(i, t, "x") for i, t in enumerate(texts)]
    found = personal_data.find_personal_data(spark.createDataFrame(rows, "doc_id int, text string, spans string"), field).collect()
    assert len(found) == len(texts)
    for r in found:
        want = _plainly(texts[r["doc_id"]] or "")
        assert r["base_sha256"] == hashlib.sha256(",".join(want).encode()).hexdigest()
        assert [r[f"n_{kind}"] for kind in PATTERNS] == [sum(w.startswith(kind) for w in want) for kind in PATTERNS]
        assert set(want) <= set(r["spans"].split(",")) or not want


def test_number_written_in_part_is_found_through_its_full_form(field):
    full, part = "Call +1 (504) 555-2652 now. ", "Years later, in 2014, one asks for 555-2652 again."
    (base, added), (_, alone) = personal_data.find_in_texts(field, texts_of(pa.array([full + "Ça va. " * 5000 + part, part])))
    text = full + "Ça va. " * 5000 + part
    assert [text[a:b] for _, a, b in base] == ["+1 (504) 555-2652"]
    assert [(personal_data.KINDS[k], text[a:b]) for k, a, b in added] == [("phone", "555-2652")] and alone == []


def test_labels_do_not_depend_on_other_texts(field):
    texts = ["+1 (504) 555-2652 or 555-2652 or 5552652", None, "12 555-2652 4539578763621486 1.2.3.4", "", "no 16 1234567812345678", "a.12@mail.example.com a.12@mail"]
    together = personal_data.find_in_texts(field, texts_of(pa.array(texts)))
    assert together[::-1] == personal_data.find_in_texts(field, texts_of(pa.array(texts[::-1])))
    assert together == [personal_data.find_in_texts(field, texts_of(pa.array([t], pa.string())))[0] for t in texts]


def test_message_passing_agrees_with_all_labellings(field):
    texts = texts_of(pa.array(["555-2652 12 or 555-2652"]))
    graph = personal_data.build_graph(texts, [[]])
    assert graph.next_to.tolist() == [[0, 1]] and graph.similar.tolist() == [[0, 2]]
    own = graph.features @ field.weights
    exact = np.zeros((3, 5))
    for labels in itertools.product(range(5), repeat=3):
        a, b, c = labels
        weight = np.exp(own[0, a] + own[1, b] + own[2, c] + field.neighbours[a, b] + 4.0 * (a == c))
        exact[range(3), labels] += weight
    found = personal_data.label_probabilities(field, graph)
    assert np.allclose(found, exact / exact.sum(axis=1, keepdims=True), atol=0.02)


def test_long_texts_take_time_in_proportion(field):
    began = time.monotonic()
    for unit in ("a", "1", "1.", "@", "a@", "+1 ", "1 ", "+", "12-34 ", "555-2652 "):
        personal_data.find_in_texts(field, texts_of(pa.array([unit * (400_000 // len(unit))])))
    assert time.monotonic() - began < 120


def test_fitting_without_documents(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    field = personal_data.fit_on(empty)
    assert personal_data.find_personal_data(empty, field).count() == 0
    (base, added), = personal_data.find_in_texts(field, texts_of(pa.array(["12 and 1.2.3.4 and 34 at 10:30"])))
    assert len(base) == 1 and added == []
