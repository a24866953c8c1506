"""Format conversations with any chat template and locate each turn in the result.

The template is a black box: a function from a list of (role, text) turns to
one string. Rendering the first turn, the first two, and so on, and comparing
each output with the one before shows where each turn stands. A template that
changes earlier output when a turn is added is detected, since then no span
found before holds. The loss mask covers the texts of the trained role only.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Turns = list[tuple[str, str]]
Template = Callable[[Turns], str]

#: What follows the first character of a control string: "<|", "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>".
_CONTROL = re.compile(r"([<\[])(\\*)(?=\||/?s>|/?INST\]|</?SYS>>)")
_ESCAPED = re.compile(r"([<\[]\\*)\\(?=\||/?s>|/?INST\]|</?SYS>>)")
_TURN = re.compile(r"<\|turn\|>(.*?)<\|text\|>(.*?)<\|end\|>\n", re.DOTALL)


def escape(text: str) -> str:
    """Put a backslash after the first character of each control string; ``unescape`` takes it out again."""
    return _CONTROL.sub(r"\1\\\2", text) if "<" in text or "[" in text else text


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1", text) if "\\" in text else text


def marked_turns(turns: Turns) -> str:
    """The default template: each turn with markers that no escaped text can contain."""
    return "".join(f"<|turn|>{escape(role)}<|text|>{escape(text)}<|end|>\n" for role, text in turns)


def read_turns(formatted: str) -> Turns:
    """The turns that ``marked_turns`` wrote."""
    return [(unescape(role), unescape(text)) for role, text in _TURN.findall(formatted)]


def _common_start(a: str, b: str) -> int:
    """Characters that two strings have in common at their start, by halving."""
    same, most = 0, min(len(a), len(b))
    while same < most:
        middle = (same + most + 1) // 2
        if a[same:middle] == b[same:middle]:
            same = middle
        else:
            most = middle - 1
    return same


def locate_turns(turns: Turns, template: Template, trained_role: str = "assistant") -> tuple[str, list[tuple[int, int, int, int]], bool]:
    """The formatted conversation, a span per turn, and whether the template rewrites history.

    A span is (start, stop, text start, text stop); the last two are equal for
    turns that are not trained on. The place of a text inside its turn comes
    from rendering the turn with an empty text and with a probe character.
    With rewritten history there are no spans.
    """
    before, spans = template([]), []
    for n in range(1, len(turns) + 1):
        now = template(turns[:n])
        if not now.startswith(before):
            return template(turns), [], True
        start = stop = len(before)
        if turns[n - 1][0] == trained_role:
            empty, probe = template([*turns[: n - 1], (trained_role, "")]), template([*turns[: n - 1], (trained_role, "\x01")])
            start = _common_start(empty, probe)
            stop = len(now) - (len(empty) - start)
        spans.append((len(before), len(now), start, stop))
        before = now
    return before, spans, False


def _format(template: Template, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    span = pa.struct([(n, pa.int64()) for n in ("start", "stop", "text_start", "text_stop")])
    for batch in batches:
        for conv_id, turns in zip(batch["conv_id"], batch["turns"]):
            formatted, spans, rewrites = locate_turns([(t["role"], t["text"]) for t in turns.as_py()], template)
            yield pa.RecordBatch.from_arrays(
                [pa.repeat(conv_id, 1), pa.array([formatted]), pa.array([[dict(zip(("start", "stop", "text_start", "text_stop"), s)) for s in spans]], pa.list_(span)), pa.array([rewrites])],
                names=["conv_id", "formatted", "spans", "rewrites_history"],
            )


def format_conversations(conversations: DataFrame, template: Template = marked_turns) -> DataFrame:
    """One row per conversation: conv_id, formatted, spans, rewrites_history.

    Rows (conv_id, turn, role, text) are ordered by turn, then role and text;
    null roles and texts are empty. Rows without conv_id form one conversation.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    grouped = conversations.groupBy(F.col("conv_id").cast("long").alias("conv_id")).agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    schema = "conv_id long, formatted string, spans array<struct<start:long,stop:long,text_start:long,text_stop:long>>, rewrites_history boolean"
    return grouped.mapInArrow(partial(_format, template), schema)


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for conv_id, formatted, spans in zip(*(batch[c].to_pylist() for c in ("conv_id", "formatted", "spans"))):
            turns = read_turns(formatted)
            loss = "".join(unescape(formatted[s["text_start"] : s["text_stop"]]) for s in spans)
            content = "".join(f"{role}\n{text}\n" for role, text in turns)
            rows.append((conv_id, len(turns), hashlib.sha256(content.encode()).hexdigest(), len(loss), hashlib.sha256(loss.encode()).hexdigest(), len(formatted)))
        kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
        columns = zip(*rows) if rows else [[]] * 6
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])


def read_digests(formatted: DataFrame) -> DataFrame:
    """Turns and trained texts read back from conversations in the default template, as counts and SHA-256 digests."""
    return formatted.select("conv_id", "formatted", "spans").mapInArrow(_digest, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
