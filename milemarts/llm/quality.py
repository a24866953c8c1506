"""Text quality from a byte-level convolutional network written in numpy.

Learned filters slide over the bytes of a text, each byte given by a few
properties (letter case, digit, blank, punctuation, and so on). The strongest
response of each filter is kept per chunk; chunks overlap by half and cover
the whole text. The largest and the mean of the chunks' responses are combined
into one probability.

The network is fitted on the calling process from a sample of labelled texts
whose size is bounded by parameters; scoring runs in Spark's tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from milemarts.llm.words import Texts, byte_class, slices, texts_of

#: Labelled texts used for fitting, and the length up to which a text is among them.
SAMPLE_TEXTS = 3000
SAMPLE_BYTES = 32 << 10
#: A document is good from this probability on.
THRESHOLD = 0.3

_STEP = 4
_FILTERS = 16
#: Filter positions in half a chunk; a chunk has 1,024 bytes.
_HALF = 128


def _byte_properties() -> np.ndarray:
    """Eight properties of each byte value, the input channels of the filters; byte 0, which fills up chunks, has none."""
    lower, upper, digit = byte_class((0x61, 0x7A)), byte_class((0x41, 0x5A)), byte_class((0x30, 0x39))
    blank, line, wide = byte_class((0x20, 0x20), (0x09, 0x09)), byte_class((0x0A, 0x0D)), byte_class((0x80, 0xFF))
    stop = np.isin(np.arange(256), list(b".,;:?'\"-"))
    other = np.arange(256) > 0
    other &= ~(lower | upper | digit | blank | line | wide | stop)
    return np.stack([lower, upper, digit, blank, line, wide, stop, other], axis=1).astype(np.float32)


_PROPERTIES = _byte_properties()
_CHANNELS = _PROPERTIES.shape[1] * _STEP


@dataclass
class Network:
    """Filters over two neighbouring groups of four bytes, and the output layer."""

    first: np.ndarray
    second: np.ndarray
    bias: np.ndarray
    weights: np.ndarray
    offset: float

    def responses(self, groups: np.ndarray, text_starts: np.ndarray) -> np.ndarray:
        """Each filter at each group of four bytes, covering that group and the next one of its text."""
        both = groups @ np.concatenate([self.first, self.second], axis=1)
        both[text_starts, _FILTERS:] = 0  # the group before belongs to another text
        out = both[:, :_FILTERS]
        out[:-1] += both[1:, _FILTERS:]
        return out


def _groups(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Byte properties in groups of four, each text padded to whole half chunks, and the half chunks' starts by text."""
    sizes = np.diff(texts.offsets)
    halves = np.maximum(1, -(-sizes // (_STEP * _HALF)))
    at = np.concatenate([[0], np.cumsum(halves)])
    padded = np.zeros(at[-1] * _STEP * _HALF, dtype=np.uint8)
    if len(texts.data) == len(padded):
        padded[:] = texts.data
    else:
        for i, start in enumerate((at[:-1] * _STEP * _HALF).tolist()):
            padded[start : start + sizes[i]] = texts.data[texts.offsets[i] : texts.offsets[i + 1]]
    return _PROPERTIES[padded].reshape(-1, _CHANNELS), at


def _chunk_starts(at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each chunk its two half chunks; a text with one half has one chunk of it alone."""
    halves = np.diff(at)
    chunks = np.maximum(1, halves - 1)
    first = np.repeat(at[:-1] - np.concatenate([[0], np.cumsum(chunks)[:-1]]), chunks) + np.arange(chunks.sum())
    return first, first + np.repeat((halves > 1).astype(np.int64), chunks)


def _pool(network: Network, texts: Texts) -> tuple[np.ndarray, tuple]:
    """The inputs of the output layer for each text, and what fitting needs to trace them back."""
    groups, at = _groups(texts)
    raw = network.responses(groups, at[:-1] * _HALF).reshape(-1, _HALF, _FILTERS)
    halves = np.maximum(raw.max(axis=1) + network.bias, 0)
    first, second = _chunk_starts(at)
    chunks = np.maximum(halves[first], halves[second])
    starts = np.concatenate([[0], np.cumsum(np.maximum(1, np.diff(at) - 1))])
    n = np.diff(starts)[:, None]
    inputs = np.concatenate([np.maximum.reduceat(chunks, starts[:-1]), np.add.reduceat(chunks, starts[:-1]) / n], axis=1)
    return inputs, (groups, at * _HALF, raw, halves, chunks, first, second, starts)


def score_texts(network: Network, texts: Texts) -> np.ndarray:
    """The probability of label 1 for each text."""
    inputs, _ = _pool(network, texts)
    return 1 / (1 + np.exp(-np.clip(inputs @ network.weights + network.offset, -30, 30).astype(np.float64)))


def fit(texts: list[bytes], labels: np.ndarray, least_epochs: int = 12, least_steps: int = 600, seed: int = 7) -> Network:
    """Fit the network by gradient descent with Adam; equal input gives an equal network.

    Without texts, or with one label only, every text scores that label's share.
    """
    rng = np.random.default_rng(seed)
    share = float(np.clip(labels.mean(), 1e-3, 1 - 1e-3)) if len(labels) else 0.5
    draw = lambda *shape: rng.normal(0, 0.3, shape).astype(np.float32)
    net = Network(draw(_CHANNELS, _FILTERS), draw(_CHANNELS, _FILTERS), np.zeros(_FILTERS, np.float32), np.zeros(2 * _FILTERS, np.float32), float(np.log(share / (1 - share))))
    if len(set(labels.tolist())) < 2:
        return net
    names = ("first", "second", "bias", "weights", "offset")
    moments = {k: (np.zeros_like(getattr(net, k)), np.zeros_like(getattr(net, k))) for k in names}
    step = 0
    for _ in range(max(least_epochs, -(-least_steps * 32 // len(texts)))):
        order = rng.permutation(len(texts))
        for begin in range(0, len(order), 32):
            pick = order[begin : begin + 32]
            sizes = [len(texts[i]) for i in pick]
            batch = Texts(np.frombuffer(b"".join(texts[i] for i in pick), np.uint8), np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64))
            inputs, (groups, bounds, raw, halves, chunks, first, second, starts) = _pool(net, batch)
            error = 1 / (1 + np.exp(-np.clip(inputs @ net.weights + net.offset, -30, 30))) - labels[pick]
            error = (error / len(pick)).astype(np.float32)
            back = error[:, None] * net.weights
            # Each response takes its part of the mean, and the largest one that of the maximum.
            n = np.diff(starts)
            text = np.repeat(np.arange(len(pick)), n)
            to_chunks = back[text, _FILTERS:] / n[text][:, None]
            largest = chunks == inputs[text, :_FILTERS]
            to_chunks += back[text, :_FILTERS] * largest / np.add.reduceat(largest, starts[:-1], dtype=np.float32)[text]
            to_halves = np.zeros_like(halves)
            from_first = halves[first] >= halves[second]
            np.add.at(to_halves, first, to_chunks * from_first)
            np.add.at(to_halves, second, to_chunks * ~from_first)
            to_halves *= halves > 0
            # Only the strongest position of each filter in each half chunk has a gradient.
            at = raw.argmax(axis=1) + np.arange(len(raw))[:, None] * _HALF
            following = np.append(groups, groups[:1] * 0, axis=0)
            following[bounds] = 0  # past the end of a text there is nothing
            gradient = {
                "first": np.einsum("hfc,hf->cf", groups[at], to_halves),
                "second": np.einsum("hfc,hf->cf", following[at + 1], to_halves),
                "bias": to_halves.sum(axis=0), "weights": inputs.T @ error, "offset": error.sum(),
            }
            step += 1
            for k in names:
                mean, square = moments[k]
                mean = 0.9 * mean + 0.1 * gradient[k]
                square = 0.99 * square + 0.01 * gradient[k] ** 2
                moments[k] = mean, square
                change = 0.01 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
                setattr(net, k, getattr(net, k) - change.astype(np.float32) if k != "offset" else float(net.offset - change))
    return net


def held_out(doc_id: Column) -> Column:
    """Whether a document's label may only be used for testing: a fifth of all ids, by their checksum."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(True))


def fit_on(documents: DataFrame, labels: DataFrame, sample_texts: int = SAMPLE_TEXTS, sample_bytes: int = SAMPLE_BYTES) -> Network:
    """Fit on at most ``sample_texts`` labelled documents of at most ``sample_bytes`` each, none of them held out."""
    known = labels.where(~held_out(F.col("doc_id")) & F.col("quality").isin(0, 1)).select("doc_id", "quality")
    short = documents.where(F.octet_length("text").between(1, sample_bytes)).select("doc_id", F.col("text").cast("binary").alias("text"))
    # Ids are drawn before texts are read, twice as many as needed since some texts are too long or missing.
    drawn = known.dropDuplicates(["doc_id"]).orderBy(F.xxhash64("doc_id"), "doc_id").limit(2 * sample_texts)
    rows = short.join(drawn, "doc_id").orderBy(F.xxhash64("doc_id"), "doc_id", "text").limit(sample_texts).collect()
    return fit([bytes(r["text"]) for r in rows], np.array([r["quality"] for r in rows], dtype=np.float32))


def _score(network: Network) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", 1 << 19):
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(score_texts(network, texts_of(batch["text"])))], names=["doc_id", "score"])

    return run


def score_documents(documents: DataFrame, network: Network) -> DataFrame:
    """doc_id and score of every document, from its whole text; a null text counts as empty."""
    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(_score(network), "doc_id long, score double")


def keep_good(documents: DataFrame, network: Network, threshold: float = THRESHOLD) -> DataFrame:
    """The documents that score at least ``threshold``, with all their columns."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", 1 << 19):
            yield batch.filter(pa.array(score_texts(network, texts_of(batch["text"])) >= threshold))

    return documents.mapInArrow(run, documents.schema)
