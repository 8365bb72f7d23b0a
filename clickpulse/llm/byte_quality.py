"""Text quality from a small convolutional network over bytes, in numpy.

A document's bytes are cut into overlapping chunks that cover all of it.
Learned filters slide over each chunk, and each filter keeps its strongest
answer.  The mean and the maximum of these answers over the chunks give one
probability, so a document of any length is scored whole in bounded memory.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, fields

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CHUNK, OVERLAP = 256, 32
WIDTH, STRIDE = 8, 2
DEPTH, FILTERS = 6, 24
#: Starts of the windows that a filter sees in a chunk.
STARTS = np.arange(0, CHUNK - WIDTH + 1, STRIDE)


@dataclass
class ByteNet:
    """Weights: byte vectors, filters over ``WIDTH`` bytes, and the output layer."""

    table: np.ndarray
    filters: np.ndarray
    shift: np.ndarray
    out: np.ndarray
    bias: np.ndarray

    @classmethod
    def fresh(cls, rng: np.random.Generator) -> ByteNet:
        draw = lambda *shape, scale: (rng.standard_normal(shape) * scale).astype(np.float32)
        return cls(draw(256, DEPTH, scale=0.5), draw(WIDTH * DEPTH, FILTERS, scale=0.2), np.zeros(FILTERS, np.float32), draw(2 * FILTERS, scale=0.1), np.zeros(1, np.float32))

    def pool(self, chunks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each filter's strongest answer in each chunk, and the window that gave it."""
        seen = self.table[chunks].reshape(len(chunks), -1)
        step = seen.strides[1]
        windows = np.lib.stride_tricks.as_strided(seen, (len(chunks), len(STARTS), WIDTH * DEPTH), (seen.strides[0], STRIDE * DEPTH * step, step))
        answers = (windows.reshape(-1, WIDTH * DEPTH) @ self.filters).reshape(len(chunks), len(STARTS), FILTERS)
        return np.maximum(answers.max(axis=1) + self.shift, 0), answers

    def combine(self, pooled: np.ndarray, firsts: np.ndarray) -> np.ndarray:
        """Mean and maximum over the chunks of each document; ``firsts`` are the documents' first chunks."""
        counts = np.diff([*firsts, len(pooled)])[:, None]
        return np.hstack([np.add.reduceat(pooled, firsts) / counts, np.maximum.reduceat(pooled, firsts)])

    def score(self, texts: list[bytes], block: int = 512) -> np.ndarray:
        """The probability of good quality for each text."""
        chunks, firsts = cut(texts)
        pooled = np.concatenate([self.pool(chunks[i : i + block])[0] for i in range(0, len(chunks), block)])
        return 1 / (1 + np.exp(-(self.combine(pooled, firsts) @ self.out + self.bias).astype(float)))


def cut(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Overlapping chunks of all texts, zero-padded, and the index of each text's first chunk.

    An empty text has one chunk of zeros.
    """
    step = CHUNK - OVERLAP
    counts = np.array([max(1, -(-(len(t) - OVERLAP) // step)) for t in texts])
    firsts = np.cumsum(counts) - counts
    chunks = np.zeros((counts.sum(), CHUNK), np.uint8)
    for text, first, count in zip(texts, firsts, counts, strict=True):
        padded = np.frombuffer(text.ljust(count * step + OVERLAP, b"\0"), np.uint8)
        chunks[first : first + count] = np.lib.stride_tricks.sliding_window_view(padded, CHUNK)[::step]
    return chunks, firsts


def fit(texts: list[bytes], good: np.ndarray, *, epochs: int = 12, batch: int = 64, rate: float = 0.01, seed: int = 5) -> ByteNet:
    """Train by gradient steps (Adam) on the log loss; only the windows that won a maximum carry gradients."""
    rng = np.random.default_rng(seed)
    net = ByteNet.fresh(rng)
    names = [f.name for f in fields(net)]
    means = {n: [np.zeros_like(getattr(net, n)), np.zeros_like(getattr(net, n))] for n in names}
    step = 0
    for epoch in range(epochs):
        order = rng.permutation(len(texts))
        for at in range(0, len(order), batch):
            who, step = order[at : at + batch], step + 1
            slopes = gradients(net, [texts[i] for i in who], good[who])
            pace = rate * (1 - 0.9 * epoch / epochs)
            for name, slope in zip(names, slopes, strict=True):
                first, second = means[name]
                first += 0.1 * (slope - first)
                second += 0.001 * (slope * slope - second)
                getattr(net, name)[...] -= pace * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
    return net


def gradients(net: ByteNet, texts: list[bytes], good: np.ndarray) -> tuple[np.ndarray, ...]:
    """Slopes of the mean log loss for each group of weights."""
    chunks, firsts = cut(texts)
    pooled, answers = net.pool(chunks)
    joint = net.combine(pooled, firsts)
    error = ((1 / (1 + np.exp(-(joint @ net.out + net.bias))) - good) / len(texts)).astype(np.float32)
    owner = np.repeat(np.arange(len(texts)), np.diff([*firsts, len(chunks)]))
    mean, most = np.split(error[:, None] * net.out, 2, axis=1)
    back = mean[owner] / np.bincount(owner)[owner][:, None]
    back = back + most[owner] * (pooled == joint[owner, FILTERS:])
    back = (back * (pooled > 0)).astype(np.float32)
    # The bytes under each filter's best window in each chunk.
    best = STARTS[answers.argmax(axis=1)]
    under = chunks[np.arange(len(chunks))[:, None, None], best[:, :, None] + np.arange(WIDTH)]
    seen = net.table[under].reshape(len(chunks), FILTERS, -1)
    filters = np.einsum("cf,cfw->wf", back, seen)
    towards = (back[:, :, None] * net.filters.T).reshape(-1, DEPTH)
    table = np.stack([np.bincount(under.ravel(), towards[:, d], 256) for d in range(DEPTH)], axis=1)
    return table.astype(np.float32), filters, back.sum(axis=0), error @ joint, error.sum(keepdims=True)


def held_out(doc_id: str = "doc_id"):
    """Documents that no training may use: one in four, by the checksum of their id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def learn_quality(docs: DataFrame, labels: DataFrame, *, label: str = "quality", sample: int = 6000, most_bytes: int = 40_000_000) -> ByteNet:
    """Fit a network on at most ``sample`` labelled documents that aren't held out.

    The rows are picked by a hash of their id and trained on in one task.  To
    bound its memory, single texts over ``most_bytes`` bytes take no part, and
    neither do those beyond that many bytes in all, in the order of the hash, so
    the rest is still a fair sample.  Nor do rows with a null id or label.
    """
    chosen = labels.where(f"doc_id is not null and `{label}` is not null").where(~held_out()).groupBy("doc_id").agg(F.min(label).alias("good"))
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
    some = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("doc_id", "good", F.coalesce("text", F.lit("")).alias("text"), F.xxhash64("doc_id").alias("place"))
    some = some.where(F.octet_length("text") <= most_bytes)

    def train(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        group = pd.concat([*batches, pd.DataFrame({"doc_id": [], "good": [], "text": [], "place": []})]).sort_values(["place", "doc_id", "text"])
        texts = [t.encode() for t in group["text"]]
        fits = np.cumsum([len(t) for t in texts]) <= most_bytes
        net = fit([t for t, f in zip(texts, fits, strict=True) if f], group["good"].to_numpy(float)[fits])
        yield pd.DataFrame({"name": [f.name for f in fields(net)], "weights": [getattr(net, f.name).tobytes() for f in fields(net)]})

    found = {r.name: r.weights for r in some.repartition(1).mapInPandas(train, "name string, weights binary").collect()}
    net = ByteNet.fresh(np.random.default_rng(0))
    for name, weights in found.items():
        setattr(net, name, np.frombuffer(weights, np.float32).reshape(getattr(net, name).shape))
    return net


def score_quality(docs: DataFrame, net: ByteNet) -> DataFrame:
    """``(doc_id, score)`` for every row; a null text is scored as an empty one."""

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = [(t or "").encode() for t in batch["text"]]
            scores = [net.score(texts[i : i + 64]) for i in range(0, len(texts), 64)]
            yield pd.DataFrame({"doc_id": batch["doc_id"].astype("Int64"), "score": np.concatenate(scores) if scores else []})

    return docs.select("doc_id", "text").mapInPandas(score, "doc_id bigint, score double")
