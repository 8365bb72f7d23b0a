"""Toxicity categories predicted one after the other by a chain of linear models.

Each category's logistic model sees the words of a text and the probabilities
of the categories before it.  While training, these probabilities come from
models that haven't seen the document (out-of-fold), as they will in use.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Words that tell which kind of abuse a toxic document holds.
CUES = {
    "insult": ("idiot", "moron", "stupid", "clown", "loser"),
    "contempt": ("scum", "trash", "worthless", "disgusting", "garbage"),
}
#: A word has a weight if its share of toxic documents is this many standard errors off the usual share.
LEAST_ERRORS = 4.0


@dataclass(frozen=True)
class Chain:
    """Categories in order; ``weights`` has a row for each: one for each word, one for each category, and a constant.

    ``vocabulary`` holds the words' hashes in ascending order.
    """

    categories: tuple[str, ...]
    vocabulary: np.ndarray
    weights: np.ndarray

    def predict(self, texts: list[np.ndarray]) -> np.ndarray:
        """Probabilities, a column for each category, of texts given as arrays of word hashes."""
        known = np.zeros((len(texts), len(self.categories)))
        words, owner = number(texts, self.vocabulary)
        for place, weights in enumerate(self.weights):
            known[:, place] = chances(weights, words, owner, known)
        return known


def tokens(text: Column) -> Column:
    """Distinct lower-case words of a text without signs; none for a null text."""
    return F.array_distinct(F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"), ""))


def categorize(docs: DataFrame, labels: DataFrame, cues: Mapping[str, Sequence[str]] = CUES, label: str = "toxic") -> DataFrame:
    """Category labels ``(doc_id, text, *cues, label)`` for labelled documents.

    A toxic document belongs to each category of which it holds a cue word.
    """
    marked = labels.where(f"doc_id is not null and `{label}` is not null").groupBy("doc_id").agg(F.max(label).cast("double").alias(label))
    rows = docs.select("doc_id", "text").join(marked, "doc_id")
    kinds = [F.when(F.arrays_overlap(tokens(F.col("text")), F.array(*map(F.lit, words))), F.col(label)).otherwise(0.0).alias(kind) for kind, words in cues.items()]
    return rows.select("doc_id", "text", *kinds, label)


def word_hashes(text: Column) -> Column:
    """A 64-bit hash of each distinct word."""
    return F.transform(tokens(text), lambda w: F.xxhash64(w))


def number(texts: list[np.ndarray], vocabulary: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places in the vocabulary of all known words, and the text that each belongs to."""
    hashes = np.concatenate([*texts, np.empty(0, np.int64)]).astype(np.int64)
    owner = np.repeat(np.arange(len(texts)), [len(t) for t in texts])
    if not len(vocabulary):
        return hashes[:0], owner[:0]
    place = np.searchsorted(vocabulary, hashes).clip(max=len(vocabulary) - 1)
    known = vocabulary[place] == hashes
    return place[known], owner[known]


def chances(weights: np.ndarray, words: np.ndarray, owner: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Logistic model of the words and the probabilities ``known`` so far (0 for later categories)."""
    logit = np.bincount(owner, weights[words], len(known)) + known @ weights[-1 - known.shape[1] : -1] + weights[-1]
    return 1 / (1 + np.exp(-logit))


def fit(words: np.ndarray, owner: np.ndarray, size: int, known: np.ndarray, truth: np.ndarray, *, steps: int = 200, rate: float = 0.1, decay: float = 2e-5) -> np.ndarray:
    """Weights of a logistic model over ``size`` words by full gradient steps (Adam) with weight decay."""
    weights = np.zeros(size + known.shape[1] + 1)
    first, second = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, steps + 1):
        error = (chances(weights, words, owner, known) - truth) / max(1, len(truth))
        slope = np.concatenate([np.bincount(words, error[owner], size), error @ known, [error.sum()]]) + decay * weights
        first += 0.1 * (slope - first)
        second += 0.01 * (slope**2 - second)
        weights -= rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
    return weights


def telling_words(texts: list[np.ndarray], truth: np.ndarray) -> np.ndarray:
    """Hashes, ascending, of the words that occur clearly more or less often in some category."""
    every = np.unique(np.concatenate([*texts, np.empty(0, np.int64)]).astype(np.int64))
    words, owner = number(texts, every)
    docs = np.bincount(words, minlength=len(every))
    tells = np.zeros(len(every), bool)
    for marks in truth.T:
        share = marks.mean() if len(marks) else 0
        spread = np.sqrt(docs * share * (1 - share)) + 1  # the 1 keeps out words of a few documents
        tells |= np.abs(np.bincount(words, marks[owner], len(every)) - docs * share) >= LEAST_ERRORS * spread
    return every[tells]


def fit_chain(texts: list[np.ndarray], truth: np.ndarray, folds: int = 3) -> tuple[np.ndarray, np.ndarray]:
    """Vocabulary and weights for the columns of ``truth``, each trained on out-of-fold probabilities of those before."""
    vocabulary = telling_words(texts, truth)
    words, owner = number(texts, vocabulary)
    fold = np.arange(len(texts)) % folds
    known, chain = np.zeros_like(truth), []
    for place in range(truth.shape[1]):
        chain.append(fit(words, owner, len(vocabulary), known, truth[:, place]))
        if place + 1 < truth.shape[1]:
            unseen = np.zeros(len(texts))
            for f in range(folds):
                rest = np.flatnonzero(fold != f)
                renumber = np.cumsum(fold != f) - 1
                mine = fold[owner] != f
                weights = fit(words[mine], renumber[owner[mine]], len(vocabulary), known[rest], truth[rest, place])
                unseen[fold == f] = chances(weights, words, owner, known)[fold == f]
            known[:, place] = unseen
    return vocabulary, np.stack(chain)


def learn_toxicity(docs: DataFrame, labels: DataFrame, *, sample: int = 20_000, cues: Mapping[str, Sequence[str]] = CUES) -> Chain:
    """Fit the chain of ``cues`` and ``toxic`` on at most ``sample`` labelled documents, in one task.

    The documents are picked by a hash of their id; rows with a null id or label take no part.
    """
    chosen = labels.where("doc_id is not null and toxic is not null").orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
    categories = (*cues, "toxic")
    rows = categorize(docs, F.broadcast(chosen), cues).select("doc_id", word_hashes(F.col("text")).alias("words"), *categories)

    def train(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        batches = [b for b in batches if len(b)]
        if batches:
            whole = pd.concat(batches).sort_values("doc_id", kind="stable")
            vocabulary, weights = fit_chain(whole["words"].tolist(), whole[list(categories)].to_numpy(float))
            yield pd.DataFrame({"vocabulary": [vocabulary.tobytes()], "weights": [weights.tobytes()]})

    found = rows.repartition(1).mapInPandas(train, "vocabulary binary, weights binary").first()
    if not found:
        return Chain(categories, np.empty(0, np.int64), np.zeros((len(categories), len(categories) + 1)))
    return Chain(categories, np.frombuffer(found.vocabulary, np.int64), np.frombuffer(found.weights).reshape(len(categories), -1))


def score_toxicity(docs: DataFrame, chain: Chain, threshold: float = 0.5) -> DataFrame:
    """``doc_id``, a probability ``p_...`` for each category, and ``is_toxic`` (by the last one) for every row.

    Null and empty texts are scored by the models' constants.
    """
    names = [f"p_{c}" for c in chain.categories]

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = chain.predict(batch["words"].tolist())
            out = pd.DataFrame(found, columns=names).assign(is_toxic=found[:, -1] >= threshold)
            out.insert(0, "doc_id", batch["doc_id"].astype("Int64").to_numpy())
            yield out

    schema = ", ".join(["doc_id bigint", *[f"`{n}` double" for n in names], "is_toxic boolean"])
    return docs.select("doc_id", word_hashes(F.col("text")).alias("words")).mapInPandas(score, schema)
