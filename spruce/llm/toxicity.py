"""Toxicity scores from a subsequence string kernel.

Two words are alike if they share many letter triples in order, where each
letter between counts against a triple. ``idiot``, ``id-iot`` and ``idiioot``
share most of theirs, so a support vector machine on this kernel recognises
spellings that it has not seen. Landmark words (Nyström) keep the model small: it folds
into one weight for each letter triple.
"""

from __future__ import annotations

import functools
import re
import unicodedata
from collections import Counter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spruce.llm.batches import slices

#: Labelled texts of each class that the model is fitted on, and their longest.
FIT_TEXTS, FIT_CHARS = 3_000, 20_000
#: How much a triple counts for each letter it spans.
DECAY = 0.6
#: Letters that a triple spans at most.
SPAN = 6
#: Words whose response one Python worker remembers.
REMEMBERED_WORDS = 250_000

_SPACED = re.compile(r"(?<!\S)\w(?: \w(?!\S)){3,}")


@functools.cache
def _letters() -> np.ndarray:
    """Number of the base letter of each character below U+30000; 26 if none.
    Letters of other scripts than Latin share the 26 numbers."""
    latin = [unicodedata.normalize("NFD", chr(i))[0].lower() for i in range(0x250)]
    numbers = [ord(b) - 97 if "a" <= b <= "z" else 26 for b in latin]
    return np.array(numbers + [i % 26 if chr(i).isalpha() else 26 for i in range(0x250, 0x30000)] + [26], "i4")


#: Places of a triple's second and third letter after its first.
_STEPS = [(b, c) for c in range(2, SPAN) for b in range(1, c)]


def _triples(words: list[str]):
    """The first place of each word in one long row of letters, and for each of
    ``_STEPS`` the triple numbers at every place, their validity and weight."""
    gap = " " * SPAN
    known = np.frombuffer((gap.join(words) + gap).encode("utf-32-le", "surrogatepass"), "<u4")
    letters = _letters()[np.minimum(known, 0x30000)]
    inside, n = letters < 26, len(letters) - SPAN
    lengths = np.fromiter(map(len, words), "i8", len(words)) + SPAN

    def steps():
        for b, c in _STEPS:
            number = (letters[:n] * 27 + letters[b : n + b]) * 27 + letters[c : n + c]
            yield number, inside[:n] & inside[b : n + b] & inside[c : n + c], DECAY ** (c - 2)

    return np.minimum(np.cumsum(lengths) - lengths, n - 1), steps()


def responses(words: list[str], triples: np.ndarray) -> np.ndarray:
    """``triples``, a number or row for each letter triple, summed over every
    word's triples by their weights; the weights of a word have norm 1. Words
    are in lower case and not empty."""
    if not words:
        return np.zeros((0, *triples.shape[1:]))
    starts, steps = _triples(words)
    total, norm = 0.0, 0.0
    for number, valid, weight in steps:
        total = total + weight * triples[number] * (valid if triples.ndim == 1 else valid[:, None])
        norm = norm + weight**2 * valid
    norm = np.sqrt(np.maximum(np.add.reduceat(norm, starts), 1e-9))
    return np.add.reduceat(total, starts) / (norm if triples.ndim == 1 else norm[:, None])


def _chunked(words: list[str], triples: np.ndarray, size: int) -> np.ndarray:
    return np.concatenate([responses(words[i : i + size], triples) for i in range(0, max(len(words), 1), size)])


def words_of(text: str) -> list[str]:
    """Words in lower case, with runs of single letters also read as one word."""
    words = text.lower().split()
    words += [m.replace(" ", "") for m in _SPACED.findall(text.lower())] if " " in text else []
    return words


def _fit_hinge(x: np.ndarray, y: np.ndarray, weight: np.ndarray, ridge: float, rounds: int = 25) -> np.ndarray:
    """Squared-hinge support vector machine by Newton steps on its support."""
    beta = np.zeros(x.shape[1])
    for _ in range(rounds):
        inside = y * (x @ beta) < 1
        own = x[inside] * weight[inside, None]
        new = np.linalg.solve(own.T @ x[inside] + ridge * np.eye(len(beta)), own.T @ y[inside])
        if np.allclose(new, beta, atol=1e-6):
            break
        beta = new
    return beta


def _fit_logistic(x: np.ndarray, y: np.ndarray, weight: np.ndarray, rounds: int = 30) -> np.ndarray:
    beta = np.zeros(x.shape[1])
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        hessian = (x * (weight * (p * (1 - p) + 1e-6))[:, None]).T @ x + 1e-3 * np.eye(len(beta))
        beta = beta + np.linalg.solve(hessian, x.T @ (weight * (y - p)) - 1e-3 * beta)
    return beta


class Model(NamedTuple):
    """A response for each letter triple, and how a text's strongest word and
    number of words give its probability."""

    triples: np.ndarray
    bias: float
    probability: np.ndarray

    def score(self, strongest: np.ndarray, words: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(_text_features(strongest, words) @ self.probability, -30, 30)))


def _text_features(strongest: np.ndarray, words: np.ndarray) -> np.ndarray:
    return np.stack([np.ones(len(words)), strongest, np.log1p(words)], axis=1)


def fit(texts: list[tuple[str, int]], share: float, landmarks: int = 160, seed: int = 0) -> Model:
    """Learn from ``(text, label)`` pairs; ``share`` is label 1's true share.

    A toxic text is a bag of words of which one at least is toxic: each round
    takes the word that responds most in each as its witness, against words of
    clean texts, those that respond most included."""
    bags, labels = [sorted(set(words_of(t))) for t, _ in texts], np.array([y for _, y in texts], "i8")
    if len(set(labels.tolist())) < 2:
        return Model(np.zeros(27**3), 0.0, np.array([-9.0 if not labels.any() else 9.0, 0, 0]))
    toxic, clean = (Counter(w for bag, y in zip(bags, labels, strict=True) if y == c for w in bag) for c in (1, 0))
    sizes = max(1, labels.sum()), max(1, len(labels) - labels.sum())

    def excess(word: str) -> float:
        return (toxic[word] / sizes[0] - clean[word] / sizes[1]) / (toxic[word] + clean[word] + 1) ** 0.5

    chosen = sorted((w for w in toxic if len(w) > 2), key=lambda w: (-excess(w), w))[:landmarks]
    if not chosen:  # no toxic text has a word to learn from
        return Model(np.zeros(27**3), 0.0, np.array([np.log(share / (1 - share)), 0, 0]))
    basis = np.zeros((len(chosen), 27**3))
    for i, word in enumerate(chosen):
        numbers, valid, weights = zip(*_triples([word])[1], strict=True)
        for n, v, w in zip(numbers, valid, weights, strict=True):
            np.add.at(basis[i], n[v], w)
        basis[i] /= max(np.sqrt(sum(v.sum() * w**2 for v, w in zip(valid, weights, strict=True))), 1e-9)
    values, vectors = np.linalg.eigh(basis @ basis.T)
    kept = values > 1e-4 * values[-1]
    to_triples = basis.T @ (vectors[:, kept] / np.sqrt(values[kept]))

    rng, others = np.random.default_rng(seed), sorted(clean)
    negative = {others[i] for i in rng.choice(len(others), min(len(others), 6_000), replace=False)} if others else set()
    positive = [next((w for w in chosen if w in bag), None) for bag in map(set, (b for b, y in zip(bags, labels, strict=True) if y))]
    every = list(toxic.keys() | clean.keys())
    for _ in range(4):
        witness = Counter(w for w in positive if w)
        used = [*witness, *negative]
        x = np.c_[_chunked(used, to_triples, 500), np.ones(len(used))]
        y = np.r_[np.ones(len(witness)), -np.ones(len(negative))]
        weight = np.r_[np.sqrt(list(witness.values())), np.ones(len(negative))]
        beta = _fit_hinge(x, y, weight, ridge=0.3)
        triples, bias = to_triples @ beta[:-1], float(beta[-1])
        response = dict(zip(every, _chunked(every, triples, 10_000).tolist(), strict=True))
        negative |= set(sorted(others, key=lambda w: -response[w])[:2_000])
        best = [max(bag, key=response.__getitem__, default=None) for bag, y in zip(bags, labels, strict=True) if y]
        positive = [w for w in best if w and excess(w) > 0 and response[w] + bias > -0.5]
    strongest = np.array([max(map(response.__getitem__, bag), default=-1.0) + bias for bag in bags])
    words = np.array([len(bag) for bag in bags])
    weight = np.where(labels == 1, share / sizes[0], (1 - share) / sizes[1]) * len(labels)
    return Model(triples, bias, _fit_logistic(_text_features(strongest, words), labels, weight))


def fit_sample(docs: DataFrame, labels: DataFrame) -> Model:
    """Fit on ``docs(doc_id, text)`` with ``labels(doc_id, toxic)``: up to
    ``FIT_TEXTS`` labelled ids of each class, picked by a hash, and their texts
    of up to ``FIT_CHARS`` characters. Only picked texts are moved."""
    labels = labels.select("doc_id", "toxic").filter("toxic in (0, 1)")
    counts = dict(labels.groupBy("toxic").count().collect())
    picked = [r for y in (0, 1) for r in labels.filter(F.col("toxic") == y).orderBy(F.xxhash64("doc_id"), "doc_id").limit(FIT_TEXTS).collect()]
    ids = docs.sparkSession.createDataFrame(picked, labels.schema)  # two classes of FIT_TEXTS rows at most
    texts = docs.select("doc_id", "text").filter(F.length("text") <= FIT_CHARS).join(F.broadcast(ids), "doc_id").collect()
    return fit([(r.text, r.toxic) for r in sorted(texts)], counts.get(1, 0) / max(1, sum(counts.values())))


def score(docs: DataFrame, model: Model) -> DataFrame:
    """``(doc_id, score)`` of every whole text, from 0 to 1; null counts as
    empty, and texts without words all get the same low score."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches):
        known: dict[str, float] = {}
        for doc_ids, texts in slices(batches):
            bags = [set(words_of(t)) for t in texts]
            new = set().union(*bags).difference(known)
            if len(known) + len(new) > REMEMBERED_WORDS:
                known, new = {}, set().union(*bags)
            new = list(new)
            known.update(zip(new, _chunked(new, shared.value.triples, 10_000).tolist(), strict=True))
            strongest = np.array([max(map(known.__getitem__, bag), default=-1.0) for bag in bags]) + shared.value.bias
            scores = shared.value.score(strongest, np.array([len(bag) for bag in bags]))
            yield pa.record_batch([pa.array(doc_ids, pa.int64()), pa.array(scores)], ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit(""))).mapInArrow(run, "doc_id long, score double")
