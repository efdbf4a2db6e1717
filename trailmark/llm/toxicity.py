"""Toxicity: a linear-chain conditional random field marks toxic words, and its marginals give
document scores and the offsets of offending passages.

Labels exist for documents, not words. Words of toxic documents are labelled by cues: spellings
(whole words or beginnings) that are many times as common in toxic documents as in others. Words of
other documents are labelled as harmless. The field then learns weights for all spellings and for the
passage from one word to the next. Training takes a bounded number of labelled documents; scoring runs
over whole texts in the executors.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailmark.llm.text import stored, with_fields

#: Words to a chain; longer texts are several chains.
CHAIN = 64
WORD = re.compile(r"[^\x20\x09-\x0D]+")
REMEMBERED_WORDS = 500_000


@dataclass(frozen=True)
class TrainingLimits:
    """Bounds of the training sample: documents of each class, and characters of a document; longer
    documents are not trained on. The choice depends on the keys alone, not on their order."""

    documents_per_class: int = 1500
    max_characters: int = 20_000


@dataclass(frozen=True)
class ToxicityModel:
    weights: dict[str, float]
    #: Log potentials of going from harmless or toxic (row) to harmless or toxic (column).
    moves: np.ndarray
    #: Intercept and weights of ``summary`` for the document score.
    calibration: np.ndarray


def spellings(word: str) -> list[str]:
    """A word without punctuation around it, and its beginnings."""
    core = word.lower().strip(".,;:!?\"'()[]«»¿¡")
    return ["=" + core, *(core[:k] for k in (3, 4, 5, 6) if len(core) >= k)]


def marginals(scores: np.ndarray, moves: np.ndarray, lengths: np.ndarray,
              count_moves: bool = False) -> tuple[np.ndarray, np.ndarray | None]:
    """Forward and backward passes over all chains at once, in odds of toxic to harmless.

    ``scores`` has a row for each chain and the evidence for "toxic" of each word. Returns the
    probability that each word is toxic and, if asked for, the expected number of each move."""
    step = np.exp(moves)
    local = np.exp(np.clip(scores.T, -30, 30))
    there = np.arange(len(local))[:, None] < lengths
    ahead, back = local.copy(), np.ones_like(local)
    for t in range(1, len(local)):
        ahead[t] *= (step[0, 1] + ahead[t - 1] * step[1, 1]) / (step[0, 0] + ahead[t - 1] * step[1, 0])
    for t in range(len(local) - 2, -1, -1):
        rest = local[t + 1] * back[t + 1]
        back[t] = np.where(there[t + 1], (step[1, 0] + rest * step[1, 1]) / (step[0, 0] + rest * step[0, 1]), 1)
    odds = ahead * back
    counts = None
    if count_moves:
        now, rest = ahead[:-1], (local * back)[1:]
        each = np.stack([np.full_like(now, step[0, 0]), step[0, 1] * rest, step[1, 0] * now, step[1, 1] * now * rest])
        counts = (each / each.sum(axis=0) * there[1:]).sum(axis=(1, 2)).reshape(2, 2)
    return (odds / (1 + odds)).T, counts


def chains(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For texts of the given numbers of words: the row and column of each word, and row lengths."""
    per_text = -(-lengths // CHAIN)
    first = np.cumsum(per_text) - per_text
    within = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    row = np.repeat(first, lengths) + within // CHAIN
    return np.stack([row, within % CHAIN]), np.bincount(row, minlength=per_text.sum())


def summary(p: np.ndarray, text_of: np.ndarray, texts: int) -> np.ndarray:
    """Per text: the expected toxic words (on a log scale), the highest probability, and the share."""
    total = np.bincount(text_of, p, texts)
    highest = np.zeros(texts)
    np.maximum.at(highest, text_of, p)
    words = np.bincount(text_of, minlength=texts)
    return np.column_stack([np.ones(texts), np.log1p(total), highest, np.sqrt(total / np.maximum(words, 1))])


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def cues(texts: list[list[str]], toxic: np.ndarray, known: dict[str, list[str]]) -> set[str]:
    """Spellings in at least 2 % of the toxic documents, and ten times the share of the others."""
    counts = Counter(), Counter()
    for found, label in zip(texts, toxic):
        counts[int(label)].update({s for w in set(found) for s in known[w]})
    n = max(1, (~toxic).sum()), max(1, toxic.sum())
    return {s for s, k in counts[1].items()
            if k >= max(3, 0.02 * n[1]) and k / n[1] >= 10 * (counts[0][s] + 1) / n[0]}


def without_copies(texts: list[list[str]]) -> list[int]:
    """Positions of texts that aren't near copies of an earlier one, so that the words of a document
    that was copied often aren't taken for signs. Near copies mostly share one of the least hashes of
    their long words. Texts with few long words all stay."""
    seen: set[tuple[int, int]] = set()
    kept = []
    for k, found in enumerate(texts):
        hashes = [crc32(w.encode()) for w in set(found) if len(w) > 7]
        marks = {(m, min(h * m % 4294967291 for h in hashes)) for m in (1, 48271, 69621)} if len(hashes) >= 20 else set()
        if not marks & seen:
            kept.append(k)
        seen |= marks
    return kept


def fit(texts: list[str], labels: list[int], rounds: int = 30) -> ToxicityModel:
    """A model from texts and their labels (1: toxic). Half of the documents train the field, the
    others the step from marginals to a document score. Without texts of both classes every score is
    the share of toxic ones."""
    toxic = np.array(labels, bool)
    if not toxic.any() or toxic.all():
        share = np.clip(toxic.mean() if len(toxic) else 0.0, 0.01, 0.99)
        return ToxicityModel({}, np.zeros((2, 2)), np.array([np.log(share / (1 - share)), 0, 0, 0]))
    divided = [WORD.findall(t) for t in texts]
    kept = without_copies(divided)
    divided, toxic = [divided[k] for k in kept], toxic[kept]
    known = {w: spellings(w) for found in divided for w in found}
    trained = np.zeros(len(divided), bool)
    for label in (False, True):
        trained[np.flatnonzero(toxic == label)[::2]] = True
    own = [found for found, t in zip(divided, trained) if t]
    signs = cues(own, toxic[trained], known)

    common = Counter(s for w in {w for found in own for w in found} for s in known[w])
    index = {s: k for k, s in enumerate(s for s, n in common.items() if n > 1 or s in signs)}
    vocabulary = {w: k for k, w in enumerate({w for found in own for w in found})}
    entries = np.array([(k, index[s]) for w, k in vocabulary.items() for s in known[w] if s in index]).reshape(-1, 2).T
    word = np.array([vocabulary[w] for found in own for w in found], np.int64)
    lengths = np.array([len(found) for found in own])
    at, in_chain = chains(lengths)
    is_sign = np.array([any(s in signs for s in known[w]) for w in vocabulary])
    label = is_sign[word] & np.repeat(toxic[trained], lengths)

    grid = np.zeros((len(in_chain), CHAIN))
    grid[tuple(at)] = label
    now, nxt = grid[:, :-1], grid[:, 1:]
    inner = np.arange(1, CHAIN) < in_chain[:, None]
    seen = np.array([[((now == a) & (nxt == b) & inner).sum() for b in (0, 1)] for a in (0, 1)], float)
    weights, moves, bias = np.zeros(len(index)), np.zeros((2, 2)), 0.0
    squares = np.full(len(index) + 5, 1e-6)
    for _ in range(rounds):
        evidence = np.bincount(entries[0], weights[entries[1]], len(vocabulary)) + bias
        grid[:] = 0
        grid[tuple(at)] = evidence[word]
        p, expected = marginals(grid, moves, in_chain, count_moves=True)
        error = label - p[tuple(at)]
        by_word = np.bincount(word, error, len(vocabulary))
        slope = np.concatenate([np.bincount(entries[1], by_word[entries[0]], len(index)) - 0.05 * weights,
                                (seen - expected).ravel() - 0.05 * moves.ravel(), [error.sum()]])
        squares += slope ** 2
        change = 0.5 * slope / np.sqrt(squares)
        weights, moves, bias = weights + change[:-5], moves + change[-5:-1].reshape(2, 2), bias + change[-1]

    model = ToxicityModel({"": float(bias), **{s: float(weights[k]) for s, k in index.items() if abs(weights[k]) > 1e-3}},
                          moves, np.zeros(4))
    others = ~trained if not trained.all() else trained
    rest, truth = [found for found, t in zip(divided, others) if t], toxic[others]
    x = summary(*word_probabilities(rest, model, {}), len(rest))
    calibration = np.zeros(4)
    for _ in range(30):  # Newton's method for a logistic regression
        q = sigmoid(x @ calibration)
        slope = x.T @ (truth - q) - 0.01 * calibration
        calibration += np.linalg.solve((x * (q * (1 - q))[:, None]).T @ x + 0.01 * np.eye(4), slope)
    return ToxicityModel(model.weights, moves, calibration)


def word_probabilities(texts: list[list[str]], model: ToxicityModel, known: dict[str, float]) -> tuple[np.ndarray, np.ndarray]:
    """The probability of each word to be toxic, and the text it is in. ``known`` remembers evidence."""
    weight, bias = model.weights.get, model.weights.get("", 0.0)
    evidence: list[float] = []
    for found in texts:
        if len(known) > REMEMBERED_WORDS:
            known.clear()
        for w in set(found).difference(known):
            known[w] = bias + sum([weight(s, 0.0) for s in spellings(w)])
        evidence += map(known.__getitem__, found)
    lengths = np.array([len(found) for found in texts], np.int64)
    at, in_chain = chains(lengths)
    grid = np.zeros((len(in_chain), CHAIN))
    grid[tuple(at)] = evidence
    p, _ = marginals(grid, model.moves, in_chain) if len(grid) else (grid, None)
    return p[tuple(at)], np.repeat(np.arange(len(texts)), lengths)


def toxic_spans(text: str, p: np.ndarray) -> list[tuple[int, int]]:
    """Start and end, in characters, of the runs of words that are more likely toxic than not."""
    spans: list[tuple[int, int]] = []
    last = -2
    for k, word in enumerate(WORD.finditer(text)):
        if p[k] >= 0.5:
            if last == k - 1:
                spans[-1] = (spans[-1][0], word.end())
            else:
                spans.append(word.span())
            last = k
    return spans


def training_sample(documents: DataFrame, labels: DataFrame, limits: TrainingLimits, key: str = "doc_id",
                    text: str = "text", label: str = "toxic") -> tuple[list[str], list[int]]:
    """Texts and labels of a bounded number of documents of each class, chosen by a hash of the key.

    The choice is made by keys and lengths; then only the chosen texts are read."""
    version = F.xxhash64(text)
    usable = (documents.where(F.length(text) <= limits.max_characters).select(F.col(key).alias("key"), version.alias("version"))
              .join(labels.select(F.col(key).alias("key"), F.col(label).cast("int").alias("label")), "key").distinct())
    first = [usable.where(F.col("label") == value).orderBy(F.xxhash64("key"), "version").limit(limits.documents_per_class)
             for value in (0, 1)]
    # Written by the executors: what is collected below is bounded by the limits.
    chosen = F.broadcast(stored(first[0].unionByName(first[1]), "training_keys"))
    rows = (documents.select(F.col(key).alias("key"), version.alias("version"), F.col(text).alias("text"))
            .join(chosen, ["key", "version"]).dropDuplicates(["key", "version", "label"])
            .select("label", F.xxhash64("key").alias("chance"), "text").collect())
    rows = sorted(rows, key=lambda r: (r["label"], r["chance"], r["text"]))
    return [r["text"] for r in rows], [r["label"] for r in rows]


def score_toxicity(df: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """``df`` with ``score`` (0 to 1, higher: likelier toxic) and ``toxic_spans`` (start and end in
    characters). Null texts are empty; empty texts get the score of a text without toxic words.
    Columns of these names are replaced."""

    @F.arrow_udf("struct<score:double,toxic_spans:array<struct<start:int,end:int>>>")
    def judge(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known: dict[str, float] = {}
        kind = pa.struct([("score", pa.float64()), ("toxic_spans", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))])
        for batch in batches:
            out = []
            for k in range(0, len(batch), 500):
                texts = [t or "" for t in batch.slice(k, 500).to_pylist()]
                p, text_of = word_probabilities([WORD.findall(t) for t in texts], model, known)
                scores = sigmoid(summary(p, text_of, len(texts)) @ model.calibration)
                ends = np.searchsorted(text_of, np.arange(len(texts) + 1))
                hit = set(text_of[p >= 0.5].tolist())
                out += [{"score": float(s), "toxic_spans": [
                    {"start": a, "end": b} for a, b in toxic_spans(texts[i], p[ends[i]:ends[i + 1]])] if i in hit else []}
                    for i, s in enumerate(scores)]
            yield pa.array(out, kind)

    return with_fields(df, judge(F.col(text)), ["score", "toxic_spans"])
