"""Language of texts, word by word, with a linear-chain conditional random field.

Each word's emission scores sum learned weights of its affixes, its letter
n-grams and the word itself (the lexicon). Learned transitions say how readily
the language changes between neighbouring words, so short or shared words take
their language from their neighbours, also in code-switched text. The
forward-backward algorithm labels all words; a text's language is the one that
holds most of them.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchpulse.llm.text_hash import WordBlock, mix, row_of_word, word_blocks

UNKNOWN = "und"
#: At most so many documents are collected to learn from; they are picked by a hash of their id.
TRAINING_DOCUMENTS = 1000
BUCKETS = 1 << 16
ROUNDS = 30
BLOCK_BYTES = 1 << 22
_LETTER = np.isin(np.arange(256), [*range(65, 91), *range(97, 123), *range(0xC3, 0xF5), *range(0x80, 0xC0)])
_LOWER = np.where(np.isin(np.arange(256), np.arange(65, 91)), np.arange(256) + 32, np.arange(256)).astype(np.uint64)


@dataclass
class Model:
    languages: list[str]
    weights: np.ndarray  # bucket x language
    transitions: np.ndarray  # from x to, log scores


@dataclass
class Chains:
    """Words with letters of several texts: the distinct words' features, and each text's words in order."""

    buckets: np.ndarray
    feature_starts: np.ndarray
    distinct: np.ndarray
    bounds: np.ndarray


def has_letters(block: WordBlock) -> np.ndarray:
    """For each word of a block, whether it has a letter of any script."""
    ascii_letters = np.concatenate([[0], np.cumsum(_LETTER[block.data] & (block.data < 0x80))])
    found = ascii_letters[block.ends] > ascii_letters[block.starts]
    others = np.concatenate([[0], np.cumsum(block.data >= 0x80)])
    for i in np.flatnonzero(~found & (others[block.ends] > others[block.starts])).tolist():
        found[i] = any(map(str.isalpha, block.data[block.starts[i] : block.ends[i]].tobytes().decode()))
    return found


def chains(block: WordBlock) -> Chains:
    spoken = has_letters(block)
    rows = row_of_word(block.bounds)[spoken]
    bounds = np.searchsorted(rows, np.arange(len(block.bounds)))
    _, first, distinct = np.unique(block.hashes[spoken], return_index=True, return_inverse=True)
    starts, ends = block.starts[spoken][first], block.ends[spoken][first]
    # Each word's letters between two marks, all words one after another.
    lengths = ends - starts + 2
    offsets = np.concatenate([[0], np.cumsum(lengths)])
    at = np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths) - 1 + np.repeat(starts, lengths)
    symbols = _LOWER[block.data[np.clip(at, 0, max(len(block.data) - 1, 0))]]
    symbols[~_LETTER[symbols.astype(np.int64)]] = 1
    symbols[offsets[:-1]] = symbols[offsets[1:] - 1] = 1
    following = np.concatenate([symbols[1:], [0, 0, 0]]).astype(np.uint64)
    n = len(symbols)
    pairs = symbols << np.uint64(8) | following[:n]
    triples = pairs << np.uint64(8) | following[1 : n + 1]
    quads = triples << np.uint64(8) | following[2 : n + 2]
    place = np.repeat(offsets[1:], lengths) - np.arange(n)  # symbols left in the word
    word_of = np.repeat(np.arange(len(starts)), lengths)
    features = [(word_of[place >= k], mix(grams[place >= k] * np.uint64(8) + np.uint64(k))) for k, grams in ((2, pairs), (3, triples), (4, quads))]
    features.append((np.arange(len(starts)), mix(block.hashes[spoken][first])))
    words = np.concatenate([f[0] for f in features])
    order = np.argsort(words, kind="stable")
    buckets = (np.concatenate([f[1] for f in features]) % np.uint64(BUCKETS)).astype(np.int64)[order]
    return Chains(buckets, np.searchsorted(words[order], np.arange(len(starts))), distinct, bounds)


def emissions(c: Chains, weights: np.ndarray) -> np.ndarray:
    """Scores of each distinct word for each language."""
    if not len(c.feature_starts):
        return np.zeros((0, weights.shape[1]))
    return np.add.reduceat(weights[c.buckets], c.feature_starts, axis=0)


def forward_backward(scores: np.ndarray, bounds: np.ndarray, transitions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probability of each language at each word, and expected transitions, for chains ``bounds[i]:bounds[i + 1]``."""
    lengths = np.diff(bounds)
    order = np.argsort(-lengths, kind="stable")
    starts, lengths = bounds[:-1][order], lengths[order]
    longest = int(lengths[0]) if len(lengths) else 0
    active = len(lengths) - np.searchsorted(lengths[::-1], np.arange(longest), side="right")
    emit = np.exp(scores - scores.max(axis=1, keepdims=True)) if len(scores) else scores
    move = np.exp(transitions - transitions.max())
    before, after = np.empty_like(emit), np.ones_like(emit)
    state = np.ones((len(lengths), emit.shape[1]))
    for t in range(longest):
        at = starts[: active[t]] + t
        state = emit[at] if t == 0 else (state[: active[t]] @ move) * emit[at]
        state = state / state.sum(axis=1, keepdims=True)
        before[at] = state
    expected = np.zeros_like(move)
    for t in range(longest - 1, 0, -1):
        at = starts[: active[t]] + t
        ahead = emit[at] * after[at]
        back = ahead @ move.T
        joint = before[at - 1]
        norm = (joint * back).sum(axis=1, keepdims=True)
        expected += move * ((joint / norm).T @ ahead)
        after[at - 1] = back / back.sum(axis=1, keepdims=True)
    both = before * after
    return both / both.sum(axis=1, keepdims=True), expected


def fit(texts: list[str], languages: list[str]) -> Model:
    """Learn from texts in one known language each; neighbouring texts are joined, so that chains switch language."""
    names = sorted(set(languages))
    k = len(names)
    labels = np.array([names.index(x) for x in languages], dtype=np.int64)
    (block,) = word_blocks(pa.array(texts, pa.string()), 1 << 40) if texts else (None,)
    c = chains(block)
    truth = np.repeat(labels, np.diff(c.bounds))
    bounds = np.unique(np.concatenate([c.bounds[::4], c.bounds[-1:]]))
    inner = np.setdiff1d(np.arange(1, len(truth)), bounds)
    seen_moves = np.zeros((k, k))
    np.add.at(seen_moves, (truth[inner - 1], truth[inner]), 1)
    seen_words = np.zeros((len(c.feature_starts), k))
    np.add.at(seen_words, (c.distinct, truth), 1)
    word_of = np.repeat(np.arange(len(c.feature_starts)), np.diff(np.append(c.feature_starts, len(c.buckets))))
    parameters = [np.zeros((BUCKETS, k)), np.zeros((k, k))]
    moments = [(np.zeros_like(p), np.zeros_like(p)) for p in parameters]
    for step in range(1, ROUNDS + 1):
        weights, transitions = parameters
        chance, moves = forward_backward(emissions(c, weights)[c.distinct], bounds, transitions)
        missing = seen_words - np.stack([np.bincount(c.distinct, chance[:, i], len(seen_words)) for i in range(k)], axis=1)
        slopes = [
            np.stack([np.bincount(c.buckets, missing[word_of, i], BUCKETS) for i in range(k)], axis=1) / len(truth) - 1e-7 * weights,
            (seen_moves - moves) / len(truth),
        ]
        for p, g, (m, v) in zip(parameters, slopes, moments):
            m += 0.1 * (g - m)
            v += 0.01 * (g * g - v)
            p += 0.1 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-9)
    return Model(names, parameters[0].astype(np.float32), parameters[1])


def learn(docs: DataFrame, may_learn: Column) -> Model | None:
    """A model from the rows where ``may_learn`` holds and lang is not null; none if there are no such rows."""
    known = docs.where(may_learn & F.col("lang").isNotNull() & F.col("text").isNotNull()).select("doc_id", "lang")
    picked = known.orderBy(F.xxhash64("doc_id", "lang"), "doc_id").limit(TRAINING_DOCUMENTS).distinct()
    rows = docs.join(F.broadcast(picked), ["doc_id", "lang"]).select("doc_id", "text", "lang").where(F.col("text").isNotNull()).collect()
    rows.sort(key=lambda r: (mix(np.array([r["doc_id"]], np.int64).view(np.uint64))[0], r["text"]))
    return fit([r["text"] for r in rows], [r["lang"] for r in rows]) if rows else None


def label_texts(texts: pa.Array, model: Model | None) -> tuple[list[str], list[float]]:
    """Language of each text and the share of its words that it holds."""
    names, shares = [UNKNOWN] * len(texts), [0.0] * len(texts)
    for block in word_blocks(texts, BLOCK_BYTES) if model else ():
        c = chains(block)
        if not len(c.distinct):
            continue
        chance, _ = forward_backward(emissions(c, model.weights).astype(np.float64)[c.distinct], c.bounds, model.transitions)
        total = np.concatenate([np.zeros((1, len(model.languages))), np.cumsum(chance, axis=0)])
        held, n = total[c.bounds[1:]] - total[c.bounds[:-1]], np.diff(c.bounds)
        for i in np.flatnonzero(n):
            best = int(held[i].argmax())
            names[block.first + i] = model.languages[best]
            shares[block.first + i] = min(max(float(held[i, best] / n[i]), 0.0), 1.0)
    return names, shares


def predict(docs: DataFrame, model: Model | None) -> DataFrame:
    """doc_id, ``lang_pred`` and ``score`` of every row; a text that is null or has no letters is ``und`` with score 0."""

    def run(batches):
        for batch in batches:
            names, shares = label_texts(batch.column(1), model)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(names, pa.string()), pa.array(shares, pa.float64())], ["doc_id", "lang_pred", "score"]
            )

    rows = docs.select(docs["doc_id"].cast("long").alias("doc_id"), docs["text"])
    return rows.mapInArrow(run, "doc_id long, lang_pred string, score double")
