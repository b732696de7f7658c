"""Document quality from its passages: attention-based multiple-instance learning.

Only whole documents are labelled. Every passage of a document is encoded, a
gated attention layer learns which passages matter, and the weighted mean of
the passages is scored. A few bad passages can so decide on a long document.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchpulse.llm.text_hash import WordBlock, mix, row_of_word, run_hashes, word_blocks

PASSAGE_WORDS = 40
#: At most so many labelled documents are collected to learn from; they are picked by a hash of their id.
TRAINING_DOCUMENTS = 6000
ROUNDS = 400
HIDDEN, GATES = 16, 8

_BYTES = np.arange(256)
_CLASSES = np.stack([
    (_BYTES >= 65) & (_BYTES <= 90),
    (_BYTES >= 97) & (_BYTES <= 122),
    (_BYTES >= 48) & (_BYTES <= 57),
    np.isin(_BYTES, list(b"#*$%&|<>")),
    np.isin(_BYTES, list(b"!?")),
    np.isin(_BYTES, list(b".,;:'\"()-")),
    np.isin(_BYTES, list(b"/\\_=+@~^{}[]`")),
    _BYTES >= 128,
]).astype(np.int32)
FEATURES = len(_CLASSES) + 6


def passages(block: WordBlock) -> tuple[np.ndarray, np.ndarray]:
    """Features of each passage, and the passages' bounds by document; a document without words has one empty passage."""
    n = np.diff(block.bounds)
    count = np.maximum(-(-n // PASSAGE_WORDS), 1)
    bounds = np.concatenate([[0], np.cumsum(count)])
    row = np.repeat(np.arange(len(n)), count)
    first = block.bounds[:-1][row] + (np.arange(bounds[-1]) - bounds[:-1][row]) * PASSAGE_WORDS
    last = np.minimum(first + PASSAGE_WORDS, block.bounds[1:][row])
    words = np.maximum(last - first, 1)

    def total(values: np.ndarray) -> np.ndarray:
        sums = np.concatenate([[0], np.cumsum(values)])
        return sums[last] - sums[first]

    lengths = block.ends - block.starts
    size = np.maximum(total(lengths), 1)
    columns = []
    for chars in _CLASSES:
        sums = np.concatenate([[0], np.cumsum(chars[block.data])])
        columns.append(total(sums[block.ends] - sums[block.starts]) / size)
    doc_of = row_of_word(block.bounds).astype(np.uint64)
    again = []
    for k in (1, 3):  # words, and three-word runs, that the document has before or after
        repeated = np.zeros(len(doc_of))
        runs = run_hashes(block.hashes, k)
        runs = mix(runs ^ mix(doc_of[: len(runs)] + np.uint64(1)))
        _, inverse, copies = np.unique(runs, return_inverse=True, return_counts=True)
        repeated[: len(runs)] = copies[inverse] > 1
        again.append(total(repeated) / words)
    single = lengths == 1
    columns += [*again, total(single) / words, np.log1p(size / words), np.log1p(words) / 4, np.log1p(count[row]) / 4]
    return np.stack(columns, axis=1), bounds


@dataclass
class Model:
    centre: np.ndarray
    scale: np.ndarray
    layers: list[np.ndarray]  # encoder, its bias, attention, gate, attention weights, output, its bias


def _forward(layers: list[np.ndarray], x: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, ...]:
    encode, bias, attend, gate, weigh, out, out_bias = layers
    h = np.tanh(x @ encode + bias)
    a, g = np.tanh(h @ attend), 1 / (1 + np.exp(-(h @ gate)))
    row = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    share = np.exp((a * g) @ weigh)  # bounded, as both factors are
    share /= np.add.reduceat(share, bounds[:-1])[row]
    z = np.add.reduceat(share[:, None] * h, bounds[:-1], axis=0)
    return h, a, g, row, share, z, 1 / (1 + np.exp(-(z @ out + out_bias)))


def fit(x: np.ndarray, bounds: np.ndarray, labels: np.ndarray) -> Model:
    """Weights that minimise log loss over the labelled documents, found by Adam from a fixed start."""
    random = np.random.default_rng(11)
    centre, scale = x.mean(axis=0), x.std(axis=0) + 1e-3
    x = (x - centre) / scale
    shapes = [(x.shape[1], HIDDEN), (HIDDEN,), (HIDDEN, GATES), (HIDDEN, GATES), (GATES,), (HIDDEN,), (1,)]
    layers = [random.normal(0, 0.3, s) for s in shapes]
    moments = [(np.zeros(s), np.zeros(s)) for s in shapes]
    for step in range(1, ROUNDS + 1):
        _, _, attend, gate, weigh, out, _ = layers
        h, a, g, row, share, z, p = _forward(layers, x, bounds)
        d_score = (p - labels) / len(labels)
        d_z = d_score[:, None] * out
        d_share = (h * d_z[row]).sum(axis=1)
        d_weight = share * (d_share - np.add.reduceat(share * d_share, bounds[:-1])[row])
        d_both = d_weight[:, None] * weigh
        d_a, d_g = d_both * g * (1 - a * a), d_both * a * g * (1 - g)
        d_h = (share[:, None] * d_z[row] + d_a @ attend.T + d_g @ gate.T) * (1 - h * h)
        slopes = [x.T @ d_h, d_h.sum(axis=0), h.T @ d_a, h.T @ d_g, (a * g).T @ d_weight, z.T @ d_score, d_score.sum(keepdims=True)]
        for p_, s, (m, v) in zip(layers, slopes, moments):
            s = s + 1e-5 * p_
            m += 0.1 * (s - m)
            v += 0.01 * (s * s - v)
            p_ -= 0.03 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-9)
    return Model(centre, scale, layers)


def learn(docs: DataFrame, labels: DataFrame, may_learn: Column) -> Model | None:
    """A model from the labelled documents where ``may_learn`` holds; none if there are no such documents."""
    known = labels.where(may_learn & F.col("quality").isNotNull()).groupBy("doc_id").agg(F.max("quality").alias("quality"))
    picked = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_DOCUMENTS)

    def run(batches):
        for batch in batches:
            for block in word_blocks(batch.column(1)):
                x, bounds = passages(block)
                rows = [x[a:b].astype("<f4").tobytes() for a, b in zip(bounds, bounds[1:])]
                ids, quality = (batch.column(i).slice(block.first, len(rows)) for i in (0, 2))
                yield pa.RecordBatch.from_arrays([ids, pa.array(rows, pa.binary()), quality], ["doc_id", "x", "quality"])

    joined = docs.select(docs["doc_id"].cast("long").alias("doc_id"), docs["text"]).join(F.broadcast(picked), "doc_id")
    rows = joined.select("doc_id", "text", F.col("quality").cast("int")).mapInArrow(run, "doc_id long, x binary, quality int").collect()
    if not rows:
        return None
    rows.sort(key=lambda r: (r["doc_id"], bytes(r["x"])))
    x = [np.frombuffer(r["x"], "<f4").reshape(-1, FEATURES) for r in rows]
    bounds = np.concatenate([[0], np.cumsum([len(v) for v in x])])
    return fit(np.concatenate(x).astype(np.float64), bounds, np.array([r["quality"] for r in rows], dtype=np.float64))


def score_texts(texts: pa.Array, model: Model | None) -> np.ndarray:
    """Chance that a reader marks each text as good; 0.5 without a model."""
    scores = np.full(len(texts), 0.5)
    for block in word_blocks(texts) if model else ():
        x, bounds = passages(block)
        scores[block.first : block.last] = _forward(model.layers, (x - model.centre) / model.scale, bounds)[-1]
    return scores


def score(docs: DataFrame, model: Model | None) -> DataFrame:
    """``docs`` with ``score`` (0 to 1), in place of a column of that name.

    A null text counts as empty; empty texts get a score as others do. Repeated
    rows score alike.
    """
    from pyspark.sql.types import DoubleType, StructField, StructType

    rows = docs.drop("score")
    names = rows.columns

    def run(batches):
        for batch in batches:
            scores = pa.array(score_texts(batch.column(names.index("text")), model))
            yield pa.RecordBatch.from_arrays([*batch.columns, scores], [*names, "score"])

    return rows.mapInArrow(run, StructType([*rows.schema.fields, StructField("score", DoubleType())]))
