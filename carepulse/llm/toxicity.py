"""Toxicity of whole texts, by a small recurrent network trained here in numpy.

A word comes in as character and word inputs: how much more often toxic training texts hold the
word, and its runs of characters, than clean ones do. A gated recurrent network reads windows of
words in both directions, attention pools what it has seen, and a text scores as its most toxic
window. Windows overlap by half and cover every text whole.

One half of the training texts gives the inputs' statistics, the other half trains the network,
so that it learns how far to trust them.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carepulse.llm.batches import documents_frame, hashed_ids, small_batches, text_slabs, worker_object
from carepulse.llm.shingles import span_hashes, word_spans

#: So many labelled texts of each kind are drawn for training, and so many characters of each at most: a
#: longer one gives as many runs, evenly spread over it.
TRAINING_TEXTS, TRAINING_CHARS, TRAINING_RUNS = 1_800, 8_000, 8
WINDOW, STEP = 32, 16
HIDDEN, INPUTS = 8, 4
GRAM = 5
BATCH = 64
_BUCKETS = 1 << 18
_WINDOWS_AT_ONCE = 2_048

# ASCII characters that are neither letters nor digits separate words.
_BETWEEN = np.array([c < 128 and not chr(c).isalnum() for c in range(256)])


class Model(NamedTuple):
    """Word and character statistics, and the network's weights (empty: nothing to learn from)."""

    words: np.ndarray
    grams: np.ndarray
    weights: dict[str, np.ndarray]


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class Words(NamedTuple):
    """A slab's distinct words: their buckets, their runs' buckets, and where the texts use them."""

    buckets: np.ndarray
    grams: np.ndarray
    gram_starts: np.ndarray
    used: np.ndarray
    bounds: np.ndarray


def read_words(text: np.ndarray, offsets: np.ndarray) -> Words:
    start, end, bounds = word_spans(text, offsets, _BETWEEN)
    coded = pa.array(span_hashes(text, start, end)).dictionary_encode()
    used, n = coded.indices.to_numpy().astype(np.int64), len(coded.dictionary)
    first = np.zeros(n, np.int64)
    first[used[::-1]] = np.arange(len(used))[::-1]
    size = end[first] - start[first]
    # Runs of GRAM bytes; a shorter word is one run.
    count = np.maximum(size - GRAM + 1, 1)
    starts = np.cumsum(count) - count
    at = np.repeat(start[first] - starts, count) + np.arange(count.sum())
    grams = span_hashes(text, at, np.minimum(at + GRAM, np.repeat(end[first], count)))
    bucket = lambda h: (h >> np.uint64(46)).astype(np.int64)
    return Words(bucket(coded.dictionary.to_numpy()), bucket(grams), starts, used, bounds)


def word_inputs(model: Model, words: Words) -> np.ndarray:
    """``INPUTS`` numbers for each distinct word, and a last row of zeros for the space after a text."""
    if not len(words.buckets):
        return np.zeros((1, INPUTS), np.float32)
    grams = model.grams[words.grams]
    size = np.diff(np.append(words.gram_starts, len(grams)))
    rows = [model.words[words.buckets], np.maximum.reduceat(grams, words.gram_starts), np.add.reduceat(grams, words.gram_starts) / size, np.ones(len(size))]
    return np.append(np.stack(rows, 1), np.zeros((1, INPUTS)), 0).astype(np.float32)


def windows(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Word numbers of all overlapping windows, and the text of each; every text has one at least."""
    size = np.diff(words.bounds)
    count = np.maximum(-(-(size - WINDOW) // STEP), 0) + 1
    of = np.repeat(np.arange(len(size)), count)
    number = np.arange(len(of)) - np.repeat(np.cumsum(count) - count, count)
    at = (words.bounds[:-1][of] + number * STEP)[:, None] + np.arange(WINDOW)
    padded = np.append(words.used, len(words.buckets))
    return padded[np.where(at < words.bounds[1:][of][:, None], at, len(words.used))], of


def forward(weights: dict[str, np.ndarray], inputs: np.ndarray, window: np.ndarray, keep: list | None = None) -> np.ndarray:
    """Logits of windows; ``keep`` gathers what the backward pass needs."""
    given = inputs @ weights["W"] + weights["b"]
    h, seen = np.zeros((2, len(window), HIDDEN), np.float32), []
    for t in range(WINDOW):
        x = np.stack([given[0][window[:, t]], given[1][window[:, WINDOW - 1 - t]]])
        u = h @ weights["U"]
        gates = _sigmoid(x[..., : 2 * HIDDEN] + u[..., : 2 * HIDDEN])
        z, r = gates[..., :HIDDEN], gates[..., HIDDEN:]
        new = np.tanh(x[..., 2 * HIDDEN :] + r * u[..., 2 * HIDDEN :])
        if keep is not None:
            keep.append((h, u, z, r, new))
        h = new + z * (h - new)
        seen.append(h)
    states = np.stack(seen)
    both = np.concatenate([states[:, 0], states[::-1, 1]], -1)
    tilt = np.tanh(both @ weights["A"])
    score = tilt @ weights["a"]
    score = np.exp(score - score.max(axis=0))
    share = score / score.sum(axis=0)
    pooled = (share[..., None] * both).sum(axis=0)
    if keep is not None:
        keep.append((both, tilt, share, pooled))
    return pooled @ weights["o"] + weights["c"][0]


def gradients(weights: dict[str, np.ndarray], inputs: np.ndarray, window: np.ndarray, wanted: np.ndarray) -> dict[str, np.ndarray]:
    """Gradient of the mean logistic loss over windows by every weight."""
    keep: list = []
    slope = (_sigmoid(forward(weights, inputs, window, keep)) - wanted) / len(wanted)
    both, tilt, share, pooled = keep.pop()
    g = {k: np.zeros_like(v) for k, v in weights.items()}
    g["o"], g["c"] = pooled.T @ slope, np.array([slope.sum()])
    to_pooled = slope[:, None] * weights["o"]
    to_share = (both * to_pooled).sum(axis=-1)
    to_score = share * (to_share - (share * to_share).sum(axis=0))
    to_tilt = to_score[..., None] * weights["a"] * (1 - tilt**2)
    g["a"] = (tilt * to_score[..., None]).sum(axis=(0, 1))
    g["A"] = np.einsum("tbi,tbj->ij", both, to_tilt)
    to_both = share[..., None] * to_pooled + to_tilt @ weights["A"].T
    to_h = np.zeros((2, len(window), HIDDEN))
    for t in range(WINDOW - 1, -1, -1):
        h, u, z, r, new = keep[t]
        to_h = to_h + np.stack([to_both[t, :, :HIDDEN], to_both[WINDOW - 1 - t, :, HIDDEN:]])
        to_new = to_h * (1 - z) * (1 - new**2)
        to_z = to_h * (h - new) * z * (1 - z)
        to_r = to_new * u[..., 2 * HIDDEN :] * r * (1 - r)
        to_x, to_u = np.concatenate([to_z, to_r, to_new], -1), np.concatenate([to_z, to_r, to_new * r], -1)
        x = np.stack([inputs[window[:, t]], inputs[window[:, WINDOW - 1 - t]]])
        g["W"] += x.transpose(0, 2, 1) @ to_x
        g["b"] += to_x.sum(axis=1, keepdims=True)
        g["U"] += h.transpose(0, 2, 1) @ to_u
        to_h = to_h * z + to_u @ weights["U"].transpose(0, 2, 1)
    return g


def _statistics(texts: list[str], toxic: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Log ratio of toxic to clean texts that hold a word or run, drawn to 0 where few do."""
    counts = np.zeros((2, 2, _BUCKETS))
    for text, label in zip(texts, toxic):
        text = np.frombuffer(text.encode(), np.uint8)
        words = read_words(text, np.array([0, len(text)]))
        counts[0, label, np.unique(words.buckets)] += 1
        counts[1, label, np.unique(words.grams)] += 1
    total = np.bincount(toxic, minlength=2)[:, None] + 1
    rate = np.log((counts + 0.5) / total)
    held = counts.sum(axis=1)
    return tuple(((rate[:, 1] - rate[:, 0]) * held / (held + 4)).astype(np.float32))


def train(texts: list[str], toxic: np.ndarray, steps: int = 800) -> Model:
    """Fit the statistics on every other text and the network on the rest."""
    if len(set(toxic.tolist())) < 2 or min(np.bincount(toxic)) < 4:
        return Model(np.zeros(1, np.float32), np.zeros(1, np.float32), {})
    # Texts of each label in turn, so that both halves hold both.
    rank = np.argsort(np.argsort(toxic, kind="stable"), kind="stable") - np.where(toxic == 1, (toxic == 0).sum(), 0)
    half = rank % 2 == 0
    model = Model(*_statistics([t for t, h in zip(texts, half) if h], toxic[half]), {})
    own = [t.encode() for t, h in zip(texts, half) if not h]
    wanted = toxic[~half].astype(np.float64)
    text = np.frombuffer(b"".join(own), np.uint8)
    words = read_words(text, np.cumsum([0, *map(len, own)]))
    inputs, (window, of) = word_inputs(model, words), windows(words)

    rng = np.random.default_rng(3)
    shape = {"W": (2, INPUTS, 3 * HIDDEN), "b": (2, 1, 3 * HIDDEN), "U": (2, HIDDEN, 3 * HIDDEN), "A": (2 * HIDDEN, HIDDEN), "a": (HIDDEN,), "o": (2 * HIDDEN,), "c": (1,)}
    weights = {k: rng.normal(0, 0.3, s).astype(np.float32) for k, s in shape.items()}
    first, second = ({k: np.zeros(s) for k, s in shape.items()} for _ in range(2))
    logits, step = inputs[window, 0].max(axis=1), 0
    for _ in range(-(-steps * BATCH // (3 * len(own)))):
        # A toxic text need not be toxic throughout: its most toxic window speaks for it.
        order = np.lexsort((-logits, of))
        best = order[np.searchsorted(of[order], np.arange(len(own)))]
        more = rng.choice(np.flatnonzero(wanted[of] == 0), len(own))
        chosen = rng.permutation(np.concatenate([best, best, more]))
        for part in np.array_split(chosen, max(1, len(chosen) // BATCH)):
            step += 1
            for k, g in gradients(weights, inputs, window[part], wanted[of[part]]).items():
                first[k] = 0.9 * first[k] + 0.1 * g
                second[k] = 0.99 * second[k] + 0.01 * g * g
                rate = 0.02 * np.sqrt(1 - 0.99**step) / (1 - 0.9**step)
                weights[k] = (weights[k] - rate * first[k] / (np.sqrt(second[k]) + 1e-6)).astype(np.float32)
        logits = np.concatenate([forward(weights, inputs, w) for w in np.array_split(window, -(-len(window) // _WINDOWS_AT_ONCE))])
    return model._replace(weights=weights)


def training_part(text: Column) -> Column:
    """A text of up to ``TRAINING_CHARS`` whole; of a longer one, runs from its start to its end."""
    run = TRAINING_CHARS // TRAINING_RUNS
    last = F.char_length(text) - run
    runs = [F.substring(text, (last * k / (TRAINING_RUNS - 1)).cast("int") + 1, F.lit(run)) for k in range(TRAINING_RUNS)]
    return F.when(F.char_length(text) <= TRAINING_CHARS, text).otherwise(F.concat_ws(" ", *runs))


def fit(docs: DataFrame, labels: DataFrame) -> Model:
    """Train on a bounded sample of ``labels`` (``doc_id``, ``toxic``), picked by a hash of the id."""
    clean, toxic = (hashed_ids(labels.where(F.col("toxic") == label), TRAINING_TEXTS).withColumn("toxic", F.lit(label)) for label in (0, 1))
    drawn = documents_frame(docs).where("text != ''").join(F.broadcast(clean.unionByName(toxic)), "doc_id")
    parts = drawn.select("doc_id", "toxic", training_part(F.col("text")).alias("text"))
    rows = sorted(parts.groupBy("doc_id", "toxic").agg(F.min("text").alias("text")).collect())
    return train([r.text for r in rows], np.array([r.toxic for r in rows], np.int64))


def text_scores(model: Model, text: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The highest window score of every text in a slab, 0 to 1."""
    if not model.weights:
        return np.zeros(len(offsets) - 1)
    words = read_words(text, offsets)
    inputs, (window, of) = word_inputs(model, words), windows(words)
    logits = np.concatenate([forward(model.weights, inputs, window[k : k + _WINDOWS_AT_ONCE]) for k in range(0, len(window), _WINDOWS_AT_ONCE)])
    return _sigmoid(np.maximum.reduceat(logits, np.searchsorted(of, np.arange(len(offsets) - 1))).astype(np.float64))


def score_toxicity(docs: DataFrame, model: Model) -> DataFrame:
    """``docs`` with ``score``, 0 to 1, higher for likelier toxic; null and empty texts are scored too.

    A ``score`` column that is there already is replaced. Without labels of both kinds to learn
    from, every text scores 0.
    """
    docs = small_batches(docs).drop("score").withColumn("text", F.coalesce("text", F.lit("")))
    sent = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        worker_object("toxicity", dict)
        for texts in batches:
            slabs = text_slabs(pa.array(texts, pa.string()), 1 << 19)
            parts = [text_scores(sent.value, text, offsets) for _, _, text, offsets in slabs]
            yield pd.Series(np.concatenate(parts) if parts else np.zeros(0))

    return docs.withColumn("score", score("text"))
