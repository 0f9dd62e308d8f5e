"""Toxicity scores from a small bidirectional recurrent network with attention, in NumPy.

A word's input joins embeddings of the word, of its first characters and, as a
mean, of its character trigrams, all found by hash.  Gated recurrent units read a window of
words in both directions, attention pools their states, and a logistic unit
gives the window's score.  A document's score is the highest of its overlapping
windows, which together hold every word.

Labels belong to documents, not windows, so training looks at the windows that
score highest at the time, after a start with random ones.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesflow.llm import words

WINDOW, STRIDE = 64, 48
STATES = 8
EMBEDDED = 10
BEGINNING_BYTES = 5
WORD_SLOTS, TRIGRAM_SLOTS = 1 << 13, 1 << 13
#: At most about this many documents of each label are used for training.
SAMPLE_TOXIC, SAMPLE_CLEAN = 1500, 2500
EPOCHS, BATCH, RATE = 10, 128, 0.01
CACHE_WORDS = 250_000
MIN_TOXIC = 0.7

Weights = dict[str, np.ndarray]


class Inputs(NamedTuple):
    """Hash slots of distinct words: one of the word and its beginning each, and the trigrams of word k from `first[k]`."""

    word: np.ndarray
    beginning: np.ndarray
    trigrams: np.ndarray
    first: np.ndarray


def word_inputs(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> Inputs:
    """Slots of the given spans; a word's trigrams know its borders, and A-Z count as a-z."""
    sizes = ends - starts
    first = np.cumsum(sizes) - sizes
    at = np.arange(int(sizes.sum())) - np.repeat(first - starts, sizes)
    middle = words.FOLDED_VALUES[data[at]]
    left, right = np.zeros_like(middle), np.zeros_like(middle)
    left[1:], right[:-1] = middle[:-1], middle[1:]
    left[first] = right[first + sizes - 1] = 1
    trigrams = words.mixed(left * np.uint64(3) + middle * np.uint64(5) + right * np.uint64(7)) % np.uint64(TRIGRAM_SLOTS)
    order, slots = np.argsort(starts), []
    for stops in (ends, np.minimum(ends, starts + BEGINNING_BYTES)):
        hashes = np.empty(len(starts), np.uint64)
        hashes[order] = words.span_hashes(data, starts[order], stops[order], words.FOLDED_VALUES)
        slots.append((hashes % np.uint64(WORD_SLOTS)).astype(np.int64))
    return Inputs(*slots, trigrams.astype(np.int64), first)


def new_weights(seed: int = 7) -> Weights:
    random = np.random.default_rng(seed)
    shapes = {
        "word": (WORD_SLOTS, EMBEDDED),
        "beginning": (WORD_SLOTS, EMBEDDED),
        "trigram": (TRIGRAM_SLOTS, EMBEDDED),
        "input": (3 * EMBEDDED, 6 * STATES),
        "bias": (6 * STATES,),
        "state": (2, STATES, 3 * STATES),
        "attention": (2 * STATES,),
        "output": (2 * STATES,),
        "base": (1,),
    }
    return {name: (random.normal(0, 0.3, shape) * (name not in ("bias", "base"))).astype(np.float32) for name, shape in shapes.items()}


def embed(weights: Weights, inputs: Inputs) -> np.ndarray:
    """Input vectors of distinct words."""
    sizes = np.diff(np.append(inputs.first, len(inputs.trigrams)))
    characters = np.add.reduceat(weights["trigram"][inputs.trigrams], inputs.first, axis=0) / sizes[:, None]
    return np.concatenate([weights["word"][inputs.word], weights["beginning"][inputs.beginning], characters], axis=1)


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * values) + 0.5


def read_windows(weights: Weights, gates: np.ndarray, there: np.ndarray, keep: list | None = None) -> tuple[np.ndarray, ...]:
    """States `(direction, position, window, state)`, attention and logits of windows.

    `gates` holds the projected inputs as `(direction, position, window, gate)`,
    the second direction from the end; `there` marks positions with a word.
    `keep` collects what the backward pass needs.
    """
    steps, count = gates.shape[1:3]
    state, states = np.zeros((2, count, STATES), np.float32), np.empty((2, steps, count, STATES), np.float32)
    for t in range(steps):
        some = np.stack([there[t], there[-1 - t]])[:, :, None]
        back = state @ weights["state"]
        both = _sigmoid(gates[:, t, :, : 2 * STATES] + back[:, :, : 2 * STATES])
        update, reset = both[:, :, :STATES], both[:, :, STATES:]
        new = np.tanh(gates[:, t, :, 2 * STATES :] + reset * back[:, :, 2 * STATES :])
        following = np.where(some, new + update * (state - new), state)
        if keep is not None:
            keep.append((state, back[:, :, 2 * STATES :], update, reset, new, some))
        states[0, t], states[1, steps - 1 - t] = following
        state = following
    joined = np.concatenate([states[0], states[1]], axis=2)
    weight = np.where(there, joined @ weights["attention"], -1e9)
    weight = np.exp(weight - weight.max(axis=0))
    weight /= weight.sum(axis=0)
    pooled = (weight[:, :, None] * joined).sum(axis=0)
    return joined, weight, pooled, pooled @ weights["output"] + weights["base"][0]


def _project(weights: Weights, vectors: np.ndarray) -> np.ndarray:
    return vectors @ weights["input"] + weights["bias"]


def _gates(table: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Projected inputs of windows `rows` (position, window), in both directions."""
    return np.stack([table[rows, : 3 * STATES], table[rows[::-1], 3 * STATES :]])


def gradients(weights: Weights, inputs: Inputs, rows: np.ndarray, there: np.ndarray, labels: np.ndarray) -> Weights:
    """Gradients of the mean logistic loss over windows; `rows` number the distinct words of `inputs`."""
    vectors, kept = embed(weights, inputs), []
    joined, weight, pooled, logits = read_windows(weights, _gates(_project(weights, vectors), rows), there, kept)
    slope = (_sigmoid(logits) - labels).astype(np.float32) / len(labels)
    down = slope[:, None] * weights["output"]
    along = (joined * down).sum(axis=2)
    score = weight * (along - (weight * along).sum(axis=0))
    out = {"output": slope @ pooled, "base": slope.sum(keepdims=True), "attention": np.einsum("tb,tbh->h", score, joined)}
    pulls = weight[:, :, None] * down + score[:, :, None] * weights["attention"]
    pulls = np.stack([pulls[:, :, :STATES], pulls[::-1, :, STATES:]])
    out["state"], carried = np.zeros_like(weights["state"]), np.zeros((2, rows.shape[1], STATES), np.float32)
    slopes = np.zeros((2, *rows.shape, 3 * STATES), np.float32)
    for t in reversed(range(len(rows))):
        before, back, update, reset, new, some = kept[t]
        total = carried + pulls[:, t]
        inner = np.where(some, total * (1 - update) * (1 - new**2), 0)
        to_update = np.where(some, total * (before - new) * update * (1 - update), 0)
        to_reset = inner * back * reset * (1 - reset)
        slopes[:, t] = np.concatenate([to_update, to_reset, inner], axis=2)
        recurrent = np.concatenate([to_update, to_reset, inner * reset], axis=2)
        out["state"] += before.transpose(0, 2, 1) @ recurrent
        carried = np.where(some, total * update, total) + recurrent @ weights["state"].transpose(0, 2, 1)
    projected = np.zeros((len(vectors), 6 * STATES), np.float32)
    np.add.at(projected, rows.ravel(), np.concatenate([slopes[0], slopes[1, ::-1]], axis=2).reshape(-1, 6 * STATES))
    out["input"], out["bias"] = vectors.T @ projected, projected.sum(axis=0)
    below = projected @ weights["input"].T
    out |= {name: np.zeros_like(weights[name]) for name in ("word", "beginning", "trigram")}
    np.add.at(out["word"], inputs.word, below[:, :EMBEDDED])
    np.add.at(out["beginning"], inputs.beginning, below[:, EMBEDDED : 2 * EMBEDDED])
    sizes = np.diff(np.append(inputs.first, len(inputs.trigrams)))
    np.add.at(out["trigram"], inputs.trigrams, np.repeat(below[:, 2 * EMBEDDED :] / sizes[:, None], sizes, axis=0))
    return out


def windows_of(first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First words and texts of overlapping windows that cover all words; texts without words have none."""
    counts = np.diff(first)
    many = np.where(counts > 0, 1 + np.maximum(0, -(-(counts - WINDOW) // STRIDE)), 0)
    text = np.repeat(np.arange(len(counts)), many)
    turn = np.arange(len(text)) - np.repeat(np.cumsum(many) - many, many)
    return first[text] + STRIDE * turn, text


def _window_rows(starts: np.ndarray, text: np.ndarray, first: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    at = starts + np.arange(WINDOW)[:, None]
    there = at < first[text + 1]
    return rows[np.minimum(at, len(rows) - 1)], there


def score_windows(weights: Weights, table: np.ndarray, rows: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word, text and probability of every window."""
    starts, text = windows_of(first)
    chances = np.empty(len(starts), np.float32)
    for k in range(0, len(starts), 1024):
        part = slice(k, k + 1024)
        used, there = _window_rows(starts[part], text[part], first, rows)
        chances[part] = _sigmoid(read_windows(weights, _gates(table, used), there)[-1])
    return starts, text, chances


def train(texts: list[str], labels: np.ndarray, seed: int = 7) -> Weights:
    """Fit the network to labelled texts."""
    data = words.texts_of(pa.array(texts, pa.string()))
    found = words.words_of(data)
    hashes = words.span_hashes(data.data, found.starts, found.ends, words.FOLDED_VALUES)
    _, at, rows = np.unique(hashes, return_index=True, return_inverse=True)
    inputs = word_inputs(data.data, found.starts[at], found.ends[at])
    sizes = np.diff(np.append(inputs.first, len(inputs.trigrams)))
    random, weights = np.random.default_rng(seed), new_weights(seed)
    means = {name: np.zeros_like(value) for name, value in weights.items()}
    squares, step = {name: np.zeros_like(value) for name, value in weights.items()}, 0
    starts, text = windows_of(found.first)
    for epoch in range(EPOCHS):
        order = random.random(len(starts))
        if epoch > 1:
            order = -score_windows(weights, _project(weights, embed(weights, inputs)), rows, found.first)[2]
        order = np.lexsort((order, text))
        # Toxic texts show their strongest window, clean ones their two strongest.
        place = np.arange(len(order)) - np.searchsorted(text[order], text[order])
        chosen = random.permutation(order[place < np.where(labels[text[order]] > 0, 1 if epoch > 1 else 4, 2)])
        for k in range(0, len(chosen), BATCH):
            part = chosen[k : k + BATCH]
            used, there = _window_rows(starts[part], text[part], found.first, rows)
            distinct, local = np.unique(used, return_inverse=True)
            lengths = sizes[distinct]
            first = np.cumsum(lengths) - lengths
            trigrams = inputs.trigrams[np.arange(lengths.sum()) + np.repeat(inputs.first[distinct] - first, lengths)]
            some = Inputs(inputs.word[distinct], inputs.beginning[distinct], trigrams, first)
            slopes, step = gradients(weights, some, local.reshape(used.shape), there, labels[text[part]]), step + 1
            for name, slope in slopes.items():
                means[name] += 0.1 * (slope - means[name])
                squares[name] += 0.001 * (slope**2 - squares[name])
                scale = np.sqrt(squares[name] / (1 - 0.999**step)) + 1e-8
                weights[name] -= RATE * means[name] / (1 - 0.9**step) / scale
    return weights


def labelled_sample(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """`text` and `toxic` of at most about `SAMPLE_TOXIC` and `SAMPLE_CLEAN` documents.

    They are chosen from `labels` (`doc_id`, `toxic` 0 or 1) by a hash of the
    id, so of `docs` (`doc_id`, `text`) only their texts are touched.  Rows
    that repeat an id count as one document; null texts are left out.
    """
    known = labels.where("toxic in (0, 1) and doc_id is not null").select("doc_id", "toxic")
    sizes = {row["toxic"]: row["count"] for row in known.groupBy("toxic").count().collect()}
    share = F.when(F.col("toxic") == 1, SAMPLE_TOXIC / sizes.get(1, 1)).otherwise(SAMPLE_CLEAN / sizes.get(0, 1))
    chosen = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1_000_000)
    chosen = chosen.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    texts = docs.where("text is not null").select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    return texts.groupBy("doc_id", "toxic").agg(F.min("text").alias("text")).select("text", "toxic")


def fit(sample: DataFrame) -> Weights | None:
    """Train on all rows of `sample` (`text`, `toxic` 0 or 1), which the driver reads; None unless both labels have texts."""
    rows = sample.select("text", "toxic").toArrow().sort_by([("text", "ascending"), ("toxic", "ascending")])
    if len(set(rows["toxic"].to_pylist())) < 2:
        return None
    return train(rows["text"].to_pylist(), rows["toxic"].to_numpy().astype(np.float32))


def score_toxicity(docs: DataFrame, weights: Weights | None) -> DataFrame:
    """`docs` with `score` (0 to 1) and `predicted` (1 from `MIN_TOXIC`).

    Texts without words score 0, as does every text if there is no model.
    Columns of `docs` with these names are replaced.
    """
    docs = docs.drop("score", "predicted")
    if weights is None:
        return docs.withColumns({"score": F.lit(0.0), "predicted": F.lit(0)})
    shared = docs.sparkSession.sparkContext.broadcast(weights)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        table = words.WordTable(
            6 * STATES, lambda data, starts, ends: _project(known, embed(known, word_inputs(data, starts, ends))), CACHE_WORDS
        )
        for batch, texts in words.text_batches(batches):
            found = words.words_of(texts)
            rows, best = table.rows(texts, found), np.zeros(batch.num_rows, np.float32)
            _, text, chances = score_windows(known, table.values, rows, found.first)
            np.maximum.at(best, text, chances)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(best.astype(float))], names=[*batch.schema.names, "score"])

    scored = docs.mapInArrow(score, T.StructType([*docs.schema.fields, T.StructField("score", T.DoubleType())]))
    return scored.withColumn("predicted", (F.col("score") >= MIN_TOXIC).cast("int"))
