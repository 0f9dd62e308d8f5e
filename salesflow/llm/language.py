"""Language identification by unigram pieces, summed over all segmentations.

The pieces are the byte strings of a public tokenizer's vocabulary.  Each
language has a probability for each piece, fitted by expectation maximisation
over the words of all labelled texts, on Spark.
A word's probability in a language is the sum, over every way to cut the word
into pieces, of the product of their probabilities; the forward algorithm adds
them up.  A text's is the product over its words.
"""

from __future__ import annotations

import base64
import math
import uuid
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesflow.llm import words
from salesflow.llm.storage import written
from salesflow.llm.worker import held, let_go

#: Longer words are learned in parts.
MAX_PART_BYTES = 64
EM_ROUNDS = 4
#: Most spans of words that are looked up at a time.
SPANS = 1 << 20
#: Words whose scores a Python worker remembers.
CACHE_WORDS = 400_000
#: Share of a piece's probability taken from all languages together, so none is zero.
SHARED = 0.02
UNKNOWN = "und"
LETTER = r"\p{L}"
#: Documents whose best language is less likely than this are in none for certain.
MIN_SCORE = 0.5
#: A text is foreign if its fit lies this many times farther below the median of its language than the worst hundredth does,
FIT_SPREAD = 3
#: and its letters are less likely than the median to this power.
FIT_POWER = 1.5

JUDGED = pa.struct({"lang_pred": pa.string(), "score": pa.float64(), "fit": pa.float64()})

#: Words are runs of ASCII letters and of bytes of other characters.
NOT_LETTERS = np.array([not (chr(b).isalpha() and b < 128 or b >= 128) for b in range(256)])


class LanguageModel(NamedTuple):
    """Piece probabilities, one value per language for each piece."""

    languages: list[str]
    pieces: dict[bytes, tuple[float, ...]]
    #: Tells fitted models apart in Python workers.
    name: str = ""


def vocabulary(path: str) -> list[bytes]:
    """Pieces of a `.tiktoken` rank file that can be part of a lower-cased word."""
    with open(path, "rb") as lines:
        pieces = {base64.b64decode(line.split()[0]).strip(b" ").lower() for line in lines if line.strip()}
    pieces |= {bytes([b]) for b in range(256)}
    return sorted(p for p in pieces if p and not NOT_LETTERS[np.frombuffer(p, np.uint8)].any())


def word_parts(word: bytes) -> list[bytes]:
    """`word` cut between characters into parts of at most `MAX_PART_BYTES`; scripts without spaces have long words."""
    parts = []
    while len(word) > MAX_PART_BYTES:
        cut = MAX_PART_BYTES
        while word[cut] & 0xC0 == 0x80:
            cut -= 1
        parts.append(word[:cut])
        word = word[cut:]
    return [*parts, word]


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    let_go()
    for batch, texts in words.text_batches(batches):
        found = words.words_of(texts, NOT_LETTERS)
        lower, langs = texts.data.tobytes().lower(), batch.column("lang").dictionary_encode()
        of_word = np.repeat(langs.indices.to_numpy(), np.diff(found.first))
        keys = words.span_hashes(texts.data, found.starts, found.ends, words.FOLDED_VALUES) + words.mixed(of_word.astype(np.uint64) + np.uint64(1))
        _, at, counts = np.unique(keys, return_index=True, return_counts=True)
        starts, ends = found.starts[at], found.ends[at]
        spelled, sizes = [lower[a:b] for a, b in zip(starts.tolist(), ends.tolist(), strict=True)], 1
        if len(at) and (ends - starts).max() > MAX_PART_BYTES:
            parts = [word_parts(word) for word in spelled]
            spelled, sizes = [part for some in parts for part in some], [len(some) for some in parts]
        yield pa.RecordBatch.from_arrays(
            [
                langs.dictionary.take(pa.array(np.repeat(of_word[at], sizes))).cast(pa.string()),
                pa.array(spelled, pa.binary()),
                pa.array(np.repeat(counts, sizes), pa.int64()),
            ],
            names=["lang", "word", "n"],
        )


class PieceTable:
    """Finds pieces by a 64-bit hash of their bytes, for many spans of equal length at once."""

    def __init__(self, pieces: list[bytes]):
        self.longest, self.by_length, self.some = max(map(len, pieces)), {}, np.zeros(1 << 20, bool)
        for length in {len(piece) for piece in pieces}:
            numbers = np.array([k for k, piece in enumerate(pieces) if len(piece) == length])
            data = np.frombuffer(b"".join(pieces[k] for k in numbers), np.uint8).reshape(-1, length)
            keys = np.zeros(len(numbers), np.uint64)
            for column in data.T:
                keys = self.longer(keys, column)
            order = np.argsort(keys)
            self.by_length[length] = keys[order], numbers[order]
            self.some[keys >> np.uint64(44)] = True

    @staticmethod
    def longer(keys: np.ndarray, column: np.ndarray) -> np.ndarray:
        """Keys of spans with one more byte."""
        return (keys + words.BYTE_VALUES[column]) * np.uint64(0x9E3779B97F4A7C15)

    def find(self, keys: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
        """The places in `keys` of spans that are pieces, and the numbers of those pieces."""
        if length not in self.by_length:
            return (np.zeros(0, np.int64),) * 2
        known, numbers = self.by_length[length]
        # Few spans are pieces; a small table rules out most others.
        place = np.flatnonzero(self.some[keys >> np.uint64(44)])
        at = np.minimum(np.searchsorted(known, keys[place]), len(known) - 1)
        same = known[at] == keys[place]
        return place[same], numbers[at[same]]


def piece_uses(data: np.ndarray, counts: np.ndarray, langs: np.ndarray, chance: np.ndarray, table: PieceTable) -> np.ndarray:
    """How often each language is expected to use each piece in words of one length, a row of `data` each.

    `chance` has a row for each language and a column for each piece.
    """
    width = data.shape[1]
    forward, backward = np.zeros((width + 1, len(data))), np.zeros((width + 1, len(data)))
    forward[0], backward[width] = 1, 1
    flat, first, found = chance.ravel(), langs * chance.shape[1], []
    for begin in range(width):
        keys = np.zeros(len(data), np.uint64)
        for end in range(begin + 1, min(width, begin + table.longest) + 1):
            keys = table.longer(keys, data[:, end - 1])
            word, piece = table.find(keys, end - begin)
            piece = first[word] + piece
            likely = flat[piece]
            forward[end, word] += forward[begin, word] * likely
            found.append((begin, end, word, piece, likely))
    for begin, end, word, _, likely in reversed(found):
        backward[begin, word] += likely * backward[end, word]
    weight = counts / np.maximum(forward[width], 1e-300)
    used = [forward[begin, word] * likely * backward[end, word] * weight[word] for begin, end, word, _, likely in found]
    uses = np.bincount(np.concatenate([piece for _, _, _, piece, _ in found]), np.concatenate(used), chance.size)
    return uses.reshape(chance.shape)


def _joined(batches: Iterator[pa.RecordBatch], limit: int = 200_000) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about `limit`."""
    held_back, rows = [], 0
    for batch in batches:
        held_back, rows = [*held_back, batch], rows + len(batch)
        if rows >= limit:
            yield pa.concat_batches(held_back)
            held_back, rows = [], 0
    if held_back:
        yield pa.concat_batches(held_back)


def _expected_uses(counted: DataFrame, languages: list[str], pieces: list[bytes], chance: np.ndarray, name: str) -> np.ndarray:
    """The expected uses of each piece in all counted words of each language; `name` tells fits apart in Python workers."""
    shared = counted.sparkSession.sparkContext.broadcast((languages, pieces, chance))

    def expect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, pieces, chance = shared.value
        table, uses = held(("pieces of words", name), lambda: PieceTable(pieces)), np.zeros(chance.shape)
        for batch in _joined(batches):
            langs = pc.index_in(batch.column("lang"), pa.array(names, pa.string())).to_numpy()
            counts, spelled = batch.column("n").to_numpy(), batch.column("word").to_pylist()
            sizes = np.array([len(word) for word in spelled])
            for size in np.unique(sizes).tolist():
                rows, step = np.flatnonzero(sizes == size), max(1, SPANS // size**2)
                for some in (rows[k : k + step] for k in range(0, len(rows), step)):
                    data = np.frombuffer(b"".join(spelled[k] for k in some), np.uint8).reshape(-1, size)
                    uses += piece_uses(data, counts[some], langs[some], chance, table)
        cell = np.flatnonzero(uses)
        yield pa.RecordBatch.from_arrays([pa.array(cell), pa.array(uses.ravel()[cell])], names=["cell", "uses"])

    found = counted.mapInArrow(expect, "cell long, uses double").groupBy("cell").agg(F.sum("uses").alias("uses")).toArrow()
    uses = np.zeros(chance.size)
    uses[found["cell"].to_numpy()] = found["uses"].to_numpy()
    return uses.reshape(chance.shape)


def fit(labelled: DataFrame, vocabulary_path: str) -> LanguageModel | None:
    """Fit the piece probabilities of each language of `labelled` (`text`, `lang`); None without a labelled word.

    Every word of every labelled text counts.  Only the probabilities, a
    number for each language and piece, come to the driver.
    """
    texts = labelled.select("text", "lang").where("lang is not null and text is not null")
    counted = texts.mapInArrow(_word_counts, "lang string, word binary, n long").groupBy("lang", "word").agg(F.sum("n").alias("n"))
    counted = written(counted, "words")
    languages = sorted(row["lang"] for row in counted.select("lang").distinct().collect())
    if not languages:
        return None
    pieces, name = vocabulary(vocabulary_path), uuid.uuid4().hex
    table = np.full((len(languages), len(pieces)), 1 / len(pieces))
    for _ in range(EM_ROUNDS):
        table = _expected_uses(counted, languages, pieces, table, name) + 1e-4
        table /= table.sum(axis=1, keepdims=True)
    table = table.T
    base = table.mean(axis=1, keepdims=True) + 1e-3 / len(pieces)
    table = (1 - SHARED) * table + SHARED * base / base.sum()
    return LanguageModel(languages, {piece: tuple(row) for piece, row in zip(pieces, table.tolist(), strict=True)}, name)


def word_log_chances(word: bytes, pieces: dict[bytes, tuple[float, ...]], languages: int, longest: int) -> list[float]:
    """Log-probability of a word in each language, over all its segmentations into pieces of up to `longest` bytes.

    Sums are rescaled on the way, so words of any length have a finite score.
    """
    sums, scale = [[1.0] * languages], [0.0] * languages
    for end in range(1, len(word) + 1):
        total = [0.0] * languages
        for back in range(1, min(len(sums), longest) + 1):
            chances = pieces.get(word[end - back : end])
            if chances:
                before = sums[-back]
                for k in range(languages):
                    total[k] += before[k] * chances[k]
        sums.append(total)
        if end % 16 == 0:
            sums = sums[-longest:]
            for k in range(languages):
                top = max(row[k] for row in sums) or 1e-300
                scale[k] += math.log(top)
                for row in sums:
                    row[k] /= top
    return [math.log(max(total, 1e-300)) + more for total, more in zip(sums[-1], scale, strict=True)]


def _scorer(model: LanguageModel) -> Callable[[words.Texts], tuple[np.ndarray, np.ndarray]]:
    """A function from texts to the log-probability of each text in each language, and the bytes of its words."""

    longest = max(map(len, model.pieces))

    def log_chances(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        spans = zip(starts.tolist(), ends.tolist(), strict=True)
        return np.array([word_log_chances(data[a:b].tobytes().lower(), model.pieces, len(model.languages), longest) for a, b in spans])

    table = words.WordTable(len(model.languages), log_chances, CACHE_WORDS)

    def score(texts: words.Texts) -> np.ndarray:
        found = words.words_of(texts, NOT_LETTERS)
        rows = table.rows(texts, found)
        sums = np.zeros((len(rows) + 1, len(model.languages)))
        np.cumsum(table.values[rows], axis=0, dtype=float, out=sums[1:])
        return sums[found.first[1:]] - sums[found.first[:-1]], words.per_text(found.ends - found.starts, found.first)

    return score


def _judged(spark: SparkSession, text: Column, model: LanguageModel) -> Column:
    """Struct `lang_pred`, `score` and `fit` of a text; only the text itself is sent to Python."""
    shared, name = spark.sparkContext.broadcast(model), model.name

    @F.arrow_udf("lang_pred string, score double, fit double")
    def judge(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        score = held(("language", name), lambda: _scorer(shared.value))
        languages = np.array(shared.value.languages, object)
        for batch in batches:
            parts = [pa.array([], JUDGED)]
            for _, texts in words.text_batches([pa.record_batch([batch], names=["text"])]):
                logs, size = score(texts)
                odds = np.exp(logs - logs.max(axis=1, keepdims=True))
                columns = [
                    pa.array(languages[logs.argmax(axis=1)], pa.string()),
                    pa.array(1 / odds.sum(axis=1)),
                    pa.array(logs.max(axis=1) / np.maximum(size, 1)),
                ]
                parts.append(pa.StructArray.from_arrays(columns, names=JUDGED.names))
            yield pa.concat_arrays(parts)

    return judge(text)


def predict_language(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """`docs` with `lang_pred`, `score` and `fit`.

    `score` is the winner's probability with all languages equally likely
    before; `fit` is the text's log-probability in it for each byte of its words.
    Texts that are null or hold no letter get `und`, score 0 and fit 0, as does every
    text if there is no model.  Columns of `docs` with these names are replaced.
    """
    none = {"lang_pred": F.lit(UNKNOWN), "score": F.lit(0.0), "fit": F.lit(0.0)}
    docs = docs.drop(*none)
    if model is None:
        return docs.withColumns(none)
    found = docs.withColumn("_judged", _judged(docs.sparkSession, F.col("text"), model))
    has_letter = F.coalesce(F.col("text").rlike(LETTER), F.lit(False))
    return found.withColumns(
        {name: F.when(has_letter, F.col(f"_judged.{name}")).otherwise(value) for name, value in none.items()}
    ).drop("_judged")


def least_fits(judged: DataFrame) -> dict[str, float]:
    """For each language, the `fit` below which a text is in none of the model's languages, from all labelled texts.

    `judged` has `lang`, `lang_pred` and `fit`.  Texts are counted by their fit
    to four places, so no task holds a value for each text.
    """
    known = judged.where("lang = lang_pred").groupBy("lang", F.round("fit", 4).alias("fit")).agg(F.count("*").alias("texts"))
    places = [F.percentile("fit", F.lit(share), F.col("texts")).alias(name) for name, share in (("median", 0.5), ("low", 0.01))]
    found = known.groupBy("lang").agg(*places).collect()
    return {row["lang"]: min(row["median"] - FIT_SPREAD * (row["median"] - row["low"]), FIT_POWER * row["median"]) for row in found}


def keep_known_languages(docs: DataFrame, vocabulary_path: str) -> DataFrame:
    """Documents in one of the languages that the labelled ones (`lang`) of `docs` have.

    The best language must be likelier than the others together, and fit the
    text about as well as it fits the labelled documents; other languages and
    letter junk don't.  Texts without letters, null and empty ones included,
    go.  If no document is labelled, nothing tells languages apart and all
    texts with letters stay.
    """
    model, lettered = fit(docs, vocabulary_path), docs.where(F.col("text").rlike(LETTER))
    if model is None:
        return lettered
    judged = written(lettered.withColumn("_judged", _judged(docs.sparkSession, F.col("text"), model)), "languages")
    known = F.col("_judged.score") >= MIN_SCORE
    for lang, least in least_fits(judged.select("lang", "_judged.lang_pred", "_judged.fit")).items():
        known = known & ((F.col("_judged.lang_pred") != lang) | (F.col("_judged.fit") >= least))
    return judged.where(known).drop("_judged")
