"""Quality rules on how well a text compresses.

Repeated text compresses far better than prose, and encoded or random text far
worse.  A document passes when the Zstandard ratio (compressed bytes / bytes)
of the whole text, and of the chunks that make up most of it, lies inside the
band for that length: short inputs compress less, so their band lies higher.

Two plain rules come first: at least `MIN_WORDS` words, and at most half of the
words inside three-word runs that the text holds more than once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from salesflow.llm import words

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
CHUNK_BYTES = 2048
#: A shorter rest belongs to the chunk before it: so few bytes of prose hardly compress, and have no band.
MIN_CHUNK_BYTES = 128
#: Smallest byte length of each band, and the lowest and highest ratio allowed there.
BANDS = ((0, 0.25, 0.95), (512, 0.22, 0.85), (1024, 0.20, 0.75), (4096, 0.15, 0.70), (32768, 0.12, 0.68))
#: A document fails when chunks with more than this share of its bytes lie outside their band.
MAX_BAD_CHUNKS = 0.5

SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
NEWLINE = np.arange(256) == 0x0A
SCHEMA = (
    "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,"
    " base_failed boolean, kept boolean, ratio double, bad_chunks double"
)


def inside_band(size: np.ndarray, ratio: np.ndarray) -> np.ndarray:
    """Whether each compression ratio is one that prose of that many bytes has."""
    least, low, high = (np.array(column) for column in zip(*BANDS, strict=True))
    band = np.searchsorted(least, size, "right") - 1
    return (ratio >= low[band]) & (ratio <= high[band])


def _ratio(compressor: zstandard.ZstdCompressor, text: memoryview) -> float:
    return len(compressor.compress(text)) / len(text)


def _compression(texts: words.Texts, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For the texts numbered `rows`: ratio of the whole, share of bytes in chunks outside their band, and the verdict."""
    compressor = zstandard.ZstdCompressor(level=1, write_content_size=False)
    ratio, bad, passed = np.full(len(rows), np.nan), np.zeros(len(rows)), np.zeros(len(rows), bool)
    data = memoryview(texts.data)
    for k, row in enumerate(rows):
        begin, end = int(texts.bounds[row]), int(texts.bounds[row + 1])
        ratio[k] = _ratio(compressor, data[begin:end])
        passed[k] = inside_band(end - begin, ratio[k])
        if end - begin > CHUNK_BYTES:
            cuts = [*range(begin, end - MIN_CHUNK_BYTES + 1, CHUNK_BYTES), end]
            chunks = np.array([_ratio(compressor, data[a:b]) for a, b in zip(cuts[:-1], cuts[1:], strict=True)])
            sizes = np.diff(cuts)
            bad[k] = sizes[~inside_band(sizes, chunks)].sum() / (end - begin)
    return ratio, bad, passed & (bad <= MAX_BAD_CHUNKS)


def _repeated_words(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Words of each text that lie in a three-word window which the text holds twice or more."""
    windows, at = words.window_hashes(hashes, first, 3)
    text = np.searchsorted(first, at, "right").astype(np.uint64)
    keys = words.mixed(windows + text * words.BYTE_VALUES[1])
    order = np.argsort(keys)
    same = keys[order][1:] == keys[order][:-1]
    twice = np.zeros(len(keys), bool)
    twice[order[1:][same]] = twice[order[:-1][same]] = True
    covered = np.zeros(len(hashes), bool)
    for k in range(3):
        covered[at[twice] + k] = True
    return words.per_text(covered, first)


def _repeated_lines(texts: words.Texts, starts: np.ndarray) -> np.ndarray:
    """Lines of each text that hold a word and equal an earlier line."""
    lines = words.words_of(texts, NEWLINE)
    full = np.searchsorted(starts, lines.ends) > np.searchsorted(starts, lines.starts)
    text = np.repeat(np.arange(len(texts.bounds) - 1), np.diff(lines.first))[full]
    hashes = words.span_hashes(texts.data, lines.starts[full], lines.ends[full])
    keys = np.sort(words.mixed(hashes + text.astype(np.uint64) * words.BYTE_VALUES[1]))
    total = np.bincount(text, minlength=len(texts.bounds) - 1)
    order = np.lexsort((hashes, text))
    new = np.ones(len(keys), bool)
    new[1:] = (hashes[order][1:] != hashes[order][:-1]) | (text[order][1:] != text[order][:-1])
    return total - np.bincount(text[order][new], minlength=len(total))


def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts, ratios and the verdict of each text of `(doc_id, text)` batches."""
    for batch, texts in words.text_batches(batches):
        found = words.words_of(texts)
        hashes = words.span_hashes(texts.data, found.starts, found.ends)
        n_words = np.diff(found.first)
        letters = ((texts.data & 0xC0) != 0x80) & ~words.SPACES[texts.data]
        repeated = _repeated_words(hashes, found.first)
        failed = (n_words < MIN_WORDS) | (100 * repeated > MAX_REPEAT_PERCENT * n_words)
        some = np.flatnonzero(np.diff(texts.bounds) > 0)
        ratio, bad, passed = np.full(len(n_words), np.nan), np.zeros(len(n_words)), np.zeros(len(n_words), bool)
        ratio[some], bad[some], passed[some] = _compression(texts, some)
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("doc_id").cast(pa.int64()),
                pa.array(n_words, pa.int64()),
                pa.array(words.per_text(letters, texts.bounds)),
                pa.array(words.per_text(SYMBOLS[texts.data], texts.bounds)),
                pa.array(_repeated_lines(texts, found.starts), pa.int64()),
                pa.array(repeated, pa.int64()),
                pa.array(failed),
                pa.array(~failed & passed),
                pa.array(ratio, from_pandas=True),
                pa.array(bad),
            ],
            names=[field.split()[0] for field in SCHEMA.split(",")],
        )


def compression_quality(docs: DataFrame) -> DataFrame:
    """Measure and judge every document of `docs` (`doc_id`, `text`; other columns are ignored).

    One row per input row, repeated ones too.  Null and empty texts have zero
    counts, a null ratio and fail for lack of words.
    """
    return docs.select("doc_id", "text").mapInArrow(measure, SCHEMA)


def keep_quality(docs: DataFrame) -> DataFrame:
    """The rows of `docs` whose text passes, with all columns as they were."""

    def passing(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, _ in words.text_batches(batches):
            ids = pa.nulls(batch.num_rows, pa.int64())
            judged = measure([pa.RecordBatch.from_arrays([ids, batch.column("text")], names=["doc_id", "text"])])
            yield batch.filter(pa.concat_arrays([part.column("kept") for part in judged]))

    return docs.mapInArrow(passing, docs.schema)
