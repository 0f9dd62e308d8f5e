"""Token ids in compact files: frequency-ranked, one to four whole bytes each, with control bytes apart.

Documents are written in ascending `doc_id` order as blocks.  A block ranks its
ids by how often they occur there, so frequent ids take one byte.  The byte
counts of four ids share one control byte; control bytes and data stand in two
separate runs, and a table over the 256 control bytes gives all lengths at once
when reading.  Blocks are self-contained rows of Parquet files, which Spark
commits whole or not at all, so a lost executor leaves no half-written file.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesflow.llm.tokens import text_encoder

#: A block ends with the document that brings it to this many ids.
BLOCK_IDS = 1 << 21
#: Byte counts of four ids, for each control byte.
LENGTHS = (np.arange(256)[:, None] >> np.array([0, 2, 4, 6]) & 3) + 1
BLOCKS = {
    "shard": pa.int64(),
    "block": pa.int64(),
    "shard_start": pa.int64(),
    "doc_ids": pa.list_(pa.int64()),
    "n_tokens": pa.list_(pa.int64()),
    "ranking": pa.binary(),
    "control": pa.binary(),
    "data": pa.binary(),
}
BLOCK_SCHEMA = (
    "shard long, block long, shard_start long, doc_ids array<long>, n_tokens array<long>,"
    " ranking binary, control binary, data binary"
)


def encode_ids(ids: np.ndarray) -> tuple[bytes, bytes, bytes]:
    """Ranking (ids by falling frequency), control bytes and data bytes of some ids."""
    counts = np.bincount(ids)  # one place per vocabulary entry, which is far cheaper than sorting the ids
    distinct = np.flatnonzero(counts)
    ranking = distinct[np.argsort(-counts[distinct], kind="stable")]
    place = np.zeros(len(counts), "<u4")
    place[ranking] = np.arange(len(ranking))
    ranks = place[ids]
    extra = (ranks > 0xFF).astype(np.uint8) + (ranks > 0xFFFF) + (ranks > 0xFFFFFF)
    padded = np.zeros((-(-len(ranks) // 4), 4), np.uint8)
    padded.ravel()[: len(ranks)] = extra
    control = padded[:, 0] | padded[:, 1] << 2 | padded[:, 2] << 4 | padded[:, 3] << 6
    data = ranks.view(np.uint8).reshape(-1, 4)[np.arange(4, dtype=np.uint8) <= extra[:, None]]
    return ranking.astype("<u4").tobytes(), control.tobytes(), data.tobytes()


def decode_ids(ranking: bytes, control: bytes, data: bytes, count: int) -> np.ndarray:
    """The `count` ids of a block, as little-endian 32-bit integers."""
    lengths = LENGTHS[np.frombuffer(control, np.uint8)].ravel()[:count]
    at = np.cumsum(lengths) - lengths
    source, ranks = np.frombuffer(data, np.uint8), np.zeros(count, np.uint32)
    for k in range(4):
        some = np.flatnonzero(lengths > k)
        ranks[some] |= source[at[some] + k].astype(np.uint32) << np.uint32(8 * k)
    return np.frombuffer(ranking, "<u4")[ranks]


def write_token_files(docs: DataFrame, tokenizer_path: str, end_id: int, path: str) -> None:
    """Encode every text of `docs`, append `end_id`, and write the blocks under `path`, a new folder.

    Null and empty texts hold just `end_id`.  Rows with a null `doc_id` come
    first; rows that share one stand together, in no set order.
    """

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = text_encoder(tokenizer_path), np.array([end_id], "<u4").tobytes()
        shard, block, start = TaskContext.get().partitionId(), 0, 0
        names, coded, size = [], [], 0

        def finish() -> pa.RecordBatch:
            row = (shard, block, start, names, [len(ids) // 4 for ids in coded], *encode_ids(np.frombuffer(b"".join(coded), "<u4")))
            return pa.RecordBatch.from_arrays(
                [pa.array([value], kind) for value, kind in zip(row, BLOCKS.values(), strict=True)], names=list(BLOCKS)
            )

        for batch in batches:
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), encoder.encode_all(batch.column("text")), strict=True):
                names.append(doc_id)
                coded.append(ids + end)
                size += len(coded[-1]) // 4
                if size >= BLOCK_IDS:
                    yield finish()
                    block, start, names, coded, size = block + 1, start + size, [], [], 0
        if names:
            yield finish()

    ordered = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    ordered = ordered.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(blocks, BLOCK_SCHEMA).write.parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Documents of the files under `path`: `doc_id`, `start` (ids of all documents before), `n_tokens` and `ids`.

    `ids` are 4 little-endian bytes each.
    """
    blocks = spark.read.schema(BLOCK_SCHEMA).parquet(path)

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                shard, _, start, names, counts, *coded = (column[row].as_py() for column in batch.columns)
                counts = np.array(counts, np.int64)
                ends = np.cumsum(counts)
                ids = decode_ids(*coded, int(ends[-1])).astype("<u4", copy=False)
                offsets = pa.array(np.append(0, ends) * 4, pa.int64())
                columns = [
                    pa.array(np.full(len(names), shard)),
                    pa.array(names, pa.int64()),
                    pa.array(start + ends - counts),
                    pa.array(counts),
                    pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(names), [None, offsets.buffers()[1], pa.py_buffer(ids)]).cast(pa.binary()),
                ]
                yield pa.RecordBatch.from_arrays(columns, names=["shard", "doc_id", "shard_start", "n_tokens", "ids"])

    totals = blocks.select("shard", F.aggregate("n_tokens", F.lit(0).cast("long"), lambda a, b: a + b).alias("n")).groupBy("shard").agg(F.sum("n").alias("n"))
    # One row per file of the writer, so the running total is a small task.
    before = F.sum("n").over(Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1))
    firsts = totals.select("shard", F.coalesce(before, F.lit(0)).alias("before"))
    found = blocks.mapInArrow(documents, "shard long, doc_id long, shard_start long, n_tokens long, ids binary")
    return found.join(F.broadcast(firsts), "shard").select(
        "doc_id", (F.col("before") + F.col("shard_start")).alias("start"), "n_tokens", "ids"
    )
