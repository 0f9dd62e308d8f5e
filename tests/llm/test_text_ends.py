"""The quality rules judge texts up to their last byte; the texts are made up."""

from __future__ import annotations

import random

import pyarrow as pa

from salesflow.llm import compression


def test_junk_after_the_last_full_chunk_counts():
    source = random.Random(2)
    vocabulary = ["".join(source.choices("etaoinshrdlu", k=source.randint(2, 9))) for _ in range(500)]
    prose = " ".join(source.choices(vocabulary, k=2000))
    texts = [prose[:2048] + "=" * 4050, prose[:2048] + "=" * 2040, "=" * 2047 + " " + prose[:200], prose[:2068], prose[:6098]]
    batch = pa.RecordBatch.from_pydict({"doc_id": list(range(len(texts))), "text": texts})
    (found,) = compression.measure([batch])
    shares = found["bad_chunks"].to_pylist()
    assert shares == [4050 / 6098, 2040 / 4088, 2048 / 2248, 0, 0]
    assert found["kept"].to_pylist()[0] is False and found["kept"].to_pylist()[3:] == [True, True]
