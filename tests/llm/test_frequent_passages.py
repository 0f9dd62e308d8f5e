"""Near duplicates among texts that consist of frequent passages only."""

from __future__ import annotations

import random

import numpy as np

from salesflow.llm import near_duplicates


def test_near_copies_in_another_partition_are_found(spark):
    """The texts are made up of three words; all their sets are equally large and no shingle is rare."""
    source = random.Random(11)
    drawn = [source.choices("abc", k=34) for _ in range(15000)]
    first = [text for text in drawn if len({tuple(text[k : k + 5]) for k in range(30)}) == 30][:1500]
    texts = first + [[*text[:-1], "d"] for text in first[700:760]]
    number, holds = {}, np.zeros((len(texts), 1000), np.float32)
    for row, text in enumerate(texts):
        for k in range(30):
            holds[row, number.setdefault(tuple(text[k : k + 5]), len(number))] = 1
    shared, sizes = holds @ holds.T, holds.sum(axis=1)
    linked = 100 * shared >= 80 * (sizes[:, None] + sizes[None, :] - shared)
    group = np.arange(len(texts))
    for a, b in zip(*np.nonzero(linked), strict=True):
        group[np.isin(group, (group[a], group[b]))] = min(group[a], group[b])
    rows = [(k, " ".join(text)) for k, text in enumerate(texts)]
    parts = spark.sparkContext.parallelize([rows[: len(first)], rows[len(first) :]], 2).flatMap(lambda part: part)
    found = near_duplicates.near_duplicates(spark.createDataFrame(parts, "doc_id long, text string")).collect()
    assert {row["doc_id"]: row["component_id"] for row in found} == dict(enumerate(group.tolist()))
