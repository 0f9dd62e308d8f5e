"""The fixed-size tables of the near-duplicate search are packed before they reach the driver."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from salesflow.llm import near_duplicates


def test_slot_tables_hold_each_slot_in_its_own_bits(spark):
    levels = {0: 1, 7: 255, 8: 3, 63: 200, 64: 9, near_duplicates.SLOTS - 1: 255}
    rows = spark.createDataFrame(list(levels.items()), "slot long, n long")
    wide = near_duplicates._table(rows, F.col("n"), 8)
    assert len(wide) == near_duplicates.SLOTS and {k: int(wide[k]) for k in np.flatnonzero(wide)} == levels
    flags = near_duplicates._table(rows.unionByName(rows), F.lit(1), 1)
    assert len(flags) == near_duplicates.SLOTS // 8
    assert np.flatnonzero(np.unpackbits(flags, bitorder="little")).tolist() == sorted(levels)
