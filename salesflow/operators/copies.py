"""Export files that were received again under another id.

Copies hold the same lines, each equally often, in any order.  A fingerprint
that ignores the order (the header, the number of lines and the sum of their
hashes) names the files worth comparing; only their lines are then compared,
exactly, as counts per distinct line.  Both steps group single lines, so the
largest file spreads over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesflow.operators.joins import bounded_broadcast
from salesflow.session import checkpointed
from salesflow.sources.sheets import HEADER_LINE, headers


def _fingerprints(lines: DataFrame) -> DataFrame:
    """`data_lines` and `hash_sum` of every file; NULL cells count by their place."""
    marked = F.transform("cells", lambda cell: F.coalesce(F.concat(F.lit("="), cell), F.lit("")))
    body = lines.where(F.col("line_no") > HEADER_LINE).select("sheet_id", F.xxhash64(marked).cast("decimal(20,0)").alias("hash"))
    return body.groupBy("sheet_id").agg(F.count(F.lit(1)).alias("data_lines"), F.sum("hash").alias("hash_sum"))


def repeated_exports(sheets: DataFrame, lines: DataFrame, validated: DataFrame) -> DataFrame:
    """`sheet_id`, `original_sheet_id` and `data_lines` of every accepted file that repeats an earlier one.

    The original is the file received first, the one with the smallest id on a tie.
    """
    files = (
        validated.where("accepted")
        .select("sheet_id")
        .join(sheets.select("sheet_id", "received_at"), "sheet_id")
        .join(headers(lines), "sheet_id")
        .join(_fingerprints(lines), "sheet_id", "left")
        .select("sheet_id", "received_at", "header", F.coalesce("data_lines", F.lit(0)).alias("data_lines"), "hash_sum")
    )
    group = ["header", "data_lines", "hash_sum"]
    alike = Window.partitionBy(*group)
    left = checkpointed(files.withColumn("_files", F.count(F.lit(1)).over(alike)).where("_files > 1").drop("_files"))
    # Lists of files are small beside their lines; broadcasting them leaves a large file's lines where they are.
    some = bounded_broadcast(left.select("sheet_id"))
    counted = checkpointed(
        lines.where(F.col("line_no") > HEADER_LINE)
        .join(some, "sheet_id", "left_semi")
        .groupBy("sheet_id", "cells")
        .agg(F.count(F.lit(1)).alias("times"))
    )
    distinct_lines = counted.groupBy("sheet_id").agg(F.count(F.lit(1)).alias("distinct_lines"))
    found = None
    # Files that only share a fingerprint stay for another turn, without the first of their group.
    while not left.isEmpty():
        first = F.first("sheet_id").over(alike.orderBy(F.col("received_at").asc_nulls_last(), "sheet_id"))
        pairs = left.withColumn("original_sheet_id", first).where("sheet_id <> original_sheet_id")
        mine = counted.join(bounded_broadcast(pairs.select("sheet_id", "original_sheet_id")), "sheet_id")
        same = (
            mine.join(counted.withColumnRenamed("sheet_id", "original_sheet_id"), ["original_sheet_id", "cells", "times"])
            .groupBy("sheet_id")
            .agg(F.count(F.lit(1)).alias("same_lines"))
        )
        judged = checkpointed(
            pairs.join(distinct_lines, "sheet_id", "left")
            .join(same, "sheet_id", "left")
            .withColumn("copy", F.coalesce("distinct_lines", F.lit(0)) == F.coalesce("same_lines", F.lit(0)))
        )
        copies = judged.where("copy").select("sheet_id", "original_sheet_id", "data_lines")
        found = copies if found is None else found.unionByName(copies)
        left = judged.where("not copy").select(*left.columns)
    if found is None:
        found = files.select("sheet_id", F.col("sheet_id").alias("original_sheet_id"), "data_lines").limit(0)
    return found
