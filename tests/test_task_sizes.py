"""No task's share of the export lines grows with their number."""

from __future__ import annotations

from pyspark.sql import functions as F

from salesflow.operators import reshape
from salesflow.sources import sheets


def test_many_lines_are_spread_over_more_tasks_than_cores(spark):
    cores, per_task = spark.sparkContext.defaultParallelism, sheets.LINES_PER_TASK
    lines = spark.range(3 * cores * per_task, numPartitions=cores).select(
        (F.col("id") % 7).alias("sheet_id"), F.col("id").alias("line_no"), F.array(F.lit("1")).alias("cells")
    )
    spread = sheets._spread(lines)
    sizes = [row["count"] for row in spread.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == 3 * cores * per_task and max(sizes) < 1.2 * per_task


def test_cells_are_dated_without_sorting_them(spark, capsys):
    cells = spark.createDataFrame([(1, "2015-08-02"), (1, "2015-08-02"), (1, "soon"), (2, "2015-08-02")], "sheet_id long, week_raw string")
    dated = reshape.dated_cells(cells, reshape.parse_week_labels(cells))
    assert dated.where("week_start_date is null").count() == 1 and dated.count() == 4
    dated.explain()
    plan = capsys.readouterr().out
    assert "ShuffledHashJoin" in plan and "SortMergeJoin" not in plan
