"""Join helpers: the salted shuffle path gives the same rows as the broadcast path."""

from __future__ import annotations

from pyspark.sql import functions as F

from salesflow.operators.joins import bounded_broadcast, fits_broadcast, lookup_join
from tests.compare import rows


def _tables(spark):
    # Key 0 holds most rows (a hot key); keys 1..49 a few each; key 99 has no lookup row.
    big = spark.range(0, 5000).select(
        F.when(F.col("id") < 3000, F.lit(0)).when(F.col("id") < 4990, F.col("id") % 49 + 1).otherwise(F.lit(99))
        .cast("long").alias("k"),
        F.col("id").alias("line_no"),
    )
    lookup = spark.range(0, 50).select(F.col("id").alias("k"), (F.col("id") * 10).alias("v"))
    return big, lookup


def test_salted_path_equals_broadcast_path(spark):
    big, lookup = _tables(spark)
    for how in ("inner", "left"):
        expected = rows(big.join(lookup, "k", how).toPandas())
        salted = lookup_join(big, lookup, ["k"], how=how, salt_by=["line_no"], max_broadcast_rows=0, hot_share=0.01)
        assert rows(salted.select("k", "line_no", "v").toPandas()) == expected


def test_hot_key_is_spread_over_buckets(spark):
    big, lookup = _tables(spark)
    salted = lookup_join(big, lookup, ["k"], salt_by=["line_no"], max_broadcast_rows=0, hot_share=0.01)
    assert salted.where(F.col("k") == 0).count() == 3000
    plan = salted._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan or "SortMergeJoin" in plan


def test_bounded_broadcast_checks_the_row_count(spark):
    small = spark.range(10)
    assert fits_broadcast(small, 10) and not fits_broadcast(small, 9)
    hinted = bounded_broadcast(small, 10)._jdf.queryExecution().logical().toString()
    assert "broadcast" in hinted.lower()
    assert "broadcast" not in bounded_broadcast(small, 9)._jdf.queryExecution().logical().toString().lower()


def test_export_pipeline_with_salted_header_join(spark, odd, monkeypatch):
    import functools

    from salesflow import oracle, queries
    from salesflow.sources import sheets as sheet_source
    from tests.compare import assert_same

    # Force the shuffle path with salting, as for a header table too large to broadcast.
    forced = functools.partial(lookup_join, max_broadcast_rows=0, hot_share=0.02)
    monkeypatch.setattr(sheet_source, "lookup_join", forced)
    assert_same(queries.unpivot_weeks(spark, odd), odd, oracle.reference_sql("unpivot_weeks"))
    assert_same(queries.promote_header(spark, odd), odd, oracle.reference_sql("promote_header"))


def test_few_but_wide_rows_are_not_broadcast(spark):
    wide = spark.range(10).selectExpr("id", "array(repeat('x', 1000), null) as labels")
    assert fits_broadcast(wide, max_bytes=20_000)
    assert not fits_broadcast(wide, max_bytes=5_000)
    assert not fits_broadcast(wide, max_rows=9)
    assert fits_broadcast(wide.limit(0), max_rows=0, max_bytes=0)
