"""Ingest job: wide export files → typed weekly fact table, with quarantine and audits.

Stages and what each writes under the job's output folder:

* `work/validated` – reader and missing columns per file (one row per file);
* `rejected_sheets/` – the quarantine list as CSV with a header;
* `work/cells` – every numeric week cell (the long form), written once because
  the date-format choice, the pivot and three audits all read it;
* `work/labels` – the chosen date of every (file, label);
* `work/pivoted` – one row per file and business key, which the fact table and
  the reshape counters read;
* `fact/` (Parquet) and `fact_csv/` (CSV with a header) – the fact table;
* `audit/*` – health summary, null rates, duplicate keys, reshape counters and
  expected measures that never appear.

Every write replaces the earlier output, and each intermediate table is read
back from storage, so a lost executor recomputes from the last written
table instead of re-running the whole lineage.  Steps that only read the
written fact table (the CSV copy and the audits) run together.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesflow import schema
from salesflow.functions import exact_sum, scrub_non_finite
from salesflow.operators import quality, reshape
from salesflow.plans.publish import CSV_TEXT, write_fact_csv
from salesflow.plans.steps import run_together
from salesflow.session import checkpointed
from salesflow.sources import received
from salesflow.sources import sheets as sheet_source

log = logging.getLogger(__name__)


@dataclass
class SheetStages:
    """The lazily computed stages of the ingest, for queries that need one of them."""

    validated: DataFrame
    cells: DataFrame
    labels: DataFrame
    pivoted: DataFrame


def sheet_stages(
    sheets: DataFrame, lines: DataFrame, keep_null_keys: bool = False, reuse: bool = False
) -> SheetStages:
    """Build all ingest stages.

    With `reuse`, the validated files, the long cells and the labels are
    checkpointed as they are built, for callers that read them more than
    once; otherwise nothing is computed until an action runs.
    """
    keep = checkpointed if reuse else (lambda df: df)
    validated = keep(sheet_source.validate_sheets(sheets, lines))
    cells = keep(reshape.unpivot_weeks(lines, validated))
    labels = keep(reshape.parse_week_labels(cells))
    pivoted = reshape.pivot_measures(cells, labels, keep_null_keys=keep_null_keys)
    return SheetStages(validated, cells, labels, pivoted)


def sheet_fact(sheets: DataFrame, lines: DataFrame, keep_null_keys: bool = False) -> DataFrame:
    """Fact rows from the exports, without writing anything."""
    return reshape.sheet_fact(sheet_stages(sheets, lines, keep_null_keys).pivoted)


def _write_read(df: DataFrame, path: str) -> DataFrame:
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _write_csv(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").options(**CSV_TEXT).csv(path)


def run_ingest(
    spark: SparkSession,
    sheets: DataFrame,
    lines: DataFrame,
    out_dir: str,
    keep_null_keys: bool = False,
    problems: DataFrame | None = None,
) -> DataFrame:
    """Run the whole ingest, write every output under `out_dir`, and return the fact table.

    Files listed in `problems` (`sheet_id`, `problem`) could not be opened and are quarantined.
    """
    out = out_dir.rstrip("/")
    checked = sheet_source.validate_sheets(sheets, lines)
    if problems is not None:
        checked = checked.join(problems, "sheet_id", "left").withColumn("accepted", F.col("accepted") & F.col("problem").isNull())
    validated = _write_read(checked, f"{out}/work/validated")
    rejected = sheet_source.rejected_sheets(sheets, validated)

    def long_cells() -> DataFrame:
        return _write_read(reshape.unpivot_weeks(lines, validated), f"{out}/work/cells")

    first = run_together({"rejected": lambda: _write_csv(rejected, f"{out}/rejected_sheets"), "cells": long_cells})
    cells = first["cells"]
    labels = _write_read(reshape.parse_week_labels(cells), f"{out}/work/labels")
    pivoted = _write_read(reshape.pivot_measures(cells, labels, keep_null_keys=keep_null_keys), f"{out}/work/pivoted")
    fact = _write_read(reshape.sheet_fact(pivoted), f"{out}/fact")

    audit = f"{out}/audit"
    results = run_together(
        {
            "fact_csv": lambda: write_fact_csv(fact, f"{out}/fact_csv"),
            "health_summary": lambda: quality.health_summary(fact).write.mode("overwrite").json(
                f"{audit}/health_summary"
            ),
            "null_rates": lambda: _write_csv(quality.null_rates(fact), f"{audit}/null_rates"),
            "duplicate_keys": lambda: _write_csv(quality.duplicate_keys(fact), f"{audit}/duplicate_keys"),
            "reshape_counts": lambda: _write_csv(
                reshape.reshape_counts(lines, validated, cells, labels, pivoted), f"{audit}/reshape_counts"
            ),
            "missing_measures": lambda: _write_read(
                reshape.missing_measures(validated, cells), f"{audit}/missing_measures"
            ).count(),
        }
    )
    n_missing = results["missing_measures"]
    if n_missing:
        log.warning("%d expected measure(s) never appear in their export; see %s/missing_measures", n_missing, audit)
    return fact.select(*schema.FACT_COLUMNS)


def ingest_files(spark: SparkSession, files: DataFrame, out_dir: str) -> DataFrame:
    """Open received files (`sheet_id`, `file_name`, `content` as bytes) and run the ingest over them.

    Every file is opened once, and its lines are written to `work/opened`.
    Files that can't be opened are quarantined with those that lack a column.
    """
    opened = _write_read(received.open_files(files), f"{out_dir.rstrip('/')}/work/opened")
    sheets = files.select("sheet_id", "file_name", F.lit(None).cast("timestamp").alias("received_at"))
    problems = opened.where("problem is not null").select("sheet_id", "problem")
    return run_ingest(spark, sheets, opened.where("problem is null").drop("problem"), out_dir, problems=problems)


def recover_sheets(sheets: DataFrame, lines: DataFrame, out_dir: str) -> DataFrame:
    """Ingest the files that were refused only for misspelt column names; return what each refused file gains.

    Writes the recovered fact rows to `fact` and the files still refused, with
    the reason, to `rejected_sheets`.
    """
    out = out_dir.rstrip("/")
    mended = _write_read(sheet_source.mend_headers(lines, sheet_source.validate_sheets(sheets, lines)), f"{out}/work/mended")
    checked = mended.select("sheet_id", "reader", F.col("still_missing").alias("missing_columns"), F.col("recovered").alias("accepted"))
    header = mended.where("recovered").select("sheet_id", F.lit(sheet_source.HEADER_LINE).cast("long").alias("line_no"), F.col("header").alias("cells"))
    body = lines.where(F.col("line_no") > sheet_source.HEADER_LINE).select(*header.columns)
    cells = _write_read(reshape.unpivot_weeks(body.unionByName(header), checked), f"{out}/work/cells")
    pivoted = _write_read(reshape.pivot_measures(cells, reshape.parse_week_labels(cells)), f"{out}/work/pivoted")
    run_together(
        {
            "fact": lambda: reshape.sheet_fact(pivoted).write.mode("overwrite").parquet(f"{out}/fact"),
            "rejected": lambda: _write_csv(sheet_source.rejected_sheets(sheets, checked), f"{out}/rejected_sheets"),
        }
    )
    revenue = exact_sum(scrub_non_finite("revenue")).alias("revenue_recovered")
    gains = pivoted.groupBy("sheet_id").agg(F.count(F.lit(1)).alias("rows_recovered"), revenue)
    found = mended.select("sheet_id", "recovered", "still_missing").join(gains, "sheet_id", "left")
    return found.fillna({"rows_recovered": 0, "revenue_recovered": 0.0})
