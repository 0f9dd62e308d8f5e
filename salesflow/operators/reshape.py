"""Reshape wide weekly exports into the long and then the pivoted fact form.

Pipeline per accepted file: week cells → numbers (`unpivot_weeks`) → one date
format per file chosen from its own cells (`parse_week_labels`) → one row per
business key with the five measures summed (`pivot_measures`).

Scale notes:
* blank cells are dropped before anything is shuffled;
* the date format is chosen from `(file, label)` cell counts, so each
  distinct label is parsed once, not once per cell;
* the label-to-date table has one row per file and label; it is joined on
  `(sheet_id, week_raw)`, a key fine enough that even the largest file is
  spread over many tasks, and hashed there, so the cells are never sorted;
* the pivot is a conditional-sum aggregate with map-side partial
  aggregation, so repeated keys and hot segments are combined before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesflow import schema
from salesflow.functions import exact_sum, is_finite, number_text_to_double, whole_number_text_to_int
from salesflow.operators.derive import derive_fact
from salesflow.sources import sheets as sheet_source

LONG_COLUMNS = ("sheet_id", "line_no", *sheet_source.DIMENSION_OUTPUT, "week_raw", "value")

# Week label formats in the order they are tried, as named in reports.
DATE_FORMATS = ("YYYY-MM-DD HH:MM:SS", "YYYY-MM-DD", "M/D/YYYY", "M/D/YY")

PIVOT_KEY = (
    "customer_gender",
    "customer_age",
    "product_category",
    "sub_category",
    "state",
    "country",
    "week_start_date",
)
PIVOT_MEASURES = ("revenue", "cost", "quantity", "unit_cost", "unit_price")


def unpivot_weeks(lines: DataFrame, validated: DataFrame) -> DataFrame:
    """One row per numeric week cell of the accepted files.

    Cells are trimmed of white space and kept when they are a plain number or
    a spelled-out infinity; zeros are kept, everything else is dropped.
    """
    cells = sheet_source.week_cells_long(lines, validated)
    return (
        cells.withColumn("value", number_text_to_double("cell"))
        .where(F.col("value").isNotNull())
        .select(*LONG_COLUMNS)
    )


def _parse_label(label: Column) -> list[Column]:
    """The label's date under each of `DATE_FORMATS`, NULL where the whole label does not match."""
    two_digit_year = F.regexp_replace(label, r"/([0-9]{2})$", "/20$1")
    return [
        F.when(
            label.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"),
            F.to_date(F.try_to_timestamp(label, F.lit("yyyy-MM-dd HH:mm:ss"))),
        ),
        F.when(label.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(label, "yyyy-MM-dd")),
        F.when(label.rlike(r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"), F.try_to_date(label, "M/d/yyyy")),
        F.when(label.rlike(r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{2}$"), F.try_to_date(two_digit_year, "M/d/yyyy")),
    ]


def parse_week_labels(unpivoted: DataFrame) -> DataFrame:
    """Choose one date format per file from its cells and date every distinct label.

    A file uses the first format under which at most half of its cells fail
    to parse; when none qualifies, the format that parses the most cells,
    the earlier on a tie.  Labels the chosen format misses get NULL.
    """
    labels = unpivoted.groupBy("sheet_id", "week_raw").agg(F.count(F.lit(1)).alias("_cells"))
    parsed = labels.select("sheet_id", "week_raw", "_cells", *[d.alias(f"_d{i}") for i, d in enumerate(_parse_label(F.col("week_raw")))])
    per_file = Window.partitionBy("sheet_id")
    total = F.sum("_cells").over(per_file)
    ok = [F.sum(F.when(F.col(f"_d{i}").isNotNull(), F.col("_cells")).otherwise(F.lit(0))).over(per_file) for i in range(len(DATE_FORMATS))]
    with_counts = parsed.select("*", total.alias("_total"), *[c.alias(f"_ok{i}") for i, c in enumerate(ok)])
    n = len(DATE_FORMATS)
    # First format failing on at most half the cells: failures * 2 <= total.
    first_fit = F.coalesce(
        *[F.when((F.col("_total") - F.col(f"_ok{i}")) * 2 <= F.col("_total"), F.lit(i)) for i in range(n)]
    )
    best = F.greatest(*[F.col(f"_ok{i}") for i in range(n)])
    most_parsed = F.coalesce(*[F.when(F.col(f"_ok{i}") == best, F.lit(i)) for i in range(n)])
    chosen = F.coalesce(first_fit, most_parsed)
    dates = F.array(*[F.col(f"_d{i}") for i in range(n)])
    names = F.array(*[F.lit(f) for f in DATE_FORMATS])
    return with_counts.select(
        "sheet_id",
        "week_raw",
        F.element_at(dates, chosen + 1).alias("week_start_date"),
        F.element_at(names, chosen + 1).alias("date_format"),
    )


def dated_cells(unpivoted: DataFrame, labels: DataFrame) -> DataFrame:
    """Long cells with the week start date their file's format gives their label.

    The key `(sheet_id, week_raw)` is fine-grained, so even the largest file
    spreads over many tasks.  The labels are hashed, since there are far fewer
    of them than cells: the cells then pass by unsorted, and a task need not
    hold its share of them.
    """
    dates = labels.select("sheet_id", "week_raw", "week_start_date").hint("shuffle_hash")
    return unpivoted.join(dates, ["sheet_id", "week_raw"], "left")


def pivot_cells(cells: DataFrame, keep_null_keys: bool = False) -> DataFrame:
    """Sum each measure per file and business key; a measure the group lacks is NULL.

    With `keep_null_keys=False` groups with a NULL key part are dropped; with
    `True` they are kept, NULL equal to NULL.  Unknown measure texts add
    nothing but still form their group.
    """
    if not keep_null_keys:
        cells = cells.where(F.greatest(*[F.col(k).isNull().cast("int") for k in PIVOT_KEY]) == F.lit(0))
    sums = [
        F.sum(F.when(F.col("measure") == F.lit(label), F.col("value"))).alias(column)
        for label, column in schema.MEASURES.items()
    ]
    grouped = cells.groupBy("sheet_id", *PIVOT_KEY).agg(*sums)
    return grouped.select("sheet_id", *PIVOT_KEY, *PIVOT_MEASURES)


def pivot_measures(unpivoted: DataFrame, labels: DataFrame, keep_null_keys: bool = False) -> DataFrame:
    """One row per file and business key with the five measures summed (see `pivot_cells`)."""
    return pivot_cells(dated_cells(unpivoted, labels), keep_null_keys)


def parse_ages(pivoted: DataFrame) -> DataFrame:
    """Every distinct customer age text of the pivoted rows, read as a whole number or NULL."""
    texts = pivoted.select(F.col("customer_age").alias("age_text")).distinct()
    return texts.withColumn("customer_age", whole_number_text_to_int("age_text"))


def missing_measures(validated: DataFrame, unpivoted: DataFrame) -> DataFrame:
    """Per accepted file, the expected measure names that never appear among its numeric cells."""
    expected = validated.where(F.col("accepted")).select(
        "sheet_id", F.explode(F.array(*[F.lit(m) for m in schema.MEASURES])).alias("measure")
    )
    seen = unpivoted.select("sheet_id", "measure").distinct()
    return expected.join(seen, ["sheet_id", "measure"], "left_anti")


def reshape_counts(
    lines: DataFrame,
    validated: DataFrame,
    unpivoted: DataFrame,
    labels: DataFrame,
    pivoted: DataFrame,
) -> DataFrame:
    """Per accepted file: week cells read, kept, dropped and undated, and pivoted rows out."""
    accepted = validated.where(F.col("accepted")).select("sheet_id")
    layouts = sheet_source.header_layouts(lines, validated).select("sheet_id", "week_positions")
    line_counts = (
        lines.where(F.col("line_no") > F.lit(sheet_source.HEADER_LINE))
        .groupBy("sheet_id")
        .agg(F.count(F.lit(1)).alias("_data_lines"))
    )
    # Cells are counted by label first, so only the counts are joined to the dates.
    dated = dated_cells(unpivoted.groupBy("sheet_id", "week_raw").agg(F.count(F.lit(1)).alias("_cells")), labels)
    kept = dated.groupBy("sheet_id").agg(
        F.sum("_cells").alias("cells_kept"),
        F.sum(F.when(F.col("week_start_date").isNull(), F.col("_cells"))).alias("bad_dates"),
    )
    rows_out = pivoted.groupBy("sheet_id").agg(F.count(F.lit(1)).alias("rows_out"))
    joined = (
        accepted.join(layouts, "sheet_id", "left")
        .join(line_counts, "sheet_id", "left")
        .join(kept, "sheet_id", "left")
        .join(rows_out, "sheet_id", "left")
    )
    cells_in = (F.coalesce(F.col("_data_lines"), F.lit(0)) * F.coalesce(F.col("week_positions"), F.lit(0))).cast("long")
    cells_kept = F.coalesce(F.col("cells_kept"), F.lit(0)).cast("long")
    return joined.select(
        "sheet_id",
        cells_in.alias("cells_in"),
        cells_kept.alias("cells_kept"),
        (cells_in - cells_kept).alias("cells_dropped"),
        F.coalesce(F.col("bad_dates"), F.lit(0)).cast("long").alias("bad_dates"),
        F.coalesce(F.col("rows_out"), F.lit(0)).cast("long").alias("rows_out"),
    )


def reshape_revenue_check(validated: DataFrame, unpivoted: DataFrame, pivoted: DataFrame) -> DataFrame:
    """Per accepted file: finite revenue in the cells, in the pivoted rows, and the difference."""
    accepted = validated.where(F.col("accepted")).select("sheet_id")
    in_cells = (
        unpivoted.where((F.col("measure") == F.lit("Revenue")) & is_finite("value"))
        .groupBy("sheet_id")
        .agg(exact_sum("value").alias("_cells"))
    )
    in_rows = pivoted.where(is_finite("revenue")).groupBy("sheet_id").agg(exact_sum("revenue").alias("_rows"))
    joined = accepted.join(in_cells, "sheet_id", "left").join(in_rows, "sheet_id", "left")
    cells, rows = F.coalesce("_cells", F.lit(0.0)), F.coalesce("_rows", F.lit(0.0))
    return joined.select(
        "sheet_id", cells.alias("revenue_cells"), rows.alias("revenue_pivoted"), (cells - rows).alias("revenue_dropped")
    )


def sheet_fact(pivoted: DataFrame) -> DataFrame:
    """Turn pivoted export rows into the 23-column fact layout.

    The age text is read as a whole number, non-finite sums become NULL, and
    the calendar, margin, age-band and geography columns are derived as for
    the weekly feed.
    """
    typed = pivoted.withColumn("customer_age", whole_number_text_to_int("customer_age"))
    return derive_fact(typed)
