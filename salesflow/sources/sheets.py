"""Wide weekly exports stored as lines of cells.

An export file arrives as one `sheets` row and its `sheet_lines`: line 0 is a
junk title, line 1 the header, and every later line one segment and measure
with its weekly values as text.  The functions here decide which files can
be read and give each data line its dimension values and week cells by label.

Scale: a file's header is joined to its data lines.  The header side has one
row per file, so it is broadcast when it is small; otherwise it is shuffled,
and a file holding a large share of all lines is spread over several tasks
by `lookup_join`'s salting.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesflow import schema
from salesflow.functions.numeric import WHITE_SPACE
from salesflow.operators.joins import lookup_join

HEADER_LINE = 1
#: Lines that one task turns into cells.
LINES_PER_TASK = 10_000
REASON_UNKNOWN_TYPE = "unknown file type"


def file_suffix(file_name: Column) -> Column:
    """Lower-cased text from the last '.' of the last '/'-separated part, or '' when there is none.

    A part with no '.' or only a leading one has no suffix.
    """
    part = F.element_at(F.split(file_name, "/"), -1)
    return F.lower(F.regexp_extract(part, r"(?s)^.+(\.[^.]*)$", 1))


def reader_for(file_name: Column) -> Column:
    """`csv` for `.csv` or no suffix, `excel` for `.xlsx` and `.xls`, otherwise `rejected`."""
    suffix = file_suffix(file_name)
    return (
        F.when(suffix.isin(".csv", ""), F.lit("csv"))
        .when(suffix.isin(".xlsx", ".xls"), F.lit("excel"))
        .otherwise(F.lit("rejected"))
    )


def headers(lines: DataFrame) -> DataFrame:
    """The header line of every file: `(sheet_id, header)`."""
    return (
        lines.where(F.col("line_no") == F.lit(HEADER_LINE))
        .select("sheet_id", F.col("cells").alias("header"))
        .dropDuplicates(["sheet_id"])
    )


def missing_dimensions(header: Column, required: Sequence[str] = schema.DIMENSION_HEADERS) -> Column:
    """Required names not found exactly among the header cells, in the required order."""
    names = F.array(*[F.lit(n) for n in required])
    return F.filter(names, lambda n: ~F.coalesce(F.array_contains(header, n), F.lit(False)))


def validate_sheets(sheets: DataFrame, lines: DataFrame) -> DataFrame:
    """Reader, missing dimension columns and acceptance of every export file."""
    checked = sheets.select("sheet_id", "file_name").join(headers(lines), "sheet_id", "left")
    reader = reader_for(F.col("file_name"))
    missing = missing_dimensions(F.col("header"))
    return checked.select(
        "sheet_id",
        reader.alias("reader"),
        missing.alias("missing_columns"),
        ((reader != F.lit("rejected")) & (F.size(missing) == F.lit(0))).alias("accepted"),
    )


def rejected_sheets(sheets: DataFrame, validated: DataFrame) -> DataFrame:
    """Files that cannot be ingested, with the reason.

    An unknown type wins over a `problem` on opening the file (if `validated`
    has that column), and that over missing columns.
    """
    problem = F.col("problem") if "problem" in validated.columns else F.lit(None).cast("string")
    reason = F.coalesce(
        F.when(F.col("reader") == F.lit("rejected"), F.lit(REASON_UNKNOWN_TYPE)),
        F.concat(F.lit("unreadable: "), problem),
        F.concat(F.lit("missing columns: "), F.array_join(F.col("missing_columns"), ", ")),
    )
    return (
        validated.where(~F.col("accepted"))
        .join(sheets.select("sheet_id", "file_name", "received_at"), "sheet_id")
        .select("sheet_id", "file_name", "received_at", reason.alias("reason"))
    )


def _plain_name(name: Column) -> Column:
    """A column name in lower case (A-Z only), without white space, hyphens and underscores."""
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(name, capitals + "-_" + WHITE_SPACE, capitals.lower())


def mend_headers(lines: DataFrame, validated: DataFrame) -> DataFrame:
    """Files that are not accepted, with the dimension names of their header mended.

    A missing name is mended if exactly one cell spells it, but for case,
    white space, hyphens and underscores.  `still_missing` lists the others,
    and `recovered` says whether the file can now be read.
    """
    refused = validated.where(~F.col("accepted")).select("sheet_id", "reader", "missing_columns")
    found = refused.join(headers(lines), "sheet_id", "left")

    def spellings(name: Column) -> Column:
        return F.size(F.filter("header", lambda cell: _plain_name(cell) == _plain_name(name)))

    mended = F.filter("missing_columns", lambda name: F.coalesce(spellings(name) == 1, F.lit(False)))
    found = found.withColumn("_mended", mended)

    def exact_name(cell: Column) -> Column:
        return F.coalesce(F.get(F.filter("_mended", lambda name: _plain_name(name) == _plain_name(cell)), F.lit(0)), cell)

    still_missing = F.array_except("missing_columns", "_mended")
    return found.select(
        "sheet_id",
        "reader",
        F.transform("header", exact_name).alias("header"),
        still_missing.alias("still_missing"),
        ((F.col("reader") != "rejected") & (F.size(still_missing) == 0)).alias("recovered"),
    )


def header_layouts(lines: DataFrame, validated: DataFrame) -> DataFrame:
    """Per accepted file: its header, each dimension's position, and the week label at each position.

    `_labels_at` lines up with the header: the label where the position is a
    week (not a dimension name, and the label's first position), else NULL.
    It is computed once per file, so the data lines need no per-line lookups.
    """
    accepted = validated.where(F.col("accepted")).select("sheet_id")
    h = headers(lines).join(accepted, "sheet_id", "left_semi")
    header = F.col("header")
    dims = F.array(*[F.lit(n) for n in schema.DIMENSION_HEADERS])
    n_week_positions = F.size(F.filter(header, lambda c: c.isNull() | ~F.array_contains(dims, c)))
    labels_at = F.transform(
        header,
        lambda label, i: F.when(
            label.isNotNull() & ~F.array_contains(dims, label) & (F.array_position(header, label) == i + 1), label
        ),
    )
    positions = {
        f"_pos_{schema.DIMENSION_COLUMNS[name]}": F.array_position(header, F.lit(name)).cast("int")
        for name in schema.DIMENSION_HEADERS
    }
    return h.select(
        "sheet_id",
        *[v.alias(k) for k, v in positions.items()],
        labels_at.alias("_labels_at"),
        n_week_positions.alias("week_positions"),
    )


def _spread(lines: DataFrame) -> DataFrame:
    """Hash-distribute line input that arrives in fewer partitions than its lines or the cluster's cores need.

    A line grows to a row for each week, so a task gets about `LINES_PER_TASK`
    of them, however many there are.  Lines are independent, so this only
    widens the per-line work; input already split into enough partitions is
    left as it is.
    """
    try:
        cores = lines.sparkSession.sparkContext.defaultParallelism
        partitions = lines.rdd.getNumPartitions()
    except Exception:
        # Sessions without direct access to the cluster's partitions keep the input as it is.
        return lines
    wanted = max(cores, -(-lines.count() // LINES_PER_TASK))
    if partitions >= wanted:
        return lines
    return lines.repartition(wanted, "sheet_id", "line_no")


def _cell(pos: Column) -> Column:
    return F.when(pos > F.lit(0), F.try_element_at(F.col("cells"), pos))


def data_lines(lines: DataFrame, layouts: DataFrame) -> DataFrame:
    """Data lines of accepted files joined to their file's layout, dimensions extracted."""
    body = _spread(lines.where(F.col("line_no") > F.lit(HEADER_LINE)))
    lookup = layouts.drop("week_positions")
    joined = lookup_join(body, lookup, ["sheet_id"], salt_by=["line_no"])
    dims = {col: _cell(F.col(f"_pos_{col}")) for col in schema.DIMENSION_COLUMNS.values()}
    return joined.select("sheet_id", "line_no", *[v.alias(k) for k, v in dims.items()], "cells", "_labels_at")


DIMENSION_OUTPUT = tuple(schema.DIMENSION_COLUMNS.values())


def _week_pairs(dl: DataFrame) -> DataFrame:
    """Explode each line into `(week_raw, cell)` pairs of non-NULL week cells."""
    pairs = F.arrays_zip(F.col("_labels_at").alias("week_raw"), F.col("cells").alias("cell"))
    exploded = dl.select("sheet_id", "line_no", *DIMENSION_OUTPUT, F.inline(pairs))
    return exploded.where(F.col("week_raw").isNotNull() & F.col("cell").isNotNull())


def promote_header(lines: DataFrame, validated: DataFrame) -> DataFrame:
    """One row per data line of an accepted file: dimensions as text and week cells by label.

    `week_cells` maps each non-dimension header label to the line's cell at
    that position, leaving out NULL cells and positions beyond the line; a
    label repeated in the header keeps its first position.
    """
    dl = data_lines(lines, header_layouts(lines, validated))
    pairs = F.arrays_zip(F.col("_labels_at").alias("key"), F.col("cells").alias("value"))
    present = F.filter(pairs, lambda e: e["key"].isNotNull() & e["value"].isNotNull())
    return dl.select("sheet_id", "line_no", *DIMENSION_OUTPUT, F.map_from_entries(present).alias("week_cells"))


def week_cells_long(lines: DataFrame, validated: DataFrame) -> DataFrame:
    """Every non-NULL week cell of the accepted files as a row, before number parsing.

    Columns: sheet_id, line_no, the seven dimension texts, week_raw and cell.
    Each line's cells are zipped with its file's labels by position, so no
    further join or shuffle is needed.
    """
    dl = data_lines(lines, header_layouts(lines, validated))
    return _week_pairs(dl).select("sheet_id", "line_no", *DIMENSION_OUTPUT, "week_raw", "cell")
