"""Labels that people write in several ways, which split one group over several report rows."""

from __future__ import annotations

import unicodedata

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesflow.functions import exact_parts, exact_value, sum_parts
from salesflow.functions.numeric import WHITE_SPACE

LABEL_COLUMNS = ("customer_gender", "product_category", "sub_category", "state", "country")
#: A label this many edits from a scope label is taken for a misspelling of it.
MAX_EDITS = 2


@F.arrow_udf(T.StringType())
def same_label_key(written: pa.Array) -> pa.Array:
    """One text for all spellings of a label: accents composed, outer white space removed, lower case."""
    texts = written.to_pylist()
    return pa.array([None if t is None else unicodedata.normalize("NFC", t).strip(WHITE_SPACE).lower() for t in texts], pa.string())


def split_labels(staged: DataFrame, columns: tuple[str, ...] = LABEL_COLUMNS) -> DataFrame:
    """Every written form of labels that `columns` hold in two or more forms, with the commonest form.

    Rows are first counted per combination of all labels, so only distinct
    combinations are split into columns, and only distinct texts normalised.
    """
    combined = staged.groupBy(*columns).agg(F.count(F.lit(1)).alias("n"), exact_parts("revenue").alias("r"))
    labels = F.inline(F.array(*[F.struct(F.lit(name).alias("column_name"), F.col(name).alias("written")) for name in columns]))
    counted = (
        combined.select("n", "r", labels)
        .where("written is not null")
        .groupBy("column_name", "written")
        .agg(
            F.sum("n").alias("row_count"),
            exact_value(sum_parts("r")).alias("total_revenue"),
        )
    )
    label = Window.partitionBy("column_name", "_key")
    common = label.orderBy(F.desc("row_count"), "written").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    forms = counted.withColumn("_key", same_label_key("written")).withColumns(
        {"_forms": F.count(F.lit(1)).over(label), "commonest": F.first("written").over(common)}
    )
    return forms.where("_forms > 1").select("column_name", "written", "row_count", "total_revenue", "commonest")


def without_letters(text: Column, most: int = MAX_EDITS) -> Column:
    """`text` and all texts left when up to `most` of its characters are deleted."""
    found = F.array(text)
    for _ in range(most):
        shorter = F.flatten(
            F.transform(
                found,
                lambda t: F.transform(
                    F.sequence(F.lit(1), F.greatest(F.length(t), F.lit(1))),
                    lambda k: F.concat(F.substring(t, F.lit(1), k - 1), F.substring(t, k + 1, F.length(t))),
                ),
            )
        )
        found = F.array_distinct(F.concat(found, shorter))
    return found


def _plain(label: str) -> Column:
    return F.btrim(F.lower(label), F.lit(WHITE_SPACE))


def misspelt_scope_labels(rows: DataFrame, scope: DataFrame) -> DataFrame:
    """Sub-categories of `rows` that are not in scope but within `MAX_EDITS` edits of a scope label.

    Two texts that few edits apart share a text that both become by deleting
    as many letters.  Joining on those finds all candidates without comparing
    every label with every other; the edits are then counted.  Case and outer
    white space don't count.
    """
    allowed = scope.where("sub_category is not null").select(F.col("sub_category").alias("meant")).distinct()
    scope_keys = allowed.withColumn("_meant", _plain("meant"))
    longest = scope_keys.agg(F.coalesce(F.max(F.length("_meant")), F.lit(0))).first()[0]
    written = (
        rows.where("sub_category is not null")
        .groupBy(F.col("sub_category").alias("written"))
        .agg(F.count(F.lit(1)).alias("row_count"), exact_value(exact_parts("revenue")).alias("revenue_lost"))
        .join(allowed, F.col("written") == F.col("meant"), "left_anti")
        .withColumn("_written", _plain("written"))
        .where(F.length("_written") <= longest + MAX_EDITS)
    )
    pairs = (
        written.withColumn("_left", F.explode(without_letters(F.col("_written"))))
        .join(scope_keys.withColumn("_left", F.explode(without_letters(F.col("_meant")))), "_left")
        .select("written", "row_count", "revenue_lost", "meant", F.levenshtein("_written", "_meant").alias("edits"))
        .where(F.col("edits") <= MAX_EDITS)
    )
    nearest = F.min(F.struct("edits", "meant")).alias("best")
    best = pairs.groupBy("written", "row_count", "revenue_lost").agg(nearest)
    return best.select("written", "best.meant", "best.edits", "row_count", "revenue_lost")
