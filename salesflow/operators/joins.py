"""Join helpers that keep broadcasts bounded and spread hot keys.

* `bounded_broadcast` broadcasts a side only after checking that it holds at
  most a given number of rows and of bytes (at most that many rows + 1 are read).
* `lookup_join` joins a large table to a lookup table with one row per key.
  A small lookup is broadcast.  A large one is shuffled, and keys that hold
  a large share of the big side's rows are salted: their big-side rows are
  spread over several buckets and their lookup row is copied to each bucket,
  so no single task receives a hot key's rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_MAX_BROADCAST_ROWS = 20_000
#: Rows may hold long texts and arrays, so their size as text is bounded too.
MAX_BROADCAST_BYTES = 100_000_000


def fits_broadcast(df: DataFrame, max_rows: int = DEFAULT_MAX_BROADCAST_ROWS, max_bytes: int = MAX_BROADCAST_BYTES) -> bool:
    """True when `df` has at most `max_rows` rows and `max_bytes` bytes; reads no more than `max_rows + 1` rows."""
    size = F.octet_length(F.to_json(F.struct(*[F.col(f"`{name}`") for name in df.columns]))).cast("long")
    rows, held = df.limit(max_rows + 1).agg(F.count(F.lit(1)), F.coalesce(F.sum(size), F.lit(0))).first()
    return rows <= max_rows and held <= max_bytes


def bounded_broadcast(df: DataFrame, max_rows: int = DEFAULT_MAX_BROADCAST_ROWS) -> DataFrame:
    """`broadcast(df)` when it is small enough (see `fits_broadcast`), else `df` unchanged."""
    return F.broadcast(df) if fits_broadcast(df, max_rows) else df


def lookup_join(
    big: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    salt_by: Sequence[str] = (),
    max_broadcast_rows: int = DEFAULT_MAX_BROADCAST_ROWS,
    hot_share: float = 0.001,
) -> DataFrame:
    """Join `big` to `lookup` (unique on `keys`) with a bounded broadcast or a salted shuffle.

    `salt_by` names big-side columns whose hash picks a row's bucket; it must
    be deterministic so a recomputed task sends each row to the same bucket.
    A key is hot when it holds more than `hot_share` of the big side's rows;
    there are at most `1 / hot_share` such keys, so their list is broadcast.
    """
    keys = list(keys)
    if how not in ("inner", "left"):
        raise ValueError("lookup_join supports inner and left joins")
    if fits_broadcast(lookup, max_broadcast_rows):
        return big.join(F.broadcast(lookup), keys, how)

    key_counts = big.groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows"))
    # Each salted bucket of a hot key gets about `hot_share` of all rows.
    bucket_rows = key_counts.agg(F.sum("_rows").alias("_total")).scalar() * F.lit(hot_share)
    hot = key_counts.where(F.col("_rows") > bucket_rows).select(
        *keys, F.ceil(F.col("_rows") / bucket_rows).cast("int").alias("_salts")
    )
    hot = F.broadcast(hot)
    salt_cols = [F.col(c) for c in (salt_by or big.columns)]
    salted_big = big.join(hot, keys, "left").withColumn(
        "_salt",
        F.when(F.col("_salts").isNull(), F.lit(0)).otherwise(
            F.pmod(F.xxhash64(*salt_cols), F.col("_salts")).cast("int")
        ),
    ).drop("_salts")
    salted_lookup = lookup.join(hot, keys, "left").withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), F.coalesce(F.col("_salts"), F.lit(1)) - 1))
    ).drop("_salts")
    return salted_big.join(salted_lookup, keys + ["_salt"], how).drop("_salt")
