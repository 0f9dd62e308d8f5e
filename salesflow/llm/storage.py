"""Intermediate tables that several later steps read."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from salesflow.session import checkpoint_root


def written(df: DataFrame, name: str) -> DataFrame:
    """Write `df` once as Parquet in the shared checkpoint folder and read it back.

    Later steps start from the files, so a lost executor repeats only its own
    part of the read, and columns are pruned as for any table.
    """
    path = f"{checkpoint_root(df.sparkSession).rstrip('/')}/llm-{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
