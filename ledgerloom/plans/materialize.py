"""Cutting lineage at the points a load reuses many times or must not recompute."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from ledgerloom.session import checkpoint_root


def materialize(df: DataFrame) -> DataFrame:
    """``df`` written once as a Parquet table in the session's shared checkpoint folder and
    read back.

    Used for results that later writes must not change (a load's decisions are taken
    against the store as it was before the load wrote anything) and for results that feed
    many outputs. Unlike an eager ``checkpoint()``, which computes its input twice, this
    computes it once; unlike a cache, it survives the loss of executors.
    """
    spark = df.sparkSession
    path = f"{checkpoint_root(spark)}/ledgerloom-stage/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
