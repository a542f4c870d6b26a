"""Intermediate tables in the cluster's shared checkpoint directory.

Data written here survives executor loss, so it can truncate the lineage of long or reused plans.
"""

from __future__ import annotations

import re
import tempfile
import uuid
from functools import cache
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession


def get_scratch_root(spark: SparkSession) -> str:
    """The folder in ``spark.checkpoint.dir``. Only a local session may do without that setting."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not re.fullmatch(r"local(\[.*])?", sc.master):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach"
        )
    return _get_local_temp_dir()


@cache
def _get_local_temp_dir() -> str:
    return Path(tempfile.mkdtemp(prefix="duesbook-")).as_uri()


def new_scratch_path(spark: SparkSession) -> str:
    """A new, unused path below ``spark.checkpoint.dir``, grouped by application."""
    app_id = spark.sparkContext.applicationId
    return f"{get_scratch_root(spark).rstrip('/')}/duesbook-{app_id}/{uuid.uuid4().hex}"


def materialize(df: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write a DataFrame to a scratch table and read it back, using ``spark`` if given.

    Unlike a checkpoint, Parquet gives the optimizer accurate size statistics and supports pruning.
    """
    spark = spark or df.sparkSession
    path = new_scratch_path(spark)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
