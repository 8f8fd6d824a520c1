"""Where jobs put intermediate and output folders.

Jobs that write (CSV sinks, lineage cuts, streaming checkpoints) use the shared folder named
by the session's ``spark.checkpoint.dir``, which on a cluster is a distributed file system
path every executor can reach. Callers that pass explicit output paths bypass this.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder; raise if the session names none."""
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
        )
    return folder.rstrip("/")


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder path under the shared folder."""
    return f"{shared_dir(spark)}/cuewise/{name}-{uuid.uuid4().hex}"


def kept(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a new shared folder and read back, so that several later steps compute it once.

    A session that names no shared folder computes it again for each of them.
    """
    spark = df.sparkSession
    if not (spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()):
        return df
    path = fresh_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def _settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    before = {name: spark.conf.get(name) for name in values}
    try:
        for name, value in values.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def skip_unmatched(spark: SparkSession, bits: int = 1 << 23) -> AbstractContextManager[None]:
    """Let joins filter large rows by a Bloom filter of the other side's keys before they are shuffled.

    Spark does so by itself for inputs of 10 GB or more. It needs a condition on the other side.
    A filter of ``bits`` bits works well for up to a sixth as many keys.
    """
    return _settings(spark, {"spark.sql.optimizer.runtime.bloomFilter.applicationSideScanSizeThreshold": "0",
                             "spark.sql.optimizer.runtime.bloomFilter.creationSideThreshold": "1g",
                             "spark.sql.optimizer.runtime.bloomFilter.expectedNumItems": str(bits // 8),
                             "spark.sql.optimizer.runtime.bloomFilter.numBits": str(bits)})


def joined_as_dealt(spark: SparkSession) -> AbstractContextManager[None]:
    """Let a join on several columns use rows that both sides have dealt by one of them, without another shuffle."""
    return _settings(spark, {"spark.sql.requireAllClusterKeysForCoPartition": "false"})


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make DataFrame.checkpoint() write under the shared folder."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(f"{shared_dir(spark)}/cuewise/rdd-checkpoints")
