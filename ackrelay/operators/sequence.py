"""Numbering rows within a key in a given order, without sending a whole key to one task.

A window partitioned by the key would put every row of a busy key (a machine that
most requests target) into one task. Instead the rows are range-partitioned on
(key, order...), so one key's rows may span several partitions; each partition
numbers its rows per key locally, and a small table of per-(partition, key) counts
supplies the offset of each partition's first row. The range boundaries come from
sampling, so the partitioned frame is checkpointed before partition ids are read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def number_within_key(df: DataFrame, key: str, order: list[str], name: str = "seq",
                      partitions: int | None = None) -> DataFrame:
    """Add ``name``: 1, 2, ... per ``key`` in ``order`` (ascending; the order must be total)."""
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (df.repartitionByRange(n, key, *order)
              .withColumn("_pid", F.spark_partition_id())
              .checkpoint(eager=True))
    local = ranged.withColumn(
        "_local", F.row_number().over(Window.partitionBy("_pid", key).orderBy(*order)))
    counts = ranged.groupBy("_pid", key).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(key).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", key, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_base"))
    return (local.join(offsets, ["_pid", key])
            .withColumn(name, (F.col("_base") + F.col("_local")).cast("long"))
            .drop("_pid", "_local", "_base"))
