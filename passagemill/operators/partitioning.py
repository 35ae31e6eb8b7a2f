"""Repartitioning and task parallelism helpers."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_TASKS_PER_SLOT = 8
_MIN_TASK_BUDGET = 4096


def get_task_slots(spark: SparkSession) -> int:
    """Return the number of concurrent tasks needed to saturate the cluster."""
    return spark.sparkContext.defaultParallelism


def get_max_tasks(spark: SparkSession) -> int:
    """Return the task limit for a stage whose output size grows with its task count.

    The lower bound accounts for dynamic allocation, where executors start only once there is work.
    """
    return max(_TASKS_PER_SLOT * get_task_slots(spark), _MIN_TASK_BUDGET)


def ensure_parallelism(df: DataFrame) -> DataFrame:
    """Repartition a scan with too few input splits so expensive downstream work uses all cores.

    Large inputs are returned unchanged, as are streams, whose splits are not known in advance.
    Use only on scans and filtered scans: counting partitions after a shuffle would execute it.
    """
    n_slots = get_task_slots(df.sparkSession)
    if df.isStreaming or 2 * df.rdd.getNumPartitions() > n_slots:
        return df
    return df.repartition(n_slots)


def repartition_for_inference(df: DataFrame, *partition_cols: Column) -> DataFrame:
    """Repartition to a fixed partition count, by ``partition_cols`` if given or else round-robin.

    Adaptive query execution coalesces shuffle partitions by size, so it would assign a small but
    compute-heavy table of prompts to a single task.
    """
    spark = df.sparkSession
    n_partitions = max(
        get_task_slots(spark), int(spark.conf.get("spark.sql.shuffle.partitions"))
    )
    return df.repartition(n_partitions, *partition_cols)


def rebalance(df: DataFrame, n_writers: int) -> DataFrame:
    """Repartition round-robin across ``n_writers`` and add the partition ID as ``writer_no``."""
    return df.repartition(n_writers).withColumn("writer_no", F.spark_partition_id())
