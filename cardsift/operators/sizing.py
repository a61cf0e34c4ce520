"""Partition sizing based on the Spark session configuration."""

from pyspark.sql import DataFrame, SparkSession


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def coalesce_for_sketch(df: DataFrame) -> DataFrame:
    """Cap the partition count based on cluster parallelism, without a shuffle.

    A sketch aggregate merges one sketch per partition in a single task, whose work must not grow with the table.
    """
    spark = df.sparkSession
    return df.coalesce(
        max(get_shuffle_partitions(spark), 2 * spark.sparkContext.defaultParallelism)
    )
