"""Readers for input tables."""

from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, count, xxhash64
from pyspark.sql.types import StructType

from cardsift.errors import ConfigError
from cardsift.sources.csv_files import read_csv
from cardsift.sources.layers import read_layer


def table_path(data_dir: str, table_name: str) -> str:
    return f"{data_dir}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, table_name))


def read_source(
    spark: SparkSession, source: str, schema: StructType | str | None = None
) -> DataFrame:
    """Read a source as CSV if it ends in ``.csv``, otherwise as a versioned table, Parquet directory or catalog table."""
    return (
        read_csv(spark, source, schema)
        if source.lower().endswith(".csv")
        else read_layer(spark, source)
    )


def get_source_fingerprint(spark: SparkSession, source: str) -> list:
    """Return the source's name, file count and a hash of file paths, sizes and modification times, for change detection."""
    # A placeholder schema is enough to list the files and avoids a schema inference pass.
    paths = [
        unquote(uri) for uri in read_source(spark, source, "line string").inputFiles()
    ]
    if not paths:
        raise ConfigError(
            f"{source} has no files by which to notice a change; name the batch with a batch id"
        )
    files_df = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(paths)
    )
    return [
        source,
        *files_df.agg(
            count("*"), bit_xor(xxhash64("path", "length", "modificationTime"))
        ).first(),
    ]
