"""Read files uploaded by data loggers. Each has a header line followed by sensor lines of a single kind."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import regexp_extract, xxhash64

from plumeline.schemas import SENSOR_FILES


def read_sensor_files(spark: SparkSession, path: str) -> DataFrame:
    """Return one row per file from a Parquet table of uploads (`*.parquet`) or a directory of text files.

    For text files, `kind` is the file name prefix, as in `methane_17_20240220.tsv`. `file_id` is a hash of
    the path, so it does not depend on read order or on which other files are present.
    """
    if path.rstrip("/").endswith(".parquet"):
        return spark.read.schema(SENSOR_FILES).parquet(path)
    files = spark.read.schema("body string").text(
        path, wholetext=True, recursiveFileLookup=True
    )
    return files.select(
        xxhash64("_metadata.file_path").alias("file_id"),
        "_metadata.file_name",
        regexp_extract("_metadata.file_name", "^[a-z]*", 0).alias("kind"),
        "body",
    )
