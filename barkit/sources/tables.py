"""Writing and reading bar tables as CSV and Parquet folders."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

PARQUET_CODECS = ["snappy", "gzip", "zstd"]


def write_csv(df: DataFrame, path: str) -> str:
    """A CSV folder with a header line; nulls are empty fields, spaces inside values are kept."""
    (
        df.write.option("header", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
    return path


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a CSV folder with a header, finding each column by its header name.

    Fields are read as text and cast to the declared type, so the columns of
    the files may come in any order; a value that does not parse is an error,
    and so is a declared column that the files lack.
    """
    raw = (
        spark.read.option("header", True)
        .option("inferSchema", False)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
    if not raw.columns:  # a table without rows may have been written without a header
        return spark.createDataFrame([], schema)
    return raw.select(*[F.col(f"`{f.name}`").cast(f.dataType).alias(f.name) for f in schema.fields])


def write_parquet(df: DataFrame, path: str, compression: str = "snappy") -> str:
    df.write.option("compression", compression).parquet(path)
    return path


def read_parquet(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(path)


def read_optional(spark: SparkSession, path: str, schema: T.StructType, fmt: str = "parquet") -> DataFrame:
    """Read a stored table, or an empty table with ``schema`` when nothing exists at ``path``.

    Only a missing path gives the empty table; any other failure is raised.
    """
    try:
        if fmt == "csv":
            df = read_csv(spark, path, schema)
        else:
            df = spark.read.schema(schema).format(fmt).load(path)
        df.schema  # resolves the path now, so a missing one fails here
        return df
    except AnalysisException as exc:
        if (exc.getCondition() or "") == "PATH_NOT_FOUND":
            return spark.createDataFrame([], schema)
        raise


def stored_bytes(spark: SparkSession, path: str) -> DataFrame:
    """One row: the total length in bytes of the data files (part-*) below ``path``.

    File lengths come from the file listing; no file content is read.
    """
    return (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "part-*")
        .option("recursiveFileLookup", "true")
        .load(path)
        .agg(F.coalesce(F.sum("length"), F.lit(0).cast("long")).alias("bytes"))
    )
