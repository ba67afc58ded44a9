"""Readers for the input tables and layered storage.

Paths are URIs (local folders and object stores share one code path). All
readers are lazy: they return DataFrames and run nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.sources.schemas import EVENT_SCHEMA, RAW_LINE_SCHEMA

# Spark's built-in Avro file format, addressed by class name so it resolves
# wherever the Avro module is on the classpath.
AVRO = "org.apache.spark.sql.avro.AvroFileFormat"


def table_path(root: str, name: str, ext: str = "parquet") -> str:
    return f"{root.rstrip('/')}/{name}.{ext}"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A named Parquet table ``<root>/<name>.parquet``."""
    return spark.read.parquet(table_path(root, name))


def load_table(spark: SparkSession, path: str, name: str | None = None,
               fmt: str = "parquet", **options: str) -> DataFrame:
    """Load any Spark format; with ``name``, also register it as a temp view."""
    df = spark.read.format(fmt).options(**options).load(path)
    if name:
        df.createOrReplaceTempView(name)
    return df


def scan_lines(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Raw invoice lines with the declared export schema (text, LineNo int)."""
    reader = spark.read.schema(RAW_LINE_SCHEMA)
    if fmt == "csv":
        return reader.option("header", "true").csv(path)
    return reader.format(fmt).load(path).select(*RAW_LINE_SCHEMA.fieldNames())


def scan_events(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Invoice events (bronze schema) from files."""
    df = spark.read.format(fmt).load(path)
    return df.select(*[F.col(f.name).cast(f.dataType) for f in EVENT_SCHEMA.fields])


def list_tables(spark: SparkSession, root: str) -> list[str]:
    """Names of the table folders directly under ``root`` (all pages of the listing)."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(root)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hadoop_path):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(hadoop_path)
                  if s.isDirectory() and not s.getPath().getName().startswith(("_", ".")))


def load_layer(spark: SparkSession, root: str, layer: str = "silver", version: str = "v1",
               names: list[str] | None = None, views: bool = False) -> dict[str, DataFrame]:
    """Every table (or the named ones) of a layer, found as ``<root>/<layer>/<table>/<version>``.

    With ``views`` each is also registered under its name, for SQL.
    """
    base = f"{root.rstrip('/')}/{layer}"
    wanted = names if names is not None else list_tables(spark, base)
    return {n: load_table(spark, f"{base}/{n}/{version}", n if views else None) for n in wanted}
