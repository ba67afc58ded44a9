"""Writers for the bronze, silver and gold layers.

Every writer replaces whole tables or partitions, so a rerun over the same
input leaves the same files' contents; nothing appends blindly.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from tillroll.session import run_dir
from tillroll.sources.schemas import EVENT_COLUMNS, EVENT_SCHEMA
from tillroll.sources.tables import AVRO

# Records per bronze file, as the landing sink rolls its files.
BRONZE_RECORDS_PER_FILE = 3000


def silver_path(root: str, table: str, version: str = "v1") -> str:
    return f"{root.rstrip('/')}/silver/{table}/{version}"


def gold_path(root: str, domain: str, table: str) -> str:
    return f"{root.rstrip('/')}/gold/{domain}/{table}"


def write_silver(df: DataFrame, root: str, table: str, version: str = "v1") -> str:
    """Overwrite an unpartitioned, versioned Parquet table; returns its path."""
    path = silver_path(root, table, version)
    df.write.mode("overwrite").parquet(path)
    return path


def read_silver(spark: SparkSession, root: str, table: str, version: str = "v1") -> DataFrame:
    return spark.read.parquet(silver_path(root, table, version))


# CSV that gives back every text: quotes doubled, line breaks and blanks kept.
CSV_OPTIONS = {"header": "true", "escape": '"', "multiLine": "true",
               "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
               "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}


def write_csv(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)


def write_gold(df: DataFrame, root: str, domain: str, table: str) -> DataFrame:
    """Overwrite a CSV table with a header row; returns it as read back."""
    write_csv(df, gold_path(root, domain, table))
    return read_gold(df, root, domain, table)


def read_gold(like: DataFrame, root: str, domain: str, table: str) -> DataFrame:
    """A stored CSV table with the columns and types of ``like``."""
    # Nothing between two commas is NULL, two quotes are an empty text. The reader tells them
    # apart if NULL has a name of its own, which the files never hold.
    reader = like.sparkSession.read.schema(like.schema).options(**CSV_OPTIONS, nullValue="\0")
    return reader.csv(gold_path(root, domain, table))


def replace_tables(root: str, tables: dict[str, DataFrame],
                   write: Callable[[DataFrame, str], None]) -> None:
    """Write tables (by their path under ``root``) to a new folder, then move them all in place.

    If writing fails or stops, the old tables are whole and still in place. New tables may read
    the ones they replace. Replaced tables move to ``<root>/replaced/<run>``, from where they
    can be restored; nothing is deleted.
    """
    spark = next(iter(tables.values())).sparkSession
    run, root = uuid.uuid4().hex, root.rstrip("/")
    for path, df in tables.items():
        write(df, f"{root}/incoming/{run}/{path}")
    to_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    files = to_path(root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def move(source: str, target: str) -> None:
        files.mkdirs(to_path(target).getParent())
        if not files.rename(to_path(source), to_path(target)):
            raise OSError(f"could not move {source} to {target}")

    for path in tables:
        if files.exists(to_path(f"{root}/{path}")):
            move(f"{root}/{path}", f"{root}/replaced/{run}/{path}")
        move(f"{root}/incoming/{run}/{path}", f"{root}/{path}")


def with_year(events: DataFrame) -> DataFrame:
    """Add ``year``, the calendar year of InvoiceDate in UTC, for partitioning."""
    return events.withColumn("year", F.year("InvoiceDate").cast("int"))


def write_bronze(events: DataFrame, path: str, fmt: str = "parquet",
                 records_per_file: int = BRONZE_RECORDS_PER_FILE) -> str:
    """Overwrite bronze events partitioned by event-time year.

    ``fmt`` is ``parquet`` (column pruning, predicate pushdown) or ``avro``.
    """
    out = with_year(events.select(*EVENT_COLUMNS))
    # No repartition: each task writes its own rows per year, so a busy year is
    # spread over all tasks and no extra shuffle or sampling pass is needed;
    # maxRecordsPerFile bounds every file.
    writer = (out.write.mode("overwrite").partitionBy("year")
              .option("maxRecordsPerFile", records_per_file))
    writer.format(AVRO if fmt == "avro" else fmt).save(path)
    return path


def read_bronze(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Bronze events with their ``year`` partition column."""
    schema = StructType([*EVENT_SCHEMA.fields, StructField("year", IntegerType())])
    return spark.read.schema(schema).format(AVRO if fmt == "avro" else fmt).load(path)


def files_per_batch(spark: SparkSession, batches: int = 8) -> int:
    """Files of one micro-batch when a table is replayed in about ``batches`` of them.

    There are as many files as shuffle partitions, so a task never writes or reads more than
    that share of the table.
    """
    return max(1, int(spark.conf.get("spark.sql.shuffle.partitions")) // batches)


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write a step of a longer job to the shared folder and return it as read back.

    Unlike a checkpoint, the files carry no filters or estimates of the earlier steps, which
    would make planning slower with every pass of a loop.
    """
    path = run_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
