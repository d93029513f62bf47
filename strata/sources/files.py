"""Landing folders: headered CSV (and JSON lines / Parquet) read with explicit schemas.

The CSV dialect is RFC 4180 with doubled quotes, UTF-8, values kept exactly
as written (no whitespace trimming), ISO dates and microsecond ISO
timestamps with an offset.  A NULL is an empty unquoted field and an empty
string is ``""``, so both survive a round trip.  Explicit schemas keep text
keys such as account numbers and zip codes as text, leading zeros included,
and spare the second scan that inference costs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

# Options for writing landing CSV files.
CSV_WRITE_OPTIONS = {
    "header": "true", "quote": '"', "escape": '"', "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": TIMESTAMP_FORMAT, "dateFormat": "yyyy-MM-dd", "emptyValue": '""',
}

# Options for reading them: an unquoted empty field is NULL (the NULL marker
# below stands for "empty and unquoted"), a quoted empty field is ''.
CSV_READ_OPTIONS = {
    "header": "true", "quote": '"', "escape": '"', "encoding": "UTF-8", "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": TIMESTAMP_FORMAT, "dateFormat": "yyyy-MM-dd",
    "nullValue": "\u0001", "emptyValue": "", "mode": "FAILFAST",
}

LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def list_in_few_tasks(spark: SparkSession) -> None:
    """Let Spark list folders in a few tasks per core instead of one task per folder.

    Landing folders hold thousands of small folders, and starting a task for
    each costs more than listing it.  A session's own setting stays.
    """
    if spark.conf.get(LISTING_TASKS, None) is None:
        spark.conf.set(LISTING_TASKS, str(4 * spark.sparkContext.defaultParallelism))


def read_csv_folder(spark: SparkSession, folder: str, schema: T.StructType,
                    recursive: bool = True) -> DataFrame:
    """Every headered CSV file under ``folder``, read with ``schema``."""
    list_in_few_tasks(spark)
    reader = spark.read.options(**CSV_READ_OPTIONS).schema(schema)
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    return reader.csv(folder)


def read_csv_inferred(spark: SparkSession, folder: str) -> DataFrame:
    """Every CSV file under ``folder`` with types inferred from the data.

    Inference costs a second pass over the files and turns digit-only text
    such as zip codes into numbers (dropping leading zeros); the pipelines
    use explicit schemas instead.
    """
    return (spark.read.options(**CSV_READ_OPTIONS).option("inferSchema", "true")
            .option("recursiveFileLookup", "true").csv(folder))


def read_csv_paths(spark: SparkSession, paths: list[str], schema: T.StructType) -> DataFrame:
    """The given headered CSV files, read with ``schema``."""
    list_in_few_tasks(spark)
    return spark.read.options(**CSV_READ_OPTIONS).schema(schema).csv(paths)


def stream_csv_folder(spark: SparkSession, folder: str, schema: T.StructType,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """New CSV files landing under ``folder`` as a stream (schema given up front)."""
    list_in_few_tasks(spark)
    reader = (spark.readStream.options(**CSV_READ_OPTIONS).schema(schema)
              .option("recursiveFileLookup", "true"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.csv(folder)


def with_file_name(df: DataFrame, column: str = "file_name") -> DataFrame:
    """Tag each row with the base name of the file it was read from."""
    return df.withColumn(column, F.col("_metadata.file_name"))


def with_file_path(df: DataFrame, column: str = "source_path") -> DataFrame:
    """Tag each row with the full path of the file it was read from."""
    return df.withColumn(column, F.col("_metadata.file_path"))


def read_format(spark: SparkSession, fmt: str, folder: str, schema: T.StructType) -> DataFrame:
    """A landing folder in ``csv``, ``json`` (JSON lines) or ``parquet``, with one schema."""
    if fmt == "csv":
        return read_csv_folder(spark, folder, schema)
    if fmt == "json":
        return spark.read.schema(schema).option("timestampFormat", TIMESTAMP_FORMAT).json(folder)
    if fmt == "parquet":
        return spark.read.schema(schema).parquet(folder)
    raise ValueError(f"unsupported format {fmt}")


def stream_format(spark: SparkSession, fmt: str, folder: str, schema: T.StructType,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """A landing folder in any supported format, as a stream."""
    if fmt == "csv":
        return stream_csv_folder(spark, folder, schema, max_files_per_trigger)
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.format(fmt).load(folder)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists (a metadata call on the driver)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def is_data_file_name(name: str) -> bool:
    """Hidden files and names starting with '_' or '.' are not data files."""
    return not name.startswith(("_", "."))


def folder_status(spark: SparkSession, folder: str) -> str:
    """OK when ``folder`` holds at least one data file, EMPTY when none, MISSING when absent.

    Walks plain directory listings and stops at the first data file, so a
    pre-flight check stays cheap however many files a folder holds.
    """
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(folder)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(root):
        return "MISSING"
    pending = [root]
    while pending:
        entries = fs.listStatus(pending.pop())
        for entry in entries:
            if not is_data_file_name(entry.getPath().getName()):
                continue
            if entry.isFile():
                return "OK"
            pending.append(entry.getPath())
    return "EMPTY"
