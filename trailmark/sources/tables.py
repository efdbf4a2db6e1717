"""Files and catalog tables: landing raw files, external tables over them, session tables.

External tables leave their files in place: dropping one removes only the catalog entry. Managed
session tables are written through the catalog, so later reads get the declared schema (no
partition-value type inference, so user ids such as ``007`` or ``u1 `` keep their exact text) and
partition pruning.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailmark.functions.time import LOG_TIME_PATTERN, LOG_TIME_REGEX, UTC_PARSE_PATTERN


def _quote(identifier: str) -> str:
    return "`" + identifier.replace("`", "``") + "`"


def _literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Raw text files as one row per line: ``src_file`` and ``line``, unchanged (a trailing
    carriage return stays part of the line)."""
    return (spark.read.option("lineSep", "\n").text(path)
            .select(F.col("_metadata.file_path").alias("src_file"), F.col("value").alias("line")))


def land_lines(lines: DataFrame, line_col: str, path: str) -> None:
    """Write each line, unchanged, as one line of plain text files under ``path``.

    Fails if ``path`` exists, so a landing is never silently mixed with an older one.
    """
    lines.select(F.col(line_col).alias("value")).write.mode("errorifexists").text(path)


def register_external_text_table(spark: SparkSession, table: str, path: str) -> DataFrame:
    """Declare a headerless comma-separated table of ``click_ts`` and ``user_id`` over the files at ``path``
    without copying them, and return it read by name.

    One row per line that isn't empty once a trailing carriage return is dropped. Double quotes around a field
    are removed, and further fields are ignored. A time must have the form ``2024-01-05T10:15:00Z`` exactly and
    is read as UTC; anything else is null. A missing or empty user is null. Spark's own comma-separated source
    is more lenient with times and skips lines of spaces, so the catalog holds an external table of raw lines,
    ``<table>_lines``, and a view that parses them."""
    lines = _quote(f"{table}_lines")
    spark.sql(f"CREATE TABLE IF NOT EXISTS {lines} (value STRING) USING text OPTIONS (lineSep '\\n') "
              f"LOCATION {_literal(path)}")
    spark.sql(f"""
        CREATE VIEW IF NOT EXISTS {_quote(table)} AS
        SELECT CASE WHEN get(fields, 0) RLIKE r'{LOG_TIME_REGEX}'
                    THEN try_to_timestamp(get(fields, 0), {_literal(UTC_PARSE_PATTERN)}) END AS click_ts,
               nullif(get(fields, 1), '') AS user_id
        FROM (SELECT regexp_replace(value, r'\r$', '') AS line FROM {lines}),
             LATERAL (SELECT transform(split(line, ',', -1), x -> regexp_replace(x, r'^"(.*)"$', '$1')) AS fields)
        WHERE line <> ''""")
    return spark.table(table)


def write_orc(df: DataFrame, path: str) -> None:
    """Write ``df`` as ORC files under a new folder."""
    df.write.mode("errorifexists").orc(path)


def register_external_table(spark: SparkSession, table: str, path: str,
                            source: str = "orc") -> DataFrame:
    """Register existing files of a self-describing format as an external table; read by name."""
    spark.catalog.createTable(table, path=path, source=source)
    return spark.table(table)


def drop_table(spark: SparkSession, table: str) -> None:
    """Drop a catalog entry, with the raw lines behind a text table. For an external table the files stay where they are."""
    if spark.catalog.tableExists(table) and spark.catalog.getTable(table).tableType == "VIEW":
        spark.sql(f"DROP VIEW {_quote(table)}")
        table = f"{table}_lines"
    spark.sql(f"DROP TABLE IF EXISTS {_quote(table)}")


def read_delimited_with_header(spark: SparkSession, path: str,
                               time_format: str = LOG_TIME_PATTERN,
                               empty_as_null: bool = True) -> DataFrame:
    """Read comma-separated files that start with a header line, inferring column types and
    parsing times in ``time_format`` as UTC. An empty field reads as null, quoted (``""``) or
    not, unless ``empty_as_null`` is false."""
    df = (spark.read.option("header", "true").option("inferSchema", "true")
          .option("timestampFormat", time_format).option("timeZone", "UTC")
          .option("mode", "PERMISSIVE").csv(path))
    if not empty_as_null:
        return df
    cols = [(f, F.col(_quote(f.name))) for f in df.schema.fields]
    return df.select(*[F.when(c != "", c).alias(f.name) if f.dataType.simpleString() == "string"
                       else c for f, c in cols])


def write_parquet(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write Parquet files; by default refuse to touch an existing folder."""
    df.write.mode(mode).parquet(path)


def create_partitioned_table(spark: SparkSession, table: str, schema: str,
                             partition_cols: Sequence[str], fmt: str = "parquet") -> None:
    """Create a managed table partitioned by ``partition_cols`` if it does not exist yet."""
    parts = ", ".join(_quote(c) for c in partition_cols)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {_quote(table)} ({schema}) USING {fmt} "
              f"PARTITIONED BY ({parts})")


def clustered(df: DataFrame, partition_cols: Sequence[str],
              extra: Sequence[str] = ()) -> DataFrame:
    """Cluster rows by the partition columns (plus ``extra`` keys) before a partitioned write.

    The ``rebalance`` hint lets adaptive execution size the write tasks at run time: small
    partition values are packed together (few files), and a value too large for one task, such
    as a hot user, is split across several tasks instead of landing in a single one. The
    session's shuffle partition count is passed as the target, so that many small partition
    values (one folder per user) are still written by parallel tasks.
    """
    target = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.hint("rebalance", target, *[F.col(c) for c in list(partition_cols) + list(extra)])


#: For writes into many folders, whose time goes by the folder and not by the byte. On a local or mounted disk
#: Hadoop starts a process to set the permissions of every file, and another one for a file of checksums beside it;
#: Parquet pages have checksums of their own. Other file systems are not affected. The last setting lets small
#: tables, too, be written by as many tasks as there are cores.
MANY_FOLDERS = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "16k",
}


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Session settings for a while; afterwards they are as before."""
    before = {key: spark.conf.get(key, None) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def append_partitioned(df: DataFrame, table: str, partition_cols: Sequence[str]) -> None:
    """Append rows to a partitioned catalog table (by column name)."""
    with settings(df.sparkSession, MANY_FOLDERS):
        (clustered(df, partition_cols).write.mode("append")
         .partitionBy(*partition_cols).saveAsTable(table))


def overwrite_table(df: DataFrame, table: str, partition_cols: Sequence[str] = ()) -> None:
    """Replace a catalog table's contents (creating it if needed)."""
    if partition_cols:
        with settings(df.sparkSession, MANY_FOLDERS):
            (clustered(df, partition_cols).write.mode("overwrite")
             .partitionBy(*partition_cols).saveAsTable(table))
    else:
        df.write.mode("overwrite").saveAsTable(table)


def overwrite_partitions(df: DataFrame, table: str) -> None:
    """Replace only the partitions of a partitioned catalog table that ``df`` has rows for; all
    other partitions stay as they are."""
    spark = df.sparkSession
    key = "spark.sql.sources.partitionOverwriteMode"
    before = spark.conf.get(key)
    spark.conf.set(key, "dynamic")
    try:
        df.select(*spark.table(table).columns).write.mode("overwrite").insertInto(table)
    finally:
        spark.conf.set(key, before)


def save_bucketed(df: DataFrame, table: str, partition_col: str, bucket_col: str,
                  sort_cols: Sequence[str], buckets: int) -> None:
    """Store rows partitioned by ``partition_col`` and bucketed and sorted by ``bucket_col``,
    so per-bucket-key reports read co-located rows and need no shuffle.

    Rows are clustered on (partition, bucket) first, with the bucket computed as the table's
    bucketing does, so each (partition, bucket) pair is written by few tasks as few files.
    """
    bucket = F.pmod(F.hash(F.col(bucket_col)), F.lit(buckets))
    rows = clustered(df.withColumn("_bucket", bucket), [partition_col], ["_bucket"]) \
        .drop("_bucket")
    (rows.write.mode("overwrite").partitionBy(partition_col).bucketBy(buckets, bucket_col)
     .sortBy(*sort_cols).saveAsTable(table))
