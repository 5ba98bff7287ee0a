"""Parquet layers: schema-bound reads, versioned publishing and file-sized partitioned writes.

A published table lives under ``root``: each version is written to ``root/_versions/<version>``
and becomes current only when a commit record is written to ``root/_commits/<version>``. Readers
resolve the newest commit (commits are numbered), so a reader sees either the previous complete
version or the new one, several tables committed under one version switch together, and a stopped
write leaves at most an uncommitted folder that no reader sees. Writing such a version again
overwrites its folder, so a restart with the same arguments redoes only that version. A committed
version is never written again.
"""

from collections.abc import Callable, Iterator, Sequence
from datetime import datetime, timezone
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.schema import PARTITION_COLUMNS
from strata.session import work_dir

COMMIT_SCHEMA = T.StructType([
    T.StructField("version", T.StringType()),
    T.StructField("committed_at", T.TimestampType()),
    T.StructField("note", T.StringType()),
    T.StructField("number", T.LongType()),
])

DEFAULT_TARGET_BYTES = 128 * 1024 * 1024
#: Partitions of at least so many bytes are merged without a shuffle, so many of them in one write.
MERGED_BYTES, MERGED_PARTITIONS = 8 * 1024 * 1024, 50
#: Smaller partitions are dealt to one task for every so many bytes, so that few share a task.
DEALT_BYTES = 1024 * 1024
#: For both a row counts as so many bytes at least: repeated values take next to nothing in a file, but not in a shuffle.
LEAST_ROW_BYTES = 40
#: Whether a union of equally partitioned tables keeps their partitioning.
UNION_SETTING = "spark.sql.unionOutputPartitioning"


def version_path(root: str, version: str) -> str:
    return f"{root}/_versions/{version}"


def commit(spark: SparkSession, root: str, version: str, note: str | None = None) -> None:
    """Make ``version`` the current one (a single small write through Spark's commit protocol).

    ``note`` is kept with the commit record (for example, what the version contains).
    """
    head = current_commit(spark, root)
    now = datetime.now(timezone.utc).replace(tzinfo=None)
    record = spark.range(1).select(F.lit(version).alias("version"),
                                   F.lit(now).cast("timestamp").alias("committed_at"),
                                   F.lit(note).cast("string").alias("note"),
                                   F.lit(1 + (head["number"] or 0) if head else 1).cast("long").alias("number"))
    record.coalesce(1).write.mode("overwrite").json(f"{root}/_commits/{version}")


def committed_versions(spark: SparkSession, root: str) -> DataFrame:
    """Commit records under ``root``; empty when nothing was committed yet."""
    try:
        return spark.read.schema(COMMIT_SCHEMA).json(f"{root}/_commits/*")
    except Exception as err:  # no commit folder yet
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
            return spark.createDataFrame([], COMMIT_SCHEMA)
        raise


def current_commit(spark: SparkSession, root: str):
    """The newest commit record (version, committed_at, note), or None."""
    row = (committed_versions(spark, root)
           .orderBy(F.desc("number"), F.desc("committed_at"), F.desc("version")).limit(1).collect())
    return row[0] if row else None


def current_version(spark: SparkSession, root: str) -> str | None:
    """The newest committed version name, or None."""
    row = current_commit(spark, root)
    return row["version"] if row else None


def is_committed(spark: SparkSession, root: str, version: str) -> bool:
    return committed_versions(spark, root).filter(F.col("version") == version).limit(1).count() > 0


def current_path(spark: SparkSession, root: str) -> str | None:
    v = current_version(spark, root)
    return version_path(root, v) if v else None


def publish(spark: SparkSession, root: str, version: str, write: Callable[[str], None],
            note: str | None = None) -> str:
    """Write one version with ``write(folder)`` and commit it; returns the version folder.

    A version that is committed already, such as a replayed batch's, is left as it is.
    """
    folder = version_path(root, version)
    if not is_committed(spark, root, version):
        write(folder)
        commit(spark, root, version, note)
    return folder


def read_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read Parquet with a declared schema (partition columns included), never inferring it.

    A declared schema also reads an empty table as zero rows and an all-null partition column
    as the declared type instead of failing or coming back as ``void``.
    """
    return (spark.read.schema(schema)
            .option("basePath", path)
            .option("recursiveFileLookup", "false")
            .parquet(path))


def read_current(spark: SparkSession, root: str, schema: T.StructType, table: str = "") -> DataFrame:
    """Read the current committed version of a published table (or a sub-table of it)."""
    folder = current_path(spark, root)
    if folder is None:
        return spark.createDataFrame([], schema)
    return read_table(spark, f"{folder}/{table}" if table else folder, schema)


def sized_partitioned_write(df: DataFrame, path: str, partition_cols: Sequence[str] = PARTITION_COLUMNS,
                            target_bytes: int = DEFAULT_TARGET_BYTES) -> None:
    """Replace the table at ``path`` with ``df``, one folder per partition value, files sized toward ``target_bytes``.

    The table is written once with balanced tasks. The sizes of the files it really has then tell
    which partitions hold files that are too large or too many, and only those are written again.
    """
    partitioned_write(df, path, partition_cols)
    resize_files(df.sparkSession, path, df.schema, partition_cols, target_bytes)


def resize_files(spark: SparkSession, path: str, schema: T.StructType, partition_cols: Sequence[str],
                 target_bytes: int) -> None:
    """Write the partitions of a table again whose number of files does not fit their size.

    A partition of so many bytes gets one file for every ``target_bytes``, and each file is
    written by one task (see ``refitted``).
    """
    stats = partition_file_stats(spark, path, schema, partition_cols)
    wanted = F.ceil(F.col("bytes") / F.lit(target_bytes))
    unfit = stats.filter((F.col("files") < wanted) | (F.col("files") > wanted + 1))
    folder = work_dir(spark, "file-plan")
    size = dealt_size()
    merged = (F.col("files") > wanted) & (size >= MERGED_BYTES)
    unfit.select(*[F.col(c).alias(f"_p_{c}") for c in partition_cols], wanted.alias("_files"),
                 size.alias("_bytes"), merged.alias("_merged")).write.parquet(folder)
    # Rows are dealt by their place in the file they are read from, so copies of a row spread too
    # and a task that runs again deals them the same way.
    rows = read_table(spark, path, schema).select("*", F.col("_metadata.row_index").alias("_row"))
    for some in refitted(rows, spark.read.parquet(folder), partition_cols):
        (some.select(*schema.names).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(*partition_cols).parquet(path))


def dealt_size() -> Column:
    """What a partition weighs in a shuffle, from the ``bytes`` of its files and its ``row_count``."""
    return F.greatest("bytes", F.col("row_count") * LEAST_ROW_BYTES)


def refitted(rows: DataFrame, plan: DataFrame, partition_cols: Sequence[str]) -> Iterator[DataFrame]:
    """The rows of the partitions in ``plan``, in tables to write one after the other; none if the plan is empty.

    ``plan`` has the partition values as ``_p_<column>``, the number of ``_files`` that each gets, the
    ``_bytes`` it has (see ``dealt_size``), and whether it is ``_merged``: then the tasks read the
    partition's present files themselves. Rows in a shuffle take many times the bytes of the file they
    end in, and one task would read them all. Each table is to be written before the next one is taken.
    """
    dealt = plan.filter("not _merged")
    most, size = dealt.agg(F.max("_files"), F.sum("_bytes")).head()
    if most is not None:
        yield deal_to_files(rows, dealt.drop("_bytes", "_merged"), max(most, size // DEALT_BYTES), partition_cols)
    merged = plan.filter("_merged").collect()
    conf = rows.sparkSession.conf
    before = conf.get(UNION_SETTING)
    # Otherwise a union of tables that have one task each has one task too, which would write all their rows.
    conf.set(UNION_SETTING, "false")
    try:
        for start in range(0, len(merged), MERGED_PARTITIONS):
            yield reduce(DataFrame.union, [
                rows.filter(reduce(Column.__and__, [F.col(c).eqNullSafe(F.lit(part[f"_p_{c}"])) for c in partition_cols])).coalesce(part["_files"])
                for part in merged[start:start + MERGED_PARTITIONS]])
    finally:
        conf.set(UNION_SETTING, before)


def deal_to_files(rows: DataFrame, plan: DataFrame, least_tasks: int, partition_cols: Sequence[str]) -> DataFrame:
    """The rows of the partitions in ``plan``, in one task for each file that their partition gets.

    ``plan`` has the partition values as ``_p_<column>`` and the number of ``_files``, at most
    ``least_tasks``. Rows go to files by their number ``_row``.
    """
    dealt = rows.join(plan, [F.col(c).eqNullSafe(F.col(f"_p_{c}")) for c in partition_cols])
    # The files of a partition go to neighbouring tasks, never two to one task, which would join them.
    tasks = max(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), least_tasks)
    task = F.pmod(F.hash(*partition_cols).cast("long") + F.pmod("_row", "_files"), F.lit(tasks)).cast("int")
    return dealt.repartitionById(tasks, task)


def partitioned_write(df: DataFrame, path: str, partition_cols: Sequence[str] = PARTITION_COLUMNS) -> None:
    """Replace the table at ``path`` with ``df``, one folder per partition value, rebalanced."""
    (df.hint("rebalance", *partition_cols).write.mode("overwrite")
     .option("partitionOverwriteMode", "static")
     .partitionBy(*partition_cols).parquet(path))


def write_mart(df: DataFrame, root: str, name: str) -> str:
    """Replace one unpartitioned mart table ``root/name``; returns its path."""
    path = f"{root.rstrip('/')}/{name}"
    df.write.mode("overwrite").parquet(path)
    return path


def partition_file_stats(spark: SparkSession, path: str, schema: T.StructType,
                         partition_cols: Sequence[str] = PARTITION_COLUMNS) -> DataFrame:
    """Per leaf partition of a written table: rows, data files and their total bytes."""
    files = (read_table(spark, path, schema)
             .select(*partition_cols, F.col("_metadata.file_path").alias("file"),
                     F.col("_metadata.file_size").alias("size")))
    per_file = files.groupBy(*partition_cols, "file", "size").agg(F.count(F.lit(1)).alias("rows"))
    return (per_file.groupBy(*partition_cols)
            .agg(F.sum("rows").alias("row_count"), F.count(F.lit(1)).cast("int").alias("files"),
                 F.sum("size").alias("bytes")))
