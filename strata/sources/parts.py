"""A partitioned Parquet table whose versions share the partitions that didn't change.

Data files lie in ``data/batch=B/<partition>`` and are never changed. A version is a small table
that lists which batches hold each partition's current rows. Appending adds a batch; compacting
writes the partitions with too many files again, as a new batch, and lists that one instead.
Readers follow the newest committed list, so they see the table before or after a change, and a
change that stops half-way leaves files that no list names.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.schema import PARTITION_COLUMNS
from strata.session import work_dir
from strata.sources import storage

_BATCH = T.StructField("batch", T.StringType())


def _list_schema(partition_cols: Sequence[str]) -> T.StructType:
    counts = [T.StructField("row_count", T.LongType()), T.StructField("files", T.IntegerType()), T.StructField("bytes", T.LongType())]
    return T.StructType([_BATCH, *[T.StructField(c, T.StringType()) for c in partition_cols], *counts])


def listed_parts(spark: SparkSession, root: str, partition_cols: Sequence[str] = PARTITION_COLUMNS) -> DataFrame:
    """The current parts: batch, partition values, row_count, files and bytes."""
    return storage.read_current(spark, f"{root}/parts", _list_schema(partition_cols))


def _all_rows(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    return storage.read_table(spark, f"{root}/data", T.StructType([*schema.fields, _BATCH]))


def _same(other: DataFrame, rows: DataFrame, columns: Sequence[str]) -> list[Column]:
    return [rows[c].eqNullSafe(other[c]) for c in columns]


def read_parts(spark: SparkSession, root: str, schema: T.StructType, partition_cols: Sequence[str] = PARTITION_COLUMNS) -> DataFrame:
    """The table's current rows."""
    rows, parts = _all_rows(spark, root, schema), listed_parts(spark, root, partition_cols)
    return rows.join(parts, _same(parts, rows, ["batch", *partition_cols]), "left_semi").select(*schema.names)


def append(df: DataFrame, root: str, version: str, batch: Column | None = None, partition_cols: Sequence[str] = PARTITION_COLUMNS) -> None:
    """Add the rows of ``df``, as one batch named ``version`` or as those that ``batch`` gives for each row.

    No file holds rows of two batches. A version that was added before is not added again.
    """
    spark = df.sparkSession
    batch = F.concat_ws("-", F.lit(version), batch) if batch is not None else F.lit(version)
    keys = ["batch", *partition_cols]

    def write(folder: str) -> None:
        (df.withColumn("batch", batch).hint("rebalance", *keys).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(*keys).parquet(f"{root}/data"))
        written = _all_rows(spark, root, df.schema).filter((F.col("batch") == version) | F.col("batch").startswith(f"{version}-"))
        listed_parts(spark, root, partition_cols).unionByName(_measured(written, keys)).write.mode("overwrite").parquet(folder)

    storage.publish(spark, f"{root}/parts", version, write)


def _measured(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows, files and bytes of each part, from the files' own sizes."""
    files = (rows.select(*keys, F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_size").alias("size"))
             .groupBy(*keys, "file", "size").agg(F.count(F.lit(1)).alias("rows")))
    return files.groupBy(*keys).agg(F.sum("rows").alias("row_count"), F.count(F.lit(1)).cast("int").alias("files"), F.sum("size").alias("bytes"))


def partition_sizes(parts: DataFrame, partition_cols: Sequence[str] = PARTITION_COLUMNS) -> DataFrame:
    """Rows, files and bytes of each partition over all its parts."""
    return parts.groupBy(*partition_cols).agg(F.sum("row_count").alias("row_count"), F.sum("files").cast("int").alias("files"),
                                              F.sum("bytes").alias("bytes"))


def compact(spark: SparkSession, root: str, version: str, schema: T.StructType, target_bytes: int = storage.DEFAULT_TARGET_BYTES,
            partition_cols: Sequence[str] = PARTITION_COLUMNS, before_commit: Callable[[], None] | None = None) -> bool:
    """Merge the files of partitions that have over one more than their size needs; whether there were any.

    Merged files are smaller than their parts together, so a partition may need fewer files than
    it seemed to; it is then merged again. ``before_commit`` is called when all files are written.
    """
    def too_many(sizes: DataFrame) -> DataFrame:
        wanted = F.greatest(F.ceil(F.col("bytes") / F.lit(target_bytes)), F.lit(1))
        plan = work_dir(spark, "compaction-plan")
        (sizes.filter(F.col("files") > wanted + 1)
         .select(*[F.col(c).alias(f"_p_{c}") for c in partition_cols], wanted.alias("_files"),
                 storage.dealt_size().alias("_bytes"), F.lit(False).alias("_merged")).write.parquet(plan))
        return spark.read.parquet(plan)

    parts = listed_parts(spark, root, partition_cols)
    plan = too_many(partition_sizes(parts, partition_cols))
    if plan.isEmpty():
        return False

    def write(folder: str) -> None:
        current, todo, attempt = parts, plan, 0
        place = F.xxhash64("_metadata.file_path", "_metadata.row_index").alias("_row")
        while not todo.isEmpty():
            batch = f"{version}-{attempt}"
            rows = _all_rows(spark, root, schema).select("*", place)
            live = rows.join(current, _same(current, rows, ["batch", *partition_cols]), "left_semi")
            path = f"{root}/data/batch={batch}"
            for number, some in enumerate(storage.refitted(live, todo, partition_cols)):
                some.select(*schema.names).write.mode("append" if number else "overwrite").partitionBy(*partition_cols).parquet(path)
            # Only the new batch's folder is listed, not the whole table.
            merged = _measured(storage.read_table(spark, path, schema), partition_cols).select(F.lit(batch).alias("batch"), "*")
            staged = work_dir(spark, "compacted-parts")
            rest = current.join(merged, _same(merged, current, partition_cols), "left_anti")
            rest.unionByName(merged).write.parquet(staged)
            current = spark.read.schema(_list_schema(partition_cols)).parquet(staged)
            todo, attempt = too_many(partition_sizes(current.filter(F.col("batch") == batch), partition_cols)), attempt + 1
        if before_commit:
            before_commit()
        current.write.mode("overwrite").parquet(folder)

    storage.publish(spark, f"{root}/parts", version, write)
    return True
