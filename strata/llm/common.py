"""Helpers shared by the text operators: ASCII lower case, written tables, checked broadcasts."""

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.session import work_dir

#: Above this many narrow rows a join side is left to the planner instead of being broadcast.
BROADCAST_ROWS = 200_000
#: Whole texts go to Python workers in batches of about so many bytes.
BATCH_BYTES, BATCH_SETTING = 4 * 1024 * 1024, "spark.sql.execution.arrow.maxBytesPerBatch"
#: Whether a finished query's shuffle files are removed at once, not when the driver happens to collect garbage.
CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def ascii_lower(text: Column) -> Column:
    """``text`` with A-Z lower-cased and every other character kept."""
    translated = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    # The plain lower() is much faster and means the same where every character is one byte.
    return F.when(F.length(text) == F.octet_length(text), F.lower(text)).otherwise(translated)


def small_batches(spark: SparkSession) -> None:
    """Let batches for Python workers end at ``BATCH_BYTES``, unless the session has a limit of its own.

    Otherwise a batch has 10,000 texts, however long they are, and the executor and its worker both
    hold two of them at a time.
    """
    if spark.conf.get(BATCH_SETTING, None) is None:
        spark.conf.set(BATCH_SETTING, BATCH_BYTES)


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet to the shared work folder and read back.

    It cuts the lineage: later reads don't repeat the work, also when executors are lost. So nothing
    needs the shuffle files of the write any more, and they are removed.
    """
    spark = df.sparkSession
    path = work_dir(spark, name)
    before = spark.conf.get(CLEANUP_SETTING)
    spark.conf.set(CLEANUP_SETTING, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(CLEANUP_SETTING, before)
    return spark.read.schema(df.schema).parquet(path)


def broadcast_if_small(table: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """A written narrow ``table`` marked for broadcast if it has at most ``rows`` rows.

    A larger one is returned as it is, and the planner joins it by shuffle.
    """
    return F.broadcast(table) if table.count() <= rows else table
