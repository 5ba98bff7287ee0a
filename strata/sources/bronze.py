"""Bronze: raw JSON page files.

A landing writes each page as one file holding its JSON array on a single line, under
``pages/landing=L/source_id=S``; the path also names the run and the page. Which files are current
is listed in a small table that is published as a version: it takes the landed sources' files from
the new landing and those of all other sources from the previous version. Its commit switches all
landed sources at once. A landing that stops before leaves every source's old snapshot in place.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.functions import json as fj
from strata.schema import RAW_SCHEMA
from strata.sources import storage


class NotAnArrayError(ValueError):
    """A page body that is not one JSON array was offered for landing."""


_NOT_ARRAY = "strata: page body is not a JSON array"

_PATH_FIELDS = [T.StructField("source_id", T.LongType()), T.StructField("run_id", T.LongType()),
                T.StructField("per_page", T.IntegerType()), T.StructField("page", T.IntegerType())]
_PATH = [f.name for f in _PATH_FIELDS]
SNAPSHOT_SCHEMA = T.StructType([*_PATH_FIELDS, T.StructField("n_records", T.IntegerType()),
                                T.StructField("location", T.StringType()), T.StructField("landing", T.StringType())])


def land_pages(pages: DataFrame, bronze_root: str, landing: str | None = None, emptied: DataFrame | None = None) -> DataFrame:
    """Land ``pages`` (source_id, run_id, page, per_page, body); return one row per landed file.

    The result has source_id, run_id, page, per_page, n_records and location (the file path). The
    landed sources' old snapshots are replaced, and those of the sources in ``emptied`` go. A body
    that is not a JSON array fails the landing, and no snapshot changes. A ``landing`` that was
    completed before is not repeated.
    """
    spark = pages.sparkSession
    landing = landing or uuid.uuid4().hex

    def write(version: str) -> None:
        folder = f"{bronze_root}/pages/landing={landing}"
        line = F.when(fj.array_size(F.col("body")).isNull(), F.raise_error(F.lit(_NOT_ARRAY))).otherwise(fj.single_line(F.col("body")))
        try:
            pages.select(*_PATH, line.alias("value")).write.mode("overwrite").partitionBy(*_PATH).text(folder)
        except Exception as err:
            if _NOT_ARRAY in str(err):
                raise NotAnArrayError("a page body is not a JSON array; nothing was landed") from None
            raise
        landed = _page_files(spark, [folder]).select(
            *_PATH, fj.array_size(F.col("value")).cast("int").alias("n_records"), "location", F.lit(landing).alias("landing"))
        replaced = landed.select("source_id").distinct()
        if emptied is not None:
            replaced = replaced.union(emptied.select("source_id"))
        others = current_files(spark, bronze_root).join(replaced, "source_id", "left_anti")
        others.select(*SNAPSHOT_SCHEMA.names).unionByName(landed).write.mode("overwrite").parquet(version)

    version = storage.publish(spark, f"{bronze_root}/snapshots", landing, write)
    return (storage.read_table(spark, version, SNAPSHOT_SCHEMA).filter(F.col("landing") == landing)
            .select("source_id", "run_id", "page", "per_page", "n_records", "location"))


def current_files(spark: SparkSession, bronze_root: str) -> DataFrame:
    """The files of every source's current snapshot."""
    return storage.read_current(spark, f"{bronze_root}/snapshots", SNAPSHOT_SCHEMA)


def _snapshot_folders(spark: SparkSession, bronze_root: str) -> list[str]:
    """One folder for each source."""
    return [f"{bronze_root}/pages/landing={r['landing']}/source_id={r['source_id']}"
            for r in current_files(spark, bronze_root).select("landing", "source_id").distinct().collect()]


def _page_files(spark: SparkSession, folders: list[str]) -> DataFrame:
    files = (spark.read.schema("value string").option("wholetext", True).option("recursiveFileLookup", True).text(folders)
             .select("value", F.col("_metadata.file_path").alias("location")))
    named = [F.regexp_extract("location", f"/{f.name}=(-?[0-9]+)/", 1).cast(f.dataType).alias(f.name) for f in _PATH_FIELDS]
    return files.select(*named, F.regexp_replace("value", "[\\r\\n]+$", "").alias("value"), "location")


def read_page_files(spark: SparkSession, bronze_root: str) -> DataFrame:
    """Every current page file: what its path names, its single line (``value``) and its path (``location``)."""
    return _page_files(spark, _snapshot_folders(spark, bronze_root))


def read_bronze(spark: SparkSession, bronze_root: str) -> DataFrame:
    """Records of the current snapshots with the fixed raw schema, read by Spark's line-based JSON reader.

    Permissive mode: a bad line becomes one all-null row. Files are listed recursively so the
    folder names add no partition columns.
    """
    folders = _snapshot_folders(spark, bronze_root)
    if not folders:
        return spark.createDataFrame([], RAW_SCHEMA)
    return (spark.read.schema(RAW_SCHEMA).option("mode", "PERMISSIVE").options(**fj.STRICT_NUMBERS)
            .option("recursiveFileLookup", True).json(folders))


def scan_contents(files: DataFrame, content: str = "content", keep: tuple[str, ...] = ("path",)) -> DataFrame:
    """Records from file contents held in a table, line by line as the JSON reader would read them.

    Each non-blank line is one JSON document; see :func:`strata.functions.json.line_records`.
    Output: the 16 raw fields, then the ``keep`` columns.
    """
    # explode_outer + null filters: a plain explode gets an inferred size() > 0 filter pushed
    # below the projection, which would parse every line twice.
    lines = (files.select(*keep, F.explode_outer(fj.non_blank_lines(F.col(content))).alias("_line"))
             .filter(F.col("_line").isNotNull()))
    recs = (lines.select(*keep, F.posexplode_outer(fj.line_records(F.col("_line"))).alias("_p", "_r"))
            .filter(F.col("_p").isNotNull()))
    return recs.select(*[F.col(f"_r.{f.name}").alias(f.name) for f in RAW_SCHEMA.fields], *keep)
