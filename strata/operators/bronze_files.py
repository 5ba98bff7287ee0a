"""Checks of older bronze folders: stale files from earlier page sizes and damaged files."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions import json as fj
from strata.sources.bronze import scan_contents

# Name of a landed page file: raw_page=<page>_items=<page size>.json
PAGE_FILE_NAME = r"^raw_page=(\d+)_items=(\d+)\.json$"


def page_files(files: DataFrame) -> DataFrame:
    """Files whose name follows the page file pattern, with folder, page and page size."""
    name = F.regexp_extract("path", r"([^/]*)$", 1)
    parsed = files.select(
        "path", "modified_at",
        F.regexp_extract("path", r"^(.*)/[^/]*$", 1).alias("folder"),
        F.regexp_extract(name, PAGE_FILE_NAME, 1).alias("_p"),
        F.regexp_extract(name, PAGE_FILE_NAME, 2).alias("_n"))
    return (parsed.filter(F.col("_p") != "")
            .select("path", "modified_at", "folder", F.col("_p").cast("int").alias("page"),
                    F.col("_n").cast("int").alias("per_page")))


def stale_files(files: DataFrame) -> DataFrame:
    """Files whose page size differs from their folder's current one (that of its newest file)."""
    pf = page_files(files)
    current = (pf.groupBy("folder").agg(F.max(F.struct("modified_at", "per_page")).alias("_c"))
               .select("folder", F.col("_c.per_page").alias("current_per_page")))
    return (pf.join(current, "folder").filter(F.col("per_page") != F.col("current_per_page"))
            .select("path", "folder", "page", "per_page", "current_per_page"))


def current_records(files: DataFrame) -> DataFrame:
    """Records of every file except the stale ones, read line by line like the JSON reader."""
    fresh = files.join(stale_files(files).select("path"), "path", "left_anti")
    return scan_contents(fresh)


def corrupt_files(files: DataFrame) -> DataFrame:
    """Files the line-based reader cannot turn into records, with the kind of damage."""
    lines = F.size(fj.non_blank_lines(F.col("content")))
    c = F.col("content")
    n = fj.array_size(c)
    problem = (F.when(~fj.parses_as_json(c), "truncated")
               .when(n.isNull() | ~fj.all_objects(c), "not_records")
               .when(n == 0, "empty")
               .when(F.col("line_count") > 1, "multi_line"))
    return (files.select("path", "content", "size_bytes", lines.cast("int").alias("line_count"))
            .withColumn("problem", problem)
            .filter(F.col("problem").isNotNull())
            .select("path", "problem", "line_count", "size_bytes"))
