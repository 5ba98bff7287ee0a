"""Rebuilding a directory from damaged page files: every record that is whole is saved.

A file is read as one text, so pretty-printed files are like any other. It is read up to its first
syntax error, such as the end of a truncated file; the records that are complete by then count.
"""

import json
import re

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.functions import json as fj
from strata.operators import cleanse
from strata.schema import RAW_FIELDS

_BLANKS = re.compile(r"[ \t\n\r]*")


def _no_number(text: str) -> None:
    raise ValueError(f"{text} is no JSON number")


_DECODER = json.JSONDecoder(parse_constant=_no_number)


def whole_records(text: str) -> tuple[list[str], bool]:
    """The objects of ``text`` that are complete before its first syntax error, and whether it has one.

    Objects count when they are top-level values or elements of a top-level array. A text without
    any value is damaged too.
    """
    records, place, in_array = [], _BLANKS.match(text).end(), False
    if place == len(text):
        return records, True
    try:
        while place < len(text):
            if not in_array and text[place] == "[":
                in_array, place = True, _BLANKS.match(text, place + 1).end()
                if text[place:place + 1] != "]":
                    continue
            else:
                end = _DECODER.raw_decode(text, place)[1]
                if text[place] == "{":
                    records.append(text[place:end])
                place = _BLANKS.match(text, end).end()
            if in_array:
                mark = text[place:place + 1]
                if mark not in ("]", ","):
                    return records, True
                in_array, place = mark == ",", _BLANKS.match(text, place + 1).end()
        return records, in_array
    except (ValueError, RecursionError):
        return records, True


@F.pandas_udf(T.StructType([T.StructField("records", T.ArrayType(T.StringType())), T.StructField("damaged", T.BooleanType())]))
def _salvaged(texts: pd.Series) -> pd.DataFrame:
    return pd.DataFrame([whole_records(text) for text in texts], columns=["records", "damaged"])


def salvage_files(files: DataFrame) -> DataFrame:
    """``files`` (path, content, modified_at) with their whole ``records`` and whether they are ``damaged``."""
    found = files.select("path", "modified_at", _salvaged(F.coalesce("content", F.lit(""))).alias("found"))
    return found.select("path", "modified_at", "found.records", "found.damaged")


def newest_records(salvaged: DataFrame) -> DataFrame:
    """The raw record of each id in each folder, from its newest file, with that file's path.

    Files are compared by modification time, then by path; within a file the last record counts.
    Records without an id are left out. Ids that only an old or damaged file holds stay.
    """
    folder = F.regexp_extract("path", r"^(.*)/[^/]*$", 1)
    texts = (salvaged.select("path", "modified_at", F.posexplode_outer("records").alias("position", "text"))
             .filter(F.col("text").isNotNull()))
    records = texts.select(folder.alias("folder"), "path", "modified_at", "position", fj.typed_record(F.col("text")).alias("r"))
    newest: Column = F.max_by(F.struct("r", "path"), F.struct("modified_at", "path", "position"))
    return (records.filter(F.col("r.id").isNotNull()).groupBy("folder", F.col("r.id").alias("id")).agg(newest.alias("n"))
            .select("folder", *[F.col(f"n.r.{name}").alias(name) for name in RAW_FIELDS], "n.path"))


def rebuilt_directory(salvaged: DataFrame) -> DataFrame:
    """Silver rows of the newest records: cleaned, an empty country or state null."""
    return cleanse.cleaned_for_silver(newest_records(salvaged))
