"""Bodies that hold more or less than one JSON array. All of them are made up for the test."""

from pyspark.sql import functions as F

from strata.functions import json


def test_only_one_whole_array_counts(spark):
    sizes = {'[{"id":"a"}]': 1, "[]": 0, "[] ": 0, '[{"id":"a"}] oops': None, '[{"id":"a"}][{"id":"a"}]': None,
             "[] oops": None, "[],[]": None, '{"id":"a"}': None, '[{"id":"a"': None, "": None, "[1, null]": 2}
    rows = spark.createDataFrame([(body,) for body in sizes], "body string").withColumn("size", json.array_size(F.col("body")))
    assert dict(rows.collect()) == sizes


def test_text_after_a_value_does_not_parse(spark):
    parses = {"[1]": True, '{"a":1}': True, "[1] x": False, "[1]\n[2]": False, "1": True, "[1": False}
    rows = spark.createDataFrame([(text,) for text in parses], "text string").withColumn("ok", json.parses_as_json(F.col("text")))
    assert dict(rows.collect()) == parses
