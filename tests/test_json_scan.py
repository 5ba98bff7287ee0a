"""Reading bronze: the table-held line reader against Spark's own JSON file reader, and file checks."""

import os

from pyspark.sql import functions as F

from strata.functions import json
from strata.operators import bronze_files
from strata.schema import LANDED_FILES_SCHEMA, RAW_SCHEMA
from strata.sources import bronze

# Made-up file contents covering the permissive reader's cases.
CONTENTS = {
    "empty.json": "[]",
    "extra_key.json": '[{"id":"a","extra":1}]',
    "quoted_double.json": '[{"id":"a","longitude":"1.5"},{"id":"b","longitude":2}]',
    "number_id.json": '[{"id":123, "name": true}]',
    "upper_key.json": '[{"ID":"a"}]',
    "truncated.json": '[{"id":"a"},{"id":"b"',
    "null_element.json": '[{"id":"a"},null]',
    "message.json": '["message"]',
    "pretty.json": '[\n  {\n    "id": "p"\n  }\n]',
    "object.json": '{"id":"o"}',
    "numbers.json": '[{"id":1.50,"name":1e3,"street":-0,"longitude":"NaN","latitude":2.5}]',
    "bare_nan.json": '[{"id":"n","longitude":NaN}]',
    "two_lines.json": '[{"id":"x"}]\n\n[{"id":"y"},{"id":"z"}]\n',
    "crlf.json": '[{"id":"c"}]\r\n[{"id":"d"}]',
}


def _table(spark):
    rows = [(name, text, len(text.encode()), None) for name, text in CONTENTS.items()]
    return spark.createDataFrame(rows, LANDED_FILES_SCHEMA)


def test_table_reader_equals_file_reader(spark, scratch):
    for name, text in CONTENTS.items():
        with open(os.path.join(scratch, name), "w", newline="") as f:
            f.write(text)
    from_files = (spark.read.schema(RAW_SCHEMA).options(**json.STRICT_NUMBERS).json(scratch)
                  .withColumn("path", F.regexp_extract(F.input_file_name(), r"([^/]*)$", 1)))
    from_table = bronze.scan_contents(_table(spark))
    assert sorted(map(tuple, from_files.collect()), key=repr) == sorted(map(tuple, from_table.collect()), key=repr)


def test_reader_cases(spark):
    rows = bronze.scan_contents(_table(spark)).collect()
    per_file = {}
    for r in rows:
        per_file.setdefault(r["path"], []).append(r)
    assert "empty.json" not in per_file
    assert [r["longitude"] for r in per_file["quoted_double.json"]] == [None, 2.0]
    assert per_file["number_id.json"][0]["id"] == "123" and per_file["number_id.json"][0]["name"] == "true"
    assert per_file["upper_key.json"][0]["id"] is None
    numbers = per_file["numbers.json"][0]
    assert [numbers[c] for c in ("id", "name", "street", "longitude", "latitude")] == ["1.50", "1e3", "-0", None, 2.5]
    for bad in ("truncated.json", "null_element.json", "message.json"):
        assert len(per_file[bad]) == 1 and all(v is None for v in per_file[bad][0][:16])
    assert len(per_file["pretty.json"]) == 5
    assert [r["id"] for r in per_file["two_lines.json"]] == ["x", "y", "z"]
    assert [r["id"] for r in per_file["object.json"]] == ["o"]


def test_corrupt_file_kinds(spark):
    got = {r["path"]: (r["problem"], r["line_count"]) for r in bronze_files.corrupt_files(_table(spark)).collect()}
    assert got["truncated.json"][0] == "truncated"
    assert got["null_element.json"][0] == "not_records"
    assert got["message.json"][0] == "not_records"
    assert got["object.json"][0] == "not_records"
    assert got["empty.json"][0] == "empty"
    assert got["pretty.json"] == ("multi_line", 5)
    assert "extra_key.json" not in got and "quoted_double.json" not in got


def test_stale_files_and_current_records(spark):
    from datetime import datetime
    def t(h):
        return datetime(2026, 10, 1, h)
    files = spark.createDataFrame([
        ("/lake/s1/b/raw_page=1_items=50.json", '[{"id":"old"}]', 10, t(1)),
        ("/lake/s1/b/raw_page=2_items=50.json", '[{"id":"old2"}]', 10, t(1)),
        ("/lake/s1/b/raw_page=1_items=200.json", '[{"id":"new"}]', 10, t(5)),
        ("/lake/s1/b/notes.txt", '[{"id":"other"}]', 10, t(9)),
        ("/lake/s2/b/raw_page=1_items=100.json", '[{"id":"s2"}]', 10, t(2)),
    ], LANDED_FILES_SCHEMA)
    stale = {r["path"]: (r["per_page"], r["current_per_page"]) for r in bronze_files.stale_files(files).collect()}
    assert stale == {"/lake/s1/b/raw_page=1_items=50.json": (50, 200), "/lake/s1/b/raw_page=2_items=50.json": (50, 200)}
    ids = sorted(r["id"] for r in bronze_files.current_records(files).collect())
    assert ids == ["new", "other", "s2"]


def _python_reader(path, content):
    """The permissive line reader in plain Python: records per non-blank line, typed per the raw schema."""
    import json
    import re

    from tests.helpers import RAW_COLUMNS

    def typed(obj):
        out = []
        for c in RAW_COLUMNS:
            v = obj.get(c)
            if c in ("longitude", "latitude"):
                out.append(float(v) if isinstance(v, (int, float)) and not isinstance(v, bool) else None)
            elif v is None or isinstance(v, str):
                out.append(v)
            else:
                out.append(json.dumps(v, separators=(",", ":")) if isinstance(v, (dict, list)) else
                           ("true" if v is True else "false" if v is False else str(v)))
        return tuple(out) + (path,)

    rows = []
    for line in re.split(r"\r\n|\r|\n", content):
        if not line.strip(" \t"):
            continue
        try:
            doc = json.loads(line)
        except ValueError:
            doc = None
        if isinstance(doc, dict):
            rows.append(typed(doc))
        elif isinstance(doc, list) and all(isinstance(e, dict) for e in doc):
            rows.extend(typed(e) for e in doc)
        else:
            rows.append(tuple([None] * 16) + (path,))
    return rows


def test_reader_matches_python_on_landed_files(spark, data_dir):
    from strata.plans import bronze_jobs
    from tests.helpers import bag
    folder = f"{data_dir}/sf0.01"
    files = spark.read.parquet(f"{folder}/landed_files.parquet").select("path", "content").collect()
    expected = [r for f in files for r in _python_reader(f["path"], f["content"])]
    assert bag(bronze_jobs.json_scan(spark, folder).collect()) == bag(expected)
