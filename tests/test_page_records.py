"""Records inside fetched pages: flattening laws and run-to-run changes against brute force."""

import json
from datetime import datetime

from strata.operators import page_records
from strata.plans import fetching
from strata.schema import API_PAGES_SCHEMA, FETCH_RUNS_SCHEMA


def test_flattened_rows_match_page_sizes(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    flat = fetching.api_records_all_runs(spark, folder)
    per_page = {(r["run_id"], r["page"]): r["n"] for r in flat.groupBy("run_id", "page").count()
                .withColumnRenamed("count", "n").collect()}
    kept = {(r["run_id"], r["page"]): r["n_elements"] for r in fetching.paged_source(spark, folder).collect()}
    assert per_page == {k: v for k, v in kept.items() if v > 0}
    positions = flat.groupBy("run_id", "page").agg({"position": "max"}).collect()
    assert all(r[2] == kept[(r[0], r[1])] - 1 for r in positions)


def test_element_typing(spark):
    runs = spark.createDataFrame([(1, 5, "u", 1, 2, 3, "parallel", None, datetime(2026, 10, 1))], FETCH_RUNS_SCHEMA)
    t = datetime(2026, 10, 1)
    # Made-up page: a typed record, a null element, a string element and an object with odd types.
    body = '[{"id":"a","longitude":"1.5","latitude":2},null,"message",{"id":7,"name":true,"ID":"x"}]'
    pages = spark.createDataFrame([(1, 1, 1, 3, 200, body, t, 1), (2, 1, 2, 3, 200, "[]", t, 1)], API_PAGES_SCHEMA)
    rows = sorted(page_records.records_of_runs(runs, pages).collect(), key=lambda r: r["position"])
    assert [r["position"] for r in rows] == [0, 1, 2, 3]
    assert (rows[0]["id"], rows[0]["longitude"], rows[0]["latitude"]) == ("a", None, 2.0)
    assert all(v is None for v in list(rows[1])[4:]) and all(v is None for v in list(rows[2])[4:])
    assert (rows[3]["id"], rows[3]["name"]) == ("7", "true")


def test_numbers_and_strings_stay_what_they_are(spark):
    """Made-up page: numbers in text fields, quoted non-numbers, and a text that looks like a record."""
    runs = spark.createDataFrame([(1, 5, "u", 1, 2, 3, "parallel", None, datetime(2026, 10, 1))], FETCH_RUNS_SCHEMA)
    t = datetime(2026, 10, 1)
    records = '{"id":1.50,"postal_code":1e3,"name":"say \\"id\\": 2.50","longitude":"NaN","latitude":"Infinity"}'
    wanted = ("1.50", "1e3", 'say "id": 2.50', None, None)
    for fake in ('', ',"{\\"id\\":\\"fake\\"}"'):
        pages = spark.createDataFrame([(1, 1, 1, 3, 200, f"[{records}{fake}]", t, 1), (2, 1, 2, 3, 200, "[]", t, 1)], API_PAGES_SCHEMA)
        rows = sorted(page_records.records_of_runs(runs, pages).collect(), key=lambda r: r["position"])
        found = [tuple(r[c] for c in ("id", "postal_code", "name", "longitude", "latitude")) for r in rows]
        assert found == [wanted] + [(None,) * 5] * bool(fake)
        drift = {(r["record_key"], r["issue"]): r["records"] for r in page_records.schema_drift(runs, pages).collect()}
        assert {key for key, issue in drift if issue == "wrong_type"} == {"id", "postal_code", "longitude", "latitude"}
        assert set(drift.values()) == {1}


def _brute_changes(runs, pages):
    """Run-to-run changes computed in plain Python from the same rows."""
    by_run = {r[0]: r for r in runs}
    latest = {}
    for p in pages:
        key = (p[1], p[2])
        if key not in latest or (p[6], p[0]) > (latest[key][6], latest[key][0]):
            latest[key] = p
    outcomes = {}
    for run_id, r in by_run.items():
        kept, status = [], "ok"
        for page in range(r[3], r[4] + 1):
            resp = latest.get((run_id, page))
            if resp is None or resp[4] is None or not 200 <= resp[4] <= 299:
                status = "failed"
                break
            try:
                arr = json.loads(resp[5])
            except (TypeError, ValueError):
                status = "failed"
                break
            if not isinstance(arr, list):
                status = "failed"
                break
            if resp[4] == 200 and not arr:
                break
            kept.append(arr)
        outcomes[run_id] = (status, kept)
    ok = sorted((r[8], run_id) for run_id, r in by_run.items()
                if outcomes[run_id][0] == "ok" and outcomes[run_id][1])
    result, prev_by_source = {}, {}
    for started, run_id in ok:
        source = by_run[run_id][1]
        objs = [e for arr in outcomes[run_id][1] for e in arr if isinstance(e, dict)]
        contents = {}
        for e in objs:
            if e.get("id") is not None:
                contents.setdefault(str(e["id"]), set()).add(json.dumps(e, sort_keys=True))
        prev = prev_by_source.get(source)
        if prev is None:
            result[run_id] = (None, len(objs), None, None, None)
        else:
            p_run, p_contents = prev
            added = len(set(contents) - set(p_contents))
            removed = len(set(p_contents) - set(contents))
            changed = sum(1 for i in set(contents) & set(p_contents) if contents[i] != p_contents[i])
            result[run_id] = (p_run, len(objs), added, removed, changed)
        prev_by_source[source] = (run_id, contents)
    return result


def test_run_to_run_changes_brute_force(spark):
    t = datetime(2026, 10, 1)
    runs = [(1, 1, "u", 1, 3, 2, "sequential", None, datetime(2026, 10, 1)),
            (2, 1, "u", 1, 3, 2, "sequential", None, datetime(2026, 10, 2)),
            (3, 1, "u", 1, 3, 2, "sequential", None, datetime(2026, 10, 3)),
            (4, 1, "u", 1, 3, 2, "sequential", None, datetime(2026, 10, 4)),
            (5, 2, "u", 1, 1, 2, "sequential", None, datetime(2026, 10, 1))]
    # Made-up pages: run 2 edits b and drops c, run 3 fails, run 4 adds d and brings c back.
    page = [
        (1, 1, 1, 2, 200, '[{"id":"a"},{"id":"b","city":"X"}]', t, 1),
        (2, 1, 2, 2, 200, '[{"id":"c"}]', t, 1), (3, 1, 3, 2, 200, "[]", t, 1),
        (4, 2, 1, 2, 200, '[{"id":"a"},{"id":"b","city":"Y"}]', t, 1), (5, 2, 2, 2, 200, "[]", t, 1),
        (6, 3, 1, 2, 500, None, t, 1),
        (7, 4, 1, 2, 200, '[{"id":"a"},{"id":"b","city":"Y"}]', t, 1),
        (8, 4, 2, 2, 200, '[{"id":"c"},{"id":"d"},null]', t, 1),
        (9, 4, 3, 2, 200, "[]", t, 1),
        (10, 5, 1, 2, 200, '[{"id":"z"}]', t, 1),
    ]
    runs_df = spark.createDataFrame(runs, FETCH_RUNS_SCHEMA)
    pages_df = spark.createDataFrame(page, API_PAGES_SCHEMA)
    got = {r["run_id"]: (r["prev_run_id"], r["records"], r["added"], r["removed"], r["changed"])
           for r in page_records.run_to_run_changes(runs_df, pages_df).collect()}
    assert got == _brute_changes(runs, page)
    assert got[2] == (1, 2, 0, 1, 1) and got[4] == (2, 4, 2, 0, 0)

