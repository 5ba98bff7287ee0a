"""Directory jobs against plain Python: salvage, neighbours, daily counts and place spellings."""

import json
import math
import random
import re
import unicodedata
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta

import pytest

from strata.operators import cleanse, daily_counts, nearest, places, salvage
from strata.plans import directory
from strata.schema import LANDED_FILES_SCHEMA, RECORDS_SCHEMA, SILVER_SCHEMA
from strata.sources import storage
from tests.helpers import bag


def test_every_cut_keeps_the_records_before_it():
    """A text cut off anywhere gives exactly the objects that end before the cut."""
    objects = ['{"id": "a", "x": {"id": "inner"}}', '{"id":"b]},{"}', '{\n "id": "c",\n "n": [1, {"id": 2}]\n}']
    text = " [" + " ,\n".join(objects) + "] "
    ends = [text.index(o) + len(o) for o in objects]
    for cut in range(len(text) + 1):
        records, damaged = salvage.whole_records(text[:cut])
        assert records == [o for o, end in zip(objects, ends) if end <= cut]
        assert damaged == (cut < len(text) - 1)


@pytest.mark.parametrize("text, found, damaged", [
    ('{"id":1}\n{"id":2}', 2, False), ('[{"id":1}] [{"id":2}]', 2, False), ('["message"]', 0, False), ("[]", 0, False),
    ("", 0, True), ("[[{}]]", 0, False), ('[{"id":1},]', 1, True), ('[{"id":1} {"id":2}]', 1, True), ('[{"id":NaN}]', 0, True),
    ('null 1 {"id":1} ] {"id":2}', 1, True), ("[" * 100_000, 0, True), ('[{"a":1}', 1, True), ("oops", 0, True)])
def test_odd_texts(text, found, damaged):
    records, broken = salvage.whole_records(text)
    assert (len(records), broken) == (found, damaged)


def test_newest_file_wins_and_old_ids_stay(spark, scratch):
    """Made-up page files of one folder, two of them damaged."""
    at = lambda hour: datetime(2026, 10, 1, hour)
    files = [("/s/b/1.json", '[{"id":"a","name":"old"},{"id":"gone","postal_code":1.50,"latitude":"NaN"},{"id":"cut', at(1)),
             ("/s/b/2.json", '[{"id":"a","name":"new","country":" ALDORIA. ","state":""},\n null, {"id":"a","name":"last"}]', at(2)),
             ("/s/b/3.json", '[{"id":"a","name":"tie, smaller path"}]', at(2)), ("/s/c/1.json", '[{"id":"a"},{"name":"no id"},', at(1))]
    files[2] = ("/s/b/10.json", *files[2][1:])
    rows = [(path, text, len(text), when) for path, text, when in files]
    silver, damaged = directory.rebuild_directories(spark.createDataFrame(rows, LANDED_FILES_SCHEMA), scratch, "v")
    found = {(r["folder"], r["id"]): r for r in silver.collect()}
    assert set(found) == {("/s/b", "a"), ("/s/b", "gone"), ("/s/c", "a")}
    assert (found["/s/b", "a"]["name"], found["/s/b", "a"]["path"]) == ("last", "/s/b/2.json")
    assert (found["/s/b", "gone"]["postal_code"], found["/s/b", "gone"]["latitude"]) == ("1.50", None)
    assert {tuple(r) for r in damaged.collect()} == {("/s/b/1.json", 2), ("/s/c/1.json", 2)}


def test_rebuild_equals_plain_python(spark, data_dir):
    """Every id with its newest file, where objects are cut out of the text by matching braces."""
    folder = f"{data_dir}/sf0.01"
    newest = {}
    for path, content, _, modified in spark.read.parquet(f"{folder}/landed_files.parquet").collect():
        depth, start, quoted = 0, 0, False
        for m in re.finditer(r'\\.|["{}]', content, re.S):
            if m.group() == '"':
                quoted = not quoted
            elif not quoted and m.group() == "{":
                start, depth = (start if depth else m.start()), depth + 1
            elif not quoted and m.group() == "}":
                depth -= 1
                record = json.loads(content[start:m.end()]) if depth == 0 else {}
                if record.get("id") is not None:
                    key, order = (path.rpartition("/")[0], str(record["id"])), (modified, path, m.end())
                    found = order, record.get("name")
                    newest[key] = max(newest.get(key, found), found, key=lambda v: v[0])
    found = {(r["folder"], r["id"]): (r["path"], r["name"]) for r in directory.site_directory_rebuild(spark, folder).collect()}
    assert found == {key: (order[1], name) for key, (order, name) in newest.items()} and found


def plain_distance(a, b):
    (x, y), (u, v) = [[math.radians(c) for c in p] for p in (a, b)]
    h = math.sin((v - y) / 2) ** 2 + math.cos(y) * math.cos(v) * math.sin((u - x) / 2) ** 2
    return round(2 * 6_371_000 * math.asin(math.sqrt(min(1.0, h))))


@pytest.mark.parametrize("count", [0, 1, 4, 400])
def test_neighbours_equal_all_pairs(spark, monkeypatch, count):
    """Made-up places: a crowded town, one shared address, both sides of the date line and the poles."""
    random.seed(count)
    monkeypatch.setattr(nearest, "FULLEST_CUBE", 20)
    near = lambda lon, lat, by: (lon + random.uniform(-by, by), lat + random.uniform(-by, by))
    kinds = [lambda: near(10, 50, 0.01), lambda: (7.5, 47.5), lambda: (random.choice([-1, 1]) * random.uniform(179.9, 180), 1.0),
             lambda: (random.uniform(-180, 180), random.choice([-1, 1]) * random.uniform(89.9, 90)), lambda: near(0, 0, 85)]
    rows = [(f"id{i}", *random.choice(kinds)()) for i in range(count)]
    found = nearest.nearest_listings(spark.createDataFrame(rows, "id string, longitude double, latitude double"), 3).collect()
    wanted = set()
    for i, *here in rows:
        others = sorted((plain_distance(here, there), j) for j, *there in rows if j != i)[:3]
        wanted |= {(i, rank, j, d) for rank, (d, j) in enumerate(others, 1)}
    assert {tuple(r) for r in found} == wanted and len(found) == len(wanted)


def test_usable_positions(spark):
    day, t = date(2026, 10, 1), datetime(2026, 10, 2)
    record = lambda i, lon, lat, when: (i, *[None] * 9, lon, lat, *[None] * 4, day + timedelta(when), None, t)
    rows = [record("a", 1.0, 2.0, 0), record("a", 999.0, 2.0, 1), record("b", 0.0, 0.0, 0), record("c", float("nan"), 1.0, 0),
            record("d", None, 1.0, 0), record("e", 0.0, 5.0, 0), record("e", 0.0, 6.0, 0), record(None, 1.0, 1.0, 0)]
    found = nearest.positions(spark.createDataFrame(rows, RECORDS_SCHEMA)).collect()
    assert {tuple(r) for r in found} == {("a", 1.0, 2.0), ("e", 0.0, 6.0)}


def test_daily_counts_equal_counting_each_day(spark, data_dir):
    silver = cleanse.cleaned_for_silver(spark.read.parquet(f"{data_dir}/sf0.001/brewery_records.parquet"))
    rows = silver.select("id", "snapshot_date", "ingested_at", "brewery_type", "country", "state").collect()
    rank = lambda group: [(v is not None, v or "") for v in group]
    newest, days = defaultdict(dict), sorted({r["snapshot_date"] for r in rows})
    for i, day, loaded, *group in rows:
        if i is not None:
            newest[i][day] = max(newest[i].get(day, (loaded, group)), (loaded, group), key=lambda v: (v[0], rank(v[1])))
    wanted = Counter()
    for seen in newest.values():
        for day in days:
            if min(seen) <= day <= max(seen):
                wanted[(day, *seen[max(d for d in seen if d <= day)][1])] += 1
    found = daily_counts.daily_listings(silver).collect()
    assert {tuple(r[:4]): r[4] for r in found} == wanted and len(found) == len(wanted)


def plain_fold(value):
    letters = "".join(c for c in unicodedata.normalize("NFD", (value or "").lower()) if unicodedata.category(c)[0] == "L")
    return letters or None


def test_one_spelling_per_place(spark, scratch):
    pairs = ([("frankreich", "Île-de France")] * 3 + [("frank reich", "ile de france")] * 3 + [("fränkreich", "ÎLE")] + [("frankreich", None)]
             + [("frankreich", "--"), ("", "x"), (None, "X"), ("서울", "a"), (unicodedata.normalize("NFD", "서울"), "A")])
    silver = spark.createDataFrame([(str(i), *[None] * 14, *pair) for i, pair in enumerate(pairs)], SILVER_SCHEMA)
    found = {tuple(r) for r in directory.republish_places(silver, scratch, "v").collect()}
    assert found == {("frankreich", "ile de france", 6, 2), ("frankreich", "ÎLE", 1, 1), ("frankreich", None, 2, 1),
                     (None, "X", 2, 2), (unicodedata.normalize("NFD", "서울"), "A", 2, 2)}
    stored = storage.read_current(spark, scratch, SILVER_SCHEMA).collect()
    assert sorted(int(r["id"]) for r in stored) == list(range(len(pairs)))


def test_repair_of_the_feed(spark, data_dir, scratch):
    """No two places share a fold, and nothing but country and state changes."""
    silver = cleanse.silver_clean(spark.read.parquet(f"{data_dir}/sf0.001/brewery_records.parquet")).select(*SILVER_SCHEMA.fieldNames())
    found = directory.republish_places(silver, scratch, "v").collect()
    folds = [(plain_fold(r["country"]), plain_fold(r["state"])) for r in found]
    assert len(set(folds)) == len(folds) and sum(r["row_count"] for r in found) == silver.count()
    rest = [c for c in silver.columns if c not in ("country", "state")]
    assert bag(storage.read_current(spark, scratch, SILVER_SCHEMA).select(*rest).collect()) == bag(silver.select(*rest).collect())
