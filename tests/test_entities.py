"""Duplicate clusters against a brute-force union-find, and type imputation's held-out accuracy."""

import random

from pyspark.sql import functions as F

from strata.functions.url import website_host
from strata.operators import clusters, imputation
from strata.plans import entities


def union_find(rows):
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    owner = {}
    for id_, phone, host in rows:
        parent.setdefault(id_, id_)
        keys = ([f"p{phone}"] if phone is not None and len(phone) >= 7 else []) + ([f"h{host}"] if host else [])
        for k in keys:
            if k in owner:
                a, b = find(owner[k]), find(id_)
                parent[max(a, b)] = min(a, b)
            else:
                owner[k] = id_
    groups = {}
    for i in parent:
        groups.setdefault(find(i), []).append(i)
    return sorted((i, min(g), len(g)) for g in groups.values() if len(g) >= 2 for i in g)


def test_clusters_chains_and_a_hot_key(spark):
    rng = random.Random(7)
    rows = []
    # Made-up directory: a chain linked alternately by phone and host, a phone shared by many ids,
    # short phones that must not link, and ids with nothing to link.
    for i in range(30):
        rows.append((f"c{i:03d}", f"55500{i // 2:02d}" if i % 2 == 0 else f"55500{(i - 1) // 2:02d}",
                     f"https://www.chain{(i + 1) // 2}.example/x"))
    for i in range(200):
        rows.append((f"h{i:03d}", "9999999", None))
    for i in range(40):
        rows.append((f"s{i:03d}", "123456", f"http://site{rng.randint(0, 10)}.example"))
    rows.append(("lone", None, None))
    rows.append(("blank", "", ""))
    df = spark.createDataFrame(rows, "id string, phone string, website_url string")
    got = sorted(tuple(r) for r in clusters.duplicate_clusters(df).collect())
    hosts = {r["id"]: r["h"] for r in df.select("id", website_host(F.col("website_url")).alias("h")).collect()}
    assert got == union_find([(i, p, hosts[i]) for i, p, _ in rows])


def test_host_rule(spark):
    df = spark.createDataFrame([("HTTPS://WWW.Example.com/a/b",), ("example.com",), ("http://www.x.org",), ("",)],
                               "u string")
    assert [r[0] for r in df.select(website_host(F.col("u"))).collect()] == ["example.com", "example.com", "x.org", ""]


def test_clusters_match_brute_force_on_the_feed(spark, data_dir):
    cur = entities.current_rows(spark, f"{data_dir}/sf0.01")
    rows = [(r["id"], r["phone"], r["h"]) for r in
            cur.select("id", "phone", website_host(F.col("website_url")).alias("h")).collect()]
    got = sorted(tuple(r) for r in entities.duplicate_brewery_clusters(spark, f"{data_dir}/sf0.01").collect())
    assert got == union_find(rows)


def test_imputation_beats_the_majority_class_on_held_out_rows(spark, data_dir):
    cur = entities.current_rows(spark, f"{data_dir}/sf0.1")
    known, _ = imputation.split_known(cur)
    train, test = known.randomSplit([0.8, 0.2], seed=11)
    model = imputation.fit_type_model(train)
    scored = imputation.predict_types(model, test.withColumnRenamed("brewery_type", "truth"))
    n = scored.count()
    accuracy = scored.filter(F.col("predicted_type") == F.col("truth")).count() / n
    majority = test.groupBy("brewery_type").count().agg(F.max("count")).first()[0] / n
    assert n > 50
    assert accuracy >= majority


def test_imputation_covers_every_unknown_row(spark, data_dir):
    cur = entities.current_rows(spark, f"{data_dir}/sf0.01")
    _, unknown = imputation.split_known(cur)
    out = entities.brewery_type_imputation(spark, f"{data_dir}/sf0.01")
    assert out.count() == unknown.count()
    assert out.filter(~F.col("predicted_type").isin(*imputation.KNOWN_TYPES)).count() == 0
