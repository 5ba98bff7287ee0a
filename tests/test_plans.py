"""Physical-plan properties that keep the jobs scalable: pruned scans, partial aggregates, no Python."""

from pyspark.sql import functions as F

from strata.operators import cleanse, fetch
from strata.plans import fetching, quality
from strata.plans.inputs import api_pages, brewery_records, fetch_runs


def _plan(df):
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]


def test_partition_size_pass_reads_only_key_columns(spark, data_dir):
    clean = cleanse.silver_clean(brewery_records(spark, f"{data_dir}/sf0.001"))
    plan = _plan(clean.groupBy("country", "state").agg(F.count(F.lit(1))))
    schema = [line for line in plan.split("\n") if "ReadSchema" in line][0]
    assert "address_2" not in schema and "name" not in schema and "country" in schema


def test_fetch_walk_stays_on_the_jvm(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    kept, outcomes = fetch.fetch(fetch_runs(spark, folder), api_pages(spark, folder))
    for df in (kept, outcomes):
        plan = _plan(df)
        assert "Python" not in plan and "ArrowEval" not in plan
    assert "partial_min" in _plan(outcomes)


def test_column_profile_has_no_wide_expand(spark, data_dir):
    plan = _plan(quality.column_profile(spark, f"{data_dir}/sf0.001"))
    assert "Expand" not in plan
    assert plan.count("Exchange") <= 2


def test_drift_report_parses_each_record_once(spark, data_dir):
    plan = _plan(fetching.schema_drift_report(spark, f"{data_dir}/sf0.001"))
    assert plan.count("from_json") <= 2
