"""Records inside fetched pages: flattening, schema drift and run-to-run changes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions import json as fj
from strata.operators import fetch
from strata.schema import DOUBLE_FIELDS, RAW_FIELDS


def flatten_pages(pages: DataFrame, keep: list[str], with_flag: bool = False) -> DataFrame:
    """One row per array element of each page: ``keep`` columns, ``position`` and the 16 fields.

    A null or non-object element gives a row with all 16 fields null, so each page yields
    exactly as many rows as its array has elements; ``with_flag`` adds ``is_object``.
    """
    exploded = (pages.select(*keep, F.posexplode_outer(fj.page_elements(F.col("body"))).alias("position", "e"))
                .filter(F.col("position").isNotNull()))
    return exploded.select(*keep, F.col("position").cast("int").alias("position"),
                           *[F.col(f"e.r.{c}").alias(c) for c in RAW_FIELDS],
                           *([F.col("e.is_object").alias("is_object")] if with_flag else []))


def records_of_runs(runs: DataFrame, responses: DataFrame) -> DataFrame:
    """Every element of every kept page of every run that did not fail, with run lineage."""
    kept, _ = fetch.fetch(runs, responses)
    return flatten_pages(kept, ["source_id", "run_id", "page"])


_NUMBER_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT")


def _wrong_type(field: str, value_type: F.Column) -> F.Column:
    """A present, non-null JSON value of the wrong type for ``field``."""
    if field in DOUBLE_FIELDS:
        ok = value_type.isin(*_NUMBER_TYPES) | value_type.startswith("DECIMAL")
    else:
        ok = value_type == "STRING"
    return value_type.isNotNull() & (value_type != "VOID") & ~ok


def schema_drift(runs: DataFrame, responses: DataFrame) -> DataFrame:
    """Per (record key, issue): records showing it and the sources serving them.

    Issues: ``unknown_key`` (a key outside the raw schema, compared case-sensitively),
    ``missing_key`` (a raw field absent) and ``wrong_type`` (a non-null value of the wrong JSON
    type). Records are the object elements of 2xx responses whose body is one JSON array.
    """
    resp = fetch.distinct_responses(responses)
    ok = resp.filter(F.col("status").between(200, 299) & fj.array_size(F.col("body")).isNotNull())
    with_source = ok.join(runs.select("run_id", "source_id"), "run_id")
    elements = (with_source.select(
        "source_id", "fetch_id",
        F.explode_outer(fj.elements(F.col("body"))).alias("e"))
        .filter(F.col("e.is_object")).select("source_id", F.col("e.text").alias("e"), F.col("e.value").alias("v")))
    records = elements.withColumn("keys", F.array_distinct(F.json_object_keys("e")))
    raw = F.array(*[F.lit(c) for c in RAW_FIELDS])
    # A variant's type name tells its JSON type ('VOID' for a JSON null, SQL null for an absent key).
    # The values come with the elements; only beside a record that repeats a key they are read again.
    records = records.withColumn("v", F.coalesce("v", F.try_parse_json("e")))
    field_type = lambda c: F.schema_of_variant(F.try_variant_get("v", f"$.{c}", "variant"))
    wrong = F.array(*[F.when(_wrong_type(c, field_type(c)), F.lit(c)) for c in RAW_FIELDS])
    issues = records.select(
        "source_id",
        F.concat(
            F.transform(F.array_except("keys", raw), lambda k: F.struct(k.alias("record_key"),
                                                                         F.lit("unknown_key").alias("issue"))),
            F.transform(F.array_except(raw, "keys"), lambda k: F.struct(k.alias("record_key"),
                                                                         F.lit("missing_key").alias("issue"))),
            F.transform(F.filter(wrong, lambda k: k.isNotNull()),
                        lambda k: F.struct(k.alias("record_key"), F.lit("wrong_type").alias("issue"))),
        ).alias("issues"))
    # explode_outer + a null filter: a plain explode would get an inferred size() > 0 filter
    # pushed below this projection, evaluating the whole issue list (and its parse) twice.
    flat = (issues.select("source_id", F.explode_outer("issues").alias("i")).filter(F.col("i").isNotNull())
            .select("source_id", "i.*"))
    return flat.groupBy("record_key", "issue").agg(
        F.count(F.lit(1)).alias("records"), F.count_distinct("source_id").alias("sources"))


def run_to_run_changes(runs: DataFrame, responses: DataFrame) -> DataFrame:
    """Per successful run: records, and ids added, removed and changed since the source's previous run."""
    kept, outcomes = fetch.fetch(runs, responses)
    order = fetch.successful_run_order(outcomes)
    flat = flatten_pages(kept, ["run_id"], with_flag=True)
    counts = flat.groupBy("run_id").agg(F.count(F.when(F.col("is_object"), 1)).cast("long").alias("records"))
    content = F.struct(*RAW_FIELDS)
    # Non-object elements flatten to all-null records, so skipping null ids leaves objects only.
    per_id = (flat.filter(F.col("id").isNotNull())
              .groupBy("run_id", "id").agg(F.array_sort(F.collect_set(content)).alias("contents")))
    cur = per_id.join(order.select("run_id", "source_id"), "run_id")
    # Each run's ids, shifted to the run that follows it, to be compared with that run's ids.
    nxt = order.filter(F.col("prev_run_id").isNotNull()).select(
        F.col("prev_run_id").alias("run_id"), F.col("run_id").alias("next_run_id"))
    prev = per_id.join(nxt, "run_id").select(F.col("next_run_id").alias("run_id"), "id",
                                              F.col("contents").alias("prev_contents"))
    has_prev = order.filter(F.col("prev_run_id").isNotNull()).select("run_id")
    cur_c = cur.join(has_prev, "run_id").select("run_id", "id", "contents")
    both = cur_c.join(prev, ["run_id", "id"], "full_outer")
    diff = both.groupBy("run_id").agg(
        F.count(F.when(F.col("prev_contents").isNull(), 1)).cast("long").alias("added"),
        F.count(F.when(F.col("contents").isNull(), 1)).cast("long").alias("removed"),
        F.count(F.when(F.col("contents").isNotNull() & F.col("prev_contents").isNotNull()
                       & (F.col("contents") != F.col("prev_contents")), 1)).cast("long").alias("changed"))
    out = order.join(counts, "run_id", "left").join(diff, "run_id", "left")
    first = F.col("prev_run_id").isNull()
    return out.select(
        "source_id", "run_id", "prev_run_id", F.coalesce("records", F.lit(0)).alias("records"),
        *[F.when(first, F.lit(None).cast("long")).otherwise(F.coalesce(c, F.lit(0))).alias(c)
          for c in ("added", "removed", "changed")])
