"""Feed quality reports: quarantine, column profiles and what the cleansing rules change.

Each report is one scan with a single (partially pre-aggregated) aggregation; reports with one
row per column are computed as one wide row and unpivoted with ``stack``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.operators import cleanse
from strata.schema import RAW_FIELDS

def quarantine_reason(df: DataFrame) -> Column:
    """The first reason that applies to a row, or null for a valid row."""
    empty = F.lit(True)
    for c in RAW_FIELDS:
        empty = empty & F.col(c).isNull()
    null_id = F.col("id").isNull() | (F.trim(F.col("id")) == "")
    lon, lat = F.col("longitude"), F.col("latitude")
    bad = (F.coalesce((lon < -180) | (lon > 180), F.lit(False))
           | F.coalesce((lat < -90) | (lat > 90), F.lit(False))
           | F.coalesce((lon == 0.0) & (lat == 0.0), F.lit(False)))
    return (F.when(empty, "empty_record").when(null_id, "null_id").when(bad, "bad_coordinates"))


def split_valid(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid rows, quarantined rows with a ``reason`` column) from one shared projection."""
    tagged = records.withColumn("reason", quarantine_reason(records))
    return tagged.filter(F.col("reason").isNull()).drop("reason"), tagged.filter(F.col("reason").isNotNull())


def quarantine(records: DataFrame) -> DataFrame:
    """Quarantined rows only, with the landing columns that locate them and the reason."""
    _, bad = split_valid(records)
    return bad.select("id", "snapshot_date", "source_file", "ingested_at", "reason")


def _unpivot(wide: DataFrame, names: Sequence[str], fields: Sequence[str], key: str) -> DataFrame:
    """Turn one wide row with columns ``<name>__<field>`` into one row per name."""
    args = []
    for n in names:
        args.append(F.lit(n))
        args += [F.col(f"{n}__{f}") for f in fields]
    return wide.select(F.stack(F.lit(len(names)), *args).alias(key, *fields))


def _as_text(field: T.StructField) -> Column:
    """A column's values as text, equal exactly when the values are equal (-0.0 counts as 0.0)."""
    c = F.col(field.name)
    if isinstance(field.dataType, (T.DoubleType, T.FloatType)):
        c = F.when(c == 0, F.lit(0.0)).otherwise(c)
    if isinstance(field.dataType, T.TimestampType):
        c = F.unix_micros(c)  # local time repeats an hour when summer time ends
    return c.cast("string")


def column_profile(df: DataFrame) -> DataFrame:
    """Per column: rows, nulls, empty strings, distinct non-null values and longest text.

    Every cell becomes a narrow (column, value) row and one ``groupBy`` counts each distinct
    value map-side first, so a value repeated across a third of the rows is combined before the
    shuffle; the per-column figures are then summed from the distinct values.
    """
    cells = [F.struct(F.lit(f.name).alias("column_name"), _as_text(f).alias("value"),
                      F.lit(isinstance(f.dataType, T.StringType)).alias("is_text"))
             for f in df.schema.fields]
    long = df.select(F.explode(F.array(*cells)).alias("c")).select("c.*")
    per_value = long.groupBy("column_name", "is_text", "value").agg(F.count(F.lit(1)).alias("n"))
    v, text = F.col("value"), F.col("is_text")
    return per_value.groupBy("column_name").agg(
        F.sum("n").cast("long").alias("row_count"),
        F.coalesce(F.sum(F.when(v.isNull(), F.col("n"))), F.lit(0)).cast("long").alias("nulls"),
        F.coalesce(F.sum(F.when(text & (v == ""), F.col("n"))), F.lit(0)).cast("long").alias("empties"),
        F.count(v).cast("long").alias("distinct_values"),
        F.max(F.when(text, F.char_length(v))).cast("int").alias("max_length"),
    )


# Cleaned columns measured by the impact report, each with the raw value it is derived from.
IMPACT_COLUMNS = ["brewery_type", "phone", "country", "state", "city", "address_1", "address_2", "address_3"]


def _inputs() -> dict[str, Column]:
    inputs = {c: F.col(c) for c in IMPACT_COLUMNS}
    inputs["state"] = cleanse.state_input()
    inputs["address_1"] = cleanse.address_1_input()
    return inputs


def cleansing_impact(raw: DataFrame) -> DataFrame:
    """Per cleaned column: rows, null results, changed values and values emptied by cleansing."""
    cleaned = cleanse.cleaned_expressions(raw)
    inputs = _inputs()
    aggs = []
    for c in IMPACT_COLUMNS:
        src, out = inputs[c], cleaned[c]
        aggs += [
            F.count(F.lit(1)).cast("long").alias(f"{c}__row_count"),
            F.count(F.when(out.isNull(), 1)).cast("long").alias(f"{c}__nulls"),
            F.count(F.when(src.isNotNull() & (out != src), 1)).cast("long").alias(f"{c}__changed"),
            F.count(F.when((src != "") & (out == ""), 1)).cast("long").alias(f"{c}__emptied"),
        ]
    return _unpivot(raw.agg(*aggs), IMPACT_COLUMNS, ["row_count", "nulls", "changed", "emptied"], "column_name")


def null_partition_causes(raw: DataFrame) -> DataFrame:
    """Why rows land in the null country / state partition: null, empty or emptied input."""
    cleaned = cleanse.cleaned_expressions(raw)
    inputs = {"country": F.col("country"), "state": cleanse.state_input()}
    parts = []
    for name, src in inputs.items():
        out = cleaned[name]
        cause = (F.when(out.isNotNull() & (out != ""), None)
                 .when(src.isNull(), "null_input")
                 .when(src == "", "empty_input")
                 .otherwise("emptied_by_cleansing"))
        parts.append(F.struct(F.lit(name).alias("column_name"), cause.alias("cause")))
    exploded = raw.select(F.explode(F.array(*parts)).alias("p")).select("p.*").filter(F.col("cause").isNotNull())
    return exploded.groupBy("column_name", "cause").agg(F.count(F.lit(1)).cast("long").alias("row_count"))


def case_split_locations(silver: DataFrame) -> DataFrame:
    """Locations split over several partitions only by letter case."""
    located = silver.filter(F.col("country").isNotNull() & (F.col("country") != "")
                            & F.col("state").isNotNull() & (F.col("state") != ""))
    pairs = located.groupBy("country", "state").agg(F.count(F.lit(1)).alias("n"))
    return (pairs.groupBy(F.lower("country").alias("country_fold"), F.lower("state").alias("state_fold"))
            .agg(F.count(F.lit(1)).cast("int").alias("spellings"), F.sum("n").cast("long").alias("row_count"))
            .filter(F.col("spellings") >= 2))


def location_spelling_variants(raw: DataFrame) -> DataFrame:
    """Per cleaned (country, state): the raw spellings that produced it, with row counts."""
    cleaned = cleanse.cleaned_expressions(raw)
    return (raw.select(F.nullif(cleaned["country"], F.lit("")).alias("country"),
                       F.nullif(cleaned["state"], F.lit("")).alias("state"),
                       F.col("country").alias("raw_country"), cleanse.state_input().alias("raw_state"))
            .groupBy("country", "state", "raw_country", "raw_state")
            .agg(F.count(F.lit(1)).cast("long").alias("row_count")))
