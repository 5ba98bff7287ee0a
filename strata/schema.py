"""Schemas of the lake's layers.

The raw record is the 16-key object the directory API serves. Silver drops the two columns that
are merged into others (``street`` into ``address_1``, ``state_province`` into ``state``) and
stores ``country`` and ``state`` as partition columns, so they come last when read back.
"""

from pyspark.sql import types as T

# The 16 keys of a raw directory record, in the API's order; all text except the coordinates.
RAW_FIELDS = [
    "id", "name", "brewery_type", "address_1", "address_2", "address_3", "city",
    "state_province", "postal_code", "country", "longitude", "latitude", "phone",
    "website_url", "state", "street",
]
DOUBLE_FIELDS = {"longitude", "latitude"}

RAW_SCHEMA = T.StructType(
    [T.StructField(n, T.DoubleType() if n in DOUBLE_FIELDS else T.StringType()) for n in RAW_FIELDS]
)

# Columns added when a page file is landed and loaded in the daily snapshot feed.
LANDING_FIELDS = [
    T.StructField("snapshot_date", T.DateType()),
    T.StructField("source_file", T.StringType()),
    T.StructField("ingested_at", T.TimestampType()),
]
RECORDS_SCHEMA = T.StructType(RAW_SCHEMA.fields + LANDING_FIELDS)

# Columns merged into others by the cleansing rules and then dropped.
MERGED_AWAY = ["street", "state_province"]

PARTITION_COLUMNS = ["country", "state"]

# Raw fields other than the id: a record's content when comparing versions.
CONTENT_FIELDS = [f for f in RAW_FIELDS if f != "id"]


def silver_schema(extra_fields=LANDING_FIELDS) -> T.StructType:
    """Silver as read back: cleaned raw columns, then any landing columns, then the partitions."""
    data = [f for f in RAW_SCHEMA.fields if f.name not in MERGED_AWAY + PARTITION_COLUMNS]
    parts = [T.StructField(c, T.StringType()) for c in PARTITION_COLUMNS]
    return T.StructType(data + list(extra_fields) + parts)


SILVER_SCHEMA = silver_schema()

FETCH_RUNS_SCHEMA = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("source_id", T.LongType()),
    T.StructField("base_url", T.StringType()),
    T.StructField("first_page", T.IntegerType()),
    T.StructField("last_page", T.IntegerType()),
    T.StructField("per_page", T.IntegerType()),
    T.StructField("fetch_mode", T.StringType()),
    T.StructField("triggered_by", T.StringType()),
    T.StructField("started_at", T.TimestampType()),
])

API_PAGES_SCHEMA = T.StructType([
    T.StructField("fetch_id", T.LongType()),
    T.StructField("run_id", T.LongType()),
    T.StructField("page", T.IntegerType()),
    T.StructField("per_page", T.IntegerType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("body", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("elapsed_ms", T.IntegerType()),
])

LANDED_FILES_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("content", T.StringType()),
    T.StructField("size_bytes", T.LongType()),
    T.StructField("modified_at", T.TimestampType()),
])

MART_GRAINS = {
    "type": ["brewery_type"],
    "location": ["country", "state"],
    "type_location": ["brewery_type", "country", "state"],
}
MART_TABLES = {"type": "by_type", "location": "by_location", "type_location": "by_type_location"}
