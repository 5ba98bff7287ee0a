"""The cleaned columns of silver, each as one expression over the raw columns.

All of them fit into one projection: no shuffle, no Python, one code-generated stage.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions import text
from strata.schema import MERGED_AWAY, PARTITION_COLUMNS


def state_input() -> Column:
    """The value the cleaned state is derived from: raw state, or state_province when null."""
    return F.coalesce(F.col("state"), F.col("state_province"))


def address_1_input() -> Column:
    """The value the cleaned address_1 is derived from: street, or address_1 when null."""
    return F.coalesce(F.col("street"), F.col("address_1"))


def unify_state(df: DataFrame) -> DataFrame:
    """``state``, or ``state_province`` when ``state`` is null."""
    return df.withColumn("state", state_input())


def unify_address(df: DataFrame) -> DataFrame:
    """``address_1`` becomes ``street``, or the raw ``address_1`` when ``street`` is null."""
    return df.withColumn("address_1", address_1_input())


def drop_redundant(df: DataFrame) -> DataFrame:
    """Drop ``street`` and ``state_province`` (merged elsewhere into ``address_1`` and ``state``)."""
    return df.drop(*MERGED_AWAY)


def clean_address_line(line: Column) -> Column:
    """Address characters only, single spaces, no outer spaces."""
    return text.trim_spaces(text.collapse_spaces(text.clean_address(line)))


def clean_place_name(place: Column) -> Column:
    """Place-name characters only, no outer spaces."""
    return text.trim_spaces(text.clean_place(place))


def cleaned_expressions(df: DataFrame) -> dict[str, Column]:
    """The silver value of every column as an expression over the raw columns.

    Lets a report select raw inputs and cleaned values side by side in one projection.
    """
    return {name: F.col(name) for name in df.columns} | {
        "address_1": clean_address_line(address_1_input()),
        "address_2": clean_address_line(F.col("address_2")),
        "address_3": clean_address_line(F.col("address_3")),
        "brewery_type": text.lower_full(F.col("brewery_type")),
        "city": clean_place_name(F.col("city")),
        "country": text.trim_spaces(text.clean_country(text.lower_full(F.col("country")))),
        "phone": text.clean_phone(F.col("phone")),
        # Only the state itself is lower-cased: a value from state_province keeps its case.
        "state": clean_place_name(F.coalesce(text.lower_full(F.col("state")), F.col("state_province"))),
    }


def silver_clean(raw: DataFrame) -> DataFrame:
    """Clean raw records for silver and drop the merged-away columns.

    Extra columns (such as landing metadata) pass through unchanged in place.
    """
    cleaned = cleaned_expressions(raw)
    return raw.select(*[cleaned[name].alias(name) for name in raw.columns if name not in MERGED_AWAY])


def stored_keys(df: DataFrame, cols: Sequence[str] = PARTITION_COLUMNS) -> DataFrame:
    """Turn empty partition values into null, as a Hive-style partitioned write + read does.

    Both null and '' land in the default partition and read back as null, so counting over the
    in-memory table must apply the same mapping to agree with counts over stored silver.
    """
    return df.withColumns({c: F.nullif(F.col(c), F.lit("")) for c in cols})


def cleaned_for_silver(raw: DataFrame) -> DataFrame:
    """Cleaned rows with the columns in stored silver order and empty keys nulled."""
    clean = stored_keys(silver_clean(raw))
    rest = [c for c in clean.columns if c not in PARTITION_COLUMNS]
    return clean.select(*rest, *PARTITION_COLUMNS)
