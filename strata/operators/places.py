"""One spelling for each country and state that differ only by case, accents, spaces or dashes."""

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.functions import text
from strata.schema import PARTITION_COLUMNS


@F.pandas_udf(T.StringType())
def _letters(values: pd.Series) -> pd.Series:
    """The letters of canonically decomposed text: accents become marks of their own and go."""
    letters = lambda value: "".join(c for c in unicodedata.normalize("NFD", value) if unicodedata.category(c)[0] == "L")
    return values.map(letters, na_action="ignore")


def fold(column: str) -> F.Column:
    """What spellings of one place have in common: lower-case letters without accents; null if none."""
    return F.nullif(_letters(text.lower_full(column)), F.lit(""))


def spellings(silver: DataFrame) -> DataFrame:
    """Each (country, state) pair of ``silver`` with its rows and the spelling its place should have.

    Pairs with equal folds are one place. A country takes the spelling most of its rows have, a
    state the one most rows of the place have; of equally frequent ones the first in code point
    order. A value without letters becomes null. Only distinct pairs are folded and compared.
    """
    pairs = silver.groupBy(*PARTITION_COLUMNS).agg(F.count(F.lit(1)).alias("rows"))
    folded = pairs.select("*", fold("country").alias("country_fold"), fold("state").alias("state_fold"))

    def most_frequent(column: str, place: list[str]) -> F.Column:
        total = F.sum("rows").over(Window.partitionBy(*place, column))
        best = F.min(F.struct(-F.col(f"{column}_rows"), column)).over(Window.partitionBy(*place))
        return total, F.when(F.col(f"{column}_fold").isNotNull(), best[column])

    by_country, country = most_frequent("country", ["country_fold"])
    by_state, state = most_frequent("state", ["country_fold", "state_fold"])
    return (folded.withColumns({"country_rows": by_country, "state_rows": by_state})
            .withColumns({"new_country": country, "new_state": state})
            .select(*PARTITION_COLUMNS, "rows", "new_country", "new_state"))


def respelled(silver: DataFrame, pairs: DataFrame) -> DataFrame:
    """``silver`` with the new spellings of ``pairs``; all other columns and all rows stay."""
    old = pairs.select(F.col("country").alias("_country"), F.col("state").alias("_state"), "new_country", "new_state")
    same = F.col("country").eqNullSafe(F.col("_country")) & F.col("state").eqNullSafe(F.col("_state"))
    new = {"country": F.col("new_country"), "state": F.col("new_state")}
    return silver.join(old, same).select(*[new.get(c, F.col(c)).alias(c) for c in silver.columns])


def repaired_places(pairs: DataFrame) -> DataFrame:
    """One row per place as respelled: its rows and how many spellings it had.

    Values without letters are all null here, so they count as one spelling.
    """
    lettered = lambda column: F.when(F.col(f"new_{column}").isNotNull(), F.col(column))
    before = F.struct(*[lettered(c).alias(c) for c in PARTITION_COLUMNS])
    return (pairs.groupBy(F.col("new_country").alias("country"), F.col("new_state").alias("state"))
            .agg(F.sum("rows").alias("row_count"), F.count_distinct(before).alias("spellings")))
