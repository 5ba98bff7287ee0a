"""Jobs over the current row per brewery: probable duplicates and type imputation."""

from pyspark.sql import DataFrame, SparkSession

from strata.operators import clusters, history, imputation
from strata.plans.inputs import brewery_records


def current_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The newest cleaned row per brewery id."""
    return history.current_view(history.merge_current(None, history.current_candidates(brewery_records(spark, folder))))


def duplicate_brewery_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Brewery ids linked through a shared phone or website host, as connected clusters."""
    return clusters.duplicate_clusters(current_rows(spark, folder))


def brewery_type_imputation(spark: SparkSession, folder: str) -> DataFrame:
    """A predicted type for records whose type is missing or not a known code."""
    return imputation.impute_types(current_rows(spark, folder))
