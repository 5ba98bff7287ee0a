"""Brewery type imputation: learn the type from records that carry a known code, predict the rest.

A multinomial naive Bayes model (Spark MLlib) over hashed word tokens of the name, city and
country is trained on records whose type is one of the known codes; records with a missing or
unknown type get the most probable known code and its probability. Training and scoring are
distributed MLlib stages; nothing is gathered on the driver beyond the model's per-class
token weights, whose size is fixed by the hashing dimension.
"""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, RegexTokenizer, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.operators.marts import KNOWN_TYPES

FEATURE_DIMENSION = 1 << 16


def _text(df: DataFrame) -> DataFrame:
    return df.withColumn("_text", F.concat_ws(" ", F.col("name"), F.col("city"), F.col("country")))


def fit_type_model(labelled: DataFrame) -> PipelineModel:
    """Fit the tokenizer → hashed term counts → naive Bayes pipeline on rows with a known type."""
    stages = [
        StringIndexer(inputCol="brewery_type", outputCol="_label", handleInvalid="error"),
        RegexTokenizer(inputCol="_text", outputCol="_tokens", pattern=r"[^\p{L}\p{N}]+", toLowercase=True),
        HashingTF(inputCol="_tokens", outputCol="_features", numFeatures=FEATURE_DIMENSION),
        NaiveBayes(featuresCol="_features", labelCol="_label", smoothing=1.0, modelType="multinomial"),
    ]
    return Pipeline(stages=stages).fit(_text(labelled))


def predict_types(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Rows with ``predicted_type`` and its probability ``confidence``."""
    labels = model.stages[0].labels
    scored = model.transform(_text(rows).withColumn("brewery_type", F.lit(labels[0])))
    to_label = IndexToString(inputCol="prediction", outputCol="predicted_type", labels=labels)
    out = to_label.transform(scored)
    return out.withColumn("confidence", F.array_max(vector_to_array("probability")))


def split_known(current: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(rows whose type is a known code, rows whose type is missing or unknown)."""
    known = F.col("brewery_type").isin(*KNOWN_TYPES)
    return current.filter(known), current.filter(~F.coalesce(known, F.lit(False)))


def impute_types(current: DataFrame) -> DataFrame:
    """Predicted types for rows without a known code, learned from those with one."""
    known, unknown = split_known(current)
    model = fit_type_model(known)
    scored = predict_types(model, unknown.withColumnRenamed("brewery_type", "recorded_type"))
    return scored.select("id", "name", "recorded_type", "predicted_type", "confidence")
