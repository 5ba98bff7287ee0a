"""The corpus pipeline: raw documents to decontaminated token ids, one written table per stage."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm import decontaminate, exact_dedup, jaccard_join, labels, pieces, quality
from strata.llm.common import broadcast_if_small, small_batches, written
from strata.llm.queries import piece_model, table
from strata.session import work_dir

#: Documents below this quality score go.
LEAST_QUALITY = 0.3


def without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """``docs`` without the ids in ``dropped``; rows without an id stay."""
    return docs.join(broadcast_if_small(written(dropped, "dropped")), "doc_id", "left_anti").select(*docs.columns)


def keep_good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    small_batches(spark)
    known = labels.training_labels(table(spark, folder, "labels"), "quality", quality.TRAINING_ROWS)
    scores = quality.score_quality(docs, known)
    return without(docs, scores.filter(F.col("score") < LEAST_QUALITY).select("doc_id"))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    return without(docs, exact_dedup.duplicate_groups(docs).filter("not kept").select("doc_id"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group of similar texts."""
    return without(docs, jaccard_join.linked_texts(docs).filter("doc_id != component_id").select("doc_id"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that hold too much of a benchmark's text."""
    found = decontaminate.contamination(docs, table(spark, folder, "benchmark"))
    return without(docs, found.filter("contaminated").select("doc_id"))


def encode_pieces(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents as piece ids, with whether decoding gives the text back."""
    small_batches(spark)
    model = piece_model(spark)
    coded = docs.select("doc_id", "lang", "source", "text", pieces.round_trip(F.col("text"), model).alias("coded")).select("*", "coded.*")
    same = F.coalesce("text", F.lit("")) == F.col("decoded")
    return coded.select("doc_id", "lang", "source", "ids", F.size("ids").cast("long").alias("n_tokens"), same.alias("round_trip"))


STAGES = [
    ("quality classifier", keep_good_quality),
    ("exact dedup", drop_exact_copies),
    ("n-gram Jaccard join", drop_near_copies),
    ("benchmark decontamination", drop_contaminated),
    ("SentencePiece encoding and decoding", encode_pieces),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in ``folder``; each stage reads what the last one wrote."""
    docs = table(spark, folder, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = work_dir(spark, f"corpus-{number}")
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
