"""Training labels: the held-out part and a bounded sample of the rest."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HELD_OUT_PART = 5


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training: a fifth of all ids, by a checksum of the id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % HELD_OUT_PART == 0, F.lit(False))


def training_labels(labels: DataFrame, label: str, rows: int) -> DataFrame:
    """(doc_id, label): at most ``rows`` labelled ids that are not held out, chosen by their hash.

    Rows without an id or label are left out; of several labels for one id the largest counts.
    """
    usable = labels.filter(F.col("doc_id").isNotNull() & F.col(label).isNotNull() & ~held_out(F.col("doc_id")))
    return (usable.groupBy("doc_id").agg(F.max(label).cast("int").alias("label"))
            .orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows))
