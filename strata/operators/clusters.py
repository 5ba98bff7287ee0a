"""Connected components of ids linked through shared keys (phone numbers, website hosts).

Links are kept as an id–key edge list rather than id–id pairs, so a key shared by many ids costs
one edge per id instead of one per pair. Components are found by minimum-label propagation:
each key takes the smallest label of its ids, each id the smallest label of its keys, until no
label changes. Every step is a partially aggregated ``groupBy`` plus a join, and the labels are
checkpointed each round to keep the plan short.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions.url import website_host
from strata.session import ensure_checkpoint_dir

MIN_PHONE_DIGITS = 7


def link_keys(current: DataFrame) -> DataFrame:
    """Edges (id, key): a cleaned phone of at least 7 characters, or a non-empty website host."""
    phone = F.when(F.char_length("phone") >= MIN_PHONE_DIGITS, F.concat(F.lit("phone:"), F.col("phone")))
    host = website_host(F.col("website_url"))
    site = F.when(host != "", F.concat(F.lit("host:"), host))
    keys = current.select("id", F.explode(F.array(phone, site)).alias("key"))
    return keys.filter(F.col("key").isNotNull()).distinct()


def components(edges: DataFrame, max_rounds: int = 1000) -> DataFrame:
    """(id, label) for every id of ``edges``, label being the smallest id in its component.

    Each round propagates labels through the keys and then lets every id take its label's own
    label (pointer jumping), which shortens long chains quickly. The loop ends when no label
    changes; ``max_rounds`` only guards against a runaway job and raises rather than return
    partial components.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    edges = edges.checkpoint()
    labels = edges.select("id").distinct().withColumn("label", F.col("id")).checkpoint()
    for _ in range(max_rounds):
        key_label = edges.join(labels, "id").groupBy("key").agg(F.min("label").alias("klabel"))
        proposed = edges.join(key_label, "key").groupBy("id").agg(F.min("klabel").alias("new"))
        stepped = (labels.join(proposed, "id", "left")
                   .select("id", F.least("label", F.coalesce("new", "label")).alias("label")))
        jumped = stepped.alias("s").join(
            stepped.select(F.col("id").alias("_lid"), F.col("label").alias("_ll")),
            F.col("s.label") == F.col("_lid"), "left")
        updated = jumped.select("id", F.least("label", F.coalesce("_ll", "label")).alias("label")).checkpoint()
        old = labels.withColumnRenamed("label", "_old")
        changed = (updated.join(old, "id").filter(F.col("label") != F.col("_old")).limit(1).count())
        labels = updated.select("id", "label")
        if changed == 0:
            return labels
    raise RuntimeError(f"labels did not converge in {max_rounds} rounds")


def duplicate_clusters(current: DataFrame) -> DataFrame:
    """Ids in clusters of two or more, with the cluster's smallest id and its size."""
    labels = components(link_keys(current))
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("cluster_size"))
    return (labels.join(sizes.filter(F.col("cluster_size") >= 2), "label")
            .select("id", F.col("label").alias("cluster_id"), F.col("cluster_size").cast("long")))
