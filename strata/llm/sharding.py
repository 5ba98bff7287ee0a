"""Shards by a consistent-hash ring with virtual nodes and bounded loads.

Every shard owns ``virtual_nodes`` points on a ring of hash values, and each point owns the arc
that ends in it. A key belongs to the arc it hashes into. An arc has room for its part of the
shard's capacity; keys beyond that continue clockwise to the next arc with room. With no slack the
shards' counts differ by at most one; with some slack fewer keys leave their home arc.

Only the keys' positions are ranked within their arcs. The plan that says where overflowing keys
go has one row per arc and is made with running sums over the arcs' counts.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.common import written

RING_BITS = 32
CELL_BITS = 10


def ring(spark, shards: int, virtual_nodes: int) -> DataFrame:
    """(arc, shard, start, stop): the arcs in clockwise order, each with the shard that owns it.

    What lies past the last point belongs to the first point's shard, as an arc of its own.
    """
    size = 1 << RING_BITS
    points = (spark.range(shards * virtual_nodes)
              .select((F.col("id") % shards).cast("int").alias("shard"), F.expr(f"id div {shards}").alias("copy"))
              .select("shard", F.pmod(F.xxhash64(F.lit("node"), "shard", "copy"), F.lit(size)).alias("stop")))
    points = points.groupBy("stop").agg(F.min("shard").alias("shard"))
    first = points.agg(F.min_by("shard", "stop").alias("shard")).select(F.lit(size).alias("stop"), "shard")
    clockwise = Window.orderBy("stop")
    return (points.unionByName(first)
            .select((F.row_number().over(clockwise) - 1).alias("arc"), "shard",
                    F.lag("stop", 1, 0).over(clockwise).alias("start"), "stop"))


def overflow_plan(arcs: DataFrame, shards: int, slack: float) -> DataFrame:
    """(arc, first, last, shard, first_slot): where the keys of each arc go, by their rank in it.

    ``arcs`` holds every arc with its number of keys, ``held``. Keys that find no room queue up
    clockwise and fill the next free places in their order; the walk starts where the queue is
    empty. All windows here run over one row per arc.
    """
    shard, clockwise = Window.partitionBy("shard"), Window.orderBy("turn")
    whole = Window.partitionBy()
    length = F.col("stop") - F.col("start")
    capacity = F.when(F.lit(slack) > 0, F.ceil(F.col("rows") * (1 + slack) / shards)).otherwise(
        F.expr(f"rows div {shards}") + (F.col("shard") < F.col("rows") % shards).cast("long"))
    part = F.sum(length).over(shard.orderBy("arc")) / F.sum(length).over(shard)
    plan = (arcs.withColumn("rows", F.sum("held").over(whole)).withColumn("filled", F.round(capacity * part).cast("long"))
            .withColumn("room", F.col("filled") - F.lag("filled", 1, 0).over(shard.orderBy("arc"))))
    plan = plan.withColumn("excess", F.sum(F.col("held") - F.col("room")).over(Window.orderBy("arc")))
    plan = (plan.withColumn("start_after", F.min(F.struct("excess", "arc")).over(whole)["arc"])
            .withColumn("turn", F.pmod(F.col("arc") - F.col("start_after") - 1, F.count(F.lit(1)).over(whole))))
    plan = plan.withColumn("excess", F.sum(F.col("held") - F.col("room")).over(clockwise))
    plan = plan.withColumn("queue", F.col("excess") - F.least(F.lit(0), F.min("excess").over(clockwise)))
    plan = (plan.withColumn("stay", F.least("held", "room"))
            .withColumn("taken", F.least(F.lag("queue", 1, 0).over(clockwise), F.col("room") - F.col("stay"))))
    before = clockwise.rowsBetween(Window.unboundedPreceding, -1)
    plan = (plan.withColumn("first_slot", F.sum(F.col("stay") + F.col("taken")).over(shard.orderBy("arc")) - F.col("stay") - F.col("taken"))
            .withColumn("sent_before", F.coalesce(F.sum(F.col("held") - F.col("stay")).over(before), F.lit(0)))
            .withColumn("taken_before", F.coalesce(F.sum("taken").over(before), F.lit(0))))
    home = plan.filter("stay > 0").select("arc", F.lit(0).cast("long").alias("first"), F.col("stay").alias("last"), "shard", "first_slot")
    # Senders and takers both cut the queue into intervals; every cut starts a piece that has one of each.
    cuts = (plan.filter("held > stay").select(F.col("sent_before").alias("at"), F.struct("arc", "stay", "sent_before", (F.col("held") - F.col("stay")).alias("sent")).alias("sender"), F.lit(None).alias("taker"))
            .unionByName(plan.filter("taken > 0").select(
                F.col("taken_before").alias("at"), F.lit(None).alias("sender"),
                F.struct("shard", (F.col("first_slot") + F.col("stay")).alias("slot"), "taken_before").alias("taker"))))
    cuts = cuts.groupBy("at").agg(F.max("sender").alias("sender"), F.max("taker").alias("taker"))
    queue = Window.orderBy("at")
    end = F.max(F.col("sender.sent_before") + F.col("sender.sent")).over(whole)
    pieces = (cuts.withColumn("end", F.coalesce(F.lead("at").over(queue), end))
              .withColumn("sender", F.last("sender", ignorenulls=True).over(queue))
              .withColumn("taker", F.last("taker", ignorenulls=True).over(queue)))
    rank = F.col("sender.stay") - F.col("sender.sent_before")
    moved = pieces.select("sender.arc", (F.col("at") + rank).alias("first"), (F.col("end") + rank).alias("last"), "taker.shard",
                          (F.col("taker.slot") + F.col("at") - F.col("taker.taken_before")).alias("first_slot"))
    return home.unionByName(moved)


def assign_shards(rows: DataFrame, key: str = "doc_id", shards: int = 16, virtual_nodes: int = 64,
                  slack: float = 0.0) -> DataFrame:
    """``rows`` with ``shard`` (from 0) and ``slot`` (from 0 without gaps in each shard).

    No shard gets more than its capacity: an equal part of the rows, times 1 + ``slack``. A null
    key has its own place on the ring. Rows with equal keys lie next to each other on the ring and
    are dealt in an unspecified order. Columns named ``shard`` or ``slot`` are replaced. An empty
    table gives an empty result.
    """
    shift = RING_BITS - CELL_BITS
    arcs = written(ring(rows.sparkSession, shards, virtual_nodes), "ring")
    # An arc is found by equality on a coarse cell of the ring, then by its bounds.
    first, last = F.shiftright("start", shift), F.shiftright(F.col("stop") - 1, shift)
    cells = arcs.select(F.col("arc").alias("_arc"), F.col("start").alias("_start"), F.col("stop").alias("_stop"),
                        F.explode(F.sequence(first, last)).alias("_cell"))

    def placed(table: DataFrame) -> DataFrame:
        place = F.pmod(F.xxhash64(F.lit("key"), F.col(key)), F.lit(1 << RING_BITS))
        table = table.withColumn("_place", place).withColumn("_cell", F.shiftright("_place", shift))
        return (table.join(F.broadcast(cells), "_cell")
                .filter((F.col("_place") >= F.col("_start")) & (F.col("_place") < F.col("_stop"))))

    counts = placed(rows.select(key)).groupBy(F.col("_arc").alias("arc")).agg(F.count(F.lit(1)).alias("held"))
    counted = written(arcs.join(counts, "arc", "left").fillna(0, ["held"]), "ring-counts")
    pieces = written(overflow_plan(counted, shards, slack), "ring-plan").select(
        F.col("arc").alias("_arc"), F.col("first").alias("_first"), F.col("last").alias("_last"), "shard", "first_slot")
    kept = [name for name in rows.columns if name not in ("shard", "slot")]
    ranked = placed(rows.select(*kept)).withColumn(
        "_rank", F.row_number().over(Window.partitionBy("_arc").orderBy("_place", key)) - 1)
    return (ranked.join(F.broadcast(pieces), "_arc").filter((F.col("_rank") >= F.col("_first")) & (F.col("_rank") < F.col("_last")))
            .select(*kept, "shard", (F.col("first_slot") + F.col("_rank") - F.col("_first")).alias("slot")))
