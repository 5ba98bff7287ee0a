"""Exact duplicates by distributed radix partitioning from the first byte on.

Texts are ordered by length and then by their characters. Each step splits every group by the
next digit, a run of characters that grows from step to step. A text that is alone in its group
is settled, and so is a group whose texts have ended: its members are equal. No digest decides.

A step counts the rows of each (group, digit) with a partially aggregated ``groupBy``, so a group
that holds a third of all rows costs one row per task in the shuffle. Only texts that still share
their whole prefix with another text go on to the next step.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.common import ascii_lower, written

FIRST_DIGIT = 64
DIGIT_GROWTH = 16
#: Larger tables of cells are joined by shuffle, as the driver would hold a broadcast one whole.
BROADCAST_BYTES = 32 << 20


def joinable(cells: DataFrame) -> DataFrame:
    """``cells`` marked for broadcast if they take few bytes, and for a merge join otherwise.

    Digits grow from step to step, so neither the number of cells nor the size of their compressed
    files tells what a broadcast takes. A cell with very many texts is split by Spark's skew handling.
    """
    size = cells.agg(F.sum(F.octet_length("digit") + 64)).head()[0] or 0
    return F.broadcast(cells) if size <= BROADCAST_BYTES else cells.hint("merge")


def duplicate_groups(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                     carry: Sequence = ()) -> DataFrame:
    """One row per row of ``docs``: (doc_id, keep_id, group_size, kept, *carry).

    Texts are equal when they are identical after lower-casing A-Z; a null text counts as empty.
    ``keep_id`` is the largest id among equal texts. Rows that repeat an id with the same text are
    one document and are kept or dropped together. A null id is never the one to keep unless its
    group has no other. An empty table gives an empty result. ``carry`` holds named columns of
    ``docs`` to pass through; other columns are ignored.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    carried = F.struct(F.lit(0).alias("_"), *carry)
    rest = docs.select(F.col(id_column).alias("doc_id"), carried.alias("carry"),
                       F.octet_length(text).cast("long").alias("node"), text.alias("tail"))
    width, settled = FIRST_DIGIT, []
    while True:
        keyed = rest.withColumns({"digit": ascii_lower(F.substring("tail", 1, width))})
        cells = written(keyed.groupBy("node", "digit")
                        .agg(F.count(F.lit(1)).alias("size"), F.max("doc_id").alias("keep_id"))
                        .filter("size > 1"), "radix-cells")
        # Numbered on the written table, so that a task which runs again gives the same numbers.
        cells = cells.withColumn("next", F.monotonically_increasing_id())
        ended = F.col("size").isNull() | (F.length("tail") <= width)
        split = (keyed.join(joinable(cells), ["node", "digit"], "left")
                 .select("doc_id", "carry", F.coalesce("size", F.lit(1)).cast("long").alias("group_size"),
                         F.when(F.col("size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id")).alias("keep_id"),
                         F.col("next").alias("node"), ended.alias("ended"),
                         F.when(~ended, F.expr(f"substring(tail, {width + 1})")).alias("tail")))
        split = written(split, "radix-split")
        settled.append(split.filter("ended"))
        rest = split.filter("not ended").select("doc_id", "carry", "node", "tail")
        if rest.isEmpty():
            break
        width *= DIGIT_GROWTH
    found = reduce(DataFrame.unionByName, settled)
    names = [name for name in found.schema["carry"].dataType.names if name != "_"]
    return found.select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
                        *[F.col("carry").getField(name).alias(name) for name in names])
