"""A Merkle tree over the rows of a dataset, with a membership proof for every row.

Every row is a leaf, a hash of its columns. Rows are ranked within their partition, and a rank is
read as a number in base ``FANOUT``: grouping by all its digits but the last makes the first level
of nodes, dropping one more digit the next, and so on. Each node is a struct that nests its
children. A block of ``FANOUT ** BLOCK_DIGITS`` leaves is shuffled once, grouped level by level
without another shuffle, and stays one row of bounded size; the roots of the blocks are the leaves
of the next, 4,096 times smaller tree. At the end the nested structs are unfolded from the top:
each child takes along the hashes beside its path, so no node is ever joined to its siblings.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.common import written

FANOUT = 8
BLOCK_DIGITS = 4
BLOCK = FANOUT ** BLOCK_DIGITS


def digest(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def leaf_hash(columns: Sequence[Column]) -> Column:
    """The hash of a row: each value with its length in bytes, so that no two rows write alike; '-' for null."""
    parts = [column.cast("string") for column in columns]
    return digest(F.concat(*[F.coalesce(F.concat(F.octet_length(p).cast("string"), F.lit(":"), p), F.lit("-")) for p in parts]))


def fold(leaf: Column, path: Column) -> Column:
    """The root that ``leaf`` leads to with the sibling hashes of ``path``."""
    return F.aggregate(path, leaf, lambda node, step: digest(F.concat(step["left"], node, step["right"])))


def siblings(path: Column) -> Column:
    """All sibling hashes of ``path`` as one text, level by level, left to right."""
    return F.array_join(F.transform(path, lambda step: F.concat(step["left"], step["right"])), "")


def ranked(nodes: DataFrame, order: Sequence[str]) -> DataFrame:
    """``nodes`` with their ``rank`` (from 0) and the ``size`` of their tree, by ``order`` within each tree.

    The rows are sorted by ranges into files. A row's place in its file and the counts of the files
    before it give its rank, so a tree that holds most rows is still ranked by many tasks.
    """
    keys = ["tree", *order]
    stored = written(nodes.repartitionByRange(*keys).sortWithinPartitions(*keys), "manifest-order")
    placed = stored.select("*", F.col("_metadata.file_name").alias("file"), F.col("_metadata.row_index").alias("place"))
    runs = placed.groupBy("tree", "file").agg(F.min("place").alias("start"), F.count(F.lit(1)).alias("rows"),
                                              F.min(F.struct(*order)).alias("first"))
    # One run per tree and file. Counting by the first row's order keeps repeated rows apart by file.
    before = "(PARTITION BY tree ORDER BY first, file ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    runs = written(runs.select(F.col("tree").alias("run_tree"), F.col("file").alias("run_file"),
                               F.expr(f"coalesce(sum(rows) OVER {before}, 0) - start").alias("shift"),
                               F.expr("sum(rows) OVER (PARTITION BY tree)").alias("size")), "manifest-runs")
    here = F.col("tree").eqNullSafe(F.col("run_tree")) & (F.col("file") == F.col("run_file"))
    return placed.join(runs, here).select("tree", "size", (F.col("place") + F.col("shift")).alias("rank"), "hash", "item")


def grown(nodes: DataFrame) -> DataFrame:
    """Blocks of ranked nodes (tree, size, block, node), each node nesting its children down to the given ones."""
    digits = [F.pmod(F.floor(F.col("rank") / FANOUT ** level), F.lit(FANOUT)).cast("int").alias(f"digit{level}")
              for level in range(BLOCK_DIGITS)]
    rows = nodes.select("tree", "size", F.floor(F.col("rank") / BLOCK).alias("block"), *digits,
                        F.struct("hash", "item").alias("node")).repartition("tree", "block")
    for level in range(BLOCK_DIGITS):
        keys = ["tree", "size", "block", *[f"digit{upper}" for upper in range(level + 1, BLOCK_DIGITS)]]
        rows = rows.groupBy(*keys).agg(F.array_sort(F.collect_list(F.struct(f"digit{level}", "node"))).alias("run"))
        children = F.col("run.node")
        # A tree that has come down to one node has no further levels.
        combined = F.when(F.col("size") > FANOUT ** level, digest(F.array_join(children["hash"], ""))) \
            .otherwise(children[0]["hash"])
        rows = rows.select(*keys, F.struct(combined.alias("hash"), children.alias("children")).alias("node"))
    return written(rows, "manifest-blocks")


def unfolded(blocks: DataFrame, above: DataFrame) -> DataFrame:
    """The nodes that ``blocks`` were grown from: (item, hash, path, top).

    ``above`` has the path of each block (tree, block, path, top). Both are brought together by
    one grouping on the block.
    """
    both = blocks.select("tree", "block", "size", "node").unionByName(above, allowMissingColumns=True)
    first = lambda name: F.first(name, ignorenulls=True).alias(name)
    rows = both.groupBy("tree", "block").agg(first("size"), first("node"), first("path"), first("top"))
    for level in reversed(range(BLOCK_DIGITS)):
        hashes = F.col("node.children.hash")
        step = lambda place: F.struct(F.array_join(F.slice(hashes, F.lit(1), place), "").alias("left"),
                                      F.array_join(F.slice(hashes, place + 2, F.lit(FANOUT)), "").alias("right"))
        path = lambda place: F.when(F.col("size") > FANOUT ** level, F.concat(F.array(step(place)), F.col("path"))) \
            .otherwise(F.col("path"))
        child = F.explode(F.transform("node.children", lambda node, place: F.struct(node.alias("node"), path(place).alias("path"))))
        rows = rows.select("size", "top", child.alias("child")).select("size", "top", "child.node", "child.path")
    return rows.select("node.item", "node.hash", "path", "top")


def forest(nodes: DataFrame) -> tuple[DataFrame, list[DataFrame]]:
    """The root of every tree of ranked ``nodes`` (tree, hash), and the blocks of each height."""
    heights = []
    while True:
        blocks = grown(nodes)
        heights.append(blocks)
        if (blocks.agg(F.max("size")).head()[0] or 0) <= BLOCK:
            return blocks.select("tree", F.col("node.hash").alias("hash")), heights
        nodes = blocks.select("tree", F.ceil(F.col("size") / BLOCK).alias("size"), F.col("block").alias("rank"),
                              F.col("node.hash").alias("hash"), F.struct("tree", "block").alias("item"))


def with_paths(heights: list[DataFrame], tops: DataFrame) -> DataFrame:
    """The leaves of a forest with their paths, from the paths of its trees (tree, path, top)."""
    above = tops.withColumn("block", F.lit(0).cast("long"))
    for blocks in reversed(heights[1:]):
        above = unfolded(blocks, above).select("item.tree", "item.block", "path", "top")
    return unfolded(heights[0], above)


def membership_proofs(docs: DataFrame, columns: Sequence[str], id_column: str = "doc_id", partition_column: str = "lang",
                      carry: Sequence[Column] = ()) -> DataFrame:
    """One row per row of ``docs``: (its id, leaf, subroot, root, path, *carry).

    ``leaf`` hashes ``columns``. The leaves of a partition, by ascending id, form a tree with the
    root ``subroot``; the subroots, ordered by partition (null first), form one with the root
    ``root``. ``path`` holds the (left, right) sibling hashes of each level from the leaf to the
    root; :func:`fold` recomputes the root from them. Rows with equal ids are leaves of their own,
    ordered by their hash; null ids come first. An empty table has no rows and no root. Columns of
    ``docs`` that aren't named are ignored; ``carry`` holds named columns to pass through.
    """
    item = F.struct(F.col(id_column).alias("id"), *carry)
    leaves = written(docs.select(F.col(partition_column).cast("string").alias("tree"), F.col(id_column).alias("id"),
                                 leaf_hash([F.col(name) for name in columns]).alias("hash"), item.alias("item")), "manifest-leaves")
    roots, heights = forest(ranked(leaves, ["id", "hash"]))
    # The partitions' roots are the leaves of the last tree; its only key is the same for all.
    subroots = roots.select(F.lit("").alias("tree"), F.col("tree").alias("part"), "hash",
                            F.struct(F.col("tree").alias("part")).alias("item"))
    summit, upper = forest(ranked(subroots, ["part"]))
    start = F.array().cast("array<struct<left:string,right:string>>")
    tops = with_paths(upper, summit.select("tree", start.alias("path"), F.struct(F.col("hash").alias("root")).alias("top")))
    tops = tops.select(F.col("item.part").alias("tree"), "path", F.struct(F.col("hash").alias("subroot"), "top.root").alias("top"))
    found = with_paths(heights, tops)
    names = [name for name in found.schema["item"].dataType.names if name != "id"]
    return found.select(F.col("item.id").alias(id_column), F.col("hash").alias("leaf"), "top.subroot", "top.root", "path",
                        *[F.col("item").getField(name).alias(name) for name in names])
