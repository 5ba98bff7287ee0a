"""Removal of lines that repeat across the corpus, exactly or nearly, with built-in functions only.

Equal lines of every length form a group. Every distinct line of some length also gets a MinHash
signature over its character shingles. Bands of the signature bring likely pairs together, their
exact Jaccard similarity decides, and the linked lines form components. Of each only the first line stays.

A signature value is the minimum of ``hash XOR seed`` over the shingles, an ordinary aggregate
that Spark compiles. In a bucket each line is first paired with one line only, so thousands of near
copies give thousands of pairs. Lines of a bucket that this leaves in different components are then
paired with each other, unless bits of their signatures show that they are too far apart.
"""

import random
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.common import broadcast_if_small, written
from strata.operators.clusters import components

#: Shorter lines count as copies only if they are equal: labels such as "Page 1" and "Page 2" differ on purpose.
LEAST_CHARS = 20
SHINGLE_CHARS = 5
SIMILARITY = 0.8
#: With 12 bands of 4 values, 99.8 % of the pairs at the least similarity share a bucket.
BANDS, BAND_VALUES = 12, 4
#: Two bits of each value are kept. Pairs at the least similarity differ in 10 of the 96 on average, unrelated ones in 40.
MOST_BITS_APART = 26
#: Lines of a bucket that are paired with as many others under one join key.
BLOCK_LINES = 1000
#: Signed numbers of 64 bits, so that a seed can also turn the sign, and every hash can be the minimum.
SEEDS = [random.Random(number).getrandbits(64) - (1 << 63) for number in range(BANDS * BAND_VALUES)]
WIDTH = 2 * SHINGLE_CHARS
#: Shingles that are hashed in one row.
AT_ONCE = 8
#: So many rows of four numbers (32 MB) are broadcast to find the lines to compare; more are joined by shuffle.
WANTED_ROWS = 1_000_000


def units(line: Column) -> Column:
    """``line`` as UTF-16, where every character has two bytes (a rare one four)."""
    return F.encode(line, "UTF-16BE")


def last_start(coded: Column) -> Column:
    return F.greatest(F.octet_length(coded) - WIDTH + 1, F.lit(1))


def shingle(coded: Column, start: Column) -> Column:
    return F.xxhash64(F.substring(coded, start, F.lit(WIDTH)))


def shingle_set(line: Column) -> Column:
    starts = F.sequence(F.lit(1), last_start(units(line)), F.lit(2))
    # The text is encoded once, as the only element of an array, and not for every shingle.
    return F.array_distinct(F.flatten(F.transform(F.array(units(line)), lambda coded: F.transform(starts, lambda at: shingle(coded, at)))))


def filled_lines(docs: DataFrame) -> DataFrame:
    """(doc_id, number, line, a, b, row) of the lines that are not blank.

    ``a`` and ``b`` are hashes of the line, ``row`` is one of its place.
    """
    lines = docs.select("doc_id", F.posexplode_outer(F.split("text", "\n")).alias("number", "line"))
    lines = lines.select("doc_id", "number", F.trim("line").alias("line")).filter("line != ''")
    return lines.select("*", F.xxhash64("line").alias("a"), F.xxhash64(F.lit(1), "line").alias("b"), F.xxhash64("doc_id", "number").alias("row"))


def signatures(lines: DataFrame) -> DataFrame:
    """(text, a, b, row, repeated, low, high, bands): each distinct line with a number, one place and its signature.

    ``low`` and ``high`` hold the last two bits of every signature value, ``bands`` a hash for each band.
    """
    coded = lines.select("a", "b", "row", units(F.col("line")).alias("coded"))
    starts = F.sequence(F.lit(1), last_start(F.col("coded")), F.lit(2 * AT_ONCE))
    rows = coded.select("a", "b", "row", "coded", last_start(F.col("coded")).alias("last"), F.explode_outer(starts).alias("at"))
    hashes = [f"h{step}" for step in range(AT_ONCE)]
    # Past the end the last shingle counts again, which changes no minimum.
    rows = rows.select("a", "b", "row", *[shingle(F.col("coded"), F.least(F.col("at") + 2 * step, "last")).alias(name) for step, name in enumerate(hashes)])
    least = [F.min(F.least(*[F.col(name).bitwiseXOR(F.lit(seed)) for name in hashes])).alias(f"v{number}") for number, seed in enumerate(SEEDS)]
    found = rows.groupBy("a", "b").agg(F.min("row").alias("row"), (F.min("row") != F.max("row")).alias("repeated"), *least)
    bits = [reduce(Column.bitwiseOR, [F.shiftleft(F.shiftright(f"v{number}", place).bitwiseAND(F.lit(1)), number) for number in range(len(SEEDS))])
            for place in range(2)]
    bands = [F.xxhash64(F.lit(band), *[f"v{band * BAND_VALUES + step}" for step in range(BAND_VALUES)]) for band in range(BANDS)]
    return found.select(F.monotonically_increasing_id().alias("text"), "a", "b", "row", "repeated",
                        bits[0].alias("low"), bits[1].alias("high"), F.array(*bands).alias("bands"))


def shared_buckets(signed: DataFrame) -> DataFrame:
    """(bucket, text, low, high, first, lines): the lines of buckets with several, with the first one and their count."""
    buckets = signed.select("text", "low", "high", F.explode("bands").alias("bucket"))
    shared = buckets.groupBy("bucket").agg(F.min("text").alias("first"), F.count(F.lit(1)).alias("lines")).filter("lines > 1")
    return buckets.join(broadcast_if_small(written(shared, "line-buckets"), WANTED_ROWS), "bucket")


def side(lines: DataFrame, name: str) -> DataFrame:
    return lines.select("bucket", *[F.col(column).alias(f"{name}_{column}") for column in lines.columns if column != "bucket"])


def near_pairs(pairs: DataFrame) -> DataFrame:
    """(left, right): the distinct ``pairs`` whose signatures leave the least similarity possible."""
    apart = F.bit_count(F.col("left_low").bitwiseXOR(F.col("right_low"))) + F.bit_count(F.col("left_high").bitwiseXOR(F.col("right_high")))
    return pairs.filter(apart <= MOST_BITS_APART).select(F.col("left_text").alias("left"), F.col("right_text").alias("right")).distinct()


def first_pairs(buckets: DataFrame) -> DataFrame:
    """(left, right): each line with the first one of every bucket that it shares."""
    lines = buckets.select("bucket", "text", "low", "high", "first")
    firsts = side(lines.filter("text = first").drop("first"), "left")
    return near_pairs(firsts.join(side(lines.filter("text != first").drop("first"), "right"), "bucket"))


def further_pairs(buckets: DataFrame, labels: DataFrame) -> DataFrame:
    """(left, right): the other pairs of every bucket, where the two lines have no common label yet.

    The lines of a large bucket are dealt into blocks, and each pair of blocks has a join key of its own.
    """
    lines = buckets.filter("lines > 2 and text != first").join(labels, "text", "left")
    blocks = F.expr(f"(lines - 1) div {BLOCK_LINES} + 1")
    lines = lines.select("bucket", "text", "low", "high", F.coalesce("label", "text").alias("label"),
                         blocks.alias("blocks"), F.pmod(F.xxhash64("text"), blocks).alias("block"))
    rest = ["text", "low", "high", "label"]
    left = side(lines.select("bucket", *rest, "block", F.explode(F.expr("sequence(block, blocks - 1)")).alias("other")), "left")
    right = side(lines.select("bucket", *rest, "block", F.explode(F.expr("sequence(0L, block)")).alias("other")), "right")
    pairs = left.join(right, (left["bucket"] == right["bucket"]) & (F.col("left_block") == F.col("right_other")) & (F.col("left_other") == F.col("right_block"))
                      & (F.col("left_label") != F.col("right_label")) & ((F.col("left_block") != F.col("right_block")) | (F.col("left_text") < F.col("right_text"))))
    return near_pairs(pairs)


def compared(pairs: DataFrame) -> DataFrame:
    """(left, right, similarity) of ``pairs`` with their lines: the exact Jaccard similarity of their shingles.

    Every step is a projection of its own, so that no set is computed twice.
    """
    sets = pairs.select("left", "right", shingle_set(F.col("left_line")).alias("left_set"), shingle_set(F.col("right_line")).alias("right_set"))
    sizes = sets.select("left", "right", F.size(F.array_intersect("left_set", "right_set")).alias("both"), (F.size("left_set") + F.size("right_set")).alias("total"))
    return sizes.select("left", "right", (F.col("both") / (F.col("total") - F.col("both"))).alias("similarity"))


def linked_pairs(pairs: DataFrame, lines: DataFrame, signed: DataFrame) -> DataFrame:
    """(left, right): those of ``pairs`` that are similar."""
    pairs = written(pairs, "line-pairs")
    wanted = pairs.select(F.explode(F.array("left", "right")).alias("text")).distinct()
    wanted = written(signed.select("text", "a", "b", "row").join(wanted, "text"), "line-wanted")
    texts = written(lines.join(broadcast_if_small(wanted, WANTED_ROWS), ["a", "b", "row"]).select("text", "line"), "line-texts")
    pairs = (pairs.join(texts.select(F.col("text").alias("left"), F.col("line").alias("left_line")), "left")
             .join(texts.select(F.col("text").alias("right"), F.col("line").alias("right_line")), "right"))
    return written(compared(pairs).filter(F.col("similarity") >= SIMILARITY).select("left", "right"), "line-links")


def labelled(links: DataFrame) -> DataFrame:
    """(text, label) of the linked lines, labelled by component."""
    return components(links.select(F.explode(F.array("left", "right")).alias("id"), F.col("left").alias("key")).distinct()).withColumnRenamed("id", "text")


def similar_lines(lines: DataFrame, signed: DataFrame) -> DataFrame:
    """(text, label): the distinct lines that are similar to others, labelled by component."""
    buckets = written(shared_buckets(signed), "line-shared")
    links = linked_pairs(first_pairs(buckets), lines, signed)
    more = linked_pairs(further_pairs(buckets, labelled(links)), lines, signed)
    return labelled(links.unionByName(more))


def repeated_lines(docs: DataFrame) -> DataFrame:
    """(doc_id, number): the lines to drop, all but the first of every group of equal or similar lines."""
    lines = filled_lines(docs)
    judged = lines.filter(F.length("line") >= LEAST_CHARS)
    signed = written(signatures(judged), "line-signatures")
    groups = signed.join(similar_lines(judged, signed), "text", "left").filter("repeated or label is not null")
    short = lines.filter(F.length("line") < LEAST_CHARS).groupBy("a", "b").agg((F.min("row") != F.max("row")).alias("repeated")).filter("repeated")
    # The numbers of longer lines are not negative.
    groups = groups.select("a", "b", F.coalesce("label", "text").alias("label")).unionByName(
        short.select("a", "b", (-1 - F.monotonically_increasing_id()).alias("label")))
    groups = written(groups, "line-groups")
    members = lines.select("doc_id", "number", "a", "b").join(broadcast_if_small(groups), ["a", "b"])
    members = written(members.select("label", F.struct("doc_id", "number").alias("id")), "line-members")
    kept = written(members.groupBy("label").agg(F.min("id").alias("kept")), "line-kept")
    return members.join(broadcast_if_small(kept), "label").filter("id != kept").select("id.doc_id", "id.number")


def drop_repeated_lines(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(doc_id, text, n_lines, n_dropped) for every row of ``docs``.

    Lines that are equal without outer blanks are one group, across and within documents, and so are
    lines of at least LEAST_CHARS characters with a similarity of SIMILARITY; the line of the smallest
    id and number stays. Blank lines only separate others and always stay. A null text stays null with no lines. Ids are unique, but rows that repeat an id
    with the same text count as one document, and a row without an id keeps all its lines. Other columns are ignored.
    """
    docs = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    dropped = repeated_lines(docs).groupBy("doc_id").agg(F.collect_set("number").alias("dropped"))
    dropped = broadcast_if_small(written(dropped, "line-dropped"))
    lines = F.split("text", "\n")
    rest = F.array_join(F.filter(lines, lambda line, number: ~F.array_contains("dropped", number)), "\n")
    return docs.join(dropped, "doc_id", "left").select(
        "doc_id", F.when(F.col("dropped").isNull(), F.col("text")).otherwise(rest).alias("text"),
        F.coalesce(F.size(lines), F.lit(0)).cast("long").alias("n_lines"), F.coalesce(F.size("dropped"), F.lit(0)).cast("long").alias("n_dropped"))
