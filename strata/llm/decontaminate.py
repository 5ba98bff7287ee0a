"""Benchmark decontamination by winnowed fingerprints, with built-in Spark functions only.

A text's k-grams of words are hashed, and of every window of consecutive hashes the smallest is
kept. Two texts that share a passage of ``length`` words then share a kept hash inside it. So the
documents' kept hashes are joined with those of the benchmark, and each hit is extended to the
passages around it, which are compared word by word.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.common import BROADCAST_ROWS, ascii_lower, broadcast_if_small, written

PASSAGE_WORDS = 13
GRAM_WORDS = 5
#: A document is contaminated when at least one word in so many lies in benchmark passages.
HIT_SHARE = 20
#: Runs of ASCII characters other than digits and lower-case letters separate words.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words_of(text: Column) -> Column:
    return F.array_remove(F.split(ascii_lower(F.coalesce(text, F.lit(""))), SEPARATORS), "")


def fingerprinted(texts: DataFrame, length: int) -> DataFrame:
    """``texts`` with ``marks``: the kept k-gram hashes of every ``length`` of its ``words``.

    A mark is hash * 2**32 + (2**31 - 1 - position), so that of equal hashes in a window the last
    one is kept, wherever the window lies in a text. Every step is a projection of its own, which
    keeps its array from being computed again for each element of the next.
    """
    gram = min(GRAM_WORDS, length)
    texts = texts.withColumn("marks", F.transform("words", lambda word, i: F.shiftleft(
        F.hash(word, *[F.get("words", i + step) for step in range(1, gram)]).cast("long"), 32) + ((1 << 31) - 1 - i)))
    width = 1
    # Minima over 1, 3, 9 ... hashes, then over the whole window; those past the end are cut off.
    while (more := length - gram + 1 - width) > 0:
        steps = sorted({min(width, more), min(2 * width, more)})
        texts = texts.withColumn("marks", F.transform("marks", lambda mark, i: F.least(mark, *[F.get("marks", i + step) for step in steps])))
        width += steps[-1]
    windows = F.greatest(F.size("words") - length + 1, F.lit(0))
    return texts.withColumn("marks", F.array_distinct(F.slice("marks", 1, windows)))


def passages(docs: DataFrame, items: DataFrame, length: int) -> DataFrame:
    """(doc_id, n_words, start, item_id): where passages of ``length`` words of ``items`` occur.

    ``docs`` and ``items`` have an id and ``words``. Every document also gives one row without a
    passage, so that one pass over the texts finds the number of words too.
    """
    starts = F.sequence(F.lit(0), F.size("words") - length)
    windows = (items.filter(F.size("words") >= length).select("item_id", "words", F.explode(starts).alias("at"))
               .select("item_id", F.array_join(F.slice("words", F.col("at") + 1, length), " ").alias("passage")))
    windows = broadcast_if_small(written(windows.distinct(), "benchmark-passages"))
    # explode() would make Spark add a filter on the array, which computes all of its steps again.
    kept = fingerprinted(items, length).select(F.explode_outer("marks").alias("mark")).filter("mark is not null")
    kept = written(kept.select(F.shiftright("mark", 32).alias("known")).distinct(), "benchmark-fingerprints")
    # A large benchmark is searched in blocks, each small enough to broadcast.
    blocks = -(-max(1, kept.count()) // BROADCAST_ROWS)
    marked = fingerprinted(docs.withColumn("n_words", F.size("words").cast("long")), length)

    def found(block: int) -> DataFrame:
        marks = F.array_append("marks", F.lit(None).cast("long")) if block == 0 else F.col("marks")
        rows = marked.select("doc_id", "words", "n_words", F.explode_outer(marks).alias("mark"))
        rows = rows.join(F.broadcast(kept.filter(F.pmod("known", F.lit(blocks)) == block)), F.shiftright("mark", 32) == F.col("known"), "left")
        rows = rows.filter("mark is null or known is not null")
        position = ((1 << 31) - 1 - F.col("mark").bitwiseAND((1 << 32) - 1)).cast("int")
        around = F.sequence(F.greatest(position - (length - min(GRAM_WORDS, length)), F.lit(0)),
                            F.least(position, F.size("words") - length))
        rows = rows.select("doc_id", "words", "n_words", F.explode_outer(F.when(F.col("mark").isNotNull(), around)).alias("start"))
        rows = rows.select("doc_id", "n_words", "start", F.array_join(F.slice("words", F.col("start") + 1, length), " ").alias("passage"))
        return (rows.join(windows, "passage", "left").filter("start is null or item_id is not null")
                .select("doc_id", "n_words", F.col("start").cast("long").alias("start"), "item_id"))

    return reduce(DataFrame.unionByName, map(found, range(blocks)))


def contamination(docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                  item_column: str = "item_id", item_text_column: str = "text") -> DataFrame:
    """(doc_id, n_words, n_hit, item_ids, contaminated) for every id in ``docs``.

    A word is hit when it lies in a passage of PASSAGE_WORDS consecutive words of an item, or in
    a whole item that is shorter. ``item_ids`` holds the items with such passages, as sorted
    strings. Items without words or without an id are ignored; a null text has no words. Rows
    that repeat an id count as one document. Other columns are ignored.
    """
    docs = docs.select(F.col(id_column).alias("doc_id"), words_of(F.col(text_column)).alias("words"))
    items = benchmark.filter(F.col(item_column).isNotNull()).select(F.col(item_column).cast("string").alias("item_id"), words_of(F.col(item_text_column)).alias("words"))
    items = written(items.filter(F.size("words") > 0), "benchmark-words")
    size = F.least(F.size("words"), F.lit(PASSAGE_WORDS))
    lengths = {row[0] for row in items.select(size).distinct().collect()} | {PASSAGE_WORDS}
    found = [passages(docs, items if length == PASSAGE_WORDS else items.filter(F.size("words") == length), length)
             .withColumn("end", F.col("start") + length) for length in sorted(lengths)]
    found = written(reduce(DataFrame.unionByName, found), "passages")
    spans = found.groupBy("doc_id", "start").agg(F.max("n_words").alias("n_words"), F.max("end").alias("end"))
    before = Window.partitionBy("doc_id").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    fresh = F.col("end") - F.greatest("start", F.least("end", F.coalesce(F.max("end").over(before), F.lit(0))))
    hits = spans.withColumn("fresh", fresh).groupBy("doc_id").agg(F.max("n_words").alias("n_words"), F.coalesce(F.sum("fresh"), F.lit(0)).alias("n_hit"))
    listed = found.filter("item_id is not null").groupBy("doc_id").agg(F.array_sort(F.collect_set("item_id")).alias("item_ids"))
    return (hits.join(listed.withColumnRenamed("doc_id", "_id"), F.col("doc_id").eqNullSafe(F.col("_id")), "left")
            .select("doc_id", "n_words", "n_hit", F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"),
                    ((F.col("n_hit") > 0) & (HIT_SHARE * F.col("n_hit") >= F.col("n_words"))).alias("contaminated")))
