"""Frequent phrases and the collocations among them, by dynamic itemset counting.

The corpus is dealt into shards that are scanned in turns, over and over. Words are counted from
the first scan on. Once both the phrase without its last word and the phrase without its first
word have been seen often enough, the longer phrase is counted from the next scan on. Every phrase
is counted for one full cycle, so each shard counts once, and lengths overlap in the same scans.

Which phrases were seen often enough, and since when, goes to the scans as a table of ``SLOTS``
bytes that phrases are hashed into. Its size is the same for any corpus. Where two phrases share a
slot, a longer phrase may be counted needlessly; no count changes, since phrases are counted as text.
"""

import zlib
from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.common import ascii_lower, written
from strata.session import work_dir

#: Counts that are still open move once more with every scan, so few shards are cheapest.
SHARDS = 2
SLOTS = 1 << 24
NOT_YET = 255
#: Bytes of text whose phrases a task counts at a time; a longer text is counted at once.
CHUNK_BYTES = 8 << 20
#: Parts that a language's phrases are first ranked in.
RANKING_PARTS = 64

#: 1 for blanks between words, 2 for the characters .,;:!? and line breaks, which end a piece.
KIND = np.zeros(256, np.uint8)
KIND[[0x20, 0x09]] = 1
KIND[[*b".,;:!?", *range(0x0A, 0x0E)]] = 2

COUNTS_SCHEMA = "lang string, phrase string, words int, slot int, start int, n long"


def slots(hashes: np.ndarray, count: int) -> np.ndarray:
    """The slot of each phrase hash among ``count``, a power of two."""
    return (hashes * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(65 - count.bit_length())


def chunks(batch: pa.RecordBatch) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """(languages, text bytes, where each text begins) for runs of rows of about ``CHUNK_BYTES``."""
    texts = batch.column("text").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + CHUNK_BYTES, "right")) - 1)
        if offsets[end] > offsets[row]:
            data = np.frombuffer(texts.buffers()[2], np.uint8)[offsets[row]:offsets[end]]
            yield batch.column("lang").slice(row, end - row), data, offsets[row:end] - offsets[row]
        row = end


def split_words(data: np.ndarray, begins: np.ndarray) -> tuple[pa.DictionaryArray, np.ndarray, np.ndarray]:
    """All words of some texts, the row of each, and whether the next word is in the same piece."""
    kind = KIND[data]
    inside = kind == 0
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    rows = begins[begins < len(data)]
    first[rows] = inside[rows]
    start = np.flatnonzero(first)
    ends = np.append(np.cumsum(inside, dtype=np.int32)[start] - 1, np.count_nonzero(inside)).astype(np.int32)
    words = pa.Array.from_buffers(pa.binary(), len(start), [None, pa.py_buffer(ends), pa.py_buffer(data[inside])])
    piece = np.cumsum(kind == 2, dtype=np.int32)[start]
    row = np.searchsorted(begins, start, "right") - 1
    return words.dictionary_encode(), row, (piece[1:] == piece[:-1]) & (row[1:] == row[:-1])


def count_chunk(langs: pa.Array, data: np.ndarray, begins: np.ndarray, step: int, shards: int, longest: int,
                reached: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Occurrences of every phrase that is due in this scan, one batch for each length."""
    words, row, joined = split_words(data, begins)
    if not len(words):
        return
    code, vocabulary = words.indices.to_numpy().astype(np.int64), words.dictionary
    langs = langs.dictionary_encode()
    lang = langs.indices.to_numpy().astype(np.int64)[row]
    digest = lambda values: np.array([xxhash.xxh64_intdigest(value) for value in values.to_pylist()], np.uint64)
    word_hash = digest(vocabulary)[code]
    hashes, whole = word_hash ^ digest(langs.dictionary)[lang], np.ones(len(code), bool)
    start = np.zeros(len(code), np.uint8)
    for length in range(1, longest + 1):
        if length > 1:
            since = reached[slots(hashes, len(reached))]
            start = np.maximum(since[:-1], since[1:])
            whole = whole[:-1] & joined[length - 2:]
            hashes = hashes[:-1] * np.uint64(0x100000001B3) + word_hash[length - 1:]
        place = np.flatnonzero(whole & (start <= step) & (step < start.astype(np.int16) + shards))
        if not len(place):
            continue
        group = lang[place]
        for word in range(length):
            group = pd.factorize(group * len(vocabulary) + code[place + word])[0]
        sample = np.empty(group.max() + 1, np.int64)
        sample[group] = place
        phrase = pc.binary_join_element_wise(*[vocabulary.take(pa.array(code[sample + word])) for word in range(length)],
                                             pa.scalar(b" ", pa.binary()))
        constant = lambda value: pa.array(np.full(len(sample), value, np.int32))
        yield pa.RecordBatch.from_arrays(
            [langs.dictionary.take(pa.array(lang[sample])), phrase.view(pa.string()), constant(length),
             pa.array(slots(hashes[sample], len(reached)).astype(np.int32)), pa.array(start[sample].astype(np.int32)),
             pa.array(np.bincount(group))], ["lang", "phrase", "words", "slot", "start", "n"])


def scan(step: int, shards: int, longest: int, packed: bytes) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Counts the phrases of each batch that are due; ``packed`` is the compressed table of slots."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reached = np.frombuffer(zlib.decompress(packed), np.uint8)
        for batch in batches:
            for chunk in chunks(batch):
                yield from count_chunk(*chunk, step, shards, longest, reached)
    return run


def mark_reached(reached: np.ndarray, phrases: DataFrame, step: int) -> bool:
    """Enter ``step`` in the free slots of ``phrases``; whether there were any.

    The slots come as bitmaps, so at most ``SLOTS`` bits reach Spark's driver.
    """
    place = F.col("slot").cast("long") + 1
    bitmaps = (phrases.groupBy(F.bitmap_bucket_number(place).alias("bucket"))
               .agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits")).collect())
    free = False
    for bucket, bits in bitmaps:
        flags = np.unpackbits(np.frombuffer(bits, np.uint8), bitorder="little").astype(bool)
        part = reached[(bucket - 1) * len(flags):bucket * len(flags)]
        fresh = flags[:len(part)] & (part == NOT_YET)
        part[fresh] = step
        free |= bool(fresh.any())
    return free


def frequent_phrases(docs: DataFrame, threshold: int, longest: int, text_column: str = "text", lang_column: str = "lang",
                     shards: int = SHARDS) -> tuple[DataFrame, DataFrame]:
    """Phrases of up to ``longest`` words that occur ``threshold`` times, and the words of each language.

    The first table has (lang, phrase, words, n), the second (lang, n). Texts are lower-cased (A-Z)
    and split into pieces at punctuation and line breaks; phrases are runs of words within a piece,
    and overlapping ones all count. A null text has no words, a null language is ``und``.
    """
    spark = docs.sparkSession
    folder = work_dir(spark, "phrase-shards")
    text = ascii_lower(F.coalesce(text_column, F.lit("")))
    (docs.select(F.coalesce(F.col(lang_column).cast("string"), F.lit("und")).alias("lang"), text.alias("text"))
     .withColumn("shard", F.pmod(F.xxhash64("text"), F.lit(shards)).cast("int"))
     .write.option("compression", "zstd").partitionBy("shard").parquet(folder))
    corpus = spark.read.schema("lang string, text string, shard int").parquet(folder)
    key, reached = ["lang", "phrase", "words"], np.full(SLOTS, NOT_YET, np.uint8)
    finished, rest, totals, step, newest = [], None, None, 0, 0
    while step < newest + shards:
        due = corpus.filter(F.col("shard") == step % shards).select("lang", "text")
        found = due.mapInArrow(scan(step, shards, longest, zlib.compress(reached, 1)), COUNTS_SCHEMA).withColumn("reached", F.lit(None).cast("int"))
        if rest is not None:
            found = found.unionByName(rest)
        counts = found.groupBy(*key).agg(F.min("slot").alias("slot"), F.min("start").alias("start"), F.sum("n").alias("n"),
                                         F.min("reached").alias("reached"))
        often = F.col("n") >= threshold
        counts = written(counts.withColumn("reached", F.coalesce("reached", F.when(often, F.lit(step + 1)))), "phrase-counts")
        step += 1
        if step == shards:
            totals = counts.filter("words = 1").groupBy("lang").agg(F.sum("n").alias("n"))
        if mark_reached(reached, counts.filter((F.col("reached") == step) & (F.col("words") < longest)), step):
            newest = step
        complete = F.col("start") + shards <= step
        finished.append(counts.filter(complete & often).select(*key, "n"))
        rest = counts.filter(~complete)
    return written(reduce(DataFrame.unionByName, finished), "phrases"), written(totals, "phrase-totals")


def part_of(phrase: str, start, length) -> F.Column:
    return F.array_join(F.slice(F.split(phrase, " "), start, length), " ")


def uncovered(phrases: DataFrame, share: int) -> DataFrame:
    """Phrases of two or more words without those that mostly occur inside one longer phrase.

    That is, some longer phrase that contains them occurs at least ``share`` % as often.
    """
    spans = F.filter(F.flatten(F.transform(F.sequence(F.lit(2), F.col("words") - 1), lambda length: F.transform(
        F.sequence(F.lit(1), F.col("words") - length + 1), lambda start: part_of("phrase", start, length)))), lambda span: span != "")
    longest = (phrases.filter("words > 2").select("lang", F.explode(spans).alias("phrase"), "n")
               .groupBy("lang", "phrase").agg(F.max("n").alias("longer")))
    kept = "longer IS NULL OR 100BD * longer < {share} * CAST(n AS DECIMAL(20, 0))".format(share=share)
    return phrases.filter("words > 1").join(longest, ["lang", "phrase"], "left").filter(kept).drop("longer")


def collocations(docs: DataFrame, threshold: int = 30, longest: int = 4, covered_share: int = 80, top: int = 2000,
                 text_column: str = "text", lang_column: str = "lang") -> DataFrame:
    """The ``top`` phrases of each language whose words belong together: (lang, rank, phrase, a, l, r, n, score).

    A phrase that occurs ``a`` times is cut in two after any of its words; the parts occur ``l``
    and ``r`` times. Its score is 2,000,000 * a / (l + r), rounded down, for the cut where it is
    lowest (of equals the first). Ties in score go by ``a``, then by the phrase's bytes. ``n`` is
    the number of words of the language. Repeated rows count each time. A table without frequent
    phrases, such as an empty one, gives an empty result.
    """
    phrases, totals = frequent_phrases(docs, threshold, longest, text_column, lang_column)
    candidates = written(uncovered(phrases, covered_share), "phrase-candidates")
    cuts = candidates.select("lang", "phrase", F.col("n").alias("a"), "words", F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("cut"))
    cuts = cuts.withColumns({"head": part_of("phrase", F.lit(1), F.col("cut")), "tail": part_of("phrase", F.col("cut") + 1, F.col("words"))})
    for part, count in (("head", "l"), ("tail", "r")):
        cuts = cuts.join(phrases.select("lang", F.col("phrase").alias(part), F.col("n").alias(count)), ["lang", part])
    score = F.expr("(2000000BD * a) div (CAST(l AS DECIMAL(20, 0)) + r)")
    scored = cuts.withColumn("score", score).groupBy("lang", "phrase").agg(F.min(F.struct("score", "cut", "l", "r", "a")).alias("c")) \
        .select("lang", "phrase", "c.*")
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    # A language is ranked in parts first, so that one with most of the phrases doesn't go to one task whole.
    part = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(RANKING_PARTS))).orderBy(*order)
    best = scored.withColumn("place", F.row_number().over(part)).filter(F.col("place") <= top)
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long")
    return (best.withColumn("rank", rank).filter(F.col("rank") <= top).join(totals, "lang")
            .select("lang", "rank", "phrase", "a", "l", "r", "n", "score"))
