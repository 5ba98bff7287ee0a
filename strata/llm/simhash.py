"""Near-duplicate documents by SimHash fingerprints, found by multi-index hashing.

A fingerprint is split into segments. Two fingerprints that differ in few bits differ in very few
bits of at least one segment, so each fingerprint looks up the small Hamming ball around each of
its segments among the segments of all others. Every match is checked on the whole fingerprint.
Rows with the same fingerprint are one entry of the index, however many they are.
"""

import re
from collections.abc import Iterator
from itertools import combinations, islice

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.common import ascii_lower, written
from strata.operators.clusters import components

BITS = 64
SEGMENTS = 2
HASH_SEED = 42
WORD = re.compile(r"[^\x20\x09-\x0D]+")
#: Shingles of a long text that are hashed and counted at a time.
BLOCK_SHINGLES = 1 << 16


def shingles(text: str, size: int) -> Iterator[str]:
    """Runs of ``size`` words, repeats included; a shorter text is one shingle, one without words none."""
    words = (match.group() for match in WORD.finditer(text))
    run = list(islice(words, size))
    if run:
        yield " ".join(run)
    for word in words:
        run = [*run[1:], word]
        yield " ".join(run)


def fingerprint(text: str, size: int) -> int:
    """A bit is set if it is set in more than half of the shingles' hashes."""
    hashes = map(lambda shingle: xxhash.xxh64_intdigest(shingle, HASH_SEED), shingles(text, size))
    ones, count = np.zeros(BITS, np.int64), 0
    while len(block := np.fromiter(islice(hashes, BLOCK_SHINGLES), "<u8")):
        ones += np.unpackbits(block.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
        count += len(block)
    return int(np.packbits(2 * ones > count, bitorder="little").view("<i8")[0])


def fingerprints(text: Column, shingle_words: int) -> Column:
    """The 64-bit fingerprint of each text, with A-Z lower-cased; zero for a null or a text without words."""
    @F.pandas_udf("long")
    def signed(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(text, shingle_words) for text in texts], dtype="int64")
    return signed(ascii_lower(F.coalesce(text, F.lit(""))))


def segment_balls(distance: int) -> list[tuple[int, int, int, list[int]]]:
    """(segment, first bit, width, differences to look up) for fingerprints up to ``distance`` bits apart.

    If no segment is within its radius, the differences add up to more than ``distance``.
    """
    width, (radius, spare) = BITS // SEGMENTS, divmod(distance, SEGMENTS)
    balls = []
    for segment in range(SEGMENTS):
        reach = radius if segment <= spare else radius - 1
        flips = [sum(1 << bit for bit in bits) for size in range(reach + 1) for bits in combinations(range(width), size)]
        balls.append((segment, segment * width, width, flips))
    return balls


def fingerprint_links(prints: DataFrame, distance: int) -> DataFrame:
    """Pairs (left, right) of distinct fingerprints that differ in 1 to ``distance`` bits."""
    index, probes = [], []
    for segment, start, width, flips in segment_balls(distance):
        value = F.shiftrightunsigned("fingerprint", start).bitwiseAND(F.lit((1 << width) - 1))
        index.append(F.struct(F.lit(segment).alias("segment"), value.alias("value")))
        # Of two fingerprints the one with the smaller segment looks up the other.
        near = F.filter(F.transform(F.lit(flips).cast("array<bigint>"), lambda flip: value.bitwiseXOR(flip)), lambda other: other >= value)
        probes.append(F.transform(near, lambda other: F.struct(F.lit(segment).alias("segment"), other.alias("value"))))
    entries = prints.select(F.col("fingerprint").alias("right"), F.inline(F.array(*index)))
    lookups = prints.select(F.col("fingerprint").alias("left"), F.explode(F.concat(*probes)).alias("probe")).select("left", "probe.*")
    apart = F.bit_count(F.col("left").bitwiseXOR(F.col("right")))
    return (lookups.join(entries, ["segment", "value"]).filter(apart.between(1, distance))
            .select(F.least("left", "right").alias("left"), F.greatest("left", "right").alias("right")).distinct())


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", shingle_words: int = 3,
                    distance: int = 2) -> DataFrame:
    """One row per row of ``docs``: (doc_id, fingerprint, component_id).

    Documents link when their fingerprints differ in at most ``distance`` bits; ``component_id``
    is the smallest id that links lead to. Null and wordless texts have the fingerprint zero and
    link like any other. A row without an id takes part in no component of its own: it gets its
    fingerprint's, or null. An empty table gives an empty result; other columns are ignored.
    """
    marked = written(docs.select(F.col(id_column).alias("doc_id"), fingerprints(F.col(text_column), shingle_words).alias("fingerprint")),
                     "simhash-prints")
    prints = written(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"), F.count(F.lit(1)).alias("rows")),
                     "simhash-index")
    links = written(fingerprint_links(prints.select("fingerprint"), distance), "simhash-links")
    # A fingerprint is the key that holds it and its larger neighbours together.
    edges = links.select(F.col("right").alias("id"), F.col("left").alias("key")).union(links.select("left", "left")).distinct()
    labels = components(edges).join(prints, F.col("id") == F.col("fingerprint")).select("fingerprint", "label", "first_id")
    smallest = labels.groupBy("label").agg(F.min("first_id").alias("component_id"))
    linked = labels.join(smallest, "label").select("fingerprint", "component_id")
    alone = prints.filter("rows > 1").join(linked, "fingerprint", "left_anti").select("fingerprint", F.col("first_id").alias("component_id"))
    groups = written(linked.unionByName(alone), "simhash-groups")
    return (marked.join(groups, "fingerprint", "left")
            .select("doc_id", "fingerprint", F.coalesce("component_id", "doc_id").alias("component_id")))
