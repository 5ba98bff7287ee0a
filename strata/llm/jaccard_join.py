"""Texts linked by the Jaccard similarity of their word shingles: an exact metric-space join.

1 - similarity is a metric. Regions form around pivots: every text is compared with the pivots it
can reach, so linked texts need no pairs among themselves. Where a region also holds texts that
are not linked to its pivot, the triangle inequality bounds what each of them can be linked to:
only texts whose distances to the pivot differ by at most the radius. Those are joined again
around new pivots, until nothing is left.

Unrelated texts are all at distance 1, which says nothing about where they belong. So a pivot is
looked for only among texts that share a part: the hash range is cut into so many parts that two
linked texts, which differ in few shingles, must agree on all shingles of at least one part.

Most texts of a region only share a passage. Every text therefore has a sketch, the parities of its
shingle counts in some cells: two texts differ in at least as many shingles as cells. Texts are read
again only where the sketches leave a link possible, so no link is lost.
"""

from bisect import bisect_right
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.common import broadcast_if_small, small_batches, written
from strata.operators.clusters import components

SHINGLE_WORDS = 5
#: Similarity in percent from which on two texts are linked.
SIMILARITY = 80
#: Texts of a region that one task joins; larger regions are divided around new pivots first.
REGION_TEXTS = 10_000
#: New pivots of a large region, on average.
CELLS = 32
#: Texts that are compared with one copy of their pivots.
STREAM_TEXTS = 1000
#: Part keys that a task sorts at once, and shingles of the corpus for each range of keys.
SORTED_KEYS, RANGE_SHINGLES = 250_000, 500_000
#: Bits of a part's key. Two different parts with one key only cause a comparison more.
KEY_BITS = 48
#: So many parts (three numbers each) are broadcast to find their texts; more are joined by shuffle.
PIVOT_ROWS = 1_000_000
BAND_GROWTH = 1.25
#: One part more for so many that linked texts can differ in, and a text may leave out as many as that gives.
SPARE_SHARE = 4
#: Least and most 64-bit words of a sketch; between them it has two to four cells for each shingle.
SKETCH_WORDS = (4, 1024)
SET_FIELDS = pa.schema({"doc_id": pa.int64(), "n_shingles": pa.int64(), "set_key": pa.string(), "sketch": pa.binary()})
KEY_FIELDS = pa.schema({"range": pa.int64(), "keys": pa.binary(), "firsts": pa.binary(), "more": pa.binary()})
DISTANCE_FIELDS = pa.schema({"region": pa.int64(), "pivot": pa.int64(), "doc_id": pa.int64(), "distance": pa.float64(), "linked": pa.bool_()})


def mixed(values: np.ndarray) -> np.ndarray:
    """The finalizer of splitmix64."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def shingles(text: str | None, size: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the text's shingles of ``size`` words.

    A-Z count as lower case and words are separated by ASCII white space. A text with fewer words
    is one shingle, one without words has none.
    """
    from xxhash import xxh3_64_intdigest

    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    size = min(size, len(words))
    found = np.full(len(words) - size + 1, np.uint64(size))
    for step in range(size):
        found = found * np.uint64(0x9E3779B97F4A7C15) + hashes[step:len(words) - size + 1 + step]
    found = np.sort(mixed(found))
    return found[np.concatenate([[True], found[1:] != found[:-1]])]


def similar(left: np.ndarray, right: np.ndarray, similarity: int) -> tuple[float, bool]:
    """Distance of two sets, and whether they are linked."""
    both = len(np.intersect1d(left, right, assume_unique=True))
    either = len(left) + len(right) - both
    return 1 - both / either, 100 * both >= similarity * either


def sketch(found: np.ndarray) -> np.ndarray:
    """The set's size, then a bit for each cell: whether an odd number of shingles falls into it."""
    least, most = SKETCH_WORDS
    cells = 64 * min(most, max(least, 1 << (len(found) // 32).bit_length()))
    odd = np.bincount((found & np.uint64(cells - 1)).astype(np.int64), minlength=cells) & 1
    return np.concatenate([np.array([len(found)], np.uint64), np.packbits(odd.astype(np.uint8), bitorder="little").view(np.uint64)])


def folded(cells: np.ndarray, words: int) -> np.ndarray:
    """The cells of a sketch as they are in one of ``words`` words."""
    return np.bitwise_xor.reduce(cells.reshape(-1, words))


def possible(left: np.ndarray, right: np.ndarray, similarity: int) -> tuple[float, bool]:
    """The least distance that two sets with these sketches can have, and whether they can be linked."""
    words = min(len(left), len(right)) - 1
    apart = int(np.bitwise_count(folded(left[1:], words) ^ folded(right[1:], words)).sum())
    total = int(left[0]) + int(right[0])
    apart = max(apart, abs(int(left[0]) - int(right[0])))
    return 2 * apart / (total + apart), (100 + similarity) * apart <= (100 - similarity) * total


def size_bands(similarity: int, largest: int) -> list[tuple[int, int, int]]:
    """(first size, parts, parts to leave out) of each band of set sizes."""
    bands, start = [], 1
    while start <= largest:
        end = max(start + 1, int(start * BAND_GROWTH))
        # Two linked sets differ in at most (1 - s) / (1 + s) of the sum of their sizes.
        apart = (100 - similarity) * 2 * (end - 1) // (100 + similarity)
        spare = -(-apart // SPARE_SHARE)
        bands.append((start, apart + 1 + spare, spare))
        start = end
    return bands


def part_keys(found: np.ndarray, bands: list[tuple[int, int, int]], similarity: int) -> np.ndarray:
    """A key for each part of the set, in its own size band and in those it can reach upwards.

    A text leaves out its thinnest parts, as unrelated texts often agree on one or two shingles, or
    on none at all. Linked texts agree on more parts than either may leave out. Such a part is equally
    thick in both, so the thickest of them has a key in both.
    """
    keys = [np.zeros(0, np.uint64)]
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mixed(found))])
    own = bisect_right(bands, (len(found), 1 << 62)) - 1
    for number in range(own, len(bands)):
        start, parts, spare = bands[number]
        if number > own and 100 * len(found) < similarity * start:
            break
        if parts == 1:
            continue
        part = (found >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)
        cuts = np.searchsorted(part, np.arange(parts + 1, dtype=np.uint64))
        held = np.diff(cuts)
        chosen = held >= np.partition(held, spare)[spare]
        place = mixed(np.flatnonzero(chosen).astype(np.uint64) + np.uint64((number + 1) << 32))
        keys.append(mixed((sums[cuts[1:]] - sums[cuts[:-1]])[chosen] + place))
    return np.concatenate(keys)


def record_batch(rows: list[tuple], fields: pa.Schema) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [()] * len(fields)
    return pa.record_batch([pa.array(column, field.type) for column, field in zip(columns, fields)], schema=fields)


def shingle_sets(docs: DataFrame, size: int) -> DataFrame:
    """(doc_id, n_shingles, set_key, sketch): equal sets have equal keys; an empty set has none."""

    def summary(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from hashlib import md5

        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                found = shingles(text.as_py(), size)
                rows.append((doc_id, len(found), md5(found.tobytes()).hexdigest() if len(found) else None, sketch(found).tobytes()))
            yield record_batch(rows, SET_FIELDS)

    return docs.select("doc_id", "text").mapInArrow(summary, "doc_id long, n_shingles long, set_key string, sketch binary")


def packed(values: np.ndarray) -> bytes:
    """64-bit numbers as their least and what each is above it: the first bytes of all, then the second ones and so on.

    Equal bytes lie together and compress well, so the numbers take little more than their spread needs.
    """
    least = values.min(initial=np.iinfo(np.int64).max)
    return np.concatenate([[least], values - least]).view(np.uint8).reshape(-1, 8).T.tobytes()


def unpacked(row: pa.BinaryScalar) -> np.ndarray:
    """The numbers that ``packed`` made ``row`` of."""
    values = np.frombuffer(row.as_py(), np.uint8).reshape(8, -1).T.copy().view(np.int64).ravel()
    return values[1:] + values[0]


def steps(keys: np.ndarray) -> np.ndarray:
    """How far each of the ascending ``keys`` is above the one before; ``np.cumsum`` gives the keys back."""
    return np.diff(keys, prepend=0)


def dealt_keys(keys: np.ndarray, ids: np.ndarray, ranges: int) -> pa.RecordBatch:
    """One row for each range of keys: its distinct ``keys``, the least id of each, and which of them have ``more`` texts.

    These other texts with their keys are a row of their own, in a negative range that doesn't depend
    on the keys: however many texts share one part, they are spread over all tasks.
    """
    keys = (keys >> np.uint64(64 - KEY_BITS)).view(np.int64)
    order = np.argsort(keys)
    keys, ids = keys[order], ids[order]
    starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    counts = np.diff(np.append(starts, len(keys)))
    first = np.minimum.reduceat(ids, starts)
    more = np.repeat(first, counts) != ids
    single, other_keys, other_ids = keys[starts], keys[more], ids[more]
    shared = np.unique(other_keys)
    bounds = np.arange(ranges + 1)
    place = lambda some: np.searchsorted((some >> (KEY_BITS - 32)) * ranges >> 32, bounds)
    cuts, shared_cuts = place(single), place(shared)
    rows = [(number, packed(steps(single[cuts[number]:cuts[number + 1]])), packed(first[cuts[number]:cuts[number + 1]]),
             packed(steps(shared[shared_cuts[number]:shared_cuts[number + 1]]))) for number in np.flatnonzero(np.diff(cuts))]
    if len(other_keys):
        spread = int(mixed(ids.min(keepdims=True).view(np.uint64))[0] % np.uint64(ranges))
        rows.append((-1 - spread, packed(steps(other_keys)), packed(other_ids), None))
    return record_batch(rows, KEY_FIELDS)


def range_pivots(rows: pa.Table) -> pa.Table:
    """(key, pivot, doc_id) for the keys of one range: the least id of each key with every other first id.

    A key that has further texts gives one more row, with its pivot as ``doc_id``. Those texts, which
    have negative ranges, are passed on without a pivot.
    """
    keys = np.concatenate([np.cumsum(unpacked(row)) for row in rows["keys"]])
    ids = np.concatenate([unpacked(row) for row in rows["firsts"]])
    if rows["range"][0].as_py() < 0:
        return pa.table({"key": keys, "pivot": pa.nulls(len(keys), pa.int64()), "doc_id": ids})
    order = np.argsort(keys)
    keys, ids = keys[order], ids[order]
    starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    first = np.minimum.reduceat(ids, starts)
    pivots = np.repeat(first, np.diff(np.append(starts, len(keys))))
    apart = pivots != ids
    pairs = np.unique(np.stack([pivots[apart], ids[apart]], axis=1), axis=0)
    others = np.unique(np.concatenate([np.cumsum(unpacked(row)) for row in rows["more"]]))
    held = first[np.searchsorted(keys[starts], others)]
    return pa.table({"key": np.concatenate([np.zeros(len(pairs), np.int64), others]), "pivot": np.concatenate([pairs[:, 0], held]),
                     "doc_id": np.concatenate([pairs[:, 1], held])})


def first_regions(docs: DataFrame, size: int, similarity: int, largest: int, total: int) -> DataFrame:
    """(pivot, doc_id): each text with the first text of every part that it shares with others.

    ``largest`` and ``total`` are the most shingles of a text and those of all texts. A task sorts the
    keys of its texts and sends each key once, so a part that very many texts share stays small.
    """
    bands = size_bands(similarity, largest)
    ranges = 1 + total // RANGE_SHINGLES

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, ids, count = [], [], 0
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                found = shingles(text.as_py(), size)
                if len(found):
                    held.append(part_keys(found, bands, similarity))
                    ids.append(np.full(len(held[-1]), doc_id.as_py(), np.int64))
                    count += len(held[-1])
                if count >= SORTED_KEYS:
                    yield dealt_keys(np.concatenate(held), np.concatenate(ids), ranges)
                    held, ids, count = [], [], 0
        if count:
            yield dealt_keys(np.concatenate(held), np.concatenate(ids), ranges)

    parts = docs.select("doc_id", "text").mapInArrow(keys, "range long, keys binary, firsts binary, more binary")
    found = written(parts.groupBy("range").applyInArrow(range_pivots, "key long, pivot long, doc_id long"), "part-pivots")
    others = found.filter("pivot is null").select("key", "doc_id")
    shared = broadcast_if_small(found.filter("pivot = doc_id").select("key", "pivot"), PIVOT_ROWS)
    pairs = found.filter("pivot != doc_id").select("pivot", "doc_id")
    return pairs.unionByName(others.join(shared, "key").filter("pivot != doc_id").select("pivot", "doc_id")).distinct()


def beside_pivots(pairs: DataFrame, contents: DataFrame, load: Callable, judge: Callable) -> DataFrame:
    """``pairs`` (region, pivot, doc_id) with ``distance`` and ``linked`` as ``judge`` finds them.

    ``judge`` gets what ``load`` makes of the ``content`` of the pivot and of the text. A region's
    texts are dealt into groups of bounded size that each get a copy of the pivot, and a task reads
    them as a stream, with one content at a time as a Python object.
    """

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pivot = None
        for batch in batches:
            rows = []
            ids = [batch[name].to_pylist() for name in ("region", "pivot", "doc_id")]
            for region, pivot_id, doc_id, content in zip(*ids, batch["content"]):
                found = load(content.as_py())
                if pivot_id == doc_id:
                    pivot = found
                else:
                    rows.append((region, pivot_id, doc_id, *judge(pivot, found)))
            yield record_batch(rows, DISTANCE_FIELDS)

    pairs = pairs.withColumn("part", F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)))
    sizes = pairs.groupBy("region", "pivot").agg(F.greatest(F.lit(1), F.expr(f"count(*) div {STREAM_TEXTS}")).alias("parts"))
    dealt = pairs.join(sizes, ["region", "pivot"]).select("region", "pivot", "doc_id", F.pmod("part", "parts").alias("part"))
    pivots = dealt.select("region", "pivot", F.col("pivot").alias("doc_id"), "part").distinct()
    rows = broadcast_if_small(written(dealt.unionByName(pivots), "region-texts")).join(contents, "doc_id")
    rows = rows.withColumn("other", F.col("pivot") != F.col("doc_id")).repartition("region", "pivot", "part")
    rows = rows.sortWithinPartitions("region", "pivot", "part", "other").select("region", "pivot", "doc_id", "content")
    return rows.mapInArrow(measure, "region long, pivot long, doc_id long, distance double, linked boolean")


def compared(pairs: DataFrame, docs: DataFrame, sketches: DataFrame, size: int, similarity: int) -> DataFrame:
    """``pairs`` (region, pivot, doc_id) with their ``distance`` and whether they are ``linked``.

    Where the sketches rule a link out, ``distance`` is the least that it can be.
    """
    rough = beside_pivots(pairs, sketches.withColumnRenamed("sketch", "content"), lambda content: np.frombuffer(content, np.uint64),
                          lambda pivot, found: possible(pivot, found, similarity))
    rough = written(rough, "region-sketches")
    exact = beside_pivots(rough.filter("linked").select("region", "pivot", "doc_id"), docs.withColumnRenamed("text", "content"),
                          lambda content: shingles(content, size), lambda pivot, found: similar(pivot, found, similarity))
    return rough.filter("not linked").unionByName(exact)


def with_partners(texts: pd.DataFrame, similarity: int) -> pd.DataFrame:
    """The texts of one region whose sketches leave a link to a text with another label possible.

    Of two such texts at least one is not linked to the region's pivot, as those have one label.
    """
    sketches = [np.frombuffer(content, np.uint64) for content in texts["sketch"]]
    words = min(map(len, sketches)) - 1
    cells = np.stack([folded(found[1:], words) for found in sketches])
    sizes, label = np.array([found[0] for found in sketches], np.int64), texts["label"].to_numpy()
    order = np.argsort(sizes, kind="stable")
    cells, sizes, label, linked = cells[order], sizes[order], label[order], texts["linked"].to_numpy(bool)[order]
    # Linked sets have similar sizes, which are neighbours in this order.
    first = np.searchsorted(sizes, -(-similarity * sizes // 100))
    last = np.searchsorted(sizes, 100 * sizes // similarity, side="right")
    wanted = np.zeros(len(sizes), bool)
    for one in np.flatnonzero(~linked):
        near = slice(first[one], last[one])
        apart = np.bitwise_count(cells[near] ^ cells[one]).sum(axis=1, dtype=np.int64)
        found = ((100 + similarity) * apart <= (100 - similarity) * (sizes[near] + sizes[one])) & (label[near] != label[one])
        wanted[near] |= found
        wanted[one] |= found.any()
    return texts.iloc[np.sort(order[wanted])][["region", "doc_id", "linked", "label"]]


def joined_region(texts: pd.DataFrame, size: int, similarity: int) -> pd.DataFrame:
    """Links (pivot, doc_id) among the texts of one region, around one pivot after another.

    An index from shingles to texts counts what a pivot shares with all others at once.
    """
    sets = [shingles(text, size) for text in texts["text"]]
    ids, label = texts["doc_id"].to_numpy(), texts["label"].to_numpy().copy()
    sizes = np.fromiter(map(len, sets), np.int64, len(sets))
    _, shingle = np.unique(np.concatenate(sets), return_inverse=True)
    holders = np.repeat(np.arange(len(sets)), sizes)[np.argsort(shingle, kind="stable")]
    ends = np.cumsum(np.bincount(shingle))
    starts, first = np.concatenate([[0], ends[:-1]]), np.cumsum(sizes) - sizes
    links = []
    for pivot in np.flatnonzero(~texts["linked"].to_numpy(bool)):
        own = shingle[first[pivot]:first[pivot] + sizes[pivot]]
        own = own[ends[own] - starts[own] > 1]
        if not len(own):
            continue
        shared = np.bincount(np.concatenate([holders[starts[i]:ends[i]] for i in own]), minlength=len(sets))
        near = 100 * shared >= similarity * (sizes + sizes[pivot] - shared)
        for other in np.flatnonzero(near & (label != label[pivot])):
            if label[other] != label[pivot]:
                links.append((ids[pivot], ids[other]))
                label[label == label[other]] = label[pivot]
    return pd.DataFrame(links, columns=["pivot", "doc_id"])


def region_cells(large: DataFrame, docs: DataFrame, size: int, similarity: int) -> DataFrame:
    """(region, pivot, doc_id, distance, linked): the texts of ``large`` regions in the cells of new pivots.

    A text linked to one of another cell is at most two radii farther from that cell's pivot than
    from its own. It is enough to copy it to such cells with a smaller pivot, as the other text is
    copied the other way.
    """
    window = 2 * (1 - similarity / 100) + 1e-9

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        group, pivots, sets = None, [], []
        for batch in batches:
            rows = []
            for region, part, other, doc_id, text in zip(batch["region"], batch["part"], batch["other"], batch["doc_id"], batch["text"]):
                if (region, part) != group:
                    group, pivots, sets = (region, part), [], []
                found = shingles(text, size)
                if not other:
                    pivots.append(doc_id)
                    sets.append(found)
                    continue
                judged = [similar(pivot, found, similarity) for pivot in sets]
                own = min(range(len(judged)), key=lambda cell: judged[cell][0])
                rows += [(region, pivots[cell], doc_id, *judged[cell]) for cell in range(own + 1)
                         if judged[cell][0] <= judged[own][0] + window and pivots[cell] != doc_id]
            yield pd.DataFrame(rows, columns=["region", "pivot", "doc_id", "distance", "linked"])

    parts = F.expr(f"texts div {STREAM_TEXTS} + 1")
    texts = large.select("region", "doc_id", F.pmod(F.xxhash64("doc_id"), parts).alias("part"), F.lit(True).alias("other"))
    # The smallest hash is a pivot in any case, so no region is without one.
    drawn = large.withColumn("draw", F.pmod(F.xxhash64("doc_id", "region"), F.lit(1 << 40)))
    least = drawn.groupBy("region").agg(F.min("draw").alias("least"))
    drawn = drawn.join(least, "region").filter(f"draw = least or draw < {CELLS << 40} div texts")
    pivots = drawn.select("region", "doc_id", F.explode(F.sequence(F.lit(0).cast("long"), parts - 1)).alias("part"), F.lit(False).alias("other"))
    rows = written(texts.unionByName(pivots), "cell-texts").join(docs, "doc_id").repartition("region", "part")
    rows = rows.sortWithinPartitions("region", "part", "other", "doc_id").select("region", "part", "other", "doc_id", "text")
    return rows.mapInPandas(measure, "region long, pivot long, doc_id long, distance double, linked boolean")


def undivided(large: DataFrame, cells: DataFrame) -> DataFrame:
    """(region): the ``large`` regions whose texts are about equally far from all pivots, so that a cell has over half of them."""
    sizes = cells.groupBy("region", "pivot").agg(F.count(F.lit(1)).alias("held")).groupBy("region").agg(F.max("held").alias("most"), F.sum("held").alias("all"))
    return large.groupBy("region").agg(F.first("texts").alias("texts")).join(sizes, "region").filter("2 * most > texts or all > 4 * texts").select("region")


def in_blocks(large: DataFrame) -> DataFrame:
    """``large`` regions as small ones: the texts are dealt into blocks, and every two blocks are a region."""
    blocks = F.expr(f"2 * texts div {REGION_TEXTS} + 1")
    dealt = large.withColumn("block", F.pmod(F.xxhash64("doc_id"), blocks)).withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)))
    return dealt.withColumn("region", F.xxhash64("region", F.least("block", "other"), F.greatest("block", "other")))


def labelled(links: DataFrame) -> DataFrame:
    """(doc_id, label): the smallest id that each linked text reaches."""
    both = links.select(F.explode(F.array("pivot", "doc_id")).alias("id"), F.col("pivot").alias("key"))
    return components(both.distinct()).select(F.col("id").alias("doc_id"), "label")


def linked_texts(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, similarity: int = SIMILARITY,
                 id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(doc_id, n_shingles, component_id) for every row of ``docs``.

    Texts are linked when 100 * shared shingles >= ``similarity`` * all shingles of the two, and
    ``component_id`` is the smallest id that a text reaches over links, itself included. Texts
    without words (or null) are linked with nothing. Ids are unique integers; other columns are
    ignored. An empty table gives an empty result.
    """
    small_batches(docs.sparkSession)
    docs = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    sets = written(shingle_sets(docs, shingle_words), "shingle-sets")
    sketches = sets.filter("set_key is not null").select("doc_id", "sketch")
    first = sets.filter("set_key is not null").groupBy("set_key").agg(F.min("doc_id").alias("first_id"))
    sets = written(sets.join(first, "set_key", "left").select("doc_id", "n_shingles", F.coalesce("first_id", "doc_id").alias("first_id")), "shingle-firsts")
    # From here on one text stands for all that have the same set.
    copies = written(sets.filter("doc_id != first_id").select("doc_id"), "shingle-copies")
    distinct = docs.join(broadcast_if_small(copies), "doc_id", "left_anti")
    largest, total = sets.agg(F.coalesce(F.max("n_shingles"), F.lit(1)), F.coalesce(F.sum("n_shingles"), F.lit(0))).head()
    regions = written(first_regions(distinct, shingle_words, similarity, largest, total), "regions")
    found = written(compared(regions.withColumn("region", F.col("pivot")), docs, sketches, shingle_words, similarity), "region-distances")
    links = found.filter("linked").select("pivot", "doc_id")
    while True:
        labels = written(labelled(links), "region-labels")
        rest = unsettled(found, labels, similarity)
        rest = written(rest.join(rest.groupBy("region").agg(F.count(F.lit(1)).alias("texts")), "region"), "region-rest")
        small, large = rest.filter(F.col("texts") <= REGION_TEXTS), rest.filter(F.col("texts") > REGION_TEXTS)
        divided = not large.isEmpty()
        if divided:
            cells = written(region_cells(large, docs, shingle_words, similarity), "region-cells")
            links = links.unionByName(cells.filter("linked").select("pivot", "doc_id"))
            whole = written(undivided(large, cells), "region-undivided")
            small = small.unionByName(in_blocks(large.join(whole, "region", "left_semi")).select(*small.columns))
            found = cells.join(whole, "region", "left_anti").withColumn("region", F.xxhash64("region", "pivot"))
        small = small.select("region", "doc_id", "linked", "label").join(sketches, "doc_id")
        small = small.groupBy("region").applyInPandas(lambda rows: with_partners(rows, similarity), "region long, doc_id long, linked boolean, label long")
        texts = broadcast_if_small(written(small, "region-small")).join(docs, "doc_id")
        more = texts.groupBy("region").applyInPandas(lambda rows: joined_region(rows, shingle_words, similarity), "pivot long, doc_id long")
        links = written(links.unionByName(more), "region-links")
        if not divided:
            break
    labels = labelled(links).select(F.col("doc_id").alias("first_id"), "label")
    return sets.join(labels, "first_id", "left").select("doc_id", "n_shingles", F.coalesce("label", "first_id").alias("component_id"))


def unsettled(found: DataFrame, labels: DataFrame, similarity: int) -> DataFrame:
    """Texts of regions (with their label) that may still have links nobody has looked for.

    These are the texts not linked to their region's pivot, and the linked ones whose distance to
    it is within the radius of such a text's distance.
    """
    radius = 1 - similarity / 100 + 1e-9
    known = found.join(labels, "doc_id", "left").withColumn("label", F.coalesce("label", "doc_id"))
    outer = known.filter("not linked").groupBy("region").agg(F.min("distance").alias("nearest"))
    mixed_labels = known.groupBy("region").agg((F.min("label") != F.max("label")).alias("mixed"))
    return (known.join(outer, "region").join(mixed_labels.filter("mixed").select("region"), "region")
            .filter(~F.col("linked") | (F.col("distance") + radius >= F.col("nearest")))
            .select("region", "doc_id", "distance", "linked", "label"))
