"""Text operators against brute-force versions, on small rows made up for the tests."""

import collections
import os
import random
import re
import time

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from pyspark.sql import functions as F

from strata.llm import common, decontaminate, exact_dedup, jaccard_join, line_dedup, pieces, quality, sharding, toxicity, url_filter, warc
from strata.session import work_dir

DOCS = "doc_id long, text string, size string, next string"


def shuffle_files(spark):
    blocks = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllBlocks()
    return set(re.findall(r"shuffle_\d+", blocks.mkString(" ")))


def test_written_tables_leave_no_shuffle_files(spark):
    before, setting = shuffle_files(spark), spark.conf.get(common.CLEANUP_SETTING)
    counts = spark.range(1000).groupBy((F.col("id") % 10).alias("key")).count()
    assert common.written(counts, "test-counts").count() == 10
    # The count above has a shuffle of its own, which may stay.
    until = time.time() + 10
    while len(shuffle_files(spark) - before) > 1 and time.time() < until:
        time.sleep(0.1)
    assert len(shuffle_files(spark) - before) <= 1
    assert spark.conf.get(common.CLEANUP_SETTING) == setting


def documents(spark, texts):
    """Documents with two extra columns whose names the operators use themselves."""
    return spark.createDataFrame([(number, text, "x", None) for number, text in texts], DOCS)


def lower(text):
    return (text or "").encode().lower().decode()


def test_exact_groups(spark):
    texts = [None, "", "a", "A", "É", "é", "x" * 5000, "x" * 5000, "x" * 4999 + "y", "X" * 5000, "ab" * 64, "ab" * 64 + "c"]
    found = exact_dedup.duplicate_groups(documents(spark, list(enumerate(texts)))).collect()
    groups = collections.defaultdict(list)
    for number, text in enumerate(texts):
        groups[lower(text)].append(number)
    expected = {number: (max(ids), len(ids), number == max(ids)) for ids in groups.values() for number in ids}
    assert {row["doc_id"]: (row["keep_id"], row["group_size"], row["kept"]) for row in found} == expected
    assert exact_dedup.duplicate_groups(documents(spark, [])).count() == 0


@pytest.mark.parametrize("slack", [0.0, 0.25])
def test_shards_are_balanced_and_slots_gapless(spark, slack):
    rows = spark.range(1003).select(F.when(F.col("id") > 0, F.col("id")).alias("doc_id"), F.lit("x").alias("shard"))
    dealt = sharding.assign_shards(rows, shards=7, slack=slack).collect()
    slots = collections.defaultdict(list)
    for row in dealt:
        slots[row["shard"]].append(row["slot"])
    counts = [len(found) for found in slots.values()]
    assert len(dealt) == 1003 and all(sorted(found) == list(range(len(found))) for found in slots.values())
    assert max(counts) - min(counts) <= 1 if slack == 0 else max(counts) <= 1.25 * 1003 / 7 + 1


def test_url_rules(spark):
    rules = [url_filter.Rule("block", "net/"), url_filter.Rule("allow", "good.net/en/"), url_filter.Rule("block", "org/x/y")]
    urls = {"http://a.net/": "net/", "http://net/": "net/", "http://internet/": None, "http://a.net": None, "x://WWW.GOOD.net/en/1": "good.net/en/",
            "http://bad.com/.net/": None, "http://a.org/x/yz?q": "org/x/y", "http://a.org/x?/y": None, "a.net/": None, None: None, "": None,
            "http://" + "a" * 3000 + ".net/": "net/"}
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    found = url_filter.judge_urls(pages, rules).collect()
    assert [row["rule"] for row in sorted(found)] == list(urls.values())


def test_archives_with_records_inside_payloads(spark):
    inner = "WARC/1.1\r\nWARC-Type: response\r\nContent-Length: 5\r\n\r\nabcde\r\n\r\n"
    html = [None, "", "x", inner, "\r\n\r\n" + inner * 2, inner * 40, inner * 40, "é" * 1000]
    pages = spark.createDataFrame([(number, "http://a\r\nb", text) for number, text in enumerate(html)], "page_id long, url string, html string")
    folder = work_dir(spark, "test-archives")
    warc.write_archives(pages.coalesce(2), folder)
    found = {row["record_id"]: row for row in warc.read_archives(spark, folder).collect()}
    for number, text in enumerate(html):
        row = found[f"<urn:page:{number}>"]
        assert row["payload_bytes"] == len((text or "").encode())
        if number == 5:
            assert (row["record_type"], row["refers_to"], row["payload"]) == ("revisit", "<urn:page:6>", None)
        else:
            assert bytes(row["payload"]) == (text or "").encode()
    assert len(found) == len(html)


def test_archive_of_a_page_with_a_very_long_url(spark):
    urls = ["http://a/" + "b" * (3 << 20), "http://c/"]
    folder = work_dir(spark, "test-archives")
    pages = spark.createDataFrame([(number, url, "x") for number, url in enumerate(urls)], "page_id long, url string, html string")
    warc.write_archives(pages.coalesce(1), folder)
    assert {row["url"] for row in warc.read_archives(spark, folder).select("url").collect()} == set(urls)


def test_pieces_equal_the_library(spark):
    from sentencepiece import SentencePieceProcessor

    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library, model = SentencePieceProcessor(model_file=path), pieces.read_model(spark, f"file://{path}")
    parts = ["a", "the", "ing", " ", "  ", "\n", "▁", "é", "中", "😀", "====", "\x00", "<s>", "</s>", "<0x41>"]
    draw = random.Random(1)
    texts = [None, "", " ", "a" * 3000, "ab" * 500] + ["".join(draw.choices(parts, k=30)) for _ in range(300)]
    coded = documents(spark, list(enumerate(texts))).select("doc_id", pieces.encode(F.col("text"), model).alias("ids"))
    for row in coded.select("doc_id", "ids", pieces.decode(F.col("ids"), model).alias("text")).collect():
        ids = library.encode(texts[row["doc_id"]] or "", add_eos=True)
        assert (row["ids"], row["text"]) == (ids, library.decode(ids))
    both = documents(spark, list(enumerate(texts))).select("doc_id", pieces.round_trip(F.col("text"), model).alias("both"))
    assert {r["doc_id"]: tuple(r["both"]) for r in both.collect()} == {r["doc_id"]: (r["ids"], r["text"]) for r in coded.select(
        "doc_id", "ids", pieces.decode(F.col("ids"), model).alias("text")).collect()}


def test_words_that_are_met_again_are_not_encoded_again(monkeypatch):
    class Model:
        end, asked = 2, []

        def encode_words(self, words):
            self.asked += words
            return [b""] * len(words)

    monkeypatch.setattr(pieces, "KNOWN_WORDS", 3)
    encoder = pieces.Encoder(Model())
    for text in ("a b", "a c d", "a e f"):
        encoder.encode([text])
    assert sorted(Model.asked) == ["▁a", "▁b", "▁c", "▁d", "▁e", "▁f"]


def contaminated_words(text, items):
    words, hit, found = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text)), set(), set()
    for item, item_text in items:
        other = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(item_text))
        length = min(13, len(other))
        windows = {tuple(other[i:i + length]) for i in range(len(other) - length + 1)} if other else set()
        for i in range(len(words) - length + 1):
            if tuple(words[i:i + length]) in windows:
                hit.update(range(i, i + length))
                found.add(str(item))
    return len(words), len(hit), sorted(found), len(hit) > 0 and 20 * len(hit) >= len(words)


def test_contamination(spark):
    draw = random.Random(3)
    some = lambda count: " ".join(draw.choices(["a", "b", "The", "é", "x1"], k=count)) + draw.choice(["", "!"])
    items = [(i, some(n)) for i, n in enumerate([0, 1, 3, 12, 13, 14, 30])] + [(99, None), (100, "a " * 40)]
    texts = [(i, some(draw.choice([0, 1, 10, 40, 200]))) for i in range(60)] + [(900, None), (901, "a " * 300), (902, items[6][1] + " z " + some(30))]
    found = decontaminate.contamination(documents(spark, texts), spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {row["doc_id"]: tuple(row)[1:] for row in found} == {number: contaminated_words(text, items) for number, text in texts}


def jaccard_groups(texts, size, similarity):
    sets = {}
    for number, text in texts:
        words = (text or "").encode().lower().split()
        sets[number] = {tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()
    group = {number: number for number in sets}
    for left in sorted(sets):
        for right in sorted(sets):
            both = len(sets[left] & sets[right])
            if left < right and both and 100 * both >= similarity * len(sets[left] | sets[right]) and group[left] != group[right]:
                low, high = sorted((group[left], group[right]))
                group = {number: low if label == high else label for number, label in group.items()}
    return {number: (len(sets[number]), group[number]) for number in sets}


@pytest.mark.parametrize("region_texts", [jaccard_join.REGION_TEXTS, 40])
def test_similar_texts(spark, monkeypatch, region_texts):
    monkeypatch.setattr(jaccard_join, "REGION_TEXTS", region_texts)
    draw = random.Random(5)
    bases = [[draw.choice("abcdefghijklmnop") * draw.randint(1, 3) for _ in range(draw.choice([3, 8, 60]))] for _ in range(5)]
    texts = [(900, None), (901, ""), (902, " \n"), (903, "A b"), (904, "a B")]
    for number in range(250):
        words = list(draw.choice(bases))
        for _ in range(draw.choice([0, 1, 2, 4])):
            words[draw.randrange(len(words))] = draw.choice("xyzuvw") * 2
        texts.append((number, " ".join(words)))
    found = jaccard_join.linked_texts(documents(spark, texts), 4, 85).collect()
    assert {row["doc_id"]: tuple(row)[1:] for row in found} == jaccard_groups(texts, 4, 85)


@pytest.mark.parametrize("cells", [4, 32])
def test_similar_texts_of_one_template(spark, monkeypatch, cells):
    """Texts about equally far from each other, of which some have a near copy, and a few tight families."""
    monkeypatch.setattr(jaccard_join, "REGION_TEXTS", 30)
    monkeypatch.setattr(jaccard_join, "CELLS", cells)
    monkeypatch.setattr(jaccard_join, "STREAM_TEXTS", 50)
    monkeypatch.setattr(jaccard_join, "SORTED_KEYS", 500)
    draw = random.Random(6)
    some = lambda count: " ".join("".join(draw.choices("abcdefghij", k=4)) for _ in range(count))
    template = some(80)
    texts = [f"{template} {some(20)}" for _ in range(120)]
    texts += [f"{text} {some(1)}" for text in texts[:60]]
    for _ in range(3):
        family = f"{template} {some(40)}"
        texts += [f"{family} {some(8)}" for _ in range(30)]
    texts = list(enumerate(draw.sample(texts, len(texts))))
    found = jaccard_join.linked_texts(documents(spark, texts), 4, 85).collect()
    assert {row["doc_id"]: tuple(row)[1:] for row in found} == jaccard_groups(texts, 4, 85)


def test_texts_of_a_shared_part_are_not_gathered(spark):
    texts = documents(spark, [(number, "a b c d e f g h " * 9 + str(number)) for number in range(20)])
    regions = jaccard_join.first_regions(texts, 4, 85, 100, 3 * jaccard_join.RANGE_SHINGLES)
    assert "Window" not in regions._jdf.queryExecution().toString()
    assert {tuple(row) for row in regions.collect()} == {(0, number) for number in range(1, 20)}


def test_unrelated_texts_share_no_part(spark):
    draw = random.Random(8)
    texts = [(number, " ".join("".join(draw.choices("abcdefghij", k=6)) for _ in range(draw.randint(100, 400)))) for number in range(300)]
    assert jaccard_join.first_regions(documents(spark, texts), 5, 80, 400, 75_000).isEmpty()


@pytest.mark.parametrize("similarity", [60, 80, 85, 95])
def test_linked_sets_share_a_part(similarity):
    draw = np.random.default_rng(9)
    bands = jaccard_join.size_bands(similarity, 3000)
    for _ in range(400):
        either = np.unique(draw.integers(0, 1 << 64, draw.integers(2, 600), np.uint64))
        apart = (100 - similarity) * len(either) // 100
        # Each of the shingles that differ is in one of the two sets only.
        side = np.where(draw.permutation(len(either)) < apart, draw.random(len(either)) < draw.random(), 2)
        left, right = either[side != 0], either[side != 1]
        keys = [jaccard_join.part_keys(found, bands, similarity) for found in (left, right)]
        assert np.array_equal(left, right) or len(np.intersect1d(*keys))


def test_repeated_lines(spark):
    draw = random.Random(7)
    line = lambda: " ".join("".join(draw.choices("abcdefghij", k=5)) for _ in range(40))
    first, other = line(), line()
    texts = [(1, f"short\n{first}\n{other}"), (2, f"short\n{first}\nend"), (3, first[:100] + "#" + first[101:]), (4, line()), (5, None), (6, "")]
    found = {row["doc_id"]: (row["text"], row["n_dropped"]) for row in line_dedup.drop_repeated_lines(documents(spark, texts)).collect()}
    assert found == {1: (texts[0][1], 0), 2: ("end", 2), 3: ("", 1), 4: (texts[3][1], 0), 5: (None, 0), 6: ("", 0)}


def dropped_lines(spark, lines):
    """The numbers of the lines that go, each line being a document."""
    found = line_dedup.drop_repeated_lines(documents(spark, list(enumerate(lines)))).collect()
    return {row["doc_id"] for row in found if row["n_dropped"]}


def test_equal_lines_of_every_length(spark):
    assert dropped_lines(spark, ["a", "Read more", "", " a ", "b", "", "Read more", "Read more."]) == {3, 6}


def test_near_copies_of_short_lines(spark):
    draw = random.Random(11)
    lines = ["".join(draw.choices("abcdefghij", k=length)) for length in range(60, 121, 4)]
    copies = [line[:len(line) // 2] + "#" + line[len(line) // 2 + 1:] for line in lines]
    assert dropped_lines(spark, lines + copies) == set(range(len(lines), 2 * len(lines)))


def test_recall_of_near_copies_of_20_to_200_characters(spark):
    """Copies at least as similar as asked for, by brute force; unrelated lines all stay."""
    draw = random.Random(9)
    shingles = lambda line: {line[at:at + 5] for at in range(len(line) - 4)}
    lines, copies = [], []
    while len(lines) < 1000:
        line = "".join(draw.choices("abcdefghijklmnopqrst", k=draw.randint(20, 200)))
        copy = line[:-draw.randint(1, max(1, len(line) // 10))] + "#"
        left, right = shingles(line), shingles(copy)
        if len(copy) >= 20 and len(left & right) >= 0.8 * len(left | right):
            lines.append(line)
            copies.append(copy)
    dropped = dropped_lines(spark, lines + copies)
    assert dropped <= set(range(1000, 2000)) and len(dropped) >= 990


@pytest.mark.parametrize("block_lines", [line_dedup.BLOCK_LINES, 7])
def test_near_copies_among_lines_of_one_template(spark, monkeypatch, block_lines):
    monkeypatch.setattr(line_dedup, "BLOCK_LINES", block_lines)
    draw = random.Random(13)
    some = lambda count: "".join(draw.choices("abcdefghijklmnopqrstuvwxyz", k=count))
    template = some(160)
    lines = [template + some(40) for _ in range(150)]
    copies = [line[:-3] + "###" for line in lines]
    assert dropped_lines(spark, lines + copies) == set(range(150, 300))


def accuracy(found, label):
    return sum((row["score"] >= 0.5) == label(row["doc_id"]) for row in found) / len(found)


def test_classifiers_learn_from_other_rows(spark):
    draw = random.Random(9)
    plain = lambda: ". ".join(" ".join("".join(draw.choices("abcdef", k=4)) for _ in range(8)) for _ in range(5))
    spoilt = lambda number: number % 3 == 0
    known = spark.createDataFrame([(number, int(spoilt(number))) for number in range(300)], "doc_id long, label int")
    toxic = documents(spark, [(n, plain() + (" you zork!" if spoilt(n) else "")) for n in range(400)] + [(999, None), (1000, "")])
    found = toxicity.score_toxicity(toxic, known).collect()
    assert accuracy([row for row in found if 300 <= row["doc_id"]], lambda n: n < 900 and spoilt(n)) > 0.95
    assert all(row["offending"] for row in found if row["doc_id"] < 400 and spoilt(row["doc_id"]))
    loud = documents(spark, [(n, plain().upper() if spoilt(n) else plain()) for n in range(400)] + [(999, None)])
    found = quality.score_quality(loud, known).collect()
    assert len(found) == 401 and accuracy([row for row in found if 300 <= row["doc_id"] < 900], spoilt) > 0.95
    nothing = quality.score_quality(loud, known.limit(0)).collect()
    assert {row["score"] for row in nothing} == {0.5}


def test_every_telling_word_is_kept(spark):
    draw = random.Random(15)
    words = ["".join(draw.choices("abcdefghijklm", k=8)) for _ in range(60)]
    toxic = [(" ".join(words[(number + step) % 60] for step in range(6)), 1) for number in range(60)]
    training = spark.createDataFrame(toxic + [(f"plain text {number}", 0) for number in range(540)], "text string, label int")
    assert set(words) <= set(toxicity.telling_words(training))


def test_few_long_digits_are_not_broadcast(spark):
    # Made-up cells: 300 rows, but 60 MB of text.
    numbered = F.concat(F.col("id").cast("string"), F.repeat(F.lit("ab"), 100_000))
    cells = spark.range(300).select(F.col("id").alias("node"), numbered.alias("digit"), F.lit(1).alias("next"))
    rows = spark.range(10).select(F.col("id").alias("node"), F.col("id").cast("string").alias("digit"))
    joined = lambda some: rows.join(exact_dedup.joinable(some), ["node", "digit"], "left")._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in joined(cells) and "BroadcastHashJoin" in joined(cells.filter("id < 3"))


def test_wide_cells_give_the_same_groups(spark, monkeypatch):
    # Made-up texts with a long common start, so that several steps are needed.
    texts = ["x" * 2000 + "a", "X" * 2000 + "A", "x" * 2000 + "b", "x" * 70, "x" * 70, None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    expected = {0: 1, 1: 1, 2: 2, 3: 4, 4: 4, 5: 6, 6: 6}
    monkeypatch.setattr(exact_dedup, "BROADCAST_BYTES", 0)
    assert {r["doc_id"]: r["keep_id"] for r in exact_dedup.duplicate_groups(docs).collect()} == expected


def test_part_keys_take_few_bytes():
    draw = np.random.default_rng(1)
    keys, ids = draw.integers(0, 1 << 64, 100_000, np.uint64), np.sort(draw.integers(5_000_000, 5_002_000, 100_000))
    keys[1::10] = keys[0]  # one part that every tenth text shares
    sent = jaccard_join.dealt_keys(keys, ids, 50)
    size = sum(len(pa.compress(value.as_py(), "lz4", asbytes=True)) for name in ("keys", "firsts", "more") for value in sent[name] if value.is_valid)
    assert size < 8 * len(keys)
    table = pa.Table.from_batches([sent])
    found = pa.concat_tables([jaccard_join.range_pivots(table.filter(pc.equal(table["range"], number))) for number in pc.unique(table["range"])])
    rest = found.filter(pc.is_null(found["pivot"]))
    assert set(rest["doc_id"].to_pylist()) == set(ids[keys == keys[0]].tolist()) - {int(ids[keys == keys[0]].min())}
    held = found.filter(pc.equal(found["pivot"], found["doc_id"]))
    assert held.select(["key", "pivot"]).to_pylist() == [{"key": int(keys[0] >> np.uint64(16)), "pivot": int(ids[keys == keys[0]].min())}]


def test_long_texts_reach_python_in_small_batches(spark):
    from strata.llm import common

    def sizes(batches):
        for batch in batches:
            yield pa.record_batch({"texts": [batch.num_rows]})

    # Made-up texts of 250,000 characters each.
    docs = spark.range(60, numPartitions=1).select(F.expr("repeat('word ', 50000)").alias("text"))
    common.small_batches(spark)
    found = [r["texts"] for r in docs.mapInArrow(sizes, "texts long").collect()]
    assert sum(found) == 60 and max(found) <= 20
