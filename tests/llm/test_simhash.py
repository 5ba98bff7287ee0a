"""SimHash groups against a comparison of all pairs."""

import random
import re

import pytest
import xxhash

from strata.llm import queries, simhash


def plain_fingerprint(text):
    text = re.sub("[A-Z]", lambda m: m.group().lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    runs = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(run.encode(), 42) for run in runs]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def plain_groups(prints, distance):
    """(smallest reachable id) per id of (id, fingerprint) by comparing all pairs."""
    group = {i: i for i, _ in prints}
    changed = True
    while changed:
        changed = False
        for i, a in prints:
            for j, b in prints:
                if (a ^ b).bit_count() <= distance and group[j] < group[i]:
                    group[i], changed = group[j], True
    return group


def test_groups_equal_all_pairs(spark, scratch):
    random.seed(5)
    words = ["Alpha", "beta", "ÄPFEL", "d e", "zeta", "eta", "Theta", "iota"] + [f"w{i}" for i in range(60)]
    texts = [None, "", " \n\t", "one", "ONE", "one two", "a b c", "x" * 200_000]
    for _ in range(12):
        base = random.choices(words, k=400)
        for _ in range(8):
            copy = list(base)
            copy[random.randrange(400)] = random.choice(words)
            texts.append(" ".join(copy))
    texts += texts[-5:]
    rows = [(1000 - i, text, 1) for i, text in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, fingerprint int").write.parquet(f"{scratch}/documents.parquet")
    found = queries.near_duplicate_groups(spark, scratch).collect()
    prints = [(i, plain_fingerprint(text)) for i, text, _ in rows]
    group = plain_groups(prints, 2)
    assert sorted(map(tuple, found)) == sorted((i, f"{p:016x}", group[i]) for i, p in prints)
    assert len(set(group.values())) < len(rows) - 20


@pytest.mark.parametrize("distance", [1, 2, 3])
def test_links_of_fingerprints(spark, distance):
    """Every pair up to the distance is found, wherever its bits lie."""
    random.seed(distance)
    seeds = [random.getrandbits(64) for _ in range(6)] + [0, 2**64 - 1]
    prints = {seed ^ sum(1 << bit for bit in random.sample(range(64), size)) for seed in seeds for size in (0, 1, 1, 2, 2, 3, 4)
              for _ in range(3)}
    signed = [p - 2**64 if p >> 63 else p for p in prints]
    found = simhash.fingerprint_links(spark.createDataFrame([(p,) for p in signed], "fingerprint long"), distance)
    pairs = {(a, b) for a in signed for b in signed if a < b and ((a ^ b) % 2**64).bit_count() <= distance}
    assert {tuple(r) for r in found.collect()} == pairs and pairs


def test_rows_without_ids_and_empty_tables(spark):
    docs = spark.createDataFrame([(None, "a b c d"), (7, "a b c d"), (7, "a b c d"), (None, "p q r")], "doc_id long, text string")
    found = simhash.near_duplicates(docs)
    assert sorted((r["doc_id"] or 0, r["component_id"] or 0) for r in found.collect()) == [(0, 0), (0, 7), (7, 7), (7, 7)]
    assert simhash.near_duplicates(docs.limit(0)).collect() == []
