"""The dataset manifest against a plain Merkle tree built in memory."""

import hashlib
import zlib

import pytest

from strata.llm import manifest, queries

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, size string"


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def row_hash(values):
    return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def plain_tree(leaves):
    """The root and each leaf's path of (left, right) hashes."""
    paths, level, places = [[] for _ in leaves], list(leaves), list(range(len(leaves)))
    while len(level) > 1:
        for leaf, place in enumerate(places):
            run = level[place // 8 * 8:place // 8 * 8 + 8]
            paths[leaf].append(("".join(run[:place % 8]), "".join(run[place % 8 + 1:])))
        level = [sha("".join(level[i:i + 8])) for i in range(0, len(level), 8)]
        places = [place // 8 for place in places]
    return level[0], paths


def expected(rows):
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    langs = sorted({r[2] for r in rows}, key=lambda v: (v is not None, (v or "").encode()))
    trees = {}
    for lang in langs:
        part = sorted((r for r in rows if r[2] == lang), key=lambda r: r[0])
        trees[lang] = part, *plain_tree([row_hash([r[0], r[3], r[2], r[4], r[1]]) for r in part])
    root, upper = plain_tree([trees[lang][1] for lang in langs])
    out = set()
    for lang, above in zip(langs, upper):
        part, subroot, paths = trees[lang]
        for r, path in zip(part, paths):
            steps = path + above
            leaf = row_hash([r[0], r[3], r[2], r[4], r[1]])
            folded = leaf
            if zlib.crc32(str(r[0]).encode()) % 3 == 0:
                folded = row_hash([r[0], r[3], r[2], r[4], r[1] and r[1].translate(lower)])
            for left, right in steps:
                folded = sha(left + folded + right)
            out.add((r[0], leaf, subroot, root, sha("".join(a + b for a, b in steps)), folded, folded == root))
    return out


def corpus(counts):
    """Made-up rows: ``counts`` maps a language to its number of documents."""
    langs = [lang for lang, n in counts.items() for _ in range(n)]
    return [(i * 7919 % 100_003, None if i % 11 == 0 else "" if i % 13 == 0 else f"Ärger No {i}", lang,
             None if i % 5 == 0 else "web", None if i % 7 == 0 else i, "clashing name") for i, lang in enumerate(langs)]


@pytest.mark.parametrize("counts", [{"en": 1}, {None: 8, "en": 9, "de": 1, "zz": 64, "Z": 65, "": 3}, {"en": 4700, None: 2}])
def test_proofs_equal_a_plain_tree(spark, scratch, counts):
    rows = corpus(counts)
    spark.createDataFrame(rows, SCHEMA).repartition(5).write.parquet(f"{scratch}/documents")
    spark.read.parquet(f"{scratch}/documents").write.parquet(f"{scratch}/documents.parquet")
    found = queries.manifest_proofs(spark, scratch).collect()
    assert len(found) == len(rows) and {tuple(r) for r in found} == expected(rows)


def test_odd_rows(spark):
    """Repeated and null ids are leaves of their own; an empty table has no proofs."""
    rows = [(1, "a", "en"), (1, "a", "en"), (1, "b", "en"), (None, None, None), (None, "x" * 300_000, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = manifest.membership_proofs(docs, ["doc_id", "lang", "text"])
    found = found.withColumn("again", manifest.fold(found["leaf"], found["path"])).collect()
    assert len(found) == 5 and {r["again"] for r in found} == {found[0]["root"]}
    assert manifest.membership_proofs(docs.limit(0), ["text"]).collect() == []
