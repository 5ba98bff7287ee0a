"""Collocations against plain counting in memory."""

import random
import re
from collections import Counter

from strata.llm import phrases, queries


def plain_collocations(rows, threshold, top=2000):
    """The same result from counters over all phrases."""
    counts, totals = Counter(), Counter()
    for text, lang in rows:
        text = re.sub("[A-Z]", lambda m: m.group().lower(), text or "")
        for piece in re.split("[.,;:!?\x0A-\x0D]", text):
            words = re.findall("[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            for k in range(1, 5):
                counts.update((lang or "und", tuple(words[i:i + k])) for i in range(len(words) - k + 1))
    kept = {key: a for key, a in counts.items() if len(key[1]) > 1 and a >= threshold}
    covered = {(lang, w[i:i + k]) for (lang, w), f in kept.items() for k in range(2, len(w)) for i in range(len(w) - k + 1)
               if 100 * f >= 80 * counts[lang, w[i:i + k]]}
    out = {}
    for (lang, w), a in kept.items():
        if (lang, w) not in covered:
            cuts = [(counts[lang, w[:k]], counts[lang, w[k:]]) for k in range(1, len(w))]
            score, _, l, r = min((2000000 * a // (l + r), k, l, r) for k, (l, r) in enumerate(cuts))
            out.setdefault(lang, []).append((-score, -a, " ".join(w).encode(), l, r))
    return {(lang, rank, phrase.decode(), -a, l, r, totals[lang], -score)
            for lang, found in out.items() for rank, (score, a, phrase, l, r) in enumerate(sorted(found)[:top], 1)}


def corpus():
    """Made-up texts with phrases that come up early, late or only at the threshold."""
    random.seed(3)
    words = ["the", "Of", "new", "york", "city", "été", "\x00", "a-b", "x"] + [f"w{i}" for i in range(40)]
    rows = []
    for i in range(500):
        text = "".join(random.choice(words) + random.choice([" ", " ", " ", "  \t", ". ", "\n", ","]) for _ in range(60))
        rows.append((text + random.choice(["New York City hall", "of the été", ""]), random.choice(["en", "en", "fr", None])))
    rows += [("rare bird sings", "en")] * 29 + [("late bird sings loud today", "en")] * 30 + [("a a a a a a", "zz")] * 9
    return rows + [(None, "en"), ("", None), (". , ;", "en"), ("long " * 60_000, "xx")]


def test_collocations_equal_plain_counting(spark, scratch):
    rows = corpus()
    docs = spark.createDataFrame([(i, *row, 1) for i, row in enumerate(rows)], "doc_id long, text string, lang string, words int")
    docs.repartition(4).write.parquet(f"{scratch}/documents.parquet")
    found = queries.phrase_collocations(spark, scratch).collect()
    wanted = plain_collocations(rows, 30)
    assert len(found) == len(wanted) and {tuple(r) for r in found} == wanted
    assert {"new york city hall", "late bird sings loud"} <= {r["phrase"] for r in found}


def test_shared_slots_and_shards_change_nothing(spark, monkeypatch):
    rows = corpus()[:300]
    docs = spark.createDataFrame(rows, "text string, lang string")
    count = lambda **how: {tuple(r) for r in phrases.frequent_phrases(docs, 5, 3, **how)[0].collect()}
    usual = count()
    monkeypatch.setattr(phrases, "SLOTS", 1 << 15)
    assert usual and count(shards=5) == usual


def test_empty_table(spark):
    docs = spark.createDataFrame([], "text string, lang string")
    assert phrases.collocations(docs).collect() == []
