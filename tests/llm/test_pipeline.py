"""The corpus pipeline on a small corpus: what each stage drops and what it keeps."""

import re

import corpus_pipeline


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())


def test_stages(spark, data_dir, scratch):
    folder = f"{data_dir}/sf0.001"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept, stored = {}, docs
    for number, (name, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, stored, folder).write.parquet(f"{scratch}/{number}")
        stored = spark.read.parquet(f"{scratch}/{number}")
        if number < len(corpus_pipeline.STAGES) - 1:
            assert stored.columns == docs.columns
            kept[name] = {r["doc_id"]: r["text"] for r in stored.collect()}
    quality, exact, near, clean = kept.values()
    assert 0 < len(clean) <= len(near) <= len(exact) <= len(quality) < docs.count()
    bad = {r[0] for r in spark.read.parquet(f"{folder}/labels.parquet").filter("quality = 0").select("doc_id").collect()}
    assert len(bad & quality.keys()) < len(bad) / 4
    # One document of each text is left, and none of the texts is lost.
    texts = [(text or "").lower() for text in exact.values()]
    assert len(set(texts)) == len(texts) and set(texts) == {(text or "").lower() for text in quality.values()}
    sets = {i: {tuple(w[n:n + 5]) for n in range(max(1, len(w) - 4))} for i, text in near.items() if (w := words(text))}
    assert not [1 for i in sets for j in sets if i < j and 10 * len(sets[i] & sets[j]) >= 8 * len(sets[i] | sets[j])]
    final = {r["doc_id"]: r for r in stored.collect()}
    assert final.keys() == clean.keys() and all(r["n_tokens"] == len(r["ids"]) for r in final.values())
    assert sum(r["round_trip"] for r in final.values()) > len(final) * 0.9
