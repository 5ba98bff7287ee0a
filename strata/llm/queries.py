"""The operators applied to the corpus tables; each query takes (spark, folder of the tables)."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm import decontaminate, exact_dedup, jaccard_join, labels, line_dedup, manifest, phrases, pieces, quality, sharding, simhash, toxicity, url_filter, warc
from strata.llm.common import ascii_lower
from strata.session import work_dir

URL_RULES = [url_filter.Rule("block", "net/"), url_filter.Rule("allow", "example.net/en/"),
             url_filter.Rule("block", "example.com/de/"), url_filter.Rule("allow", "org/fr/")]


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def piece_model(spark: SparkSession) -> bytes:
    """The tokenizer model in the folder that TOKENIZER_DIR names."""
    return pieces.read_model(spark, f"file://{os.environ['TOKENIZER_DIR']}/piece_bpe_32k.model")


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """For each document, which of its exact copies stays."""
    text = F.coalesce("text", F.lit(""))
    digest = F.sha2(ascii_lower(text).cast("binary"), 256).alias("text_sha256")
    return exact_dedup.duplicate_groups(table(spark, folder, "documents"), carry=[digest])


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The documents dealt into 16 shards whose row counts differ by at most one."""
    text = F.coalesce("text", F.lit(""))
    documents = table(spark, folder, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"))
    dealt = sharding.assign_shards(documents, shards=16)
    return dealt.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Each page's URL judged by the block and allow rules."""
    return url_filter.judge_urls(table(spark, folder, "pages"), URL_RULES)


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """The pages written as WARC archives and read back."""
    path = work_dir(spark, "archives")
    warc.write_archives(table(spark, folder, "pages"), path)
    page = lambda name: F.regexp_extract(name, "<urn:page:(-?[0-9]+)>", 1).try_cast("long")
    digest = F.coalesce(F.sha1("payload"), F.regexp_extract("digest", "sha1:(.*)", 1))
    return warc.read_archives(spark, path).select(
        page("record_id").alias("page_id"), "payload_bytes", digest.alias("payload_digest"), "record_type", page("refers_to").alias("refers_to"))


def piece_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Every document encoded to piece ids and decoded again, as digests."""
    model = piece_model(spark)
    coded = table(spark, folder, "documents").select("doc_id", pieces.round_trip(F.col("text"), model).alias("coded")).select("doc_id", "coded.*")
    digest = lambda text: F.sha2(text.cast("binary"), 256)
    return coded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                        digest(F.array_join(F.col("ids").cast("array<string>"), " ")).alias("ids_sha256"), digest(F.col("decoded")).alias("decoded_sha256"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's quality score, learned from labels that are not held out."""
    known = labels.training_labels(table(spark, folder, "labels"), "quality", quality.TRAINING_ROWS)
    return predicted(quality.score_quality(table(spark, folder, "documents"), known), 0.3)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's toxicity score with its offending sentences."""
    known = labels.training_labels(table(spark, folder, "labels"), "toxic", toxicity.TRAINING_ROWS)
    return predicted(toxicity.score_toxicity(table(spark, folder, "documents"), known), 0.5)


def predicted(scores: DataFrame, threshold: float) -> DataFrame:
    rest = [name for name in scores.columns if name not in ("doc_id", "score")]
    return scores.select("doc_id", labels.held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= threshold).cast("int").alias("predicted"), *rest)


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """For each document, how many of its words lie in benchmark passages, and of which items."""
    found = decontaminate.contamination(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
                        F.sha2(F.array_join("item_ids", ",").cast("binary"), 256).alias("items_sha256"), "contaminated")


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's group of texts linked by a similarity of 85 % on four-word shingles."""
    return jaccard_join.linked_texts(table(spark, folder, "documents"), shingle_words=4, similarity=85)


def unrepeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The documents without lines that repeat, exactly or nearly, elsewhere in the corpus."""
    return line_dedup.drop_repeated_lines(table(spark, folder, "documents"))


def manifest_proofs(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's proof in the corpus manifest, checked after changing the case of a third of the texts."""
    documents = table(spark, folder, "documents")
    columns = ["doc_id", "source", "lang", "n_chars"]
    altered = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 0
    tampered = F.when(altered, manifest.leaf_hash([*[F.col(name) for name in columns], ascii_lower(F.col("text"))]))
    proofs = manifest.membership_proofs(documents, [*columns, "text"], carry=[tampered.alias("tampered")])
    folded = manifest.fold(F.coalesce("tampered", "leaf"), F.col("path"))
    return proofs.select("doc_id", "leaf", "subroot", "root", manifest.digest(manifest.siblings(F.col("path"))).alias("proof_sha256"),
                         folded.alias("folded_root")).withColumn("verified", F.col("folded_root") == F.col("root"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's fingerprint and the group of documents whose fingerprints are at most two bits apart."""
    found = simhash.near_duplicates(table(spark, folder, "documents"), shingle_words=3, distance=2)
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 best collocations of two to four words in each language."""
    return phrases.collocations(table(spark, folder, "documents"), threshold=30, longest=4, covered_share=80, top=2000)
