"""Corpus jobs: each reads the tables of one data folder and returns the result of one operator."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from toxlake.llm import (decontaminate, language, licenses, packing, phrases, quality_model, quality_rules, secret_scan, similar,
                         toxicity, url_rules, warc)
from toxlake.llm.labelled import held_out
from toxlake.session import freeze, run_folder
from toxlake.sources.tables import table_path

#: URL rules of :func:`url_verdicts`: host, path prefix, verdict.
URL_RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]

#: Grades of :func:`rated`, from 0 on: unusable text, readable but toxic, good.
N_GRADES = 3
#: A document is kept when it is readable (grade 1 or more) with this probability.
LEAST_READABLE = 0.1

#: A document counts as toxic from this score on.
TOXIC_FROM = 0.3

#: Permitted lengths of a training sequence, in tokens.
SEQUENCE_LENGTHS = [512, 1024, 2048, 4096, 8192]


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from four fifths of the labelled ones; the rest are ``held_out``."""
    docs = _table(spark, data_dir, "documents")
    out = held_out("doc_id", 5, 0)
    filters = language.learn_filters(docs.where(F.col("doc_id").isNotNull() & ~out))
    return language.with_language(docs, filters).select("doc_id", out.alias("held_out"), "lang_pred", "score")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text measures of every document and whether fixed base rules and adaptive thresholds keep it."""
    measured = quality_rules.with_text_measures(_table(spark, data_dir, "documents").select("doc_id", "text", "lang", "source"))
    judged = quality_rules.judged(freeze(measured.drop("text")))
    return judged.select("doc_id", *[f"measures.{name}" for name in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")],
                         "base_failed", "kept", "broken_rules")


def converted_archives(archives: DataFrame) -> DataFrame:
    """Convert ARC archives ``(page_id, path, content)`` to WARC files and list what these hold."""
    spark = archives.sparkSession
    folder = run_folder(spark, "warc")
    warc.write_warc(warc.as_warc(warc.read_arc(archives, "page_id")), folder)
    return warc.read_warc(spark, folder).where("record_type IN ('response', 'revisit')").select(
        F.col("key").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to", "url", "date")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group every document with its near copies (0.8 Jaccard similarity of five-word shingles)."""
    return similar.near_duplicate_groups(_table(spark, data_dir, "documents"))


def rated(labels: DataFrame) -> DataFrame:
    """Ratings ``(doc_id, grade)``: 0 for low quality, 1 for good but toxic text, 2 for good text."""
    return labels.where("quality IS NOT NULL").select(
        "doc_id", F.when(F.col("quality") == 0, 0).when(F.coalesce("toxic", F.lit(0)) == 1, 1).otherwise(2).alias("grade"))


def quality_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected grade of every document, the probability that it is readable, and whether it is selected."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    model = quality_model.learn(docs, rated(_table(spark, data_dir, "labels")), N_GRADES)
    return quality_model.with_grades(docs, model, 1, LEAST_READABLE).drop("text")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labels of three quarters of them; the rest are ``held_out``."""
    docs, labels = _table(spark, data_dir, "documents").select("doc_id", "text"), _table(spark, data_dir, "labels")
    out = held_out("doc_id", 4, 2)
    model = toxicity.learn(docs.where(~out), labels.where(~out))
    return toxicity.with_toxicity(docs, model).select(
        "doc_id", out.alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))


def with_token_count(docs: DataFrame) -> DataFrame:
    """Add ``n_tokens``: the words of the text and one end mark; 0 without words."""
    words = F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0))
    return docs.withColumn("n_tokens", F.when(words > 0, words + 1).otherwise(0))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place every document in training sequences of several permitted lengths."""
    docs = with_token_count(_table(spark, data_dir, "documents").select("doc_id", "text"))
    return packing.packed_sequences(docs, "n_tokens", SEQUENCE_LENGTHS)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Host, path, deciding rule and verdict for the URL of every page."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    pages = _table(spark, data_dir, "pages").select("page_id", "url")
    return url_rules.with_url_verdict(pages, rules).select("page_id", "host", "path", "rule", "verdict")


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """License texts and notices in every document, with the covered share and the place of each."""
    return licenses.license_matches(_table(spark, data_dir, "documents"))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document lies in passages of benchmark items, and of which items."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    marked = decontaminate.with_contamination(docs, _table(spark, data_dir, "benchmark"))
    ids = F.array_join(F.sort_array(F.transform("items", lambda i: i.cast("string"))), ",")
    return marked.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                         F.sha2(ids, 256).alias("items_sha256"), "contaminated")


def common_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 strongest phrases of two or three words in each language."""
    return phrases.collocations(_table(spark, data_dir, "documents"))


def secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number and places of the secrets in every document; those in plain sight also as a digest."""
    found = secret_scan.with_secrets(_table(spark, data_dir, "documents").select("doc_id", "text"))
    plain = F.filter("secrets", lambda s: s["layers"] == "")
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter(plain, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, secret_scan.KINDS), F.sha2(listed(plain), 256).alias("base_sha256"),
                        listed("secrets").alias("spans"), "n_unread")
