"""Corpus jobs: functions of ``(spark, tables_dir)`` that read whole tables and run one operator."""

from __future__ import annotations

import os
import re
import shutil
import tempfile
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagweave.llm import (benchmark_overlap, html_text, license_scan, line_dedup, near_duplicates, order_minhash, personal_data, tokenizer,
                          toxicity, url_rules, warc)
from tagweave.sources.storage import run_dir, write_parquet

URL_RULES = (("com/", "allow"), ("example.com/en/", "block"), ("www.example.com/en/", "allow"), ("net/es/", "block"),
             ("net/fr/", "block"))
RANK_FILE = "byte_bpe_50k.tiktoken"


_sent_to: set[str] = set()


def send_package(spark: SparkSession) -> None:
    """Send this package to the executors, once for each application, so they need not have it installed."""
    context = spark.sparkContext
    if context.applicationId not in _sent_to:
        root = Path(__file__).resolve().parents[2]
        archive = os.path.join(tempfile.mkdtemp(prefix="tagweave-"), "tagweave-package")
        context.addPyFile(shutil.make_archive(archive, "zip", root, "tagweave"))
        _sent_to.add(context.applicationId)


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    send_package(spark)
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def rank_file(folder: str | None = None) -> str:
    """The rank file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], RANK_FILE)


def deduplicated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the lines that resemble earlier ones: ``doc_id, text, removed_lines``."""
    documents = _table(spark, tables_dir, "documents").select("doc_id", "text")
    return line_dedup.drop_repeated_lines(documents, removed="removed_lines")


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each page's URL is allowed: ``page_id, host, path, rule, verdict``.

    A URL that no rule fits is allowed.
    """
    pages = _table(spark, tables_dir, "pages").select(
        "page_id", url_rules.url_host(F.col("url")).alias("host"), url_rules.url_path(F.col("url")).alias("path"))
    match = url_rules.match_rules(spark, URL_RULES, F.col("host"), F.col("path"))
    return pages.withColumn("match", match).select(
        "page_id", "host", "path", "match.rule", F.coalesce("match.verdict", F.lit(url_rules.ALLOW)).alias("verdict"))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share 80 % of their four-word shingles."""
    return near_duplicates.near_duplicates(_table(spark, tables_dir, "documents"), width=4)


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all pages as WARC records, read the archives back and describe each page's record."""
    pages = _table(spark, tables_dir, "pages").select(
        F.col("page_id").alias("record_id"), "url", F.coalesce(F.encode("html", "UTF-8"), F.lit(b"")).alias("payload"))
    folder = run_dir(spark, "archives")
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    store = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    uri = re.sub("^file:/+", "file:///", store.makeQualified(path).toString())
    written = write_parquet(warc.write_archives(warc.mark_revisits(pages), f"{uri}/warc"), f"{folder}/manifest")
    chunks = warc.read_archives(written.repartition(max(1, written.count())), uri)
    return chunks.groupBy(F.col("record_id").alias("page_id")).agg(
        F.max("payload_bytes").alias("payload_bytes"), F.max_by("payload_digest", "chunk_no").alias("payload_digest"),
        F.min("record_type").alias("record_type"), F.min("refers_to").alias("refers_to"))


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of all documents and of copies whose last third comes from the next document.

    ``near_edited`` and ``near_next`` compare a document with its edited copy and its neighbour.
    """
    texts = _table(spark, tables_dir, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    signed = texts.withColumn("codes", order_minhash.fingerprint(F.col("text")))
    rows = order_minhash.with_next(signed, "doc_id", ["text", "codes"])
    length = F.length("text")
    third = F.floor(length / 3).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), length - third), F.substring("next_text", F.lit(1), third))
    rows = rows.select("doc_id", "codes", "next_codes", length.cast("long").alias("n_chars"), edited.alias("edited"))
    rows = rows.withColumn("edited_codes", order_minhash.fingerprint(F.col("edited")))
    return rows.select(
        "doc_id", "n_chars", F.sha2(F.encode("edited", "UTF-8"), 256).alias("edited_sha256"),
        order_minhash.as_text(F.col("codes")).alias("fingerprint"),
        order_minhash.as_text(F.col("edited_codes")).alias("edited_fingerprint"),
        order_minhash.likeness(F.col("codes"), F.col("edited_codes")).alias("near_edited"),
        order_minhash.likeness(F.col("codes"), F.col("next_codes")).alias("near_next"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page: ``page_id, url, text, n_chars``."""
    pages = _table(spark, tables_dir, "pages")
    return pages.select("page_id", "url", html_text.extract_main_text(F.col("html")).alias("text")).withColumn(
        "n_chars", F.length("text").cast("long"))


def tokenised_documents(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts and digests of every document's token ids and of the bytes decoded from them."""
    ranks = rank_file(tokenizer_dir)
    documents = _table(spark, tables_dir, "documents").select("doc_id", tokenizer.encode(F.col("text"), ranks).alias("ids"))
    return documents.select(
        "doc_id", tokenizer.token_count(F.col("ids")).alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(tokenizer.decode(F.col("ids"), ranks), 256).alias("decoded_sha256"))


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document: counts and digest of the certain spans, and all spans."""
    found = _table(spark, tables_dir, "documents").select(
        "doc_id", personal_data.personal_data(F.col("text"), personal_data.fit()).alias("found"))
    base = F.filter("found", lambda s: s["base"])
    counts = [personal_data.count_kind(base, kind).alias(f"n_{kind}") for kind in personal_data.KINDS]
    return found.select("doc_id", *counts, F.sha2(personal_data.span_list(base), 256).alias("base_sha256"),
                        personal_data.span_list(F.col("found")).alias("spans"))


def quoted_benchmark_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every benchmark item that a document quotes: ``doc_id, item_id, start, end, edits``."""
    benchmark = _table(spark, tables_dir, "benchmark")
    found = benchmark_overlap.quoted_items(F.col("text"), benchmark)
    return _table(spark, tables_dir, "documents").select("doc_id", F.explode(found).alias("m")).select("doc_id", "m.*")


def toxic_severity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expected severity of toxic language in every document: ``doc_id, severity, toxicity, toxic``."""
    documents = _table(spark, tables_dir, "documents")
    model = toxicity.fit(documents, _table(spark, tables_dir, "labels"))
    scored = documents.select("doc_id", toxicity.severity(F.col("text"), model).alias("s"))
    return scored.select("doc_id", "s.severity", "s.toxicity", (F.col("s.toxicity") >= toxicity.TOXIC).alias("toxic"))


def licensed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licences in every document: the plain names among them counted and placed, and all labels found.

    Columns ``doc_id, n_words, n_base, first_word, last_word, base_labels, labels, score``.
    """
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    found = license_scan.with_licenses(documents, name="hits")
    kept = found.withColumns({"base": F.filter("hits", lambda hit: hit["base"]), "kept": license_scan.outermost(F.col("hits"))})
    starts, names = F.transform("base", lambda hit: hit["first"]), F.transform("base", lambda hit: hit["label"])
    return kept.select(
        "doc_id", F.col("hits_words").alias("n_words"), F.size("base").cast("long").alias("n_base"),
        F.array_min(starts).cast("long").alias("first_word"), F.array_max(starts).cast("long").alias("last_word"),
        F.array_join(F.array_sort(F.array_distinct(names)), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union(names, "kept.labels")), ",").alias("labels"),
        license_scan.confidence(F.col("kept.rank")).alias("score"))
