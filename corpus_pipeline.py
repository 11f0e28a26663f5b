"""Prepares a training corpus from raw documents in five stages.

Each stage takes ``(spark, docs, tables_dir)`` and returns the documents it keeps, as its
decisions changed them; the last one adds their tokens.  ``run`` writes the result of every stage as
Parquet in the shared checkpoint folder and reads it again, so a lost executor never
repeats an earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagweave.llm import benchmark_overlap, line_dedup, near_duplicates, tokenizer, toxicity
from tagweave.llm.jobs import rank_file, send_package
from tagweave.llm.rows import free_name, with_row_ids
from tagweave.sources.storage import run_dir, write_and_release


def without_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops the documents that the severity model takes for toxic."""
    model = toxicity.fit(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))
    return docs.where(toxicity.severity(F.col("text"), model)["toxicity"] < toxicity.TOXIC)


def without_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Takes out lines that resemble lines of earlier documents, and keeps ``n_chars`` true.

    Documents of which nothing remains go.
    """
    removed = free_name(docs, "removed_lines")
    cleaned = line_dedup.drop_repeated_lines(docs, removed=removed)
    cleaned = cleaned.where((F.col(removed) == 0) | F.col("text").rlike(r"[^\x20\x09-\x0D]")).drop(removed)
    return cleaned.withColumn("n_chars", F.length("text").cast("long"))


def without_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps one document of each group of near duplicates, whether its ``doc_id`` is missing, repeated or its own."""
    row_id = free_name(docs, "row_id")
    rows, _ = with_row_ids(docs, "doc_id", row_id, unique=True)
    kept = near_duplicates.near_duplicates(rows, row_id).where("kept").select(row_id)
    return rows.join(kept, row_id, "left_semi").drop(row_id)


def without_benchmark_items(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops the documents that quote a benchmark item."""
    benchmark = spark.read.parquet(f"{tables_dir}/benchmark.parquet")
    return docs.where(F.size(benchmark_overlap.quoted_items(F.col("text"), benchmark)) == 0)


def with_tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Adds the packed token ids, their number, and whether they decode to the text."""
    ranks = rank_file()
    packed = docs.withColumn("token_ids", tokenizer.encode(F.col("text"), ranks))
    decoded = tokenizer.decode(F.col("token_ids"), ranks)
    return packed.withColumns({
        "n_tokens": tokenizer.token_count(F.col("token_ids")),
        "round_trip": decoded == F.encode(F.coalesce("text", F.lit("")), "UTF-8")})


STAGES = [
    ("toxicity", without_toxic),
    ("line dedup", without_repeated_lines),
    ("near duplicates", without_near_duplicates),
    ("benchmark decontamination", without_benchmark_items),
    ("tokens", with_tokens),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The corpus that remains of the ``documents`` table after all stages."""
    send_package(spark)
    folder = run_dir(spark, "corpus")
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        docs = write_and_release(stage(spark, docs, tables_dir), f"{folder}/{number}")
    return docs
