"""Turn raw documents into a training mix: filter, clean, deduplicate, decontaminate and weigh.

Each stage takes ``(spark, docs, tables_dir)`` and works on all that its predecessor kept; its
result is written as Parquet and read again as the next one's ``docs``.  A NULL text counts as an
empty one, repeated rows are documents of their own until the near-duplicate stage keeps one of
them, and columns besides ``doc_id``, ``text`` and ``source`` pass through, whatever their names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeline.llm.decontaminate import without_benchmark
from lakeline.llm.line_dedup import drop_common_lines
from lakeline.llm.mixing import mixed_documents
from lakeline.llm.queries import LEAST_QUALITY, quality_model
from lakeline.llm.simhash import without_near_duplicates
from lakeline.llm.tables import stored, text_bytes


def keep_good_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    model = quality_model(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))
    return docs.where(model.scores(text_bytes()) >= LEAST_QUALITY)


def drop_boilerplate(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Remove lines that ten documents or more share; ``n_chars`` follows the cleaned text."""
    others = F.struct(*[f"`{c}`" for c in docs.columns if c != "text"]).alias("others")
    cleaned = drop_common_lines(docs.select(others, "text"), min_documents=10)
    fresh = {"text": F.col("text"), "n_chars": F.length("text").cast("bigint")}
    return cleaned.select(*[fresh.get(c, F.col("others")[c]).alias(c) for c in docs.columns])


def keep_one_of_each(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return without_near_duplicates(docs, words_each=4, max_bits=4)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop the documents that hold most of a benchmark item."""
    return without_benchmark(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat or thin the documents of each source toward its target weight."""
    return mixed_documents(docs, weights=(5, 2, 1), share=1.5, most_repeats=2.0)


STAGES = [
    ("quality classifier", keep_good_quality),
    ("line dedup", drop_boilerplate),
    ("SimHash near-dedup", keep_one_of_each),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("mixing sources to target weights", mix_sources),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.lower().replace(" ", "-"))
    return docs
