"""Jobs over a folder of tables: each applies one operator to a whole table.

Every job takes ``(spark, tables_dir)``, where ``tables_dir`` holds one ``<table>.parquet`` per
input table, and returns digests of the operator's output instead of whole texts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeline.llm.decontaminate import benchmark_matches
from lakeline.llm.license_scan import scan_licenses
from lakeline.llm.line_dedup import drop_common_lines
from lakeline.llm.mixing import mix_counts
from lakeline.llm.periodic_runs import collapse_runs
from lakeline.llm.phrases import collocations
from lakeline.llm.quality import QualityModel, fit_quality
from lakeline.llm.secret_scan import FORMATS, find_secrets
from lakeline.llm.sharding import assign_shards, number_slots
from lakeline.llm.simhash import near_duplicates
from lakeline.llm.substring_dedup import drop_repeated_passages
from lakeline.llm.suffix_dedup import drop_repeated_strings
from lakeline.llm.tables import text_bytes
from lakeline.llm.top_k import integer_vector, top_k

# Documents that score below this are taken for low quality.
LEAST_QUALITY = 0.3
# Share of a license notice's words that must be there; short notices must be complete.
NOTICE_SHARE = 0.9


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def repeated_strings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What remains of each document without strings of 400 bytes that occur more than once."""
    cut = drop_repeated_strings(_table(spark, tables_dir, "documents").select("doc_id", "text"), length=400)
    length = F.aggregate("removed", F.lit(0).cast("bigint"), lambda n, s: n + s["last"] - s["first"])
    return cut.select(
        "doc_id",
        F.octet_length(F.coalesce("text", F.lit(""))).cast("bigint").alias("n_bytes"),
        length.alias("n_removed"),
        F.size("removed").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
        "removed",
    )


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document enter a mix of one and a half times all words, with source
    weights 5, 2 and 1 in turn and no source repeated more than twice."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text", "source")
    mixed = mix_counts(docs, weights=(5, 2, 1), share=1.5, most_repeats=2.0)
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def license_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License phrases and notices found in each document."""
    found = scan_licenses(_table(spark, tables_dir, "documents"))
    phrases = F.filter("spans", lambda s: s["phrase"] & (s["share"] == 1))
    known = F.filter("spans", lambda s: F.when(s["phrase"], s["share"] == 1).otherwise(s["share"] >= NOTICE_SHARE))
    labels = lambda spans: F.array_join(F.array_sort(F.array_distinct(F.transform(spans, lambda s: s["label"]))), ",")
    places = F.transform(phrases, lambda s: s["first_word"])
    return found.select(
        "doc_id",
        "n_words",
        F.size(phrases).cast("bigint").alias("n_base"),
        F.array_min(places).alias("first_word"),
        F.array_max(places).alias("last_word"),
        labels(phrases).alias("base_labels"),
        labels(known).alias("labels"),
        F.coalesce(F.array_max(F.transform("spans", lambda s: s["share"])), F.lit(0.0)).alias("score"),
    )


def simhash_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate component of each document."""
    found = near_duplicates(_table(spark, tables_dir, "documents"), words_each=4, max_bits=4)
    digits = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return found.select("doc_id", digits.alias("fingerprint"), "component_id")


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passages of each document that a document with a smaller id already has."""
    cut = drop_repeated_passages(_table(spark, tables_dir, "documents").select("doc_id", "text"))
    length = F.aggregate("removed", F.lit(0).cast("bigint"), lambda n, s: n + s["last"] - s["first"])
    return cut.select("doc_id", "removed", length.alias("n_removed"), F.sha2("text", 256).alias("kept_sha256"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five vectors with the highest inner product for every fiftieth vector."""
    table = _table(spark, tables_dir, "embeddings")
    vectors = table.select("vec_id", integer_vector(F.col("embedding")).alias("vector"))
    return top_k(vectors, vectors.where("vec_id % 50 = 0"), k=5)


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets of known formats and random-looking tokens in each document."""
    found = find_secrets(_table(spark, tables_dir, "documents"))
    known = F.filter("spans", lambda s: s["kind"] != "random")
    listed = lambda spans: F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ","
    )

    def count(kind: str):
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, FORMATS), F.sha2(listed(known), 256).alias("base_sha256"), listed("spans").alias("spans"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold most of a benchmark item."""
    return benchmark_matches(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))


def held_out(doc_id: str = "doc_id"):
    """A fifth of all documents, by their id, whose labels are never learned from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 5 == 0, F.lit(False))


def quality_model(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """A quality classifier trained on labelled documents outside the held-out fifth."""
    known = labels.select("doc_id", F.col("quality").alias("label"))
    return fit_quality(docs, known.where(~held_out()))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of each document."""
    docs = _table(spark, tables_dir, "documents")
    model = quality_model(docs, _table(spark, tables_dir, "labels"))
    scored = docs.select("doc_id", held_out().alias("held_out"), model.scores(text_bytes()).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= LEAST_QUALITY).cast("int"))


def common_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What remains of each document without the lines that ten documents or more share."""
    cut = drop_common_lines(_table(spark, tables_dir, "documents").select("doc_id", "text"), min_documents=10)
    return cut.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def run_digests(docs: DataFrame) -> DataFrame:
    """Stretches of twelve words or more that repeat themselves at once in each document, the
    longest of them, and what remains when each keeps one period."""
    found = collapse_runs(docs.select("doc_id", "text"), shortest=12)
    longest = F.array_max(
        F.transform("runs", lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period")))
    )
    line = lambda r: F.concat(F.concat_ws(",", r["start"].cast("string"), r["length"].cast("string"), r["period"].cast("string")), F.lit("\n"))
    return found.withColumn("longest", longest).select(
        "doc_id",
        F.size("runs").cast("bigint").alias("n_runs"),
        (-F.col("longest.start")).alias("start"),
        F.col("longest.length").alias("length"),
        (-F.col("longest.period")).alias("period"),
        F.expr("1000 * longest.length DIV -longest.period").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform("runs", line), ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )


def balanced_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shard and place in the shard of each document, for 16 shards of nearly equal bytes."""
    dealt = assign_shards(_table(spark, tables_dir, "documents").select("doc_id", "text"), shards=16)
    return number_slots(dealt.select("doc_id", "size", F.crc32(text_bytes()).alias("text_crc32"), "shard")).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def standing_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2,000 phrases of each language that stand out most among those that occur a hundred
    times or more."""
    return collocations(_table(spark, tables_dir, "documents"), min_count=100, absorbed_at=100, most=2000)
