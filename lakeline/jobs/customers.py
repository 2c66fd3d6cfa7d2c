"""Customer jobs over the CRM export files (``crm_customers``).

The bronze load keeps one row per customer key and conforms it to the 11-column customer
schema.  The other jobs are its building blocks: conform alone, exact-repeat removal, and the
latest version of each customer by update time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeline.jobs import read_input
from lakeline.operators.conform import conform, load_schema
from lakeline.operators.dedupe import dedupe_keys, latest_per_key, next_value_per_key
from lakeline.plans.spec import SPEC_DIR, run_spec
from lakeline.session import fresh_schema
from lakeline.sinks.tables import write_table
from lakeline.sinks.upsert import LatestRowTable
from lakeline.sources.files import read_table
from lakeline.streaming.expectations import Expectation, expectation_report


def customer_schema():
    """The 11-column customer target schema, with column comments as metadata."""
    return load_schema(SPEC_DIR / "customer.schema.ddl")


def customer_bronze_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the customer spec over the export files and read ``customer_bronze`` back."""
    catalog, schema = fresh_schema(spark, "crm").split(".")
    table = run_spec(spark, "customer", catalog, schema, {"source_root": tables_dir.rstrip("/")})
    return read_table(spark, table)


def conform_customer_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every export row conformed to the customer schema (no dedupe)."""
    return conform(read_input(spark, tables_dir, "crm_customers"), customer_schema())


def dedupe_customer_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One copy of each distinct export row (all columns are the key)."""
    df = read_input(spark, tables_dir, "crm_customers")
    return dedupe_keys(df, df.columns)


def latest_customer_version(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each customer's rows with the latest ``c_updated_at``; ties and repeats kept."""
    df = read_input(spark, tables_dir, "crm_customers")
    return latest_per_key(df, ["c_custkey"], ["c_updated_at"])


def customer_table(name: str) -> LatestRowTable:
    """The customers of table ``name``, kept up to date from export files."""
    return LatestRowTable(name, key="c_custkey", latest_by="c_updated_at", untracked=["c_source_file"], buckets=16)


CONFORM_CUSTOMER_SQL = """
SELECT CAST(c_custkey AS INTEGER) AS c_custkey, c_name, c_address,
       CAST(c_nationkey AS INTEGER) AS c_nationkey, c_phone,
       CAST(CAST(c_acctbal AS VARCHAR) AS DECIMAL(15,2)) AS c_acctbal,
       c_mktsegment, c_comment, CAST(NULL AS VARCHAR) AS c_dummy,
       CAST(age AS INTEGER) AS age, CAST(NULL AS VARCHAR) AS _rescued_data
FROM crm_customers
"""

DEDUPE_CUSTOMER_SQL = "SELECT DISTINCT * FROM crm_customers"

LATEST_CUSTOMER_SQL = """
SELECT * EXCLUDE (r) FROM (
  SELECT *, rank() OVER (PARTITION BY c_custkey ORDER BY c_updated_at DESC NULLS LAST) AS r
  FROM crm_customers) WHERE r = 1
"""


def customer_version_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per customer key (NULL is one key): rows, distinct update times, first and last update,
    and how many export files carried the key.  A change-tracking view of the exports."""
    df = read_input(spark, tables_dir, "crm_customers")
    return df.groupBy("c_custkey").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.countDistinct("c_updated_at").alias("n_update_times"),
        F.min("c_updated_at").alias("first_update"),
        F.max("c_updated_at").alias("last_update"),
        F.countDistinct("c_source_file").alias("n_source_files"),
    )


CUSTOMER_VERSION_HISTORY_SQL = """
SELECT c_custkey, count(*) AS n_rows, count(DISTINCT c_updated_at) AS n_update_times,
       min(c_updated_at) AS first_update, max(c_updated_at) AS last_update,
       count(DISTINCT c_source_file) AS n_source_files
FROM crm_customers GROUP BY c_custkey
"""


# Checks on conformed customer rows; rows are counted, never dropped.
CUSTOMER_EXPECTATIONS = (
    Expectation("has_key", "c_custkey IS NOT NULL"),
    Expectation("valid_age", "age BETWEEN 0 AND 120"),
    Expectation("valid_nation", "c_nationkey BETWEEN 0 AND 24"),
    Expectation("clean_segment", "c_mktsegment = upper(trim(c_mktsegment))"),
)


def customer_export_expectations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pass and fail counts of the customer checks over every conformed export row."""
    return expectation_report(conform_customer_schema(spark, tables_dir), CUSTOMER_EXPECTATIONS)


def customer_expectations_sql() -> str:
    parts = []
    for e in CUSTOMER_EXPECTATIONS:
        parts.append(
            f"SELECT '{e.name}' AS rule, count(*) FILTER (WHERE coalesce({e.condition}, false)) AS passed, "
            f"count(*) FILTER (WHERE NOT coalesce({e.condition}, false)) AS failed "
            f"FROM ({CONFORM_CUSTOMER_SQL})"
        )
    return "\nUNION ALL\n".join(parts)


def customer_segment_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers per nation and cleaned market segment (trimmed, upper case).

    ``raw_spellings`` counts the distinct raw segment texts folded into each cleaned one, so the
    report shows how dirty exports would split a segment; customers are distinct keys.
    """
    df = conform_customer_schema(spark, tables_dir)
    clean = F.upper(F.trim(F.col("c_mktsegment")))
    return df.groupBy("c_nationkey", clean.alias("segment")).agg(
        F.countDistinct("c_custkey").alias("customers"),
        F.count(F.lit(1)).alias("export_rows"),
        F.countDistinct("c_mktsegment").alias("raw_spellings"),
    )


CUSTOMER_SEGMENT_MIX_SQL = f"""
SELECT c_nationkey, upper(trim(c_mktsegment)) AS segment, count(DISTINCT c_custkey) AS customers,
       count(*) AS export_rows, count(DISTINCT c_mktsegment) AS raw_spellings
FROM ({CONFORM_CUSTOMER_SQL}) GROUP BY 1, 2
"""


def customer_validity_ranges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each customer's distinct versions with validity ranges.

    A version is a distinct export row without its source file.  ``valid_from`` is its update
    time and ``valid_to`` the key's next later update time (NULL for the open version); versions
    sharing an update time share the range.  NULL keys form one customer.
    """
    df = read_input(spark, tables_dir, "crm_customers")
    attrs = [c for c in df.columns if c != "c_source_file"]
    versions = df.select(*attrs).distinct()
    day = F.to_date(F.col("c_updated_at"))
    nxt = next_value_per_key(versions, "c_custkey", "c_updated_at", day, "valid_to").select(
        F.col("c_custkey").alias("_k"), F.col("c_updated_at").alias("_t"), "valid_to"
    )
    joined = versions.join(
        nxt, versions["c_custkey"].eqNullSafe(nxt["_k"]) & (versions["c_updated_at"] == nxt["_t"])
    )
    keep = [c for c in attrs if c != "c_updated_at"]
    return joined.select(*[versions[c] for c in keep], versions["c_updated_at"].alias("valid_from"), "valid_to")


CUSTOMER_VALIDITY_SQL = """
WITH v AS (SELECT DISTINCT * EXCLUDE (c_source_file) FROM crm_customers),
n AS (SELECT c_custkey, c_updated_at,
             lead(c_updated_at) OVER (PARTITION BY c_custkey ORDER BY c_updated_at) AS valid_to
      FROM (SELECT DISTINCT c_custkey, c_updated_at FROM v))
SELECT v.* EXCLUDE (c_updated_at), v.c_updated_at AS valid_from, n.valid_to
FROM v JOIN n ON v.c_custkey IS NOT DISTINCT FROM n.c_custkey AND v.c_updated_at = n.c_updated_at
"""


GOLDEN_COLUMNS = [
    "c_name", "c_address", "c_nationkey", "c_phone", "c_acctbal", "c_mktsegment", "c_comment", "age",
]


def latest_values(rows: DataFrame, key: str, updated: str, columns: list[str]) -> DataFrame:
    """One row per ``key``: each column's latest non-NULL value, and the latest update time.

    Columns are settled apart, so a row may mix versions.  Of values with the same update time the
    greatest counts.
    """
    latest = [
        F.max(F.when(F.col(c).isNotNull(), F.struct(updated, c)))[c].alias(c) for c in columns
    ]
    return rows.groupBy(key).agg(*latest, F.max(updated).alias("last_updated_at"))


def customer_golden_record(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One best record per customer from all export versions, saved as ``customer_golden``.

    Rows without a key belong to no customer and go to ``customer_without_key`` unchanged.
    """
    rows = read_input(spark, tables_dir, "crm_customers")
    schema = fresh_schema(spark, "crm")
    write_table(rows.where("c_custkey IS NULL"), f"{schema}.customer_without_key")
    golden = latest_values(rows.where("c_custkey IS NOT NULL"), "c_custkey", "c_updated_at", GOLDEN_COLUMNS)
    write_table(golden, f"{schema}.customer_golden")
    return read_table(spark, f"{schema}.customer_golden")


CUSTOMER_GOLDEN_SQL = f"""
SELECT c_custkey, {", ".join(
    f"first({c} ORDER BY c_updated_at DESC, {c} DESC) FILTER ({c} IS NOT NULL) AS {c}" for c in GOLDEN_COLUMNS
)}, max(c_updated_at) AS last_updated_at
FROM crm_customers WHERE c_custkey IS NOT NULL GROUP BY c_custkey
"""
