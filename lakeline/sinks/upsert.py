"""Keep a table with the latest row of every key up to date by small loads.

A load reads its own rows and the parts of the table that hold their keys, and writes only the
parts in which a row changes.  The table's files are bucketed by key, so a load shuffles its own
rows to them and never the table.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeline.session import sql_conf, work_dir
from lakeline.sinks.tables import write_table

BUCKET = "_key_bucket"
COUNTS = ("rows_read", "inserted", "updated", "unchanged", "rows_after")
LOG_SCHEMA = f"load_no int, applied boolean, content string, {', '.join(f'{c} bigint' for c in COUNTS)}"


@dataclass(frozen=True)
class LatestRowTable:
    """Table ``name`` holds one row per ``key``: the one with the greatest ``latest_by``.

    If several rows share it, the greatest row stays, comparing columns in table order (NULL
    lowest, text by code point).  So neither the number nor the order of loads matters, and rows
    that arrive late overwrite nothing newer.  A change in ``untracked`` columns alone is stored
    but is no update.

    ``<name>_loads`` logs the loads, and ``<name>_without_key`` keeps rows whose key is NULL.  The
    table is split into ``buckets`` partitions by key; take so many that one is written quickly.
    """

    name: str
    key: str
    latest_by: str
    untracked: Sequence[str] = ()
    buckets: int = 64

    def load(self, rows: DataFrame, number: int) -> dict[str, int]:
        """Take in ``rows`` as load ``number`` and return its counts.

        A load first writes the new content of the parts that it changes and logs it, then puts
        that content into the table.  One that failed on the way is completed by the next call,
        and one that is complete changes nothing when it comes again.
        """
        spark = rows.sparkSession
        if not spark.catalog.tableExists(self.name):
            empty = rows.limit(0).withColumn(BUCKET, F.lit(0))
            write_table(empty, self.name, mode="ignore", partition_by=[BUCKET], bucket_by=(self.buckets, self.key))
            write_table(spark.createDataFrame([], LOG_SCHEMA), f"{self.name}_loads", mode="ignore")
        known = self._logged(spark)
        for entry in [e for e in known.values() if not e["applied"]]:
            self._apply(spark, entry)
        if number not in known:
            known[number] = self._prepared(rows, number, sum(e["inserted"] for e in known.values()))
            self._log(spark, known[number])
            self._apply(spark, known[number])
        return {c: known[number][c] for c in COUNTS}

    def loads(self, spark: SparkSession) -> DataFrame:
        """One row per complete load with its counts."""
        return spark.read.table(f"{self.name}_loads").where("applied").select("load_no", *COUNTS)

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.read.table(self.name).drop(BUCKET)

    def _logged(self, spark: SparkSession) -> dict[int, dict]:
        entries = spark.read.table(f"{self.name}_loads").orderBy("applied").collect()
        return {e["load_no"]: e.asDict() for e in entries}

    def _log(self, spark: SparkSession, entry: dict) -> None:
        fields = [F.lit(entry[f.name]).cast(f.dataType).alias(f.name) for f in T.StructType.fromDDL(LOG_SCHEMA)]
        spark.range(1, numPartitions=1).select(*fields).write.insertInto(f"{self.name}_loads")

    def _apply(self, spark: SparkSession, entry: dict) -> None:
        if entry["content"]:
            content = spark.read.schema(spark.read.table(self.name).schema).parquet(entry["content"])
            self._replace_parts(content, self.name)
        entry["applied"] = True
        self._log(spark, entry)

    def _replace_parts(self, rows: DataFrame, name: str) -> None:
        """Overwrite the partitions that ``rows`` have rows for, and no others."""
        with sql_conf(rows.sparkSession, spark__sql__sources__partitionOverwriteMode="dynamic"):
            rows.write.insertInto(name, overwrite=True)

    def _prepared(self, rows: DataFrame, number: int, rows_before: int) -> dict:
        """Write the new content of the parts that change; returns the load's log entry."""
        spark = rows.sparkSession
        table = spark.read.table(self.name)
        columns = [c for c in table.columns if c != BUCKET]
        rows = rows.select(*columns)
        ranked = F.struct(F.col(self.latest_by).alias("_at"), *columns)
        # The same number as Spark's own for a bucketed table, so that each partition is one bucket.
        bucket = F.pmod(F.hash(self.key), F.lit(self.buckets)).alias(BUCKET)
        # At most ``buckets`` numbers each time: the parts that have keys of this load, and below
        # those in which a row changes.
        rows_read, without_key, parts = rows.agg(
            F.count("*"), F.count_if(F.col(self.key).isNull()), F.collect_set(F.when(F.col(self.key).isNotNull(), bucket))
        ).first()
        newest = rows.where(F.col(self.key).isNotNull()).groupBy(self.key).agg(F.max(ranked).alias("new"))
        newest = newest.repartition(self.buckets, self.key)
        held = table.where(F.col(BUCKET).isin(parts)).select(self.key, ranked.alias("old"))
        tracked = lambda row: F.struct(*[F.col(row)[c] for c in columns if c not in (self.latest_by, *self.untracked)])
        judged = newest.join(held, self.key, "left").select(
            self.key,
            bucket,
            "new",
            F.col("old").isNull().alias("added"),
            (F.col("old").isNull() | (F.col("new") > F.col("old"))).alias("newer"),
            (F.coalesce(F.col("new") > F.col("old"), F.lit(False)) & ~tracked("new").eqNullSafe(tracked("old"))).alias("differs"),
        )
        path = work_dir(spark, "judged-rows")
        judged.write.parquet(path)
        judged = spark.read.schema(judged.schema).parquet(path)
        keys, added, updated, parts = judged.agg(
            F.count("*"), F.count_if("added"), F.count_if("differs"), F.collect_set(F.when(F.col("newer"), F.col(BUCKET)))
        ).first()
        if without_key:
            self._set_aside(rows.where(F.col(self.key).isNull()), number)
        entry = {"load_no": number, "applied": False, "content": None}
        entry |= dict(zip(COUNTS, (rows_read, added, updated, keys - added - updated, rows_before + added), strict=True))
        if parts:
            newer = judged.where("newer").select(self.key, F.struct(*[F.col("new")[c].alias(c) for c in columns]).alias("new"))
            entry["content"] = work_dir(spark, "changed-parts")
            self._merged(table.where(F.col(BUCKET).isin(parts)), newer, bucket).write.parquet(entry["content"])
        return entry

    def _merged(self, table: DataFrame, newer: DataFrame, bucket: Column) -> DataFrame:
        """The rows of ``table`` with those of ``newer`` (key and whole row ``new``) in place of theirs."""
        columns = [c for c in table.columns if c != BUCKET]
        held = table.select(self.key, F.struct(*columns).alias("old"))
        both = held.join(newer.repartition(self.buckets, self.key), self.key, "full_outer")
        return both.select(self.key, F.coalesce("new", "old").alias("row"), bucket).select("row.*", BUCKET)

    def _set_aside(self, rows: DataFrame, number: int) -> None:
        aside, name = rows.withColumn("load_no", F.lit(number)), f"{self.name}_without_key"
        if rows.sparkSession.catalog.tableExists(name):
            self._replace_parts(aside, name)
        else:
            write_table(aside, name, partition_by=["load_no"])
