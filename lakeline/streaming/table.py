"""Streaming tables: incremental, exactly-once appends with counted expectations.

A :class:`StreamingTable` is a catalog table over a folder written by Spark's file sink.  The
sink's commit log and the query checkpoint make every micro-batch land exactly once, across
restarts.  Rows are stored whether or not they pass the expectations.  They are counted once, when
a report or a running ingest asks for the counts; the totals are kept among the table's properties,
together with the number of the last batch of files that they cover.

A full refresh is honoured only when the table allows it (``pipelines.reset.allowed``); then the
table's data folder and checkpoint are replaced together by fresh ones.  Nothing is deleted.  The
catalog holds the table's properties and current folder, so any process can continue it.
"""

from __future__ import annotations

import hashlib
import json
import logging
import re
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from lakeline.sinks.tables import ensure_schema
from lakeline.streaming.expectations import Expectation, expectation_counts

log = logging.getLogger(__name__)

RESET_ALLOWED = "pipelines.reset.allowed"
COUNTS = "expectations.counts"


def _sql_type(dtype: T.DataType) -> str:
    if isinstance(dtype, T.StructType):
        inner = ", ".join(f"`{f.name}`: {_sql_type(f.dataType)}" for f in dtype.fields)
        return f"STRUCT<{inner}>"
    if isinstance(dtype, T.ArrayType):
        return f"ARRAY<{_sql_type(dtype.elementType)}>"
    if isinstance(dtype, T.MapType):
        return f"MAP<{_sql_type(dtype.keyType)}, {_sql_type(dtype.valueType)}>"
    return dtype.simpleString().upper()


def _quote(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


@dataclass
class StreamingTable:
    """An append-only table fed by one stream, with one checkpoint.

    ``root`` is a folder on shared storage owned by this table; data and checkpoint live in
    numbered generations under it.
    """

    name: str
    root: str
    comment: str = ""
    properties: dict[str, str] = field(default_factory=dict)
    partition_cols: Sequence[str] = ()
    expectations: Sequence[Expectation] = ()
    format: str = "parquet"
    generation: int = 1
    columns: list[str] = field(default_factory=list)
    schema: T.StructType | None = None

    @property
    def location(self) -> str:
        return f"{self.root}/g{self.generation}/data"

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/g{self.generation}/checkpoint"

    def _continue(self, spark: SparkSession) -> bool:
        """Take over what the catalog knows of the table; false if it has none."""
        if not spark.catalog.tableExists(self.name):
            return False
        known = describe(spark, self.name)
        self.comment = self.comment or known["comment"] or ""
        self.properties = {**self.properties, **known["properties"]}
        self.partition_cols = self.partition_cols or known["partition_cols"]
        rows = spark.sql(f"DESCRIBE TABLE EXTENDED {self.name}").where("col_name = 'Location'").collect()
        if found := re.search(r"/g(\d+)/data/?$", rows[0]["data_type"] if rows else ""):
            self.generation = int(found[1])
        if self.schema is None:
            self.schema = spark.read.table(self.name).schema
            self.columns = self.schema.names
        return True

    def create(self, spark: SparkSession, schema: T.StructType) -> None:
        """Register the table (comment, properties, partitioning) if it does not exist."""
        ensure_schema(spark, self.name)
        self.columns = [f.name for f in schema.fields]
        self.schema = schema
        cols = ", ".join(f"`{f.name}` {_sql_type(f.dataType)}" for f in schema.fields)
        ddl = f"CREATE TABLE IF NOT EXISTS {self.name} ({cols}) USING {self.format}"
        if self.partition_cols:
            ddl += f" PARTITIONED BY ({', '.join(self.partition_cols)})"
        if self.comment:
            ddl += f" COMMENT {_quote(self.comment)}"
        if self.properties:
            props = ", ".join(f"{_quote(k)} = {_quote(v)}" for k, v in self.properties.items())
            ddl += f" TBLPROPERTIES ({props})"
        ddl += f" LOCATION {_quote(self.location)}"
        spark.sql(ddl)

    def begin(self, stream: DataFrame, trigger: dict):
        """Start appending ``stream`` with the given trigger settings; returns the query."""
        spark = stream.sparkSession
        self._continue(spark)
        self.create(spark, stream.schema)
        writer = (
            stream.writeStream.format(self.format)
            .option("path", self.location)
            .option("checkpointLocation", self.checkpoint)
            .outputMode("append")
            .trigger(**trigger)
        )
        if self.partition_cols:
            writer = writer.partitionBy(*self.partition_cols)
        return writer.start()

    def run(self, stream: DataFrame, timeout_s: float | None = None) -> int:
        """Consume everything available now and append it; returns how many micro-batches the
        table has taken since it was created or last refreshed."""
        spark = stream.sparkSession
        query = self.begin(stream, {"availableNow": True})
        try:
            finished = query.awaitTermination(timeout_s) if timeout_s else query.awaitTermination()
            if finished is False:
                raise TimeoutError(f"stream into {self.name} did not finish in {timeout_s}s")
        finally:
            if query.isActive:
                query.stop()
        self.refresh_partitions(spark)
        last = query.lastProgress
        return last.batchId + 1 if last else 0

    def start(self, stream: DataFrame, processing_time: str = "1 minute"):
        """Run continuously, one micro-batch per ``processing_time``; returns the query.

        Call :meth:`refresh_partitions` now and then (and after stopping), so that readers of the
        catalog table see new dates.
        """
        return self.begin(stream, {"processingTime": processing_time})

    def refresh_partitions(self, spark: SparkSession) -> None:
        """Register date folders written since the last call, for readers of the catalog table."""
        if self.partition_cols:
            spark.sql(f"ALTER TABLE {self.name} RECOVER PARTITIONS")

    def read(self, spark: SparkSession) -> DataFrame:
        """The committed rows, in the stream's column order.

        Reading the folder through the sink's commit log skips files of unfinished batches.
        """
        if self.schema is None and not self._continue(spark):
            raise ValueError(f"{self.name} does not exist")
        try:
            # The stored types, partition column included, rather than inferred ones.
            df = spark.read.format(self.format).schema(self.schema).load(self.location)
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            df = spark.createDataFrame([], self.schema)  # nothing has arrived yet
        return df.select(*[f"`{c}`" for c in self.columns])

    def count_new_rows(self, spark: SparkSession) -> dict[str, tuple[int, int]]:
        """Passed and failed rows of each expectation, over all rows stored so far.

        Only rows stored since the last call are read, as a stream of the table's committed files.
        The totals and the number of their last batch change together, so a batch that is repeated
        after a crash is recognised and counts once.  Changed expectations start from the first row.
        """
        if not self.expectations:
            raise ValueError("no expectations given")
        if self.schema is None and not self._continue(spark):
            raise ValueError(f"{self.name} does not exist")
        rules = hashlib.sha256(repr(list(self.expectations)).encode()).hexdigest()[:16]

        def totals() -> dict:
            held = json.loads(stored_properties(spark, self.name).get(COUNTS, "{}"))
            fresh = {"rules": rules, "batch": -1, "counts": [[0, 0] for _ in self.expectations]}
            return held if held.get("rules") == rules else fresh

        def add(batch: DataFrame, number: int) -> None:
            known = totals()
            if number <= known["batch"]:
                return
            new = expectation_counts(batch, self.expectations)
            known["counts"] = [[p + q, f + g] for (p, f), (q, g) in zip(known["counts"], new, strict=True)]
            value = _quote(json.dumps({**known, "batch": number}))
            spark.sql(f"ALTER TABLE {self.name} SET TBLPROPERTIES ({_quote(COUNTS)} = {value})")

        try:
            # Files count however late the next call comes.
            stored = spark.readStream.format(self.format).schema(self.schema).option("maxFileAge", "36500d").load(self.location)
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
        else:
            query = stored.writeStream.foreachBatch(add).option("checkpointLocation", f"{self.root}/g{self.generation}/counts-{rules}")
            query.trigger(availableNow=True).start().awaitTermination()
        return {e.name: (passed, failed) for e, (passed, failed) in zip(self.expectations, totals()["counts"], strict=True)}

    def expectation_report(self, spark: SparkSession) -> DataFrame:
        """``(rule, passed, failed)`` over all stored rows."""
        counts = self.count_new_rows(spark)
        return spark.createDataFrame([(rule, *of) for rule, of in counts.items()], "rule string, passed bigint, failed bigint")

    def full_refresh(self, spark: SparkSession) -> bool:
        """Reset data and checkpoint together, or refuse when the table forbids it.

        Returns whether a reset happened.  A refused refresh changes nothing, so the next run
        resumes from the checkpoint and ingests nothing twice.
        """
        if not self._continue(spark):
            return False
        if self.properties.get(RESET_ALLOWED, "true").lower() == "false":
            log.info("full refresh of %s refused: %s=false", self.name, RESET_ALLOWED)
            return False
        self.generation += 1
        self.properties.pop(COUNTS, None)
        # The table is external, so dropping it removes only the catalog entry (and its
        # partition list); it is registered again over the fresh, empty generation.
        spark.sql(f"DROP TABLE {self.name}")
        self.create(spark, self.schema)
        return True


def stored_properties(spark: SparkSession, name: str) -> dict[str, str]:
    """The table properties recorded in the catalog."""
    rows = spark.sql(f"SHOW TBLPROPERTIES {name}").collect()
    return {r["key"]: r["value"] for r in rows}


def describe(spark: SparkSession, name: str) -> dict:
    """Comment, properties and partition columns as the catalog records them."""
    table = spark.catalog.getTable(name)
    parts = [c.name for c in spark.catalog.listColumns(name) if c.isPartition]
    return {
        "comment": table.description,
        "properties": stored_properties(spark, name),
        "partition_cols": parts,
    }
