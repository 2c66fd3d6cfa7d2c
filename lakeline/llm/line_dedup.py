"""Drop lines that many documents share (menus, notices, boilerplate)."""

from __future__ import annotations

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeline.llm.tables import stored, text_bytes, unpacked, whole_row

SPACE = b" \t\n\x0b\x0c\r"


def line_key(line: bytes) -> bytes:
    """Digest of a line without surrounding white space and with A-Z in lower case; empty for a
    blank line."""
    line = line.strip(SPACE).lower()
    return xxhash.xxh3_128_digest(line) if line else b""


@F.arrow_udf(T.ArrayType(T.BinaryType()))
def distinct_keys(texts: pa.Array) -> pa.Array:
    keys = [list({line_key(line) for line in text.as_py().split(b"\n")} - {b""}) for text in texts]
    return pa.array(keys, pa.list_(pa.binary()))


@F.arrow_udf(
    T.StructType().add("text", T.StringType()).add("n_lines", T.LongType()).add("n_dropped", T.LongType())
)
def without_lines(texts: pa.Array, common: pa.Array) -> pa.Array:
    out = []
    for text, keys in zip(texts, common, strict=True):
        lines = text.as_py().split(b"\n")
        drop = set(keys.as_py() or ())
        kept = [line for line in lines if line_key(line) not in drop] if drop else lines
        out.append((b"\n".join(kept).decode("utf-8", "replace"), len(lines), len(lines) - len(kept)))
    text, n_lines, n_dropped = zip(*out, strict=True) if out else ((), (), ())
    return pa.StructArray.from_arrays(
        [pa.array(text, pa.string()), pa.array(n_lines, pa.int64()), pa.array(n_dropped, pa.int64())],
        ["text", "n_lines", "n_dropped"],
    )


def drop_common_lines(docs: DataFrame, min_documents: int = 10) -> DataFrame:
    """Remove from every document the lines whose key occurs in ``min_documents`` rows or more.

    Lines are split at ``\\n`` and keyed by :func:`line_key`.  Each document sends its distinct
    keys once; they are counted with partial aggregation, so a line in every document costs one
    row per input partition.  The common keys are then joined back to the documents that hold
    them, and each text is put together again from its remaining lines in their order.

    Returns the input columns with ``text`` cleaned, plus ``n_lines`` (before dropping) and
    ``n_dropped``.  A NULL or empty text is one empty line and comes back as an empty text; blank
    lines always stay.  Every row counts as a document, repeated rows included.
    """
    keys = docs.select(
        F.md5(text_bytes()).alias("id"), F.explode(distinct_keys(text_bytes())).alias("key")
    )
    common = keys.groupBy("key").count().where(F.col("count") >= min_documents).select("key")
    # Stored first, so that the join can split the partition of a line that very many texts share.
    common = stored(common, "common-lines")
    found = keys.join(common, "key").groupBy("id").agg(F.collect_set("key").alias("common"))
    rows = docs.select(whole_row(docs).alias("row"), F.md5(text_bytes()).alias("id"))
    cleaned = rows.join(found, "id", "left").select(
        "row", without_lines(F.coalesce("row.text", F.lit("")).cast("binary"), "common").alias("made")
    )
    return unpacked(
        cleaned, "row", docs.columns, {c: F.col(f"made.{c}") for c in ("text", "n_lines", "n_dropped")}
    )
