"""Find records of one thing that were entered more than once, with a slip of typing here or there.

Comparing all records with each other is out of the question, so only those that share a key are
compared.  An edit leaves the first or the second half of a text as it is, and two records match only
if that holds for every compared column: the unchanged halves of all columns together are a key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeline.operators.components import connected_components
from lakeline.sinks.tables import stored

# Keys that more texts than this share are split by what the other halves look like.
CROWDED = 200


def comparable(text: Column) -> Column:
    """A text in lower case, with single spaces for white space; NULL if nothing is left."""
    return F.nullif(F.trim(F.regexp_replace(F.lower(text), r"[ \t\r\n]+", " ")), F.lit(""))


def halves(text: Column) -> Column:
    """The ways to halve a text: ``same``, a hash of the half that an edit spares, and ``other``, the
    rest of the text.

    Texts one edit apart may differ in length by one, so each is halved as if it were the longer and
    as if it were the shorter one.
    """
    length = F.length(text)
    ways = []
    for shorter in (length, length - 1):
        first = F.floor(shorter / 2).cast("int")
        second = shorter - first
        ways += [
            F.struct(F.xxhash64(shorter, F.lit(1), F.substring(text, F.lit(1), first)).alias("same"),
                     F.substring(text, first + 1, length).alias("other")),
            F.struct(F.xxhash64(shorter, F.lit(2), F.substring(text, length - second + 1, second)).alias("same"),
                     F.substring(text, F.lit(1), length - second).alias("other")),
        ]
    return F.array(*ways)


def shortened(text: Column) -> Column:
    """Hashes of a text and of all that is left of it without one character.  Texts at most one edit
    apart have one in common."""
    left_out = F.sequence(F.lit(0), F.length(text))
    return F.array_distinct(
        F.transform(left_out, lambda i: F.xxhash64(F.concat(F.substring(text, F.lit(1), i - 1), F.substring(text, i + 1, F.length(text)))))
    )


def _keyed(texts: DataFrame, columns: Sequence[str], crowded: int) -> DataFrame:
    """``texts`` once for each key that they share with others."""
    keyed = texts
    for c in columns:
        keyed = keyed.withColumn(f"half_{c}", F.explode(halves(F.col(c))))
    keyed = keyed.withColumn("key", F.xxhash64(*[f"half_{c}.same" for c in columns]))
    sizes = keyed.groupBy("key").agg(F.count("*").alias("members")).where("members > 1")
    keyed = stored(keyed.join(sizes, "key"), "records-by-key")
    few, many = keyed.where(F.col("members") <= crowded), keyed.where(F.col("members") > crowded)
    for c in columns:
        many = many.withColumn(f"rest_{c}", F.explode(shortened(F.col(f"half_{c}.other"))))
    many = many.withColumn("key", F.xxhash64("key", *[f"rest_{c}" for c in columns]))
    wanted = ["key", *texts.columns]
    return few.select(wanted).unionByName(many.select(wanted))


def duplicate_groups(records: DataFrame, key: str, columns: Sequence[str], crowded: int = CROWDED) -> DataFrame:
    """Groups of records whose texts in all ``columns`` are equal or one edit apart.

    An edit inserts, deletes or replaces one character; case and the amount of white space don't
    count.  Records that match through others are in one group too.  ``key`` must be unique.  A record
    with a NULL or blank text matches nothing.

    Returns one row per record in a group of two or more: ``key``, ``group_id`` (the smallest key of
    the group) and ``group_size``.  All matches are found.  Equal texts are compared once, however
    many records have them, and ``crowded`` only shifts work between two ways of finding the rest.
    """
    names = [f"text_{i}" for i in range(len(columns))]
    read = records.select(F.col(key).alias("id"), *[comparable(F.col(c)).alias(n) for c, n in zip(columns, names, strict=True)])
    read = read.dropna(subset=names)
    texts = stored(read.groupBy(*names).agg(F.min("id").alias("id"), F.count("*").alias("copies")), "record-texts")

    keyed = _keyed(texts.drop("copies"), names, crowded)
    other = keyed.select("key", *[F.col(c).alias(f"other_{c}") for c in ("id", *names)])
    near = [F.levenshtein(c, f"other_{c}", 1) >= 0 for c in names]
    pairs = keyed.join(other, "key").where(F.col("id") < F.col("other_id"))
    for alike in near:
        pairs = pairs.where(alike)
    roots = connected_components(pairs.select(F.col("id").alias("a"), F.col("other_id").alias("b")))

    grouped = texts.join(roots.withColumnRenamed("node", "id"), "id", "left").withColumn("group_id", F.coalesce("root", "id"))
    sizes = grouped.groupBy("group_id").agg(F.sum("copies").alias("group_size")).where("group_size > 1")
    members = grouped.select(*names, "group_id").join(sizes, "group_id")
    return read.join(members, names).select(F.col("id").alias(key), "group_id", "group_size")
