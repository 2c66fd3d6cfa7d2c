"""Find credentials in texts: known formats, and tokens that look random."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeline.llm.tables import stored

# Known formats: the pattern, the group that must be long enough and its least length.  Matches
# are taken from left to right without overlap before the short ones are dropped.
FORMATS: dict[str, tuple[str, int, int]] = {
    "assign": (
        r"(?i:(password|passwd|secret|token|api_?key))[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)",
        2,
        12,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 18),
    "hex": (r"(?<![0-9a-f])[0-9a-f]{16,}+", 0, 16),
}
# Candidates for the randomness tests: 20 or more of the characters that encodings use.  An equals
# sign can only fill up the end; elsewhere it stands between a name and its value.
_CODE = "[A-Za-z0-9+/_-]"
TOKEN = rf"(?<!{_CODE})(?:{_CODE}{{20,}}+={{0,2}}+|{_CODE}{{19}}=|{_CODE}{{18}}==)"
DIGITS, UPPER, LOWER = "0123456789", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# Encodings from the narrowest to the widest: what their tokens look like, and their alphabet.
ENCODINGS = [
    (r"^[0-9]+$", DIGITS),
    (r"^[0-9a-f]+$", DIGITS + LOWER[:6]),
    (r"^[0-9A-F]+$", DIGITS + UPPER[:6]),
    (r"^[A-Z2-7]+=*$", UPPER + "234567"),
    (r"^[0-9a-z]+$", DIGITS + LOWER),
    (r"^[0-9A-Z]+$", DIGITS + UPPER),
    (r"^[0-9A-Za-z]+$", DIGITS + UPPER + LOWER),
    (r"^[0-9A-Za-z_-]+=*$", UPPER + LOWER + DIGITS + "-_"),
    (r"", UPPER + LOWER + DIGITS + "+/"),
]


def _matches(kind: str, pattern: str, group: int, least: int) -> Column:
    """All matches of a pattern in ``text`` with the length of the text between them."""
    text = F.col("text")
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    between = F.when(F.size(found) > 0, F.split(text, pattern, -1))

    def described(match: Column, i: Column) -> Column:
        value = F.regexp_extract(match, pattern, group) if group else match
        return F.struct(
            F.lit(kind).alias("kind"),
            i.cast("int").alias("place"),
            F.length(F.get(between, i)).alias("gap"),
            F.length(match).alias("length"),
            (F.length(value) >= least).alias("long_enough"),
            F.when(F.lit(kind == "random"), match).alias("token"),
        )

    return F.transform(found, described)


def _tail(z: Column) -> Column:
    """Upper tail of the normal distribution (logistic approximation, error below 0.0002)."""
    z = F.greatest(F.lit(-8.0), F.least(F.lit(8.0), z))
    return 1 / (1 + F.exp(1.5976 * z + 0.070565 * z * z * z))


def randomness(tokens: DataFrame, token: str = "token") -> DataFrame:
    """Add ``p_random``: how compatible a token is with random characters of its encoding.

    The encoding is the narrowest alphabet that holds the token.  Three tests are made: are its
    characters used equally often (chi-squared), do low and high characters alternate as often
    as by chance (runs), and are neighbours uncorrelated (serial correlation).  The smallest of
    the three p-values, times three, is the result.  NULL for NULL tokens and for plain words and
    numbers: tokens without letters, or with letters of one case and no digits.
    """
    value = F.rtrim(F.col(token), F.lit("="))
    alphabet = F.coalesce(*[F.when(F.col(token).rlike(p), F.lit(a)) for p, a in ENCODINGS])
    mixed = F.when(F.col(token).rlike("[0-9].*[A-Za-z]|[A-Za-z].*[0-9]|[a-z].*[A-Z]|[A-Z].*[a-z]"), value)
    df = tokens.withColumn("_value", mixed).withColumn("_alphabet", alphabet)
    n, size = F.length("_value"), F.length("_alphabet").cast("double")
    df = df.withColumn(
        "_codes", F.transform(F.split("_value", ""), lambda c: F.instr(F.col("_alphabet"), c).cast("double"))
    )
    squares = F.aggregate(
        F.array_distinct(F.split("_value", "")),
        F.lit(0.0),
        lambda total, c: total + F.pow(n - F.length(F.replace(F.col("_value"), c, F.lit(""))), F.lit(2)),
    )
    mean = F.aggregate("_codes", F.lit(0.0), lambda total, x: total + x) / n
    df = df.withColumn("_squares", squares).withColumn("_mean", mean)
    following = F.slice("_codes", 2, F.greatest(n - 1, F.lit(0)))
    pairs = F.zip_with(
        F.slice("_codes", 1, F.greatest(n - 1, F.lit(0))),
        following,
        lambda x, y: F.struct(
            ((x > size / 2) != (y > size / 2)).cast("double").alias("turn"),
            ((x - F.col("_mean")) * (y - F.col("_mean"))).alias("product"),
        ),
    )
    df = df.withColumn("_pairs", pairs)
    total = lambda values, f: F.aggregate(values, F.lit(0.0), lambda a, x: a + f(x))
    free = size - 1
    chi = size / n * F.col("_squares") - n
    uneven = (F.pow(F.greatest(chi, F.lit(0.0)) / free, F.lit(1 / 3)) - (1 - 2 / (9 * free))) / F.sqrt(2 / (9 * free))
    high = total("_codes", lambda x: (x > size / 2).cast("double"))
    expected = 2 * high * (n - high) / n + 1
    spread = F.sqrt(F.greatest((expected - 1) * (expected - 2) / (n - 1), F.lit(1e-9)))
    runs = F.abs(total("_pairs", lambda x: x["turn"]) + 1 - expected) / spread
    variance = total("_codes", lambda x: (x - F.col("_mean")) * (x - F.col("_mean")))
    serial = F.abs(total("_pairs", lambda x: x["product"])) / F.greatest(variance, F.lit(1e-9)) * F.sqrt(n)
    p = F.least(F.lit(1.0), 3 * F.least(_tail(uneven), 2 * _tail(runs), 2 * _tail(serial)))
    return df.withColumn("p_random", p).drop("_value", "_alphabet", "_codes", "_squares", "_mean", "_pairs")


def length_class() -> Column:
    """Tokens whose ``length`` has as many binary digits: 16 to 31 characters, 32 to 63 and so on."""
    return F.length(F.bin("length"))


def structured_below(spans: DataFrame, rate: float) -> dict[int, float]:
    """The p-value up to which tokens count as structured, not random, for each length class.

    Benjamini-Hochberg over the tokens of a class in the whole table at false-discovery rate
    ``rate``.  Long tokens give the tests more to work with, so they are not ranked among short
    ones.  No limit exceeds ``rate``, so at most that share of random tokens of any length is
    lost.  The p-values are counted in 4,000 fixed steps of their logarithm, which keeps the
    ranking small at any size.
    """
    steps = spans.where("p_random IS NOT NULL").groupBy(
        length_class().alias("class"),
        F.least(F.lit(4000), F.greatest(F.lit(0), F.floor(-100 * F.log10("p_random")))).alias("step"),
    ).count()
    ranked = steps.select(
        "class",
        F.pow(F.lit(10.0), -F.col("step") / 100).alias("p"),
        F.sum("count").over(Window.partitionBy("class").orderBy(F.col("step").desc())).alias("rank"),
        F.sum("count").over(Window.partitionBy("class")).alias("tests"),
    )
    found = ranked.where(F.col("p") <= F.lit(rate) * F.col("rank") / F.col("tests"))
    return dict(found.groupBy("class").agg(F.max("p")).collect())


def find_secrets(
    docs: DataFrame,
    formats: Mapping[str, tuple[str, int, int]] = FORMATS,
    false_discovery_rate: float = 0.05,
) -> DataFrame:
    """Spans of known secret formats and of random-looking tokens in every whole text.

    Returns one row per input row: ``doc_id`` and ``spans``, an array of (start, kind_order, end,
    kind) sorted by start and then by kind: those of ``formats`` in their order, then ``random``.
    Positions count characters from 0, ends are exclusive.  A NULL or empty text has no spans.

    A token of 20 or more characters holding letters and digits, or letters of both cases, is
    reported as random unless the battery of :func:`randomness` tests, under false-discovery
    control among tokens of similar length, finds it structured.
    """
    kinds = [*formats, "random"]
    matches = [_matches(kind, *rule) for kind, rule in formats.items()]
    found = docs.select(
        F.monotonically_increasing_id().alias("row_id"), "doc_id", F.coalesce("text", F.lit("")).alias("text")
    ).select("row_id", "doc_id", F.explode_outer(F.concat(*matches, _matches("random", TOKEN, 0, 20))).alias("m"))
    # A match starts after all gaps up to it and all earlier matches of its kind.
    upto = Window.partitionBy("row_id", "m.kind").orderBy("m.place")
    placed = found.select(
        "row_id",
        "doc_id",
        "m.*",
        (F.sum(F.col("m.gap") + F.col("m.length")).over(upto) - F.col("m.length")).alias("start"),
    )
    spans = stored(randomness(placed).drop("token"), "secret-spans")
    limit = F.lit(0.0)
    for size, most in structured_below(spans, false_discovery_rate).items():
        limit = F.when(length_class() == size, most).otherwise(limit)
    kept = F.when(F.col("kind") == "random", F.col("p_random") > limit).otherwise(F.col("long_enough"))
    order = F.array_position(F.array(*[F.lit(k) for k in kinds]), F.col("kind"))
    span = F.struct("start", order.alias("kind_order"), (F.col("start") + F.col("length")).alias("end"), "kind")
    return (
        spans.groupBy("row_id", "doc_id")
        .agg(F.array_sort(F.collect_list(F.when(kept, span))).alias("spans"))
        .select("doc_id", "spans")
    )
