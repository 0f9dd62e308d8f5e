"""Secrets in texts: fixed patterns, and random strings told from identifiers by character Markov models.

Three patterns find assigned values, access keys and long hexadecimal runs.
Every other long run of key characters is scored with two first-order Markov
models over characters, one of random strings and one of ordinary identifiers;
a high log-likelihood ratio adds the run as kind `random`.

Everything here is made of Spark's own column functions.  Positions count
characters (code points) from 0; ends are exclusive.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ASSIGN = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = r"[0-9a-f]{24,}"
#: Runs that the Markov models judge.
CANDIDATE = r"[A-Za-z0-9+/_=-]{20,}"
IDENTIFIER = r"[A-Za-z0-9_-]{6,}"
MIN_ASSIGNED = 6
KINDS = ("assign", "access", "hex", "random")

#: About this many documents give the identifiers that the models learn from.
SAMPLE_DOCS = 5000
#: A run is random if its log-likelihood ratio reaches this much in all, and this much per character pair.
MIN_RATIO = 15.0
MIN_RATIO_PER_PAIR = 0.8
MASK = "[SECRET]"
SPAN = "array<struct<start:int,kind:int,stop:int>>"
RANDOM = KINDS.index("random")
#: Texts are cut into blocks of this many characters before parts of them are taken.
BLOCK = 1024
#: Beyond any position in a text.
FAR = 2**31 - 1


def _once(value: Column, body: Callable[[Column], Column]) -> Column:
    """`body(value)`, with `value` worked out once however often `body` uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _running(values: Column, merge: Callable[[Column, Column], Column], start: int) -> Column:
    """Each element merged with all before it.

    Every pass doubles how far back an element reaches, so long arrays take
    few passes and no array is grown element by element.
    """

    def reach(done: Column, step: Column) -> Column:
        earlier = F.concat(F.array_repeat(F.lit(start), step), F.slice(done, F.lit(1), F.size(done) - step))
        return F.when(step < F.size(done), F.zip_with(done, earlier, lambda a, b: merge(a, b))).otherwise(done)

    return F.aggregate(F.array(*[F.lit(1 << k) for k in range(31)]), values, reach)


def _spans(text: Column, pattern: str, kind: int, keep: Callable[[Column], Column] = Column.isNotNull, group: int = 0) -> Column:
    """Spans of all matches whose `group` passes `keep`, left to right."""

    def located(matches: Column) -> Column:
        sizes = F.zip_with(matches, F.split(text, pattern, -1), lambda m, gap: F.coalesce(F.length(m), F.lit(0)) + F.length(gap))
        return F.zip_with(
            _running(sizes, add, 0),
            matches,
            lambda stop, m: F.struct((stop - F.length(m)).alias("start"), F.lit(kind).alias("kind"), stop.alias("stop")),
        )

    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(group))
    kept = F.zip_with(_once(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), located), values, lambda span, value: F.when(keep(value), span))
    return F.when(text.rlike(pattern), F.filter(kept, lambda span: span.isNotNull())).otherwise(F.array().cast(SPAN))


def _pairs(strings: DataFrame, label: str) -> DataFrame:
    """Counts of neighbouring characters in column `value`."""
    at = F.explode(F.sequence(F.lit(1), F.length("value") - 1))
    return (
        strings.where("length(value) > 1")
        .select("value", at.alias("at"))
        .select(F.ascii(F.expr("substring(value, at, 1)")).alias("a"), F.ascii(F.expr("substring(value, at + 1, 1)")).alias("b"))
        .groupBy("a", "b")
        .agg(F.count("*").alias(label))
    )


def fit_ratios(docs: DataFrame, sample_docs: int = SAMPLE_DOCS) -> list[float]:
    """Log-likelihood ratios of character pairs, random over ordinary, as a 128 x 128 table in rows.

    Labelled ordinary are the identifiers of a bounded sample of documents,
    without what the fixed patterns match.  Labelled random are digests of the
    same identifiers, in hexadecimal and base 64.
    """
    texts = docs.select(F.col("text").cast("string").alias("text")).where("text is not null")
    share = min(1.0, sample_docs / max(1, texts.count()))
    plain = F.regexp_replace(F.regexp_replace(F.regexp_replace("text", ASSIGN, " "), ACCESS, " "), HEX, " ")
    sample = texts.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < share * 1_000_000)
    ordinary = sample.select(F.explode(F.regexp_extract_all(plain, F.lit(IDENTIFIER), F.lit(0))).alias("value")).distinct()
    digest = F.sha2("value", 256)
    random = ordinary.select(F.explode(F.array(F.substring(digest, 1, 40), F.base64(F.unhex(digest)))).alias("value"))
    counts = _pairs(ordinary, "ordinary").join(_pairs(random, "random"), ["a", "b"], "full").collect()
    tables = {label: {(row["a"], row["b"]): row[label] or 0 for row in counts} for label in ("random", "ordinary")}
    chances = {}
    for label, table in tables.items():
        totals: dict[int, int] = {}
        for (a, _), n in table.items():
            totals[a] = totals.get(a, 0) + n
        chances[label] = [
            math.log((table.get((a, b), 0) + 0.5) / (totals.get(a, 0) + 64 * 0.5)) for a in range(128) for b in range(128)
        ]
    return [random - ordinary for random, ordinary in zip(chances["random"], chances["ordinary"], strict=True)]


def _ratio(value: Column, ratios: Column) -> Column:
    """Log-likelihood ratio of a string of ASCII characters."""
    codes = F.transform(F.split(value, ""), F.ascii)
    return F.aggregate(
        codes,
        F.struct(F.lit(-1).alias("last"), F.lit(0.0).alias("sum")),
        lambda done, code: F.struct(
            code.alias("last"),
            (done["sum"] + F.when((done["last"] < 0) | (code <= 0), 0.0).otherwise(F.get(ratios, done["last"] * 128 + code))).alias("sum"),
        ),
        lambda done: done["sum"],
    )


def _random_spans(text: Column, ratios: list[float]) -> Column:
    """Spans of runs that look random."""
    table = F.split(F.lit(",".join(f"{ratio:.4f}" for ratio in ratios)), ",").cast("array<double>")
    return _spans(
        text, CANDIDATE, RANDOM, lambda run: _ratio(run, table) >= F.greatest(F.lit(MIN_RATIO), MIN_RATIO_PER_PAIR * (F.length(run) - 1))
    )


def _with_random(base: Column, random: Column) -> Column:
    """Sorted spans of `base` and those of `random` that touch none of them.

    In the order of their starts, a random span must begin after all earlier
    base spans end, and end before the next one starts.
    """

    def apart(spans: Column) -> Column:
        stops = F.transform(spans, lambda span: F.when(span["kind"] < RANDOM, span["stop"]).otherwise(0))
        starts = F.transform(spans, lambda span: F.when(span["kind"] < RANDOM, span["start"]).otherwise(FAR))
        limits = F.zip_with(
            _running(stops, F.greatest, 0),
            F.reverse(_running(F.reverse(starts), F.least, FAR)),
            lambda low, high: F.struct(low.alias("low"), high.alias("high")),
        )

        def kept(span: Column, limit: Column) -> Column:
            return F.when((span["kind"] < RANDOM) | ((limit["low"] <= span["start"]) & (span["stop"] <= limit["high"])), span)

        return F.filter(F.zip_with(spans, limits, kept), lambda span: span.isNotNull())

    return _once(random, lambda found: F.when(F.size(found) > 0, _once(F.array_sort(F.concat(base, found)), apart)).otherwise(base))


def find_secrets(docs: DataFrame, ratios: list[float]) -> DataFrame:
    """`docs` with `base_spans` (fixed patterns) and `secret_spans` (all), sorted by start, then kind.

    Null and empty texts have none.  Columns of `docs` with these names are replaced.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    base = F.array_sort(
        F.concat(
            _spans(text, ASSIGN, 0, lambda value: F.length(value) >= MIN_ASSIGNED, group=1), _spans(text, ACCESS, 1), _spans(text, HEX, 2)
        )
    )
    found = docs.drop("base_spans", "secret_spans").withColumn("base_spans", base)
    return found.withColumn("secret_spans", _with_random(F.col("base_spans"), _random_spans(text, ratios)))


def span_text(spans: str) -> Column:
    """Spans as `kind:start:end`, joined by commas."""
    names = F.array(*[F.lit(kind) for kind in KINDS])
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"].cast("string"), s["stop"].cast("string"))), ","
    )


def span_count(spans: str, kind: str) -> Column:
    return F.size(F.filter(spans, lambda span: span["kind"] == KINDS.index(kind))).cast("long")


def _masked(text: Column, spans: Column) -> Column:
    """`text` with `spans`, sorted by start, replaced by `MASK`; spans that overlap give one mask."""

    def part(blocks: Column, start: Column, stop: Column) -> Column:
        first = F.floor(start / BLOCK).cast("int")
        near = F.array_join(F.slice(blocks, first + 1, F.floor(stop / BLOCK).cast("int") - first + 1), "")
        return F.substring(near, start % BLOCK + 1, stop - start)

    def joined(blocks: Column) -> Column:
        def piece(done: Column, span: Column) -> Column:
            before = F.when(done <= span["start"], F.concat(part(blocks, done, span["start"]), F.lit(MASK))).otherwise("")
            return F.when(span.isNull(), part(blocks, done, F.length(text))).otherwise(before)

        reached = F.concat(F.array(F.lit(0)), _running(F.transform(spans, lambda span: span["stop"]), F.greatest, 0))
        return F.array_join(F.zip_with(reached, spans, piece), "")

    return _once(F.regexp_extract_all(text, F.lit(f"(?s).{{1,{BLOCK}}}"), F.lit(0)), joined)


def mask_secrets(docs: DataFrame, ratios: list[float]) -> DataFrame:
    """`docs` with every secret in `text` replaced by `MASK`; overlapping secrets give one mask.

    `n_chars`, if there, is counted anew for the texts that change.
    """
    found = find_secrets(docs, ratios)
    masked = F.when(F.size("secret_spans") > 0, _masked(F.col("text"), F.col("secret_spans"))).otherwise(F.col("text"))
    found = found.withColumn("_masked", masked)
    if "n_chars" in docs.columns:
        count = F.length("_masked").cast(docs.schema["n_chars"].dataType)
        found = found.withColumn("n_chars", F.when(F.size("secret_spans") > 0, count).otherwise(F.col("n_chars")))
    return found.withColumn("text", F.col("_masked")).select(docs.columns)
