"""Personal data in texts: fixed formats plus bootstrapped contextual extraction.

Emails, IP addresses, card numbers and phone numbers are found by format, and
so are credentials (access keys, long hexadecimal secrets). These seed
entities show which labels stand before personal data ("token =", "tel:").
A graph links each label (pattern) to the values seen after it (instances);
scores pass between the two sides for a few rounds, and every value that
follows a label of high confidence is reported too, whatever its format.

Everything is built-in functions on whole texts. Positions are in code
points, ends exclusive. Null and empty texts have no spans.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.llm.common import saved

LOCAL = r"[A-Za-z0-9._%+-]"
#: Possessive quantifiers and the run-start conditions keep matching linear on long runs; what matches is the same.
FORMATS = {
    "email": rf"(?:\G|(?<!{LOCAL})){LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    "secret": r"(?<![A-Za-z0-9])(?:AKIA[0-9A-Z]{16}|(?=[a-f]*+[0-9])(?=[0-9]*+[a-f])[0-9a-f]{16,128}+)(?![A-Za-z0-9])",
}
BASE_KINDS = ("email", "ip", "card", "phone")
#: A label with its separator and the quote that may open its value.
LABEL = r"""(?<![A-Za-z_])[A-Za-z_]{2,32}+\x20?[=:#]\x20?["']?"""
#: In quotes a value reaches to the closing one, unless blanks and further labels stand between.
QUOTED = "|".join(rf"(?<={q})(?:[^{q}\s]{{1,128}}+|[^{q}\r\n=:#]{{1,128}}+)(?={q})" for q in "\"'")
WORD = r"[\p{L}\p{M}\p{N}@+/_-]++(?:\.++[\p{L}\p{M}\p{N}@+/_-]++)*+"
#: Other values are one word, and go on over blanks and brackets between digits: "(555) 123 4567".
PLAIN = rf"(?:\(\+?(?=[0-9]))?(?=[\p{{L}}\p{{N}}+]){WORD}(?:(?<=[0-9])[\x20()-]{{1,3}}+(?=[0-9]){WORD})*+"
LABELLED = f"{LABEL}(?:{QUOTED}|{PLAIN})"

SPAN = "array<struct<kind:string,start:int,end:int,value:string>>"
CONFIDENT = 0.5
ROUNDS = 3
#: A pattern needs this many different values that are seeds or known from other patterns.
MIN_KNOWN = 3


def _fold_spans(kind: str, gaps: Column, hits: Column) -> Column:
    """Spans of matches from the texts between them (``gaps``) and their own texts (``hits``)."""
    start = F.struct(F.lit(0).alias("at"), F.array().cast(SPAN).alias("spans"))

    def step(acc: Column, x: Column) -> Column:
        begin = acc["at"] + F.length(x["gap"])
        end = begin + F.length(x["hit"])
        span = F.struct(F.lit(kind).alias("kind"), begin.alias("start"), end.alias("end"), x["hit"].alias("value"))
        return F.struct(end.alias("at"), F.concat(acc["spans"], F.array(span)).alias("spans"))

    pairs = F.zip_with(F.slice(gaps, F.lit(1), F.size(hits)), hits, lambda g, h: F.struct(g.alias("gap"), h.alias("hit")))
    return F.aggregate(pairs, start, step, lambda acc: acc["spans"])


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    """Whether the digits pass the card checksum: from the right, every second digit doubled."""
    n = F.length(digits)

    def add(total: Column, i: Column) -> Column:
        d = F.substring(digits, n - i, F.lit(1)).cast("int") * (i % 2 + 1)
        return total + F.when(d > 9, d - 9).otherwise(d)

    return F.aggregate(F.sequence(F.lit(0), n - 1), F.lit(0), add) % 10 == 0


def _validity(kind: str) -> Callable[[Column], Column]:
    return lambda span: _valid(kind, span["value"])


def _valid(kind: str, value: Column) -> Column:
    if kind == "ip":
        part = r"0*+(?:25[0-5]|2[0-4][0-9]|1[0-9]{2}|[0-9]{1,2}|)"
        return value.rlike(rf"\A{part}\.{part}\.{part}\.{part}\z")
    if kind == "card":
        digits = _digits(value)
        return F.when(F.length(digits).between(13, 19), _luhn(digits)).otherwise(False)
    if kind == "phone":
        return F.length(_digits(value)).between(9, 15)
    return F.lit(True)


def with_format_spans(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add ``_spans``: all valid spans of the fixed formats, by kind, then start."""
    hints = {"email": "@", "phone": "+"}  # a character that every match has: most texts are done with a quick look
    hits = {}
    for kind, pattern in FORMATS.items():
        found = F.regexp_extract_all(F.col(text), F.lit(pattern), F.lit(0))
        if kind in hints:
            found = F.when(F.col(text).contains(hints[kind]), found)
        hits[f"_{kind}"] = found
    none = F.array().cast(SPAN)
    spans = []
    for kind, pattern in FORMATS.items():
        found = F.col(f"_{kind}")
        all_spans = _fold_spans(kind, F.split(F.col(text), pattern, -1), found)
        kept = F.filter(all_spans, _validity(kind))
        spans.append(F.when(F.size(found) > 0, kept).otherwise(none))
    return docs.withColumns(hits).withColumn("_spans", F.concat(*spans)).drop(*hits)


def with_labelled(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add ``_labelled``: spans of the values that follow a label, the label as their kind."""
    docs = docs.withColumn("_hits", F.regexp_extract_all(F.col(text), F.lit(LABELLED), F.lit(0)))
    whole = _fold_spans("", F.split(F.col(text), LABELLED, -1), F.col("_hits"))

    def value_span(s: Column) -> Column:
        label = F.regexp_extract(s["value"], LABEL, 0)
        value = F.substring(s["value"], F.length(label) + 1, F.length(s["value"]))
        plain = F.lower(F.regexp_replace(label, r"""[\x20"']""", ""))
        return F.struct(
            plain.alias("kind"), (s["start"] + F.length(label)).alias("start"), s["end"].alias("end"), value.alias("value")
        )

    found = F.when(F.size("_hits") > 0, F.transform(whole, value_span)).otherwise(F.array().cast(SPAN))
    return docs.withColumn("_labelled", F.filter(found, lambda s: s["value"].rlike(r"[\p{L}\p{N}]"))).drop("_hits")


def _overlaps(span: Column, others: Column) -> Column:
    return F.exists(others, lambda o: (o["start"] < span["end"]) & (span["start"] < o["end"]))


def _first_word(span: Column) -> Column:
    return span.withField("end", span["start"] + F.length(F.substring_index(span["value"], " ", 1)))


def _whole_value(span: Column, others: Column) -> Column:
    """The text of the longest of ``others`` that starts where ``span`` does, else the span's own."""
    same = F.filter(others, lambda o: o["start"] == span["start"])
    longest = F.array_max(F.transform(same, lambda o: F.struct(o["end"].alias("end"), o["value"].alias("value"))))
    return F.coalesce(longest["value"], span["value"])


def _outside(span: Column, others: Column) -> Column:
    """The parts of a labelled value that none of ``others`` covers; what touches the end of one belongs to it."""
    inside = F.filter(others, lambda o: (o["start"] < span["end"]) & (span["start"] < o["end"]))

    def part(start: Column) -> Column:
        later = F.filter(inside, lambda o: o["start"] >= start)
        end = F.least(F.array_min(F.transform(later, lambda o: o["start"])), span["end"])
        text = F.substring(span["value"], start - span["start"] + 1, end - start)
        begin = start + F.length(text) - F.length(F.ltrim(text))
        value = F.trim(text)
        return F.struct(
            span["kind"].alias("kind"), begin.alias("start"), (begin + F.length(value)).alias("end"), value.alias("value"),
            ((start == span["start"]) | (begin > start)).alias("apart"),
        )

    starts = F.array_distinct(F.concat(F.array(span["start"]), F.transform(inside, lambda o: o["end"])))
    parts = F.filter(
        F.transform(F.filter(starts, lambda x: x < span["end"]), part),
        lambda p: p["apart"] & p["value"].rlike(r"[\p{L}\p{N}]") & ~_overlaps(p, inside),
    )
    return F.transform(parts, lambda p: p.dropFields("apart"))


def labelled_values(docs: DataFrame) -> DataFrame:
    """_text (a hash), label, value (a hash), seed (1 if its format gives it away) for all labelled values."""
    found = with_format_spans(with_labelled(docs.select("text")).where(F.size("_labelled") > 0))
    return found.select(F.xxhash64("text").alias("_text"), "_spans", F.explode("_labelled").alias("s")).select(
        "_text",
        F.col("s.kind").alias("label"),
        F.xxhash64(_whole_value(F.col("s"), F.col("_spans"))).alias("value"),
        _overlaps(_first_word(F.col("s")), F.col("_spans")).cast("double").alias("seed"),
    )


def trusted_labels(pairs: DataFrame) -> DataFrame:
    """Labels that announce personal data, from all labelled values of the corpus.

    Label and value score each other: a label by the mean score of its
    different values, a value by its best label; seeds keep the score 1.
    """
    edges = saved(pairs.groupBy("label", "value").agg(F.max("seed").alias("seed")), "pii_patterns")
    scored = edges.withColumn("score", F.col("seed"))
    for _ in range(ROUNDS):
        labels = scored.groupBy("label").agg((F.sum("score") / (F.count(F.lit(1)) + 1)).alias("trust"))
        values = scored.join(labels, "label").groupBy("value").agg(F.max("trust").alias("best"))
        scored = edges.join(values, "value").select(
            "label", "value", "seed", F.greatest("seed", F.col("best") * F.col("best")).alias("score")
        )
    trusted = scored.groupBy("label").agg(
        (F.sum("score") / (F.count(F.lit(1)) + 1)).alias("trust"), F.count_if(F.col("score") >= CONFIDENT).alias("known")
    )
    return trusted.where((F.col("trust") >= CONFIDENT) & (F.col("known") >= MIN_KNOWN)).select("label")


def find_pii(docs: DataFrame) -> DataFrame:
    """Add ``spans``: every span of personal data as (kind, start, end, value).

    Base kinds come first in their order, then ``secret``, then ``labelled``
    for what only the learned labels reveal (never overlapping the others).
    """
    pairs = saved(labelled_values(docs), "pii_labelled")
    trusted = saved(trusted_labels(pairs), "pii_labels")
    # Which trusted labels a text has depends on the text only, so its hash is the key.
    known = saved(pairs.join(trusted, "label").groupBy("_text").agg(F.collect_set("label").alias("_known")), "pii_known")
    found = with_format_spans(docs).withColumn("_text", F.xxhash64("text")).join(known, "_text", "left")
    extra = F.filter(F.col("_labelled"), lambda s: F.array_contains("_known", s["kind"]))
    parts = F.flatten(F.transform(extra, lambda s: _outside(s, F.col("_spans"))))
    renamed = F.transform(parts, lambda s: s.withField("kind", F.lit("labelled")))
    spans = F.when(F.col("_known").isNull(), F.col("_spans")).otherwise(F.concat("_spans", renamed))
    return with_labelled(found).withColumn("spans", spans).drop("_spans", "_labelled", "_known", "_text")


def is_kind(kind: str) -> Callable[[Column], Column]:
    return lambda span: span["kind"] == kind


def span_text(spans: Column) -> Column:
    """``kind:start:end`` of each span, comma-joined."""
    return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))


def redact(text: Column, spans: Column) -> Column:
    """The text with every span replaced by its kind in brackets; overlapping spans count as the first."""
    ordered = F.array_sort(
        F.transform(spans, lambda s: F.struct(s["start"].alias("start"), (-s["end"]).alias("last"), s["kind"].alias("kind")))
    )
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))

    def step(acc: Column, s: Column) -> Column:
        gap = F.substring(text, acc["at"] + 1, s["start"] - acc["at"])
        label = F.concat(F.lit("["), F.upper(s["kind"]), F.lit("]"))
        fresh = F.struct((-s["last"]).alias("at"), F.concat(acc["parts"], F.array(gap, label)).alias("parts"))
        inside = F.struct(F.greatest(acc["at"], -s["last"]).alias("at"), acc["parts"].alias("parts"))
        return F.when(s["start"] >= acc["at"], fresh).otherwise(inside)

    rest = lambda acc: F.concat(F.array_join(acc["parts"], ""), F.substring(text, acc["at"] + 1, F.length(text)))
    return F.when(F.size(spans) > 0, F.aggregate(ordered, start, step, rest)).otherwise(text)
