"""Finds personal data in texts with Spark's own functions only.

Regular expressions propose spans, checksums and ranges confirm them, and words
just before a span raise its score.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshape.llm.secret_scan import count_of, joined_spans
from lakeshape.session import lake_table

_CHUNK = 256
_CONTEXT_CHARS = 40


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def passes_luhn(digits: Column) -> Column:
    """The Luhn checksum: from the right, every second digit counts double (its digits summed)."""
    def add(acc: Column, i: Column) -> Column:
        digit = F.substr(F.reverse(digits), i, F.lit(1))
        return acc + F.when(i % 2 == 0, F.translate(digit, "0123456789", "0246813579")).otherwise(digit).cast("int")

    total = F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add)
    return total % 10 == 0


def passes_mod97(value: Column) -> Column:
    """The account-number checksum: first four characters last, letters as 10 to 35, remainder 1."""
    plain = F.regexp_replace(value, " ", "")
    turned = F.concat(F.substr(plain, F.lit(5)), F.substr(plain, F.lit(1), F.lit(4)))

    def step(acc: Column, char: Column) -> Column:
        n = F.instr(F.lit("0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ"), char) - 1
        return F.when(n < 10, acc * 10 + n).otherwise(acc * 100 + n) % 97

    return F.aggregate(F.split(turned, ""), F.lit(0), lambda acc, c: F.when(c == "", acc).otherwise(step(acc, c))) == 1


# Characters of an account number by country, those that use the format without being registered included.
ACCOUNT_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "AO CV GW LY MZ PT ST", 26: "DZ IR IS TR", 27: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD",
    28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG", 29: "BR EG PS QA UA", 30: "JO KW MU YE",
    31: "MT SC", 32: "LC", 33: "RU",
}


def _account_pattern() -> str:
    """Account numbers of each country's length, in groups of four or without spaces."""
    def of_length(n: int, countries: str) -> str:
        groups, tail = divmod(n - 4, 4)
        return (f"(?:{countries.replace(' ', '|')})[0-9]{{2}}(?: ?[A-Z0-9]{{4}}){{{groups}}}"
                + (f" ?[A-Z0-9]{{{tail}}}" if tail else ""))

    numbers = "|".join(of_length(n, countries) for n, countries in ACCOUNT_LENGTHS.items())
    return f"(?<![A-Za-z0-9])(?=[A-Z]{{2}}[0-9]{{2}})(?:{numbers})(?![A-Za-z0-9])"


@dataclass(frozen=True)
class Detector:
    kind: str
    pattern: str  # possessive or fixed loops: linear time, no deep recursion
    confirm: Callable[[Column], Column]
    context: str  # words that make the kind likelier
    score: float


# In the order in which spans with one start are listed.  A pattern starts only
# where a run of its characters starts (or where the last match ended): a start
# inside a run can match only what the run's start matched already.
DETECTORS = (
    Detector("email", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
             lambda v: F.lit(True), "mail|contact|write", 0.8),
    Detector("ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
             lambda v: v.rlike(r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(?:\.|$)){4}$"), r"\bip\b|host|server|address", 0.5),
    Detector("card", r"[0-9](?:[ -]?[0-9])++",
             lambda v: F.length(_digits(v)).between(14, 19) & passes_luhn(_digits(v)), "card|visa|master|pay", 0.7),
    Detector("phone", r"\+[0-9][ ().0-9-]+[0-9]",
             lambda v: F.length(_digits(v)).between(10, 15), "phone|call|tel|mobile|fax", 0.6),
    Detector("iban", _account_pattern(), passes_mod97, "iban|account|bank|transfer", 0.8),
)
BASE_KINDS = ("email", "ip", "card", "phone")


def running_totals(sizes: Column) -> Column:
    """The sums of an array up to and with each element, in chunks so that cost stays near linear."""
    def totals(values: Column, start: Column) -> Column:
        grown = F.aggregate(values, F.array(start), lambda acc, n: F.concat(acc, F.array(F.element_at(acc, -1) + n)))
        return F.slice(grown, F.lit(2), F.size(values))

    chunks = F.transform(F.sequence(F.lit(0), F.floor((F.size(sizes) - 1) / _CHUNK).cast("int")),
                         lambda c: F.slice(sizes, c * _CHUNK + 1, F.lit(_CHUNK)))
    sums = F.transform(chunks, lambda c: F.aggregate(c, F.lit(0), lambda a, n: a + n))
    starts = F.concat(F.array(F.lit(0)), totals(sums, F.lit(0)))
    return F.when(F.size(sizes) == 0, F.array().cast("array<int>")).otherwise(
        F.flatten(F.zip_with(chunks, F.slice(starts, F.lit(1), F.size(chunks)), totals)))


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with a column ``personal``: array of (kind, start, end, score).

    Offsets count characters.  Matches are leftmost and do not overlap within a
    kind; one that its check refuses is dropped.  Spans come by start, then in
    the order of ``DETECTORS``.  Null and empty texts give an empty array,
    repeated rows equal ones; a column already called ``personal`` is replaced.
    """
    out = docs.withColumn("_text", F.coalesce("text", F.lit("")))
    # The text between matches gives their places; a text without matches is one piece.
    out = out.withColumns({
        f"_{d.kind}_between": F.split("_text", d.pattern, -1) for d in DETECTORS
    }).withColumns({
        f"_{d.kind}_found": F.when(F.size(f"_{d.kind}_between") > 1,
                                   F.regexp_extract_all("_text", F.lit(d.pattern), F.lit(0)))
        .otherwise(F.array().cast("array<string>")) for d in DETECTORS
    })
    out = out.withColumns({
        f"_{d.kind}_ends": running_totals(F.zip_with(
            f"_{d.kind}_found", F.slice(f"_{d.kind}_between", F.lit(1), F.size(f"_{d.kind}_found")),
            lambda value, gap: F.length(value) + F.length(gap))) for d in DETECTORS
    })
    spans = F.concat(*[_confirmed(d, rank) for rank, d in enumerate(DETECTORS)])
    ordered = F.transform(F.array_sort(spans), lambda s: F.struct(s.kind, s.start, s.end, s.score))
    helpers = [f"_{d.kind}_{part}" for d in DETECTORS for part in ("between", "found", "ends")]
    return out.withColumn("personal", ordered).drop("_text", *helpers)


def _confirmed(d: Detector, rank: int) -> Column:
    between, found, ends = (F.col(f"_{d.kind}_{part}") for part in ("between", "found", "ends"))
    rows = F.transform(found, lambda v, i: F.struct(
        (F.get(ends, i) - F.length(v)).alias("start"), F.lit(rank).alias("rank"), F.get(ends, i).alias("end"),
        F.lit(d.kind).alias("kind"),
        (F.lit(d.score) + F.when(F.lower(F.right(F.get(between, i), F.lit(_CONTEXT_CHARS))).rlike(d.context), 0.2)
         .otherwise(0.0)).alias("score"),
        d.confirm(v).alias("ok")))
    return F.filter(rows, lambda s: s.ok)


def personal_data_query(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Per document, counts of each kind of personal data and all spans found."""
    docs = lake_table(spark, lake_dir, "documents").select("doc_id", "text")
    found = find_personal_data(docs).select("doc_id", "personal").withColumn(
        "base", F.filter("personal", lambda s: s.kind.isin(*BASE_KINDS)))
    counts = [count_of("base", kind).alias(f"n_{kind}") for kind in BASE_KINDS]
    return found.select("doc_id", *counts, F.sha2(joined_spans("base"), 256).alias("base_sha256"),
                        joined_spans("personal").alias("spans"))
