"""Passage, secret and personal-data scans against plain re-statements over small texts."""

import re

from pyspark.sql import functions as F

from lakeshape.llm.decontamination import find_passages
from lakeshape.llm.license_scan import scan_licenses
from lakeshape.llm.license_templates import TEMPLATES
from lakeshape.llm.personal_data import find_personal_data, running_totals
from lakeshape.llm.secret_scan import find_secrets
from lakeshape.llm.token_store import default_tokenizer

# Invented addresses, card numbers and credentials, made up for these tests.
TEXTS = [
    None,
    "",
    "write to ann.b@mail.example.org, or a@b.c_d@e.f. Server 10.0.0.255 not 10.0.0.256 nor 1.2.3.4.5",
    "card 4111 1111 1111 1111, not 4111 1111 1111 1112; call +1 (555) 010-9999 or +12 34",
    "IBAN GB82 WEST 1234 5698 7654 32 and GB83WEST12345698765432",
    "é😀 x@y.zz 😀 +44 20 7946 0958",
    "@" * 3000 + "a" * 30000 + " " + "1" * 20000 + "." * 2000,
    "é😀 x@y.zz 😀 +44 20 7946 0958",
]


def spans_of(df, column):
    return [[(s.kind, s.start, s.end) for s in row[column]] for row in df.orderBy("n").collect()]


def table(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "n int, text string")


def plain_personal(text):
    def luhn(digits):
        return sum(int(c) if i % 2 == 0 else sum(divmod(2 * int(c), 10))
                   for i, c in enumerate(reversed(digits))) % 10 == 0

    def digits(m):
        return re.sub("[^0-9]", "", m[0])

    kinds = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) < 256 for p in m[0].split("."))),
        ("card", r"[0-9]([\x20-]?[0-9])+", lambda m: 14 <= len(digits(m)) <= 19 and luhn(digits(m))),
        ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 10 <= len(digits(m)) <= 15),
    ]
    found = [(m.start(), rank, m.end(), kind) for rank, (kind, pattern, ok) in enumerate(kinds)
             for m in re.finditer(pattern, text) if ok(m)]
    return [(kind, start, end) for start, _, end, kind in sorted(found)]


def test_personal_data_matches_plain_scan(spark):
    texts = [t if t is None or len(t) < 5000 else t[:4000] + t[-3000:] for t in TEXTS]
    found = spans_of(find_personal_data(table(spark, texts)), "personal")
    for text, spans in zip(texts, found, strict=True):
        assert [s for s in spans if s[0] != "iban"] == plain_personal(text or "")
    assert found[4][0] == ("iban", 5, 32) and len([s for s in found[4] if s[0] == "iban"]) == 1


def test_account_numbers_end_before_the_next_word(spark):
    # Published sample account numbers, in sentences made up for this test.
    numbers = ["BE68 5390 0754 7034", "ES9121000418450200051332", "AT61 1904 3002 3457 3201", "NO93 8601 1117 947",
               "SE45 5000 0000 0583 9825 7466", "PL61 1090 1014 0000 0712 1981 2874", "DE89 3704 0044 0532 0130 00"]
    texts = [f"to {number} {word}" for number in numbers for word in ("Thanks", "EUR", "A1", "2024", "")]
    for text, spans in zip(texts, spans_of(find_personal_data(table(spark, texts)), "personal"), strict=True):
        number = next(n for n in numbers if n in text)
        assert [s for s in spans if s[0] == "iban"] == [("iban", 3, 3 + len(number))], text


def test_personal_data_in_long_runs_and_many_matches(spark):
    many = "a@b.cc " * 3000
    found = spans_of(find_personal_data(table(spark, [TEXTS[6], many])), "personal")
    assert found[0] == []
    assert found[1] == [("email", 7 * i, 7 * i + 6) for i in range(3000)]


def test_personal_data_context_raises_the_score(spark):
    rows = find_personal_data(table(spark, ["phone +1 555 010 9999", "zzz +1 555 010 9999"])).orderBy("n").collect()
    assert rows[0].personal[0].score > rows[1].personal[0].score


def test_running_totals(spark):
    sizes = spark.range(1).select(F.sequence(F.lit(1), F.lit(1000)).alias("s"), F.array().cast("array<int>").alias("e"))
    row = sizes.select(running_totals(F.col("s")).alias("s"), running_totals(F.col("e")).alias("e")).first()
    assert row.s == [n * (n + 1) // 2 for n in range(1, 1001)] and row.e == []


def test_secrets(spark):
    texts = [
        None, "", 'Password: "hunter22" and secret=abc', "AKIA" + "Q" * 16 + " AKIA" + "Q" * 15,
        "0123456789abcdef01234567 deadbeef", "token=key= api_key=abcdef", "paſſword=abcdefgh",
        # A random string, a digest, a UUID and ordinary long words.
        "x9Kq2LmZ7vTbR4wYc8NpJ1sH d41d8cd98f00b204e9800998ecf8427e "
        "123e4567-e89b-12d3-a456-426614174000 international-communication-2024",
    ]
    found = spans_of(find_secrets(table(spark, texts), default_tokenizer("byte_bpe_50k.tiktoken")), "secrets")
    assert found[:2] == [[], []]
    assert found[2] == [("assign", 0, 19)]
    assert found[3] == [("access", 0, 20)]
    assert found[4] == [("hex", 0, 24), ("random", 0, 24)]
    assert found[5] == [("assign", 11, 25)]
    assert found[6] == []
    assert [s for s in found[7] if s[0] == "random"] == [("random", 0, 24)]


def test_license_notices_go_by_their_own_name():
    header = ("This {} is free software{} you can redistribute it and/or modify\n * it under the terms of the GNU {} as "
              "published by\n * the Free Software Foundation{} either version {} of the License, or\n * (at your option) "
              "any later version.")
    notices = [
        ("GPL-2.0", header.format("program", ";", "General Public License", ";", "2")),
        ("GPL-3.0", header.format("program", ":", "General Public License", ",", "3")),
        ("LGPL-2.1", header.format("library", ";", "Lesser General Public License", ";", "2.1")),
        ("LGPL-3.0", header.format("library", ":", "Lesser General Public License", ",", "3")),
        ("LGPL-3.0", header.format("program", ":", "Lesser General Public License", ",", "3")),
        ("AGPL-3.0", header.format("program", ":", "Affero General Public License", ",", "3")),
        *TEMPLATES,
    ]
    found = scan_licenses([f"Some file. {text} More text follows here.".encode() for _, text in notices])
    assert [[hit[0] for hit in hits] for hits in found] == [[name] for name, _ in notices]


def test_benchmark_passages(spark):
    words = [f"w{i}" for i in range(30)]
    items = spark.createDataFrame(
        [(1, " ".join(words[:12])), (2, "Short, ITEM é"), (3, None), (4, "..."), (None, "w1 w2"), (10, "short item É")],
        "item_id long, text string")
    texts = [
        None, "", "W0-w1 w2 w3 w4 w5 w6 w7 w8 w9 w10 end", " ".join(words[1:10]), "a short item é short item é b",
        "xw0 " + " ".join(words[1:12]),
    ]
    docs = table(spark, texts).withColumn("items", F.lit("clash"))
    for per_automaton in (100, 1):
        got = find_passages(docs, items, items_per_automaton=per_automaton).orderBy("n").collect()
        assert [(r.n_words, r.n_hit, r["items"]) for r in got] == [
            (0, 0, []), (0, 0, []), (12, 11, ["1"]), (9, 0, []), (8, 6, ["2"]), (12, 11, ["1"])]
        assert [texts[2][s.start:s.end] for s in got[2].spans] == [texts[2][:-4]]
    assert find_passages(docs, items.limit(0)).where("n_hit > 0").count() == 0
    assert find_passages(docs.limit(0), items).count() == 0
