"""CSV record assembly and field splitting against Python's csv module.

Random records (made-up text with commas, quotes and line breaks) are
written with the csv module, split into numbered lines and reassembled by
the Spark operators; the fields must round-trip exactly.
"""

import csv
import io

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lakeshape.functions.csvfields import ends_in_quote, has_lone_quote, parse_fields, raw_fields, unquote
from lakeshape.operators.records import csv_records

FIELD = st.text(alphabet=st.sampled_from(list('ab ,"\n1é')), max_size=6)
RECORD = st.lists(FIELD, min_size=1, max_size=5)
FILE = st.lists(RECORD, min_size=1, max_size=6)


def _lines_of(files):
    rows, expected = [], {}
    for fi, records in enumerate(files):
        name = f"export/f{fi}.csv"
        line_no = 1
        for rec in records:
            buf = io.StringIO()
            csv.writer(buf, lineterminator="\n").writerow(rec)
            text = buf.getvalue()[:-1]
            if text == "":
                text = '""'
                rec = [""]
            parts = text.split("\n")
            expected[(name, line_no)] = (text, rec)
            for p in parts:
                rows.append((name, line_no, p))
                line_no += 1
    return rows, expected


@settings(max_examples=25, deadline=None, suppress_health_check=list(HealthCheck))
@given(files=st.lists(FILE, min_size=1, max_size=3), block=st.sampled_from([1, 2, 3, 64]))
def test_round_trip(spark, files, block):
    rows, expected = _lines_of(files)
    lines = spark.createDataFrame(rows, "source_file string, line_no bigint, line string")
    recs = csv_records(lines, block_lines=block).withColumn("f", parse_fields(F.col("record")))
    got = {(r.source_file, r.line_no): (r.record, [x if x is not None else "" for x in r.f])
           for r in recs.collect()}
    assert got == expected


def test_field_rules(spark):
    cases = [
        ('a,b', ["a", "b"]),
        ('"x,y",z', ["x,y", "z"]),
        ('"say ""hi""",', ['say "hi"', None]),
        ('a"b,c', ['a"b', "c"]),
        (',', [None, None]),
        ('"",x', ["", "x"]),
        ('"multi\nline",2', ["multi\nline", "2"]),
        ('a,"open,x', ["a", "open", "x"]),
    ]
    df = spark.createDataFrame([(c,) for c, _ in cases], "record string")
    got = [list(r[0]) for r in df.select(parse_fields(F.col("record"))).collect()]
    assert got == [want for _, want in cases]
    assert df.select(F.size(raw_fields(F.col("record")))).collect()[0][0] == 2


def test_record_with_unclosed_quote_ends_with_its_line(spark):
    files = {
        "one": ['a,"open,x', "b,c", 'd,"",e', "f"],
        "after": ['a,"two', 'lines",b,"open', "", "c,d"],
        "closed": ['a,"two', "", 'lines"', "b"],
        "last": ["a,b", 'c,"open'],
    }
    rows = [(name, i, line) for name, lines in files.items() for i, line in enumerate(lines, 1)]
    lines = spark.createDataFrame(rows, "source_file string, line_no bigint, line string")
    want = {
        ("one", 1, 'a,"open,x'), ("one", 2, "b,c"), ("one", 3, 'd,"",e'), ("one", 4, "f"),
        ("after", 1, 'a,"two\nlines",b,"open'), ("after", 3, ""), ("after", 4, "c,d"),
        ("closed", 1, 'a,"two\n\nlines"'), ("closed", 4, "b"), ("last", 1, "a,b"), ("last", 2, 'c,"open'),
    }
    for block in (1, 2, 64):
        got = csv_records(lines, block_lines=block).select("source_file", "line_no", "record").collect()
        assert len(got) == len(want) and {tuple(r) for r in got} == want


def test_line_of_many_fields_in_a_task(spark):
    lines = spark.createDataFrame([("," * 100_000,), ("a," * 50_000 + '"open',)], "line string").repartition(2)
    found = lines.select(ends_in_quote(F.col("line"), starts_inside=False)).collect()
    assert sorted(r[0] for r in found) == [False, True]


def test_text_without_quotes(spark):
    rows = [("a,b",), ("",), (None,), ("a,\r,é",), ('a,"b',), ('a,""',)]
    df = spark.createDataFrame(rows, "line string")
    line = F.col("line")
    got = df.select(ends_in_quote(line, starts_inside=False), ends_in_quote(line, starts_inside=True), has_lone_quote(line)).collect()
    assert [tuple(r) for r in got] == [(False, True, False), (False, True, False), (False, False, False),
                                       (False, True, False), (True, False, True), (False, True, False)]
    plan = df.select(ends_in_quote(line, starts_inside=True))._jdf.queryExecution().optimizedPlan().toString()
    assert "Contains(" in plan


@settings(max_examples=25, deadline=None, suppress_health_check=list(HealthCheck))
@given(records=st.lists(st.text(alphabet=st.sampled_from(list("ab ,,\r\n\té")), max_size=12), min_size=1, max_size=20))
def test_records_without_quotes_split_at_every_comma(spark, records):
    df = spark.createDataFrame([(r,) for r in [*records, None]], "record string")
    parsed = parse_fields(F.col("record"))
    got = df.select(parsed, F.transform(raw_fields(F.col("record")), lambda f: unquote(f))).collect()
    assert [r[0] for r in got] == [r[1] for r in got] == [[f or None for f in r.split(",")] for r in records] + [None]
    assert "split(" in df.select(parsed)._jdf.queryExecution().optimizedPlan().toString()
