"""The scan queries as users call them, digests included, against plain searches over whole texts."""

import hashlib
import os
import random
import re
import string

import pytest

from lakeshape.llm.decontamination import passages_query
from lakeshape.llm.personal_data import personal_data_query
from lakeshape.llm.secret_scan import find_secrets, secrets_query
from lakeshape.llm.token_store import default_tokenizer
from lakeshape.session import lake_table
from tests.llm.test_text_scans import plain_personal

# Texts made up for this test.
ODD = [None, "", "   ", "PASSWORD = 'abc123' token:x AKIA" + "Z" * 20, "é" * 50 + " Api-Key: api_key=é secret=\"longenough\"",
       "f" * 23 + "g" + "0" * 24, "a@b.cc +1 (555) 010-9999 10.0.0.1 4111-1111-1111-1111"]


@pytest.fixture(scope="module")
def texts_lake(spark, lake, tmp_path_factory):
    """A lake of the given documents and benchmark items with odd rows among them."""
    folder = str(tmp_path_factory.mktemp("texts"))
    docs = lake_table(spark, lake, "documents").select("doc_id", "text")
    items = lake_table(spark, lake, "benchmark").selectExpr("CAST(item_id AS STRING) AS item_id", "text")
    passage = " ".join(re.findall(r"\w+", items.where("length(text) > 80").orderBy("item_id").first().text))
    odd = [*ODD, passage, f"{passage.upper()}, and {passage}", "short ITEM", "a short-item"]
    docs.unionByName(spark.createDataFrame([(-n - 1, t) for n, t in enumerate(odd)], docs.schema)).write.parquet(
        os.path.join(folder, "documents.parquet"))
    more = [("odd-1", "Short item"), ("odd-2", None), ("odd-3", "?!"), ("odd-4", passage)]
    items.unionByName(spark.createDataFrame(more, items.schema)).write.parquet(os.path.join(folder, "benchmark.parquet"))
    return folder


def rows_of(spark, folder, name):
    return [tuple(r) for r in lake_table(spark, folder, name).collect()]


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def joined(spans):
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


def plain_secrets(text):
    assign = r"""(?ai:(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+))"""
    kinds = [("assign", assign, lambda m: len(m[2]) >= 6), ("access", "AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 20),
             ("hex", "[0-9a-f]+", lambda m: len(m[0]) >= 24)]
    found = [(m.start(), rank, m.end(), kind) for rank, (kind, pattern, fits) in enumerate(kinds)
             for m in re.finditer(pattern, text) if fits(m)]
    return [(kind, start, end) for start, _, end, kind in sorted(found)]


def test_secrets_query(spark, texts_lake):
    got = {r.doc_id: r for r in secrets_query(spark, texts_lake).collect()}
    docs = rows_of(spark, texts_lake, "documents")
    assert got.keys() == {doc for doc, _ in docs}
    for doc, text in docs:
        want, row = plain_secrets(text or ""), got[doc]
        assert [row.n_assign, row.n_access, row.n_hex] == [sum(s[0] == k for s in want) for k in ("assign", "access", "hex")]
        assert row.base_sha256 == digest(joined(want))
        assert joined(tuple(s.split(":")) for s in row.spans.split(",") if s and not s.startswith("random")) == joined(want)


def test_personal_data_query(spark, texts_lake):
    got = {r.doc_id: r for r in personal_data_query(spark, texts_lake).collect()}
    docs = rows_of(spark, texts_lake, "documents")
    assert got.keys() == {doc for doc, _ in docs}
    for doc, text in docs:
        want, row = plain_personal(text or ""), got[doc]
        kinds = ("email", "ip", "card", "phone")
        assert [row.n_email, row.n_ip, row.n_card, row.n_phone] == [sum(s[0] == k for s in want) for k in kinds]
        assert row.base_sha256 == digest(joined(want))
        assert set(joined(want).split(",")) <= set(row.spans.split(",")) | {""}


def test_passages_query(spark, texts_lake):
    def words(text):
        return re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))

    windows = {}
    for item, text in rows_of(spark, texts_lake, "benchmark"):
        found = words(text)
        for at in range(max(1, len(found) - 9) if found else 0):
            windows.setdefault(tuple(found[at:at + 10]), set()).add(item)
    sizes = sorted({len(w) for w in windows})
    got = {r.doc_id: r for r in passages_query(spark, texts_lake).collect()}
    docs = rows_of(spark, texts_lake, "documents")
    assert got.keys() == {doc for doc, _ in docs}
    for doc, text in docs:
        found, hit, items = words(text), set(), set()
        for at in range(len(found)):
            for size in sizes:
                held = windows.get(tuple(found[at:at + size]))
                if held and at + size <= len(found):
                    hit.update(range(at, at + size))
                    items |= held
        want = (doc, len(found), len(hit), len(items), digest(",".join(sorted(items))), bool(hit))
        assert tuple(got[doc]) == want
    assert sum(r.contaminated for r in got.values()) >= 4


def test_random_keys_are_told_from_identifiers(spark):
    # Keys drawn at random for this test, and identifiers of the kinds that texts hold.
    draw = random.Random(7)
    letters = string.ascii_letters + string.digits
    forms = [lambda: "".join(draw.choices(letters, k=24)), lambda: "ghp_" + "".join(draw.choices(letters, k=36)),
             lambda: "".join(draw.choices(letters + "+/", k=40)),
             lambda: "-".join("".join(draw.choices(string.ascii_uppercase + string.digits, k=5)) for _ in range(5))]
    keys = [form() for form in forms for _ in range(100)]
    names = [
        "lib/python3.12/site-packages/numpy/core", "ISBN 978-3-16-148410-0-paperback", "2024/01/15/some-short-title-of-a-post",
        "hep-th/9901001v2-hep-th/9711200", "2024-01-15T10-20-30Z-backup-01", "k8s-prod-eu-west-1a-node-0042",
        "usr/local/lib/x86_64-linux-gnu/libc-2", "doi/10/1145/3292500/3330701", "IMG_20240115_102030_0001_HDR",
        "docs/v2/api-reference/getUserById2/index", "Boeing-737-800-and-Airbus-A320-200", "order-20240115-000123-of-customer-99871",
        "MH370-MH17-QZ8501-AF447-flights", "0800-1234567-ext-4455-or-0900-7654321", "release_1_24_0_rc3_linux_arm64"]
    table = spark.createDataFrame([(True, k) for k in keys] + [(False, n) for n in names], "secret boolean, text string")
    found = find_secrets(table, default_tokenizer("byte_bpe_50k.tiktoken")).selectExpr(
        "secret", "text", "exists(secrets, s -> s.kind = 'random') AS flagged").collect()
    assert [r.text for r in found if r.flagged and not r.secret] == []
    assert sum(r.flagged for r in found if r.secret) >= 0.95 * len(keys)
