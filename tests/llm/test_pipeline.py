"""The corpus pipeline over a small lake folder, and every stage on unusual rows made up for the tests."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from lakeshape.session import lake_table, staged

OWN_NAMES = ["score", "n_words", "n_hit", "items", "spans", "_features", "_row", "row", "size", "pieces", "component_id"]


def test_stages(spark, lake_mid):
    docs = lake_table(spark, lake_mid, "documents")
    columns, counts = docs.columns, [docs.count()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = staged(stage(spark, docs, lake_mid), "stage")
        assert docs.columns == columns, name
        counts.append(docs.count())
    # Filters keep most documents; the mix repeats some.
    assert counts[0] > counts[1] > counts[2] > counts[3] > 0.6 * counts[0]
    assert docs.where(F.length("text") != F.col("n_chars")).count() == 0
    tokens = corpus_pipeline.write_tokens(spark, docs, lake_mid)
    assert tokens.count() == counts[-1]


@pytest.fixture(scope="module")
def unusual(spark, lake_mid):
    """Repeated rows, missing ids and texts, one very long text, and columns called as the stages call theirs."""
    plain = "the quick brown fox jumps over the lazy dog while seven wizards watch from afar"
    rows = [(1, plain), (1, plain), (2, plain), (None, plain), (None, plain), (None, "some other words that nobody else has written down"),
            (3, None), (3, None), (4, ""), (5, " ".join(f"word{i}" for i in range(300_000))), (6, "one")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumns({
        "source": F.lit("s"), "lang": F.lit(None).cast("string"), "n_chars": F.length("text").cast("long"), **{n: F.lit(n) for n in OWN_NAMES}})
    return staged(docs, "unusual")


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES[:-1]])
def test_stages_keep_columns_and_rows_of_unusual_input(spark, lake_mid, unusual, stage):
    kept = stage(spark, unusual, lake_mid)
    assert kept.columns == unusual.columns and kept.schema["doc_id"].dataType == unusual.schema["doc_id"].dataType
    rows = kept.collect()
    assert all(r[name] == name for r in rows for name in OWN_NAMES)
    ids = Counter(r.doc_id for r in rows)
    if stage is corpus_pipeline.drop_near_copies:
        # One of the five copies stays, the one with the smallest id.
        assert ids == {1: 1, None: 1, 3: 2, 4: 1, 5: 1, 6: 1}
    elif stage is not corpus_pipeline.mix_sources:
        assert ids == Counter(r.doc_id for r in unusual.collect())
    assert stage(spark, unusual.limit(0), lake_mid).count() == 0


def test_tokens_of_unusual_input(spark, lake_mid, unusual):
    tokens = corpus_pipeline.write_tokens(spark, unusual, lake_mid).collect()
    assert Counter(r.doc_id for r in tokens) == Counter(r.doc_id for r in unusual.collect())
    assert corpus_pipeline.write_tokens(spark, unusual.limit(0), lake_mid).count() == 0
