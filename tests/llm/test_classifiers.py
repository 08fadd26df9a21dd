"""License notices and toxicity on texts made up for the tests."""

import random
import re

from pyspark.sql import functions as F

from lakeshape.llm.license_scan import find_licenses, scan_licenses
from lakeshape.llm.license_templates import TEMPLATES
from lakeshape.llm.toxicity import fit_toxicity

FILLER = [f"word{i}" for i in range(400)]


def filler(rng, n):
    return " ".join(rng.choices(FILLER, k=n))


def test_licenses(spark):
    rng = random.Random(4)
    texts = [f"{filler(rng, 300)} {notice} {filler(rng, 300)}" for _, notice in TEMPLATES]
    texts += [None, "", "MIT License", filler(rng, 20_000), "Licensed under CC BY-NC 4.0. " * 3]
    docs = spark.createDataFrame(list(enumerate(texts)), "n int, text string").withColumn("licenses", F.lit(1))
    got = [r.licenses for r in find_licenses(docs).orderBy("n").collect()]
    for (name, notice), text, hits in zip(TEMPLATES, texts, got, strict=False):
        assert [h.license for h in hits] == [name]
        assert text[hits[0].start:hits[0].end].strip(".") in notice
    assert got[-5:-1] == [[], [], [], []]
    assert [h.license for h in got[-1]] == ["CC-BY-NC-4.0"] * 3
    # One changed word of a long notice still leaves four fifths of its shingles.
    changed = TEMPLATES[2][1].replace("merge,", "combine,")
    assert find_licenses(spark.createDataFrame([(changed,)], "text string")).first().licenses[0].license == "MIT"


def naive_notices(text, least=0.8):
    """Templates of which some stretch up to a quarter longer than the template holds enough, by trying all stretches."""
    def shingles(t):
        words = re.findall("[0-9a-z\x80-\U0010ffff]+", t.lower())
        return [tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))] if words else []

    own, found = shingles(text), set()
    for name, template in TEMPLATES:
        wanted = set(shingles(template))
        reach = int(1.25 * len(wanted)) + 1
        if any(len(wanted & set(own[at:at + reach])) >= least * len(wanted) for at in range(len(own))):
            found.add(name)
    return found


def test_notices_against_every_stretch_and_template(spark):
    rng = random.Random(8)
    texts = []
    for name, notice in TEMPLATES:
        words = notice.split()
        spread = " ".join(f"{' '.join(words[i:i + 8])} {filler(rng, 40)}" for i in range(0, len(words), 8))
        dropped = " ".join(w for w in words if rng.random() > 0.02)
        texts += [spread, f"{filler(rng, 30)} {dropped} {filler(rng, 30)}", " ".join(words[:len(words) * 7 // 10])]
    got = [set(h[0] for h in hits) for hits in scan_licenses([t.encode() for t in texts])]
    want = [naive_notices(t) for t in texts]
    # Of templates that overlap in one place only the best is reported, so what is found must be right and nothing missed.
    assert all(g <= w for g, w in zip(got, want, strict=True))
    assert [bool(g) for g in got] == [bool(w) for w in want]
    assert sum(map(bool, want)) > len(TEMPLATES) / 3


def test_neighbouring_notices_are_separate(spark):
    rng = random.Random(2)
    mit = dict(TEMPLATES)["MIT"]
    for gap in (0, 3, 20, 200):
        text = f"{mit} {filler(rng, gap)} {mit} {filler(rng, gap)} {mit}"
        hits = next(scan_licenses([text.encode()]))
        assert [h[0] for h in hits] == ["MIT"] * 3
        assert all(h[2] - h[1] <= len(mit) + 60 for h in hits)


def test_too_few_labels_reject_nothing(spark):
    docs = spark.createDataFrame([(f"text {i}", i % 2) for i in range(4)], "text string, toxic int")
    for n in (0, 1, 4):
        scored = fit_toxicity(docs.limit(n)).score(docs.withColumns({"_features": F.lit(1), "score": F.lit(2), "_part": F.lit(3)}))
        assert scored.columns == ["text", "toxic", "_features", "_part", "score"]
        assert all(r.score < 0.7 and (r._features, r._part) == (1, 3) for r in scored.collect())


def test_toxicity_on_held_out_texts(spark):
    rng = random.Random(9)

    def text(toxic):
        words = rng.choices(FILLER, k=rng.randint(5, 200))
        for _ in range(toxic * rng.randint(2, 6)):
            words.insert(rng.randrange(len(words)), "grumf" + rng.choice(["a", "elo", "ist", "en"]))
        return " ".join(words)

    rows = [(i, text(i % 5 == 0), int(i % 5 == 0)) for i in range(1500)]
    docs = spark.createDataFrame(rows, "n int, text string, toxic int")
    model = fit_toxicity(docs.where("n < 1000"))
    scored = model.score(docs.where("n >= 1000").withColumn("score", F.lit("clash"))).collect()
    right = sum((r.score >= 0.7) == bool(r.toxic) for r in scored)
    assert right / len(scored) > 0.98
    odd = model.score(spark.createDataFrame([(None,), ("",), ("x" * 100_000,)], "text string")).collect()
    assert all(0 <= r.score < 0.7 for r in odd)
