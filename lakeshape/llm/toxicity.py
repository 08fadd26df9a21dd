"""Scores texts for toxicity with boosted trees over dense features, calibrated by isotonic regression.

The lexicon is learned from labelled texts beside a short seed list: words, and
beginnings of words, that toxic texts hold far more often than others do.  It is
learned on one part of the sample, the trees on another and the calibration on
a third, so each step meets texts that the one before has not seen.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshape.llm.staging import bound_batches, shielded
from lakeshape.session import lake_table, staged

# Labelled texts of each class that training reads at most.
SAMPLE_PER_CLASS = 5000
THRESHOLD = 0.7
LEXICON_TERMS = 20_000
# A term enters the lexicon when toxic texts hold it this many times as often.  It
# is strong where the log-likelihood ratio rules out chance among all terms of the
# sample; the trees learn how many of the weak ones it takes.
_ODDS, _WEAK, _STRONG = 12.0, 8.0, 30.0
_STEM = 5
_NEAR_WORDS = 5

SEED_LEXICON = frozenset(
    "idiot idiots stupid moron morons loser losers scum trash garbage pathetic worthless disgusting clown dumb "
    "imbecile jerk fool ugly hate kill idiota imbécil estúpido basura asqueroso débile crétin ordure abruti "
    "dummkopf abschaum widerlich arschloch".split())
SECOND_PERSON = frozenset("you your yours yourself u ur tú tu te usted ustedes vous ton ta tes votre vos toi du dich dir dein deine ihr euch".split())
_WORDS = re.compile(r"\w+")
_MASKED = re.compile(r"(?<!\w)(?:\w[.*_\-]){2,}\w(?!\w)|[A-Za-z]+[@$!*#0-9]+[A-Za-z]+")
_PLAIN = str.maketrans("013457@$!", "oieastasi")


def features(text: str, lexicon: dict[str, bool]) -> list[float]:
    """Lexicon counts and densities, second-person proximity, capitals, punctuation and obfuscation rates.

    ``lexicon`` tells of each term whether it is strong.
    """
    words = _WORDS.findall(text.lower())
    n, size = max(len(words), 1), max(len(text), 1)
    found = [(i, w, lexicon.get(w) or lexicon.get(w[:_STEM] + "~", False)) for i, w in enumerate(words)
             if w in lexicon or w[:_STEM] + "~" in lexicon]
    strong = [i for i, _, sure in found if sure]
    persons = np.flatnonzero([w in SECOND_PERSON for w in words]) if strong else np.zeros(0, int)
    after = np.searchsorted(persons, np.array(strong, int) - _NEAR_WORDS)
    near = sum(p < len(persons) and persons[p] <= i + _NEAR_WORDS for p, i in zip(after.tolist(), strong, strict=True))
    masked = _MASKED.findall(text)
    unmasked = sum(re.sub(r"[.*_\-]", "", m.translate(_PLAIN).lower()) in SEED_LEXICON for m in masked)
    weak = len(found) - len(strong)
    return [float(x) for x in (
        len(strong), len(strong) / n, weak, weak / n, len({w for _, w, sure in found if not sure}), near, near / n,
        sum(map(str.isupper, text)) / size, (text.count("!") + text.count("?")) / size,
        (text.count("*") + text.count("#") + text.count("$")) / size, len(masked) / n, unmasked, np.log1p(len(words)),
    )]


def _terms(text: str) -> list[str]:
    words = set(_WORDS.findall(text.lower()))
    return sorted(words | {w[:_STEM] + "~" for w in words if len(w) >= _STEM})


def _part(n: int) -> Column:
    return F.pmod(F.xxhash64(F.lit(7), "text"), F.lit(n))


class ToxicityModel:
    """A lexicon, boosted trees and their calibration; without trees it has learned nothing and every score is 0."""

    def __init__(self, lexicon: dict[str, bool], trees, calibration):
        self.lexicon, self.trees, self.calibration = lexicon, trees, calibration

    def _measured(self, docs: DataFrame) -> DataFrame:
        bound_batches(docs.sparkSession)
        lexicon = docs.sparkSession.sparkContext.broadcast(self.lexicon)

        def measure(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            for texts in batches:
                yield pd.Series([features(t, lexicon.value) for t in texts])

        measure.__annotations__ = {"batches": Iterator[pd.Series], "return": Iterator[pd.Series]}
        return docs.withColumn("_features", array_to_vector(
            F.pandas_udf(measure, "array<double>")(F.coalesce("text", F.lit("")))))

    def _raw(self, docs: DataFrame) -> DataFrame:
        out = self.trees.transform(self._measured(docs))
        return out.withColumn("_raw_score", vector_to_array("_probability")[1]).drop("_features", "_margin", "_probability", "_class")

    def score(self, docs: DataFrame) -> DataFrame:
        """``docs`` with ``score``, the calibrated chance that the text is toxic.

        Every text is scored whole; null texts count as empty.  A column already
        called ``score`` is replaced; other columns may have any name.
        """
        docs = docs.drop("score")
        if self.trees is None:
            return docs.withColumn("score", F.lit(0.0))
        rows, restored = shielded(docs, "text")
        scored = self.calibration.transform(self._raw(rows))
        return restored(scored, F.least(F.lit(1.0), F.greatest(F.lit(0.0), "_score")).alias("score"))


def fit_toxicity(labelled: DataFrame, per_class: int = SAMPLE_PER_CLASS) -> ToxicityModel:
    """Learn from ``text`` and ``toxic`` (0 or 1); rows with other labels are ignored.

    At most ``per_class`` texts of each class are read, chosen by a hash of the
    text; copies count once.  The lexicon keeps the ``LEXICON_TERMS`` terms with the
    clearest evidence.  With texts of one class only every score is the same, and with
    too few to learn from and to calibrate on, every score is 0.
    """
    known = labelled.where("toxic IN (0, 1)").select(
        F.coalesce("text", F.lit("")).alias("text"), F.col("toxic").cast("double").alias("label"))
    picked = [known.where(F.col("label") == c).orderBy(F.xxhash64("text"), "text").limit(per_class) for c in (0, 1)]
    sample = staged(picked[0].unionByName(picked[1]).dropDuplicates(["text"]).withColumn("part", _part(10))
                    .coalesce(8), "toxicity-sample")
    held = sample.agg(F.count_if(F.col("part").between(5, 7)).alias("trees"), F.count_if(F.col("part") > 7).alias("calibration")).first()
    if not held.trees or not held.calibration:
        return ToxicityModel({}, None, None)
    model = ToxicityModel(_learn_lexicon(sample.where("part < 5")), None, None)
    measured = staged(model._measured(sample.where("part >= 5")).select("_features", "label", "part"), "toxicity-features")
    learner = GBTClassifier(featuresCol="_features", predictionCol="_class", maxIter=10, maxDepth=3, seed=5)
    learner.setRawPredictionCol("_margin").setProbabilityCol("_probability")
    model.trees = learner.fit(measured.where("part < 8").coalesce(1))
    calibrated = model.trees.transform(measured.where("part >= 8").coalesce(1)).withColumn(
        "_raw_score", vector_to_array("_probability")[1])
    model.calibration = IsotonicRegression(featuresCol="_raw_score", predictionCol="_score").fit(calibrated)
    return model


def _learn_lexicon(sample: DataFrame) -> dict[str, bool]:
    def terms(texts: pd.Series) -> pd.Series:
        return texts.map(_terms)

    terms.__annotations__ = {"texts": pd.Series, "return": pd.Series}
    sizes = {r.label: r["count"] for r in sample.groupBy("label").count().collect()}
    clean, toxic = max(1, sizes.get(0.0, 0)), max(1, sizes.get(1.0, 0))
    held = (sample.select("label", F.explode(F.pandas_udf(terms, "array<string>")("text")).alias("term"))
            .groupBy("term").agg(F.sum("label").alias("bad"), F.sum(1 - F.col("label")).alias("good")))
    odds = (F.col("bad") / toxic) / ((F.col("good") + 0.5) / clean)
    both, share = F.col("bad") + F.col("good"), toxic / (toxic + clean)
    evidence = 2 * (F.col("bad") * F.log(F.col("bad") / (both * share))
                    + F.when(F.col("good") > 0, F.col("good") * F.log(F.col("good") / (both * (1 - share)))).otherwise(0))
    rows = (held.where(F.col("bad") > 0).where((odds >= _ODDS) & (evidence >= _WEAK))
            .orderBy(F.desc(evidence), "term").limit(LEXICON_TERMS).select("term", (evidence >= _STRONG).alias("strong")).collect())
    return {r.term: r.strong for r in rows} | dict.fromkeys(SEED_LEXICON, True)


def held_out(doc_id: str = "doc_id") -> Column:
    """Documents whose labels training never sees."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1, F.lit(False))


def fit_from_lake(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """The model learned from the labelled documents that are not held out.

    Labels are thinned to the training bound before their texts are fetched.
    """
    known = labels.where(~held_out() & F.col("toxic").isin(0, 1)).select("doc_id", "toxic")
    # Twice the bound, since copies count once and some labelled documents may be gone.
    some = [known.where(F.col("toxic") == c).orderBy(F.xxhash64("doc_id"), "doc_id").limit(2 * SAMPLE_PER_CLASS) for c in (0, 1)]
    return fit_toxicity(docs.select("doc_id", "text").join(F.broadcast(some[0].unionByName(some[1])), "doc_id"))


def toxicity_query(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Toxicity score and verdict of every document."""
    docs = lake_table(spark, lake_dir, "documents").select("doc_id", "text")
    model = fit_from_lake(docs, lake_table(spark, lake_dir, "labels"))
    return model.score(docs).select("doc_id", held_out().alias("held_out"), "score",
                                    (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
