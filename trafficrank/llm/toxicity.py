"""Toxicity scores from a factorization machine over hashed terms.

A linear model weighs every term alone.  A factorization machine also gives
each term a short vector, and the product of two terms' vectors weighs the
pair: an insult next to the mention of a group counts for more than either.

Terms are lower-case words hashed to 32 bits.  The ones that tell toxic from
other texts best, judged on the labelled sample, become the model's features.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import FMClassifier
from pyspark.ml.linalg import Vectors, VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trafficrank.llm.texts import LOWER, PUNCTUATION, Texts, hash_spans, with_text_columns, word_spans
from trafficrank.session import materialize


def _terms(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """The terms of some documents and the document of each."""
    starts, ends = word_spans(texts, PUNCTUATION)
    terms = hash_spans(LOWER[texts.data], starts, ends) >> np.uint64(32)
    return terms.astype(np.int64), np.repeat(np.arange(len(texts)), texts.counts(starts))


def _distinct_terms(texts: Texts) -> list[pa.Array]:
    terms, owners = _terms(texts)
    pairs = np.unique((owners << 32) | terms)
    bounds = np.searchsorted(pairs, np.arange(len(texts) + 1) << 32)
    return [pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(pairs & 0xFFFFFFFF))]


@dataclass
class ToxicityModel:
    """Weights of ascending ``terms``: one alone, and a vector for pairs."""

    terms: np.ndarray
    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def scores(self, texts: Texts) -> np.ndarray:
        """The probability that each document is toxic."""
        total = np.full(len(texts), self.bias)
        if len(self.terms):
            terms, owners = _terms(texts)
            at = np.minimum(np.searchsorted(self.terms, terms), len(self.terms) - 1)
            known = self.terms[at] == terms
            pairs = np.unique(owners[known] * len(self.terms) + at[known])
            owners, at = np.divmod(pairs, len(self.terms))
            total += np.bincount(owners, self.weights[at], minlength=len(texts))
            for factor in self.factors.T:
                once = np.bincount(owners, factor[at], minlength=len(texts))
                total += (once**2 - np.bincount(owners, factor[at] ** 2, minlength=len(texts))) / 2
        return 1 / (1 + np.exp(-np.clip(total, -50, 50)))


def learn_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    most_rows: int = 8000,
    most_terms: int = 512,
    min_documents: int = 3,
    min_surplus: float = 15.0,
) -> ToxicityModel:
    """Fit a model on documents whose ``labels`` row has ``toxic`` 0 or 1.

    About ``most_rows`` labelled documents, chosen by a hash of their id, are
    used.  Of the terms in at least ``min_documents`` of them, the ``most_terms``
    that differ most between the classes are kept, if the difference reaches
    ``min_surplus`` (chi-squared, so 15 is far from chance).  Without such terms
    or examples of both classes, every document scores the share of toxic ones.
    """
    marked = labels.filter("toxic IN (0, 1) AND doc_id IS NOT NULL").select("doc_id", F.col("toxic").cast("double").alias("label"))
    share = min(1.0, most_rows / max(1, marked.count()))
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / float(1 << 30)
    # the sample is bounded, so every task can hold its ids
    sample = docs.select("doc_id", "text").join(F.broadcast(marked.filter(draw < share)), "doc_id")
    sample = materialize(with_text_columns(sample, "terms array<long>", _distinct_terms, ["label"]))
    rows, toxic = sample.agg(F.count("*"), F.coalesce(F.sum("label"), F.lit(0.0))).first()
    none = np.zeros(0)
    blank = ToxicityModel(none.astype(np.int64), float(np.log((toxic + 0.5) / (rows - toxic + 0.5))), none, none.reshape(0, 1))
    if toxic in (0, rows):
        return blank

    seen = sample.select("label", F.explode("terms").alias("term")).groupBy("term")
    seen = seen.agg(F.count("*").alias("n"), F.sum("label").alias("k")).filter(F.col("n") >= min_documents)
    rate = toxic / rows
    surplus = (F.col("k") - F.col("n") * rate) ** 2 / (F.col("n") * rate * (1 - rate) * (1.0 - F.col("n") / (rows + 1.0)))
    telling = seen.withColumn("surplus", surplus).filter(F.col("surplus") >= min_surplus)
    telling = telling.orderBy(F.desc("surplus"), "term").limit(most_terms).select("term").collect()
    terms = np.sort(np.array([r.term for r in telling], dtype=np.int64))
    if not len(terms):
        return blank
    places = {int(t): k for k, t in enumerate(terms)}

    @F.udf(VectorUDT())
    def features(found):
        return Vectors.sparse(len(places), {places[t]: 1.0 for t in found if t in places})

    # both classes weigh the same
    copies = F.when(F.col("label") == 1, F.lit(max(1, round((rows - toxic) / toxic)))).otherwise(1)
    points = sample.select("label", features("terms").alias("features"), F.explode(F.sequence(F.lit(1), copies)).alias("copy"))
    points = points.select("label", "features").repartition(4).cache()
    fitted = FMClassifier(factorSize=4, stepSize=0.1, maxIter=60, regParam=1e-4, seed=7).fit(points)
    points.unpersist()
    return ToxicityModel(terms, fitted.intercept, fitted.linear.toArray(), fitted.factors.toArray())


def score_toxicity(docs: DataFrame, model: ToxicityModel, threshold: float = 0.7) -> DataFrame:
    """``doc_id``, ``score`` (0 to 1) and ``predicted`` (1 from ``threshold`` on).

    Every row gives one row; a null or empty text gets the score of a text
    without any known term.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    scored = with_text_columns(docs, "score double", lambda texts: [pa.array(shared.value.scores(texts))])
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
