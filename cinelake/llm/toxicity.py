"""Toxicity scores from confirmed toxic examples and unlabelled text.

Only toxic rows are trusted as labelled; everything else is unlabelled and holds
toxic text too.  Non-negative positive-unlabelled learning corrects for that: with
``prior`` as the share of toxic text, the risk of calling clean text toxic is the
unlabelled risk less ``prior`` times the toxic one, and when overfitting drives
that difference below zero, the step is reversed.

The features are whole words, however short, and the beginnings of longer ones,
which catch inflected and lengthened forms.  Several numpy classifiers learn from separate samples of unlabelled text,
each in a task of its own, and their mean scores the whole corpus.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.llm.batches import row_and_text, text_slices, with_texts
from cinelake.llm.decontaminate import WORD_BYTES
from cinelake.llm.storage import documents
from cinelake.operators.joins import broadcast_if_bounded
from cinelake.sources.lake import read_table

PREFIX_BYTES = (4, 5)
THRESHOLD = 0.7
CLASSIFIERS = 4
# Examples per classifier: at most about this many toxic and this many unlabelled texts.
SAMPLE = 4_000
# Word features per classifier, those that tell most about toxic text.
MAX_FEATURES = 10_000
# How much more frequent a word feature must be in toxic text than elsewhere.
MIN_LIFT = 4.0


@dataclass(frozen=True)
class ToxicityModel:
    """Weights of words and word beginnings; ``score`` is a probability."""

    weights: dict[bytes, float]
    bias: float

    def score(self, text: bytes | None) -> float:
        logit = self.bias + sum(self.weights[f] for f in self.weights.keys() & word_features(text))
        return float(1 / (1 + np.exp(-np.clip(logit, -500, 500))))


def word_features(text: bytes | None) -> set[bytes]:
    """The distinct words of a text and the beginnings of the longer ones."""
    words = set((text or b"").translate(WORD_BYTES).split())
    return words | {w[:n] for n in PREFIX_BYTES for w in words if len(w) > n}


def fit_nnpu(
    rows: np.ndarray, features: np.ndarray, toxic: np.ndarray, size: int, prior: float, steps: int = 400, decay: float = 1e-3
) -> tuple[np.ndarray, float]:
    """Linear classifier by non-negative positive-unlabelled risk and Adam steps.

    ``rows`` and ``features`` list the set entries of a 0/1 matrix with one row per
    text and ``size`` columns; ``toxic`` marks the confirmed texts.
    """
    n_toxic, n_other = max(1, toxic.sum()), max(1, (~toxic).sum())
    weights, moment, speed = np.zeros(size + 1), np.zeros(size + 1), np.zeros(size + 1)
    for step in range(1, steps + 1):
        logit = weights[-1] + np.bincount(rows, weights[features], len(toxic))
        chance = 1 / (1 + np.exp(-logit))
        clean_loss = np.logaddexp(0, logit)
        clean_risk = clean_loss[~toxic].sum() / n_other - prior * clean_loss[toxic].sum() / n_toxic
        clean_slope = np.where(toxic, -prior * chance / n_toxic, chance / n_other)
        slope = -clean_slope if clean_risk < 0 else clean_slope + np.where(toxic, -prior * (1 - chance) / n_toxic, 0)
        gradient = np.append(np.bincount(features, slope[rows], size), slope.sum()) + decay * prior * np.append(weights[:-1], 0)
        moment = 0.9 * moment + 0.1 * gradient
        speed = 0.999 * speed + 0.001 * gradient**2
        weights -= 0.05 * (moment / (1 - 0.9**step)) / (np.sqrt(speed / (1 - 0.999**step)) + 1e-8)
    return weights[:-1], float(weights[-1])


def _trainer(prior: float, max_features: int) -> Callable[[pa.Table], pa.Table]:
    """Fit one classifier on one bounded sample."""

    def train(sample: pa.Table) -> pa.Table:
        order = np.argsort(sample.column("id_hash").to_numpy(), kind="stable")
        texts, toxic = sample.column("text"), sample.column("confirmed").to_numpy()[order]
        counts = {True: Counter(), False: Counter()}
        for i, label in zip(order, toxic):
            counts[bool(label)].update(word_features(texts[int(i)].as_py()))
        n_toxic, n_other = toxic.sum(), (~toxic).sum()
        lifted = []
        for feature, count in counts[True].items():
            # Less one standard error, so that chance finds in few examples don't count.
            rate, usual = (count - np.sqrt(count)) / (n_toxic + 1), (counts[False][feature] + 0.5) / (n_other + 1)
            if rate >= MIN_LIFT * usual:
                lifted.append((rate * np.log(rate / usual), feature))
        names = [f for _, f in sorted(lifted, reverse=True)[:max_features]]
        index = {f: i for i, f in enumerate(names)}
        entries = [(row, index[f]) for row, i in enumerate(order) for f in index.keys() & word_features(texts[int(i)].as_py())]
        rows, features = np.array(entries, np.int64).reshape(-1, 2).T
        weights, bias = fit_nnpu(rows, features, toxic, len(names), prior)
        return pa.table({"feature": pa.array([*names, None], pa.binary()), "weight": [*weights.tolist(), bias]})

    return train


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    classifiers: int = CLASSIFIERS,
    sample: int = SAMPLE,
    id_col: str = "doc_id",
    text_col: str = "text",
    max_features: int = MAX_FEATURES,
) -> ToxicityModel:
    """Learn from ``labels`` (id and ``toxic``) and the texts of ``docs``.

    Every classifier gets the same toxic texts, about ``sample`` at most, and as many
    unlabelled texts of its own, drawn by hash of the id from all documents.  It weighs
    ``max_features`` words and word beginnings at most.  The prior is the toxic share
    of the labels.  Repeated rows count as often as they occur.
    Null labels and texts are left out.  Without any toxic text, every score is 0.
    """
    known = labels.where(F.col("toxic").isNotNull() & F.col(id_col).isNotNull()).groupBy(id_col).agg(F.max("toxic").alias("toxic"))
    n_known, n_toxic = known.agg(F.count("*"), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    n_docs = docs.count()
    if not n_toxic or not n_docs:
        return ToxicityModel({}, -500.0)
    id_hash = F.xxhash64(id_col, F.lit("toxicity"))
    drawn = lambda rows, most: F.pmod(id_hash, F.lit(1 << 30)) < min(1.0, most / rows) * (1 << 30)
    confirmed = known.where((F.col("toxic") == 1) & drawn(n_toxic, sample)).select(id_col)
    texts = docs.where(F.col(text_col).isNotNull()).select(id_col, F.col(text_col).cast("binary").alias("text"))
    every = F.explode(F.array(*[F.lit(k) for k in range(classifiers)]))
    own = F.pmod(F.shiftright(id_hash, 32), F.lit(classifiers)).cast("int")
    example = ["text", id_hash.alias("id_hash")]
    toxic_texts = texts.join(broadcast_if_bounded(confirmed), id_col).select(
        F.lit(True).alias("confirmed"), *example, every.alias("classifier")
    )
    examples = toxic_texts.unionByName(
        texts.where(drawn(n_docs, classifiers * sample)).select(F.lit(False).alias("confirmed"), *example, own.alias("classifier"))
    )
    fitted = examples.groupBy("classifier").applyInArrow(_trainer(n_toxic / n_known, max_features), "feature binary, weight double")
    weights: Counter = Counter()
    for feature, weight in fitted.collect():
        weights[None if feature is None else bytes(feature)] += weight / classifiers
    bias = weights.pop(None, -500.0)
    return ToxicityModel(dict(weights), bias)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, keep: Sequence[str] | None = None, text_col: str = "text"
) -> DataFrame:
    """Score every whole text from 0 to 1.

    Returns one row per input row: ``row``, a struct of the ``keep`` columns (all by
    default), and ``score``.  Null and empty texts score as texts without words.
    """
    row, text, place = row_and_text(docs, keep, text_col)
    rows = docs.select(row, text)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(with_texts(batches, place)):
            scores = [model.score(text) for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(scores, pa.float64())], ["row", "score"])

    return rows.mapInArrow(score, rows.select("row").schema.add("score", "double"))


def is_held_out(id_col: str = "doc_id"):
    """Documents whose labels are kept for testing: a third, by checksum of the id."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % 3 == 1, F.lit(False))


def fit_on_tables(docs: DataFrame, spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train on the labelled table, leaving out the held-out documents."""
    return train_toxicity(docs.where(~is_held_out()), read_table(spark, data_dir, "labels").where(~is_held_out()))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's toxicity score, with the held-out third marked."""
    docs = documents(spark, data_dir)
    scored = score_toxicity(docs, fit_on_tables(docs, spark, data_dir), keep=["doc_id"]).select("row.doc_id", "score")
    return scored.select("doc_id", is_held_out().alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
