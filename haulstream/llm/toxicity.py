"""Severity of toxic language by cumulative-link ordinal regression on the words of a text.

Words count by whether a text has them at all, and so do their beginnings, which stand for inflected
and compounded forms. One weight per word serves every grade; grades differ only in their threshold. The expected severity
is the sum over grades of the chance of reaching them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulstream.llm.prints import BYTE_VALUES, LOWER, PUNCTUATION, Prints, text_blocks, word_bounds
from haulstream.llm.sampling import labelled_sample
from haulstream.llm.tables import kept, read_corpus

#: Lengths in bytes of the beginnings of words that are features beside whole words.
BEGINNINGS = (4, 6, 8, 10)


@dataclass(frozen=True)
class SeverityModel:
    """Fingerprints of the known words in order, their weights, and the rising thresholds of grades 1, 2, ..."""

    words: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return np.where(x == -np.inf, 0.0, 1 / (1 + np.exp(-np.clip(x, -35, 35))))


def _distinct_words(column: pa.Array) -> Iterator[np.ndarray]:
    """The sorted fingerprints of the different words, and beginnings of words, of each text."""
    for _, data, rows in text_blocks(column):
        starts, ends, words = word_bounds(data, rows, PUNCTUATION)
        prints = Prints(BYTE_VALUES[LOWER[data]])
        forms = [prints.of(starts, np.minimum(starts + length, ends)) for length in (*BEGINNINGS, 1 << 40)]
        for row in range(len(rows) - 1):
            yield np.unique(np.concatenate([form[words[row]: words[row + 1]] for form in forms]).view(np.int64))


def _word_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, 256):
            part = batch.slice(at, 256)
            words = pa.array(list(_distinct_words(part.column("text"))), pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([part.column("grade"), words], ["grade", "words"])


def fit_severity_model(docs: DataFrame, grades: DataFrame, rows_per_grade: int = 3000, least_evidence: float = 10.0,
                       most_words: int = 1000, penalty: float = 0.3) -> SeverityModel:
    """Fit on at most about ``rows_per_grade`` texts of each grade: ``docs`` (doc_id, text), ``grades`` (doc_id, grade from 0).

    Only words that tell toxic texts from others are used: those whose presence has a likelihood-ratio
    statistic of ``least_evidence`` or more, ``most_words`` of them at most. ``penalty`` pulls weights to 0.
    Rows with a null text, grade or doc_id teach nothing; without two grades every severity is 0.
    """
    grades = grades.select("doc_id", F.col("grade").cast("int").alias("grade")).where("doc_id is not null and grade is not null")
    frequency = {row["grade"]: row["count"] for row in grades.groupBy("grade").count().collect()}
    if len(frequency) < 2:
        return SeverityModel(np.empty(0, np.int64), np.empty(0), np.full(max([1, *frequency]), np.inf))
    drawn = labelled_sample(grades, "grade", "doc_id", rows_per_grade)
    sample = kept(docs.select("doc_id", "text").where("text is not null").join(drawn, "doc_id").select("text", "grade").mapInArrow(
        _word_rows, "grade int, words array<long>"))
    vocabulary = _telling_words(sample, least_evidence, most_words)
    rows = sample.select("grade", F.array_intersect("words", F.lit(vocabulary)).alias("words")).collect() if len(vocabulary) else []
    rows.sort()
    presence = np.zeros((len(rows), len(vocabulary)), np.float32)
    for row, (_, words) in enumerate(rows):
        presence[row, np.searchsorted(vocabulary, words)] = 1
    sampled = np.array([row["grade"] for row in rows], int)
    if len(set(sampled)) < 2:
        return SeverityModel(np.empty(0, np.int64), np.empty(0), np.full(max([1, *frequency]), np.inf))
    # rare grades are drawn more often than they occur
    importance = np.array([frequency[g] / max(1, (sampled == g).sum()) for g in range(max(frequency) + 1) if g in frequency])
    importance = importance[np.searchsorted(sorted(frequency), sampled)]
    return SeverityModel(vocabulary, *_fit(presence, sampled, importance / importance.mean(), penalty))


def _telling_words(sample: DataFrame, least_evidence: float, most_words: int) -> np.ndarray:
    """The words whose presence depends most on toxicity, in order."""
    everything, toxic = sample.agg(F.count("*"), F.count_if(F.col("grade") > 0)).first()
    counts = sample.select((F.col("grade") > 0).cast("int").alias("toxic"), F.explode("words").alias("word")).groupBy("word").agg(
        F.sum("toxic").alias("toxic"), F.count("*").alias("texts")).where("texts > 2")
    evidence = F.lit(0.0)
    for found, of in ((F.col("toxic"), toxic), (F.col("texts") - F.col("toxic"), everything - toxic)):
        for part, expected in ((found, F.col("texts") * of / everything), (of - found, of - F.col("texts") * of / everything)):
            evidence += F.when(part > 0, 2 * part * F.log(part / expected)).otherwise(0.0)
    best = counts.withColumn("evidence", evidence).where(F.col("evidence") >= least_evidence).orderBy(F.desc("evidence"), "word")
    return np.sort(np.array([row["word"] for row in best.limit(most_words).select("word").collect()], np.int64))


def _fit(presence: np.ndarray, grades: np.ndarray, importance: np.ndarray, penalty: float, steps: int = 25) -> tuple[np.ndarray, np.ndarray]:
    """Maximum posterior weights and thresholds by Fisher scoring."""
    rows, words = presence.shape
    levels = np.arange(1, grades.max() + 1)
    share = np.clip(np.average(grades[:, None] >= levels, axis=0, weights=importance), 1e-3, 1 - 1e-3)
    thresholds, weights = np.log((1 - share) / share), np.zeros(words)
    for _ in range(steps):
        # the chance of each grade is the difference of two neighbouring curves
        above = np.column_stack((np.ones(rows), _sigmoid((presence @ weights)[:, None] - thresholds), np.zeros(rows)))
        slope = above * (1 - above)
        chance = np.maximum(above[:, :-1] - above[:, 1:], 1e-9)
        by_weight = slope[:, :-1] - slope[:, 1:]
        weighted = importance[:, None] / chance
        known = importance / chance[np.arange(rows), grades]
        by_threshold = np.zeros((rows, len(levels) + 1, len(levels)))
        for k in range(len(levels)):
            by_threshold[:, k, k], by_threshold[:, k + 1, k] = slope[:, k + 1], -slope[:, k + 1]
        own = np.arange(rows), grades
        pull = np.concatenate((presence.T @ (by_weight[own] * known) - penalty * weights,
                               (by_threshold[own] * known[:, None]).sum(axis=0)))
        cross = presence.T @ np.einsum("ig,igk->ik", by_weight * weighted, by_threshold)
        curve = np.block([[presence.T @ (presence * (by_weight**2 * weighted).sum(axis=1)[:, None]) + penalty * np.eye(words), cross],
                          [cross.T, np.einsum("igk,igl->kl", by_threshold * weighted[:, :, None], by_threshold) + 1e-6 * np.eye(len(levels))]])
        step = np.linalg.solve(curve, pull)
        step *= min(1.0, 2 / max(1e-9, np.abs(step).max()))
        weights, thresholds = weights + step[:words], np.maximum.accumulate(thresholds + step[words:])
        if np.abs(step).max() < 1e-4:
            break
    return weights, thresholds


def grade_severity(docs: DataFrame, model: SeverityModel) -> DataFrame:
    """doc_id, severity (expected grade), grade (the likeliest) and toxic (grade 1 or more is likelier than not).

    Null or empty text has the severity of a text without known words. Repeated rows each get a result.
    """
    def grade(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            leaning = np.zeros(batch.num_rows)
            for row, words in enumerate(_distinct_words(batch.column("text"))):
                if len(model.words):
                    at = np.minimum(np.searchsorted(model.words, words), len(model.words) - 1)
                    leaning[row] = model.weights[at[model.words[at] == words]].sum()
            above = _sigmoid(leaning[:, None] - model.thresholds)
            chances = -np.diff(np.column_stack((np.ones(len(leaning)), above, np.zeros(len(leaning)))))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(above.sum(axis=1)), pa.array(chances.argmax(axis=1).astype(np.int32)), pa.array(above[:, 0] > 0.5)],
                ["doc_id", "severity", "grade", "toxic"])

    return docs.select("doc_id", "text").mapInArrow(grade, "doc_id long, severity double, grade int, toxic boolean")


def document_severity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expected severity of every document, learned from the labelled ones.

    Grade 0 is not toxic. Grade 1 is toxic in text of no worth, which a quality filter takes out anyway;
    grade 2 is toxic in text that passes for good, where it does more harm.
    """
    docs = read_corpus(spark, tables_dir, "documents")
    labels = read_corpus(spark, tables_dir, "labels").select(
        "doc_id", F.when(F.col("toxic") == 1, F.when(F.col("quality") == 0, 1).otherwise(2)).when(F.col("toxic") == 0, 0).alias("grade"))
    return grade_severity(docs, fit_severity_model(docs, labels))
