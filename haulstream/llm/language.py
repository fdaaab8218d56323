"""Language identification with a blended-spectrum string kernel.

Two texts are as alike as the share of byte n-grams (of several lengths) that both contain at all.
A sample of labelled texts serves as Nystroem landmarks, and one kernel ridge regression per language
is fitted against the rest.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from haulstream.llm.prints import LOWER, text_blocks
from haulstream.llm.sampling import labelled_sample
from haulstream.llm.tables import read_corpus

UNKNOWN = "und"
_BITS = 15
_LENGTHS = (1, 2, 3)
_ROWS = 128


@dataclass(frozen=True)
class LanguageModel:
    """One column of n-gram weights and one bias per language."""

    languages: list[str]
    weights: np.ndarray
    biases: np.ndarray


def presence(data: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """A row per text: which (hashed) n-grams of its lower-cased bytes it contains."""
    found = np.zeros((len(rows) - 1, 1 << _BITS), bool)
    data = LOWER[data].astype(np.uint32)
    row = np.repeat(np.arange(len(rows) - 1, dtype=np.int32), np.diff(rows))
    gram = np.zeros(len(data), np.uint32)
    for size in range(1, max(_LENGTHS) + 1):
        gram = gram[: len(data) - size + 1] * np.uint32(257) + data[size - 1:] + np.uint32(1)
        if size in _LENGTHS:
            whole = row[: len(gram)] == row[size - 1:]
            found[row[: len(gram)][whole], ((gram * np.uint32(2_654_435_761)) >> np.uint32(32 - _BITS))[whole]] = True
    return found


def _kernel_rows(found: np.ndarray) -> np.ndarray:
    """Scaled so that a product of two rows is the kernel, 1 for equal n-gram sets."""
    rows = found.astype(np.float32)
    return rows / np.sqrt(np.maximum(rows.sum(axis=1, keepdims=True), 1))


def _text_groups(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    for first, data, rows in text_blocks(column):
        for at in range(0, len(rows) - 1, _ROWS):
            part = rows[at: at + _ROWS + 1]
            yield first + at, data[part[0]: part[-1]], part - part[0]


def _packed_presence(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        packed = [np.packbits(row).tobytes() for _, data, rows in _text_groups(batch.column("text")) for row in presence(data, rows)]
        yield pa.RecordBatch.from_arrays([batch.column("lang"), pa.array(packed, pa.binary())], ["lang", "grams"])


def fit_language_model(labelled: DataFrame, rows_per_language: int = 400, landmarks_per_language: int = 100,
                       ridge: float = 1e-3) -> LanguageModel:
    """Fit on at most about ``rows_per_language`` rows of each language in ``labelled`` (doc_id, text, lang).

    Rows with null text, language or doc_id teach nothing. Without rows the model knows no language.
    """
    labelled = labelled.select("doc_id", "text", "lang").where("text is not null")
    sample = labelled.join(labelled_sample(labelled, "lang", "doc_id", rows_per_language), ["doc_id", "lang"], "left_semi").select("text", "lang")
    sample = sample.mapInArrow(_packed_presence, "lang string, grams binary").toPandas().sort_values(["lang", "grams"])
    languages = sorted(set(sample["lang"]))
    if not languages:
        return LanguageModel([], np.zeros((1 << _BITS, 0), np.float32), np.zeros(0))
    packed = np.frombuffer(b"".join(sample["grams"]), np.uint8).reshape(len(sample), -1)
    of = lambda rows: _kernel_rows(np.unpackbits(rows, axis=1))
    # rows are in order of language: every so manieth row gives each language its landmarks
    within = sample.groupby("lang").cumcount().to_numpy()
    marks = of(packed[within < landmarks_per_language])
    values, vectors = np.linalg.eigh((marks @ marks.T).astype(np.float64))
    useful = values > 1e-6 * values[-1]
    whiten = vectors[:, useful] / np.sqrt(values[useful])
    features = np.concatenate([of(packed[at: at + 256]) @ marks.T for at in range(0, len(packed), 256)]) @ whiten
    targets = np.where(sample["lang"].to_numpy()[:, None] == np.array(languages, object), 1.0, -1.0)
    # every language counts alike, however many rows it has
    importance = 1 / sample.groupby("lang")["lang"].transform("size").to_numpy(float)[:, None]
    importance /= importance.sum()
    centre, level = (features * importance).sum(axis=0), (targets * importance).sum(axis=0)
    centred = features - centre
    solved = np.linalg.solve(centred.T @ (centred * importance) + ridge * np.eye(features.shape[1]),
                             centred.T @ ((targets - level) * importance))
    # the kernel is linear in the scaled n-gram rows, so landmarks and ridge weights fold into one matrix
    return LanguageModel(languages, (marks.T @ (whiten @ solved)).astype(np.float32), level - centre @ solved)


def has_letter(data: np.ndarray) -> bool:
    """Whether UTF-8 bytes hold a letter of any script."""
    lower = LOWER[data]
    return bool(((lower >= 97) & (lower <= 122)).any()) or (
        bool((data >= 128).any()) and any(c.isalpha() for c in data.tobytes().decode("utf-8", "replace")))


def predict_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` with lang_pred and score (0 to 1); all its columns stay, but for earlier ones of these two names.

    Null text, text without a letter (empty text too) and, for a model that knows no language, every
    text are ``und`` with score 0. Equal scores go to the first language in code-point order.
    """
    docs = docs.drop("lang_pred", "score")
    schema = StructType([*docs.schema.fields, StructField("lang_pred", StringType()), StructField("score", DoubleType())])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            languages, scores = [], []
            for _, data, rows in _text_groups(batch.column("text")):
                got = _kernel_rows(presence(data, rows)) @ model.weights + model.biases
                for row, values in enumerate(got):
                    known = len(values) and has_letter(data[rows[row]: rows[row + 1]])
                    best = int(values.argmax()) if known else 0
                    languages.append(model.languages[best] if known else UNKNOWN)
                    scores.append(min(1.0, max(0.0, (float(values[best]) + 1) / 2)) if known else 0.0)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(languages, pa.string()), pa.array(scores, pa.float64())],
                                             [*batch.schema.names, "lang_pred", "score"])

    return docs.mapInArrow(score, schema)


#: Binary digits of a text's length: 1 for one character, 11 for 1,024 to 2,047.
_DIGITS = "length(bin(length(text)))"


#: Prose in no language: each letter stands for another, so words are as long and repeat as often as before.
_CIPHER = "abcdefghijklmnopqrstuvwxyz", "qzxjkvwfbpghymcudlnrtsoeai"


def least_known_scores(held_out: DataFrame, model: LanguageModel) -> list[float]:
    """The score below which a text is in no language of ``model``, from all texts (doc_id, text, lang) it has not learned from.

    One score for each number of binary digits of a text's length, from 1 to 32, since the shorter a text is, the less
    it tells. Below it are at most one in a thousand of the texts of about that length, and only where the same texts
    with their letters exchanged score, too. All are 0 if there are no texts.
    """
    texts = held_out.select("text").where(F.col("text").rlike(r"\p{L}") & F.col("lang").isin(model.languages) & F.col("doc_id").isNotNull())
    junk = texts.select(F.translate(F.lower("text"), *_CIPHER).alias("text"), F.lit(False).alias("known"))
    scored = predict_language(texts.withColumn("known", F.lit(True)).union(junk), model)
    # scores are counted in steps of 1/10,000, so that what comes back stays small however many texts there are
    steps = scored.groupBy(F.expr(_DIGITS).alias("digits"), "known", F.floor(F.col("score") * 10_000).alias("step")).agg(
        F.count("*").alias("texts"), F.min("score").alias("lowest"), F.max("score").alias("highest")).toPandas().sort_values("step")
    least = []
    for digits in range(1, 33):
        alike = steps[steps["digits"] == digits]
        known, junk = alike[alike["known"]], alike[~alike["known"]]
        if known.empty:
            least.append(0.0 if not least else least[-1])
        else:
            below = known["texts"].cumsum()
            rare = known.loc[below > (below.iloc[-1] - 1) // 1000, "lowest"].iloc[0]
            least.append(float(min(rare, junk["highest"].max())))
    return least


def keep_known_languages(docs: DataFrame) -> DataFrame:
    """``docs`` (doc_id, text, lang and others) without texts in none of the languages that ``lang`` names.

    A fifth of the documents, by doc_id, is held out from learning and tells how well a text must score.
    Null texts and those without a letter go, too. If no language can be learned, only they do. Columns stay as
    they are, whatever they are called; repeated rows are judged alike; no documents give no rows.
    """
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = fit_language_model(docs.where(~held_out))
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    least = F.array(*map(F.lit, least_known_scores(docs.where(held_out), model)))
    known = predict_language(docs.select("text", F.struct(*docs.columns).alias("row")), model)
    return known.where((F.col("lang_pred") != UNKNOWN) & (F.col("score") >= F.element_at(least, F.expr(_DIGITS)))).select("row.*")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document; a fifth of the documents, by doc_id, is held out from learning."""
    docs = read_corpus(spark, tables_dir, "documents").select(
        "doc_id", "text", "lang", (F.crc32(F.col("doc_id").cast("string")) % 5 == 0).alias("held_out"))
    model = fit_language_model(docs.where("not held_out"))
    return predict_language(docs.select("doc_id", "text", F.coalesce("held_out", F.lit(False)).alias("held_out")), model).drop("text")
