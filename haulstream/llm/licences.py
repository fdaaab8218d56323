"""Licence notices in documents: a trained paragraph classifier, confirmed by comparison with templates.

A logistic regression on the notices' words and pairs of words tells the licence families from each other, from
other statements of rights and from ordinary text, line by line. It learns from every line of the documents, and all
ordinary lines set how sure it must be. Neighbouring lines of one family are a paragraph. A family is named if a paragraph, with the lines around it, also has most
words of one of its notices; else it is ``unknown``. Only DataFrame operations and Spark's own estimators run here.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import CountVectorizerModel, NGram
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from haulstream.llm.tables import read_corpus
from haulstream.session import new_work_dir

#: Customary short notices of common licences, by SPDX identifier.
NOTICES = (
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance with the License."),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file."),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-NC-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "You can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, version 3."),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
)
UNKNOWN = "unknown"
#: Statements of rights that name none of these licences.
OTHER_NOTICES = (
    "All rights reserved.",
    "Copyright by the authors. All rights reserved.",
    "No part of this work may be reproduced without written permission.",
    "Use is subject to licence terms.",
    "Licensed under the European Union Public Licence.",
    "Distributed under a proprietary license.",
)


@dataclass(frozen=True)
class LicenceModel:
    families: list[str]
    terms: CountVectorizerModel
    classifier: LogisticRegressionModel
    least_probability: float


def _words(text: Column) -> Column:
    return F.array_remove(F.split(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " "), " "), "")


def _once(value: Column) -> Column:
    """The same value as a generated row, which keeps filters from repeating its computation."""
    return F.explode(F.array(value))


def _grams(paragraphs: DataFrame) -> DataFrame:
    """Add the words and pairs of neighbouring words as ``grams``."""
    paired = NGram(n=2, inputCol="words", outputCol="pairs").transform(paragraphs)
    return paired.withColumn("grams", F.concat("words", "pairs")).drop("pairs")


def _features(paragraphs: DataFrame, terms: CountVectorizerModel) -> DataFrame:
    """Add the presence of each of ``terms`` as ``features``."""
    return terms.transform(_grams(paragraphs)).drop("grams")


def _templates(spark: SparkSession, notices: tuple[tuple[str, str], ...], families: list[str]) -> DataFrame:
    listed = F.array(*[F.struct(F.lit(families.index(family) + 1).alias("label"), F.lit(text).alias("text")) for family, text in notices])
    return spark.range(1).select(F.inline(listed)).select("label", _words(F.col("text")).alias("words"))


def _likeness(words: Column, notice: Column) -> Column:
    """The share of a notice's different words that a paragraph has."""
    return F.size(F.array_intersect(notice, words)) / F.size(F.array_distinct(notice))


def lines_of(docs: DataFrame) -> DataFrame:
    """(doc_id, line, words, around) for each line with words; ``line`` counts all from 0, ``around`` has its neighbours' text, too."""
    lines = docs.select("doc_id", _once(F.split("text", "\n")).alias("lines"))
    line = F.transform("lines", lambda text, at: F.struct(
        text.alias("text"), F.concat_ws(" ", F.get("lines", at - 1), text, F.get("lines", at + 1)).alias("around")))
    found = lines.select("doc_id", F.posexplode(line).alias("line", "row"))
    return found.select("doc_id", "line", _once(_words(F.col("row.text"))).alias("words"), "row.around").where(F.size("words") > 0)


def _ordinary_lines(docs: DataFrame, notices: tuple[tuple[str, str], ...], templates: list[list[str]]) -> DataFrame:
    """The ``words`` of each line that has, with its neighbours, less than half the words of any notice; ``templates`` has these words."""
    known = sorted({word for words in templates for word in words})
    # who has half of a notice's words has one of any larger half; long words are rare, so few lines need the comparison
    telling = sorted({word for words in templates for word in sorted(set(words), key=lambda word: (-len(word), word))[:len(set(words)) // 2 + 1]})
    lines = docs.select(_once(F.transform(F.split("text", "\n"), _words)).alias("lines"))
    marked = lines.select("lines", _once(F.transform("lines", lambda words: F.filter(words, lambda word: word.isin(known)))).alias("marks"))
    nothing = F.array().cast("array<string>")
    around = lambda at: F.concat(*[F.coalesce(F.get("marks", at + step), nothing) for step in (-1, 0, 1)])
    found = marked.select(F.inline(F.transform("lines", lambda words, at: F.struct(words.alias("words"), around(at).alias("around")))))
    closest = F.greatest(*[_likeness(F.col("around"), _words(F.lit(text))) for _, text in notices])
    compared = F.exists("around", lambda word: word.isin(telling))
    return found.where((F.size("words") > 0) & F.when(compared, closest < 0.5).otherwise(True)).select("words")


def fit_licence_model(docs: DataFrame, notices: tuple[tuple[str, str], ...] = NOTICES) -> LicenceModel:
    """Learn from the notices, each also with one word missing, and from all ordinary lines of ``docs``.

    Only words and pairs of the notices count, so lines that share these are one weighted example, and a large
    corpus stays small to learn from. Fewer than one in a thousand of the ordinary lines may pass for a licence.
    Without documents only the notices are known.
    """
    spark = docs.sparkSession
    notices = (*notices, *((UNKNOWN, text) for text in OTHER_NOTICES))
    families = sorted({family for family, _ in notices})
    templates = _templates(spark, notices, families)
    dropped = templates.withColumn("gap", F.explode(F.sequence(F.lit(0), F.size("words")))).select(
        "label", F.filter("words", lambda word, at: at != F.col("gap") - 1).alias("words"))
    found = sorted(row[0] for row in _grams(dropped).select(F.explode("grams")).distinct().collect())  # a few hundred
    terms = CountVectorizerModel.from_vocabulary(found, inputCol="grams", outputCol="features").setBinary(True)
    # as a table the repeated values of the features take little room
    folder = new_work_dir(spark, "licence-lines")
    lines = _ordinary_lines(docs, notices, [row.words for row in templates.select("words").collect()])
    _features(lines, terms).groupBy("features").agg(F.count("*").cast("double").alias("weight")).write.parquet(folder)
    ordinary = spark.read.parquet(folder)
    # notices weigh as much as all ordinary text together
    balance = max(1.0, ordinary.agg(F.sum("weight")).first()[0] or 0.0) / max(1, dropped.count())
    training = ordinary.select(F.lit(0).alias("label"), "features", "weight").union(
        _features(dropped, terms).select("label", "features", F.lit(balance).alias("weight")))
    classifier = LogisticRegression(family="multinomial", regParam=1e-3, maxIter=40, weightCol="weight").fit(training)
    # rounded up, so that there are few different values to count
    unsure = F.ceil((1 - vector_to_array("probability")[0]) * 10_000) / 10_000
    passing = classifier.transform(ordinary).select(unsure.alias("licence"), F.col("weight").cast("long").alias("lines"))
    quantile = passing.agg(F.percentile("licence", 0.999, F.col("lines"))).first()[0] or 0.0
    return LicenceModel(families, terms, classifier, max(0.5, quantile))


def find_licences(docs: DataFrame, model: LicenceModel, notices: tuple[tuple[str, str], ...] = NOTICES, least_likeness: float = 0.7) -> DataFrame:
    """The paragraphs of ``docs`` (doc_id, text) that the model takes for a statement of rights.

    Columns: doc_id, paragraph (number of its first line, from 0), lines, family, probability, likeness (share of
    the words of the family's closest notice) and confirmed (``least_likeness`` or more). ``family`` is 'unknown'
    if no notice confirms it. Documents with null or empty text have no paragraphs, other columns are ignored,
    repeated rows are reported once, and no documents give no rows. Whole texts are searched, line by line.
    """
    scored = model.classifier.transform(_features(lines_of(docs), model.terms))
    scored = scored.select("doc_id", "line", "around", _once(vector_to_array("probability")).alias("chances")) \
        .where(1 - F.col("chances")[0] >= model.least_probability)
    best = F.array_max(F.slice("chances", 2, len(model.families)))
    family = F.element_at(F.array(*map(F.lit, model.families)), F.array_position(F.slice("chances", 2, len(model.families)), best).cast("int"))
    found = scored.select("doc_id", "line", family.alias("family"), best.alias("probability"), _once(_words(F.col("around"))).alias("around"))
    likeness = F.greatest(F.lit(0.0), F.lit(0.0), *[
        F.when(F.col("family") == name, _likeness(F.col("around"), _words(F.lit(text)))) for name, text in notices])
    judged = found.select("doc_id", "line", "family", "probability", likeness.alias("likeness")).distinct()
    # neighbouring lines of a family are equally far from their place among all its lines
    together = F.col("line") - F.row_number().over(Window.partitionBy("doc_id", "family").orderBy("line"))
    paragraphs = judged.withColumn("together", together).groupBy("doc_id", "family", "together").agg(
        F.min("line").alias("paragraph"), F.count("*").cast("int").alias("lines"), F.max("probability").alias("probability"),
        F.max("likeness").alias("likeness"))
    confirmed = F.col("likeness") >= least_likeness
    return paragraphs.select("doc_id", "paragraph", "lines", F.when(confirmed, F.col("family")).otherwise(UNKNOWN).alias("family"),
                             "probability", "likeness", confirmed.alias("confirmed"))


def document_licences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every statement of rights found in a document, with its licence family."""
    docs = read_corpus(spark, tables_dir, "documents").select("doc_id", "text")
    return find_licences(docs, fit_licence_model(docs))
