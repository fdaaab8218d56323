"""Corpus operators on small tables made up for the test: brute force, round trips and odd rows."""

import hashlib
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from haulstream.llm import decontamination, language, licences, mixing, nearcopies, neighbours, toxicity, warc
from haulstream.llm.components import connected
from haulstream.session import new_work_dir

DOCS = "doc_id long, text string, lang string, source string, digest string"


def words(seed: int, count: int, letters: str = "abcdefghij") -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choices(letters, k=draw.randint(2, 7))) for _ in range(count))


def test_near_copies_share_a_class(spark):
    base = words(1, 200).split()
    near = [" ".join(base[:k * 20] + ["changed"] + base[k * 20 + 1:]) for k in range(9)]
    texts = [" ".join(base), *near, words(2, 200), "Two words", "two WORDS!", "", "", None, None]
    docs = spark.createDataFrame([(k, text, None, None, "clash") for k, text in enumerate(texts)], DOCS)
    classes = {row.doc_id: row.class_id for row in nearcopies.near_copy_classes(docs).collect()}
    assert classes == {**dict.fromkeys(range(10), 0), 10: 10, 11: 11, 12: 11, 13: 13, 14: 13, 15: 15, 16: 16}
    kept = nearcopies.drop_near_copies(docs.union(docs.where("doc_id = 0")))
    assert kept.columns == docs.columns
    assert sorted(row.doc_id for row in kept.collect()) == [0, 10, 11, 13, 15, 16]
    assert nearcopies.near_copy_classes(docs.limit(0)).count() == 0


def test_repeats_in_one_copy_hide_no_near_copy(spark):
    texts = []
    for k in range(150):
        base = words(1000 + k, 200).split()
        changed = [word if at not in (50, 100, 150) else "changed" for at, word in enumerate(base)]
        texts += [" ".join(base), " ".join(changed[:40] * 20 + changed[40:])]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    classes = {row.doc_id: row.class_id for row in nearcopies.near_copy_classes(docs).collect()}
    assert [k for k in range(0, 300, 2) if classes[k + 1] != k] == []


def test_components_of_a_long_path(spark):
    links = spark.createDataFrame([(f"{k:03d}", f"{k + 1:03d}") for k in range(40)] + [("x", "y"), ("y", "x"), ("z", "z")], "a string, b string")
    roots = {row.node: row.root for row in connected(links).collect()}
    assert roots == {**{f"{k:03d}": "000" for k in range(41)}, "x": "x", "y": "x"}


def test_leaks_survive_substitutions(spark):
    item = words(5, 40).split()
    changed = [word if k % 11 else "other" for k, word in enumerate(item)]
    texts = [words(6, 30) + " " + " ".join(item) + ".", " ".join(changed).upper(), words(7, 80), " ".join(item[:8]), "", None]
    docs = spark.createDataFrame([(k, text, None, None, None) for k, text in enumerate(texts)], DOCS)
    benchmark = spark.createDataFrame([(9, " ".join(item)), (8, "too short"), (7, None), (6, "")], "item_id long, text string")
    found = {(row.doc_id, row.item_id): row.equal_words for row in decontamination.find_leaks(docs, benchmark).collect()}
    assert found == {(0, 9): 40, (1, 9): 36}
    assert found == {(row.doc_id, row.item_id): row.equal_words for row in decontamination.find_leaks(docs, benchmark, bytes_at_once=100).collect()}
    assert sorted(row.doc_id for row in decontamination.drop_leaks(docs, benchmark).collect()) == [2, 3, 4, 5]
    assert decontamination.drop_leaks(docs, benchmark.limit(0)).count() == 6


def equal_words_in_best_stretch(equal: list) -> int:
    """By trying every stretch: +1 for an equal word, -2 for another; of equal gains the first to end, then the shortest."""
    gain = lambda start, end: sum(1 if same else -2 for same in equal[start:end])
    start, end = max(((a, b) for b in range(len(equal) + 1) for a in range(b + 1)), key=lambda s: (gain(*s), -s[1], s[0]))
    return sum(equal[start:end])


def test_repetitive_texts_take_bounded_work(spark):
    item = "again " * 1000
    texts = ["again " * 100_000, "again and " * 5000, "again " * 9 + words(1, 50), words(2, 40) + " again" * 30]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, item), (2, "again and " * 20)], "item_id long, text string")
    found = {(row.doc_id, row.item_id): (row.words, row.equal_words) for row in decontamination.find_leaks(docs, benchmark).collect()}
    assert found == {(0, 1): (1000, 1000), (1, 2): (40, 40), (3, 1): (30, 30)}


def test_no_pattern_of_substitutions_hides_a_leak(spark):
    item, draw = words(11, 20).split(), random.Random(3)
    equal = [[k < 10 for k in range(20)], *([draw.random() > 0.25 for _ in item] for _ in range(600))]
    texts = [" ".join(word if same else "other" for word, same in zip(item, row, strict=True)) for row in equal]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, " ".join(item))], "item_id long, text string")
    sizes = [equal_words_in_best_stretch(row) for row in equal]
    found = {row.doc_id for row in decontamination.find_leaks(docs, benchmark).collect()}
    expected = {k for k, size in enumerate(sizes) if size >= 10}
    assert (len(expected - found), len(found - expected), 0 in found) == (0, 0, True), len(expected)


def test_neighbours_equal_brute_force(spark):
    draw = np.random.default_rng(2)
    vectors = draw.normal(size=(300, 10)).round(2)
    vectors[100:140] = vectors[0]  # ties
    rows = [(k, vector.tolist()) for k, vector in enumerate(vectors)]
    odd = [(50_000, None), (50_050, [1.0, None]), (50_100, [float("nan")] * 10), (50_150, []), (None, [1.0] * 10), (50_200, [1.0, 2.0])]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    whole = np.floor(256 * vectors).astype(np.int64)
    expected = []
    for query in range(0, 300, 50):
        scores = whole @ whole[query]
        order = [k for k in np.lexsort((np.arange(300), -scores)) if k != query][:5]
        expected += [(query, rank + 1, int(k), int(scores[k])) for rank, k in enumerate(order)]
    assert sorted(map(tuple, neighbours.top_neighbours(table).collect())) == expected
    assert neighbours.top_neighbours(table.limit(0)).count() == 0
    plan = neighbours.top_neighbours(table)._jdf.queryExecution().executedPlan().toString()
    assert "Join" not in plan  # would copy the candidates for each block of queries


@pytest.mark.parametrize("scale", [256.0, 2.0**29])  # sums within and beyond what floats hold exactly
def test_neighbours_of_repeated_and_opposite_vectors(spark, scale):
    draw = np.random.default_rng(5)
    vectors = draw.normal(size=(1200, 6)).round(3)
    vectors[600:] = np.where(draw.random((600, 1)) < 0.5, -1, 1) * vectors[:600]
    ids = [k // 2 for k in range(1200)]  # each id comes twice
    table = spark.createDataFrame([(k, vector.tolist()) for k, vector in zip(ids, vectors, strict=True)], "vec_id long, embedding array<double>")
    whole = [[int(x) for x in row] for row in np.floor(scale * vectors)]
    expected = []
    for query in (row for row in range(1200) if ids[row] % 50 == 0):
        scores = sorted((-sum(a * b for a, b in zip(whole[query], whole[row], strict=True)), ids[row]) for row in range(1200) if row != query)
        expected += [(ids[query], rank, other, -score) for rank, (score, other) in enumerate(scores[:5], start=1)]
    assert sorted(map(tuple, neighbours.top_neighbours(table, scale=scale).collect())) == sorted(expected)


def test_few_products_are_ranked(monkeypatch):
    ranked, take = [], neighbours._Best._take
    monkeypatch.setattr(neighbours._Best, "_take", lambda self, query, *rest: (ranked.append(len(query)), take(self, query, *rest)))
    vectors = np.random.default_rng(1).integers(-100, 100, (8020, 64))  # bounds rule out next to nothing here
    best = neighbours._Best(np.arange(20).tobytes(), np.arange(20).tobytes(), vectors[:20].tobytes(), 5)
    for first in range(20, 8020, 1000):
        block = vectors[first: first + 1000]
        best.meet(first, np.arange(first, first + 1000), block, [neighbours._statistics(block, segments) for segments in neighbours.SEGMENTS])
    assert sum(ranked) < 20 * 8000 / 4
    scores = vectors[:20] @ vectors[20:].T
    assert sorted(best.found[:, 1]) == sorted(np.sort(scores, axis=1)[:, -5:].ravel())


def test_mix_meets_targets(spark):
    rows = [(k, words(k, 1 + k % 40), None, ["a", "b", "B", None][k % 7 % 4], None) for k in range(400)]
    rows += [(1, None, None, "a", None), (2, "", None, "tiny", None), (3, "one", None, "tiny", None), (3, "one", None, "tiny", None)]
    docs = spark.createDataFrame(rows, DOCS)
    result = mixing.mix_totals(docs).toPandas()
    assert len(result) == len(rows)
    assert (result["taken"] <= 3 * result["size"]).all()
    sources = result.groupby("source", dropna=False).agg(size=("size", "sum"), stated=("source_size", "first"), target=("target", "first"), taken=("taken", "sum"))
    assert (sources["size"] == sources["stated"]).all()
    assert sources["target"].sum() == pytest.approx(result["size"].sum())
    assert (sources["target"] <= 3 * sources["size"] + 1e-6).all()
    assert (sources["taken"] - sources["target"]).abs().max() < 1
    again = mixing.mix_totals(docs.repartition(5)).toPandas()
    order = ["doc_id", "size", "source", "taken"]
    assert result.sort_values(order)[order].to_csv(index=False) == again.sort_values(order)[order].to_csv(index=False)
    assert mixing.mix_totals(docs.limit(0)).count() == 0


def test_smallest_source_has_a_slot(spark):
    docs = spark.createDataFrame([(k, words(k, 200), None, "large", None) for k in range(100)] + [(900, "one", None, "tiny", None)], DOCS)
    placed = mixing.mix_sources(docs).toPandas()
    assert (placed["slot"].isna() == (placed["words"] == 0)).all()
    tiny = placed[placed["source"] == "tiny"]
    assert tiny["words"].sum() == 3 and tiny["slot"].nunique() == 1
    assert not set(tiny["slot"]) & set(placed[placed["source"] == "large"]["slot"])


def test_long_payload_round_trip(spark):
    payload = "<p>é\U0001f600\r\n\r\n" * 2_000_000
    path = new_work_dir(spark, "warc-long")
    warc.write_archives(warc.archive_records(spark.createDataFrame([(1, "http://a/", payload)], "page_id long, url string, html string")), path)
    chunks = warc.read_archives(spark, path).toPandas()
    last = chunks[chunks["last"]]
    assert len(last) == 1 and last["intact"].all() and chunks["chunk_bytes"].max() <= 4 * 65_536
    assert last["payload_digest"].item() == hashlib.sha256(payload.encode()).hexdigest()


def test_archives_round_trip(spark):
    payloads = ["", None, "short", "short", "x" * 100, "x" * 100, "WARC/1.1\r\n\r\n" * 30, "é\r\n" * 5000 + "\r\n\r\n", "\n", "x" * 100]
    pages = spark.createDataFrame([(None if k == 9 else 20 - k, f"http://a/{k}\r\nX: y" if k else None, html) for k, html in enumerate(payloads)],
                                  "page_id long, url string, html string")
    path = new_work_dir(spark, "warc-test")
    warc.write_archives(warc.archive_records(pages), path, chunk_chars=1000)
    chunks = warc.read_archives(spark, path).toPandas()
    last = chunks[chunks["last"]].sort_values("page_id")
    assert len(last) == len(payloads) and last["intact"].all()
    for row in last.dropna(subset=["page_id"]).itertuples():
        payload = (payloads[20 - int(row.page_id)] or "").encode()
        assert (row.payload_bytes, row.payload_digest) == (len(payload), hashlib.sha256(payload).hexdigest())
    assert {(int(r.page_id), int(r.refers_to)) for r in last[last["record_type"] == "revisit"].dropna(subset=["page_id"]).itertuples()} == {(16, 15)}
    assert chunks["chunk_bytes"].max() <= 2000 + 200


def test_languages_of_held_out_texts(spark):
    letters = {"aa": "abcde", "bb": "defgh", "cc": "éßxyz"}
    rows = [(k, words(k, 30, letters[lang]), lang, None, None) for k in range(120) for lang in [list(letters)[k % 3]]]
    odd = [(900, None, "aa", None, None), (901, "", "bb", None, None), (902, "12 !?", None, None, None), (None, "abc", None, None, None)]
    docs = spark.createDataFrame(rows + odd, DOCS)
    model = language.fit_language_model(docs.where("doc_id % 5 <> 0"))
    got = {row.doc_id: row for row in language.predict_language(docs, model).collect()}
    assert all(got[k].lang_pred == lang and 0 <= got[k].score <= 1 for k, _, lang, *_ in rows)
    assert [got[k].lang_pred for k in (900, 901, 902)] == ["und"] * 3
    untaught = language.fit_language_model(docs.limit(0))
    assert {row.lang_pred for row in language.predict_language(docs, untaught).collect()} == {"und"}


def test_only_texts_in_known_languages_stay(spark):
    letters = {"aa": "abcde", "bb": "defgh"}
    rows = [(k, words(k, 30, letters[lang]), lang, None, None) for k in range(200) for lang in [list(letters)[k % 2]]]
    # made-up junk: letters that no language of the corpus has, and no letters at all
    junk = [(900 + k, words(k, 30, "qvwxyz"), None, None, None) for k in range(10)] + [(950, "12 !?", None, None, None), (951, None, None, None, None)]
    docs = spark.createDataFrame(rows + junk, DOCS)
    stay = {row.doc_id for row in language.keep_known_languages(docs).collect()}
    assert not stay & {k for k, *_ in junk} and len(stay) >= 195
    clashing = docs.withColumns({"score": F.lit("mine"), "lang_pred": F.lit(1), "a b": F.col("doc_id")})
    kept = language.keep_known_languages(clashing)
    assert kept.columns == clashing.columns and kept.where("score = 'mine' and lang_pred = 1").count() == len(stay)
    unlabelled = language.keep_known_languages(docs.withColumn("lang", F.lit(None).cast("string")))
    assert unlabelled.columns == docs.columns and unlabelled.count() == 210


def test_severity_of_held_out_texts(spark):
    insults = ["scoundrel", "blockhead"]  # stand-ins for abusive words
    rows = [(k, words(k, 30) + (" " + insults[k % 2] if k % 4 == 0 else "") + (" " + insults[1] if k % 8 == 0 else ""), None, None, None) for k in range(400)]
    docs = spark.createDataFrame([*rows, (900, None, None, None, None), (901, "", None, None, None)], DOCS)
    grades = docs.where("doc_id % 5 <> 0 and doc_id < 900").select("doc_id", F.expr("case when doc_id % 8 = 0 then 2 when doc_id % 4 = 0 then 1 else 0 end").alias("grade"))
    model = toxicity.fit_severity_model(docs, grades)
    assert (np.diff(model.thresholds) >= 0).all()
    got = {row.doc_id: row for row in toxicity.grade_severity(docs, model).collect()}
    assert all(got[k].toxic == (k % 4 == 0) for k in range(400))
    assert not got[900].toxic and not got[901].toxic
    assert toxicity.grade_severity(docs, toxicity.fit_severity_model(docs, grades.limit(0))).where("severity <> 0").count() == 0


def test_severity_of_inflected_words(spark):
    # made-up stems of abusive words, short and long, each time with another ending
    stems = ["grobi", "schurkel"]
    rows = [(k, words(k, 30) + (f" {stems[k % 8 // 4]}{words(k, 1)} {stems[1]}{words(k + 1, 1)}" if k % 4 == 0 else ""), None, None, None) for k in range(600)]
    docs = spark.createDataFrame(rows, DOCS)
    grades = docs.where("doc_id % 5 <> 0").select("doc_id", F.expr("case when doc_id % 12 = 0 then 1 when doc_id % 4 = 0 then 2 else 0 end").alias("grade"))
    held_out = toxicity.grade_severity(docs, toxicity.fit_severity_model(docs, grades)).where("doc_id % 5 = 0").collect()
    assert all(row.toxic == (row.doc_id % 4 == 0) for row in held_out)


def test_least_scores_come_from_all_texts(spark):
    rows = [(k, words(k, 6) if k % 2 else " ".join(w[::-1] for w in words(k, 6).split()), "ab"[k % 2]) for k in range(9000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.fit_language_model(docs.where("doc_id < 400"))
    least = language.least_known_scores(docs, model)
    both = [docs, docs.withColumn("text", F.translate(F.lower("text"), *language._CIPHER))]
    known, junk = ([(len(bin(len(r["text"]))) - 2, r["score"]) for r in language.predict_language(d, model).collect()] for d in both)
    for digits in {d for d, _ in known}:
        scores = sorted(s for d, s in known if d == digits)
        want = min(scores[(len(scores) - 1) // 1000], max(s for d, s in junk if d == digits))
        assert want - 1e-4 <= least[digits - 1] <= want


def test_licences_are_told_apart(spark):
    ordinary = [(k, "\n".join(words(100 * k + j, 12) for j in range(4)), None, None, None) for k in range(60)]
    notices = {100: ("MIT", "Released under the MIT License."), 101: ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3.")}
    rows = ordinary + [(k, words(k, 20) + "\n" + text, None, None, None) for k, (_, text) in notices.items()] + [(200, None, None, None, None), (201, "", None, None, None)]
    docs = spark.createDataFrame(rows, DOCS)
    found = licences.find_licences(docs, licences.fit_licence_model(docs)).where("confirmed").collect()
    assert {(row.doc_id, row.paragraph, row.family) for row in found} == {(k, 1, family) for k, (family, _) in notices.items()}


def test_wrapped_and_unknown_licences(spark):
    ordinary = [(k, "\n".join(words(100 * k + j, 12) for j in range(4)), None, None, None) for k in range(60)]
    mit = ("Permission is hereby granted, free of charge, to any person obtaining a copy\nof this software and associated documentation "
           "files (the \"Software\"), to deal\nin the Software without restriction")
    gpl = ("This program is free software: you can redistribute it and/or modify\nit under the terms of the GNU General Public License as "
           "published by\nthe Free Software Foundation, either version 3 of the License, or")
    texts = {100: mit, 101: gpl, 102: "All rights reserved.", 103: "Licensed under the EUPL, the European Union Public Licence."}
    docs = spark.createDataFrame(ordinary + [(k, f"{words(k, 20)}\n{text}\n{words(k + 9, 20)}", None, None, None) for k, text in texts.items()], DOCS)
    found = licences.find_licences(docs, licences.fit_licence_model(docs)).collect()
    families = {k: {row.family for row in found if row.doc_id == k and (row.confirmed or k > 101)} for k in texts}
    assert families == {100: {"MIT"}, 101: {"GPL-3.0"}, 102: {"unknown"}, 103: {"unknown"}}
    assert len([row for row in found if row.doc_id < 100]) <= 2  # of 240 ordinary lines
    model = licences.fit_licence_model(docs.limit(0))
    assert licences.find_licences(docs.limit(0), model).count() == 0


def test_licence_model_learns_from_every_line(spark):
    docs = spark.createDataFrame([(k, words(k, 5) + "\n\n" + words(-k - 1, 5)) for k in range(3000)], "doc_id long, text string")
    learned = licences.fit_licence_model(docs).classifier.summary.predictions.where("label = 0")
    assert learned.agg({"weight": "sum"}).first()[0] == 6000


def test_texts_of_one_template_keep_every_link(spark):
    """Made-up texts that share most words: many are near the threshold, and few are near any one text."""
    rng = random.Random(5)
    base = [f"word{k}" for k in range(200)]
    texts = []
    for k in range(150):
        words = list(base)
        for at in rng.sample(range(200), rng.choice((2, 4, 6, 8))):
            words[at] = f"own{k}x{at}"
        texts.append(" ".join(words))
    shingles = [{tuple(w[i: i + 5]) for i in range(len(w) - 4)} for w in map(str.split, texts)]
    classes = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if len(shingles[a] & shingles[b]) >= 0.8 * len(shingles[a] | shingles[b]) and classes[a] != classes[b]:
                old, new = max(classes[a], classes[b]), min(classes[a], classes[b])
                classes = [new if c == old else c for c in classes]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r["doc_id"]: r["class_id"] for r in nearcopies.near_copy_classes(docs).collect()}
    assert len(set(classes)) > 10
    assert [got[k] for k in range(len(texts))] == classes
