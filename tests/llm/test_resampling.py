"""Importance resampling against a plain computation over texts made up for the test."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

from pyspark.sql import functions as F

from haulstream.llm.resampling import radix_ranked, resampled


def features(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return len(words), [zlib.crc32(run.encode()) % 10_000 for run in words + [f"{a} {b}" for a, b in zip(words, words[1:])]]


def expected(docs, target):
    corpus, wanted = (Counter(x for text in texts for x in features(text)[1]) for texts in ([text for _, text in docs], target))
    s_all, t_all = sum(corpus.values()) + 10_000, sum(wanted.values()) + 10_000
    rows = []
    for doc_id, text in docs:
        words, found = features(text)
        gains = [math.floor(1000 * math.log((wanted[x] + 1) * s_all / ((corpus[x] + 1) * t_all))) for x in found]
        weight = sum(gains) // len(gains) if gains else 0
        draw = int(hashlib.sha256(f"7:{doc_id}".encode()).hexdigest()[:8], 16)
        rows.append((doc_id, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((draw + 0.5) / 2**32))), words))
    order = sorted((row for row in rows if row[4] >= 20), key=lambda row: (-row[3], row[0]))
    ranks = {row[0]: k + 1 for k, row in enumerate(order[: 25 * len(order) // 100])}
    return {(*row[:4], ranks.get(row[0])) for row in rows}


def test_draw_equals_a_plain_computation(spark):
    draw = random.Random(3)
    some = ["Alpha", "beta,", "gamma.", "ünï", "42", "x" * 90, "É-é", "delta\t"]
    docs = [(k * 70_001, " ".join(draw.choices(some, k=draw.randrange(60)))) for k in range(400)]
    docs += [(-5, None), (-4, ""), (-3, "!?"), (-2, "word"), (-1, "one two " * 40_000), (-(1 << 62), "tie " * 30)]
    target = ["alpha BETA gamma", None, "", "alpha beta"]
    table = spark.createDataFrame([(*row, "clash") for row in docs], "doc_id long, text string, score string")
    wanted = spark.createDataFrame([(text,) for text in target], "text string")
    assert {tuple(row) for row in resampled(table, wanted).collect()} == expected(docs, target)
    assert resampled(table.limit(0), wanted).count() == 0


def test_places_follow_all_keys(spark):
    draw = random.Random(5)
    rows = [(draw.choice([-(1 << 63), -70_000, -1, 0, 5, (1 << 63) - 1]), draw.randrange(100_000)) for _ in range(3000)]
    rows += rows[:50]
    ranked = radix_ranked(spark.createDataFrame(rows, "a long, b long"), [F.col("a"), F.col("b")]).orderBy("place").collect()
    assert [row.place for row in ranked] == list(range(len(rows)))
    assert [(row.a, row.b) for row in ranked] == sorted(rows)
