"""Ranked search against scoring every document, over texts made up for the test."""

import math
import random
import re
from collections import Counter

from haulstream.llm.ranking import ranked_documents


def terms(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def expected(docs, queries, most):
    held = [(doc_id, Counter(terms(text))) for doc_id, text in docs]
    held = [(doc_id, found, found.total()) for doc_id, found in held if found]
    total = sum(n for *_, n in held)
    df = Counter(term for _, found, _ in held for term in found)
    for item_id, text in queries:
        scores = []
        for doc_id, found, n in held:
            m = 25 + 75 * n * len(held) // total
            score = sum(math.floor(1000 * math.log((2 * len(held) + 2) / (2 * df[t] + 1))) * (10**9 * found[t] // (1000 * found[t] + 8 * m))
                        for t in terms(text) if t in found)
            scores.append((-score, doc_id))
        for rank, (score, doc_id) in enumerate(sorted(s for s in scores if s[0] < 0)[:most], 1):
            yield item_id, rank, doc_id, -score


def test_ranks_equal_scoring_every_document(spark):
    draw = random.Random(11)
    vocabulary = [f"{'aBcDé'[k % 5]}{k}" for k in range(120)]
    prose = lambda size: " ".join(vocabulary[min(119, int(draw.expovariate(0.06)))] for _ in range(size)) + "."
    docs = [(k, prose(draw.randrange(1, 80))) for k in range(2500)]
    docs += [(k, docs[7][1]) for k in range(2500, 2800)]  # more ties than places
    docs += [(-1, None), (-2, ""), (-3, "?!"), (-4, "a0 " * 30_000), (-5, "only here")]
    queries = [(k, prose(draw.randrange(1, 40))) for k in range(60)] + [(60, docs[7][1]), (61, None), (62, ""), (63, "nowhere"), (64, "HERE here")]
    table = spark.createDataFrame([(*row, 1) for row in docs], "doc_id long, text string, score int")
    asked = spark.createDataFrame(queries + queries[:3], "item_id long, text string")
    for most, at_once in ((10, 1 << 20), (3, 4000)):
        got = [tuple(row) for row in ranked_documents(table, asked, most, at_once).collect()]
        assert sorted(got) == sorted(expected(docs, queries, most))
    assert ranked_documents(table.limit(0), asked).count() == ranked_documents(table, asked.limit(0)).count() == 0
