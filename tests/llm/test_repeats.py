"""Removal of repeated bytes and words, against brute force over small texts made up for the test."""

import hashlib
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from haulstream.llm import repeats
from haulstream.llm.fmindex import WordIndex, repeated_windows
from haulstream.llm.longmatches import SuffixLevels, remove_long_matches, without_long_matches, without_passages
from haulstream.llm.passages import remove_passages


def expected(texts, window, split, join):
    items = [split(text or "") for text in texts]
    seen = Counter(tuple(item[at: at + window]) for item in items for at in range(len(item) - window + 1))
    for item in items:
        gone = np.zeros(len(item), bool)
        for at in range(len(item) - window + 1):
            if seen[tuple(item[at: at + window])] > 1:
                gone[at: at + window] = True
        spans = int((gone & ~np.concatenate(([False], gone[:-1]))).sum()) if len(item) else 0
        yield len(item), int(gone.sum()), spans, hashlib.sha256(join([x for x, out in zip(item, gone, strict=True) if not out])).hexdigest()


def made_up_texts() -> list:
    draw = random.Random(7)
    words = lambda n: " ".join(draw.choice(["ab", "cdé", "ef\t", "gh", "ijk", "lm\nno", "ß"]) + str(draw.randrange(50)) for _ in range(n))
    passage, longer = words(70), words(160)
    copies = [longer[:300] + words(3) + longer[300 + k:] for k in range(12)]
    return [None, "", " ", "a" * 1500, "xy " * 400, passage, words(9) + " " + passage, passage + words(5) + passage, longer, longer,
            *copies, words(300), "\x00" * 450, words(34)]


@pytest.mark.parametrize(("remove", "window", "split", "join"), [
    (remove_long_matches, 400, lambda text: list(text.encode()), bytes),
    (remove_passages, 35, lambda text: text.encode().split(), b" ".join),
])
def test_removal_equals_brute_force(spark, remove, window, split, join):
    texts = made_up_texts()
    rows = [(None if k == 3 else k // 2, text, "x", "y") for k, text in enumerate(texts)]  # ids repeat, columns clash
    docs = spark.createDataFrame(rows, "doc_id long, text string, digest string, anchors string")
    got = Counter(tuple(row) for row in remove(docs).select("size", "removed", "spans", "kept_sha256").collect())
    assert got == Counter(expected(texts, window, split, join))


def test_removal_of_nothing(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert remove_long_matches(empty).count() == remove_passages(empty).count() == 0


def test_cut_texts_keep_their_columns(spark):
    shared = "".join(random.Random(1).choices("abcdefgh ", k=500))
    docs = spark.createDataFrame([(1, "é" + shared + "!", 502, "mine", 7), (2, shared, 500, None, None), (3, None, None, "x", 8)],
                                 "doc_id long, text string, n_chars int, digest string, row int")
    assert sorted(map(tuple, without_long_matches(docs).collect())) == [(1, "é!", 2, "mine", 7), (2, "", 0, None, None), (3, None, None, "x", 8)]


def test_short_words_make_a_passage_too(spark):
    words = [f"w{k}" for k in range(52)]  # 52 words in under 200 bytes
    passage = " ".join(words[:20]) + "\n" + "  ".join(words[20:])
    texts = [f"One\n\ntwo  {passage} three\nfour ", passage, f" {' '.join(words)}", " ".join(words[:34]), "", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert [row.text for row in without_passages(docs).orderBy("doc_id").collect()] == [
        "One\n\ntwo  three\nfour ", "", " ", texts[3], "", None]


def test_one_passage_in_most_documents(spark):
    common = " ".join(f"common{k}" for k in range(60))
    docs = spark.createDataFrame([(k, f"{k} {common} {k} ends") for k in range(3000)], "doc_id long, text string")
    assert without_passages(docs).where("text = concat(doc_id, ' ', doc_id, ' ends')").count() == 3000


def test_shards_stay_whole(monkeypatch):
    monkeypatch.setattr(repeats, "_INDEX_BYTES", 100)
    shards = np.sort(np.random.default_rng(1).integers(0, 40, 500))
    batches = [pa.RecordBatch.from_arrays([pa.array(shards[k: k + 30])], ["shard"]) for k in range(0, 500, 30)]
    groups = [np.concatenate([batch.column("shard").to_numpy() for batch in some]) for some in repeats.whole_shards(iter(batches))]
    assert np.concatenate(groups).tolist() == shards.tolist() and len(groups) > 5
    assert sum(len(set(group.tolist())) for group in groups) == len(set(shards.tolist()))


def test_levels_find_what_batches_share():
    draw = np.random.default_rng(3)
    batches = [draw.integers(0, 3000, 200).astype(np.uint64) for _ in range(20)]
    levels = SuffixLevels()
    for batch in batches:
        levels.add(batch)
    everything = np.concatenate(batches)
    counts = Counter(everything.tolist())
    assert levels.repeated(everything).tolist() == [counts[x] > 1 for x in everything.tolist()]
    assert len(levels._levels) <= 12


def test_index_counts_windows():
    draw = np.random.default_rng(4)
    pieces = [draw.integers(0, 2, size) for size in (40, 12, 7, 90, 3)]
    sizes = np.array([len(piece) + 1 for piece in pieces])
    starts = np.cumsum(sizes) - sizes
    text = np.concatenate([np.append(piece, 100 + k) for k, piece in enumerate(pieces)])
    counts = Counter(tuple(piece[at: at + 6]) for piece in pieces for at in range(len(piece) - 5))
    found = repeated_windows(WordIndex(text), text, starts, starts + sizes - 1, 6)
    assert [row.tolist() for row in found] == [[counts[tuple(piece[at: at + 6])] > 1 for at in range(len(piece) - 5)] for piece in pieces]
