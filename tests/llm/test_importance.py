"""Draws towards a target equal those of a plain version that looks at one document after another."""

import hashlib
import math
import re
import zlib
from collections import Counter

import pytest
from conftest import odd_dir, rows_of, sf_dir

from landbook.llm import importance


def runs_of(text, longest=1):
    lower = re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
    return words, [" ".join(words[i : i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]


def plain_draw(docs, target, longest=1, buckets=10_000, percent=10, least=20, seed=2024):
    bucket = lambda run: zlib.crc32(run.encode()) % buckets
    counts = [Counter(bucket(r) for text in texts for r in runs_of(text, longest)[1]) for texts in ([t for _, t in docs], target)]
    s, t = (sum(c.values()) for c in counts)
    gain = lambda b: math.floor(1000 * math.log((counts[1][b] + 1) * (s + buckets) / ((counts[0][b] + 1) * (t + buckets))))
    out, order = [], []
    for doc, text in docs:
        words, runs = runs_of(text, longest)
        weight = sum(gain(bucket(r)) for r in runs) // len(runs) if runs else 0
        h = int(hashlib.sha256(f"{seed}:{doc}".encode()).hexdigest()[:8], 16)
        out.append([doc, len(runs), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), None])
        if len(words) >= least:
            order.append(out[-1])
    for rank, row in enumerate(sorted(order, key=lambda r: (-r[3], r[0]))[: percent * len(order) // 100], 1):
        row[4] = rank
    return sorted(map(tuple, out))


@pytest.mark.parametrize("folder", [sf_dir(), odd_dir()])
def test_equals_plain_draw(spark, folder):
    docs = [(r["doc_id"], r["text"]) for r in spark.read.parquet(f"{folder}/documents.parquet").collect()]
    target = [r["text"] for r in spark.read.parquet(f"{folder}/benchmark.parquet").collect()]
    assert sorted(rows_of(importance.target_draw_job(spark, folder))) == plain_draw(docs, target)


def test_longer_runs_and_unusual_rows(spark, monkeypatch):
    monkeypatch.setattr(importance, "INTERNED_AT_ONCE", 50)
    docs = [(1, "a b c a b"), (2, None), (3, ""), (4, "É é É! x9 X9"), (5, "z " * 3000), (6, "a b c a b"), (7, "-- \x00 ,")]
    table = spark.createDataFrame([(d, t, 0, 0) for d, t in docs], "doc_id long, text string, score int, short int")
    target = spark.createDataFrame([("a b",), (None,)], "text string")
    options = {"longest": 3, "buckets": 7, "percent": 50, "least": 5}
    found = importance.draw_like_target(table, target, percent=50, least_words=5, longest=3, buckets=7)
    assert sorted(rows_of(found)) == plain_draw(docs, ["a b", None], **options)
    assert importance.draw_like_target(table.limit(0), target).count() == 0


def test_runs_with_equal_keys_stay_apart(monkeypatch):
    monkeypatch.setattr(importance.xxhash, "xxh64_intdigest", lambda run: len(run))
    runs = [b"ab", b"cd", b"ab", b"e", b"ef", b"cd", b"ab"]
    table = importance.RunTable(runs, 100)
    by_run = {run: int(table.slots[i]) for i, run in enumerate(runs)}
    assert len(set(by_run.values())) == 4
    for i, run in enumerate(runs):
        slot = table.slots[i]
        assert (slot, table.counts[slot], table.buckets[slot]) == (by_run[run], runs.count(run), zlib.crc32(run) % 100)
