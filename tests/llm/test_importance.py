"""Importance resampling against a plain recomputation; all texts are made up for the tests."""

from __future__ import annotations

import hashlib
import math
import re
import zlib
from collections import Counter

from stockflow.llm import importance

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def plain_features(text: str | None) -> tuple[int, list[int]]:
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    runs = words + [f"{a} {b}" for a, b in zip(words, words[1:], strict=False)]
    return len(words), [zlib.crc32(r.encode()) % 10_000 for r in runs]


def test_draw_equals_a_plain_recomputation(spark):
    texts = {i: " ".join(f"Wörd{i * k % 37}-x{k % (i + 2)}" for k in range(i)) for i in range(1, 90)}
    texts |= {100: None, 101: "", 102: "...\t\n", 103: "\x00Ünïcode_ÀB 12\x7fα β " * 500}
    target = ["wörd3 x1 wörd6 x2", None, "wörd5-X0 unseen"]
    corpus, wanted = Counter(), Counter()
    for t in texts.values():
        corpus.update(plain_features(t)[1])
    for t in target:
        wanted.update(plain_features(t)[1])
    expected = {}
    for i, t in texts.items():
        n_words, buckets = plain_features(t)
        gains = [math.floor(1000 * math.log((wanted[b] + 1) * (corpus.total() + 10_000)
                                            / ((corpus[b] + 1) * (wanted.total() + 10_000)))) for b in buckets]
        h = int(hashlib.sha256(f"7:{i}".encode()).hexdigest()[:8], 16)
        weight = sum(gains) // len(gains) if gains else 0
        expected[i] = [len(buckets), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), n_words]
    able = sorted((i for i, e in expected.items() if e[3] >= 20), key=lambda i: (-expected[i][2], i))
    ranks = {i: r for r, i in enumerate(able[:25 * len(able) // 100], 1)}
    docs = spark.createDataFrame([(i, t, "x") for i, t in texts.items()], "doc_id int, text string, weight string")
    got = importance.resample(docs.repartition(5), spark.createDataFrame([(t,) for t in target], "text string")).collect()
    assert {r.doc_id: (r.n_features, r.weight, r.score, r["rank"]) for r in got} == {
        i: (*e[:3], ranks.get(i)) for i, e in expected.items()}


def test_odd_rows(spark):
    long_text = "same words again " * 10
    docs = spark.createDataFrame([(None, long_text), (1, long_text), (1, long_text), (2, None)], "doc_id long, text string")
    empty = spark.createDataFrame([], "text string")
    settings = importance.Settings(percent=100)
    assert sorted(r["rank"] or 0 for r in importance.resample(docs, empty, settings).collect()) == [0, 1, 2, 3]
    assert importance.resample(docs.limit(0), docs).count() == 0


def test_longer_features_go_on_from_shorter_ones():
    n_words, found = importance.features(b"One two, THREE", 3)
    assert n_words == 3
    assert found == [zlib.crc32(r) for r in (b"one", b"two", b"three", b"one two", b"two three", b"one two three")]
