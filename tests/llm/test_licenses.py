"""Licence notices against every rule tried on every text; all texts are made up for the tests."""

from __future__ import annotations

import random
import re

import pytest

from stockflow.llm import licenses

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def lowered_words(text: str | None) -> list[str]:
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain_scan(text: str | None) -> tuple[int, set[str], float]:
    """All rules on all texts, and every find compared with every other."""
    joined, found = " ".join(lowered_words(text)), set()
    for rank, rule in enumerate(licenses.signature_rules()):
        for m in re.finditer(f"(?<![^ ]){rule.pattern}(?![^ ])", joined):
            first = joined.count(" ", 0, m.start())
            found.add((first, first + m[0].count(" ") + 1, rank, rule.label, rule.certainty))
    kept = [x for x in found if not any(
        y[0] <= x[0] and y[1] >= x[1] and (y[:2] != x[:2] or y[2] < x[2]) for y in found)]
    return len(found), {x[3] for x in kept}, max((x[4] for x in kept), default=0.0)


def made_up_notices() -> dict[int, str | None]:
    pick = random.Random(3)
    names = ["MIT", "Apache", "version", "2.0", "GNU", "General Public License", "GPL", "v3", "3", "CC", "BY-NC", "BY", "4.0", "BSD",
             "2-clause", "Mozilla Public", "Creative Commons", "Attribution", "zero", "LGPL", "2.1", "SPDX-License-Identifier:"]
    around = ["Licensed under", "the", "license", "LICENCE", "released under the", "terms of the", "\n", "wörd", "of", "accept", "İ",
              "all rights reserved", "in the public domain", "placed", "free of charge"]
    texts: dict[int, str | None] = {i: " ".join(pick.choices(names + around, k=pick.randint(1, 25))) for i in range(400)}
    texts |= {500: None, 501: "", 502: "... \t", 503: "wörd " * 30_000 + "cc-by-nc " * 50, 504: "(Under the\nMIT\x00license)",
              505: "the cc by nc cc by nc under the mit licenses", 506: "accc by nc, xcc by nc"}
    return texts


@pytest.fixture(scope="module")
def notices() -> dict[int, str | None]:
    return made_up_notices()


def test_scan_equals_all_rules_on_all_texts(spark, notices):
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in notices.items()], "doc_id int, text string, finds string, n int")
    got = {r.doc_id: r for r in licenses.scan(docs.repartition(4)).collect()}
    for i, text in notices.items():
        n, labels, certainty = plain_scan(text)
        notice = got[i].notices
        assert (len(got[i].finds or []), set(notice.labels if notice else []), notice.certainty if notice else 0.0) == (
            n, labels, certainty), text


def test_documents_name_base_phrases_with_their_places(spark, notices, tmp_path):
    spark.createDataFrame([*notices.items(), (0, notices[0])], "doc_id int, text string").write.parquet(f"{tmp_path}/documents.parquet")
    rows = licenses.document_licenses(spark, str(tmp_path)).collect()
    assert len(rows) == len(notices) + 1
    for r in rows:
        words = lowered_words(notices[r.doc_id])
        places = [(i, label) for phrase, label in licenses.BASE_PHRASES.items() for i in range(len(words))
                  if words[i:i + phrase.count(" ") + 1] == phrase.split()]
        first = [i for i, _ in places]
        assert (r.n_words, r.n_base, r.first_word, r.last_word) == (
            len(words), len(places), min(first, default=None), max(first, default=None))
        assert r.base_labels == ",".join(sorted({label for _, label in places}))
        assert set(r.base_labels.split(",")) <= set(r.labels.split(",")) or not r.base_labels
        assert 0 <= r.score <= 1 and (r.score > 0) == bool(r.labels)


def test_an_empty_table_stays_empty(spark):
    assert licenses.scan(spark.createDataFrame([], "doc_id int, text string")).count() == 0


def test_each_license_has_several_rules():
    rules = licenses.signature_rules()
    assert len(rules) == len({(r.label, r.pattern) for r in rules}) > 300
