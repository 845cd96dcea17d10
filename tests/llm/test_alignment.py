"""Token alignment against whole texts encoded by the libraries; all texts are made up for the tests."""

from __future__ import annotations

import os
import random
from collections import Counter, defaultdict

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from stockflow.llm import alignment
from stockflow.llm.encoding import byte_characters

ODD = ["", " ", "\n", "a", " a", "a ", "  a  b ", "a\n\nb \t c", "a  b  c", "x▁y plain", "it's I'LL 12,5 %",
       "<|endoftext|> <s> <unk>", "ﬁne 中文 🙂 ÆØÅ é", "\x00\x1c\x1f \x85 x", "ᲊ Ɤ ꟋꟐ 𐞀a1", "ab" * 3000, "<0x0A> ▁▁", "'s 's's  's"]


@pytest.fixture(scope="module")
def vocabularies():
    return alignment.read_vocabularies()


def made_up_texts() -> list[str | None]:
    pick = random.Random(4)
    marks = ["a", "b", "th", "E", "é", "ß", " ", " ", " ", "  ", "\n", "\t", "'s", "1", "23", ",", ".", "中", "Ж", " ", "🙂"]
    texts: list[str | None] = ["".join(pick.choices(marks, k=pick.randint(1, 80))) for _ in range(150)]
    return [*texts, *ODD, None, *texts[:20], *texts[:5], *["copied text of many documents"] * 40]


def plain_alignment(texts: list[str | None]) -> dict[int, tuple]:
    folder = os.environ["TOKENIZER_DIR"]
    a = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    a.encode_special_tokens = True
    b = SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    byte_of = {c: i for i, c in enumerate(byte_characters())}
    links, groups, sizes, held = {}, {}, {}, Counter()
    for i, text in enumerate(texts):
        links[i], groups[i], sizes[i] = [], "", (0, 0, 0)
        if not text:
            continue
        ids_a, ids_b = a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)
        parts_a = [bytes(byte_of[c] for c in a.id_to_token(t)) for t in ids_a]
        parts_b = [bytes([int(b.id_to_piece(t)[3:5], 16)]) if b.is_byte(t) else b.id_to_piece(t).replace("▁", " ").encode()
                   for t in ids_b]
        if not b"".join(parts_a) == b"".join(parts_b) == (" " + text).encode():
            continue
        at_a = [k for k, part in enumerate(parts_a) for _ in part]
        at_b = [k for k, part in enumerate(parts_b) for _ in part]
        links[i] = [(ids_a[x], ids_b[y]) for x, y in sorted(set(zip(at_a, at_b, strict=True)))]
        ends = [n for n in range(len(at_a)) if n + 1 == len(at_a) or (at_a[n] != at_a[n + 1] and at_b[n] != at_b[n + 1])]
        found, x, y = [], 0, 0
        for n in ends:
            found.append(f"{','.join(map(str, ids_a[x:at_a[n] + 1]))}|{','.join(map(str, ids_b[y:at_b[n] + 1]))}")
            x, y = at_a[n] + 1, at_b[n] + 1
        groups[i], sizes[i] = ";".join(found), (len(ids_a), len(ids_b), len(found))
        held.update(set(links[i]))
    best: dict[int, int] = defaultdict(int)
    for (x, _), n in held.items():
        best[x] = max(best[x], n)
    return {i: (*sizes[i], len(links[i]), sum(held[p] == best[p[0]] for p in links[i]), sum(held[p] for p in links[i]), groups[i])
            for i in links}


@pytest.mark.parametrize("frequent_pairs", [1 << 20, 60, 0])
def test_alignment_equals_whole_texts(spark, vocabularies, frequent_pairs):
    texts = made_up_texts()
    docs = spark.createDataFrame([(i, t, 0, "x") for i, t in enumerate(texts)], "doc_id int, text string, key int, groups string")
    got = alignment.align(docs.repartition(3), vocabularies, frequent_pairs=frequent_pairs).collect()
    assert len(got) == len(texts)
    assert {r.doc_id: tuple(r[1:]) for r in got} == plain_alignment(texts)


def test_repeated_ids_and_empty_tables(spark, vocabularies):
    docs = spark.createDataFrame([(1, "one text"), (1, "one text"), (1, "another"), (None, "one text"), (None, None)],
                                 "doc_id long, text string")
    got = alignment.align(docs, vocabularies).collect()
    assert sorted((r.doc_id or 0, r.n_a) for r in got) == [(0, 0), (0, 2), (1, 1), (1, 2), (1, 2)]
    assert alignment.align(docs.limit(0), vocabularies).count() == 0
