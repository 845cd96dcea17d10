"""Corpus preparation against brute-force versions, exact round trips and held-out rows.

All texts here are made up for the tests.
"""

from __future__ import annotations

import random
import re
import time
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from stockflow.llm import (
    bpe, components, decontamination, encoding, html_text, language, near_duplicates, quality, repeated_passages, sharding,
    token_files, toxicity,
)
from stockflow.llm.words import split_words

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def made_up(n: int, seed: int, letters: str = "abcdefgh") -> str:
    pick = random.Random(seed)
    return " ".join("".join(pick.choices(letters, k=pick.randint(2, 6))) for _ in range(n))


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    base, passage = made_up(200, 1).split(), made_up(70, 2)
    found: dict[int, str | None] = {1: " ".join(base), 2: " ".join(base), 3: None, 4: "", 5: " \n\t", 6: "one two", 7: "ONE two"}
    for i in range(10, 40):
        edited = list(base)
        for at in random.Random(i).sample(range(200), i % 5 + 1):
            edited[at] = f"edit{i}"
        found[i] = " ".join(edited)
    for i in range(50, 60):
        found[i] = f"{made_up(60 + i, i)} {passage} {made_up(30, 100 + i)}"
    found[60] = "x " * 3000
    return found


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "xx", "s", len(t or "")) for i, t in texts.items()]
    return spark.createDataFrame([*rows, rows[0], (None, "a row without an id", None, None, None)], SCHEMA)


def shingles(text: str | None) -> set:
    words = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in WORD.findall(text or "")]
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_near_duplicates_equal_all_pairs(docs, texts):
    sets = {i: shingles(t) for i, t in texts.items()}
    group = {i: i for i in texts}
    for _ in texts:
        for a in texts:
            for b in texts:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    rows = near_duplicates.near_duplicates(docs, 85).filter("doc_id IS NOT NULL").collect()
    assert len(rows) == len(texts) + 1
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in rows} == {
        i: (len(sets[i]), group[i], group[i] == i) for i in texts}


def test_components_of_a_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101)], "a bigint, b bigint")
    assert {r.id: r.component_id for r in components.components(links).collect()} == {
        **{i: 0 for i in range(41)}, 100: 100, 101: 100}


def test_components_are_joined_without_broadcasts(spark, capsys):
    links = spark.range(40).selectExpr("id + 1 AS a", "id AS b")
    for step in (components.larger_to_smallest, components.smaller_to_smallest):
        step(links).explain()
    plans = capsys.readouterr().out
    assert plans.count("SortMergeJoin") == 2 and "Broadcast" not in plans


def test_components_that_are_stars_need_no_round(spark, monkeypatch):
    monkeypatch.setattr(components, "larger_to_smallest", None)
    links = spark.createDataFrame([(0, 1), (2, 0), (5, 6), (0, 1)], "a bigint, b bigint")
    assert {r.id: r.component_id for r in components.components(links).collect()} == {0: 0, 1: 0, 2: 0, 5: 5, 6: 5}


def test_repeated_passages_are_cut_but_for_one_place(docs, texts):
    inserted = {i: t for i, t in texts.items() if 50 <= i < 60}
    passage = made_up(70, 2)
    rows = repeated_passages.without_repeats(docs.filter("doc_id BETWEEN 50 AND 59")).collect()
    assert sum(passage in r.text for r in rows) == 1 and len(rows) == len(inserted)
    for r in rows:
        assert r.text.startswith(made_up(60 + r.doc_id, r.doc_id)) and r.text.endswith(made_up(30, 100 + r.doc_id))
        assert r.n_chars == len(r.text)


def test_passages_quoted_in_part_by_shorter_documents(spark):
    rows = []
    for i in range(0, 90, 3):
        passage = made_up(60, 1000 + i)
        quote = " ".join(passage.split()[10:50])
        rows += [(i, f"{made_up(15, i, 'ijkl')} {quote} {made_up(15, i + 1, 'ijkl')}"),
                 (i + 1, f"{made_up(60, i, 'mnop')} {passage} {made_up(60, i + 1, 'mnop')}"),
                 (i + 2, f"{made_up(80, i, 'qrst')} {passage} {made_up(60, i + 1, 'qrst')}")]
    found = repeated_passages.repeated_passages(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert {r.id: [(p.source_id, p.first_word, p.last_word, p.source_first_word) for p in r.passages] for r in found} == {
        i + 2: [(i + 1, 80, 140, 60)] for i in range(0, 90, 3)}


def test_repeated_words_equal_all_windows(docs, texts):
    seen, expected = set(), {}
    for i, words in sorted(((i, (t or "").lower().split()) for i, t in texts.items()), key=lambda x: (len(x[1]), x[0])):
        for at in range(len(words) - 49):
            window = tuple(words[at:at + 50])
            if window in seen:
                expected.setdefault(i, set()).update(range(at, at + 50))
            seen.add(window)
    found = {r.id: {w for p in r.passages for w in range(p.first_word, p.last_word)}
             for r in repeated_passages.repeated_passages(docs).collect()}
    assert found == expected


def test_clean_and_textless_documents_have_no_repeats(spark):
    rows = [(1, made_up(300, 7)), (2, made_up(300, 8)), (3, None), (4, "")]
    assert repeated_passages.repeated_passages(spark.createDataFrame(rows, "doc_id bigint, text string")).count() == 0


def test_benchmark_items_in_documents(spark):
    items = {1: made_up(20, 11), 2: made_up(60, 12), 3: "two words", 4: None}
    half = " ".join(items[2].split()[:30])
    rows = [(1, f"{made_up(500, 13)} {items[1].upper()} {made_up(20, 14)}"), (2, f"{items[2]} {items[1]}"), (3, half),
            (4, made_up(100, 15)), (5, None), (6, "Two words")]
    docs = spark.createDataFrame([(*r, "kept") for r in rows], "doc_id bigint, text string, item_id string")
    benchmark = spark.createDataFrame(list(items.items()), "item_id bigint, text string")
    found = decontamination.contained_items(docs, benchmark).collect()
    assert {(r.id, r.item_id) for r in found} == {(1, 1), (2, 1), (2, 2), (6, 3)}
    left = decontamination.without_leaks(docs, benchmark)
    assert left.columns == docs.columns and {r.doc_id for r in left.collect()} == {3, 4, 5}


@pytest.fixture(scope="module")
def odd_texts() -> list[str | None]:
    pick = random.Random(3)
    parts = [*"abcdeABC'stre.,!? \t\n\x1c\x85\xa0éÈΣςİẞ日本한👍09½_-<|>#", "<|endoftext|>", " don't ", "'re"]
    return [None, "", "ab" * 3000, *("".join(pick.choices(parts, k=pick.choice([1, 5, 40, 200]))) for _ in range(300))]


def test_encoding_equals_the_library(spark, odd_texts):
    model = encoding.read_model()
    library = Tokenizer.from_str(model)
    docs = spark.createDataFrame(list(enumerate(odd_texts)), "doc_id bigint, text string")
    rows = {r.doc_id: r for r in bpe.encode(docs, model, decoded=True).collect()}
    again = {r.doc_id: r.decoded for r in bpe.decode(bpe.encode(docs, model), model).collect()}
    for i, text in enumerate(odd_texts):
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(rows[i].ids, "<u4").tolist() == ids
        assert rows[i].decoded == again[i] == library.decode(ids, skip_special_tokens=False)


def test_every_character_is_encoded_as_by_the_library():
    model = encoding.read_model()
    characters = [chr(c) for c in range(0x32000) if not 0xD800 <= c < 0xE000]
    texts = [f"a{c}b {c}" for c in characters]
    sizes, ids = encoding.encode_texts(token_files.library_encoder(model), texts)
    found = np.split(ids, np.cumsum(sizes)[:-1])
    expected = Tokenizer.from_str(model).encode_batch(texts, add_special_tokens=False)
    assert [hex(ord(c)) for c, f, e in zip(characters, found, expected, strict=True) if f.tolist() != e.ids] == []


def test_token_files_read_back(spark, odd_texts, tmp_path):
    model = encoding.read_model()
    library = Tokenizer.from_str(model)
    docs = spark.createDataFrame([(i * 7 % 303, t) for i, t in enumerate(odd_texts)], "doc_id bigint, text string")
    token_files.write_tokens(docs, str(tmp_path), model, 2)
    rows = token_files.read_tokens(spark, str(tmp_path), token_files.id_type(model, 2)).orderBy("start").collect()
    text, start = {i * 7 % 303: t for i, t in enumerate(odd_texts)}, 0
    assert [r.doc_id for r in rows] == sorted(text)
    for r in rows:
        ids = [*library.encode(text[r.doc_id] or "", add_special_tokens=False).ids, 2]
        assert r.start == start and zlib.crc32(r.ids) == zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)


def test_quality_measurements(docs, texts):
    rows = {r.doc_id: r for r in quality.ledger(docs).filter("doc_id IS NOT NULL").collect()}
    for i, text in texts.items():
        words = WORD.findall(text or "")
        runs = [tuple(words[k:k + 5]) for k in range(len(words) - 4)]
        counts = {}
        for run in runs:
            counts[run] = counts.get(run, 0) + 1
        repeated = {k + j for k, run in enumerate(runs) if counts[run] > 1 for j in range(5)}
        assert (rows[i].n_words, rows[i].n_repeat_words) == (len(words), len(repeated))
        assert bool(rows[i].failed & 1) == (len(words) < 10)


def test_ablation_counts(docs):
    rows = quality.ledger(docs)
    found = {r.rule: (r.n_failed, r.n_only) for r in quality.ablation(rows, "base-1").collect()}
    few, repeats = F.col("n_words") < 10, 100 * F.col("n_repeat_words") > 20 * F.col("n_words")
    assert found == {"few_words": (rows.filter(few).count(), rows.filter(few & ~repeats).count()),
                     "repeated_windows": (rows.filter(repeats).count(), rows.filter(repeats & ~few).count())}


def test_transfers_move_no_more_than_the_excess():
    blocks = [sharding.Block("a", 0, 10, 100), sharding.Block("b", 0, 10, 1000), sharding.Block("c", 1, 2, 20), sharding.Block("d", 2, 1, 5)]
    found = sharding.solve_transfers(blocks, 3)
    slots = {s: sorted(x for t in found if t.shard == s for x in range(t.slot, t.slot + t.last - t.first)) for s in range(3)}
    assert sorted(map(len, slots.values())) == [7, 8, 8] and all(x == list(range(len(x))) for x in slots.values())
    moved = [t for t in found if t.moved]
    assert sum(t.last - t.first for t in moved) == 12 and sum(t.last - t.first for t in moved if t.file == "a") == 10


def test_reshard_keeps_every_row(spark, docs, tmp_path):
    docs.withColumnRenamed("source", "shard").repartition(5).write.parquet(str(tmp_path / "docs"))
    rows = sharding.reshard(spark, str(tmp_path / "docs"), 4, str(tmp_path / "shards")).collect()
    sizes = [sum(r["shard"] == s for r in rows) for s in range(4)]
    assert max(sizes) - min(sizes) <= 1
    assert sorted(str(r.doc.doc_id) for r in rows) == sorted(str(r.doc_id) for r in docs.collect())


def test_language_of_words_in_mixed_text(spark):
    one, two = ("abcdefgh", "mnopqrst")
    rows = [(i, made_up(80, i, (one, two)[i % 2]), ("aa", "bb")[i % 2]) for i in range(60)]
    model = language.fit_sample(spark.createDataFrame(rows, "doc_id bigint, text string, lang string"))
    mixed = f"{made_up(30, 900, one)} {made_up(50, 901, two)}"
    found = {r.doc_id: r for r in language.label(spark.createDataFrame(
        [(1, mixed), (2, made_up(40, 902, one)), (3, None), (4, "12 34"), (5, "")], "doc_id bigint, text string"), model).collect()}
    assert [(r.lang, r.first_word, r.last_word) for r in found[1].runs] == [("aa", 0, 30), ("bb", 30, 80)]
    assert found[2].lang_pred == "aa" and found[2].score > 0.9
    assert [(found[i].lang_pred, found[i].score) for i in (3, 4, 5)] == [("und", 0.0)] * 3


def test_documents_in_other_languages_go(spark):
    letters = {"aa": "abcdefgh", "bb": "mnopqrst", None: "uvwxyzij"}
    rows = [(i, made_up(80, i, letters[lang]), lang) for i in range(120) for lang in [("aa", "bb", "aa", "bb", None)[i % 5]]]
    rows.append((200, f"{made_up(40, 910, letters['aa'])} {made_up(40, 911, letters['bb'])}", None))
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    assert {r.doc_id for r in language.in_known_language(docs).collect()} == {200, *(i for i in range(120) if i % 5 < 4)}


def test_toxic_passages(spark):
    rows = [(i, f"{made_up(80, i)} {'zork blarg! zork' if i % 4 == 0 else ''} {made_up(80, 500 + i)}", int(i % 4 == 0)) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, toxic int")
    model = toxicity.fit(docs.filter("doc_id < 300").drop("toxic"), docs.select("doc_id", "toxic"))
    for r in toxicity.score(docs.filter("doc_id >= 300"), model).collect():
        assert (r.score >= 0.5) == bool(r.toxic)
        assert [(s.first_word, s.last_word) for s in r.segments] == ([(80, 83)] if r.toxic else [])
    assert toxicity.score(spark.createDataFrame([(1, None), (2, "")], "doc_id bigint, text string"), model).filter("score < 0.5").count() == 2


def test_rows_of_word_counts_do_not_follow_the_number_of_partitions(spark):
    known = spark.range(400).selectExpr("'the same words stand here' AS text", "CAST(id % 2 AS int) AS toxic").repartition(40)
    words = np.sort(split_words(pa.array(["the same words stand here"])).hash)
    counts = toxicity.partial_counts(known, words)
    assert counts.count() <= toxicity.COUNTERS * (len(words) + 1)
    assert {(r.toxic, r.clean) for r in counts.filter("word != 0").groupBy("word").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")).collect()} == {(200, 200)}


def test_toxic_words_are_found_in_all_their_endings(spark):
    """Texts of one class hold an invented stem often, each time with another ending, the others seldom."""
    rows = []
    for i in range(500):
        words = made_up(150, i).split()
        for at in random.Random(i).sample(range(150), 5 if i % 4 == 0 else i % 2):
            words[at] = "zörkblä" + made_up(1, 1000 * i + at)
        rows.append((i, " ".join(words), int(i % 4 == 0), "a", 1.5))
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, toxic int, surprise string, best double")
    model = toxicity.fit(docs.filter("doc_id < 400"), docs.select("doc_id", "toxic"))
    got = toxicity.score(docs.filter("doc_id >= 400"), model).collect()
    assert sum((r.score >= 0.5) != bool(r.toxic) for r in got) <= 2 and {(r.surprise, r.best) for r in got} == {("a", 1.5)}


def test_segments_equal_their_definition():
    pick = random.Random(5)
    for _ in range(200):
        scores = [pick.choice([-toxicity.STEP, -toxicity.STEP, 0.7, 1.9]) for _ in range(14)]
        at = np.array([i for i, s in enumerate(scores) if s > 0], int)
        found = toxicity.segments(at, np.array(scores)[at])

        def split(a: int, b: int) -> list[tuple[int, int]]:
            spans = [(round(sum(scores[i:j]), 6), i - j, i, j) for i in range(a, b) for j in range(i + 1, b + 1)]
            if not spans or max(spans)[0] <= 0:
                return []
            top = max(spans)[0]
            _, _, i, j = max((s for s in spans if s[0] == top), key=lambda s: (s[1], -s[2]))
            return [*split(a, i), (i, j - 1), *split(j, b)]

        assert sorted((a, b) for _, a, b in found) == split(0, 14)


def test_visible_text():
    page = ("<title>no</title><style>.ad{display:none}</style><h1>Head &amp; more</h1>a <b>b</b>\n c<p>one<p>two <i hidden>no</i>"
            "<ul><li>x<li>y</ul><div class=ad>no</div><table><tr><th>name<th>n<tr><td>long name<td>12</table>end<script>'</p>'</script>")
    assert html_text.visible_text(page) == "Head & more\n\na b c\n\none\n\ntwo\n\n- x\n- y\n\nname       n\nlong name  12\n\nend"
    assert html_text.visible_text(None) == html_text.visible_text("") == html_text.visible_text("<p>") == ""
    assert html_text.visible_text("<div>" * 5000 + "deep") == "deep"


@pytest.mark.parametrize(("page", "text"), [
    ("<table>loose<tr><td>a<td>b</table>", "loose\na  b"),
    ("<table><tr><td rowspan=2>name<td>x<td>1<tr><td>y<td>2<tr><td colspan=2>both<td>3</table>", "name  x  1\n      y  2\nboth     3"),
    ("<table><tr><td>frame<td><table><tr><td>a<td>b<tr><td>cc<td>d</table></table>", "frame\n\na   b\ncc  d"),
    ("<svg><title>no</title><text>yes</text><path/><text>two</text></svg>after", "yes\ntwo\nafter"),
    ("<select><option>one<option>two</select>", "one\ntwo"),
    ("<style>@media print {.a {display: none}} .b, #c {display: none}</style><p class=a>seen<p class=b>no<p id=c>no", "seen"),
    ("<style>p {visibility: hidden}</style><p>no <b style='visibility: visible'>yes</b>", "yes"),
    ("<ul><li><p>one</p></li><li></li><li>two</ul>", "- one\n\n- two"),
    ("<ol start=3><li>x<li><ul><li>y</ul></ol>", "3. x\n\n4. - y"),
    ("<head><title>no</title>text<p>more", "text\n\nmore"),
    ("1 < 2 &amp; <a title='x>y'>z</a> <i title=\"open>k</i>", "1 < 2 & z k"),
])
def test_visible_text_of_odd_pages(page, text):
    assert html_text.visible_text(page) == text


@pytest.mark.parametrize("part", ["<table><tr><td>a<td>", "<a ", "<a \"", "<style>", "<style>.a{", "<b><div></i>", "<!--", "</style ", "<b>x</b> ",
                                  "<table><tr><td rowspan=99 colspan=99>a<td>b</table>"])
def test_time_follows_the_length_of_a_page(part):
    def seconds(n: int) -> float:
        start = time.process_time()
        html_text.visible_text("<td>" + part * n)
        return time.process_time() - start

    assert min(seconds(8_000) for _ in range(3)) < 3 * min(seconds(4_000) for _ in range(3)) + 0.1


def test_pipeline_keeps_columns_and_clean_documents(spark, docs, tmp_path):
    spark.createDataFrame([(1, made_up(40, 77))], "item_id bigint, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
    assert {1, 6, *range(50, 60)} <= {r.doc_id for r in docs.collect()}


def test_empty_tables(spark, tmp_path):
    empty = spark.createDataFrame([], SCHEMA)
    model = encoding.read_model()
    assert near_duplicates.near_duplicates(empty).count() == 0
    assert repeated_passages.without_repeats(empty).count() == 0
    assert language.in_known_language(empty).count() == 0
    assert quality.ledger(empty).count() == 0
    assert bpe.encode(empty, model).count() == 0
    assert decontamination.without_leaks(empty, spark.createDataFrame([], "item_id bigint, text string")).count() == 0
    assert toxicity.score(empty, toxicity.fit(empty, spark.createDataFrame([], "doc_id bigint, toxic int"))).count() == 0
    token_files.write_tokens(empty, str(tmp_path), model, 2)
    assert token_files.read_tokens(spark, str(tmp_path), "<u2").count() == 0


def test_stages_keep_columns_of_any_name_and_texts_that_share_an_id(spark):
    """Made-up documents with columns named like those that the stages use themselves."""
    passage = made_up(60, 7)
    rows = [(i, f"{made_up(40, i)} {passage if i in (2, 3) else ''} {made_up(40, 90 + i)}", i, "p", [i], i, "s", "r", 1) for i in range(6)]
    rows += [(5, made_up(50, 77), 5, "p", [5], 5, "s", "r", 1), (6, made_up(20, 50), 6, "p", [6], 6, "s", "r", 1)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, id int, print string, passages array<int>, dropped_id int, "
                                       "surprise string, doc string, was_cut int")
    benchmark = spark.createDataFrame([(1, made_up(20, 50))], "item_id bigint, text string")
    kept = near_duplicates.one_of_each_group(docs)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [0, 1, 2, 3, 4, 5, 5, 6]
    cut = repeated_passages.without_repeats(kept)
    assert cut.columns == docs.columns and sum(passage in r.text for r in cut.collect()) == 1
    clean = decontamination.without_leaks(cut, benchmark)
    assert clean.columns == docs.columns and sorted(r.doc_id for r in clean.collect()) == [0, 1, 2, 3, 4, 5, 5]
    assert {(r.id, r.passages[0], r.dropped_id) for r in clean.collect()} == {(i, i, i) for i in range(6)}
