"""Language identification of every word with a linear-chain conditional random field.

A word's features are the word itself, its beginnings, endings and inner byte
groups; transitions between neighbouring words are learned too, so a text that
switches language is labelled passage by passage.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stockflow.llm.tables import prepare_workers
from stockflow.llm.words import BASE, INVERSE, Words, mix, powers, slices, split_words

#: About this many labelled documents of each language are used for fitting, at random.
FIT_DOCUMENTS = 150
LANGUAGES = 100
FEATURES = 1 << 17
AFFIX_BYTES = 4
GROUP_BYTES = 3
#: The chain starts anew after this many words, so that many stretches are labelled together.
STRETCH = 64
STEPS = 40
#: Labelled documents are held out in so many turns to see how familiar a known language looks.
TURNS = 4
#: A text is foreign if it falls this many times as far below their median as the least familiar of them, so all of them stay.
FOREIGN = 1.25


@dataclass
class Model:
    languages: list[str]
    weights: np.ndarray
    transitions: np.ndarray
    #: Log frequency of each feature in each language, the least familiarity of its texts, and how much words differ.
    usual: np.ndarray
    levels: np.ndarray
    spread: float


def word_features(words: Words, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashed features of some words: word by word in a row, and the number for each."""
    data = np.frombuffer(words.data, np.uint8).astype(np.uint64) + np.uint64(1)
    summed = np.concatenate([np.zeros(1, np.uint64), np.cumsum(data * powers(BASE, len(data)), dtype=np.uint64)])
    inverse = powers(INVERSE, len(data) + 1)
    start, end = words.start[chosen], words.end[chosen]

    def piece(a: np.ndarray, b: np.ndarray, kind: int) -> np.ndarray:
        return (mix((summed[b] - summed[a]) * inverse[a] + np.uint64(kind)) % np.uint64(FEATURES)).astype(np.int64)

    columns = [piece(start, end, 0)]
    for k in range(1, AFFIX_BYTES + 1):
        columns += [piece(start, np.minimum(start + k, end), k), piece(np.maximum(end - k, start), end, k + 10)]
    groups = np.maximum(end - start - GROUP_BYTES + 1, 0)
    sizes = groups + len(columns)
    first = np.cumsum(sizes) - sizes
    found = np.zeros(sizes.sum(), np.int64)
    for k, column in enumerate(columns):
        found[first + k] = column
    at = np.repeat(start - (np.cumsum(groups) - groups), groups) + np.arange(groups.sum())
    place = np.repeat(first + len(columns) - (np.cumsum(groups) - groups), groups) + np.arange(groups.sum())
    found[place] = piece(at, at + GROUP_BYTES, 30)
    return found, sizes


def stretches(first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Cuts texts into stretches: the index of each word in a table of stretches, and which cells hold words."""
    counts = np.diff(first)
    each = -(-counts // STRETCH)
    base = np.cumsum(each) - each
    within = np.arange(first[-1]) - np.repeat(first[:-1], counts)
    cell = (np.repeat(base, counts) + within // STRETCH) * STRETCH + within % STRETCH
    there = np.zeros(int(each.sum()) * STRETCH, bool)
    there[cell] = True
    return cell, there.reshape(-1, STRETCH)


def marginals(scores: np.ndarray, there: np.ndarray, transitions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward-backward over all stretches at once: each word's label probabilities and the expected transitions.

    ``scores`` is stretches x words x labels; words stand at the front of a stretch.
    """
    emit = np.exp(scores - scores.max(2, keepdims=True))
    step = np.exp(transitions).astype(scores.dtype)
    forward, backward = np.ones_like(emit), np.ones_like(emit)
    forward[:, 0] = emit[:, 0]
    for t in range(1, STRETCH):
        row = (forward[:, t - 1] @ step) * emit[:, t]
        forward[:, t] = row / row.sum(1, keepdims=True)
    for t in range(STRETCH - 2, -1, -1):
        row = (backward[:, t + 1] * emit[:, t + 1]) @ step.T
        backward[:, t] = np.where(there[:, t + 1, None], row / row.sum(1, keepdims=True), 1)
    both = forward * backward
    both /= both.sum(2, keepdims=True)
    moves = np.zeros_like(step)
    for t in range(1, STRETCH):
        left, right = forward[:, t - 1], emit[:, t] * backward[:, t]
        moves += step * ((left * (there[:, t] / ((left @ step) * right).sum(1))[:, None]).T @ right)
    return both, moves


def usual_features(features: np.ndarray, sizes: np.ndarray, number: np.ndarray, label: np.ndarray, n: int) -> np.ndarray:
    """Log frequency of each feature in the words of each language."""
    words = np.bincount(number * n + label, minlength=len(sizes) * n).reshape(-1, n)
    counts = np.stack([np.bincount(features, np.repeat(words[:, k], sizes), FEATURES) for k in range(n)], 1) + 0.5
    return np.log(counts / counts.sum(0)).astype(np.float32)


def familiar_words(usual: np.ndarray, features: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Mean log frequency of each word's features in each language."""
    return np.add.reduceat(usual[features], np.cumsum(sizes) - sizes) / sizes[:, None]


def familiarity(each: np.ndarray, first: np.ndarray, spread: float) -> np.ndarray:
    """The mean over each text's words, with three standard errors in favour of the text."""
    done = np.concatenate([np.zeros(1), np.cumsum(each, dtype=np.float64)])
    counts = np.maximum(np.diff(first), 1)
    return (done[first[1:]] - done[first[:-1]]) / counts + 3 * spread / np.sqrt(counts)


def least_familiarity(features: np.ndarray, sizes: np.ndarray, number: np.ndarray, top: np.ndarray, label: np.ndarray,
                      first: np.ndarray, n: int) -> tuple[np.ndarray, float]:
    """The level of each language that its own texts reach when they are held out, and the words' standard deviation.

    ``top`` is the likeliest language of each word, ``label`` that of its text.
    """
    turn = np.repeat(np.arange(len(first) - 1) % TURNS, np.diff(first))
    each = np.zeros(len(number))
    for k in range(TURNS):
        out = turn == k
        usual = usual_features(features, sizes, number[~out], top[~out], n)
        each[out] = familiar_words(usual, features, sizes)[number[out], top[out]]
    spread = float(each.std()) if len(each) else 0.0
    some = np.diff(first) > 0
    found, language = familiarity(each, first, spread)[some], label[first[:-1][some]]
    levels = np.full(n, -np.inf)
    for k in np.unique(language):
        low, middle = np.percentile(found[language == k], [0, 50])
        levels[k] = middle - FOREIGN * (middle - low)
    known = np.isfinite(levels)
    if known.any():  # the sample may lack a language's oddest texts, so none is held to more than most are
        levels[known] = np.minimum(levels[known], np.median(levels[known]))
    return levels, spread


def fit(texts: list[str], languages: list[str]) -> Model:
    """Maximises the likelihood of the texts' languages as labels of their words, by resilient gradient steps."""
    names = sorted(set(languages))
    words = split_words(pa.array(texts, pa.string()))
    _, chosen, number = np.unique(words.hash, return_index=True, return_inverse=True)
    features, sizes = word_features(words, chosen)
    features = features.astype(np.int32)
    owner = np.repeat(np.arange(len(chosen)), sizes)
    cell, there = stretches(words.first)
    label = np.repeat([names.index(x) for x in languages], np.diff(words.first))
    n = len(names)
    weights, transitions = np.zeros((FEATURES, n)), np.zeros((n, n))
    gold = np.zeros((there.size, n), np.float32)
    gold[cell, label] = 1
    same = (there[:, 1:].sum(1) @ gold.reshape(*there.shape, n)[:, 0]) * np.eye(n)
    rates = [np.full_like(weights, 0.1), np.full_like(transitions, 0.1)]
    before = [np.zeros_like(weights), np.zeros_like(transitions)]
    for _ in range(STEPS):
        by_word = np.stack([np.bincount(owner, weights[features, k], len(chosen)) for k in range(n)], 1)
        scores = np.zeros((there.size, n), np.float32)
        scores[cell] = by_word[number]
        likely, moves = marginals(scores.reshape(*there.shape, n), there, transitions)
        missing = (gold - likely.reshape(-1, n))[cell]
        by_word = np.stack([np.bincount(number, missing[:, k], len(chosen)) for k in range(n)], 1)
        slopes = [np.stack([np.bincount(features, by_word[owner, k], FEATURES) for k in range(n)], 1) - 0.5 * weights,
                  same - moves - 0.5 * transitions]
        for value, slope, rate, old in zip((weights, transitions), slopes, rates, before, strict=True):
            rate *= np.where(slope * old > 0, 1.2, np.where(slope * old < 0, 0.5, 1))
            np.clip(rate, 1e-4, 0.5, out=rate)
            value += np.sign(slope) * rate * (np.abs(slope) > 1e-3)
            old[:] = slope
    top = likely.reshape(-1, n)[cell].argmax(1)
    return Model(names, weights.astype(np.float32), transitions, usual_features(features, sizes, number, top, n),
                 *least_familiarity(features, sizes, number, top, label, words.first, n))


def no_model() -> Model:
    return Model([], np.zeros((FEATURES, 0), np.float32), np.zeros((0, 0)), np.zeros((FEATURES, 0), np.float32), np.zeros(0), 0.0)


def fit_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Fits one model on all rows; their order does not matter, so a task that runs again gives the same model."""
    rows = sorted((r["text"], r["lang"]) for batch in batches for r in batch.to_pylist())
    model = fit(*map(list, zip(*rows, strict=True))) if rows else no_model()
    yield pa.RecordBatch.from_arrays(
        [pa.array([model.languages], pa.list_(pa.string())), pa.array([model.weights.tobytes()]),
         pa.array([model.transitions.tobytes()]), pa.array([model.usual.tobytes()]), pa.array([model.levels.tobytes()]),
         pa.array([model.spread])], ["languages", "weights", "transitions", "usual", "levels", "spread"])


def fit_sample(docs: DataFrame) -> Model:
    """Fits a model on about ``FIT_DOCUMENTS`` documents of each of the most frequent languages of ``docs``.

    Needs ``text`` and ``lang``; rows without either are left out.  The sample is
    bounded, so one task fits the model and the driver only receives it.
    """
    prepare_workers(docs.sparkSession)
    known = docs.filter("lang IS NOT NULL AND text IS NOT NULL")
    counts = known.groupBy("lang").count().orderBy(F.desc("count")).limit(LANGUAGES).collect()
    if not counts:
        return no_model()
    share = F.create_map(*[F.lit(x) for r in counts for x in (r["lang"], min(1.0, FIT_DOCUMENTS / r["count"]))])[F.col("lang")]
    chance = F.pmod(F.xxhash64("text"), F.lit(1 << 20)) / (1 << 20)
    found = known.filter(chance < share).select("text", "lang").repartition(1).mapInArrow(
        fit_batches, "languages array<string>, weights binary, transitions binary, usual binary, levels binary, spread double").collect()
    if not found:
        return no_model()
    names, n = found[0]["languages"], len(found[0]["languages"])
    return Model(names, np.frombuffer(found[0]["weights"], np.float32).reshape(FEATURES, n),
                 np.frombuffer(found[0]["transitions"]).reshape(n, n), np.frombuffer(found[0]["usual"], np.float32).reshape(FEATURES, n),
                 np.frombuffer(found[0]["levels"]), found[0]["spread"])


def label(docs: DataFrame, model: Model) -> DataFrame:
    """Replaces ``text`` by ``lang_pred``, ``score`` (the language's mean probability over the text's words), ``runs`` and ``known``.

    ``runs`` gives each stretch of words in one language: ``lang``, ``first_word``,
    ``last_word`` (exclusive).  A text without a letter, and every text if the
    model knows no language, is ``und`` with score 0 and no runs.  ``known`` is
    false for these and for texts whose words are too unusual in the languages
    they are labelled with: ``lang_pred`` is only the nearest language then.
    """
    prepare_workers(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)
    rest = [c for c in docs.columns if c not in ("text", "lang_pred", "score", "runs", "known")]
    lettered = F.when(F.col("text").rlike(r"\p{L}"), F.col("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        names, n = pa.array([*model.languages, "und"]), len(model.languages)
        for batch in (s for b in batches for s in slices(b)):
            words = split_words(batch.column("text"))
            counts = np.diff(words.first)
            best, score, known = np.full(len(counts), n), np.zeros(len(counts)), np.zeros(len(counts), bool)
            marks, bounds = np.zeros(0, np.int64), np.zeros(len(counts) + 1, np.int64)
            top = marks
            if n and len(words.hash):
                _, chosen, number = np.unique(words.hash, return_index=True, return_inverse=True)
                features, sizes = word_features(words, chosen)
                by_word = np.add.reduceat(model.weights[features], np.cumsum(sizes) - sizes)
                cell, there = stretches(words.first)
                scores = np.zeros((there.size, n), np.float32)
                scores[cell] = by_word[number]
                likely = marginals(scores.reshape(*there.shape, n), there, model.transitions)[0].reshape(-1, n)[cell]
                done = np.concatenate([np.zeros((1, n)), np.cumsum(likely, 0, dtype=np.float64)])
                share = (done[words.first[1:]] - done[words.first[:-1]]) / np.maximum(counts, 1)[:, None]
                some = counts > 0
                best[some], score[some] = share[some].argmax(1), np.clip(share[some].max(1), 0, 1)
                top = likely.argmax(1)
                each = familiar_words(model.usual, features, sizes)[number, top]
                known[some] = familiarity(each, words.first, model.spread)[some] >= model.levels[best[some]]
                new = np.append(True, top[1:] != top[:-1])
                new[words.first[:-1][some]] = True
                marks = np.flatnonzero(new)
                bounds = np.searchsorted(marks, words.first)
            text = np.searchsorted(words.first, marks, side="right") - 1
            ends = np.minimum(np.append(marks[1:], len(words.hash)), words.first[text + 1])
            runs = pa.StructArray.from_arrays([
                names.take(pa.array(top[marks])), pa.array(marks - words.first[text], pa.int32()),
                pa.array(ends - words.first[text], pa.int32())], ["lang", "first_word", "last_word"])
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in rest), names.take(pa.array(best)), pa.array(score),
                 pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), runs), pa.array(known)],
                [*rest, "lang_pred", "score", "runs", "known"])

    added = StructType.fromDDL(
        "lang_pred string, score double, runs array<struct<lang: string, first_word: int, last_word: int>>, known boolean")
    schema = StructType(docs.select(*rest).schema.fields + added.fields)
    return docs.select(*rest, lettered.alias("text")).mapInArrow(run, schema)


def in_known_language(docs: DataFrame) -> DataFrame:
    """The documents written in one of the corpus's own labelled languages, all columns kept.

    Texts without a letter and texts in other languages go, and all documents if none has a label.
    """
    found = label(docs.select(F.struct("*").alias("doc"), "text"), fit_sample(docs))
    return found.filter("known").select("doc.*")


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of them."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    return label(docs.select("doc_id", "text", held_out.alias("held_out")), fit_sample(docs.filter(~held_out))).select(
        "doc_id", "held_out", "lang_pred", "score")
