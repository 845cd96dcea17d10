"""Toxic passages by maximum-scoring segments of word log-odds.

Words and word beginnings get the log-odds of standing in toxic rather than
other documents, with a Dirichlet prior from all of them, so rare ones need
evidence.  Beginnings find a word in all its endings.  A linear scan finds every
segment that scores higher than its parts, and extreme-value theory says how
surprising the best ones are in a clean text of the same length.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockflow.llm.tables import prepare_workers, stored
from stockflow.llm.words import Words, range_hashes, slices, split_words

#: Weight of the prior, in words.
PRIOR = 1000.0
#: Standard errors by which the log-odds of a word or beginning must exceed zero.
SIGNIFICANT = 3.0
#: Toxic documents that must hold a word or beginning before it can tell anything.
LEAST_DOCUMENTS = 5
#: Labelled documents to learn from; of more, a fixed sample of about so many is taken.
LABELLED = 200_000
#: Tasks that count words in labelled texts.  Each returns a row per word, so their number does not follow the texts'.
COUNTERS = 12
#: Characters of the beginnings that count beside whole words.
BEGINNINGS = (5, 6, 7, 8)
#: What each further word costs a passage, so that it must be dense in telling words.
STEP = 0.5
#: The same for the evidence on a whole text, through which telling words may be scattered.
TEXT_STEP = 0.02
#: Scores beyond this are as good as certain.
HIGHEST = 60.0
PUNCTUATION = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~0123456789"
COUNTS = ["toxic", "clean", "toxic_squares", "clean_squares"]


@dataclass
class Model:
    """Hashes of telling words and beginnings in ascending order, their log-odds and how sure these are.

    ``weights`` turn a text's best segment and length into the chance of being toxic.
    """

    words: np.ndarray = field(default_factory=lambda: np.zeros(0, np.uint64))
    scores: np.ndarray = field(default_factory=lambda: np.zeros(0))
    certainty: np.ndarray = field(default_factory=lambda: np.zeros(0))
    rate: float = 1.0
    weights: tuple[float, float, float] = (1.0, 0.0, 0.0)


def plain(text: str = "text") -> Column:
    """Text with punctuation and digits blanked, so that words match whatever stands beside them."""
    return F.translate(text, PUNCTUATION, " " * len(PUNCTUATION)).alias("text")


Segment = tuple[float, int, int]


def plain(text: str = "text") -> Column:
    """Text with punctuation and digits blanked, so that words match whatever stands beside them."""
    return F.translate(text, PUNCTUATION, " " * len(PUNCTUATION)).alias("text")


def segments(at: np.ndarray, scores: np.ndarray, step: float = STEP) -> list[Segment]:
    """All maximal scoring segments, as (score, first word, last word), in time linear in the telling words.

    ``at`` and ``scores`` are the places and scores of the words above zero; all
    others cost ``step``.  A segment is maximal if none of its parts scores
    higher and it is not part of such a segment.
    """
    stack: list[tuple[float, float, int, int]] = []
    total, last = 0.0, -1
    for place, score in zip(at.tolist(), scores.tolist(), strict=True):
        total -= step * (place - last - 1)
        left, right, first = total, total + score, place
        while True:
            k = next((k for k in range(len(stack) - 1, -1, -1) if stack[k][0] < left), None)
            if k is None or stack[k][1] >= right:
                break
            left, first = stack[k][0], stack[k][2]
            del stack[k:]
        stack.append((left, right, first, place))
        total, last = right, place
    return [(right - left, first, place) for left, right, first, place in stack]


def features(words: Words) -> Iterator[np.ndarray]:
    """Hashes of all words, then of their beginnings of each length; 0 where a word is shorter."""
    yield words.hash
    if not len(words.hash):
        return
    lead = (np.frombuffer(words.data, np.uint8) & 0xC0) != 0x80
    places = np.append(np.flatnonzero(lead), len(words.data))
    first = np.searchsorted(places, words.start)
    for size in BEGINNINGS:
        end = places[np.minimum(first + size, len(places) - 1)]
        long = (end <= words.end) & (first + size < len(places))
        found = np.zeros(len(words.hash), np.uint64)
        found[long] = range_hashes(words.data, words.start[long], end[long]) ^ np.uint64(size)
        yield found


def toxic_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many documents hold each word and beginning."""
    for batch in (s for b in batches for s in slices(b)):
        words = split_words(batch.column("text"))
        each = np.stack(list(features(words)))
        held = [np.unique(each[:, words.of(d)]) for d in range(batch.num_rows)]
        found, n = np.unique(np.concatenate(held), return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(n)], ["word", "n"])


def count_features(batches: Iterator[pa.RecordBatch], known: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Occurrences of the ``known`` features in either class, and their squares per document; word 0 stands for all words."""
    total = np.zeros((len(COUNTS), len(known) + 1))
    for batch in (s for b in batches for s in slices(b)):
        words = split_words(batch.column("text"))
        sizes = np.diff(words.first)
        text = np.repeat(np.arange(batch.num_rows), sizes)
        keys = []
        for hashes in features(words):
            place = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
            hit = known[place] == hashes
            keys.append(text[hit] * len(known) + place[hit])
        key, n = np.unique(np.concatenate(keys), return_counts=True)
        toxic = batch.column("toxic").to_numpy()
        marked, place = toxic[key // len(known)], key % len(known)
        for row, weight in zip(total, (n * marked, n * (1 - marked), n * n * marked, n * n * (1 - marked)), strict=True):
            row[:-1] += np.bincount(place, weight, len(known))
        total[:2, -1] += (sizes * toxic).sum(), (sizes * (1 - toxic)).sum()
    seen = np.flatnonzero(total.any(0))
    yield pa.RecordBatch.from_arrays(
        [pa.array(np.append(known, np.uint64(0))[seen].view(np.int64)), *(pa.array(row[seen]) for row in total)], ["word", *COUNTS])


def partial_counts(known: DataFrame, words: np.ndarray) -> DataFrame:
    """What :func:`count_features` finds in the labelled texts, from ``COUNTERS`` tasks at most."""
    candidates = known.sparkSession.sparkContext.broadcast(words)
    schema = "word bigint, " + ", ".join(f"{c} double" for c in COUNTS)
    return known.coalesce(COUNTERS).mapInArrow(lambda b: count_features(b, candidates.value), schema)


def log_odds(words: np.ndarray, counts: np.ndarray, totals: np.ndarray) -> Model:
    """The features that speak for toxicity.

    The error of a log-odds grows with how unevenly documents hold the word, so
    that one long text full of a word proves little.  Of features that always
    stand together, such as beginnings of one word, the first counts.
    """
    toxic, clean, toxic_squares, clean_squares = counts
    prior = PRIOR * (toxic + clean) / totals.sum()
    a, b = toxic + prior, clean + prior
    score = np.log(a / (totals[0] + PRIOR - a)) - np.log(b / (totals[1] + PRIOR - b))
    error = np.sqrt((toxic_squares + prior) / a**2 + (clean_squares + prior) / b**2)
    _, apart = np.unique(counts, axis=1, return_index=True)
    keep = np.sort(apart[(score > SIGNIFICANT * error)[apart] & (score > STEP)[apart]])
    share = b[keep] / (totals[1] + PRIOR)
    return Model(words[keep], score[keep], (score / error)[keep], extreme_rate(score[keep], share))


def extreme_rate(scores: np.ndarray, share: np.ndarray) -> float:
    """The rate at which high segment scores get rarer in clean text: the positive root of E[exp(rate * score)] = 1."""
    low, high = 1e-3, 20.0
    for _ in range(60):
        rate = (low + high) / 2
        mean = (share * np.exp(rate * scores)).sum() + max(0.0, 1 - share.sum()) * np.exp(-rate * STEP)
        low, high = (low, rate) if mean > 1 else (rate, high)
    return low


def telling_words(words: Words, model: Model) -> np.ndarray:
    """Each word's score: that of its surest feature in the model, else 0."""
    scores, surest = np.zeros(len(words.hash)), np.zeros(len(words.hash))
    for hashes in features(words) if len(model.words) else ():
        place = np.minimum(np.searchsorted(model.words, hashes), len(model.words) - 1)
        better = (model.words[place] == hashes) & (model.certainty[place] > surest)
        scores[better], surest[better] = model.scores[place[better]], model.certainty[place[better]]
    return scores


def passages(docs: DataFrame, model: Model) -> DataFrame:
    """For every row its other columns as the struct ``row``, ``best``, ``length`` and ``segments``.

    ``segments`` are the passages whose score a clean text of that length is
    expected to reach less than once, in words of the text without punctuation;
    ``surprise`` says by how many powers of e they stay below that.  ``best`` is
    the highest score of a segment that may hold many other words, ``length``
    the logarithm of the text's words.
    """
    prepare_workers(docs.sparkSession)
    shared: Broadcast[Model] = docs.sparkSession.sparkContext.broadcast(model)
    rest = [F.col(f"`{c}`") for c in docs.columns if c != "text"]
    rows = docs.select(F.struct(*rest).alias("row"), plain())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in (s for b in batches for s in slices(b)):
            words = split_words(batch.column("text"))
            scores = telling_words(words, model)
            telling = np.flatnonzero(scores)
            bounds = np.searchsorted(telling, words.first)
            length = np.log(np.diff(words.first) + 1.0)
            found, best = [[] for _ in range(batch.num_rows)], np.zeros(batch.num_rows)
            for d in np.flatnonzero(np.diff(bounds)).tolist():
                some = telling[bounds[d]:bounds[d + 1]]
                best[d] = max(s[0] for s in segments(some - words.first[d], scores[some], TEXT_STEP))
                for score, first, last in segments(some - words.first[d], scores[some]):
                    if (excess := model.rate * score - length[d]) > 0:
                        found[d].append({"first_word": first, "last_word": last + 1, "surprise": excess})
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), pa.array(np.minimum(best, HIGHEST)), pa.array(length), pa.array(found, SEGMENTS)],
                ["row", "best", "length", "segments"])

    return rows.mapInArrow(run, f"row {rows.schema['row'].dataType.simpleString()}, best double, length double, "
                                "segments array<struct<first_word: int, last_word: int, surprise: double>>")


SEGMENTS = pa.list_(pa.struct([("first_word", pa.int32()), ("last_word", pa.int32()), ("surprise", pa.float64())]))


def fit(docs: DataFrame, labels: DataFrame) -> Model:
    """Learns from documents that ``labels`` (``doc_id``, ``toxic``) marks 0 or 1; conflicting marks count as toxic.

    With more than ``LABELLED`` marks a sample by id is taken, which bounds the
    model.  Labels are joined by sorting at every size and never broadcast.
    """
    spark = docs.sparkSession
    prepare_workers(spark)
    marks = labels.filter("toxic IS NOT NULL").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    share = LABELLED / max(marks.count(), LABELLED)
    marks = marks.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < share * (1 << 20))
    known = stored(docs.select("doc_id", plain()).join(marks.hint("merge"), "doc_id").select("text", "toxic"), "labelled")
    held = known.filter("toxic = 1").mapInArrow(toxic_features, "word bigint, n bigint").groupBy("word").agg(F.sum("n").alias("n"))
    often = held.filter((F.col("n") >= LEAST_DOCUMENTS) & (F.col("word") != 0)).select("word").toArrow()
    words = np.sort(often.column("word").to_numpy().astype(np.int64).view(np.uint64))
    if not len(words):
        return Model(weights=(1.0, 0.0, -3.0))
    counts = partial_counts(known, words).groupBy("word").agg(*(F.sum(c).alias(c) for c in COUNTS)).toArrow()
    found = counts.column("word").to_numpy().astype(np.int64).view(np.uint64)
    order = np.argsort(found)
    table = np.stack([counts.column(c).to_numpy()[order] for c in COUNTS])
    model = log_odds(found[order][1:], table[:, 1:], table[:2, 0])
    seen = (passages(known, model).groupBy(F.round("best", 1).alias("best"), F.round("length", 1).alias("length")).agg(
        F.sum("row.toxic").alias("toxic"), F.count("*").alias("n")).toArrow())
    model.weights = logistic(*(seen.column(c).to_numpy().astype(float) for c in ("best", "length", "toxic", "n")))
    return model


def logistic(best: np.ndarray, length: np.ndarray, toxic: np.ndarray, n: np.ndarray) -> tuple[float, float, float]:
    """Weights that turn a best score and a length into the chance of being toxic, by Newton's method with a weak prior."""
    beta = np.zeros(3)
    rows = np.stack([best, length, np.ones_like(best)], 1)
    for _ in range(60):
        p = 1 / (1 + np.exp(-np.clip(rows @ beta, -30, 30)))
        slope = rows.T @ (toxic - n * p) - 0.01 * beta
        beta += np.clip(np.linalg.solve((rows * (n * p * (1 - p))[:, None]).T @ rows + 0.01 * np.eye(3), slope), -2, 2)
    return float(beta[0]), float(beta[1]), float(beta[2])


def score(docs: DataFrame, model: Model) -> DataFrame:
    """Replaces ``text`` by ``score``, the chance of being toxic, and the toxic ``segments``.

    Other columns stay, but for those with one of these two names.  Null, empty
    and wordless texts have no segments and score like the shortest clean text.
    """
    slope, length, offset = model.weights
    chance = 1 / (1 + F.exp(-(F.col("best") * slope + F.col("length") * length + offset)))
    rows = passages(docs.drop("score", "segments"), model)
    return rows.select("row.*", chance.alias("score"), "segments")


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The toxicity of every document, learned from the labels of four fifths of them."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))
    model = fit(docs.filter(~held_out), spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return score(docs.select("doc_id", "text", held_out.alias("held_out")), model).select(
        "doc_id", "held_out", "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
