"""Byte-pair encoding and decoding of a corpus with a compiled lexicon of its frequent words."""

from __future__ import annotations

import heapq
import tempfile
import uuid
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, SparkFiles
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockflow.llm.encoding import Memo, Runs, WordVocabulary, byte_characters, encode_texts, ragged, read_model
from stockflow.llm.lexicon import Lexicon, lexicon_file
from stockflow.llm.tables import prepare_workers, stored
from stockflow.llm.words import slices

#: Words compiled into the lexicon.  Others are merged when they occur, with the same result.
LEXICON_WORDS = 100_000
#: Words that a worker keeps beside the lexicon, which holds the frequent ones.
REMEMBERED = 150_000
#: Longer pieces are merged one at a time, in time that grows little faster than their length.
TABLE_BYTES = 64
NEVER = np.iinfo(np.int64).max


class Merger:
    """Applies a vocabulary's merges to pieces of text: always the earliest rule that fits, leftmost first."""

    def __init__(self, vocabulary: WordVocabulary):
        ids = vocabulary.ids
        self.size = len(ids) + len(vocabulary.specials)
        letters = byte_characters()
        self.inner = np.array([ids[c] for c in letters], np.int64)
        self.last = np.array([ids[c + "</w>"] for c in letters], np.int64)
        pairs = np.array([ids[a] * self.size + ids[b] for a, b in vocabulary.merges], np.int64)
        order = np.argsort(pairs)
        self.pairs = pairs[order]
        self.ranks = order
        self.results = np.array([ids[a + b] for a, b in vocabulary.merges], np.int64)

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The merge rule of each pair of symbols, NEVER if there is none; negative symbols have none."""
        key = left * self.size + right
        at = np.minimum(np.searchsorted(self.pairs, key), len(self.pairs) - 1)
        return np.where((self.pairs[at] == key) & (left >= 0) & (right >= 0), self.ranks[at], NEVER)

    def __call__(self, pieces: list[bytes]) -> list[np.ndarray]:
        found: list[np.ndarray] = [np.zeros(0, np.int64)] * len(pieces)
        by_size: dict[int, list[int]] = {}
        for i, p in enumerate(pieces):
            by_size.setdefault(len(p), []).append(i)
        for size, members in by_size.items():
            if size > TABLE_BYTES:
                for i in members:
                    found[i] = self.merge_long(pieces[i])
            elif size:
                table = np.frombuffer(b"".join(pieces[i] for i in members), np.uint8).reshape(-1, size)
                for i, row in zip(members, self.merge_table(table), strict=True):
                    found[i] = row
        return found

    def merge_table(self, text: np.ndarray) -> list[np.ndarray]:
        """Merges pieces of equal length together, one merge in each per turn."""
        symbols = self.inner[text]
        symbols[:, -1] = self.last[text[:, -1]]
        if text.shape[1] == 1:
            return list(symbols)
        ranks = self.rank(symbols[:, :-1], symbols[:, 1:])
        done, rows = [symbols[:0]] * len(text), np.arange(len(text))
        while len(rows):
            at = ranks.argmin(1)
            rule = ranks[np.arange(len(rows)), at]
            over = rule == NEVER
            for i, row, size in zip(rows[over], symbols[over], (symbols[over] >= 0).sum(1), strict=True):
                done[i] = row[:size]
            rows, symbols, ranks, at, rule = (x[~over] for x in (rows, symbols, ranks, at, rule))
            if not len(rows):
                break
            n = np.arange(len(rows))
            width = symbols.shape[1]
            tail = np.arange(width) > at[:, None]
            moved = np.concatenate([symbols[:, 1:], np.full((len(rows), 1), -1)], 1)
            symbols = np.where(tail, moved, symbols)
            symbols[n, at] = self.results[rule]
            moved = np.concatenate([ranks[:, 1:], np.full((len(rows), 1), NEVER)], 1)
            ranks = np.where(tail[:, :-1], moved, ranks)
            right = np.where(at + 1 < width, symbols[n, np.minimum(at + 1, width - 1)], -1)
            ranks[n, np.minimum(at, width - 2)] = np.where(
                at <= width - 2, self.rank(symbols[n, at], right), ranks[n, width - 2])
            before = np.flatnonzero(at > 0)
            ranks[before, at[before] - 1] = self.rank(symbols[before, at[before] - 1], symbols[before, at[before]])
        return done

    def merge_long(self, text: bytes) -> np.ndarray:
        raw = np.frombuffer(text, np.uint8)
        symbols = np.append(self.inner[raw[:-1]], self.last[raw[-1]])
        first = self.rank(symbols[:-1], symbols[1:])
        waiting = [(int(first[i]), i, i + 1) for i in np.flatnonzero(first < NEVER).tolist()]
        heapq.heapify(waiting)
        rules = dict(zip(self.pairs.tolist(), self.ranks.tolist(), strict=True))
        symbols, after = symbols.tolist(), list(range(1, len(text) + 1))
        before = list(range(-1, len(text) - 1))
        while waiting:
            rule, i, j = heapq.heappop(waiting)
            if symbols[i] < 0 or after[i] != j or rules.get(symbols[i] * self.size + symbols[j]) != rule:
                continue
            symbols[i], symbols[j], after[i] = int(self.results[rule]), -1, after[j]
            if after[i] < len(text):
                before[after[i]] = i
            for a, b in ((before[i], i), (i, after[i])):
                if a >= 0 and b < len(text) and (new := rules.get(symbols[a] * self.size + symbols[b])) is not None:
                    heapq.heappush(waiting, (new, a, b))
        return np.array([s for s in symbols if s >= 0], np.int64)


def merged(merger: Merger, pieces: list[bytes]) -> Runs:
    found = merger(pieces)
    return np.array([len(x) for x in found], np.int64), np.concatenate([np.zeros(0, np.int64), *found])


@lru_cache(maxsize=1)
def lexicon_encoder(model: str, path: str) -> Memo:
    vocabulary = WordVocabulary(model)
    merger, lexicon = Merger(vocabulary), Lexicon(path)

    def piece_ids(pieces: list[str]) -> Runs:
        words = [p.encode() for p in pieces]
        number = lexicon.find(words)
        known, unseen = np.flatnonzero(number >= 0), np.flatnonzero(number < 0)
        sizes, starts = np.zeros(len(words), np.int64), np.zeros(len(words), np.int64)
        starts[known] = lexicon.starts[number[known]]
        sizes[known] = lexicon.starts[number[known] + 1] - starts[known]
        sizes[unseen], ids = merged(merger, [words[i] for i in unseen.tolist()])
        starts[unseen] = len(lexicon.ids) + np.cumsum(sizes[unseen]) - sizes[unseen]
        return sizes, np.concatenate([lexicon.ids, ids])[ragged(starts, sizes)]

    return vocabulary.encoder(piece_ids, REMEMBERED)


Batches = Iterator[pa.RecordBatch]


def compile_batches(batches: Batches, model: str) -> Batches:
    """Compiles the pieces of all words into one lexicon; the order of the words does not matter."""
    words = [w for batch in batches for w in batch.column("word").to_pylist()]
    vocabulary = WordVocabulary(model)
    pieces = sorted({p.encode() for p in vocabulary.split(words)[1]})
    compiled = lexicon_file(pieces, *merged(Merger(vocabulary), pieces))
    yield pa.RecordBatch.from_arrays([pa.array([compiled], pa.binary())], ["lexicon"])


def compile_lexicon(docs: DataFrame, model: Broadcast[str], size: int = LEXICON_WORDS) -> str:
    """Compiles the most frequent words of all texts, ``size`` at most, and hands the file to every executor; returns its name.

    The number of words is bounded, so one task compiles them and the driver only passes the file on.
    """
    words = docs.select(F.explode(F.split(F.translate("text", "\n\t\r", "   "), " ")).alias("word")).filter("word != ''")
    counts = stored(words.groupBy("word").agg(F.count("*").alias("n")).filter("n > 1"), "words")
    by_count = Window.orderBy(F.desc("n"))
    least = (counts.groupBy("n").agg(F.count("*").alias("words")).withColumn("words", F.sum("words").over(by_count))
             .filter(F.col("words") <= size).agg(F.min("n")).first()[0])
    found = counts.filter(F.col("n") >= F.lit(least)).select("word").repartition(1).mapInArrow(
        lambda batches: compile_batches(batches, model.value), "lexicon binary").collect()
    nothing = np.zeros(0, np.int64)
    path = Path(tempfile.mkdtemp(prefix="lexicon-")) / f"lexicon-{uuid.uuid4().hex}"
    path.write_bytes(found[0]["lexicon"] if found else lexicon_file([], nothing, nothing))
    docs.sparkSession.sparkContext.addFile(str(path))
    return path.name


def encode_batches(batches: Batches, model: str, lexicon: str) -> Batches:
    encoder = lexicon_encoder(model, SparkFiles.get(lexicon))
    for batch in (s for b in batches for s in slices(b)):
        sizes, ids = encode_texts(encoder, batch.column("text").to_pylist())
        bounds = np.concatenate([[0], np.cumsum(sizes * 4)]).astype(np.int32)
        packed = pa.Array.from_buffers(pa.binary(), batch.num_rows,
                                       [None, pa.py_buffer(bounds), pa.py_buffer(ids.astype("<u4"))])
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), packed], ["doc_id", "ids"])


def decode_batches(batches: Batches, model: str) -> Batches:
    tokens = token_texts(model)
    for batch in (s for b in batches for s in slices(b, "ids")):
        texts = [b" ".join(map(tokens.__getitem__, np.frombuffer(ids or b"", "<u4").tolist()))
                 for ids in batch.column("ids").to_pylist()]
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("ids"), pa.array(texts, pa.binary()).cast(pa.string())],
            ["doc_id", "ids", "decoded"])


def encode(docs: DataFrame, model: str, decoded: bool = False) -> DataFrame:
    """``doc_id`` and ``ids``, the token ids of every row's text as little-endian unsigned 32-bit integers.

    Needs ``doc_id`` and ``text``; other columns are ignored.  Null and empty
    texts have no ids; repeated rows are encoded each.  ``model`` is a
    tokenizer's JSON text.  ``decoded`` adds what ``decode`` makes of the ids,
    in the same pass.
    """
    spark = docs.sparkSession
    prepare_workers(spark)
    shared = spark.sparkContext.broadcast(model)
    lexicon = compile_lexicon(docs, shared)

    def run(batches: Batches) -> Batches:
        encoded = encode_batches(batches, shared.value, lexicon)
        return decode_batches(encoded, shared.value) if decoded else encoded

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id bigint, ids binary" + ", decoded string" * decoded)


def decode(encoded: DataFrame, model: str) -> DataFrame:
    """Adds ``decoded`` to rows with ``doc_id`` and ``ids``: the tokens' texts, parted by spaces.

    The vocabulary has no decoder of its own, so word-end marks and byte
    characters stay as they are.  Null ids give an empty text.
    """
    prepare_workers(encoded.sparkSession)
    shared = encoded.sparkSession.sparkContext.broadcast(model)
    return encoded.select("doc_id", "ids").mapInArrow(
        lambda batches: decode_batches(batches, shared.value), "doc_id bigint, ids binary, decoded string")


@lru_cache(maxsize=2)
def token_texts(model: str) -> list[bytes]:
    vocabulary = WordVocabulary(model)
    texts = {i: t.encode() for t, i in (*vocabulary.ids.items(), *vocabulary.specials.items())}
    return [texts.get(i, b"") for i in range(max(texts) + 1)]


def document_encoding(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token counts and checksums of every document's ids and decoded text."""
    return encode(spark.read.parquet(f"{sf_dir}/documents.parquet"), read_model(), decoded=True).select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))
