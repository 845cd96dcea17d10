"""Draws the documents that look most like a target text collection, by importance resampling.

Texts are compared by hashed counts of single words and word pairs.  A
document's weight is the mean log-ratio of its features in the target and in
the whole corpus; Gumbel noise from the document's id turns the highest sums of
weight and noise into a sample without replacement, drawn in proportion to the
ratios.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat
from math import floor, log
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockflow.llm.tables import prepare_workers, stored
from stockflow.llm.words import slices, text_bytes
from stockflow.operators.numbering import numbered


@dataclass(frozen=True)
class Settings:
    """``longest`` words make the longest feature; documents below ``least_words`` are not drawn."""

    buckets: int = 10_000
    longest: int = 2
    least_words: int = 20
    percent: int = 25
    seed: int = 7


#: Lower-cases A-Z and blanks all ASCII but letters and digits; bytes of other characters stay.
WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))


def features(text: bytes, longest: int) -> tuple[int, list[int]]:
    """The number of words, and the checksum of every run of up to ``longest`` words joined by single spaces.

    The checksum of a run goes on from that of the run without its last word.
    """
    words = text.translate(WORD_BYTES).split()
    runs = list(map(crc32, words))
    found = list(runs)
    for size in range(1, longest):
        runs = list(map(crc32, words[size:], map(crc32, repeat(b" "), runs)))
        found += runs
    return len(words), found


def each_text(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    for batch in (s for b in batches for s in slices(b)):
        data, bounds = text_bytes(batch.column("text"))
        yield batch, [data[a:b] for a, b in zip(bounds.tolist(), bounds[1:].tolist(), strict=False)]


def bucket_counts(texts: DataFrame, settings: Settings) -> dict[int, int]:
    """How many features of all texts fall into each bucket; one row per bucket comes to the driver."""
    prepare_workers(texts.sparkSession)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: Counter[int] = Counter()
        for _, part in each_text(batches):
            for text in part:
                checksums = np.array(features(text, settings.longest)[1], np.int64)
                total.update((checksums % settings.buckets).tolist())
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(total), pa.int64()), pa.array(list(total.values()), pa.int64())], ["bucket", "n"])

    found = texts.select("text").mapInArrow(count, "bucket bigint, n bigint").groupBy("bucket").agg(F.sum("n").alias("n"))
    return {r["bucket"]: r["n"] for r in found.collect()}


def gains(corpus: dict[int, int], target: dict[int, int], buckets: int) -> np.ndarray:
    """Thousandths of the log-ratio of each bucket's share in the target and in the corpus, with one more feature in each."""
    all_corpus, all_target = sum(corpus.values()) + buckets, sum(target.values()) + buckets
    return np.array([
        floor(1000 * log((target.get(b, 0) + 1) * all_corpus / ((corpus.get(b, 0) + 1) * all_target)))
        for b in range(buckets)], np.int64)


def weighted(docs: DataFrame, gain: np.ndarray, settings: Settings) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_features`` and ``weight`` of every row."""
    prepare_workers(docs.sparkSession)

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, part in each_text(batches):
            rows = []
            for text in part:
                n_words, checksums = features(text, settings.longest)
                total = int(gain[np.array(checksums, np.int64) % settings.buckets].sum())
                rows.append((n_words, len(checksums), total // len(checksums) if checksums else 0))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array(c, pa.int64()) for c in zip(*rows, strict=True))],
                ["doc_id", "n_words", "n_features", "weight"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        weigh, "doc_id bigint, n_words bigint, n_features bigint, weight bigint")


def resample(docs: DataFrame, target: DataFrame, settings: Settings | None = None) -> DataFrame:
    """Every row's ``doc_id``, ``n_features``, ``weight``, ``score`` and ``rank``, which is null if it was not drawn.

    ``docs`` needs ``doc_id`` and ``text``, ``target`` ``text``; other columns
    are ignored.  Null and empty texts have no features, weight 0, and are never
    drawn.  Equal scores go by the smaller id, null ids last; repeated rows take
    part each.  An empty target gives every feature the chance of an unseen one.
    """
    settings = settings or Settings()
    gain = gains(bucket_counts(docs, settings), bucket_counts(target, settings), settings.buckets)
    id_hash = F.sha2(F.concat(F.lit(f"{settings.seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    chance = (F.conv(F.substring(id_hash, 1, 8), 16, 10).cast("double") + 0.5) / float(1 << 32)
    noise = F.floor(-1000 * F.log(-F.log(chance)))
    rows = stored(weighted(docs, gain, settings).withColumn("score", F.col("weight") + noise), "weights")
    able = rows.filter(F.col("n_words") >= settings.least_words)
    n_drawn = settings.percent * able.count() // 100
    ordered = numbered(able, [F.desc("score"), F.asc_nulls_last("doc_id")], "rank")
    ranked = ordered.withColumn("rank", F.when(F.col("rank") <= n_drawn, F.col("rank")))
    rest = rows.filter(F.col("n_words") < settings.least_words).withColumn("rank", F.lit(None).cast("long"))
    return ranked.unionByName(rest).select("doc_id", "n_features", "weight", "score", "rank")


def document_draw(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A quarter of all documents of 20 words or more, drawn to resemble the benchmark texts."""
    return resample(spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
