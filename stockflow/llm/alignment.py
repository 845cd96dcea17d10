"""Which tokens of two vocabularies stand for the same text, over a whole corpus.

Texts that repeat are encoded and aligned once: documents are grouped by their
full text, each different text counts as often as it occurs, and its measures
then go to all documents that hold it.
"""

from __future__ import annotations

import os
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockflow.llm.aligner import BROKEN, Aligner, chunks_of, group_texts
from stockflow.llm.encoding import Memo, Runs, read_model, run_sums
from stockflow.llm.tables import prepare_workers, stored
from stockflow.llm.words import slices

#: Most pairs kept in every worker's memory; the counts of the others are joined.
FREQUENT_PAIRS = 1 << 20
REMEMBERED_CHUNKS = 200_000
#: A text that more than one in so many documents hold is sent to all tasks instead of shuffled by; at most as many exist.
COMMON_TEXTS = 1000

NUMBERS = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"]
MEASURES = "key binary, copies bigint, " + "".join(f"{n} bigint, " for n in NUMBERS) + "groups string, rare array<bigint>"
Batches = Iterator[pa.RecordBatch]


@dataclass(frozen=True)
class Vocabularies:
    """The text of a byte-level tokenizers file (A) and the bytes of a sentencepiece model (B)."""

    a: str
    b: bytes


def read_vocabularies(folder: str | None = None) -> Vocabularies:
    """The two vocabularies in ``folder``, by default the one that ``TOKENIZER_DIR`` names."""
    folder = folder or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, "piece_bpe_32k.model"), "rb") as file:
        return Vocabularies(read_model(os.path.join(folder, "byte_bpe_50k.json")), file.read())


@lru_cache(maxsize=1)
def aligner(vocabularies: Vocabularies) -> Aligner:
    return Aligner(vocabularies.a, vocabularies.b)


@lru_cache(maxsize=1)
def linker(vocabularies: Vocabularies) -> Memo:
    """From chunks to their linked pairs; a chunk that is not whole has the pair ``BROKEN``."""

    def compute(chunks: list[str]) -> Runs:
        links = aligner(vocabularies).link(chunks)
        broken = np.flatnonzero(~links.whole)
        sizes = links.sizes.copy()
        sizes[broken] = 1
        return sizes, np.insert(links.pairs, (np.cumsum(links.sizes) - links.sizes)[broken], BROKEN)

    return Memo(compute, REMEMBERED_CHUNKS)


def count_pairs(batches: Batches, vocabularies: Vocabularies) -> Batches:
    """How many documents hold each pair linked, for parts of the texts."""
    for batch in (s for b in batches for s in slices(b)):
        split = [chunks_of(t) for t in batch.column("text").to_pylist()]
        sizes, pairs = linker(vocabularies)([c for chunks in split for c in chunks])
        text = np.repeat(np.arange(len(split)), run_sums(sizes, np.array([len(c) for c in split], np.int64)))
        intact = ~np.isin(text, text[pairs == BROKEN])
        text, pairs = text[intact], pairs[intact]
        once = np.unique(text.astype(np.uint64) << np.uint64(32) | pairs)
        found, number = np.unique(once.astype(np.uint32), return_inverse=True)
        copies = batch.column("copies").to_numpy()[(once >> np.uint64(32)).astype(np.int64)]
        yield pa.RecordBatch.from_arrays(
            [pa.array(found.astype(np.int64)), pa.array(np.bincount(number, copies, len(found)).astype(np.int64))], ["pair", "n"])


@dataclass
class PairCounts:
    """Sorted pairs, how many documents hold each, and whether none with the same first token is held by more."""

    pairs: np.ndarray
    n: np.ndarray
    best: np.ndarray


class Measured:
    """Chunks' measures, groups and the pairs that ``counts`` lacks, computed once per chunk."""

    def __init__(self, aligner: Aligner, counts: PairCounts):
        self.aligner, self.counts = aligner, counts
        self.forget()

    def forget(self) -> None:
        self.number: defaultdict[str, int] = defaultdict()
        self.number.default_factory = self.number.__len__
        self.values, self.groups, self.rare = np.zeros((0, len(NUMBERS)), np.int64), [], {}
        self.whole = np.zeros(0, bool)

    def add(self, chunks: list[str]) -> None:
        links, known = self.aligner.link(chunks), self.counts
        at = np.minimum(np.searchsorted(known.pairs, links.pairs), max(len(known.pairs) - 1, 0))
        found = known.pairs[at] == links.pairs if len(known.pairs) else np.zeros(len(links.pairs), bool)
        n, best = np.zeros(len(at), np.int64), np.zeros(len(at), np.int64)
        n[found], best[found] = known.n[at[found]], known.best[at[found]]
        groups = np.diff(np.searchsorted(links.groups, links.chunk_ends, side="right"), prepend=0)
        values = np.stack([links.a.sizes, links.b.sizes, groups, links.sizes, run_sums(best, links.sizes), run_sums(n, links.sizes)], 1)
        chunk = np.repeat(np.arange(len(chunks)), links.sizes)
        for i in np.unique(chunk[~found]).tolist():
            self.rare[len(self.values) + i] = links.pairs[(chunk == i) & ~found].tolist()
        self.values = np.concatenate([self.values, values])
        self.whole = np.concatenate([self.whole, links.whole])
        self.groups += group_texts(links)

    def __call__(self, texts: list[list[str]]) -> tuple[np.ndarray, list[str], list[list[int]]]:
        """The numbers, groups and rare pairs of each text, given as its chunks."""
        if len(self.number) > REMEMBERED_CHUNKS:
            self.forget()
        known = len(self.number)
        chunks = [list(map(self.number.__getitem__, text)) for text in texts]
        if new := list(islice(reversed(self.number), len(self.number) - known))[::-1]:
            self.add(new)
        values, groups, rare = np.zeros((len(texts), len(NUMBERS)), np.int64), [], []
        for i, text in enumerate(chunks):
            whole = bool(self.whole[text].all())
            values[i] = self.values[text].sum(0) if whole else 0
            groups.append(";".join([self.groups[c] for c in text]) if whole else "")
            rare.append([p for c in text for p in self.rare.get(c, ())] if whole and self.rare else [])
        return values, groups, rare


@lru_cache(maxsize=1)
def measurer(vocabularies: Vocabularies, counts: Broadcast[PairCounts]) -> Measured:
    return Measured(aligner(vocabularies), counts.value)


def measure_texts(batches: Batches, vocabularies: Vocabularies, counts: Broadcast[PairCounts]) -> Batches:
    for batch in (s for b in batches for s in slices(b)):
        values, groups, rare = measurer(vocabularies, counts)([chunks_of(t) for t in batch.column("text").to_pylist()])
        yield pa.RecordBatch.from_arrays(
            [batch.column("key"), batch.column("copies"), *(pa.array(c) for c in values.T), pa.array(groups, pa.string()),
             pa.array(rare, pa.list_(pa.int64()))], ["key", "copies", *NUMBERS, "groups", "rare"])


def text_key() -> Column:
    return F.unhex(F.sha2(F.nullif("text", F.lit("")), 256))


def distinct_texts(docs: DataFrame) -> DataFrame:
    """``text``, its ``key`` and ``copies``; copies collapse before the shuffle by full text."""
    texts = docs.filter("text != ''").groupBy("text").agg(F.count("*").alias("copies"))
    return stored(texts.withColumn("key", text_key()), "texts")


def pair_counts(texts: DataFrame, vocabularies: Broadcast[Vocabularies], size_b: int) -> DataFrame:
    """``pair``, ``n`` (documents that hold it) and ``best`` (no pair of the same first token has more)."""
    found = texts.select("text", "copies").mapInArrow(lambda b: count_pairs(b, vocabularies.value), "pair bigint, n bigint")
    sums = found.groupBy("pair").agg(F.sum("n").alias("n"))
    most = F.max("n").over(Window.partitionBy(F.expr(f"pair DIV {size_b}")))
    return stored(sums.withColumn("best", F.col("n") == most), "pairs")


def frequent(counts: DataFrame, limit: int) -> tuple[PairCounts, DataFrame]:
    """The most frequent pairs, ``limit`` at most and all of a count or none, and the table of the others."""
    by_count = Window.orderBy(F.desc("n"))
    least = (counts.groupBy("n").agg(F.count("*").alias("pairs")).withColumn("pairs", F.sum("pairs").over(by_count))
             .filter(F.col("pairs") <= limit).agg(F.min("n")).first()[0])
    often = F.col("n") >= F.lit(least) if least is not None else F.lit(False)
    rows = counts.filter(often).toArrow().sort_by("pair")
    columns = [rows.column(c).to_numpy() for c in ("pair", "n", "best")]
    return PairCounts(columns[0].astype(np.uint32), *columns[1:]), counts.filter(~often)


def with_rare_pairs(measures: DataFrame, rare: DataFrame) -> DataFrame:
    """Adds what the pairs outside of the workers' memory count for."""
    pairs = measures.filter(F.size("rare") > 0).select("key", F.explode("rare").alias("pair"))
    sums = (pairs.groupBy("key", "pair").agg(F.count("*").alias("links")).join(rare, "pair").groupBy("key")
            .agg(F.sum(F.col("links") * F.col("best").cast("long")).alias("more_best"), F.sum(F.expr("links * n")).alias("more")))
    return (measures.drop("rare").join(sums, "key", "left")
            .withColumn("n_best", F.col("n_best") + F.coalesce("more_best", F.lit(0)))
            .withColumn("count_sum", F.col("count_sum") + F.coalesce("more", F.lit(0))).drop("more_best", "more"))


def align(docs: DataFrame, vocabularies: Vocabularies, groups: Column | None = None,
          frequent_pairs: int = FREQUENT_PAIRS) -> DataFrame:
    """For every row ``doc_id``, the numbers of ``NUMBERS`` and ``groups``.

    ``n_a`` and ``n_b`` count tokens, ``n_groups`` the parts between bytes at
    which both vocabularies end a token, ``n_links`` the overlapping pairs.  A
    pair counts in as many documents as hold it: ``count_sum`` adds that up over
    the links, ``n_best`` counts the links whose pair no other of the same token
    of A beats.  ``groups`` reads ``a1,a2|b1;a3|b2,b3``; pass an expression over
    that column, such as a checksum, to carry less.

    Needs ``doc_id`` and ``text``; other columns are ignored.  Null and empty
    texts, and those whose bytes a vocabulary does not give back, have zeros and
    no groups.  Repeated rows and ids keep all their rows.
    """
    spark = docs.sparkSession
    prepare_workers(spark)
    shared = spark.sparkContext.broadcast(vocabularies)
    texts = distinct_texts(docs)
    often, rare = frequent(pair_counts(texts, shared, len(aligner(vocabularies).bytes_b)), frequent_pairs)
    counts = spark.sparkContext.broadcast(often)
    measures = texts.select("key", "copies", "text").mapInArrow(lambda b: measure_texts(b, shared.value, counts), MEASURES)
    measures = stored(measures.withColumn("groups", F.col("groups") if groups is None else groups), "measures")
    return to_documents(docs, with_rare_pairs(measures, rare))


def to_documents(docs: DataFrame, measures: DataFrame) -> DataFrame:
    """Gives every row its text's measures; very common texts, of which there are few, do not shuffle their rows."""
    ids = stored(docs.select(F.col("doc_id").cast("long"), text_key().alias("key")), "document_keys")
    common = F.col("copies") > F.lit(ids.count() // COMMON_TEXTS)
    columns: Sequence[str] = ["doc_id", *NUMBERS, "groups"]
    hot = F.broadcast(measures.filter(common))
    nothing = ids.filter("key IS NULL").select("doc_id", *(F.lit(0).cast("long").alias(n) for n in NUMBERS), F.lit("").alias("groups"))
    found = ids.join(hot, "key").select(*columns)
    others = ids.join(hot.select("key"), "key", "left_anti").join(measures.filter(~common), "key").select(*columns)
    return found.unionByName(others).unionByName(nothing)


def document_alignment(spark: SparkSession, sf_dir: str, tokenizers: str | None = None) -> DataFrame:
    """How the tokens of two public vocabularies align in every document, with a checksum of the groups."""
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return align(docs, read_vocabularies(tokenizers), digest).withColumnRenamed("groups", "groups_sha256")
