"""Near-duplicate documents by bottom-k sketches of their word shingles.

One hash function orders all shingles.  A document's sketch is its smallest
hashes; documents that share rare retained values are candidates, the sketch
of their union estimates the similarity, and the full shingle sets decide.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockflow.llm.components import components
from stockflow.llm.tables import packed, prepare_workers, scratch_folder, stored
from stockflow.llm.words import grams, mix, slices, split_words

SHINGLE_WORDS = 5
SKETCH = 32
#: Similar documents share this part of their sketches, but for a chance of about one in a million.
SHARED = 0.5
#: An estimate from a sketch of 32 may fall this far short of the similarity (over five standard deviations at 0.85).
MARGIN = 0.35


def shingle_sets(column: pa.Array) -> list[np.ndarray]:
    """The distinct shingles of each text, as sorted 63-bit hashes."""
    words = split_words(column)
    return [np.unique(grams(words.hash[words.of(d)], SHINGLE_WORDS) >> np.uint64(1)) for d in range(len(column))]


def sketches(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles``, a 128-bit fingerprint of the shingle set (``f1``, ``f2``) and ``sketch``."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (s for b in batches for s in slices(b)):
            sets = shingle_sets(batch.column("text"))
            prints = [[int(mix(s ^ np.uint64(salt)).sum(dtype=np.uint64)) for s in sets] for salt in (1, 2)]
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()),
                *(pa.array(np.array(p, np.uint64).view(np.int64)) for p in prints),
                pa.array([s[:SKETCH].view(np.int64) for s in sets], pa.list_(pa.int64())),
            ], ["doc_id", "n_shingles", "f1", "f2", "sketch"])

    prepare_workers(docs.sparkSession)
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        sketch, "doc_id bigint, n_shingles bigint, f1 bigint, f2 bigint, sketch array<bigint>")


def postings(sets: DataFrame) -> DataFrame:
    """Inverted lists: ``value`` and ``id`` for each set's rarest retained values that another set has too.

    Two sketches that share half their values also share one among the rarest
    half (and one more) of either, so passages that stand in very many
    documents do not bring those together.
    """
    values = sets.select("id", F.explode("sketch").alias("value"))
    frequency = values.groupBy("value").agg(F.count("*").alias("n"))
    ranked = values.join(frequency, "value").groupBy("id").agg(F.sort_array(F.collect_list(F.struct("n", "value"))).alias("v"))
    needed = F.size("v") - F.ceil(F.size("v") * SHARED).cast("int") + 1
    return ranked.select("id", F.explode(F.slice("v", F.lit(1), needed)).alias("v")).filter("v.n > 1").select("id", "v.value")


def shared_shingles(pairs: DataFrame, full: DataFrame) -> DataFrame:
    """Adds ``shared``, the exact number of shingles that ``a`` and ``b`` have in common, and both set sizes."""
    one, two = (full.select(F.col("id").alias(x), F.col("shingles").alias(f"set_{x}")) for x in ("a", "b"))
    return pairs.join(one, "a").join(two, "b").select(
        *pairs.columns, F.size(F.array_intersect("set_a", "set_b")).alias("shared"),
        F.size("set_a").alias("n_a"), F.size("set_b").alias("n_b"))


def against_pivot(pairs: DataFrame, full: DataFrame) -> DataFrame:
    """Compares members ``b`` with their pivot ``a``; ``missed`` are the pivot's shingles that the member lacks."""
    one, two = (full.select(F.col("id").alias(x), F.col("shingles").alias(f"set_{x}")) for x in ("a", "b"))
    return (pairs.join(one, "a").join(two, "b")
            .select(*pairs.columns, F.array_except("set_a", "set_b").alias("missed"),
                    F.size("set_a").alias("n_a"), F.size("set_b").alias("n_b"))
            .withColumn("shared", F.col("n_a") - F.size("missed")))


def similar(least: int) -> Column:
    return 100 * F.col("shared") >= least * (F.col("n_a") + F.col("n_b") - F.col("shared"))


def likely(pairs: DataFrame, sets: DataFrame, least: int) -> DataFrame:
    """Pairs whose similarity, as estimated from the sketch of their union, comes near the least one."""
    one, two = (sets.select(F.col("id").alias(x), F.col("sketch").alias(f"sketch_{x}")) for x in ("a", "b"))
    union = F.slice(F.sort_array(F.array_union("sketch_a", "sketch_b")), 1, SKETCH)
    both = F.size(F.array_intersect(union, F.array_intersect("sketch_a", "sketch_b")))
    return pairs.join(one, "a").join(two, "b").filter(both >= (least / 100 - MARGIN) * F.size(union)).select("a", "b")


def similar_pairs(docs: DataFrame, sets: DataFrame, least: int, folder: str) -> DataFrame:
    """Links (``a``, ``b``) that connect all sets with a similarity of ``least`` percent or more.

    All members of an inverted list are compared with one of them, the pivot.
    Two members that this leaves apart are compared only if they can be
    similar: shingles that no other set has, and shingles of the pivot that
    just one of the two lacks, are differences between them.  So a large group
    of copies is linked through its pivot and not pair by pair.  The result
    reads tables in ``folder``.
    """
    lists = stored(postings(sets), "postings", folder)
    texts = docs.select(F.col("doc_id").cast("long").alias("id"), "text").join(lists.select("id").distinct(), "id", "left_semi")
    full = stored(texts.mapInArrow(full_sets, "id bigint, shingles array<bigint>"), "shingles", folder)
    single = (full.select("id", F.explode("shingles").alias("shingle")).groupBy("shingle")
              .agg(F.count("*").alias("n"), F.min("id").alias("id")).filter("n = 1").groupBy("id").agg(F.count("*").alias("own")))
    spread = (100 - least) / (100 + least)
    member = full.join(single, "id", "left").select(
        "id", F.size("shingles").alias("n"), F.coalesce("own", F.lit(0)).alias("own"))
    lists = stored(lists.join(member, "id"), "lists", folder)
    pivot = lists.groupBy("value").agg(F.min(F.struct((F.col("own") - spread * F.col("n")).alias("excess"), "id")).alias("p"))
    near = lists.join(pivot, "value").select(F.col("p.id").alias("a"), F.col("id").alias("b"), "own").distinct()
    near = stored(against_pivot(near, full), "near", folder)
    links = near.filter(similar(least)).select("a", "b")
    group = components(links)
    apart = near.join(group.toDF("b", "component"), "b", "left").select(
        "a", F.col("b").alias("id"), F.col("n_b").alias("n"), F.coalesce("component", "b").alias("component"), "own", "missed")
    other = apart.toDF("a", *(f"other_{c}" for c in apart.columns[1:]))
    room = spread * (F.col("n") + F.col("other_n")) + 1e-6 - F.col("own") - F.col("other_own")
    n, m = F.size("missed"), F.size("other_missed")
    rest = (apart.join(other, (apart["a"] == other["a"]) & F.expr("id < other_id AND component != other_component")
                       & (F.abs(n - m) <= room)
                       & (n + m - 2 * F.size(F.array_intersect("missed", "other_missed")) <= room))
            .select(F.col("id").alias("a"), F.col("other_id").alias("b")).distinct())
    rest = shared_shingles(likely(stored(rest, "apart", folder), sets, least), full)
    return links.union(rest.filter(similar(least)).select("a", "b"))


def full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in (s for b in batches for s in slices(b)):
        sets = [s.view(np.int64) for s in shingle_sets(batch.column("text"))]
        yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(sets, pa.list_(pa.int64()))], ["id", "shingles"])


def near_duplicates(docs: DataFrame, least: int = 80) -> DataFrame:
    """Groups documents linked by a shingle similarity of ``least`` percent or more.

    Needs ``doc_id`` and ``text``; other columns are ignored.  Returns, per row,
    ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id reachable
    through links) and ``kept``, true for that document.  Equal texts are
    linked; null, empty and blank texts have no shingles and are linked with
    nothing.  Rows that repeat an id share its group.  Rows with a null id are
    kept unless their text equals that of a row with an id.
    """
    sketched = stored(sketches(docs), "sketches")
    some = sketched.filter("n_shingles > 0 AND doc_id IS NOT NULL")
    sets = stored(some.groupBy("f1", "f2").agg(F.min("doc_id").alias("id"), F.any_value("sketch").alias("sketch")), "sets")
    copies = some.join(sets, ["f1", "f2"]).filter("doc_id != id").select("id", "doc_id")
    with scratch_folder(docs.sparkSession) as folder:
        group = components(similar_pairs(docs, sets, least, folder).union(copies))
    by_set = sets.join(group, "id", "left").select("f1", "f2", F.coalesce("component_id", "id").alias("component_id"))
    return (sketched.join(by_set, ["f1", "f2"], "left")
            .select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component_id")).alias("found"))
            .select("doc_id", "n_shingles", F.coalesce("found", "doc_id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.col("component_id").isNull())))


def one_of_each_group(docs: DataFrame, least: int = 80) -> DataFrame:
    """The documents without near duplicates of one with a smaller id; all columns and their names stay.

    Of rows that repeat both id and text, one stays.  Rows with a null id all stay.
    """
    dropped = near_duplicates(docs, least).filter(~F.col("kept")).select(F.col("doc_id").alias("id")).distinct()
    left = packed(docs).join(dropped, "id", "left_anti")
    once = left.filter("doc.doc_id IS NOT NULL").dropDuplicates(["id", "print"])
    return once.unionByName(left.filter("doc.doc_id IS NULL")).select("doc.*")


def document_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The near-duplicate group of every document, at a similarity of 85 percent."""
    return near_duplicates(spark.read.parquet(f"{sf_dir}/documents.parquet"), least=85)
