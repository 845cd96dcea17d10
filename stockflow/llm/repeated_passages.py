"""Passages that stand in more than one place of a corpus, found through minimisers.

The minimiser of ``PASSAGE`` neighbouring words is their run of ``CORE`` words
with the smallest hash.  Neighbouring windows with one minimiser form a segment,
so a text is a sequence of overlapping segments, and equal windows lie in
segments with equal cores.  Segments that are equal as a whole share all their
windows; only where segments differ around a common core are their windows
looked up one by one.  So every repeated window is found, whatever else the
core stands in.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockflow.llm.tables import keyed, packed, prepare_workers, scratch_folder, stored
from stockflow.llm.words import BASE, INVERSE, grams, mix, powers, slices, split_words

PASSAGE = 50
CORE = 24


def sliding(values: np.ndarray, size: int, best: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> np.ndarray:
    """The best of every ``size`` neighbours."""
    done = 1
    while done < size:
        step = min(done, size - done)
        values = best(values[:-step], values[step:])
        done += step
    return values


def run_hashes(hashes: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """A hash for each run of words from ``first`` to ``last`` (exclusive)."""
    summed = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes * powers(BASE, len(hashes)), out=summed[1:])
    return mix((summed[last] - summed[first]) * powers(INVERSE, len(hashes) + 1)[first] + (last - first).astype(np.uint64))


def segments(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """First and last word (exclusive) of a text's segments, the hashes of their cores and of all their words."""
    if len(hashes) < PASSAGE:
        none = np.zeros(0, np.int64)
        return none, none, hashes[:0], hashes[:0]
    cores = grams(hashes, CORE)
    least = sliding(np.arange(len(cores)), PASSAGE - CORE + 1, lambda a, b: np.where(cores[b] < cores[a], b, a))
    first = np.flatnonzero(np.append(True, least[1:] != least[:-1]))
    last = np.append(first[1:], len(least)) + PASSAGE - 1
    return first, last, cores[least[first]], run_hashes(hashes, first, last)


def text_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in (s for b in batches for s in slices(b)):
        words = split_words(batch.column("text"))
        found = [segments(words.hash[words.of(d)]) for d in range(batch.num_rows)]
        rows = np.repeat(np.arange(batch.num_rows), [len(f[0]) for f in found])
        first, last, core, segment = (np.concatenate(x) for x in zip(*found, strict=True))
        yield pa.RecordBatch.from_arrays([
            batch.column("id").take(pa.array(rows)), batch.column("print").take(pa.array(rows)),
            pa.array(np.diff(words.first)[rows], pa.int32()), pa.array(first, pa.int32()), pa.array(last, pa.int32()),
            pa.array(core.view(np.int64)), pa.array(segment.view(np.int64)),
        ], ["id", "print", "n_words", "first", "last", "core", "segment"])


def text_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every window of the segments listed in ``parts``."""
    for batch in (s for b in batches for s in slices(b)):
        words = split_words(batch.column("text"))
        parts = batch.column("parts")
        counts = parts.value_lengths().to_numpy(zero_copy_only=False)
        first, last = (parts.flatten().field(c).to_numpy() for c in ("first", "last"))
        sizes = last - first - PASSAGE + 1
        rows = np.repeat(np.repeat(np.arange(batch.num_rows), counts), sizes)
        at = np.repeat(first - (np.cumsum(sizes) - sizes), sizes) + np.arange(sizes.sum())
        start = words.first[rows] + at
        yield pa.RecordBatch.from_arrays([
            batch.column("id").take(pa.array(rows)), batch.column("print").take(pa.array(rows)),
            pa.array(np.diff(words.first)[rows], pa.int32()), pa.array(at, pa.int32()), pa.array(at + PASSAGE, pa.int32()),
            pa.array(run_hashes(words.hash, start, start + PASSAGE).view(np.int64)),
        ], ["id", "print", "n_words", "first", "last", "window"])


def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Joins the ``parts`` of each text that continue one another in the same source, and adds where they lie in bytes."""
    for batch in (s for b in batches for s in slices(b)):
        words = split_words(batch.column("text"))
        parts = batch.column("parts")
        rows = np.repeat(np.arange(batch.num_rows), parts.value_lengths().to_numpy(zero_copy_only=False))
        source, source_print, first, last, there = (
            parts.flatten().field(c).to_numpy() for c in ("source_id", "source_print", "first", "last", "source_first"))
        order = np.lexsort([first, first - there, source_print, source, rows])
        rows, source, source_print, first, last, there = (x[order] for x in (rows, source, source_print, first, last, there))
        new = np.append(True, first[1:] > last[:-1])
        for x in (rows, source, source_print, first - there):
            new[1:] |= x[1:] != x[:-1]
        begin = np.flatnonzero(new)
        last = np.maximum.reduceat(last, begin)
        order = np.lexsort([first[begin], rows[begin]])
        begin, last = begin[order], last[order]
        rows, first = rows[begin], first[begin]
        base, at = words.text_start[rows], words.first[rows]
        found = pa.StructArray.from_arrays([
            pa.array(source[begin]), pa.array(first, pa.int32()), pa.array(last, pa.int32()), pa.array(there[begin], pa.int32()),
            pa.array(words.start[at + first] - base), pa.array(words.end[at + last - 1] - base),
        ], ["source_id", "first_word", "last_word", "source_first_word", "start", "end"])
        bounds = np.searchsorted(rows, np.arange(batch.num_rows + 1))
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), batch.column("print"), pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), found)],
            ["id", "print", "passages"])


PASSAGES_SQL = ("array<struct<source_id: bigint, first_word: int, last_word: int, source_first_word: int,"
                " start: bigint, end: bigint>>")


def first_places(places: DataFrame, key: str) -> DataFrame:
    """``s``, the first of the places with the same ``key``, and their number ``n``."""
    return places.groupBy(key).agg(F.count("*").alias("n"), F.min(F.struct("n_words", "id", "print", "first", "last")).alias("s"))


def later_places(places: DataFrame, first: DataFrame, key: str) -> DataFrame:
    """The places that are not the first with their ``key``, each with that one as its source."""
    return (places.join(first.filter("n > 1").select(key, "s"), key)
            .filter("id != s.id OR print != s.print OR first != s.first")
            .select("id", "print", F.struct(F.col("s.id").alias("source_id"), F.col("s.print").alias("source_print"),
                                            "first", "last", F.col("s.first").alias("source_first")).alias("part")))


def repeated_passages(docs: DataFrame) -> DataFrame:
    """Passages of 50 words or more that a document shares with an earlier one, or with an earlier place in itself.

    Needs ``doc_id`` and ``text``.  The earlier document is the shorter one, at
    equal length that with the smaller id, so each passage stays unmarked in one
    place.  Returns ``id``, ``print`` (a fingerprint of the text) and
    ``passages``: the words (``first_word`` to ``last_word``, exclusive) and
    UTF-8 bytes (``start`` to ``end``) of each, and where it stands in
    ``source_id``.  They may overlap where parts of a passage have different
    sources.  Documents without such passages are left out, so null, empty and
    short texts never appear.  Rows that repeat both id and text are one document.
    """
    spark = docs.sparkSession
    prepare_workers(spark)
    texts = keyed(docs)
    with scratch_folder(spark) as folder:
        every = stored(texts.mapInArrow(
            text_segments, "id bigint, print bigint, n_words int, first int, last int, core bigint, segment bigint"), "segments", folder)
        cores = stored(every.groupBy("core").agg(F.count("*").alias("n"), (F.min("segment") != F.max("segment")).alias("differ"))
                       .filter("n > 1").drop("n"), "cores", folder)
        shared = stored(every.join(cores, "core").drop("core"), "shared", folder)
        first = stored(first_places(shared, "segment"), "first_segments", folder)
        differ = shared.filter("differ").join(first.select("segment", "s"), "segment").filter(
            "id = s.id AND print = s.print AND first = s.first")
        parts = differ.groupBy("id", "print").agg(F.collect_set(F.struct("first", "last")).alias("parts"))
        windows = stored(texts.join(parts, ["id", "print"]).select("id", "print", "text", "parts").mapInArrow(
            text_windows, "id bigint, print bigint, n_words int, first int, last int, window bigint"), "windows", folder)
        first_windows = stored(first_places(windows, "window").filter("n > 1"), "first_windows", folder)
        found = later_places(shared, first, "segment").union(later_places(windows, first_windows, "window"))
        found = stored(found.groupBy("id", "print").agg(F.collect_list("part").alias("parts")), "repeats")
    return texts.join(found, ["id", "print"]).select("id", "print", "text", "parts").mapInArrow(
        joined, f"id bigint, print bigint, passages {PASSAGES_SQL}")


def without_repeats(docs: DataFrame) -> DataFrame:
    """Documents with the repeated passages cut out of ``text``; those left without a word go.

    Other columns stay as they are, but for ``n_chars``, which follows the text.
    """
    found = repeated_passages(docs).dropDuplicates(["id", "print"])
    marked = packed(docs).join(found, ["id", "print"], "left")
    raw = F.col("doc.text").cast("binary")
    spans = F.array_sort(F.transform("passages", lambda p: F.struct(p["start"].alias("start"), p["end"].alias("end"))))
    cut = F.aggregate(spans, F.struct(F.lit(b"").alias("text"), F.lit(0).cast("long").alias("at")), lambda done, p: F.struct(
        F.concat(done["text"], F.substring(raw, (done["at"] + 1).cast("int"), F.greatest(p["start"] - done["at"], F.lit(0)).cast("int"))).alias("text"),
        F.greatest(done["at"], p["end"]).alias("at")),
        lambda done: F.concat(done["text"], F.substring(raw, (done["at"] + 1).cast("int"), F.octet_length(raw))))
    was_cut = F.col("passages").isNotNull()
    left = marked.select("doc", was_cut.alias("was_cut"), F.when(was_cut, cut.cast("string")).otherwise(F.col("doc.text")).alias("text"))
    new = {"text": F.col("text")}
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        new["n_chars"] = F.when(F.col("was_cut"), length).otherwise(F.col("doc.n_chars"))
    return left.filter(~F.col("was_cut") | F.col("text").rlike(r"[^\x20\x09-\x0D]")).select(
        *(new.get(c, F.col(f"doc.`{c}`")).alias(c) for c in docs.columns))


def document_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every repeated passage of the corpus: where it stands, and the document that has it first."""
    found = repeated_passages(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return found.select(F.col("id").alias("doc_id"), F.explode("passages").alias("p")).select(
        "doc_id", "p.source_id", "p.first_word", "p.source_first_word", (F.col("p.last_word") - F.col("p.first_word")).alias("n_words"))
