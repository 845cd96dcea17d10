"""Finds benchmark items inside documents, by size-partitioned MinHash and exact shingle containment.

Each item is known by its smallest shingle hashes.  Items are partitioned by
size: a large item's smallest hashes all lie below a low limit, so most of a
document's shingles need no look-up for that size class.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockflow.llm.near_duplicates import shingle_sets
from stockflow.llm.tables import keyed, packed, prepare_workers, stored
from stockflow.llm.words import slices

SKETCH = 16
#: An item of which this share or more is found in a document counts as leaked.
CONTAINED = 0.8
#: At a containment of 0.8, fewer than this share of the sketch is found for about one item in 100,000.
FOUND = 0.3
BITS = 1 << 21
BUCKET = 32768


def item_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in (s for b in batches for s in slices(b)):
        sets = [s.view(np.int64) for s in shingle_sets(batch.column("text"))]
        yield pa.RecordBatch.from_arrays([batch.column("item_id"), pa.array(sets, pa.list_(pa.int64()))], ["item_id", "shingles"])


def size_classes(items: DataFrame) -> list[tuple[int, np.ndarray]]:
    """For each size class the largest hash in a sketch and a bitmap of all of them.

    A bitmap has a fixed size and there is one per power of two, so what
    executors get does not follow the number of items: with very many, more
    look-ups are in vain and the join after them does the rest.
    """
    value = F.explode(F.slice("shingles", 1, SKETCH))
    values = items.select(F.floor(F.log2(F.size("shingles"))).alias("size"), value.alias("value"))
    place = F.col("value") % BITS + 1
    buckets = (values.groupBy("size", F.bitmap_bucket_number(place).alias("bucket"))
               .agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits"), F.max("value").alias("limit")).collect())
    found = {}
    for b in buckets:
        limit, bits = found.get(b["size"], (0, np.zeros(BITS // 8, np.uint8)))
        at = (b["bucket"] - 1) * BUCKET // 8
        bits[at:at + BUCKET // 8] = np.frombuffer(b["bits"], np.uint8)
        found[b["size"]] = (max(limit, b["limit"]), bits)
    return list(found.values())


def contained_items(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Items of ``benchmark`` (``item_id``, ``text``) of which at least 80 percent stand in a document.

    Compares sets of five-word shingles; an item of fewer words is one shingle.
    Returns ``id``, ``print`` (the document's key, see ``keyed``), ``item_id``,
    ``n_shared`` and ``n_shingles`` of the item.  Null and blank texts contain
    nothing and are contained in nothing; repeated items or documents count once.
    """
    spark = docs.sparkSession
    prepare_workers(spark)
    texts = keyed(docs)
    items = stored(benchmark.select("item_id", "text").distinct().mapInArrow(item_sets, "item_id bigint, shingles array<bigint>")
                   .filter(F.size("shingles") > 0), "items")
    classes = spark.sparkContext.broadcast(size_classes(items))

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (s for b in batches for s in slices(b)):
            found = []
            for shingles in shingle_sets(batch.column("text")):
                hits = [shingles[:0].view(np.int64)]
                for limit, bits in classes.value:
                    low = shingles[:np.searchsorted(shingles, np.uint64(limit), side="right")].view(np.int64)
                    place = low % BITS
                    hits.append(low[(bits[place >> 3] >> (place & 7)) & 1 == 1])
                found.append(np.unique(np.concatenate(hits)))
            rows = pa.array(np.repeat(np.arange(batch.num_rows), [len(f) for f in found]))
            yield pa.RecordBatch.from_arrays([batch.column("id").take(rows), batch.column("print").take(rows),
                                              pa.array(np.concatenate(found))], ["id", "print", "value"])

    hits = texts.mapInArrow(look_up, "id bigint, print bigint, value bigint").distinct()
    sketch = F.slice("shingles", 1, SKETCH)
    candidates = (hits.join(items.select("item_id", F.size(sketch).alias("n"), F.explode(sketch).alias("value")), "value")
                  .groupBy("id", "print", "item_id", "n").agg(F.count("*").alias("found")).filter(F.col("found") >= FOUND * F.col("n")))
    beside = (stored(candidates.select("id", "print", "item_id"), "candidates").join(items, "item_id")
              .groupBy("id", "print").agg(F.collect_list(F.struct("item_id", "shingles")).alias("items")))

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (s for b in batches for s in slices(b)):
            rows = []
            for d, (own, some) in enumerate(zip(shingle_sets(batch.column("text")), batch.column("items"), strict=True)):
                for item in some:
                    shingles = item["shingles"].values.to_numpy().view(np.uint64)
                    shared = int(np.isin(shingles, own, assume_unique=True).sum())
                    if shared >= CONTAINED * len(shingles):
                        rows.append((d, item["item_id"].as_py(), shared, len(shingles)))
            d, item_id, shared, n = (pa.array([r[k] for r in rows], pa.int64()) for k in range(4))
            yield pa.RecordBatch.from_arrays([batch.column("id").take(d), batch.column("print").take(d), item_id, shared, n],
                                             ["id", "print", "item_id", "n_shared", "n_shingles"])

    return (texts.join(beside, ["id", "print"]).mapInArrow(
        verify, "id bigint, print bigint, item_id bigint, n_shared bigint, n_shingles bigint").distinct())


def without_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that contain no benchmark item, with all their columns; rows without a text stay."""
    leaked = contained_items(docs, benchmark).select("id", "print").distinct()
    return packed(docs).join(leaked, ["id", "print"], "left_anti").select("doc.*")


def leaked_items(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every benchmark item found in a document, with the share of its shingles that stand there."""
    found = contained_items(spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return found.select(F.col("id").alias("doc_id"), "item_id", "n_shared", "n_shingles",
                        (F.col("n_shared") / F.col("n_shingles")).alias("containment"))
