"""Token ids of a corpus as flat binary files that training jobs can memory-map.

A dataset is a folder with three files per part, in ascending document order:
``ids-N`` (unsigned integers as wide as the vocabulary needs), ``offsets-N``
(64-bit position in the part of each document's first id, and the end) and
``docs-N`` (64-bit document ids).  The manifest lists the parts with the number
of ids before each, a prefix sum over the parts.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from stockflow.llm.encoding import Memo, WordVocabulary, byte_characters, encode_texts, read_model
from stockflow.llm.tables import prepare_workers
from stockflow.llm.words import slices
from stockflow.workspace import new_run_dir

PART_SCHEMA = "part int, n_docs bigint, n_null_ids bigint, n_tokens bigint"
READ_BYTES = 4 << 20


@lru_cache(maxsize=2)
def library_encoder(model: str) -> Memo:
    """Encodes words with the byte-pair model of the tokenizers library."""
    merge = Tokenizer.from_str(model).model.tokenize
    letters = byte_characters()

    def piece_ids(pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        found = [[t.id for t in merge(p if p.isascii() and p.isprintable() else "".join(letters[b] for b in p.encode()))] for p in pieces]
        return np.array([len(x) for x in found], np.int64), np.array([i for x in found for i in x], np.uint32)

    return WordVocabulary(model).encoder(piece_ids)


class FlatFile:
    """Runs of numbers of a flat file: memory-mapped on a local or mounted file system, else read by range."""

    def __init__(self, uri: str, dtype: np.dtype):
        store, path = fs.FileSystem.from_uri(uri)
        self.dtype = np.dtype(dtype)
        self.file = pa.memory_map(path) if isinstance(store, fs.LocalFileSystem) else store.open_input_file(path)

    def __getitem__(self, part: slice) -> np.ndarray:
        self.file.seek(part.start * self.dtype.itemsize)
        return np.frombuffer(self.file.read_buffer((part.stop - part.start) * self.dtype.itemsize), self.dtype)


def write_tokens(docs: DataFrame, root: str, model: str, end_id: int) -> DataFrame:
    """Encodes every text, appends ``end_id``, writes the flat files under ``root`` and returns the manifest.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Null and
    empty texts hold the end id alone.  Repeated ids keep all their rows, null
    ids come first.  A part is written under a temporary name and renamed when
    complete, so a task that runs again replaces its own part.  ``model`` is a
    tokenizer's JSON text.
    """
    spark = docs.sparkSession
    prepare_workers(spark)
    shared = spark.sparkContext.broadcast(model)
    dtype = id_type(model, end_id)
    store, path = fs.FileSystem.from_uri(root)
    store.create_dir(path, recursive=True)

    def write_part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = fs.FileSystem.from_uri(root)
        part, attempt = TaskContext.get().partitionId(), uuid.uuid4().hex
        names = [f"{path}/{kind}-{part:06d}" for kind in ("ids", "offsets", "docs")]
        ids_file, offsets_file, docs_file = files = [store.open_output_stream(f"{n}.{attempt}") for n in names]
        offsets_file.write(np.zeros(1, "<u8").tobytes())
        encoder, n_docs, n_null, n_tokens = library_encoder(shared.value), 0, 0, 0
        for batch in (s for b in batches for s in slices(b)):
            sizes, ids = encode_texts(encoder, batch.column("text").to_pylist())
            ids = np.insert(ids, np.cumsum(sizes), end_id)
            offsets = n_tokens + np.cumsum(sizes + 1)
            ids_file.write(ids.astype(dtype).tobytes())
            offsets_file.write(offsets.astype("<u8").tobytes())
            docs_file.write(batch.column("doc_id").fill_null(0).to_numpy().astype("<i8").tobytes())
            n_docs, n_null, n_tokens = n_docs + batch.num_rows, n_null + batch.column("doc_id").null_count, int(offsets[-1])
        for file, name in zip(files, names, strict=True):
            file.close()
            store.move(f"{name}.{attempt}", name)
        yield pa.RecordBatch.from_arrays([pa.array([part], pa.int32()), *(pa.array([n]) for n in (n_docs, n_null, n_tokens))],
                                         ["part", "n_docs", "n_null_ids", "n_tokens"])

    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    parts = sorted(ordered.mapInArrow(write_part, PART_SCHEMA).collect())
    bases = accumulate((p["n_tokens"] for p in parts), initial=0)
    manifest = spark.createDataFrame([(*p, base) for p, base in zip(parts, bases, strict=False)], f"{PART_SCHEMA}, base bigint")
    manifest.coalesce(1).write.parquet(f"{root}/manifest")
    return manifest


def id_type(model: str, end_id: int) -> str:
    largest = max(Tokenizer.from_str(model).get_vocab_size() - 1, end_id)
    return "<u2" if largest < 1 << 16 else "<u4"


def read_tokens(spark: SparkSession, root: str, dtype: str) -> DataFrame:
    """Each document of a token dataset: ``doc_id``, ``start`` (ids of all documents before it) and ``ids``
    (little-endian unsigned 32-bit integers, end id included)."""
    prepare_workers(spark)

    def read_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for p in (p for b in batches for p in b.to_pylist() if p["n_docs"]):
            ids, offsets, names = (FlatFile(f"{root}/{kind}-{p['part']:06d}", t)
                                   for kind, t in (("ids", dtype), ("offsets", "<u8"), ("docs", "<i8")))
            at = offsets[0:p["n_docs"] + 1].astype(np.int64)
            doc_ids = names[0:p["n_docs"]]
            first = 0
            while first < p["n_docs"]:
                last = max(first + 1, int(np.searchsorted(at, at[first] + READ_BYTES // 4, side="right")) - 1)
                tokens = ids[at[first]:at[last]].astype("<u4")
                bounds = (at[first:last + 1] - at[first]) * 4
                yield pa.RecordBatch.from_arrays([
                    pa.array(doc_ids[first:last], mask=np.arange(first, last) < p["n_null_ids"]),
                    pa.array(p["base"] + at[first:last]),
                    pa.Array.from_buffers(pa.binary(), last - first,
                                          [None, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(tokens)]),
                ], ["doc_id", "start", "ids"])
                first = last

    manifest = spark.read.parquet(f"{root}/manifest")
    return (manifest.repartition(F.col("part")).mapInArrow(read_parts, "doc_id bigint, start bigint, ids binary"))


def document_tokens(spark: SparkSession, sf_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Every document's place and checksum in the token files written for the whole corpus."""
    model, end_id = read_model(tokenizer), 2
    root = new_run_dir(spark, "tokens")
    write_tokens(spark.read.parquet(f"{sf_dir}/documents.parquet"), root, model, end_id)
    return read_tokens(spark, root, id_type(model, end_id)).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
