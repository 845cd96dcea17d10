"""Rebalancing a dataset's files over a new number of shards while moving as few bytes as possible."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockflow.workspace import new_run_dir

ROWS_PER_FILE = 100_000


@dataclass(frozen=True)
class Block:
    """One file of the old layout."""

    file: str
    shard: int
    rows: int
    bytes: int


@dataclass(frozen=True)
class Transfer:
    """Rows ``first`` to ``last`` (exclusive) of a file belong to ``shard``, from ``slot`` on."""

    file: str
    first: int
    last: int
    shard: int
    slot: int
    moved: bool


def capacities(sizes: list[int]) -> list[int]:
    """Equal row counts, at most one apart; the largest old shards take the odd rows, as that saves moves."""
    each, odd = divmod(sum(sizes), len(sizes))
    largest = sorted(range(len(sizes)), key=lambda i: (-sizes[i], i))[:odd]
    return [each + (i in largest) for i in range(len(sizes))]


def solve_transfers(blocks: list[Block], n_shards: int) -> list[Transfer]:
    """The cheapest flow of rows from the old shards to shards of equal capacity.

    A row that stays costs nothing and one that leaves costs its block's mean
    bytes, wherever it goes.  So the minimum-cost flow is known without search:
    each shard over its capacity sends off exactly its excess, from the blocks
    with the shortest rows first, and any shard with room may receive it.
    """
    sizes = [0] * n_shards
    for b in blocks:
        sizes[b.shard] += b.rows
    room = capacities(sizes)
    excess = [max(0, size - cap) for size, cap in zip(sizes, room, strict=True)]
    filled, found, leaving = [0] * n_shards, [], []
    for b in sorted(blocks, key=lambda b: (b.bytes / b.rows if b.rows else 0, b.file)):
        off = min(b.rows, excess[b.shard])
        excess[b.shard] -= off
        stay = b.rows - off
        if stay:
            found.append(Transfer(b.file, 0, stay, b.shard, filled[b.shard], False))
            filled[b.shard] += stay
        if off:
            leaving.append((b.file, stay, b.rows))
    to = 0
    for file, first, last in leaving:
        while first < last:
            while filled[to] == room[to]:
                to += 1
            n = min(last - first, room[to] - filled[to])
            found.append(Transfer(file, first, first + n, to, filled[to], True))
            filled[to] += n
            first += n
    return found


def blocks_of(spark: SparkSession, path: str, n_shards: int) -> list[Block]:
    """Row and text byte counts of a dataset's files; neighbouring files form an old shard.

    One entry per file comes to the driver, as in any listing of the dataset.
    """
    text_bytes = F.octet_length(F.coalesce("text", F.lit("")))
    files = (spark.read.parquet(path).groupBy(F.col("_metadata.file_path").alias("file"))
             .agg(F.count("*").alias("rows"), F.sum(text_bytes).alias("bytes")).orderBy("file").collect())
    return [Block(f["file"], i * n_shards // len(files), f["rows"], f["bytes"]) for i, f in enumerate(files)]


def reshard(spark: SparkSession, path: str, n_shards: int, root: str) -> DataFrame:
    """Places every row of the Parquet dataset at ``path`` into one of ``n_shards`` shards of equal row count.

    The transfers, a few per file, are already on the driver and so are sent to
    all executors.  Shards that send or receive rows are rewritten under ``root``, one folder
    each; the others keep their old files.  Returns ``doc`` (a row's columns
    as a struct, so their names cannot clash), ``shard`` and ``slot``, the
    row's place in the shard, without gaps from 0.  Rows are placed by position
    in their file: null ids, repeated rows and empty texts are rows like any
    other, and an empty dataset gives an empty result.
    """
    blocks = blocks_of(spark, path, n_shards)
    transfers = solve_transfers(blocks, n_shards)
    old_shard = {b.file: b.shard for b in blocks}
    affected = {s for t in transfers if t.moved for s in (t.shard, old_shard[t.file])}
    pieces: dict[str, list[tuple]] = {}
    for t in transfers:
        pieces.setdefault(t.file, []).append((t.first, t.last, t.shard, t.slot, t.shard in affected))
    ranges = spark.createDataFrame(
        list(pieces.items()),
        "file string, pieces array<struct<first: bigint, last: bigint, shard: int, slot: bigint, affected: boolean>>")
    docs = spark.read.parquet(path)
    rows = docs.select(F.struct("*").alias("doc"), F.col("_metadata.file_path").alias("file"),
                       F.col("_metadata.row_index").alias("at"))
    piece = F.filter("pieces", lambda p: (p["first"] <= F.col("at")) & (F.col("at") < p["last"]))[0]
    placed = rows.join(F.broadcast(ranges), "file").withColumn("to", piece).select(
        "doc", F.col("to.shard").alias("shard"), (F.col("to.slot") + F.col("at") - F.col("to.first")).alias("slot"),
        F.col("to.affected").alias("affected"))
    (placed.filter("affected").drop("affected")
     .repartition("shard", F.floor(F.col("slot") / ROWS_PER_FILE))
     .sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(root))
    written = spark.read.schema(f"doc {docs.schema.simpleString()}, slot bigint, shard int").parquet(root)
    written = written.select("doc", "shard", "slot")
    if {t.shard for t in transfers} <= affected:
        return written
    return written.unionByName(placed.filter(~F.col("affected")).drop("affected"))


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents rebalanced over 40 shards of equal row count, with each text's size and checksum."""
    placed = reshard(spark, f"{sf_dir}/documents.parquet", 40, new_run_dir(spark, "shards"))
    text = F.coalesce("doc.text", F.lit(""))
    return placed.select(
        F.col("doc.doc_id").alias("doc_id"), (F.octet_length(text) + 16).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
