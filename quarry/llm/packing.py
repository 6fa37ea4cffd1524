"""Best-fit packing of documents into training sequences of a fixed capacity.

The plan is made on the histogram of lengths, which has at most as many entries as
a sequence has tokens, so it takes the same time for a thousand documents as for
trillions. Documents then take the planned slots by their rank within their length.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.shipping import ship_package
from quarry.llm.tokens import text_encoder, tokenizer_file
from quarry.session import checkpoint_root, work_dir
from quarry.sources.tables import read_table

#: monotonically_increasing_id keeps the row's place in its partition in these bits.
_PLACE_BITS = (1 << 33) - 1


def plan_slots(counts: Mapping[int, int], capacity: int) -> np.ndarray:
    """Best-fit decreasing over counts of equal lengths.

    Returns rows (first rank, sequence, offset): with items numbered from 0 in
    ascending order of length, each run of ranks takes consecutive sequences at one
    offset. Equal items fill the fullest sequence that has room before the next one.
    """
    first, total = {}, 0
    for length in sorted(counts):
        first[length] = total
        total += counts[length]
    room: list[list[tuple[int, int]]] = [[] for _ in range(capacity + 1)]  # by free space: (first sequence, how many)
    filled = np.zeros(capacity + 1, dtype=bool)
    plan, sequences = [], 0
    for length in sorted(counts, reverse=True):
        rank, left = first[length], counts[length]
        while left:
            fits = np.flatnonzero(filled[length:])
            if len(fits):
                free = length + int(fits[0])
                start, n = room[free].pop()
            else:
                free, start, n = capacity, sequences, -(-left // (capacity // length))
                sequences += n
            each = min(free // length, left)
            used = min(n, left // each)
            for k in range(each):
                plan.append((rank, start, capacity - free + k * length))
                rank += used
            left -= each * used
            room[free - each * length].append((start, used))
            filled[free - each * length] = True
            if used < n:
                room[free].append((start + used, n - used))
            filled[free] = bool(room[free])
    return np.array(sorted(plan), dtype=np.int64).reshape(-1, 3)


def token_pieces(docs: DataFrame, tokenizer: str, end_id: int, capacity: int) -> DataFrame:
    """Rows doc_id, piece, start, length and ids (little-endian 32-bit integers): each
    document's ids with ``end_id``, cut only where they exceed ``capacity``. NULL and
    empty texts give one piece that holds the end id."""
    ship_package(docs.sparkSession)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = text_encoder(tokenizer), end_id.to_bytes(4, "little")
        for batch in batches:
            for low in range(0, batch.num_rows, 512):
                rows = []
                for doc_id, text in zip(batch.column("doc_id").slice(low, 512).to_pylist(), batch.column("text").slice(low, 512)):
                    ids = encoder.encode(text.as_py()) + end
                    for k, at in enumerate(range(0, len(ids), 4 * capacity)):
                        piece = ids[at: at + 4 * capacity]
                        rows.append((doc_id, k, at // 4, len(piece) // 4, piece))
                columns = zip(*rows)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary()))],
                    names=["doc_id", "piece", "start", "length", "ids"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(encode, "doc_id long, piece int, start long, length long, ids binary")


def pack(pieces: DataFrame, capacity: int, carry: Mapping[str, Column] | None = None) -> DataFrame:
    """Give every piece a sequence_id and an offset in it.

    ``pieces`` has doc_id, piece, start, length and ids; ``carry`` names what to compute
    from each piece and keep beside its place, by default the ids themselves. Sequences
    are gapless from offset 0 and never exceed ``capacity``. Repeated rows are packed as
    often as they occur; no pieces give no rows.
    """
    spark = pieces.sparkSession
    checkpoint_root(spark)
    carry = {"ids": F.col("ids")} if carry is None else carry
    path = work_dir(spark, "pieces")
    pieces.select("doc_id", "piece", "start", "length", *(c.alias(n) for n, c in carry.items())).write.parquet(path)
    stored = spark.read.parquet(path)
    plan = plan_slots({r[0]: r[1] for r in stored.groupBy("length").count().collect()}, capacity)

    # The rank of a piece: the rows of earlier partitions and its place in its own one.
    key = ["length", "doc_id", "piece"]
    ranked = (stored.repartitionByRange(*key).sortWithinPartitions(*key)
              .withColumn("part", F.spark_partition_id())
              .withColumn("rank", F.monotonically_increasing_id().bitwiseAND(F.lit(_PLACE_BITS))).checkpoint())
    sizes = dict(ranked.groupBy("part").count().collect())
    before = np.zeros(max(sizes, default=0) + 2, dtype=np.int64)
    for part, n in sizes.items():
        before[part + 1] = n
    before = np.cumsum(before)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rank = batch.column("rank").to_numpy() + before[batch.column("part").to_numpy()]
            slot = plan[np.searchsorted(plan[:, 0], rank, side="right") - 1]
            kept = batch.drop_columns(["part", "rank"])
            yield pa.RecordBatch.from_arrays([*kept.columns, pa.array(slot[:, 1] + rank - slot[:, 0]), pa.array(slot[:, 2])],
                                             names=[*kept.schema.names, "sequence_id", "offset"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in stored.schema)
    return ranked.mapInArrow(place, f"{schema}, sequence_id long, offset long")


def packed_documents(docs: DataFrame, capacity: int = 4096) -> DataFrame:
    """Pack documents with their end ids; return each piece's place and id checksum."""
    pieces = token_pieces(docs, tokenizer_file("word_bpe_49k.json"), 1, capacity)
    return pack(pieces, capacity, {"ids_crc32": F.crc32("ids")})


def document_packing(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack all documents into sequences of at most 4096 tokens."""
    return packed_documents(read_table(spark, sf_dir, "documents"))
