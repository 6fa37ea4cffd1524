"""Token ids in Parquet files that can be read selectively.

Each row is a document: its id, where its tokens start, how many there are, and the
ids as a list column. Rows are in ascending doc_id order across files, so row-group
statistics and the page index find a document or a token position without reading
the rest, and a query on lengths or positions never touches the ids.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.shipping import ship_package
from quarry.llm.tokens import text_encoder, tokenizer_file
from quarry.session import work_dir
from quarry.sources.tables import read_table

#: Ids take the dictionary encoding (at most 16 bits each for a 50,000-word vocabulary);
#: the ascending metadata columns take delta encoding, which the second page format offers.
FILE_OPTIONS = {
    "compression": "zstd",
    "parquet.writer.version": "PARQUET_2_0",
    "parquet.block.size": str(32 << 20),
    "parquet.page.size": str(256 << 10),
    "parquet.enable.dictionary": "true",
    "parquet.enable.dictionary#doc_id": "false",
    "parquet.enable.dictionary#start_in_part": "false",
    "parquet.enable.dictionary#n_tokens": "false",
}


def write_token_files(docs: DataFrame, tokenizer: str, end_id: int, path: str) -> None:
    """Encode every text (NULL as empty), append ``end_id`` and write the files.

    Rows without doc_id come first; rows that share one keep their own entries.
    """
    ship_package(docs.sparkSession)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = text_encoder(tokenizer), end_id.to_bytes(4, "little")
        part, start = TaskContext.get().partitionId(), 0
        for batch in batches:
            for low in range(0, batch.num_rows, 512):
                rows = batch.slice(low, 512)
                ids = [encoder.encode(text.as_py()) + end for text in rows.column("text")]
                sizes = np.array([len(x) // 4 for x in ids], dtype=np.int64)
                ends = np.concatenate(([0], np.cumsum(sizes)))
                flat = pa.Array.from_buffers(pa.int32(), int(ends[-1]), [None, pa.py_buffer(b"".join(ids))])
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id"), pa.array(np.full(len(ids), part, np.int32)), pa.array(start + ends[:-1]),
                     pa.array(sizes), pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), flat)],
                    names=["doc_id", "part", "start_in_part", "n_tokens", "ids"])
                start += int(ends[-1])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    (rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
     .mapInArrow(encode, "doc_id long, part int, start_in_part long, n_tokens long, ids array<int>")
     .write.options(**FILE_OPTIONS).parquet(path))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The stored documents: doc_id, start (tokens of all documents before), n_tokens, ids."""
    stored = spark.read.parquet(path)
    order = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = (stored.groupBy("part").agg(F.sum("n_tokens").alias("tokens"))
             .select("part", F.coalesce(F.sum("tokens").over(order), F.lit(0)).alias("base")))
    # One row for each written partition, however many documents there are.
    return (stored.join(F.broadcast(parts), "part")
            .select("doc_id", (F.col("base") + F.col("start_in_part")).alias("start"), "n_tokens", "ids"))


def id_checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace the list column ``ids`` by the CRC-32 of its little-endian 32-bit values."""
    for batch in batches:
        lists = batch.column("ids")
        values = lists.values.to_numpy(zero_copy_only=False).astype("<u4", copy=False)
        bounds = lists.offsets.to_numpy()
        sums = [zlib.crc32(values[a:b]) for a, b in zip(bounds[:-1], bounds[1:])]
        kept = [name for name in batch.schema.names if name != "ids"]
        yield pa.RecordBatch.from_arrays([*(batch.column(n) for n in kept), pa.array(sums, pa.int64())], names=[*kept, "ids_crc32"])


def document_token_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all documents as token files with end id 2, read them back, and return each
    one's place, length and checksum."""
    path = work_dir(spark, "token-files")
    write_token_files(read_table(spark, sf_dir, "documents"), tokenizer_file("byte_bpe_50k.json"), 2, path)
    return read_token_files(spark, path).mapInArrow(id_checksums, "doc_id long, start long, n_tokens long, ids_crc32 long")
