"""Near-duplicate documents: a Hamming join of MinHash signatures, confirmed on full sets.

Each distinct shingle set gets a signature of short MinHash values. Two sets above
the wanted similarity differ in few positions, so when the signature is cut into
enough chunks, some chunk differs in at most a given number of positions. Every
chunk is therefore looked up once for each way of leaving that many positions out,
and all pairs within the signature distance meet in some bucket.

Buckets only ever produce links to their smallest member, so a bucket of any size
gives as many rows as it has members. The connected candidates are then compared on
their full shingle sets, in blocks of bounded size, and only a spanning set of the
confirmed links leaves a block.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.components import components
from quarry.llm.filters import drop_documents
from quarry.llm.shipping import ship_package
from quarry.llm.words import NOT_SPACE, mixed, split_words, text_slices, windows
from quarry.session import work_dir
from quarry.sources.tables import read_table

#: MinHash values of a signature, and the bits kept of each.
POSITIONS, BITS = 40, 16
#: Positions in which a chunk may differ and still be found.
CHUNK_ERRORS = 1
#: Chance that a pair right at the wanted similarity lies beyond the signature distance.
MISS = 1e-4
#: Documents and bytes of text compared at once, on average; larger candidate groups are
#: compared block by block.
BLOCK, BLOCK_BYTES = 1000, 4 << 20

_FACTORS = mixed(np.arange(1, POSITIONS + 1, dtype=np.uint64)) | np.uint64(1)


def signature_distance(percent: int) -> int:
    """The distance that a pair of that similarity exceeds with a chance of at most MISS."""
    p = 1 - percent / 100
    within, d = 0.0, -1
    while within < 1 - MISS and d < POSITIONS - 1:
        d += 1
        within += comb(POSITIONS, d) * p**d * (1 - p) ** (POSITIONS - d)
    return d


def shingle_sets(column: pa.Array, length: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of every text."""
    for texts in text_slices(column):
        words = split_words(texts, NOT_SPACE)
        runs = windows(words.hashes, length)
        for start, end in zip(words.rows[:-1], words.rows[1:]):
            if end - start >= length:
                yield np.unique(runs[start: end - length + 1])
            else:
                yield windows(words.hashes[start:end], end - start) if end > start else runs[:0]


def signature(shingles: np.ndarray) -> np.ndarray:
    least = np.full(POSITIONS, np.iinfo(np.uint64).max, dtype=np.uint64)
    for i in range(0, len(shingles), 4096):
        least = np.minimum(least, (shingles[i: i + 4096, None] * _FACTORS).min(axis=0))
    return least & np.uint64((1 << BITS) - 1)


def chunk_masks(distance: int) -> np.ndarray:
    """One row of factors for each bucket key: zero outside the chunk and at the
    positions left out, random elsewhere."""
    chunks = np.array_split(np.arange(POSITIONS), distance // (CHUNK_ERRORS + 1) + 1)
    rows = []
    for chunk in chunks:
        for out in combinations(chunk, min(CHUNK_ERRORS, len(chunk) - 1)):
            row = np.zeros(POSITIONS, dtype=np.uint64)
            kept = np.setdiff1d(chunk, out)
            row[kept] = mixed(np.uint64(1000 * (len(rows) + 1)) + kept.astype(np.uint64)) | np.uint64(1)
            rows.append(row)
    return np.array(rows)


def _sketch(batches: Iterator[pa.RecordBatch], length: int, masks: np.ndarray) -> Iterator[pa.RecordBatch]:
    salt = mixed(np.arange(len(masks), dtype=np.uint64) + np.uint64(77))
    for batch in batches:
        sizes, first, second, keys = [], [], [], []
        for shingles in shingle_sets(batch.column("text"), length):
            sizes.append(len(shingles))
            first.append(int(shingles.sum(dtype=np.uint64).view(np.int64)))
            second.append(int(mixed(shingles).sum(dtype=np.uint64).view(np.int64)))
            keys.append(mixed((signature(shingles) * masks).sum(axis=1, dtype=np.uint64) + salt).view(np.int64))
        flat = np.concatenate(keys) if keys else np.zeros(0, np.int64)
        ends = np.arange(len(sizes) + 1, dtype=np.int32) * len(masks)
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("text_key"), pc.binary_length(batch.column("text")).cast(pa.int64()), pa.array(sizes, pa.int64()), pa.array(first, pa.int64()), pa.array(second, pa.int64()),
             pa.ListArray.from_arrays(pa.array(ends), pa.array(flat))],
            names=["doc_id", "text_key", "n_bytes", "n_shingles", "set_a", "set_b", "keys"])


def _confirm(table: pa.Table, length: int, percent: int, distance: int) -> pa.Table:
    """Links that join the documents of one block pair, confirmed on full shingle sets.

    A document already joined to another needs no second link to it, so the result is
    a forest. Between two blocks only pairs across them are compared.
    """
    ids, side = table.column("node").to_numpy(), table.column("side").to_numpy()
    sets = list(shingle_sets(table.column("text").combine_chunks(), length))
    sizes = np.array([len(s) for s in sets])
    marks = np.array([signature(s) for s in sets]).astype(np.uint16)
    _, codes = np.unique(np.concatenate(sets), return_inverse=True)
    starts = np.concatenate(([0], np.cumsum(sizes)[:-1]))
    seen = np.zeros(codes.max() + 1, dtype=bool)
    group = np.arange(len(ids))
    across = len(np.unique(side)) > 1
    links = []
    for i in range(len(ids)):
        near = (group != group[i]) & ((marks != marks[i]).sum(axis=1) <= distance)
        near &= (100 * np.minimum(sizes, sizes[i]) >= percent * np.maximum(sizes, sizes[i]))
        if across:
            near &= side != side[i]
        if not near.any():
            continue
        own = codes[starts[i]: starts[i] + sizes[i]]
        seen[own] = True
        common = np.add.reduceat(seen[codes], starts, dtype=np.int64)
        seen[own] = False
        for j in np.flatnonzero(near & (100 * common >= percent * (sizes + sizes[i] - common))):
            if group[j] != group[i]:
                links.append((ids[i], ids[j]))
                group[group == group[j]] = group[i]
    a, b = zip(*links) if links else ((), ())
    return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})


def near_duplicates(docs: DataFrame, length: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose sets of ``length``-word shingles have a Jaccard similarity
    of at least ``percent`` / 100, directly or through others.

    Words are runs of anything but ASCII white space, with A-Z lower-cased. A text with
    fewer words is one shingle; one without words (or NULL) has an empty set and is
    linked with nothing. Returns doc_id, n_shingles, component_id (the smallest doc_id
    of the group), kept (doc_id = component_id) and text_key (xxhash64 of the text), one
    row for each input row. Rows are
    judged by their own texts even if they share a doc_id; a row without doc_id stays
    alone, with a NULL component_id, and is kept. An empty table gives an empty result; other columns
    of the input are ignored.
    """
    spark = docs.sparkSession
    ship_package(spark)
    distance = signature_distance(percent)
    path = work_dir(spark, "sketches")
    rows = (docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
            .withColumn("text_key", F.xxhash64("text")))
    rows.mapInArrow(partial(_sketch, length=length, masks=chunk_masks(distance)),
                    "doc_id long, text_key long, n_bytes long, n_shingles long, set_a long, set_b long, keys array<long>").write.parquet(path)
    sketches = spark.read.parquet(path)
    filled = sketches.where("n_shingles > 0 AND doc_id IS NOT NULL")
    # One document stands for all that have the same set; set_a names the set from here on.
    sets = (filled.groupBy("set_a", "set_b").agg(F.min(F.struct("doc_id", "text_key", "n_bytes")).alias("r"))
            .select("set_a", "r.doc_id", "r.text_key", "r.n_bytes"))

    # Candidates: each member of a bucket is linked with the bucket's smallest one.
    entries = (filled.join(sets, ["set_a", "doc_id", "text_key"], "left_semi")
               .select(F.explode("keys").alias("key"), F.col("set_a").alias("b")))
    shared = entries.groupBy("key").agg(F.min("b").alias("a"), F.max("b").alias("z")).where("a < z").select("key", "a")
    candidates = components(entries.join(shared, "key").select("a", "b"))

    # Confirmation: groups are cut into blocks, and each pair of blocks is one task's work.
    members = candidates.join(sets.withColumnRenamed("set_a", "node"), "node")
    size = F.greatest(F.count("*") / BLOCK, F.sum("n_bytes") / BLOCK_BYTES)
    blocks = members.groupBy("component").agg(F.ceil(size).cast("int").alias("blocks"))
    members = (members.join(blocks, "component")
               .withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")))
    texts = (rows.join(members, ["doc_id", "text_key"])
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select("component", F.least("block", "other").alias("one"), F.greatest("block", "other").alias("two"),
                     (F.col("block") > F.col("other")).cast("int").alias("side"), "node", "text"))

    def confirm(table: pa.Table) -> pa.Table:
        return _confirm(table, length, percent, distance)

    links = texts.groupBy("component", "one", "two").applyInArrow(confirm, "a long, b long")
    groups = components(links).join(sets.withColumnRenamed("set_a", "node"), "node")
    smallest = groups.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    labels = groups.join(smallest, "component").select(F.col("node").alias("set_a"), "component_id")

    # Sets without links keep the smallest doc_id of their own copies.
    labels = (sets.join(labels, "set_a", "left")
              .select("set_a", F.coalesce("component_id", "doc_id").alias("component_id")))
    own = F.when(F.col("doc_id").isNotNull(),
                 F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")))
    return (sketches.select("doc_id", "text_key", "n_shingles", "set_a").join(labels, "set_a", "left")
            .select("doc_id", "n_shingles", own.alias("component_id"),
                    F.coalesce(own == F.col("doc_id"), F.lit(True)).alias("kept"), "text_key"))


def drop_near_duplicates(docs: DataFrame, length: int = 5, percent: int = 80) -> DataFrame:
    """Keep one document of each group, the one with the smallest doc_id, with all columns.
    Of rows that repeat both doc_id and text, one stays."""
    path = work_dir(docs.sparkSession, "near-duplicates")
    near_duplicates(docs, length, percent).write.parquet(path)
    groups = docs.sparkSession.read.parquet(path)
    if groups.where("doc_id IS NOT NULL").groupBy("doc_id", "text_key").count().where("count > 1").take(1):
        docs = docs.where("doc_id IS NOT NULL").dropDuplicates(["doc_id", "text"]).unionByName(docs.where("doc_id IS NULL"))
    return drop_documents(docs, groups.where("NOT kept").select(F.col("doc_id").alias("gone_id"), F.col("text_key").alias("gone_key")))


def document_near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of near-equal documents: three-word shingles, similarity of at least 0.85."""
    return near_duplicates(read_table(spark, sf_dir, "documents"), length=3, percent=85)
