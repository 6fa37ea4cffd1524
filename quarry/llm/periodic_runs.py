"""Repetition inside documents: every maximal stretch of words that repeats with a period.

A document is cut into tiles, one set for each octave of periods. A tile holds a row of
boundaries, spaced so that a run with a period of its octave crosses or touches at least
one. Around each boundary two Z-functions tell, for every period at once, how far the words
agree to the right and to the left. What a tile finds is a fragment of a run; fragments of
one document and period that touch are stitched together after a shuffle, so neither a very
long document nor a very long run has to be solved in one piece.

Tiles are only made where they can find something: inside a run, the words from each place
on occur again within the octave's largest period.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.shipping import ship_package
from quarry.llm.words import NOT_SPACE, mixed, split_words, text_slices, windows
from quarry.session import work_dir

#: Boundaries of one tile, at most.
TILE_BOUNDARIES = 64
#: Tiles solved by one task, on average.
TILES_PER_TASK = 4096

_PIECES = "piece long, doc_id long, text string, tiled boolean, period_from int, period_to int, boundary long, boundaries int, first long, words binary"


def octaves(least: int, words: int) -> Iterator[tuple[int, int, int]]:
    """(spacing of boundaries, smallest period, period after the largest) for a text's octaves."""
    yield least // 2, 1, least
    start = least
    while 2 * start <= words:
        yield start, start, 2 * start
        start *= 2


def next_distances(codes: np.ndarray) -> np.ndarray:
    """How far on each value occurs again; a very large number if it does not."""
    order = np.argsort(codes, kind="stable")
    out = np.full(len(codes), np.iinfo(np.int64).max)
    same = codes[order][1:] == codes[order][:-1]
    out[order[:-1][same]] = (order[1:] - order[:-1])[same]
    return out


def crossed_boundaries(again: np.ndarray, gram: int, spacing: int, period_to: int) -> list[tuple[int, int]]:
    """Ranges (first, last) of boundary numbers that a run of the octave can touch.

    ``again`` has the distance to the next occurrence of the ``gram`` words from each place.
    Along a run, at least ``spacing`` words equal those one period on.
    """
    near = np.concatenate(([False], again < period_to, [False]))
    edges = np.flatnonzero(near[1:] != near[:-1]).reshape(-1, 2)
    edges = edges[edges[:, 1] - edges[:, 0] > spacing - gram]
    out: list[tuple[int, int]] = []
    for start, end in edges.tolist():
        first, last = -(-start // spacing), (end - 1 + gram) // spacing
        if out and first <= out[-1][1] + 1:
            out[-1] = (out[-1][0], max(last, out[-1][1]))
        elif first <= last:
            out.append((first, last))
    return out


def z_function(s: list[int]) -> list[int]:
    """For each place, how many values from there on equal those from the start on."""
    n = len(s)
    z = [0] * n
    left = right = 0
    for i in range(1, n):
        k = min(right - i, z[i - left]) if i < right else 0
        while i + k < n and s[k] == s[i + k]:
            k += 1
        z[i] = k
        if i + k > right:
            left, right = i, i + k
    return z


def prime_factors(n: int) -> list[int]:
    out, f = [], 2
    while f * f <= n:
        if n % f == 0:
            out.append(f)
            while n % f == 0:
                n //= f
        f += 1
    return out + [n] * (n > 1)


def tile_fragments(words: list[int], boundaries: range, period_from: int, period_to: int, least: int) -> Iterator[tuple[int, int, int]]:
    """(period, start, end) of stretches of places whose word equals the one a period on.

    Every run with a period of the octave, at least ``least`` words and two periods long, that
    contains a boundary gives a stretch around it, cut ``period_to`` words away. Periods that
    are a multiple of the run's smallest one are left out.
    """
    factors = {p: prime_factors(p) for p in range(period_from, period_to)}
    open_: dict[int, tuple[int, int]] = {}
    for m in boundaries:
        right = z_function(words[m: m + 2 * period_to])
        begin, end = max(0, m - period_to), min(len(words), m + period_to)
        back = z_function(words[begin:m][::-1] + [-1] + words[begin:end][::-1])
        reach = m - begin + 1 + end - m  # back[reach - p] compares what ends before m and before m + p
        for p in range(period_from, min(period_to, len(right))):
            ahead, behind = right[p], back[reach - p]
            if ahead + behind < max(least - p, p):
                continue
            if any(back[reach - p // f] >= behind and p // f + right[p // f] >= p + ahead for f in factors[p]):
                continue
            start, stop = m - behind, m + ahead
            if p in open_ and start <= open_[p][1]:
                open_[p] = (open_[p][0], max(stop, open_[p][1]))
            else:
                if p in open_:
                    yield p, *open_[p]
                open_[p] = (start, stop)
    for p, (start, stop) in open_.items():
        yield p, start, stop


def _cut(batches: Iterator[pa.RecordBatch], least: int) -> Iterator[pa.RecordBatch]:
    """Each document as a row with its text, and its tiles as rows without."""
    gram = least // 2
    for batch in batches:
        for texts in text_slices(batch.column("text")):
            words = split_words(texts, NOT_SPACE, None)
            counts = np.diff(words.rows)
            owner = np.repeat(np.arange(len(counts), dtype=np.uint64), counts)
            grams = windows(words.hashes, gram)
            again = next_distances(grams ^ mixed(owner[: len(grams)] + np.uint64(1)))
            rows = batch.slice(texts.first, len(counts))
            tiles: list[tuple] = []
            for piece, a, b in zip(rows.column("piece").to_pylist(), words.rows[:-1].tolist(), words.rows[1:].tolist()):
                own = again[a: max(a, b - gram + 1)]
                if not (own < b - a).any():
                    continue
                _, codes = np.unique(words.hashes[a:b], return_inverse=True)
                codes = codes.astype(np.int32)
                for spacing, period_from, period_to in octaves(least, b - a):
                    for first, last in crossed_boundaries(own, gram, spacing, period_to):
                        for low in range(first, last + 1, TILE_BOUNDARIES):
                            high = min(last, low + TILE_BOUNDARIES - 1)
                            start = max(0, low * spacing - period_to)
                            part = codes[start: high * spacing + 2 * period_to]
                            tiles.append((piece, period_from, period_to, low * spacing, high - low + 1, start, part.tobytes()))
            tiled = pa.array(np.isin(rows.column("piece").to_numpy(), [t[0] for t in tiles]))
            n = len(counts)
            yield pa.RecordBatch.from_arrays(
                [rows.column("piece"), rows.column("doc_id"), rows.column("text"), tiled, pa.nulls(n, pa.int32()), pa.nulls(n, pa.int32()),
                 pa.nulls(n, pa.int64()), pa.nulls(n, pa.int32()), pa.nulls(n, pa.int64()), pa.nulls(n, pa.binary())], names=_NAMES)
            for low in range(0, len(tiles), 256):
                piece, p0, p1, boundary, count, first, part = zip(*tiles[low: low + 256])
                k = len(piece)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(piece, pa.int64()), pa.nulls(k, pa.int64()), pa.nulls(k, pa.string()), pa.nulls(k, pa.bool_()), pa.array(p0, pa.int32()), pa.array(p1, pa.int32()),
                     pa.array(boundary, pa.int64()), pa.array(count, pa.int32()), pa.array(first, pa.int64()), pa.array(part, pa.binary())], names=_NAMES)


_NAMES = [column.split()[0] for column in _PIECES.split(", ")]


def collapse_repetition(docs: DataFrame, least: int = 12) -> DataFrame:
    """Find all runs of every document, and drop what only repeats.

    A run is a stretch of consecutive words with smallest period q, at least ``least`` words
    and two periods long, that neither neighbouring word extends. Words are separated by
    ASCII white space and compared as they are. Returns one row for each input row:
    doc_id, runs (start, period and length in words, in this order) and text, which keeps the
    words that no run contains after its first period, joined by one space.

    NULL and empty texts have no runs and give an empty text. Rows are judged by their own
    texts, also if they share a doc_id or have none. Other columns are ignored.
    """
    spark = docs.sparkSession
    ship_package(spark)
    path = work_dir(spark, "word-tiles")
    rows = docs.select(F.monotonically_increasing_id().alias("piece"), F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    rows.mapInArrow(lambda batches: _cut(batches, least), _PIECES).write.option("compression", "zstd").parquet(path)
    stored = spark.read.parquet(path)

    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for t in batch.to_pylist():
                words = np.frombuffer(t["words"], dtype=np.int32).tolist()
                spacing = least // 2 if t["period_from"] == 1 else t["period_from"]
                at = t["boundary"] - t["first"]
                for p, start, stop in tile_fragments(words, range(at, min(at + t["boundaries"] * spacing, len(words)), spacing), t["period_from"], t["period_to"], least):
                    found.append((t["piece"], p, t["first"] + start, t["first"] + stop))
            columns = zip(*found) if found else [[]] * 4
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["piece", "period", "start", "stop"])

    # A number of tasks keeps small but slow tiles from being dealt to a few of them.
    tiles = stored.where("period_from IS NOT NULL").select("piece", "period_from", "period_to", "boundary", "boundaries", "first", "words")
    fragments = (tiles.repartition(tiles.count() // TILES_PER_TASK + 1, "piece", "period_from", "boundary").mapInArrow(solve, "piece long, period long, start long, stop long"))
    own = Window.partitionBy("piece", "period").orderBy("start", "stop")
    reached = F.max("stop").over(own.rowsBetween(Window.unboundedPreceding, -1))
    runs = (fragments.withColumn("new", F.coalesce(F.col("start") > reached, F.lit(True)).cast("int"))
            .withColumn("run", F.sum("new").over(own.rowsBetween(Window.unboundedPreceding, 0)))
            .groupBy("piece", "period", "run").agg(F.min("start").alias("start"), (F.max("stop") - F.min("start") + F.col("period")).alias("length"))
            .groupBy("piece").agg(F.sort_array(F.collect_list(F.struct("start", "period", "length"))).alias("runs")))

    texts = stored.where("period_from IS NULL")
    none = F.array().cast("array<struct<start:long,period:long,length:long>>")
    repeated = (texts.where("tiled").select("piece", "doc_id", "text").join(runs, "piece", "left")
                .select("doc_id", F.coalesce("runs", none).alias("runs"), "text"))
    return (texts.where("NOT tiled").select("doc_id", none.alias("runs"), "text").unionByName(repeated)
            .mapInArrow(_collapse, "doc_id long, runs array<struct<start:long,period:long,length:long>>, text string"))


def _collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        out = []
        for text, runs in zip(batch.column("text").cast(pa.large_binary()), batch.column("runs")):
            words = (text.as_py() or b"").split()  # bytes are split at ASCII white space only
            if len(runs):
                gone = np.zeros(len(words) + 1, dtype=np.int64)
                for run in runs.as_py():
                    gone[run["start"] + run["period"]] += 1
                    gone[run["start"] + run["length"]] -= 1
                words = [w for w, g in zip(words, np.cumsum(gone).tolist()) if not g]
            out.append(b" ".join(words))
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("runs"), pa.array(out, pa.binary()).view(pa.string())], names=["doc_id", "runs", "text"])


def repetition_report(collapsed: DataFrame) -> DataFrame:
    """Per document: the number of runs, the longest one (ties: first start, then shortest
    period) with its length in thousandths of its period, and checksums of all runs and of
    the collapsed text."""
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r.length.alias("length"), (-r.start).alias("start"), (-r.period).alias("period"))))
    lines = F.array_join(F.transform("runs", lambda r: F.concat_ws(",", r.start, r.length, r.period)), "\n")
    return (collapsed.withColumn("longest", longest)
            .select("doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("longest.start")).alias("start"), F.col("longest.length").alias("length"),
                    (-F.col("longest.period")).alias("period"), F.expr("longest.length * 1000 div -longest.period").alias("exponent_milli"),
                    F.sha2(F.when(F.size("runs") > 0, F.concat(lines, F.lit("\n"))).otherwise("").cast("binary"), 256).alias("runs_sha256"),
                    F.sha2(F.col("text").cast("binary"), 256).alias("collapsed_sha256")))
