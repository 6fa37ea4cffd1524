"""Near-equal embeddings, found exactly.

Vectors of one label are dealt into cells: by their closest centre, and by their angle to
it. Every vector is compared with all cells that can hold a vector in range of it. Bounds
on angles and distances tell which cells cannot, and in which small cells all vectors are
in range of it and of each other; those are counted without a comparison, so that a dense
group of any size costs little. Where vectors spread evenly in many dimensions, the bounds
rule out few cells and the comparisons grow with the square of a label's vectors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.components import components
from quarry.llm.shipping import ship_package
from quarry.llm.training_rows import bounded_sample
from quarry.session import work_dir
from quarry.sources.tables import read_table

#: Vectors of a cell that are compared at once; larger cells are cut into parts.
SHARD = 4000
#: Vectors from which the centres are made, at most, and look-ups at a time.
CENTRE_SAMPLE, QUERIES = 20_000, 256
#: Bounds are loosened by this much, far above rounding errors, so that they lose no link.
MARGIN = 1e-6


def unit_rows(values: list[bytes]) -> np.ndarray:
    x = np.frombuffer(b"".join(values), dtype=np.float64).reshape(len(values), -1)
    x = x / np.abs(x).max(axis=1, keepdims=True)  # keeps squares of extreme values finite
    return x / np.sqrt((x * x).sum(axis=1, keepdims=True))


def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Vectors as bytes of doubles; NULL where a vector can link with nothing."""
    for batch in batches:
        out = []
        for row in batch.column("embedding"):
            values = row.values.to_numpy(zero_copy_only=False) if row.is_valid and len(row.values) and not row.values.null_count else None
            out.append((values + 0.0).tobytes() if values is not None and np.isfinite(values).all() and values.any() else None)
        yield pa.RecordBatch.from_arrays([batch.column("vec_id"), batch.column("label"), pa.array(out, pa.binary())], names=["vec_id", "label", "v"])


def cluster_centres(x: np.ndarray, count: int) -> np.ndarray:
    """Centres of unit vectors by a few rounds of k-means."""
    centres = x[np.linspace(0, len(x) - 1, min(count, len(x))).astype(int)]
    for _ in range(8):
        own = (x @ centres.T).argmax(axis=1)
        for k in np.unique(own):
            mean = x[own == k].sum(axis=0)
            centres[k] = mean / max(np.sqrt(mean @ mean), 1e-12)
    return centres


def angles(cosines: np.ndarray) -> np.ndarray:
    return np.arccos(np.clip(cosines, -1, 1))


def home_cells(x: np.ndarray, centres: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray]:
    """The cell of each vector and its angle to the centre. A centre has three cells: its
    core, in which all vectors are in range of each other, a ring out of which the core
    can be reached, and the rest."""
    cosines, reach = x @ centres.T, np.arccos(least)
    angle = angles(cosines.max(axis=1))
    return cosines.argmax(axis=1) * 3 + np.searchsorted([reach / 2 - MARGIN, 2 * reach], angle), angle


def cells_in_reach(x: np.ndarray, centres: np.ndarray, cells: np.ndarray, low: np.ndarray, high: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray]:
    """For each vector, the cells to compare it with, and those wholly in range of it.
    ``low`` and ``high`` are the smallest and largest angles to the centre in a cell."""
    cosines, reach, owner = x @ centres.T, np.arccos(least), cells // 3
    angle, home = angles(cosines)[:, owner], cosines.argmax(axis=1)
    apart = np.sqrt(np.maximum(0, 2 - 2 * centres[np.unique(home)] @ centres.T))[np.searchsorted(np.unique(home), home)]
    # A vector further than the range from the plane between two centres has no partner behind it.
    beyond = cosines.max(axis=1, keepdims=True) - cosines > (np.sqrt(2 - 2 * least) + MARGIN) * apart + MARGIN
    near = (angle <= high + reach + MARGIN) & (angle >= low - reach - MARGIN) & ~beyond[:, owner]
    whole = (2 * high <= reach - MARGIN) & (angle + high <= reach - MARGIN)
    return near & ~whole, whole


def _search(table: pa.Table, least: float) -> pa.Table:
    """Compare the queries of one task with all of its base vectors. Returns each query's
    number of links, and a spanning set of the links as rows with a partner."""
    base, asked = table.filter(table.column("base")), table.filter(pc.invert(table.column("base")))
    if not len(base) or not len(asked):
        return pa.table({c: pa.array([], pa.int64()) for c in ("node", "links", "partner")})
    ids, copies, own = base.column("node").to_numpy(), base.column("copies").to_numpy(), asked.column("node").to_numpy()
    x, wanted = unit_rows(base.column("v").to_pylist()), unit_rows(asked.column("v").to_pylist())
    order = np.argsort(ids)
    place = order[np.minimum(np.searchsorted(ids, own, sorter=order), len(ids) - 1)]
    same = ids[place] == own
    group, own_group = np.arange(len(ids)), np.where(same, place, len(ids) + np.arange(len(own)))
    counts, links = np.zeros(len(own), np.int64), []
    for low in range(0, len(own), QUERIES):
        near = wanted[low: low + QUERIES] @ x.T >= least
        mine = np.flatnonzero(same[low: low + QUERIES])
        near[mine, place[low + mine]] = False
        for i in np.flatnonzero(near.any(axis=1)):
            hits, i = np.flatnonzero(near[i]), low + i
            counts[i] = copies[hits].sum()
            roots, first = np.unique(group[hits], return_index=True)
            for root, k in zip(roots, hits[first]):
                if root != own_group[i]:
                    links.append((own[i], ids[k]))
                    group[group == root] = own_group[i]
                    own_group[own_group == root] = own_group[i]
    a, b = (np.array(c, dtype=np.int64) for c in (zip(*links) if links else ((), ())))
    return pa.table({"node": np.concatenate((own, a)), "links": np.concatenate((counts, np.zeros(len(a), np.int64))),
                     "partner": pa.array(np.concatenate((own, b)))})


def embedding_duplicates(vectors: DataFrame, least: float = 0.93, shard: int = SHARD) -> DataFrame:
    """Link vectors of equal label whose cosine is at least ``least``.

    Returns one row for each input row: vec_id, n_links (other vectors linked directly),
    component_id (the smallest vec_id that links lead to) and kept (vec_id =
    component_id). Vectors that are NULL, zero, or hold NULL or non-finite numbers, and
    rows without label or vec_id, are linked with nothing and kept. Repeated rows count
    as separate vectors; vectors of different length are never linked.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    path = work_dir(spark, "vectors")
    (vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("string").alias("label"),
                    F.col("embedding").cast("array<double>").alias("embedding"))
     .mapInArrow(_packed, "vec_id long, label string, v binary").write.parquet(f"{path}/packed"))
    packed = spark.read.parquet(f"{path}/packed")
    usable = packed.where("vec_id IS NOT NULL AND label IS NOT NULL AND v IS NOT NULL")
    (usable.groupBy("label", "v").agg(F.min("vec_id").alias("node"), F.count("*").alias("copies"))
     .withColumn("space", F.concat_ws("/", F.length("v"), "label")).write.parquet(f"{path}/distinct"))
    distinct = spark.read.parquet(f"{path}/distinct")

    # Centres for the spaces that need more than one cell, from a bounded sample.
    large = {r[0]: r[1] for r in distinct.groupBy("space").count().where(F.col("count") > shard).collect()}
    sample = (bounded_sample(distinct.where(F.col("space").isin(list(large))).withColumn("doc_id", F.col("node")), "space", CENTRE_SAMPLE)
              .select("space", "v").toArrow().to_pandas().sort_values(["space", "v"]) if large else None)
    centres = {s: cluster_centres(unit_rows(list(rows["v"])), -(-large[s] // shard) + 1) for s, rows in sample.groupby("space")} if large else {}

    def by_space(batch: pa.RecordBatch) -> Iterator[tuple[str, np.ndarray, np.ndarray]]:
        """The rows of each space with centres, and their vectors."""
        spaces = np.array(batch.column("space").to_pylist(), dtype=object)
        for space in set(spaces) & set(centres):
            for rows in np.array_split(np.flatnonzero(spaces == space), len(spaces) // 1000 + 1):
                if len(rows):
                    yield space, rows, unit_rows(batch.column("v").take(pa.array(rows)).to_pylist())

    def settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cell, angle = np.zeros(batch.num_rows, np.int32), np.zeros(batch.num_rows)
            for space, rows, x in by_space(batch):
                cell[rows], angle[rows] = home_cells(x, centres[space], least)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cell), pa.array(angle)], names=[*batch.schema.names, "cell", "angle"])

    columns = "space string, node long, copies long, v binary, cell int"
    (distinct.select("space", "node", "copies", "v").mapInArrow(settle, f"{columns}, angle double").write.parquet(f"{path}/settled"))
    settled = spark.read.parquet(f"{path}/settled")
    cells = (settled.where(F.col("space").isin(list(large))).groupBy("space", "cell")
             .agg(F.count("*").alias("rows"), F.sum("copies").alias("copies"), F.min("node").alias("first"), F.min("angle").alias("low"), F.max("angle").alias("high"))
             .toPandas())
    around = {space: rows for space, rows in cells.groupby("space")}

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            asks, links, partners = [[0]] * batch.num_rows, np.zeros(batch.num_rows, np.int64), [[]] * batch.num_rows
            own, copies = batch.column("cell").to_numpy(), batch.column("copies").to_numpy()
            for space, rows, x in by_space(batch):
                there = around[space]
                names, first = there["cell"].to_numpy(), there["first"].to_numpy()
                near, whole = cells_in_reach(x, centres[space], names, there["low"].to_numpy(), there["high"].to_numpy(), least)
                links[rows] = whole @ there["copies"].to_numpy() - (whole & (names == own[rows, None])).any(axis=1) * copies[rows]
                for i, a, b in zip(rows, near, whole):
                    asks[i], partners[i] = names[a].tolist(), first[b].tolist()
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("space", "node", "copies", "v", "cell")), pa.array(asks, pa.list_(pa.int32())), pa.array(links), pa.array(partners, pa.list_(pa.int64()))],
                names=["space", "node", "copies", "v", "cell", "asks", "links", "partners"])

    settled.mapInArrow(ask, f"{columns}, asks array<int>, links long, partners array<long>").write.parquet(f"{path}/asking")
    asking = spark.read.parquet(f"{path}/asking")
    asked = {(r[0], r[1]): r[2] for r in asking.where(F.col("space").isin(list(large))).select("space", F.explode("asks").alias("cell")).groupBy("space", "cell").count().collect()}
    # Parts of each large cell, and of the vectors that are compared with it.
    parts = {(s, c): (-(-n // shard), -(-asked.get((s, c), 0) // (2 * shard))) for s, c, n in zip(cells["space"], cells["cell"], cells["rows"])}

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for i, (space, own, asks, spot) in enumerate(zip(*(batch.column(c).to_pylist() for c in ("space", "cell", "asks", "spot")))):
                held, groups = parts.get((space, own), (1, 1))
                out += [(i, own, spot % held, g, True) for g in range(groups)]
                for cell in asks:
                    held, groups = parts.get((space, cell), (1, 1))
                    out += [(i, cell, part, spot % groups, False) for part in range(held)]
            for low in range(0, len(out), 10_000):
                at, cell, part, group, base = zip(*out[low: low + 10_000])
                rows = batch.select(["space", "node", "copies", "v"]).take(pa.array(at))
                yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(cell, pa.int32()), pa.array(part, pa.int32()), pa.array(group, pa.int32()), pa.array(base)],
                                                 names=[*rows.schema.names, "cell", "part", "asking", "base"])

    def search(table: pa.Table) -> pa.Table:
        return _search(table, least)

    (asking.select("space", "node", "copies", "v", "cell", "asks", F.pmod(F.xxhash64("node"), F.lit(1 << 40)).alias("spot"))
     .mapInArrow(spread, f"{columns}, part int, asking int, base boolean").groupBy("space", "cell", "part", "asking")
     .applyInArrow(search, "node long, links long, partner long").write.parquet(f"{path}/links"))
    found = (spark.read.parquet(f"{path}/links").unionByName(asking.select("node", "links", F.col("node").alias("partner")))
             .unionByName(asking.select("node", F.lit(0).cast("long").alias("links"), F.explode("partners").alias("partner"))))

    groups = components(found.select(F.col("node").alias("a"), F.col("partner").alias("b")))
    counts = found.groupBy("node").agg(F.sum("links").alias("links"))
    answers = (distinct.join(counts, "node", "left").join(groups, "node", "left")
               .select("label", "v", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"), F.coalesce("component", "node").alias("component")))
    own = F.when(F.col("vec_id").isNotNull(), F.coalesce("component", "vec_id"))
    return (packed.join(answers, ["label", "v"], "left")
            .select("vec_id", F.when(F.col("vec_id").isNotNull(), F.coalesce("links", F.lit(0))).otherwise(0).alias("n_links"),
                    own.alias("component_id"), F.coalesce(own == F.col("vec_id"), F.lit(True)).alias("kept")))


def vector_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of near-equal embeddings: equal label, cosine of at least 0.93."""
    return embedding_duplicates(read_table(spark, sf_dir, "embeddings"))
