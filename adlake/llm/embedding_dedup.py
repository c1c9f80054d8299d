"""Near-duplicate vectors by an epsilon grid order join.

For unit vectors, a cosine of at least ``c`` is a distance of at most
``eps = sqrt(2 - 2c)``. Vectors are rotated to their principal dimensions and sorted by
their cells in a grid of side ``eps`` over the leading ones. The sorted sequence is cut
into blocks; intervals of blocks are joined recursively, and a pair of intervals whose
bounding boxes are further apart than ``eps`` is dropped with all that is below it.
Only the vectors of the pairs of blocks that are left are compared. Blocks meet by
reading the stored ones again, not by a shuffle, so disk use grows with the vectors
and not with the pairs.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adlake.llm.components import connected_components, local_roots

MIN_COSINE = 0.9
BLOCK_ROWS = 2048
GRID_DIMENSIONS = 8
FAN_OUT = 8
STRIP_BYTES = 64_000_000  # vectors that a task holds while others pass by
MERGE_ROWS = 1_000_000
_SLACK = 1e-4  # single-precision products only preselect; double precision decides


def _matrix(column: pa.Array, kind: str = "float64") -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), kind).reshape(len(column), -1)


def _unit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids, units = [], []
        for key, values in zip(batch["id"].to_pylist(), batch["vector"].to_pylist(), strict=True):
            x = np.array([np.nan if v is None else v for v in values or ()], float)
            top = np.abs(x).max(initial=0)
            if 0 < top < np.inf:
                x = x / top
                ids.append(key)
                units.append((x / np.sqrt(x @ x)).tobytes())
        yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array([len(u) // 8 for u in units], pa.int32()), pa.array(units, pa.binary())], ["id", "dims", "unit"])


def _moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """This task's sum of outer products, by row, for each number of dimensions."""
    total: dict[int, np.ndarray] = {}
    for batch in batches:
        dims = batch["dims"].to_numpy()
        for d in np.unique(dims):
            x = _matrix(batch["unit"].filter(pa.array(dims == d)))
            total[int(d)] = total.get(int(d), 0) + x.T @ x
    for d, moment in total.items():
        j = np.tile(np.arange(d), d)
        yield pa.RecordBatch.from_arrays([pa.array(np.full(d * d, d)), pa.array(np.repeat(np.arange(d), d)), pa.array(j), pa.array(moment.ravel())], ["dims", "i", "j", "v"])


def _axes(units: DataFrame, grid_dims: int) -> dict[int, np.ndarray]:
    """The leading principal directions of all vectors, by their number of dimensions."""
    sums = units.mapInArrow(_moments, "dims long, i long, j long, v double").groupBy("dims", "i", "j").agg(F.sum("v").alias("v"))
    moments: dict[int, np.ndarray] = {}
    for r in sums.collect():  # one row per pair of dimensions
        moments.setdefault(r.dims, np.zeros((r.dims, r.dims)))[r.i, r.j] = r.v
    return {d: np.linalg.eigh(m)[1][:, ::-1][:, :grid_dims] for d, m in moments.items()}


def _grid(axes: dict[int, np.ndarray], eps: float, grid_dims: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells = np.zeros((len(batch), grid_dims), np.int32)
            dims = batch["dims"].to_numpy()
            for d in np.unique(dims):
                rows = dims == d
                at = _matrix(batch["unit"].filter(pa.array(rows))) @ axes[int(d)]
                cells[rows, : at.shape[1]] = np.floor(at / eps)
            yield batch.append_column("cell", pa.array(list(cells), pa.list_(pa.int32())))

    return run


def _blocks(axes: dict[int, np.ndarray], block_rows: int) -> Callable:
    """Cut each task's sorted vectors into blocks with their bounding boxes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        part, number = TaskContext.get().partitionId(), 0
        ids: list[int] = []
        units: list[bytes] = []

        def block() -> pa.RecordBatch:
            nonlocal number
            x = np.frombuffer(b"".join(units)).reshape(len(units), -1)
            at = x @ axes[x.shape[1]]
            columns = [[part], [number], [x.shape[1]], [np.array(ids, np.int64).tobytes()], [x.tobytes()], [at.min(0)], [at.max(0)]]
            number += 1
            ids.clear()
            units.clear()
            return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["part", "number", "dims", "ids", "units", "low", "high"])

        for batch in batches:
            for key, unit in zip(batch["id"].to_pylist(), batch["unit"].to_pylist(), strict=True):
                if units and (len(units) >= block_rows or len(unit) != len(units[0])):
                    yield block()
                ids.append(key)
                units.append(unit)
        if units:
            yield block()

    return run


def _near(eps: float) -> F.Column:
    """Whether the boxes of two intervals are at most ``eps`` apart."""
    gaps = F.zip_with(
        F.zip_with("l.low", "r.high", lambda a, b: a - b), F.zip_with("r.low", "l.high", lambda a, b: a - b), lambda a, b: F.greatest(a, b, F.lit(0.0))
    )
    return (F.col("l.dims") == F.col("r.dims")) & (F.aggregate(gaps, F.lit(0.0), lambda s, g: s + g * g) <= eps * eps + 1e-9)


def _block_pairs(boxes: DataFrame, eps: float, fan_out: int) -> DataFrame:
    """Pairs of blocks (``left`` <= ``right``) that may hold close vectors.

    Starts from the whole sequence and replaces each pair of intervals by the pairs of
    their parts, level by level; distant pairs are dropped at every level.
    """
    count = boxes.count()
    height = 1
    while fan_out**height < count:
        height += 1
    pairs = boxes.sparkSession.range(1).select(F.lit(0).cast("long").alias("left"), F.lit(0).cast("long").alias("right"))
    grid = range(len(boxes.select("low").head()[0])) if count else ()
    corner = lambda f, side: F.array(*[f(F.col(side)[k]) for k in grid])
    for level in range(height - 1, -1, -1):
        node = F.floor(F.col("block") / fan_out**level).alias("node")
        nodes = boxes.groupBy(node, "dims").agg(corner(F.min, "low").alias("low"), corner(F.max, "high").alias("high"))
        nodes = nodes.withColumn("parent", F.floor(F.col("node") / fan_out))
        pairs = (
            pairs.join(nodes.alias("l"), F.col("left") == F.col("l.parent"))
            .join(nodes.alias("r"), F.col("right") == F.col("r.parent"))
            .filter((F.col("l.node") <= F.col("r.node")) & _near(eps))
            .select(F.col("l.node").alias("left"), F.col("r.node").alias("right"))
            .distinct()
        )
    return pairs


def _block_links(row: dict, min_cosine: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The vectors of two blocks that have links, the number of these, and the smallest id each reaches."""
    a, b = (np.frombuffer(row[c]).reshape(-1, row["dims"]) for c in ("lu", "ru"))
    ia, ib = (np.frombuffer(row[c], np.int64) for c in ("li", "ri"))
    i, j = np.nonzero(a.astype(np.float32) @ b.astype(np.float32).T >= np.float32(min_cosine - _SLACK))
    keep = ia[i] != ib[j]
    if row["lb"] == row["rb"]:
        keep &= i < j
    i, j = i[keep], j[keep]
    exact = np.concatenate([np.einsum("ij,ij->i", a[i[k : k + 50_000]], b[j[k : k + 50_000]]) for k in range(0, len(i), 50_000)] or [np.zeros(0)])
    i, j = ia[i[exact >= min_cosine]], ib[j[exact >= min_cosine]]
    node, root = local_roots(i, j)
    return node, np.unique(np.concatenate([i, j]), return_counts=True)[1], root


def _merged(parts: list[tuple[np.ndarray, np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Links of several pairs of blocks as one row per vector."""
    node, links, root = (np.concatenate(c) for c in zip(*parts, strict=True))
    total = np.bincount(np.unique(node, return_inverse=True)[1], links).astype(np.int64)
    node, root = local_roots(node, root)
    return node, total, root


def _compare(min_cosine: float) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        waiting = 0
        for batch in batches:
            for k in range(len(batch)):
                row = {c: batch[c][k].as_buffer() if c in ("li", "lu", "ri", "ru") else batch[c][k].as_py() for c in batch.schema.names}
                parts.append(_block_links(row, min_cosine))
                waiting += len(parts[-1][0])
                if waiting > MERGE_ROWS:
                    parts, waiting = [_merged(parts)], 0
        if parts:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in _merged(parts)], ["node", "links", "root"])

    return run


def _met(blocks: DataFrame, pairs: DataFrame) -> DataFrame:
    """The given pairs of blocks with the vectors of both.

    Blocks are stored once, in strips, each with the numbers of its partners. Every task
    reads two strips, so no block is written again for each pair that it is in.
    """
    size = blocks.agg(F.sum(F.length("units"))).first()[0] or 0
    strips = max(3 * math.ceil(math.sqrt(blocks.sparkSession.sparkContext.defaultParallelism)), math.ceil(size / STRIP_BYTES))
    partners = pairs.groupBy(F.col("left").alias("of")).agg(F.collect_list("right").alias("partners"))
    stored = blocks.join(partners, F.col("block") == F.col("of"), "left").select("block", "dims", "ids", "units", "partners").repartition(strips).checkpoint()
    left = stored.select(F.col("block").alias("lb"), "dims", F.col("ids").alias("li"), F.col("units").alias("lu"), "partners")
    right = stored.select(F.col("block").alias("rb"), F.col("ids").alias("ri"), F.col("units").alias("ru"))
    return left.join(right.hint("shuffle_replicate_nl"), F.array_contains("partners", F.col("rb"))).drop("partners")


def near_duplicate_vectors(
    vectors: DataFrame,
    min_cosine: float = MIN_COSINE,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    block_rows: int = BLOCK_ROWS,
    grid_dims: int = GRID_DIMENSIONS,
    fan_out: int = FAN_OUT,
) -> DataFrame:
    """One row per vector: its id, ``n_links``, ``component_id`` and ``kept``.

    Vectors with a cosine of at least ``min_cosine`` (over 0, in double precision) are
    linked; ``component_id`` is the smallest id reachable by links. Vectors that are
    null, empty or zero, or hold null or non-finite values, have no links, and vectors
    of different length have none with each other. Rows without an id are left out, and
    ids must not repeat with different vectors. An empty table gives an empty result.
    Links leave a task as counts and a spanning forest, so a large group of copies yields
    rows in proportion to its size.
    """
    eps = float(np.sqrt(2 - 2 * min_cosine))
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector")).filter("id is not null").dropDuplicates(["id"])
    units = rows.mapInArrow(_unit, "id long, dims int, unit binary").checkpoint()
    axes = _axes(units, grid_dims)
    cells = units.mapInArrow(_grid(axes, eps, grid_dims), "id long, dims int, unit binary, cell array<int>")
    order = ["dims", "cell", "id"]
    blocks = (
        cells.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .mapInArrow(_blocks(axes, block_rows), "part long, number long, dims long, ids binary, units binary, low array<double>, high array<double>")
        .checkpoint()
    )
    earlier = Window.orderBy("p").rowsBetween(Window.unboundedPreceding, -1)
    base = blocks.groupBy(F.col("part").alias("p")).count().select("p", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("base"))
    numbered = blocks.join(base, F.col("part") == F.col("p")).withColumn("block", F.col("base") + F.col("number"))
    pairs = _block_pairs(numbered.select("block", "dims", "low", "high"), eps, fan_out)
    compared = _met(numbered, pairs).mapInArrow(_compare(min_cosine), "node long, links long, root long").checkpoint()
    links = compared.groupBy("node").agg(F.sum("links").alias("links"))
    components = connected_components(compared, "node", "root").select(F.col("node").alias("member"), "component")
    return (
        rows.select("id")
        .join(links, F.col("id") == F.col("node"), "left")
        .join(components, F.col("id") == F.col("member"), "left")
        .select("id", F.coalesce("links", F.lit(0)).alias("n_links"), F.coalesce("component", "id").alias("component_id"))
        .select(F.col("id").alias(id_col), "n_links", "component_id", (F.col("id") == F.col("component_id")).alias("kept"))
    )
