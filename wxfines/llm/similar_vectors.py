"""Near-duplicate vectors by an epsilon grid order join.

Unit vectors with a cosine of c are sqrt(2 - 2c) apart. Projected on the leading principal axes they are at most
that far apart too. Vectors are sorted by their cells in a grid of that width and cut into blocks. The join then descends
through intervals of blocks: two intervals whose bounding boxes are too far apart are skipped with all they hold. Only
blocks that may hold similar vectors are compared, in double precision.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wxfines.llm.components import connected_components
from wxfines.llm.storage import stored

BLOCK = 1024
# Blocks on each side of a tile, and the most bytes of vectors in one.
TILE_SIDE = 8
TILE_BYTES = 64 << 20
# An interval has so many intervals of the next level.
FANOUT = 8
# Axes of the grid order and of the bounding boxes. They are fitted to this many vectors at most; any
# orthogonal axes give right results, good ones skip more.
GRID_AXES, BOX_AXES = 4, 16
FITTED = 10_000


def _unit(vectors: np.ndarray) -> np.ndarray:
    # Scaling by the largest component first keeps the squares of extreme values finite.
    vectors = vectors / np.abs(vectors).max(1, keepdims=True)
    return vectors / np.sqrt((vectors * vectors).sum(1, keepdims=True))


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def principal_axes(vectors: DataFrame) -> np.ndarray:
    """Orthonormal axes (as columns), by falling variance of a sample."""
    sample = vectors.select("vector").orderBy(F.xxhash64("vector")).limit(FITTED).toArrow()["vector"]
    unit = _unit(_matrix(sample))
    return np.linalg.eigh(np.cov(unit.T, bias=True).reshape(unit.shape[1], -1))[1][:, ::-1]


def compare_tile(group: pa.Table, cosine: float) -> pa.Table:
    """Compare the pairs of blocks of a tile; each row is a block and knows all pairs."""
    blocks = {}
    for block, *parts in zip(*(group[c] for c in ("block", "nodes", "copies", "vectors"))):
        ids, copies, vectors = (np.frombuffer(part.as_buffer(), t) for part, t in zip(parts, (np.int64, np.int64, np.float64)))
        blocks[block.as_py()] = ids, copies, _unit(vectors.reshape(len(ids), -1))
    return pa.concat_tables([compare_blocks(blocks[p["left"]], blocks[p["right"]], cosine) for p in group["pairs"][0].as_py()])


def compare_blocks(left: tuple[np.ndarray, ...], right: tuple[np.ndarray, ...], cosine: float) -> pa.Table:
    """For each vector of one or two blocks that has links there: how many, and a vector it is connected with.

    Links within a single block are counted once for each end; of two blocks, only links between them count.
    """
    (ids, copies, a), (other_ids, other_copies, b) = left, right
    near = a @ b.T >= cosine
    if left is right:
        np.fill_diagonal(near, False)
    rows, columns = np.flatnonzero(near.any(1)), np.flatnonzero(near.any(0))
    near = near[np.ix_(rows, columns)]
    # Spread the smallest id along the links until nothing changes.
    label, other_label = ids[rows], other_ids[columns]
    top = np.iinfo(np.int64).max
    while len(rows):
        new_other = np.minimum(other_label, np.where(near, label[:, None], top).min(0))
        new = np.minimum(label, np.where(near, new_other, top).min(1))
        if (new == label).all() and (new_other == other_label).all():
            break
        label, other_label = new, new_other
    found = [(ids[rows], near @ other_copies[columns], label)]
    if left is not right:
        found.append((other_ids[columns], copies[rows] @ near, other_label))
    node, n, label = (np.concatenate(x) for x in zip(*found))
    return pa.table({"node": pa.array(node, pa.int64()), "links": pa.array(n.astype(np.int64)), "label": pa.array(label, pa.int64())})


def _close_blocks(boxes: DataFrame, width: float) -> DataFrame:
    """Pairs of blocks (``left``, ``right``) whose boxes are within ``width``, found from the top down, and their places (a <= b)."""
    boxes = stored(boxes.select("block", "low", "high", (F.row_number().over(Window.orderBy("block")) - 1).alias("place")), "boxes")
    n, levels = boxes.count(), 0
    while FANOUT**levels < n:
        levels += 1
    axes = range(BOX_AXES)
    pairs = boxes.sparkSession.createDataFrame([(0, 0)], "a long, b long")
    for level in range(levels, -1, -1):
        interval = F.floor(F.col("place") / FANOUT**level).alias("i")
        spans = boxes.groupBy(interval).agg(
            F.array(*[F.min(F.col("low")[k]) for k in axes]).alias("low"), F.array(*[F.max(F.col("high")[k]) for k in axes]).alias("high")
        )
        if level < levels:
            for side in "ab":
                parts = F.sequence(F.col(side) * FANOUT, F.col(side) * FANOUT + FANOUT - 1)
                pairs = pairs.withColumn(side, F.explode(parts))
        first, second = (spans.select(F.col("i").alias(x), F.col("low").alias(f"low_{x}"), F.col("high").alias(f"high_{x}")) for x in "ab")
        apart = sum((F.greatest(F.lit(0.0), F.col("low_a")[k] - F.col("high_b")[k], F.col("low_b")[k] - F.col("high_a")[k]) ** 2 for k in axes), F.lit(0.0))
        pairs = stored(pairs.where("a <= b").join(first, "a").join(second, "b").where(apart <= width * width).select("a", "b"), "intervals")
    names = boxes.select("place", "block")
    return pairs.join(names.toDF("a", "left"), "a").join(names.toDF("b", "right"), "b").select("a", "b", "left", "right")


def similar_vectors(vectors: DataFrame, cosine: float = 0.9) -> DataFrame:
    """Link vectors with a cosine of at least ``cosine`` and group what links connect.

    ``vectors`` has ``vec_id`` (long) and ``embedding`` (array of numbers); other columns are ignored. Returns one row per
    vector: ``vec_id``, ``n_links`` (other vectors linked to it), ``component_id`` (the smallest vec_id of its group) and ``kept``
    (whether it is that vector).

    Shorter vectors than the longest count as filled up with zeros. A vector that is null, empty, zero or has a null or non-finite component has no links. Equal vectors are compared once and count
    as often as they occur. A row without a vec_id takes part with no id of its own: it has no component and is kept.
    """
    vectors = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.coalesce(finite & F.exists("vector", lambda x: x != 0), F.lit(False)) & F.col("vec_id").isNotNull()
    vectors = vectors.withColumn("vector", F.when(usable, F.transform("vector", lambda x: x + 0.0)))
    shortest, longest = vectors.agg(F.min(F.size("vector")), F.max(F.size("vector"))).first()
    if shortest != longest:
        vectors = vectors.withColumn("vector", F.concat("vector", F.array_repeat(F.lit(0.0), F.lit(longest) - F.size("vector"))))
    classes = stored(vectors.dropna().groupBy("vector").agg(F.min("vec_id").alias("node"), F.count("*").alias("copies")), "vectors")
    alone = vectors.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    n = classes.count()
    if not n:
        return alone
    axes = principal_axes(classes)
    # A little wider than the exact distance, for rounding.
    width = float(np.sqrt(max(0.0, 2 - 2 * cosine))) + 1e-6

    def in_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells = np.floor(_unit(_matrix(batch.column("vector"))) @ axes[:, :GRID_AXES] / width).astype(np.int32)
            yield batch.append_column("cell", pa.FixedSizeListArray.from_arrays(pa.array(cells.ravel()), cells.shape[1]).cast(pa.list_(pa.int32())))

    def in_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            for at in range(0, len(batch), BLOCK):
                part = batch.slice(at, BLOCK)
                raw = _matrix(part.column("vector"))
                places = np.zeros((len(part), BOX_AXES))
                places[:, : axes.shape[1]] = (_unit(raw) @ axes)[:, :BOX_AXES]
                ids, copies = (part.column(c).to_numpy(zero_copy_only=False).astype(np.int64).tobytes() for c in ("node", "copies"))
                yield pa.RecordBatch.from_pydict(
                    {"block": [number], "nodes": [ids], "copies": [copies], "vectors": [raw.tobytes()], "low": [places.min(0)], "high": [places.max(0)]}
                )
                number += 1

    celled = classes.mapInArrow(in_cells, "vector array<double>, node long, copies long, cell array<int>")
    order = celled.repartitionByRange(max(1, n // (8 * BLOCK)), "cell", "node").sortWithinPartitions("cell", "node")
    blocks = stored(
        order.mapInArrow(in_blocks, "block long, nodes binary, copies binary, vectors binary, low array<double>, high array<double>"), "blocks"
    )
    pairs = _close_blocks(blocks, width)
    # Neighbouring pairs form a tile, so that a block is sent once for each tile and not for each pair.
    side = min(TILE_SIDE, max(1, TILE_BYTES // (16 * BLOCK * len(axes))))
    tiles = pairs.groupBy(F.floor(F.col("a") / side).alias("row"), F.floor(F.col("b") / side).alias("column")).agg(
        F.collect_list(F.struct("left", "right")).alias("pairs")
    )
    members = F.array_distinct(F.flatten(F.transform("pairs", lambda p: F.array(p["left"], p["right"]))))
    found = stored(
        tiles.withColumn("block", F.explode(members))
        .join(blocks.select("block", "nodes", "copies", "vectors"), "block")
        .groupBy("row", "column")
        .applyInArrow(lambda group: compare_tile(group, cosine), "node long, links long, label long"),
        "links",
    )
    groups = connected_components(found.select("node", "label"))
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    members = classes.join(links, "node", "left").join(groups, "node", "left").select("vector", "node", "copies", "links", "component")
    component = F.coalesce("component", "node", "vec_id")
    return vectors.join(members, "vector", "left").select(
        "vec_id",
        (F.coalesce("links", F.lit(0)) + F.coalesce("copies", F.lit(1)) - 1).alias("n_links"),
        component.alias("component_id"),
        F.coalesce(component == F.col("vec_id"), F.lit(True)).alias("kept"),
    )
