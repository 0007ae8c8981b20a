"""Rebalance shards by moving the fewest bytes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wxfines.llm.storage import new_folder

# Blocks of a shard, the units that move. Their sizes are all that the driver sees.
BLOCKS = 512


def cheapest_flow(supply: list[int], demand: list[int], cost: list[list[int]]) -> dict[tuple[int, int], int]:
    """Amounts to send from each i to each j so that all supply is placed at the lowest total cost.

    The demands must add up to at least the supplies. Each step sends as much as possible along the
    cheapest path, which may take back what earlier steps sent.
    """
    flow: dict[tuple[int, int], int] = {}
    left, room = list(supply), list(demand)
    while any(left):
        # Cheapest way to reach each target (by its last sender) and each sender (by the target it takes back from).
        reach = [(0 if x else float("inf")) for x in left]
        to: list[float] = [float("inf")] * len(room)
        sender, taken = [-1] * len(room), [-1] * len(left)
        changed = True
        while changed:
            changed = False
            for i, far in enumerate(reach):
                for j in range(len(room)):
                    if far + cost[i][j] < to[j]:
                        to[j], sender[j], changed = far + cost[i][j], i, True
            for (i, j), amount in flow.items():
                if amount and to[j] - cost[i][j] < reach[i]:
                    reach[i], taken[i], changed = to[j] - cost[i][j], j, True
        end = min((j for j in range(len(room)) if room[j]), key=lambda j: to[j])
        path, j = [], end
        while True:
            i = sender[j]
            path.append((i, j, 1))
            if taken[i] < 0:
                break
            j = taken[i]
            path.append((i, j, -1))
        amount = min(room[end], left[i], *(flow[i, j] for i, j, way in path if way < 0))
        for a, b, way in path:
            flow[a, b] = flow.get((a, b), 0) + way * amount
        left[i] -= amount
        room[end] -= amount
    return {k: v for k, v in flow.items() if v}


def block_moves(sizes: dict[tuple[int, int], int], capacities: list[int]) -> dict[tuple[int, int], int]:
    """The blocks (shard, block) to move, with their new shard, so that shards come near their capacities."""
    shards = range(len(capacities))
    held = [sum(size for (s, _), size in sizes.items() if s == shard) for shard in shards]
    flow = cheapest_flow(held, capacities, [[int(i != j) for j in shards] for i in shards])
    moves = {}
    for shard in shards:
        blocks = sorted(((size, block) for (s, block), size in sizes.items() if s == shard), reverse=True)
        for to, amount in sorted(((j, v) for (i, j), v in flow.items() if i == shard and j != shard), key=lambda x: -x[1]):
            for size, block in blocks:
                # A block goes if that brings the transfer nearer to its amount.
                if (shard, block) not in moves and size > 0 and size <= 2 * amount and (size <= amount or amount > size // 2):
                    moves[shard, block] = to
                    amount -= size
                if amount <= 0:
                    break
    # Whole blocks leave small differences: even out the fullest and the emptiest shard while that helps.
    place = {key: moves.get(key, key[0]) for key in sizes}
    bytes_of = [sum(size for key, size in sizes.items() if place[key] == shard) for shard in shards]
    while True:
        full, least = max(shards, key=bytes_of.__getitem__), min(shards, key=bytes_of.__getitem__)
        gap = bytes_of[full] - bytes_of[least]
        fitting = [key for key in sizes if place[key] == full and 0 < sizes[key] < gap]
        if not fitting:
            break
        key = min(fitting, key=lambda k: (abs(2 * sizes[k] - gap), k))
        place[key] = least
        bytes_of[full] -= sizes[key]
        bytes_of[least] += sizes[key]
    return {key: shard for key, shard in place.items() if shard != key[0]}


def stored_size(text: str) -> Column:
    return (F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("long")


def write_shards(docs: DataFrame, shard: Column, path: str) -> DataFrame:
    """Write documents as files under ``path``/shard=k and read them. Each has a size and the block it moves with."""
    block = F.pmod(F.xxhash64("doc_id", "text"), F.lit(BLOCKS)).cast("int")
    docs = docs.withColumns({"size": stored_size("text"), "block": block, "shard": shard})
    return _written(docs, path)


def _written(docs: DataFrame, path: str) -> DataFrame:
    docs.write.partitionBy("shard").option("compression", "zstd").parquet(path)
    return docs.sparkSession.read.schema(docs.schema).parquet(path)


def rebalance(docs: DataFrame, shard: Column, shards: int) -> DataFrame:
    """Store documents in shards of nearly equal bytes, starting from a given placement.

    ``shard`` is the present shard of a row (0 to ``shards`` - 1). A minimum-cost flow from the present sizes to equal capacities tells how many
    bytes go from where to where; whole blocks make up these amounts. Only the files of shards that give blocks
    are rewritten; shards that receive get new files beside their old ones. Returns the stored rows: the
    columns of ``docs``, which must include ``doc_id`` and ``text``, then ``size``, ``block``, ``old_shard`` and ``shard``.
    A null text has size 1.
    """
    spark = docs.sparkSession
    before, after = new_folder(spark, "shards"), new_folder(spark, "reshards")
    stored = write_shards(docs, shard.cast("int"), before)
    sizes = {(r["shard"], r["block"]): r["bytes"] for r in stored.groupBy("shard", "block").agg(F.sum("size").alias("bytes")).collect()}
    total = sum(sizes.values())
    capacities = [total // shards + (i < total % shards) for i in range(shards)]
    moves = block_moves(sizes, capacities)
    stored = stored.withColumn("old_shard", F.col("shard"))
    if not moves:
        return stored
    giving = sorted({s for s, _ in moves})
    to = spark.createDataFrame([(s, b, j) for (s, b), j in moves.items()], "shard int, block int, to int")
    changed = stored.where(F.col("shard").isin(giving)).join(F.broadcast(to), ["shard", "block"], "left")
    changed = changed.withColumn("shard", F.coalesce("to", "shard")).drop("to")
    return stored.where(~F.col("shard").isin(giving)).unionByName(_written(changed, after))


def with_slots(rows: DataFrame, shard: str, cell: list[str], order: list[str]) -> DataFrame:
    """Number the rows of each shard from 0 without gaps, in a column ``slot``.

    Cells are numbered by themselves and follow one another, so that no task sorts a whole shard.
    """
    counts = rows.groupBy(shard, *cell).count()
    before = F.sum("count").over(Window.partitionBy(shard).orderBy(*cell)) - F.col("count")
    starts = counts.select(shard, *cell, before.alias("_start"))
    number = F.row_number().over(Window.partitionBy(shard, *cell).orderBy(*order)) - 1
    return rows.join(starts, [shard, *cell]).withColumn("slot", (F.col("_start") + number).cast("long")).drop("_start")
