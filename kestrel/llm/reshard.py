"""Resharding that moves the fewest bytes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window as W
from pyspark.sql.types import StructType

from kestrel.llm.storage import saved

#: Parts of a shard in which rows are ordered side by side.
PARTS = 64


def cheapest_transfers(sizes: list[int], targets: list[int], cost: list[list[float]] | None = None) -> dict[tuple[int, int], int]:
    """Bytes to send from each old shard to each new one, by minimum-cost flow.

    ``sizes`` are the old shards' bytes, ``targets`` what the new ones shall hold
    (the same sum). Keeping bytes in their shard is free; sending them costs
    ``cost[old][new]`` a byte, 1 by default. Each turn sends what fits along the
    cheapest path that is left, taking back earlier transfers where that pays.
    """
    if sum(sizes) != sum(targets):
        raise ValueError("the targets must add up to the sizes")
    price = lambda i, j: 0.0 if i == j else cost[i][j] if cost else 1.0
    left, room = list(sizes), list(targets)
    flow: dict[tuple[int, int], int] = {}
    for i in range(min(len(left), len(room))):  # free moves are part of some cheapest flow
        if kept := min(left[i], room[i]):
            flow[i, i] = kept
            left[i] -= kept
            room[i] -= kept
    while any(left):
        far = {("old", i): 0.0 for i, n in enumerate(left) if n}
        before: dict[tuple, tuple] = {}
        changed = True
        while changed:
            changed = False
            steps = [(("old", i), ("new", j), price(i, j)) for i in range(len(left)) for j in range(len(room))]
            steps += [(("new", j), ("old", i), -price(i, j)) for (i, j), n in flow.items() if n]
            for a, b, c in steps:
                if a in far and far[a] + c < far.get(b, float("inf")) - 1e-9:
                    far[b], before[b], changed = far[a] + c, a, True
        node = min((("new", j) for j, n in enumerate(room) if n), key=lambda x: far[x])
        path = [node]
        while path[-1] in before:
            path.append(before[path[-1]])
        path.reverse()
        back = [flow[b[1], a[1]] for a, b in zip(path, path[1:]) if a[0] == "new"]
        sent = min(left[path[0][1]], room[node[1]], *back) if back else min(left[path[0][1]], room[node[1]])
        for a, b in zip(path, path[1:]):
            pair = (a[1], b[1]) if a[0] == "old" else (b[1], a[1])
            flow[pair] = flow.get(pair, 0) + (sent if a[0] == "old" else -sent)
        left[path[0][1]] -= sent
        room[node[1]] -= sent
    return {pair: n for pair, n in flow.items() if n}


def running_total(df: DataFrame, group: str, order: list[str], value: Column, name: str) -> DataFrame:
    """Add the sum of ``value`` over earlier rows of the group and the row itself.

    ``order`` begins with a coarse column. Its values part each group, the parts
    are summed up first, and only rows of one part are ordered in one task.
    """
    parts = df.groupBy(group, order[0]).agg(F.sum(value).alias("_part"))
    earlier = W.partitionBy(group).orderBy(order[0]).rowsBetween(W.unboundedPreceding, -1)
    parts = parts.select(group, order[0], F.coalesce(F.sum("_part").over(earlier), F.lit(0)).alias("_before"))
    within = W.partitionBy(group, order[0]).orderBy(*order[1:]).rowsBetween(W.unboundedPreceding, 0)
    return df.withColumn("_within", F.sum(value).over(within)).join(parts, [group, order[0]]).withColumn(name, F.col("_before") + F.col("_within")).drop("_before", "_within")


def plan_moves(sized: DataFrame, shards: int) -> DataFrame:
    """Rows that change their shard so that all shards hold about equal bytes.

    ``sized`` has ``id``, ``size`` and ``shard`` (0 to ``shards`` - 1). The flow is
    solved on one number a shard. A shard gives its smallest rows, so sums come
    within a few small rows of the target. Rows of one shard that share an id move
    together. Returns ``id``, ``shard`` and ``new_shard``.
    """
    sized = sized.groupBy("id", "shard").agg(F.sum("size").alias("size"))
    found = {r["shard"]: r["n"] for r in sized.groupBy("shard").agg(F.sum("size").alias("n")).collect()}
    sizes = [found.get(i, 0) for i in range(shards)]
    total = sum(sizes)
    targets = [total * (i + 1) // shards - total * i // shards for i in range(shards)]
    spans, given = [], dict.fromkeys(range(shards), 0)
    for (old, new), n in sorted(cheapest_transfers(sizes, targets).items()):
        if old != new:
            spans.append((old, new, given[old], given[old] + n))
            given[old] += n
    spans = sized.sparkSession.createDataFrame(spans, "shard int, new_shard int, span_from long, span_to long")
    part = F.floor(F.log2(F.col("size")) * 4) * PARTS + F.pmod(F.xxhash64("id"), F.lit(PARTS))
    ordered = running_total(sized.withColumn("part", part), "shard", ["part", "size", "id"], F.col("size"), "until")
    middle = F.col("until") - F.col("size") / 2
    spans = F.broadcast(spans)  # under shards ** 2 rows
    return ordered.join(spans, "shard").where((middle >= F.col("span_from")) & (middle < F.col("span_to"))).select("id", "shard", "new_shard")


def write_shards(rows: DataFrame, path: str) -> None:
    """Write rows into ``path/shard=N`` by their column ``shard``."""
    rows.write.partitionBy("shard").option("compression", "zstd").parquet(path)


def reshard(spark: SparkSession, source: str, target: str, id_col: str, size: Column, shards: int, schema: StructType | None = None) -> DataFrame:
    """Even out the shards written under ``source`` and return all rows.

    Only shards that give or get rows are written again, under ``target``; the
    others are read where they are. The result has the columns of the rows and
    ``shard``. An empty source has no files to tell its columns, so it needs
    ``schema`` (of the rows with ``shard``), and gives an empty result. Repeated rows
    all stay; rows without an id stay in their shard.
    """
    rows = (spark.read.schema(schema) if schema else spark.read).parquet(source)
    moves = saved(plan_moves(rows.select(F.col(id_col).alias("id"), size.cast("long").alias("size"), "shard"), shards), "moves")
    pairs = moves.select("shard", "new_shard").distinct().collect()
    touched = sorted({s for pair in pairs for s in pair})
    if not touched:
        return rows
    moved = rows.where(F.col("shard").isin(touched)).join(moves.withColumnRenamed("id", id_col), [id_col, "shard"], "left")
    write_shards(moved.withColumn("shard", F.coalesce("new_shard", "shard")).drop("new_shard"), target)
    rest = rows.where(~F.col("shard").isin(touched))
    return rest.unionByName(spark.read.schema(rows.schema).parquet(target))
