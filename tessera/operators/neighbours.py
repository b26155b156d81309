"""Exact nearest neighbours of every vector, without comparing all pairs.

Some rows serve as pivots. Every vector belongs to the cell of its nearest pivot, and a
cell is dealt into blocks of bounded size. A vector first meets its own block, which says
how near its neighbours are at least. The triangle inequality then rules out every cell
whose distance from it must be larger, and only the blocks of the other cells are visited.
Blocks live in a fixed number of groups, and a vector is sent once to each group that holds
a block for it to visit, so what is sent grows with the number of vectors alone.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, FloatType

from tessera.session import ensure_checkpoint_dir

PIVOTS = 256
BLOCK = 4096
GROUPS = 16
GROUP_NUMBERS = 1 << 25  # the most coordinates that a group holds; larger tables have more groups
VISITORS = 1 << 16
SHARES = 8  # a group with many visitors serves them in up to so many tasks
AT_ONCE = 512
SLACK = 1e-9  # relative room for rounding wherever distances rule something out

FOUND = "id long, neighbour long, distance double"


def _matrix(column: pa.ListArray) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def _squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.maximum((a * a).sum(1)[:, None] + (b * b).sum(1) - 2 * a @ b.T, 0)


def _first(ids: np.ndarray, neighbours: np.ndarray, distances: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    """The k nearest of each id, ties by neighbour."""
    order = np.lexsort((neighbours, distances, ids))
    ids, neighbours, distances = ids[order], neighbours[order], distances[order]
    best = np.arange(len(ids)) - np.searchsorted(ids, ids) < k
    return ids[best], neighbours[best], distances[best]


def _joined(parts: list[tuple[np.ndarray, ...]]) -> tuple[np.ndarray, ...]:
    return tuple(np.concatenate(part) for part in zip(*parts))


def _batch(found: tuple[np.ndarray, ...]) -> pa.RecordBatch:
    return pa.record_batch(list(map(pa.array, found)), ["id", "neighbour", "distance"])


def nearest(ids: np.ndarray, vectors: np.ndarray, own_ids: np.ndarray, own: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    """The k nearest of ``own`` to each of ``vectors``, never itself; ties by id.

    Products find who may be among them; their distances are then taken from the
    differences, so equal vectors are exactly 0 apart and ties are true ones."""
    parts = []
    for low in range(0, len(ids), AT_ONCE):
        query_ids, query = ids[low : low + AT_ONCE], vectors[low : low + AT_ONCE]
        squares = _squares(query, own)
        squares[query_ids[:, None] == own_ids] = np.inf
        limit = np.partition(squares, min(k, len(own)) - 1, axis=1)[:, min(k, len(own)) - 1]
        room = SLACK * ((query * query).sum(1) + (own * own).sum(1).max()) + SLACK * np.where(np.isinf(limit), 0, limit)
        row, column = np.nonzero((squares <= (limit + room)[:, None]) & np.isfinite(squares))
        distance = np.sqrt(((query[row] - own[column]) ** 2).sum(1))
        parts.append(_first(query_ids[row], own_ids[column], distance, k))
    return _joined(parts)


def nearest_within(ids: np.ndarray, vectors: np.ndarray, reach: np.ndarray, own_ids: np.ndarray, own: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    """The k nearest of ``own`` to each of ``vectors`` that are no farther than its reach.
    None of ``own`` is among the vectors."""
    parts, sizes = [], (own * own).sum(1)
    sides = np.column_stack([-2 * own, sizes]).T
    for low in range(0, len(ids), AT_ONCE):
        query_ids, query, most = ids[low : low + AT_ONCE], vectors[low : low + AT_ONCE], reach[low : low + AT_ONCE]
        squares = (query * query).sum(1)
        room = SLACK * (squares + sizes.max() + np.where(np.isinf(most), 0, most * most))
        rest = np.column_stack([query, np.ones(len(query))]) @ sides  # squared distances less the query's own square
        close = rest <= (most * most - squares + room)[:, None]
        many = np.flatnonzero(np.count_nonzero(close, axis=1) > k)
        if len(many):
            close[many] &= rest[many] <= (np.partition(rest[many], k - 1, axis=1)[:, k - 1] + 2 * room[many])[:, None]
        row, column = np.divmod(np.flatnonzero(close), len(own))
        distance = np.sqrt(((query[row] - own[column]) ** 2).sum(1))
        within = distance <= most[row]
        parts.append(_first(query_ids[row[within]], own_ids[column[within]], distance[within], k))
    return _joined(parts)


def _assign(pivots: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                distances = np.sqrt(_squares(_matrix(batch.column("vector")), pivots))
                cell = distances.argmin(1)
                home = distances[np.arange(len(cell)), cell]
                yield pa.record_batch([*batch.columns, pa.array(cell, pa.int32()), pa.array(home)], ["id", "vector", "cell", "home"])

    return run


class _Cells:
    """Pivots with the distances of the nearest and farthest member of their cells."""

    def __init__(self, pivots: np.ndarray, inner: np.ndarray, outer: np.ndarray, blocks: np.ndarray):
        self.pivots, self.inner, self.outer, self.blocks = pivots, inner, outer, blocks
        self.cell_of_block = np.repeat(np.arange(len(blocks)), blocks)

    def wanted(self, vectors: np.ndarray, cell: np.ndarray, reach: np.ndarray) -> np.ndarray:
        """For each vector and cell, whether a member may be within the vector's reach."""
        distances = np.sqrt(_squares(vectors, self.pivots))
        home = distances[np.arange(len(distances)), cell]
        least = np.maximum.reduce([distances - self.outer, self.inner - distances, (distances - home[:, None]) / 2])
        return (least <= (reach + 1e-6 * (1 + distances.max(1)))[:, None]) & (self.blocks > 0)


def _meet(k: int, cells: _Cells | None = None):
    """Each unit begins with the members of its blocks, who are met by those that follow.
    With ``cells``, visitors meet only blocks that they want, and not their own again."""

    def visit(part: pa.RecordBatch, members: dict) -> pa.RecordBatch | None:
        ids, vectors = part.column("id").to_numpy(), _matrix(part.column("vector"))
        if cells is None:
            return _batch(nearest(ids, vectors, *_joined([pair for held in members.values() for pair in held]), k))
        own, reach = part.column("block").to_numpy(), part.column("reach").to_numpy()
        wanted, found = cells.wanted(vectors, cells.cell_of_block[own], reach), []
        for block, held in members.items():
            if len(held) > 1:
                held[:] = [_joined(held)]
            here = np.flatnonzero(wanted[:, cells.cell_of_block[block]] & (own != block))
            if len(here):
                found.append(nearest_within(ids[here], vectors[here], reach[here], *held[0], k))
        return _batch(_first(*_joined(found), k)) if found else None

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unit, members = None, {}
        for batch in batches:
            units, visits = batch.column("unit").to_numpy(), batch.column("visits").to_numpy()
            blocks = np.where(visits == 0, batch.column("block").to_numpy(), -1)
            new = (units[1:] != units[:-1]) | (visits[1:] != visits[:-1]) | (blocks[1:] != blocks[:-1])
            runs = np.flatnonzero(np.r_[True, new]) if len(units) else []
            for low, high in zip(runs, [*runs[1:], len(units)]):
                if units[low] != unit:
                    unit, members = units[low], {}
                part = batch.slice(low, high - low)
                if not visits[low]:
                    members.setdefault(int(blocks[low]), []).append((part.column("id").to_numpy(), _matrix(part.column("vector"))))
                elif members and (found := visit(part, members)):
                    yield found

    return run


def _plan_visits(cells: _Cells, groups: int):
    """Which groups have a block that may hold a neighbour nearer than those in a vector's own block."""
    blocks = np.arange(len(cells.cell_of_block))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            own = batch.column("block").to_numpy()
            wanted = cells.wanted(_matrix(batch.column("vector")), cells.cell_of_block[own], batch.column("reach").to_numpy())
            goals = np.zeros((len(own), groups), bool)
            for group in range(groups):
                held = blocks[group::groups]
                visits = wanted[:, cells.cell_of_block[held]]
                at = np.flatnonzero(own % groups == group)
                visits[at, own[at] // groups] = False
                goals[:, group] = visits.any(1)
            lists = pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum(goals.sum(1))], pa.int32()), pa.array(np.nonzero(goals)[1], pa.int64()))
            yield pa.record_batch([*batch.columns, lists], [*batch.schema.names, "goals"])

    return run


def nearest_neighbours(rows: DataFrame, key: str, vector: str, k: int, pivots: int = PIVOTS, block: int = BLOCK) -> DataFrame:
    """``(id, neighbour, distance, rank)``: the ``k`` nearest other rows of each row by
    Euclidean distance, ties by id.

    All vectors have the same length. Rows without a key or vector are left out; of rows
    that repeat a key the smallest vector counts. Rows with fewer than ``k`` others have all
    of them. Every pair that could matter is compared, whatever the number of pivots.
    """
    ensure_checkpoint_dir(rows.sparkSession)
    number = "float" if rows.schema[vector].dataType == ArrayType(FloatType()) else "double"
    values = rows.select(F.col(key).cast("long").alias("id"), F.col(vector).cast(f"array<{number}>").alias("vector")).dropna()
    values = values.where(~F.exists("vector", lambda x: x.isNull() | F.isnan(x))).groupBy("id").agg(F.min("vector").alias("vector"))
    # A fixed number of vectors, whatever the size of the table.
    chosen = values.orderBy(F.xxhash64("id"), "id").limit(pivots).toArrow()
    if not chosen.num_rows:
        return values.select("id", F.col("id").alias("neighbour"), F.lit(0.0).alias("distance"), F.lit(1).alias("rank"))
    centres = _matrix(chosen["vector"].combine_chunks())
    homes = values.mapInArrow(_assign(centres), f"id long, vector array<{number}>, cell int, home double").checkpoint()
    cells = homes.groupBy("cell").agg(F.count(F.lit(1)).alias("n"), F.min("home").alias("inner"), F.max("home").alias("outer")).toPandas()
    inner, outer, blocks = np.zeros(len(centres)), np.zeros(len(centres)), np.zeros(len(centres), np.int64)
    inner[cells["cell"]], outer[cells["cell"]], blocks[cells["cell"]] = cells["inner"], cells["outer"], -(-cells["n"] // block)
    first = np.cumsum(blocks) - blocks
    own = F.pmod(F.xxhash64("id"), F.element_at(F.lit(blocks.tolist()), F.col("cell") + 1))
    placed = homes.withColumn("block", F.element_at(F.lit(first.tolist()), F.col("cell") + 1) + own)

    def met(hosts: DataFrame, guests: DataFrame, cells: _Cells | None = None) -> DataFrame:
        sides = [side.select("unit", F.lit(i).alias("visits"), "block", "id", "vector", "reach") for i, side in enumerate((hosts, guests))]
        return sides[0].union(sides[1]).repartition("unit").sortWithinPartitions("unit", "visits", "block").mapInArrow(_meet(k, cells), FOUND)

    members = placed.select(F.col("block").alias("unit"), "block", "id", "vector", F.lit(float("inf")).alias("reach"))
    near = met(members, members).checkpoint()
    reach = near.groupBy("id").agg(F.when(F.count(F.lit(1)) >= k, F.max("distance")).otherwise(float("inf")).alias("reach"))
    looking = placed.join(reach, "id", "left").select("id", "vector", "block", F.coalesce("reach", F.lit(float("inf"))).alias("reach"))
    groups = max(GROUPS, -(-int(blocks.sum()) * block * centres.shape[1] // GROUP_NUMBERS))
    shares = int(min(SHARES, -(-cells["n"].sum() // VISITORS)))
    plan = _Cells(centres, inner, outer, blocks)
    visits = looking.mapInArrow(_plan_visits(plan, groups), f"id long, vector array<{number}>, block long, reach double, goals array<long>")
    visits = visits.withColumn("goal", F.explode("goals")).withColumn("unit", F.col("goal") * shares + F.pmod(F.xxhash64("id"), F.lit(shares)))
    hosts = members.withColumn("share", F.explode(F.sequence(F.lit(0), F.lit(shares - 1)))).withColumn("unit", F.col("block") % groups * shares + F.col("share"))
    best = Window.partitionBy("id").orderBy("distance", "neighbour")
    found = near.union(met(hosts, visits, plan)).withColumn("rank", F.row_number().over(best))
    return found.where(F.col("rank") <= k)
