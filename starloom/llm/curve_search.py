"""Nearest neighbours by largest inner product along shifted space-filling curves.

Vectors are projected to a few dimensions and put in the order of a Hilbert curve, several times
with other projections and shifts. Spark range-partitions each ordering; queries are compared with
the rows in their stretch of the curve, and the best of all orderings merge into a first ranking.

Neighbours that no ordering brings together are then found by a check over the stretches of the
first ordering: a stretch whose centre and radius rule out anything better than a query's ranking
so far is skipped for that query. The result is exact; the closer the first ranking, the less is
left to check.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.llm.rows import with_row
from starloom.session import checkpoint_root

ORDERINGS = 4
CURVE_DIMENSIONS, CURVE_BITS = 6, 10
STRETCH = 2048  # rows compared at once; stretches overlap by half
QUERY_PACK = 512
GROUPS = 64  # parts of the final check that run side by side


def hilbert_keys(points: np.ndarray, bits: int) -> np.ndarray:
    """Position of integer points (rows, each coordinate below ``2 ** bits``) on a Hilbert curve."""
    x = points.astype(np.int64).T.copy()
    top = 1 << (bits - 1)
    q = top
    while q > 1:  # undo the turns of each level, from the coarsest on
        low = q - 1
        for i in range(len(x)):
            turned = (x[i] & q) != 0
            swap = np.where(turned, 0, (x[0] ^ x[i]) & low)
            x[0] ^= np.where(turned, low, swap)
            x[i] ^= swap
        q >>= 1
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    flip = np.zeros_like(x[0])
    q = top
    while q > 1:
        flip ^= np.where(x[-1] & q, q - 1, 0)
        q >>= 1
    x ^= flip
    key = np.zeros_like(x[0])
    for b in range(bits - 1, -1, -1):
        for row in x:
            key = key << 1 | (row >> b & 1)
    return key


def _matrix(column: pa.Array) -> np.ndarray:
    return np.asarray(column.flatten(), np.float64).reshape(len(column), -1)


def _orderer(orderings: int):
    def order(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch.column("vector"))
            unit = x / np.linalg.norm(x, axis=1, keepdims=True)
            for n in range(orderings):
                rng = np.random.default_rng(n)
                flat = unit @ rng.normal(size=(x.shape[1], CURVE_DIMENSIONS))
                place = (np.clip((flat + 4) / 8, 0, 1) * 0.5 + rng.random(CURVE_DIMENSIONS) * 0.5)
                key = hilbert_keys((place * ((1 << CURVE_BITS) - 1)).astype(np.int64), CURVE_BITS)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(x), n, np.int32)), pa.array(key), *batch.columns],
                    ["ordering", "key", *batch.schema.names])
    return order


def _best(queries: np.ndarray, rows: np.ndarray, k: int, least: np.ndarray) -> tuple[np.ndarray, ...]:
    """Query, row and score of each query's ``k`` best rows that reach its ``least`` score. The score
    is summed in one fixed order, so a pair has the same score wherever it is met."""
    score = queries @ rows.T
    n = min(k, len(rows))
    top = np.argpartition(-score, n - 1, axis=1)[:, :n]
    q = np.repeat(np.arange(len(queries)), n)
    r = top.ravel()
    near = score[q, r] >= least[q] - 1e-9
    q, r = q[near], r[near]
    return q, r, (queries[q] * rows[r]).sum(1)


_FOUND = "query long, vector_row long, score double"


def _found(query: np.ndarray, row: np.ndarray, score: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch({"query": pa.array(query), "vector_row": pa.array(row), "score": pa.array(score)})


def _along_curve(k: int):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None

        def compare(part: pa.Table) -> pa.RecordBatch:
            part = part.combine_chunks().to_batches()[0]
            x, row = _matrix(part.column("vector")), part.column("row").to_numpy()
            asked = part.column("queries")
            owner = np.repeat(np.arange(len(x)), np.asarray(asked.value_lengths()))
            q, r, score = _best(x[np.unique(owner)], x, k, np.full(len(x), -np.inf))
            q = np.unique(owner)[q]
            return _found(row[q], row[r], score)

        for batch in batches:
            table = pa.Table.from_batches([batch])
            same = table.column("ordering").to_numpy()
            for n in np.unique(same):
                part = table.filter(pa.array(same == n))
                if held is not None and held.column("ordering")[0].as_py() != n:
                    yield compare(held)
                    held = None
                held = part if held is None else pa.concat_tables([held, part])
                while len(held) >= 2 * STRETCH:
                    yield compare(held.slice(0, STRETCH))
                    held = held.slice(STRETCH // 2)
        if held is not None and len(held):
            yield compare(held)
    return search


def _pack(size: int):
    """Rows in the order they come, packed ``size`` at a time with their centre and radius."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, batch.num_rows, size):
                part = batch.slice(i, size)
                x = _matrix(part.column("vector"))
                yield pa.record_batch({
                    "rows": pa.array([part.column("row").to_numpy().tobytes()]),
                    "least": pa.array([np.asarray(part.column("least"), float).tobytes()]),
                    "data": pa.array([x.astype(np.float64).tobytes()])})
    return pack


def _check(k: int, dimension: int):
    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for pair in range(batch.num_rows):
                def read(name: str, kind: type = np.float64) -> np.ndarray:
                    return np.frombuffer(batch.column(name)[pair].as_py(), kind)

                x, q = read("data").reshape(-1, dimension), read("q_data").reshape(-1, dimension)
                least, centre = read("q_least"), x.mean(0)
                radius = np.linalg.norm(x - centre, axis=1).max()
                open_ = np.flatnonzero(q @ centre + np.linalg.norm(q, axis=1) * radius >= least - 1e-9)
                if len(open_):
                    a, b, score = _best(q[open_], x, k, least[open_])
                    yield _found(read("q_rows", np.int64)[open_[a]], read("rows", np.int64)[b], score)
    return check


def nearest_neighbours(vectors: DataFrame, query: Column, k: int = 20, vector: str = "embedding",
                       key: str = "vec_id", exact: bool = True) -> DataFrame:
    """The ``k`` rows with the largest inner product for every row where ``query`` is true.

    Returns ``query_id``, ``rank`` (from 1), ``key`` and ``score`` in double precision; equal scores
    go to the smaller key. A query is not its own neighbour, but its copies are. With fewer rows
    all are returned. Vectors that are null, zero, hold a null or non-finite number or differ in
    length from the most common one take no part. ``exact=False`` leaves out the final check.

    Equal vectors are searched once: of each, only the ``k + 1`` smallest keys can be in a result.
    """
    spark = vectors.sparkSession
    checkpoint_root(spark)
    v = F.col(vector)
    fine = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = with_row(vectors, "_row").where(fine & F.exists(v, lambda x: x != 0)).select(
        "_row", F.col(key).alias("id"), v.alias("vector"), F.coalesce(query, F.lit(False)).alias("asked"))
    sizes = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    dimension = sizes["n"] if sizes else 0
    rows = rows.where(F.size("vector") == dimension)

    first = F.row_number().over(Window.partitionBy("vector").orderBy(F.col("id").asc_nulls_last(), "_row"))
    copies = (rows.withColumn("place", first).where(F.col("place") <= k + 1)
              .groupBy("vector").agg(F.collect_list(F.struct("id", "_row")).alias("copies")))
    asked = rows.where("asked").select(F.col("id").alias("query_id"), F.col("_row").alias("query_row"), "vector")
    wanted = asked.select("vector").distinct().withColumn("queries", F.array(F.lit(1)))
    distinct = (copies.join(wanted, "vector", "left").select(
        F.monotonically_increasing_id().alias("row"), "vector", "copies",
        F.coalesce("queries", F.array().cast("array<int>")).alias("queries"))).checkpoint()

    kind = distinct.schema["vector"].dataType.simpleString()
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = (distinct.select("row", "vector", "queries").mapInArrow(
        _orderer(ORDERINGS), f"ordering int, key long, row long, vector {kind}, queries array<int>")
        .repartitionByRange(parts, "ordering", "key", "row").sortWithinPartitions("ordering", "key", "row"))
    found = ordered.mapInArrow(_along_curve(k + 1), _FOUND).distinct().checkpoint()

    if exact:
        place = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "vector_row"))
        least = (found.withColumn("place", place).where(F.col("place") == k + 1)
                 .select(F.col("query").alias("row"), F.col("score").alias("least")))
        packed = "rows binary, least binary, data binary"
        stretches = (ordered.where("ordering = 0").select("row", "vector", F.lit(0.0).alias("least"))
                     .mapInArrow(_pack(STRETCH), packed)
                     .withColumn("part", F.pmod(F.xxhash64("rows"), F.lit(GROUPS))))
        packs = (distinct.where(F.size("queries") > 0).join(least, "row", "left")
                 .select("row", "vector", F.coalesce("least", F.lit(float("-inf"))).alias("least"))
                 .repartition(max(1, parts // 4), "row").mapInArrow(_pack(QUERY_PACK), packed)
                 .select(*[F.col(c).alias(f"q_{c}") for c in ("rows", "least", "data")],
                         F.explode(F.expr(f"sequence(0L, {GROUPS - 1}L)")).alias("part")))
        more = stretches.join(packs, "part").mapInArrow(_check(k + 1, dimension), _FOUND)
        found = found.union(more).distinct()

    best = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "vector_row"))
    short = found.withColumn("place", best)
    last = F.max(F.when(F.col("place") == k + 1, F.col("score"))).over(Window.partitionBy("query"))
    short = short.withColumn("last", last).where(F.col("last").isNull() | (F.col("score") >= F.col("last")))
    queries = asked.join(distinct.select("vector", F.col("row").alias("query")), "vector").select(
        "query", "query_id", "query_row")
    neighbours = (short.join(distinct.select(F.col("row").alias("vector_row"), "copies"), "vector_row")
                  .select("query", "score", F.explode("copies").alias("copy"))
                  .join(queries, "query").where("copy._row != query_row"))
    rank = F.row_number().over(Window.partitionBy("query_row").orderBy(
        F.desc("score"), F.col("copy.id").asc_nulls_last(), "copy._row"))
    return neighbours.withColumn("rank", rank).where(F.col("rank") <= k).select(
        "query_id", "rank", F.col("copy.id").alias(key), "score")
