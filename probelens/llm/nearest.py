"""Exact nearest vectors by inner product, with a Voronoi partition that prunes far groups."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from probelens.llm.storage import cut, send_package

#: Pivots, and vectors of a query block and a data block that meet in one task.
PIVOTS = 48
QUERY_BLOCK = 8192
DATA_BLOCK = 16384


def _table(rows: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Vectors as rows; shorter ones end with zeros."""
    rows = rows.combine_chunks() if isinstance(rows, pa.ChunkedArray) else rows
    lengths = np.diff(rows.offsets.to_numpy())
    table = np.zeros((len(rows), width))
    table[np.arange(width) < lengths[:, None]] = rows.flatten().to_numpy()
    return table


def _distances(vectors: np.ndarray, last: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Distances to the pivots in a space with one more dimension, ``last``."""
    full = np.column_stack([vectors, last])
    squares = (full ** 2).sum(1)[:, None] + (pivots ** 2).sum(1) - 2 * full @ pivots.T
    return np.sqrt(np.maximum(squares, 0))


def top_inner_products(vectors: DataFrame, is_query: Column, k: int) -> DataFrame:
    """The ``k`` vectors with the highest inner product for each query, other than itself.

    ``vectors`` has ``vec_id`` and ``vector``, an array of whole numbers;
    ``is_query`` chooses the queries. Returns ``query_id``, ``rank`` from 1,
    ``vec_id`` and ``score``; equal scores are ranked by ``vec_id``. Null
    vectors take no part, shorter ones count as filled up with zeros, and with
    fewer than ``k`` others all are returned.

    One more dimension gives all data vectors the same length, and then the
    highest inner product is the smallest distance. Queries and data are
    grouped by their nearest pivot. The radius of a group and its distances
    nearest to the pivot bound how far the k-th neighbour of any query of
    another group can be; data groups beyond that bound are not sent to it.
    Each block of queries then meets each block of the remaining data in a task
    of bounded size, and the best of each block compete at the end.
    """
    spark = vectors.sparkSession
    send_package(spark)
    vectors = vectors.where("vector is not null").select("vec_id", "vector", is_query.alias("is_query"))
    squares = F.aggregate("vector", F.lit(0.0), lambda s, x: s + x.cast("double") * x)
    width, longest, total = vectors.agg(F.max(F.size("vector")), F.max(squares), F.count(F.lit(1))).first()
    if not total:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    width = max(width, 1)
    sample = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(PIVOTS).select("vector").toArrow()
    pivots = _table(sample["vector"], width)
    pivots = np.column_stack([pivots, np.sqrt(np.maximum(longest - (pivots ** 2).sum(1), 0))])

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            table = _table(batch["vector"], width)
            fill = np.sqrt(np.maximum(longest - (table ** 2).sum(1), 0))
            data = _distances(table, fill, pivots)
            query = _distances(table, np.zeros(len(table)), pivots)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(data.argmin(1).astype(np.int32)), pa.array(data.min(1)),
                 pa.array(query.argmin(1).astype(np.int32)), pa.array(query.min(1))],
                [*batch.schema.names, "cell", "far", "query_cell", "query_far"])

    placed = cut(vectors.mapInArrow(
        assign, "vec_id long, vector array<long>, is_query boolean, cell int, far double, "
                "query_cell int, query_far double"))
    nearest = Window.partitionBy("cell").orderBy("far")
    data_groups = placed.groupBy("cell").agg(F.count(F.lit(1)), F.max("far")).collect()
    closest = (placed.select("cell", "far").withColumn("n", F.row_number().over(nearest))
               .where(F.col("n") <= k + 1).select("cell", "far").collect())
    query_groups = (placed.where("is_query").groupBy("query_cell")
                    .agg(F.count(F.lit(1)), F.max("query_far")).collect())
    routes = _routes(pivots, data_groups, closest, query_groups, k)
    route = spark.createDataFrame(
        routes, "query_cell int, query_blocks int, cell int, data_blocks int")

    def part(count: str) -> Column:
        return F.pmod(F.xxhash64("vec_id"), F.col(count)).cast("int")

    def every(count: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.col(count) - 1))

    queries = (placed.where("is_query").select("vec_id", "vector", "query_cell")
               .join(F.broadcast(route), "query_cell")
               .withColumn("query_part", part("query_blocks")).withColumn("part", every("data_blocks")))
    needed = route.select("query_blocks", "cell", "data_blocks",
                          F.when(F.col("query_blocks") > 1, F.col("query_cell")).otherwise(-1)
                          .alias("block")).distinct()
    block = F.when(F.col("query_blocks") > 1, F.col("query_cell")).otherwise(-1)
    data = (placed.select("vec_id", "vector", "cell").join(F.broadcast(needed), "cell")
            .withColumn("part", part("data_blocks")).withColumn("query_part", every("query_blocks")))
    keys = ["block", "query_part", "cell", "part"]

    def solve(queries: pa.Table, data: pa.Table) -> pa.Table:
        return _best_of_block(queries, data, width, k)

    asked = queries.withColumn("block", block).select(
        *keys, F.col("vec_id").alias("query_id"), F.col("vector").alias("asked"))
    local = (asked.toDF(*asked.columns).groupBy(*keys)
             .cogroup(data.select(*keys, "vec_id", "vector").groupBy(*keys))
             .applyInArrow(solve, "query_id long, vec_id long, score long"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return local.withColumn("rank", rank).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")


def _routes(pivots, data_groups, closest, query_groups, k: int) -> list[tuple[int, int, int, int]]:
    """Data groups that each query group needs, and into how many blocks both are split.

    Small query groups that need the same data group are solved together.
    """
    between = np.sqrt(np.maximum(((pivots[:, None] - pivots) ** 2).sum(2), 0))
    near_cell, near = (np.array(x) for x in zip(*closest, strict=True))
    slack = 1e-6 * (1 + between.max())
    routes = []
    for query_cell, queries, radius in query_groups:
        reach = np.sort(between[query_cell, near_cell] + near)[:k + 1]
        bound = radius + reach[-1] if len(reach) > k else np.inf
        for cell, rows, far in data_groups:
            if between[query_cell, cell] - radius - far <= bound + slack:
                routes.append((int(query_cell), -(-queries // QUERY_BLOCK), int(cell),
                               -(-rows // DATA_BLOCK)))
    return routes or [(-1, 1, -1, 1)]


def _best_of_block(queries: pa.Table, data: pa.Table, width: int, k: int) -> pa.Table:
    """The best ``k`` of a data block for each query of a query block."""
    data = data.sort_by("vec_id")
    ids, query_ids = data["vec_id"].to_numpy(), queries["query_id"].to_numpy()
    found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    if len(ids) and len(query_ids):
        rows, asked = _table(data["vector"], width), _table(queries["asked"], width)
        if np.abs(rows).max() * np.abs(asked).max() * width >= 2 ** 52:  # beyond exact doubles
            rows, asked = rows.astype(np.int64), asked.astype(np.int64)
        step = max(1, (1 << 22) // len(ids))
        for start in range(0, len(asked), step):
            own = query_ids[start:start + step]
            scores = (asked[start:start + step] @ rows.T).astype(np.int64)
            order = np.argsort(-scores, axis=1, kind="stable")[:, :k + 1]  # one may be the query
            line = np.repeat(np.arange(len(own)), order.shape[1])
            order = order.ravel()
            keep = ids[order] != own[line]
            found.append((own[line[keep]], ids[order[keep]], scores[line[keep], order[keep]]))
    columns = [np.concatenate(c) for c in zip(*found, strict=True)] or [np.empty(0, np.int64)] * 3
    return pa.table(dict(zip(("query_id", "vec_id", "score"), columns, strict=True)))


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth vector, in steps of 1/256."""
    value = F.col("embedding")
    usable = value.isNotNull() & F.forall(
        value, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    vectors = spark.read.parquet(f"{tables_dir}/embeddings.parquet").where(usable).select(
        "vec_id", F.transform(value, lambda x: F.floor(x.cast("double") * 256)).alias("vector"))
    return top_inner_products(vectors, F.col("vec_id") % 50 == 0, 5)
