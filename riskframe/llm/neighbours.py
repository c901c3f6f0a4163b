"""Approximate nearest neighbours by largest inner product, with multiprobe p-stable hashing.

An inner product becomes a distance once all vectors have length one: each gets
one more component that fills it up to the greatest norm; a query gets zero
there. Random Gaussian projections, cut into cells, then hash near vectors
alike. How far a neighbour's projection strays from the query's is normally
distributed, so the chance that it lies in a given bucket is known. A query
visits the buckets of each table in the order of that chance, until all tables
together should hold the wanted share of its neighbours. The candidates found
are ranked by their exact inner product.

Equal vectors are indexed once, whatever their number. Buckets are gathered
into regions; a region with many vectors is cut into slices, so that no task
holds more than one slice while the queries stream past it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from math import ceil, erf, log2, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskframe.session import stored

#: Vectors that a task holds at once.
SLICE = 8192
#: Queries whose true neighbours are searched for among all vectors, to learn how far off they lie.
PROBED = 64
#: Least regions of a table, so that small tables are searched side by side too.
REGIONS = 8
_GRID = np.linspace(-8, 8, 4001)
_CDF = np.array([(1 + erf(x / sqrt(2))) / 2 for x in _GRID])


@dataclass(frozen=True)
class HashTables:
    """Projections and cells of all tables. ``reach`` is the distance at which neighbours are expected."""
    dims: int
    norm: float
    hashes: int
    tables: int
    width: float
    reach: float
    share: float
    seed: int

    @cached_property
    def _drawn(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        rng = np.random.default_rng(self.seed)
        n = self.tables * self.hashes
        return (rng.normal(size=(self.dims + 1, n)), rng.uniform(0, self.width, n),
                rng.integers(1, 2**62, n, dtype=np.int64) * 2 + 1)

    def codes(self, vectors: np.ndarray) -> np.ndarray:
        """The bucket of each indexed vector in each table, (vectors, tables)."""
        directions, shifts, mixers = self._drawn
        unit = vectors / self.norm
        rest = np.sqrt(np.maximum(0, 1 - (unit**2).sum(axis=1)))
        cells = np.floor((np.column_stack([unit, rest]) @ directions + shifts) / self.width).astype(np.int64)
        return (cells * mixers).reshape(len(vectors), self.tables, self.hashes).sum(axis=2)

    def visits(self, query: np.ndarray) -> list[np.ndarray]:
        """For each table the buckets to visit, likeliest first.

        A table covers so much of the chance that the tables together reach ``share``.
        """
        directions, shifts, mixers = self._drawn
        at = np.append(query / np.linalg.norm(query), 0) @ directions + shifts
        wanted = 1 - (1 - self.share) ** (1 / self.tables)
        steps = np.arange(-ceil(4 * self.reach / self.width) - 1, ceil(4 * self.reach / self.width) + 2)
        cells = np.floor(at / self.width).astype(np.int64)[:, None] + steps
        edges = np.concatenate([cells, cells[:, -1:] + 1], axis=1) * self.width
        chances = np.diff(np.interp((edges - at[:, None]) / self.reach, _GRID, _CDF), axis=1)
        found = []
        for table in range(self.tables):
            chance, code = np.ones(1), np.zeros(1, np.int64)
            for h in range(table * self.hashes, (table + 1) * self.hashes):
                chance = (chance[:, None] * chances[h]).ravel()
                code = (code[:, None] + cells[h] * mixers[h]).ravel()
                likely = chance > 1e-7
                chance, code = chance[likely], code[likely]
            order = np.argsort(-chance, kind="stable")
            found.append(code[order[:np.searchsorted(np.cumsum(chance[order]), wanted) + 1]])
        return found


def _usable(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """(id, vector) of the rows that have an id and a finite vector other than zero."""
    return df.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("vector")).filter(
        "id is not null and vector is not null and forall(vector, x -> x is not null and abs(x) < double('infinity'))"
        " and exists(vector, x -> x != 0)")


def _matrix(column: pa.Array, dims: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), dims)


def _best(scores: np.ndarray, firsts: np.ndarray, k: int) -> np.ndarray:
    """Positions of the ``k`` highest scores above minus infinity, ties to the lesser of ``firsts``."""
    at = np.flatnonzero(scores > -np.inf)
    if len(at) > k:
        at = at[scores[at] >= np.partition(scores[at], -k)[-k]]
    return at[np.lexsort((firsts[at], -scores[at]))[:k]]


def _reach(sites: DataFrame, sample: np.ndarray, norm: float, k: int) -> float:
    """Distance within which nine in ten of the ``sample`` have all of their ``k`` nearest vectors."""
    dims = sample.shape[1]

    def nearest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                scores = sample @ _matrix(batch.column(0), dims).T
                top = np.partition(scores, -k, axis=1)[:, -k:] if scores.shape[1] > k else scores
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.repeat(np.arange(len(sample)), top.shape[1])), pa.array(top.ravel())], ["q", "score"])

    scores = sites.select("vector").mapInArrow(nearest, "q long, score double")
    rank = F.row_number().over(Window.partitionBy("q").orderBy(F.desc("score")))
    last = scores.withColumn("rank", rank).filter(F.col("rank") <= k).groupBy("q").agg(F.min("score").alias("score")).toPandas()
    cosines = last["score"].to_numpy() / norm / np.linalg.norm(sample[last["q"].to_numpy()], axis=1)
    return max(0.05, float(np.quantile(np.sqrt(np.maximum(0, 2 - 2 * cosines)), 0.9)))


def _search(tables: HashTables, k: int):
    """Stream each slice's vectors, then the queries that visit it; give each query its ``k`` best there."""
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, parts, ready = None, [], None
        for batch in batches:
            region, part, is_query = (batch.column(i).to_numpy(zero_copy_only=False) for i in range(3))
            cuts = np.flatnonzero((np.diff(region) != 0) | (np.diff(part) != 0) | (np.diff(is_query) != 0)) + 1
            for a, b in zip([0, *cuts], [*cuts, len(batch)]):
                if a == b:
                    continue
                if held != (region[a], part[a]):
                    held, parts, ready = (region[a], part[a]), [], None
                rows = batch.slice(a, b - a)
                if not is_query[a]:
                    parts.append((_matrix(rows.column(5), tables.dims).copy(), rows.column(3).to_numpy().copy(),
                                  rows.column(6).flatten().to_numpy().copy(), rows.column(4)))
                    continue
                if not parts:
                    continue
                if ready is None:
                    vectors, sites, codes = (np.concatenate([p[i] for p in parts]) for i in range(3))
                    ids = pa.concat_arrays([p[3] for p in parts])
                    buckets, bucket = np.unique(codes, return_inverse=True)
                    firsts = np.array([x[0].as_py() for x in ids])
                    ready = vectors, sites, ids, buckets, bucket, firsts
                vectors, sites, ids, buckets, bucket, firsts = ready
                for at in range(0, len(rows), 256):
                    some = rows.slice(at, 256)
                    queries, scores = _matrix(some.column(5), tables.dims), None
                    scores = queries @ vectors.T
                    owner, near, exact = [], [], []
                    for i, visited in enumerate(some.column(6)):
                        seen = np.isin(buckets, visited.values.to_numpy())[bucket]
                        best = _best(np.where(seen, scores[i], -np.inf), firsts, k)
                        owner += [i] * len(best)
                        near.append(best)
                        exact.append((queries[i] * vectors[best]).sum(axis=1))
                    near = np.concatenate(near)
                    yield pa.RecordBatch.from_arrays(
                        [some.column(3).take(pa.array(owner, pa.int64())), pa.array(sites[near]), ids.take(pa.array(near)),
                         pa.array(np.concatenate(exact))], ["q", "site", "ids", "score"])
    return search


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 20, id_col: str = "vec_id",
                       vector_col: str = "embedding", tables: int = 4, share: float = 0.96, width: float = 2.5,
                       seed: int = 42) -> DataFrame:
    """Return (query, rank, id, score): the ``k`` vectors found with the largest inner product for each query.

    Scores are exact; ``share`` is the part of the true neighbours that a query
    should meet on average. Ranks count from 1; equal scores go to the lesser id.
    A query never finds rows of its own id, which must be an integer. Vectors
    that are null, empty or zero, hold a null, NaN or infinity, or differ in
    length from most others take no part, nor do null ids. A repeated row counts
    once; an id with several vectors is known by its best. If there are fewer
    than ``k`` other ids, all are returned as far as found; an empty table on
    either side gives an empty result.
    """
    spark = vectors.sparkSession
    columns = f"query {vectors.schema[id_col].dataType.simpleString()}, rank int, id {vectors.schema[id_col].dataType.simpleString()}, score double"
    usable = _usable(vectors, id_col, vector_col)
    length = usable.groupBy(F.size("vector").alias("dims")).count().orderBy(F.desc("count"), "dims").first()
    if length is None:
        return spark.createDataFrame([], columns)
    dims, spread = length["dims"], k + 1
    # Of equal vectors, the first k + 1 ids are all that a result can hold.
    place = F.dense_rank().over(Window.partitionBy("vector").orderBy("id"))
    sites = stored(usable.filter(F.size("vector") == dims).withColumn("place", place).filter(F.col("place") <= spread)
                   .groupBy("vector").agg(F.sort_array(F.collect_set(F.col("id").cast("long"))).alias("ids"))
                   .withColumn("site", F.monotonically_increasing_id()), "neighbour-index")
    asked = _usable(queries, id_col, vector_col).filter(F.size("vector") == dims)
    wanted = stored(asked.select("vector").distinct().withColumn("q", F.monotonically_increasing_id()), "neighbour-queries")
    sample = [row[0] for row in wanted.orderBy(F.xxhash64("q")).select("vector").limit(PROBED).collect()]
    if not sample:
        return spark.createDataFrame([], columns)

    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x))
    size, longest = sites.agg(F.count("*"), F.max(norm)).first()
    # Cells, and with them the vectors of a bucket, get finer as the table grows.
    index = HashTables(dims, longest, max(4, round(log2(size + 1) / 2)), tables, width,
                       _reach(sites, np.array(sample), longest, spread), share, seed)
    regions = max(REGIONS, ceil(size / SLICE))

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                codes = index.codes(_matrix(batch.column(2), dims))
                for table in range(tables):
                    code = codes[:, table]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array((code // 8 % regions + table * regions).astype(np.int32)), *batch.columns,
                         pa.ListArray.from_arrays(np.arange(len(batch) + 1, dtype=np.int32), code)],
                        ["region", "key", "ids", "vector", "codes"])

    def visiting(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 256):
                rows, region, codes = [], [], []
                part = batch.slice(at, 256)
                for row, vector in enumerate(_matrix(part.column(1), dims)):
                    for table, visited in enumerate(index.visits(vector)):
                        home = visited // 8 % regions + table * regions
                        for r in np.unique(home):
                            rows.append(row)
                            region.append(r)
                            codes.append(visited[home == r])
                taken = part.take(pa.array(rows, pa.int64()))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(region, pa.int32()), taken.column(0), taken.column(1), pa.array(codes, pa.list_(pa.int64()))],
                    ["region", "key", "vector", "codes"])

    members = sites.select("site", "ids", "vector").mapInArrow(
        placed, "region int, key long, ids array<long>, vector array<double>, codes array<long>")
    visits = wanted.select("q", "vector").repartition(spark.sparkContext.defaultParallelism).mapInArrow(
        visiting, "region int, key long, vector array<double>, codes array<long>")
    slices = stored(members.groupBy("region").agg(F.ceil(F.count("*") / SLICE).cast("int").alias("slices")), "neighbour-slices")
    both = members.join(slices, "region").select(
        "region", F.expr("cast(pmod(xxhash64(key), slices) as int)").alias("part"), F.lit(0).alias("is_query"), "key", "ids",
        "vector", "codes").union(visits.join(slices, "region").select(
            "region", F.explode(F.sequence(F.lit(0), F.col("slices") - 1)).alias("part"), F.lit(1), "key",
            F.lit(None).cast("array<long>"), "vector", "codes"))
    found = both.repartition("region", "part").sortWithinPartitions("region", "part", "is_query").mapInArrow(
        _search(index, spread), "q long, site long, ids array<long>, score double")

    def first(keys: list[str], order: list, most: int, name: str = "rank"):
        return lambda df: df.withColumn(name, F.row_number().over(Window.partitionBy(*keys).orderBy(*order))).filter(F.col(name) <= most)

    # Tables share candidates; of each query's sites, as many as ids are wanted are enough.
    merged = found.groupBy("q", "site").agg(F.max("score").alias("score"), F.first("ids").alias("ids"))
    near = merged.transform(first(["q"], [F.desc("score"), F.expr("ids[0]")], spread)).select("q", F.explode("ids").alias("id"), "score")
    near = near.groupBy("q", "id").agg(F.max("score").alias("score")).transform(first(["q"], [F.desc("score"), "id"], spread)).drop("rank")
    answers = asked.join(wanted, "vector").select(F.col("id").alias("query"), "q").distinct().join(near, "q").filter("id != query")
    best = answers.groupBy("query", "id").agg(F.max("score").alias("score"))
    return best.transform(first(["query"], [F.desc("score"), "id"], k)).select("query", "rank", "id", "score").to(
        spark.createDataFrame([], columns).schema)
