"""Exact nearest neighbours by inner product, through distributed histogram selection."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tenurelens.session import fresh_run_dir

BUCKETS = 1024
ROWS_AT_ONCE = 2048
EXACT_FLOAT = 1 << 53


def matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """A row per vector; shorter ones are padded with zeros."""
    out = np.zeros((len(vectors), width))
    sizes = np.diff(vectors.offsets.to_numpy())
    out[np.arange(width) < sizes[:, None]] = vectors.flatten().to_numpy(zero_copy_only=False)
    return out


def first_k(query: np.ndarray, own: np.ndarray, score: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    """Each query's ``k`` rows with the highest scores, smaller ids first among equals."""
    order = np.lexsort((own, -score, query))
    query = query[order]
    kept = np.arange(len(query)) - np.searchsorted(query, query) < k
    first, best = query[kept], order[kept]
    return first, own[best], score[best]


def all_finite(vector: Column) -> Column:
    """Whether a vector has neither null nor non-finite parts; null for null vectors."""
    return F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))  # NaN sorts above infinity


def top_k(vectors: DataFrame, is_query: Column, k: int = 5, block: int = 1024) -> DataFrame:
    """The ``k`` rows with the highest inner product for each query row, over all other rows.

    ``vectors`` has id and vector (whole numbers as doubles). Returns
    query_id, rank (from 1), id and score; ties go to the smaller id. Null
    vectors and those holding null or non-finite parts take no part, nor do
    rows without an id. Shorter vectors count as padded with zeros. Rows that
    share the query's id count as its own; of several such queries, the one
    with the smallest vector stands.

    Queries are taken in blocks of about ``block``, which are broadcast. For
    each block, every row is scored and counted in a histogram per query; the
    bucket that holds the kth highest score is divided again until it is one
    score wide. A last pass keeps the rows that reach it. Queries and each
    block's result are stored in the shared folder, so a lost executor costs
    one block's last pass at most, and the plan is the same for any number.
    """
    spark = vectors.sparkSession
    usable = F.col("id").isNotNull() & all_finite(F.col("vector"))
    vectors = vectors.select("id", F.col("vector").cast("array<double>").alias("vector"), is_query.alias("_query")).where(usable)
    queries = vectors.where("_query").groupBy("id").agg(F.min("vector").alias("vector"))
    size = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
    facts = vectors.agg(
        F.max(F.size("vector")).alias("width"), F.max(F.sqrt(size)).alias("norm"), F.count_if("_query").alias("queries")
    ).first()
    width, reach = facts["width"] or 0, int((facts["norm"] or 0.0) ** 2) + 1
    if reach >= EXACT_FLOAT:
        raise ValueError("scores beyond 2**53 can't be computed exactly")
    candidates = vectors.select("id", "vector")
    blocks = -(-facts["queries"] // block)
    if not blocks:
        return candidates.selectExpr("id as query_id", "1 as rank", "id", "0L as score").limit(0)
    stored = fresh_run_dir(spark, "top_k")
    place = F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int")
    queries.withColumn("block", place).write.partitionBy("block").parquet(f"{stored}/queries")
    queries = spark.read.parquet(f"{stored}/queries")
    for number in [row["block"] for row in queries.select("block").distinct().collect()]:
        own = queries.where(F.col("block") == number).select("id", "vector").toArrow().combine_chunks()
        ids = own.column("id").combine_chunks().to_numpy()
        wanted = matrix(own.column("vector").combine_chunks(), width)
        _search_block(spark, candidates, ids, wanted, k, reach).write.parquet(f"{stored}/found/block={number}")
    found = spark.read.parquet(f"{stored}/found").drop("block")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (
        found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")
    )


def _search_block(spark, candidates: DataFrame, ids: np.ndarray, wanted: np.ndarray, k: int, reach: int) -> DataFrame:
    shared = spark.sparkContext.broadcast((ids, wanted))
    order = np.argsort(ids)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """(candidate ids, scores with a row per query); a query's own rows score below all others."""
        ids, wanted = shared.value
        for batch in batches:
            for at in range(0, len(batch), ROWS_AT_ONCE):
                rows = batch.slice(at, ROWS_AT_ONCE)
                own = rows.column(0).to_numpy()
                scores = wanted @ matrix(rows.column(1), wanted.shape[1]).T
                place = np.minimum(np.searchsorted(ids, own, sorter=order), len(ids) - 1)
                same = np.flatnonzero(ids[order[place]] == own)
                scores[order[place[same]], same] = -np.inf
                yield own, scores

    def run(step: Callable, schema: str) -> DataFrame:
        return candidates.mapInArrow(step, schema)

    low = np.full(len(ids), -float(reach))
    span = 2.0 * reach  # of the scores from ``low`` on that are being divided
    above = np.zeros(len(ids), np.int64)  # scores past the bucket being divided
    while span > 1:
        wide = float(np.ceil(span / BUCKETS))
        edges = spark.sparkContext.broadcast((low, wide, span))

        def count(batches: Iterator[pa.RecordBatch], edges=edges) -> Iterator[pa.RecordBatch]:
            low, wide, span = edges.value
            held = np.zeros((len(low), BUCKETS), np.int64)
            for _, scores in scored(batches):
                past = scores - low[:, None]
                query, row = np.nonzero((past >= 0) & (past < span))
                place = query * BUCKETS + (past[query, row] // wide).astype(np.int64)
                held += np.bincount(place, minlength=held.size).reshape(held.shape)
            # Buckets below the kth highest score of these rows alone can't hold that of all rows.
            past = held[:, ::-1].cumsum(1)[:, ::-1] - held
            query, bucket = np.nonzero((held > 0) & (past < k))
            yield pa.RecordBatch.from_arrays(
                [pa.array(query), pa.array(bucket), pa.array(held[query, bucket])], names=["query", "bucket", "n"]
            )

        downward = Window.partitionBy("query").orderBy(F.desc("bucket"))
        tops = (
            run(count, "query long, bucket long, n long")
            .groupBy("query", "bucket").agg(F.sum("n").alias("n"))
            .withColumn("reached", F.sum("n").over(downward))
            .join(F.broadcast(spark.createDataFrame([(i, int(n)) for i, n in enumerate(above)], "query long, above long")), "query")
            .withColumn("place", F.struct("bucket", (F.col("reached") - F.col("n")).alias("past")))
            .groupBy("query")
            .agg(F.max(F.when(F.col("reached") + F.col("above") >= k, F.col("place"))).alias("kth"))
            .select("query", F.coalesce("kth.bucket", F.lit(0)).alias("bucket"), F.coalesce("kth.past", F.lit(0)).alias("past"))
            .toPandas()
        )
        at = tops["query"].to_numpy()
        low[at] += tops["bucket"].to_numpy() * wide
        above[at] += tops["past"].to_numpy()
        span = wide
    least = spark.sparkContext.broadcast(low)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries = shared.value[0]
        best = (np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))
        for own, scores in scored(batches):
            query, row = np.nonzero(scores >= least.value[:, None])
            if len(query):
                found = (query, own[row], scores[query, row])
                best = first_k(*(np.concatenate(x) for x in zip(best, found, strict=True)), k)
        query, own, score = best
        yield pa.RecordBatch.from_arrays(
            [pa.array(queries[query]), pa.array(own), pa.array(score.astype(np.int64))], names=["query_id", "id", "score"]
        )

    return run(keep, "query_id long, id long, score long")
