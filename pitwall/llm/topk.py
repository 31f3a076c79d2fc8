"""Exact top-k search by inner product with a three-phase uniform threshold.

The components are dealt into slices, each of which scores the candidates by
itself.  First the best of every slice are gathered, and the k-th best of their
whole scores becomes a cutoff no true result can miss.  A candidate that reaches
the cutoff has at least one slice with an equal share of it, so only those are
collected, and only those whose possible score still reaches the cutoff are
scored in full.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitwall.llm.components import stored

#: Vectors of a block of candidates and of queries; bounds a task's score table.
CANDIDATES, QUERIES = 4096, 512
SLICES = 4


def _blocks(rows: DataFrame, size: int, scale: float) -> DataFrame:
    """Whole-number vectors packed into matrices of up to ``size`` rows.

    ``rows`` has ``vec_id``, ``embedding`` and ``cutoff``.  Vectors that are null
    or hold null or non-finite components are left out; shorter ones count as
    padded with zeros.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[int, np.ndarray, int | None]] = []

        def close() -> pa.RecordBatch:
            width = max(1, *(len(x) for _, x, _ in held))
            table = np.zeros((len(held), width), np.int64)
            for i, (_, x, _) in enumerate(held):
                table[i, : len(x)] = x
            ids, cuts = [x[0] for x in held], [x[2] for x in held]
            columns = [pa.array([ids], pa.list_(pa.int64())), pa.array([cuts], pa.list_(pa.int64())), pa.array([table.tobytes()])]
            return pa.RecordBatch.from_arrays(columns, ["ids", "cutoffs", "vectors"])

        for batch in batches:
            for vec, x, cutoff in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2).to_pylist(), strict=True):
                if x.values is None or x.values.null_count:
                    continue
                values = x.values.to_numpy().astype(np.float64)
                if np.isfinite(values).all():
                    held.append((vec, np.floor(values * scale).astype(np.int64), cutoff))
                    if len(held) == size:
                        yield close()
                        held = []
        if held:
            yield close()

    return rows.select("vec_id", "embedding", "cutoff").mapInArrow(pack, "ids array<long>, cutoffs array<long>, vectors binary")


def _matrix(ids: pa.Scalar, vectors: pa.Scalar) -> tuple[np.ndarray, np.ndarray]:
    names = ids.values.to_numpy()
    return names, np.frombuffer(vectors.as_py(), np.int64).reshape(len(names), -1)


def _slice_scores(queries: np.ndarray, rows: np.ndarray) -> list[np.ndarray]:
    """Inner products of all pairs, slice by slice."""
    width = min(queries.shape[1], rows.shape[1])
    bound = float(np.abs(queries).max(initial=0)) * float(np.abs(rows).max(initial=0)) * width
    kind = np.float64 if bound < 2**52 else np.int64  # floats are exact below, and faster
    parts = np.array_split(np.arange(width), SLICES)
    return [(queries[:, p].astype(kind) @ rows[:, p].astype(kind).T).astype(np.int64) for p in parts if len(p)]


def _rows(query: np.ndarray, vec: np.ndarray, score: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in (query, vec, score)], ["query_id", "vec_id", "score"])


def _best(query: np.ndarray, vec: np.ndarray, score: np.ndarray, k: int) -> np.ndarray:
    """The k best rows of each query, ties to the smaller id; an id counts once,
    with its best score."""
    order = np.lexsort((-score, vec, query))
    again = (query[order][1:] == query[order][:-1]) & (vec[order][1:] == vec[order][:-1])
    order = order[np.concatenate(([True], ~again))[: len(order)]]
    order = order[np.lexsort((vec[order], -score[order], query[order]))]
    opens = np.concatenate(([True], query[order][1:] != query[order][:-1]))
    place = np.arange(len(order)) - np.maximum.accumulate(np.where(opens, np.arange(len(order)), 0))
    return order[place < k]


def top_k(vectors: DataFrame, is_query: Column, k: int = 5, scale: float = 256.0) -> DataFrame:
    """The ``k`` best rows for each row of ``vectors`` that ``is_query`` picks.

    Components x count as floor(scale * x); scores are whole and must fit a long.
    Rows with the query's own ``vec_id`` are no candidates for it.  Returns
    ``query_id``, ``rank``, ``vec_id`` and ``score``; fewer rows where there are
    fewer candidates.  Rows that share a ``vec_id`` are one item, as query and as
    candidate: it takes one place, with the best score of any of its vectors.
    """
    rows = vectors.where("vec_id is not null").select("vec_id", "embedding", F.lit(None).cast("long").alias("cutoff"))
    candidates = stored(_blocks(rows, CANDIDATES, scale), "vector-blocks").select(F.col("ids").alias("row_ids"), F.col("vectors").alias("rows"))

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, _, own, row_ids, block in zip(*batch.columns, strict=True):
                (names, queries), (others, table) = _matrix(ids, own), _matrix(row_ids, block)
                parts = _slice_scores(queries, table)
                whole = sum(parts)
                same = names[:, None] == others[None, :]
                most = min(k + 1, len(others))  # one more, as the query itself may be among them
                picked = np.concatenate([np.argpartition(-p, most - 1, axis=1)[:, :most] for p in parts], axis=1)
                pairs = np.unique(np.arange(len(names))[:, None] * len(others) + picked)
                q, c = pairs // len(others), pairs % len(others)
                q, c = q[~same[q, c]], c[~same[q, c]]
                keep = _best(q, c, whole[q, c], k)
                yield _rows(names[q[keep]], others[c[keep]], whole[q[keep], c[keep]])

    def resolve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, cutoffs, own, row_ids, block in zip(*batch.columns, strict=True):
                (names, queries), (others, table) = _matrix(ids, own), _matrix(row_ids, block)
                parts = _slice_scores(queries, table)
                lowest = np.iinfo(np.int64).min // 2
                cutoff = np.array([lowest if x is None else x for x in cutoffs.as_py()], np.int64)
                share = -(-cutoff // len(parts))[:, None]
                enough = [p >= share for p in parts]
                bound = sum(np.where(e, p, share) for e, p in zip(enough, parts, strict=True))
                q, c = np.nonzero(np.logical_or.reduce(enough) & (bound >= cutoff[:, None]))
                score = np.einsum("ij,ij->i", *(x[:, : min(queries.shape[1], table.shape[1])] for x in (queries[q], table[c])))
                good = (score >= cutoff[q]) & (names[q] != others[c])
                query, vec, score = names[q[good]], others[c[good]], score[good]
                keep = _best(query, vec, score, k)
                yield _rows(query[keep], vec[keep], score[keep])

    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")

    def ranked(found: DataFrame) -> DataFrame:
        found = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
        return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)

    kind = "query_id long, vec_id long, score long"
    asked = rows.where(is_query).distinct()
    # Blocks of the stated queries meet every block of rows.
    found = ranked(_blocks(asked, QUERIES, scale).crossJoin(candidates).mapInArrow(gather, kind))
    cutoffs = found.groupBy("query_id").agg(F.expr(f"if(count(*) = {k}, min(score), null)").alias("cutoff"))
    asked = stored(asked.drop("cutoff").join(cutoffs, F.col("vec_id") == F.col("query_id"), "left"), "cutoffs")
    return ranked(_blocks(asked, QUERIES, scale).crossJoin(candidates).mapInArrow(resolve, kind)).select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The five best matches of every fiftieth embedding among all others."""
    return top_k(spark.read.parquet(f"{root}/embeddings.parquet"), F.col("vec_id") % 50 == 0)
