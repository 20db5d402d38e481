"""Top-k cosine retrieval: every question against every stored vector, in blocks.

Stored rows are numbered once in tie order, and only numbers and vectors are
dealt into blocks.  Each (question block, stored block) pair is one cogroup
task that scores its block as a matrix in NumPy and emits at most k rows per
question, so no (question, stored row) pair is ever a Spark row.  Blocks are
sized by bytes, so a task's memory grows neither with the tables nor with the
vectors.  A window merges each question's candidates from all blocks, and the
other columns are joined to the final hits alone.

Scores are exact cosines in double: float elements are widened, products
(exact in double) are summed in element order, and lengths are computed the
same way, so repeated stored rows tie exactly.  Ties are broken by the
stored row's order columns.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from courtside.config import checkpointed, ship_code
from courtside.functions.vectors import norm

BLOCK_BYTES = 16 << 20  # one block's vectors and their scores, as doubles
SCORE_BATCH = 32        # questions scored at once


def block_rows(dimension: int) -> int:
    """Rows of one block: each takes its vector and a score for every question of a batch."""
    return max(1, BLOCK_BYTES // (8 * (dimension + SCORE_BATCH)))


def sequential_norms(vectors: np.ndarray) -> np.ndarray:
    acc = np.zeros(vectors.shape[0], dtype=np.float64)
    for i in range(vectors.shape[1]):
        column = vectors[:, i].astype(np.float64)
        acc += column * column
    return np.sqrt(acc)


def _stack(values) -> np.ndarray:
    """Vectors as the rows of a matrix; they stay floats, and are widened where they are used."""
    rows = [np.asarray(v, dtype=np.float32) for v in values]
    sizes = {r.shape[0] for r in rows}
    if len(sizes) > 1:
        raise ValueError(f"vectors of different sizes: {sorted(sizes)}")
    return np.vstack(rows) if rows else np.zeros((0, 0), dtype=np.float32)


def best_k(scores: np.ndarray, k: int) -> np.ndarray:
    """Indices of the k highest scores; ties go to the lower index."""
    n = scores.shape[0]
    if k >= n:
        chosen = np.arange(n)
    else:
        part = np.argpartition(-scores, k - 1)[:k]
        threshold = scores[part].min()
        chosen = np.nonzero(scores >= threshold)[0]
    order = np.lexsort((chosen, -scores[chosen]))
    return chosen[order][:k]


def rounding_slack(dimension: int, precision: type = np.float64) -> float:
    """Bound on the error of a matrix-product cosine in ``precision``.

    Rounding the unit vectors and summing d products each err by at most about
    d * eps / 2; the bound allows for twice that, and for the exact score's own
    rounding.
    """
    return max(1e-12, 2.0 * (dimension + 4) * float(np.finfo(precision).eps))


def _exact_pairs(qs: np.ndarray, qn: np.ndarray, vs: np.ndarray, vn: np.ndarray, asked: np.ndarray,
                 stored: np.ndarray) -> np.ndarray:
    """Exact cosines of the question rows ``asked`` with the stored rows ``stored``, pair by pair."""
    dots = np.zeros(len(asked), dtype=np.float64)
    for i in range(qs.shape[1]):
        dots += qs[asked, i] * vs[stored, i]
    return dots / (qn[asked] * vn[stored])


def _rounded(scores: np.ndarray, places: int | None) -> np.ndarray:
    """Scores at ``places`` decimal places, half away from zero; None leaves them whole."""
    if places is None:
        return scores
    return np.sign(scores) * np.floor(np.abs(scores) * 10.0 ** places + 0.5) / 10.0 ** places


def _score_block(query_id: str, precision: type, places: int | None = None):
    """Block kernel.  Candidates are picked with matrix products in
    ``precision`` and only they are scored exactly (element-order sums).  Every
    row within the rounding bound of the k-th best stays a candidate, so the
    result equals scoring every pair exactly."""

    def kernel(questions: pd.DataFrame, stored: pd.DataFrame) -> pd.DataFrame:
        qids, picked, values = [], [], []
        if len(questions) and len(stored):
            stored = stored.sort_values("_no")
            numbers, vs = stored["_no"].to_numpy(), _stack(stored["_vec"])
            vn = sequential_norms(vs)
            units = (vs / vn[:, None]).astype(precision, copy=False)
            # Rounding can lift a score to the k-th best from just below it.
            slack = rounding_slack(vs.shape[1], precision) + (0 if places is None else 10.0 ** -places)
            for start in range(0, len(questions), SCORE_BATCH):
                batch = questions.iloc[start:start + SCORE_BATCH]
                qs = _stack(batch["_qvec"]).astype(np.float64)
                if qs.shape[1] != vs.shape[1]:
                    raise ValueError(f"vectors of different sizes: {qs.shape[1]} and {vs.shape[1]}")
                qn = sequential_norms(qs)
                rough = (qs / qn[:, None]).astype(precision) @ units.T
                wanted = np.minimum(batch["_k"].to_numpy(dtype=np.int64), len(vs))
                most = int(wanted.max())
                highest = np.sort(np.partition(rough, len(vs) - most, axis=1)[:, len(vs) - most:], axis=1)
                kth = highest[np.arange(len(qs)), most - wanted]
                asked, pool = np.nonzero(rough >= (kth - 2 * slack)[:, None])
                scores = _rounded(_exact_pairs(qs, qn, vs, vn, asked, pool), places)
                ends = np.searchsorted(asked, np.arange(len(qs) + 1))
                best = np.concatenate([start + best_k(scores[start:end], k)
                                       for start, end, k in zip(ends, ends[1:], wanted)])
                qids.append(batch[query_id].to_numpy()[asked[best]])
                picked.append(numbers[pool[best]])
                values.append(scores[best])
        if not picked:
            return pd.DataFrame({query_id: [], "_no": [], "similarity": []})
        return pd.DataFrame({query_id: np.concatenate(qids), "_no": np.concatenate(picked),
                             "similarity": np.concatenate(values)})

    return kernel


def _numbered(stored: DataFrame, vector: str, keep: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Stored rows that have a direction, with their number ``_no`` in tie order."""
    live = stored.select(*dict.fromkeys([*keep, *order]), F.col(vector).alias("_vec")) \
        .filter(F.col("_vec").isNotNull() & (norm(F.col("_vec")) > 0))
    # Kept, because every reader must see the same numbers.
    return checkpointed(live.orderBy(*[F.col(c).asc_nulls_first() for c in order])
                        .withColumn("_no", F.monotonically_increasing_id()))


def _askable(questions: DataFrame, query_id: str, query_vec: str, k: str) -> DataFrame:
    """Questions that want at least one row and have a direction."""
    return questions.select(F.col(query_id), F.col(k).alias("_k"), F.col(query_vec).alias("_qvec")) \
        .filter((F.col("_k") >= 1) & F.col("_qvec").isNotNull() & (norm(F.col("_qvec")) > 0))


def _ranked_hits(asked: DataFrame, numbered: DataFrame, q_blocks: DataFrame, s_blocks: DataFrame,
                 query_id: str, keep: Sequence[str], precision: type, places: int | None = None) -> DataFrame:
    """Score block pairs that share ``_qb`` and ``_sb``, merge them and look the hits up."""
    # Both sides must group on the same key types, or their rows hash to
    # different partitions and the groups never meet.
    keys = [F.col(c).cast("int").alias(c) for c in ("_qb", "_sb")]
    schema = T.StructType([T.StructField(query_id, asked.schema[query_id].dataType),
                           T.StructField("_no", T.LongType()), T.StructField("similarity", T.DoubleType())])
    scored = (q_blocks.select(query_id, "_k", "_qvec", *keys).groupBy("_qb", "_sb")
              .cogroup(s_blocks.select("_no", "_vec", *keys).groupBy("_qb", "_sb"))
              .applyInPandas(_score_block(query_id, precision, places), schema))
    best = Window.partitionBy(query_id).orderBy(F.col("similarity").desc(), "_no")
    hits = (scored.join(asked.select(query_id, "_k"), query_id)
            .withColumn("rank", F.row_number().over(best).cast("long")).filter(F.col("rank") <= F.col("_k")))
    return hits.select(query_id, "rank", "_no", "similarity") \
        .join(numbered.select("_no", *keep), "_no").select(query_id, "rank", *keep, "similarity")


def top_k_cosine(questions: DataFrame, stored: DataFrame, *, query_id: str, query_vec: str, k: str,
                 vector: str, keep: Sequence[str], order: Sequence[str],
                 query_block_rows: int | None = None, stored_block_rows: int | None = None,
                 precision: type = np.float64, places: int | None = None) -> DataFrame:
    """Rows (query_id, rank, *keep, similarity): each question's k best stored rows.

    Questions or stored rows with a zero-length vector are left out, as are
    questions with k below 1.  ``precision`` is that of the matrix products
    that pick candidates; the result is exact with either.  With ``places``
    similarities are rounded before rows are ranked.
    """
    ship_code(questions.sparkSession)
    asked, numbered = _askable(questions, query_id, query_vec, k), _numbered(stored, vector, keep, order)
    n_s, dimension = numbered.agg(F.count("*"), F.coalesce(F.max(F.size("_vec")), F.lit(1))).first()
    n_q = asked.count()
    sb = max(1, math.ceil(n_s / (stored_block_rows or block_rows(dimension))))
    # Enough (question block, stored block) pairs to keep every task slot busy.
    slots = questions.sparkSession.sparkContext.defaultParallelism
    qb = max(1, math.ceil(n_q / (query_block_rows or block_rows(dimension))), min(n_q, math.ceil(slots / sb)))
    q_blocks = asked.withColumn("_qb", F.pmod(F.xxhash64(query_id), F.lit(qb))) \
        .withColumn("_sb", F.explode(F.sequence(F.lit(0), F.lit(sb - 1))))
    s_blocks = numbered.withColumn("_sb", F.pmod(F.xxhash64("_no"), F.lit(sb))) \
        .withColumn("_qb", F.explode(F.sequence(F.lit(0), F.lit(qb - 1))))
    return _ranked_hits(asked, numbered, q_blocks, s_blocks, query_id, keep, precision, places)


def _clustered(numbered: DataFrame, clusters: int, seed: int) -> tuple[DataFrame, np.ndarray]:
    """``_no, _vec, _cluster`` of rows grouped by k-means (cosine), and the clusters' unit centres.

    There is one centre per cluster, so they can go to every task.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.functions import array_to_vector

    features = numbered.withColumn("_features", array_to_vector(F.col("_vec")))
    model = KMeans(k=clusters, seed=seed, distanceMeasure="cosine", featuresCol="_features",
                   predictionCol="_cluster", maxIter=20).fit(features)
    centers = np.vstack(model.clusterCenters())
    return (model.transform(features).select("_no", "_vec", "_cluster"),
            centers / np.linalg.norm(centers, axis=1, keepdims=True))


def _visit(visits: DataFrame, numbered: DataFrame, placed: DataFrame, sizes: dict[int, int], n_questions: int,
           dimension: int, query_id: str, keep: Sequence[str], query_block_rows: int | None,
           stored_block_rows: int | None, precision: type) -> DataFrame:
    """Best rows of each question among the clusters in its array ``_clusters``."""
    rows = block_rows(dimension)
    # A large cluster is cut into several blocks; its questions visit them all.
    cuts = {c: math.ceil(n / (stored_block_rows or rows)) for c, n in sizes.items()}
    widest = max(cuts.values(), default=1)
    cut = F.element_at(F.create_map(*[F.lit(x) for pair in (cuts or {0: 1}).items() for x in pair]), F.col("_cluster"))
    qb = max(1, math.ceil(n_questions / (query_block_rows or rows)))
    s_blocks = placed.withColumn("_sb", F.col("_cluster") * widest + F.pmod(F.xxhash64("_no"), cut)) \
        .withColumn("_qb", F.explode(F.sequence(F.lit(0), F.lit(qb - 1))))
    q_blocks = visits.withColumn("_cluster", F.explode("_clusters")) \
        .withColumn("_part", F.explode(F.sequence(F.lit(0), F.coalesce(cut, F.lit(1)) - 1))) \
        .withColumn("_sb", F.col("_cluster") * widest + F.col("_part")) \
        .withColumn("_qb", F.pmod(F.xxhash64(query_id), F.lit(qb)))
    return _ranked_hits(visits, numbered, q_blocks, s_blocks, query_id, keep, precision)


def probed_top_k(questions: DataFrame, stored: DataFrame, *, query_id: str, query_vec: str, k: str,
                 vector: str, keep: Sequence[str], order: Sequence[str], clusters: int, probes: int,
                 seed: int = 7, query_block_rows: int | None = None,
                 stored_block_rows: int | None = None) -> DataFrame:
    """Best k rows among each question's ``probes`` nearest of ``clusters`` clusters.

    Fewer probes trade recall for work; every returned similarity is exact.
    ``stored`` must hold rows that have a direction.
    """
    ship_code(questions.sparkSession)
    asked, numbered = _askable(questions, query_id, query_vec, k), _numbered(stored, vector, keep, order)
    placed, centers = _clustered(numbered, clusters, seed)

    @F.pandas_udf(T.ArrayType(T.IntegerType()))
    def nearest(vectors: pd.Series) -> pd.Series:
        return pd.Series([np.argsort(-(centers @ np.asarray(v, dtype=np.float64)), kind="stable")[:probes]
                          .astype(np.int32).tolist() for v in vectors])

    sizes = {r["_cluster"]: r["count"] for r in placed.groupBy("_cluster").count().collect()}
    return _visit(asked.withColumn("_clusters", nearest(F.col("_qvec"))), numbered, placed, sizes, asked.count(),
                  centers.shape[1], query_id, keep, query_block_rows, stored_block_rows, np.float32)


def bounded_visits(questions: DataFrame, centers: np.ndarray, worst: dict[int, float],
                   sizes: dict[int, int], floor: str | None = None) -> DataFrame:
    """``questions`` with ``_clusters``: those that can hold one of the k best rows.

    ``worst`` is the lowest cosine of a cluster's rows with its centre.  By the
    angles, no row of the cluster can be nearer to a question than the centre is,
    less that spread.  ``floor`` names a column with a similarity that k rows are
    known to reach; without it the most promising clusters with k rows are taken.
    """
    own = np.array(sorted(sizes), dtype=np.int64)
    spread = np.arccos(np.clip([worst[c] for c in own], -1, 1))
    counts = np.array([sizes[c] for c in own])
    slack = 1e-6  # far above the error of an arc cosine

    def choose(vectors: pd.Series, limits: pd.Series) -> pd.Series:
        chosen = []
        for vector, limit in zip(vectors, limits):
            unit = np.asarray(vector, dtype=np.float64)
            away = np.arccos(np.clip(centers[own] @ (unit / np.linalg.norm(unit)), -1, 1))
            bound = np.cos(np.maximum(0, away - spread))
            if floor is None:
                order = np.argsort(-bound, kind="stable")
                enough = np.searchsorted(np.cumsum(counts[order]), limit) + 1
                chosen.append(own[order[:enough]].tolist())
            else:
                chosen.append(own[bound >= limit - slack].tolist())
        return pd.Series(chosen)

    picked = F.pandas_udf(choose, T.ArrayType(T.IntegerType()))
    return questions.withColumn("_clusters", picked(F.col("_qvec"), F.col(floor or "_k").cast("double")))


def bounded_top_k(questions: DataFrame, stored: DataFrame, *, query_id: str, query_vec: str, k: str,
                  vector: str, keep: Sequence[str], order: Sequence[str], clusters: int, seed: int = 7,
                  query_block_rows: int | None = None, stored_block_rows: int | None = None) -> DataFrame:
    """The same rows as ``top_k_cosine``, without scoring clusters that cannot hold one.

    Each question first scores the clusters that promise most.  Its k-th best
    similarity there is a floor; only clusters whose bound reaches it are scored
    then.  This saves work where vectors lie in groups, and none where they are
    spread evenly.
    """
    ship_code(questions.sparkSession)
    asked, numbered = checkpointed(_askable(questions, query_id, query_vec, k)), _numbered(stored, vector, keep, order)
    if numbered.isEmpty() or asked.isEmpty():
        return top_k_cosine(questions, stored, query_id=query_id, query_vec=query_vec, k=k, vector=vector, keep=keep, order=order)
    placed, centers = _clustered(numbered, clusters, seed)

    @F.pandas_udf(T.DoubleType())
    def to_center(vectors: pd.Series, cluster: pd.Series) -> pd.Series:
        found = np.vstack([np.asarray(v, dtype=np.float64) for v in vectors])
        return pd.Series(np.einsum("ij,ij->i", found, centers[cluster]) / np.linalg.norm(found, axis=1))

    placed = checkpointed(placed.withColumn("_cos", to_center("_vec", "_cluster")))
    rows = placed.groupBy("_cluster").agg(F.count("*").alias("n"), F.min("_cos").alias("worst")) \
        .collect()  # one per cluster
    sizes, worst = {r["_cluster"]: r["n"] for r in rows}, {r["_cluster"]: r["worst"] for r in rows}
    shape = (numbered, placed, sizes, asked.count(), centers.shape[1], query_id)

    first = _visit(bounded_visits(asked, centers, worst, sizes), *shape, [], query_block_rows, stored_block_rows, np.float64)
    floors = first.join(asked.select(query_id, "_k"), query_id).groupBy(query_id).agg(
        F.when(F.count("*") >= F.max("_k"), F.min("similarity")).otherwise(-2.0).alias("_floor"))
    limited = checkpointed(asked.join(floors, query_id))
    visits = bounded_visits(limited, centers, worst, sizes, "_floor")
    return _visit(visits, *shape, keep, query_block_rows, stored_block_rows, np.float64)
