"""Approximate nearest neighbour search using shifted space-filling curves.

All vectors are ranked along several Hilbert curves using range partitioning. On each curve, a query
takes its candidates from a window around its own position. Candidates are reranked by exact
distance on the original vectors, and the results from all curves are merged.

The required window size depends on the data: a few positions for clustered vectors, but a large
fraction of the table for vectors spread uniformly over many dimensions. The size is therefore
calibrated to reach the target recall on a bounded sample of the queries.
"""

import logging
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cursus.llm.batches import (
    group_sorted_batches,
    list_array_to_matrix,
    matrix_to_list_array,
)
from cursus.llm.frames import (
    deduplicate_by_id,
    read_table,
    with_exclusive_running_total,
)
from cursus.llm.hilbert import Curve
from cursus.operators.joins import lookup
from cursus.runtime.scratch import materialize, materialize_result

N_CURVES = 8
TARGET_RECALL = 0.97
MAX_GRID_SAMPLE = 4_096
MAX_CALIBRATION_QUERIES = 200
MIN_WINDOW = 64
ROWS_PER_BLOCK = 4_096

_NEIGHBOUR_SCHEMA = "query_id long, vec_id long, score double"

log = logging.getLogger(__name__)


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 10,
    *,
    id_column: str = "vec_id",
    vector: str = "embedding",
    n_curves: int = N_CURVES,
    target_recall: float = TARGET_RECALL,
    window: int | None = None,
    rows_per_block: int = ROWS_PER_BLOCK,
    seed: int = 0,
) -> DataFrame:
    """Return ``(query_id, rank, vec_id, score)`` for each query's approximate top ``k`` neighbours.

    ``score`` is the Euclidean distance in double precision, with ties broken by the lower id. A
    vector with the same id as the query is excluded. ``window`` is the number of positions searched
    on either side of a query; by default it is calibrated on ``MAX_CALIBRATION_QUERIES`` queries to
    reach ``target_recall``. Grids are fitted on ``MAX_GRID_SAMPLE`` vectors, but all are indexed.

    In both inputs, a row is dropped if its id is null, or if its vector is null, is all zeros,
    contains a null or non-finite value, or differs from the most common dimension in ``vectors``.
    Rows are deduplicated by id, keeping the vector that sorts first. Other columns are ignored.
    Empty input returns an empty result.
    """
    spark = vectors.sparkSession
    vectors, queries = (
        _select_valid_vectors(df, id_column, vector) for df in (vectors, queries)
    )
    dimension_counts = vectors.groupBy(F.size("vector").alias("length")).count()
    most_common = dimension_counts.orderBy(F.desc("count"), "length").first()
    if most_common is None:
        return _select_top_k(spark.createDataFrame([], _NEIGHBOUR_SCHEMA), k)
    dimension, n_vectors = most_common
    vectors, queries = (
        df.filter(F.size("vector") == dimension) for df in (vectors, queries)
    )

    def search() -> DataFrame:
        sample = list_array_to_matrix(
            _collect_sample(vectors, MAX_GRID_SAMPLE)["vector"].combine_chunks()
        )
        rng = np.random.default_rng(seed)
        curves = [Curve.fit(sample, rng) for _ in range(n_curves)]
        points = vectors.withColumn("is_query", F.lit(False)).union(
            queries.withColumn("is_query", F.lit(True))
        )
        index = materialize(_with_curve_positions(points, curves))
        window_size = window or _calibrate_window(index, k, target_recall)
        log.info(
            "searching %d of %d places on either side, on each curve",
            window_size,
            n_vectors,
        )
        return _select_top_k(
            _search_windows(
                index, k, window_size, n_vectors, rows_per_block
            ).distinct(),
            k,
        )

    return materialize_result(spark, search)


def _select_valid_vectors(
    df: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    points = df.select(
        F.col(id_column).cast("long").alias("id"), F.col(vector_column).alias("vector")
    )
    is_valid = (
        F.col("id").isNotNull()
        & F.forall("vector", lambda value: F.abs(value) < float("inf"))
        & F.exists("vector", lambda value: value != 0)
    )
    return deduplicate_by_id(points.filter(is_valid), "id", "vector")


def _collect_sample(points: DataFrame, size: int) -> pa.Table:
    return points.orderBy(F.xxhash64("id"), "id").limit(size).toArrow()


def _with_curve_positions(points: DataFrame, curves: list[Curve]) -> DataFrame:
    """Add ``places``, the number of indexed vectors that precede the point on each curve.

    Only keys and ids are sorted. A query sorts before vectors with the same key, so when there are
    many duplicate vectors its window contains those with the lowest ids.
    """

    def compute_curve_keys(vectors: pa.Array) -> pa.Array:
        matrix = list_array_to_matrix(vectors).astype(np.float64)
        return matrix_to_list_array(
            np.column_stack([curve.keys(matrix) for curve in curves])
        )

    keys = materialize(
        points.select(
            "id",
            (~F.col("is_query")).cast("int").alias("n_places"),
            F.posexplode(
                F.arrow_udf(compute_curve_keys, "array<long>")("vector")
            ).alias("curve", "key"),
        )
    )
    sorted_by_curve = F.array_sort(F.collect_list(F.struct("curve", "total_before")))
    positions = (
        with_exclusive_running_total(
            keys, ["curve"], ["key", "n_places", "id"], "n_places"
        )
        .groupBy("id", (F.col("n_places") == 0).alias("is_query"))
        .agg(sorted_by_curve["total_before"].alias("places"))
    )
    return points.join(positions, ["id", "is_query"])


def _calibrate_window(index: DataFrame, k: int, target_recall: float) -> int:
    """Return the window size needed to reach ``target_recall`` on a sample of the queries."""
    queries = _collect_sample(index.filter("is_query"), MAX_CALIBRATION_QUERIES)
    if not len(queries):
        return MIN_WINDOW
    query_ids = queries["id"].to_numpy()
    query_vectors, query_positions = (
        list_array_to_matrix(queries[c].combine_chunks()) for c in ("vector", "places")
    )

    def brute_force_search(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            block = _VectorBlock(batch)
            positions = list_array_to_matrix(batch["places"])
            query_indices, row_indices, scores = block.nearest(
                query_ids, query_vectors, [slice(None)] * len(query_vectors), k
            )
            gaps = np.abs(positions[row_indices] - query_positions[query_indices]).min(
                axis=1
            )
            columns = [query_ids[query_indices], block.ids[row_indices], scores, gaps]
            yield pa.record_batch(columns, ["query_id", "vec_id", "score", "gap"])

    candidates = index.filter(~F.col("is_query")).mapInArrow(
        brute_force_search, f"{_NEIGHBOUR_SCHEMA}, gap long"
    )
    gaps = [row.gap for row in _select_top_k(candidates, k, "gap").collect()] or [0]
    return max(
        int(np.quantile(gaps, target_recall, method="higher")) + 1, k + 1, MIN_WINDOW
    )


def _search_windows(
    index: DataFrame, k: int, window: int, n_vectors: int, rows_per_block: int
) -> DataFrame:
    """Return the nearest vectors in each query's window, for every block the window overlaps."""
    positioned = index.select("*", F.posexplode("places").alias("curve", "place")).drop(
        "places"
    )

    def get_block_id(position: Column) -> Column:
        return F.floor(
            F.least(F.greatest(position, F.lit(0)), F.lit(n_vectors - 1))
            / rows_per_block
        )

    position = F.col("place")
    is_query = F.col("is_query")
    block_keys = ["curve", "block"]
    radius = F.when(is_query, window).otherwise(0)
    block_assignments = positioned.withColumn(
        "block",
        F.explode(
            F.sequence(get_block_id(position - radius), get_block_id(position + radius))
        ),
    )
    # Mitigate skew by replicating hot blocks and salting their queries across the replicas.
    replica_counts = materialize(
        block_assignments.filter(is_query)
        .groupBy(*block_keys)
        .agg(F.ceil(F.count("*") / rows_per_block).alias("n_copies"))
    )
    n_copies = F.col("n_copies")
    salts = F.when(is_query, F.array(F.pmod(F.xxhash64("id"), n_copies))).otherwise(
        F.sequence(F.lit(0), n_copies - 1)
    )

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for cell_batches in group_sorted_batches(batches, "cell"):
            groups = group_sorted_batches(cell_batches, "is_query")
            vector_batch = pa.concat_batches(list(next(groups)))
            candidates = _VectorBlock(vector_batch)
            positions = vector_batch["place"].to_numpy()
            for batch in next(groups):
                query_ids = batch["id"].to_numpy()
                query_positions = batch["place"].to_numpy()
                windows = map(
                    slice,
                    *np.searchsorted(
                        positions, [query_positions - window, query_positions + window]
                    ),
                )
                query_vectors = list_array_to_matrix(batch["vector"])
                query_indices, row_indices, scores = candidates.nearest(
                    query_ids, query_vectors, list(windows), k
                )
                columns = [
                    query_ids[query_indices],
                    candidates.ids[row_indices],
                    scores,
                ]
                yield pa.record_batch(columns, ["query_id", "vec_id", "score"])

    return (
        lookup(block_assignments, replica_counts, block_keys, spread="id")
        .withColumn("copy", F.explode(salts))
        .select(
            F.concat_ws("/", *block_keys, "copy").alias("cell"),
            is_query,
            position,
            "id",
            "vector",
        )
        .repartition("cell")
        .sortWithinPartitions("cell", "is_query", "place")
        .mapInArrow(search_partition, _NEIGHBOUR_SCHEMA)
    )


class _VectorBlock:
    """An in-memory block of vectors for exact nearest neighbour search."""

    def __init__(self, batch: pa.RecordBatch):
        self.ids = batch["id"].to_numpy()
        self._vectors = list_array_to_matrix(batch["vector"]).astype(np.float64)
        self._squares = np.einsum("ij,ij->i", self._vectors, self._vectors)
        self._rows = np.arange(len(batch))

    def nearest(
        self,
        query_ids: np.ndarray,
        query_vectors: np.ndarray,
        windows: list[slice],
        k: int,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return query indices, row indices and distances of the top ``k`` in each query's window."""
        queries = zip(query_ids, query_vectors.astype(np.float64), windows, strict=True)
        row_indices, scores = zip(
            *(self._nearest_to(*query, k) for query in queries), strict=True
        )
        query_indices = np.repeat(
            np.arange(len(row_indices)), list(map(len, row_indices))
        )
        return query_indices, np.concatenate(row_indices), np.concatenate(scores)

    def _nearest_to(
        self, query_id: int, query_vector: np.ndarray, window: slice, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        row_indices = self._rows[window]
        squared_norms = self._squares[window]
        if len(row_indices) > k + 1:
            # Prefiltering by dot product is fast but loses precision; the tolerance allows for that.
            approx_scores = squared_norms - 2 * (self._vectors[window] @ query_vector)
            tolerance = 1e-9 * (squared_norms.max() + query_vector @ query_vector)
            row_indices = row_indices[
                ~(approx_scores > np.partition(approx_scores, k)[k] + tolerance)
            ]
        row_indices = row_indices[self.ids[row_indices] != query_id]
        scores = np.sqrt(
            np.cumsum((self._vectors[row_indices] - query_vector) ** 2, axis=1)[:, -1]
        )
        top_k = np.lexsort((self.ids[row_indices], scores))[:k]
        return row_indices[top_k], scores[top_k]


def _select_top_k(candidates: DataFrame, k: int, *extra_columns: str) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy("score", "vec_id")
    )
    return candidates.select(
        "query_id", rank.alias("rank"), "vec_id", "score", *extra_columns
    ).filter(F.col("rank") <= k)


def embedding_neighbours(
    spark: SparkSession, source: str, query_every: int = 100
) -> DataFrame:
    """Find the ten nearest neighbours of each embedding whose id is a multiple of ``query_every``."""
    embeddings = read_table(spark, source, "embeddings")
    queries = embeddings.filter(F.col("vec_id") % query_every == 0)
    return nearest_neighbours(embeddings, queries).orderBy("query_id", "rank")
