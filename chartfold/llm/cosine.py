"""Exact top-k cosine similarity search over blocks of query and candidate vectors."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from chartfold.llm.arrays import to_binary_array, positions_in_runs

MATCH_SCHEMA = "query_id long, vec_id long, score double"

# Number of scores a task holds in memory at a time.
_SCORES_PER_STEP = 1 << 21

# Rounding error in a matrix product varies by position but stays well below this tolerance.
_ROUNDING_TOLERANCE = 1e-12


class Vectors(NamedTuple):
    """Nonzero double-precision vectors and their ids."""

    ids: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, rows: pa.Table | pa.RecordBatch) -> "Vectors":
        """Load `vec_id` and `embedding`, scaling by powers of two, which preserves cosines."""
        values = (
            np.asarray(pc.list_flatten(rows["embedding"]))
            .astype(float)
            .reshape(len(rows), -1)
        )
        _, exponents = np.frexp(np.abs(values).max(axis=1, keepdims=True))
        return cls(np.asarray(rows["vec_id"]), np.ldexp(values, -exponents))

    def lengths(self) -> np.ndarray:
        """Return the L2 norm of each vector."""
        return np.sqrt((self.values**2).sum(axis=1))

    def units(self) -> np.ndarray:
        """Return the vectors normalized to unit length."""
        return self.values / self.lengths()[:, None]

    def take(self, indices) -> "Vectors":
        """Select the vectors at the given indices."""
        return Vectors(self.ids[indices], self.values[indices])


def find_top_k_matches(queries: Vectors, candidates: Vectors, k: int) -> pa.RecordBatch:
    """Find each query's `k` nearest candidates, excluding its own id. Ties go to the smaller id.

    A matrix product shortlists candidates, which are then rescored pairwise so that identical
    vectors get exactly the same score regardless of their block.
    """
    candidates = _limit_duplicate_vectors(candidates, k + 1)
    unit_vectors = candidates.units()
    norms = candidates.lengths()
    top_k = min(k, len(unit_vectors))
    batch_size = max(1, _SCORES_PER_STEP // len(unit_vectors))
    results = []
    for start in range(0, len(queries.ids), batch_size):
        query_batch = queries.take(slice(start, start + batch_size))
        approx_scores = query_batch.units() @ unit_vectors.T
        approx_scores[query_batch.ids[:, None] == candidates.ids] = -np.inf
        cutoff = (
            np.maximum(np.partition(approx_scores, -top_k, axis=1)[:, [-top_k]], -2)
            - _ROUNDING_TOLERANCE
        )
        query_idx, match_idx = np.nonzero(approx_scores >= cutoff)

        dot_products = (
            query_batch.values[query_idx] * candidates.values[match_idx]
        ).sum(axis=1)
        scores = dot_products / (query_batch.lengths()[query_idx] * norms[match_idx])
        order = np.lexsort((candidates.ids[match_idx], -scores, query_idx))
        best = order[positions_in_runs(query_idx[order]) < k]
        columns = (
            query_batch.ids[query_idx[best]],
            candidates.ids[match_idx[best]],
            scores[best],
        )
        results.append(pa.record_batch(list(columns), ["query_id", "vec_id", "score"]))
    return pa.concat_batches(results)


def _limit_duplicate_vectors(vectors: Vectors, max_copies: int) -> Vectors:
    """Keep the `max_copies` smallest ids per distinct vector, since the rest lose the tie-break."""
    vector_bytes = to_binary_array(vectors.values, np.arange(len(vectors.ids) + 1))
    group_ids = vector_bytes.dictionary_encode().indices.to_numpy()
    order = np.lexsort((vectors.ids, group_ids))
    return vectors.take(order[positions_in_runs(group_ids[order]) < max_copies])
