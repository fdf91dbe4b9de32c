"""IVF-PQ: a coarse quantiser with product-quantised residuals (Jégou, Douze and Schmid, 2011)."""

from dataclasses import dataclass

import numpy as np

_CODEBOOK_SIZE = 256
_CODEBOOK_SAMPLE_SIZE = 16 * _CODEBOOK_SIZE
_K_MEANS_ITERATIONS = 8
_MAX_CELLS_PER_BATCH = 1 << 21


@dataclass(frozen=True)
class ProductQuantiser:
    """``centroids`` has a row per inverted list; ``codebooks`` is indexed by subspace, codeword and component."""

    centroids: np.ndarray
    codebooks: np.ndarray

    @classmethod
    def fit(
        cls, sample: np.ndarray, lists: int, subspace_width: int
    ) -> "ProductQuantiser":
        sample = sample.astype(np.float32)
        centroids = _k_means(sample, lists)
        # Train the codebooks on the last rows: the first rows seed the centroids, so their residuals are biased low.
        codebook_sample = sample[-_CODEBOOK_SAMPLE_SIZE:]
        residuals = _split_into_subspaces(
            codebook_sample
            - centroids[_find_nearest_centroids(codebook_sample, centroids, 1)[:, 0]],
            subspace_width,
        )
        return cls(
            centroids,
            np.stack(
                [_k_means(subvectors, _CODEBOOK_SIZE) for subvectors in residuals]
            ),
        )

    def nearest_lists(self, vectors: np.ndarray, k: int) -> np.ndarray:
        """Return each vector's ``k`` nearest inverted lists, nearest first, or all lists if there are fewer."""
        return _find_nearest_centroids(
            vectors.astype(np.float32), self.centroids, min(k, len(self.centroids))
        )

    def encode(
        self, vectors: np.ndarray, lists: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode each vector's residual from its list centroid as one byte per subspace.

        Returns the codes and the L2 reconstruction errors.
        """
        residuals = self._parts(vectors.astype(np.float32) - self.centroids[lists])
        codes = np.column_stack(
            [
                _find_nearest_centroids(subvectors, codebook, 1)
                for subvectors, codebook in zip(residuals, self.codebooks)
            ]
        )
        return codes.astype(np.uint8), np.sqrt(
            np.square(residuals - self._codewords(codes)).sum(axis=(0, 2))
        )

    def squared_distances(
        self, codes: np.ndarray, lists: np.ndarray | int, queries: np.ndarray
    ) -> np.ndarray:
        """Compute asymmetric squared distances from encoded vectors in ``lists`` (rows) to exact queries (columns).

        A query's dot product with an encoded vector is a sum of lookup table entries: one from the centroid table
        and one from each subspace's codeword table. The lookup tables are shared across all inverted lists.
        """
        queries = queries.astype(np.float32)
        lists = np.broadcast_to(lists, len(codes))
        unique_lists, inverse_indices = np.unique(lists, return_inverse=True)
        dot_products = (self.centroids[unique_lists] @ queries.T)[inverse_indices]
        for subvectors, codebook, subspace_codes in zip(
            self._parts(queries), self.codebooks, codes.T
        ):
            dot_products += (codebook @ subvectors.T)[subspace_codes]
        squared_norms = np.square(
            self._parts(self.centroids[lists]) + self._codewords(codes)
        ).sum(axis=(0, 2))
        return (
            squared_norms[:, None] - 2 * dot_products + np.square(queries).sum(axis=1)
        )

    def _parts(self, vectors: np.ndarray) -> np.ndarray:
        return _split_into_subspaces(vectors, self.codebooks.shape[2])

    def _codewords(self, codes: np.ndarray) -> np.ndarray:
        return self.codebooks[np.arange(len(self.codebooks))[:, None], codes.T]


def _split_into_subspaces(vectors: np.ndarray, width: int) -> np.ndarray:
    """Split vectors into an array of shape (subspaces, vectors, width), zero-padding the last subspace."""
    padded = np.pad(vectors, ((0, 0), (0, -vectors.shape[1] % width)))
    return np.ascontiguousarray(
        padded.reshape(len(vectors), -1, width).transpose(1, 0, 2)
    )


def _find_nearest_centroids(
    points: np.ndarray, centroids: np.ndarray, k: int
) -> np.ndarray:
    half_squared_norms = np.square(centroids).sum(axis=1) / 2
    batch_size = max(_MAX_CELLS_PER_BATCH // len(centroids), 1)
    nearest = np.empty((len(points), k), np.int32)
    for start in range(0, len(points), batch_size):
        distance_scores = (
            half_squared_norms - points[start : start + batch_size] @ centroids.T
        )
        top_k = (
            distance_scores.argpartition(k - 1)[:, :k]
            if k > 1
            else distance_scores.argmin(1, keepdims=True)
        )
        order = np.take_along_axis(distance_scores, top_k, axis=1).argsort(
            kind="stable"
        )
        nearest[start : start + batch_size] = np.take_along_axis(top_k, order, axis=1)
    return nearest


def _k_means(points: np.ndarray, n_clusters: int) -> np.ndarray:
    """Run Lloyd's algorithm, seeded with the first ``n_clusters`` points. Assumes ``points`` is in random order."""
    centroids = points[:n_clusters].copy()
    for _ in range(_K_MEANS_ITERATIONS):
        assignments = _find_nearest_centroids(points, centroids, 1)[:, 0]
        sizes = np.bincount(assignments, minlength=len(centroids))
        sums = np.column_stack(
            [
                np.bincount(assignments, component, len(centroids))
                for component in points.T
            ]
        )
        centroids[sizes > 0] = sums[sizes > 0] / sizes[sizes > 0, None]
    return centroids
