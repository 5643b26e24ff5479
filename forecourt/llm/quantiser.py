"""Inverted file index with product-quantised residuals (IVF-PQ; Jégou, Douze and Schmid, 2011) for unit vectors."""

import math
from typing import NamedTuple

import numpy as np

SUBSPACE_DIMENSIONS = 4
CODEWORDS = 256
_ROWS_PER_CODEWORD = 24
_LLOYD_ROUNDS = 8


class Quantiser(NamedTuple):
    """IVF-PQ model with one centroid per inverted list and one residual codebook per subspace."""

    centres: np.ndarray
    codebooks: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, n_lists: int) -> "Quantiser":
        """Fit on a randomly ordered sample whose dimension is a multiple of ``SUBSPACE_DIMENSIONS``."""
        centroids = _k_means(sample.astype(np.float32), n_lists)
        codebook_sample = sample[-CODEWORDS * _ROWS_PER_CODEWORD :].astype(np.float32)
        residuals = _split_subspaces(
            codebook_sample
            - centroids[_find_nearest_centroids(codebook_sample, centroids)]
        )
        return cls(
            centroids,
            np.stack([_k_means(subvectors, CODEWORDS) for subvectors in residuals]),
        )

    def project(self, vectors: np.ndarray) -> np.ndarray:
        """Zero-pad or truncate vectors to the index dimension. Neither operation can increase a distance."""
        n_dims = self.centres.shape[1]
        return np.pad(
            vectors[:, :n_dims], [(0, 0), (0, max(n_dims - vectors.shape[1], 0))]
        ).astype(np.float32)

    def probes(
        self, vectors: np.ndarray, radius: float, min_probes: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each vector's assigned list and a mask of the lists to probe for its neighbours.

        The mask covers the ``min_probes`` nearest lists and any whose boundary with the assigned list is
        within ``radius``, so a dense cluster split across many lists is probed in full.
        """
        distances = _squared_distances(vectors, self.centres)
        list_ids = distances.argmin(axis=1)
        centroid_distances = np.sqrt(
            np.maximum(_squared_distances(self.centres[list_ids], self.centres), 1e-6)
        )
        kth = min(min_probes, len(self.centres)) - 1
        among_nearest = distances <= np.partition(distances, kth, axis=1)[:, [kth]]
        return list_ids, among_nearest | (
            distances - distances.min(axis=1, keepdims=True)
            <= 2 * radius * centroid_distances
        )

    def encode(
        self, vectors: np.ndarray, list_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the PQ codes (one byte per vector and subspace) and each vector's L2 reconstruction error."""
        residuals = _split_subspaces(vectors - self.centres[list_ids])
        codes = np.stack(
            [
                _find_nearest_centroids(subvectors, codebook)
                for subvectors, codebook in zip(residuals, self.codebooks)
            ]
        )
        errors = residuals - np.take_along_axis(
            self.codebooks, codes[:, :, None], axis=1
        )
        return np.ascontiguousarray(codes.T, np.uint8), np.sqrt(
            np.square(errors).sum(axis=(0, 2))
        )

    def distances(
        self, queries: np.ndarray, list_ids: np.ndarray, codes: np.ndarray
    ) -> np.ndarray:
        """Compute asymmetric squared distances from each encoded vector to each raw query using lookup tables.

        The tables hold the queries' inner products with centroids and codewords, so they apply to codes from any list.
        """
        unique_list_ids, inverse_idx = np.unique(list_ids, return_inverse=True)
        inner_products = (self.centres[unique_list_ids] @ queries.T)[inverse_idx]
        for subvectors, codebook, subspace_codes in zip(
            _split_subspaces(queries), self.codebooks, codes.T
        ):
            inner_products += (codebook @ subvectors.T)[subspace_codes]
        decoded = self.centres[list_ids] + self.codebooks[
            np.arange(codes.shape[1]), codes
        ].reshape(len(codes), -1)
        return (
            np.square(decoded).sum(axis=1, keepdims=True)
            + np.square(queries).sum(axis=1)
            - 2 * inner_products
        )


def _split_subspaces(vectors: np.ndarray) -> np.ndarray:
    return vectors.reshape(len(vectors), -1, SUBSPACE_DIMENSIONS).swapaxes(0, 1)


def _squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    distances = (-2 * left) @ right.T
    distances += np.square(right).sum(axis=1)
    distances += np.square(left).sum(axis=1, keepdims=True)
    return distances


def _find_nearest_centroids(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    batches = np.array_split(vectors, math.ceil(len(vectors) / 1_024))
    return np.concatenate(
        [_squared_distances(batch, centroids).argmin(axis=1) for batch in batches]
    )


def _k_means(vectors: np.ndarray, n_clusters: int) -> np.ndarray:
    centroids = vectors[:n_clusters].copy()
    for _ in range(_LLOYD_ROUNDS):
        assignments = _find_nearest_centroids(vectors, centroids)
        sizes = np.bincount(assignments, minlength=len(centroids))
        sums = np.stack(
            [np.bincount(assignments, column, len(centroids)) for column in vectors.T],
            axis=1,
        )
        centroids[sizes > 0] = sums[sizes > 0] / sizes[sizes > 0, None]
    return centroids
