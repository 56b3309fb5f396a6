"""IVF-PQ: inverted lists with product-quantised residuals (Jégou, Douze and Schmid, 2011)."""

from dataclasses import dataclass
from typing import Self

import numpy as np

_SUBSPACE_WIDTH = 4
_CODEWORDS = 64
_POINTS_PER_CENTROID = 64
_K_MEANS_ITERATIONS = 8
_ROWS_PER_BATCH = 2048
_RECALL_TRIALS = 4096
_RECALL_QUERIES = 512
_PAIRS_PER_QUERY = 8


@dataclass(frozen=True)
class Quantiser:
    """An IVF-PQ quantiser with a centroid per inverted list and a codebook per residual subspace.

    All methods expect unit vectors as the rows of a matrix.
    """

    centroids: np.ndarray
    codebooks: np.ndarray

    @classmethod
    def fit(
        cls,
        sample: np.ndarray,
        n_lists: int,
        cosine: float,
        random: np.random.Generator,
    ) -> Self:
        """Fit the centroids and codebooks with k-means for the similarity threshold ``cosine``.

        Of centroids that are within the threshold of each other, only one is kept. A dense cluster
        of near-duplicates would otherwise be split across more lists than a query probes.
        """
        sample = sample.astype(np.float32)
        centroids = _prune_centroids(_k_means(sample, n_lists, random), 2 - 2 * cosine)
        residuals = _split_into_subspaces(
            sample - centroids[_find_nearest_centroids(sample, centroids)]
        )
        return cls(
            centroids,
            np.stack(
                [_k_means(subvectors, _CODEWORDS, random) for subvectors in residuals]
            ),
        )

    def lists_by_distance(self, vectors: np.ndarray) -> np.ndarray:
        """Return all list ids for each vector, nearest first. A vector is indexed in the first."""
        return np.argsort(_distances(vectors, self.centroids), axis=1)

    def probes_for(
        self,
        sample: np.ndarray,
        cosine: float,
        recall: float,
        random: np.random.Generator,
    ) -> int:
        """Return the minimum probe count to reach ``recall`` at the threshold ``cosine``.

        The target must be met both for synthetic pairs exactly at the threshold, in random
        directions, and for real pairs in the sample. A pair is found if either vector probes the
        other's list.
        """
        if len(self.centroids) == 1 or sample.shape[1] == 1:
            return len(self.centroids)
        n_probes = 1
        for generate_pairs in (_generate_rotated_pairs, _sample_neighbour_pairs):
            left_lists, right_lists = map(
                self.lists_by_distance, generate_pairs(sample, cosine, random)
            )
            ranks = np.minimum(
                (left_lists == right_lists[:, :1]).argmax(1),
                (right_lists == left_lists[:, :1]).argmax(1),
            )
            n_probes = max(
                n_probes, 1 + int(np.quantile([0, *ranks], recall, method="higher"))
            )
        return n_probes

    def encode(
        self, vectors: np.ndarray, list_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each residual's PQ code (one byte per subspace) and quantisation error norm."""
        residuals = _split_into_subspaces(vectors - self.centroids[list_ids])
        codes = np.stack(
            [
                _find_nearest_centroids(subvectors, codebook)
                for subvectors, codebook in zip(residuals, self.codebooks)
            ]
        )
        errors = residuals - np.take_along_axis(
            self.codebooks, codes[:, :, None], axis=1
        )
        return codes.T.astype(np.uint8), np.sqrt(np.square(errors).sum(axis=(0, 2)))

    def estimates(
        self, list_id: int, codes: np.ndarray, queries: np.ndarray
    ) -> np.ndarray:
        """Estimate cosine similarities between a list's encoded vectors (rows) and exact queries.

        Uses asymmetric distance computation: codes index a per-subspace lookup table of dot
        products between codewords and queries.
        """
        similarities = np.tile(
            (queries @ self.centroids[list_id]).astype(np.float32), (len(codes), 1)
        )
        for codebook, subvectors, subspace_codes in zip(
            self.codebooks, _split_into_subspaces(queries), codes.T
        ):
            similarities += (codebook @ subvectors.T)[subspace_codes]
        return similarities


def normalise_rows(vectors: np.ndarray) -> np.ndarray:
    """L2-normalise each row. Vectors must be finite and non-zero."""
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _generate_rotated_pairs(
    sample: np.ndarray, cosine: float, random: np.random.Generator
) -> tuple:
    anchors = sample[random.integers(len(sample), size=_RECALL_TRIALS)]
    orthogonal = random.standard_normal(anchors.shape)
    orthogonal = normalise_rows(
        orthogonal - anchors * (orthogonal * anchors).sum(axis=1, keepdims=True)
    )
    return anchors, cosine * anchors + np.sqrt(1 - cosine**2) * orthogonal


def _sample_neighbour_pairs(
    sample: np.ndarray, cosine: float, random: np.random.Generator
) -> tuple:
    """Pair randomly chosen vectors with a few of their true neighbours in the sample."""
    sample_f32, pairs = sample.astype(np.float32), []
    for query_indices in np.array_split(
        random.permutation(len(sample))[:_RECALL_QUERIES], 8
    ):
        for query, is_neighbour in zip(
            query_indices, sample_f32[query_indices] @ sample_f32.T >= cosine
        ):
            is_neighbour[query] = False
            neighbours = random.permutation(np.flatnonzero(is_neighbour))[
                :_PAIRS_PER_QUERY
            ]
            pairs += [(query, neighbour) for neighbour in neighbours]
    return tuple(sample[np.array(pairs, np.intp).reshape(-1, 2).T])


def _prune_centroids(centroids: np.ndarray, min_squared_distance: float) -> np.ndarray:
    selected = centroids[:1]
    for centroid in centroids[1:]:
        if np.square(selected - centroid).sum(axis=1).min() > min_squared_distance:
            selected = np.vstack([selected, centroid])
    return selected


def _split_into_subspaces(vectors: np.ndarray) -> np.ndarray:
    padded = np.pad(
        vectors.astype(np.float32), [(0, 0), (0, -vectors.shape[1] % _SUBSPACE_WIDTH)]
    )
    return padded.reshape(len(vectors), -1, _SUBSPACE_WIDTH).swapaxes(0, 1)


def _distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return half the squared Euclidean distances, minus a per-point constant."""
    return np.square(centroids).sum(axis=1) / 2 - points @ centroids.T


def _find_nearest_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    batches = np.split(points, range(_ROWS_PER_BATCH, len(points), _ROWS_PER_BATCH))
    return np.concatenate(
        [_distances(batch, centroids).argmin(axis=1) for batch in batches]
    )


def _k_means(points: np.ndarray, k: int, random: np.random.Generator) -> np.ndarray:
    points = points[random.permutation(len(points))[: k * _POINTS_PER_CENTROID]]
    centroids = points[:k].copy()
    for _ in range(_K_MEANS_ITERATIONS):
        assignments = _find_nearest_centroids(points, centroids)
        sizes = np.bincount(assignments, minlength=len(centroids))[:, None]
        sums = np.stack(
            [np.bincount(assignments, values, len(centroids)) for values in points.T],
            axis=1,
        )
        centroids = np.where(sizes > 0, sums / np.maximum(sizes, 1), centroids).astype(
            np.float32
        )
    return centroids
