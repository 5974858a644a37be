"""Ball trees over one block of vectors, built middle-out with the anchors hierarchy (Moore, UAI 2000).

A ball of n points is partitioned among about sqrt(n) anchors, chosen by farthest-first traversal. The anchors are
merged bottom-up in pairs, smallest merged radius first, and each is then split recursively in the same way. Every ball
caches the count and sum of its points. Each level is vectorised, so there are no Python loops per ball or point.
"""

import io
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from obsync.llm.words import segment_ids, segment_positions

# Bounds are computed in floating point, so pruning an entry requires a margin of this fraction of its squared distance.
_TOLERANCE = 1e-6


@dataclass(frozen=True, eq=False)
class Forest:
    """One ball tree per vector subspace; ball ``i`` is the root for subspace ``i``.

    ``points`` are stored in leaf order, and ``origins`` holds their original indices, row * n_subspaces + subspace.
    Each ball has a ``sum``, a ``count``, a ``radius`` around its centroid, and either two ``children`` or a range of
    points beginning at ``start``.
    """

    points: np.ndarray
    origins: np.ndarray
    balls: np.ndarray

    @classmethod
    def build(cls, vectors: np.ndarray, n_subspaces: int, leaf_size: int) -> "Forest":
        """Build the trees from an integer matrix. A leaf exceeds ``leaf_size`` only if all its points are equal."""
        points = vectors.reshape(len(vectors) * n_subspaces, -1).astype(np.int64)
        origins = np.arange(len(points)).reshape(-1, n_subspaces).T.ravel().copy()
        balls = _build_leaves(
            points[origins], np.full(n_subspaces, len(vectors)), np.arange(len(points))
        )
        frontier = np.arange(n_subspaces)
        while len(
            parents := frontier[
                (balls["count"][frontier] > leaf_size) & (balls["radius"][frontier] > 0)
            ]
        ):
            positions = _expand_ranges(balls["start"][parents], balls["count"][parents])
            anchor_ids, anchor_counts = _assign_anchors(
                points[origins[positions]], balls["count"][parents]
            )
            origins[positions] = origins[
                positions[np.argsort(anchor_ids, kind="stable")]
            ]
            frontier = len(balls) + np.arange(anchor_counts.sum())
            balls = np.concatenate(
                [
                    balls,
                    _build_leaves(
                        points[origins[positions]], np.bincount(anchor_ids), positions
                    ),
                ]
            )
            for size in np.unique(anchor_counts):
                siblings = frontier[
                    np.repeat(anchor_counts == size, anchor_counts)
                ].reshape(-1, size)
                balls = _merge_bottom_up(
                    balls, siblings, parents[anchor_counts == size]
                )
        return cls(points[origins].astype(np.int32), origins.astype(np.int32), balls)

    def to_bytes(self) -> bytes:
        np.savez(buffer := io.BytesIO(), **vars(self))
        return buffer.getvalue()

    @classmethod
    def from_bytes(cls, data: bytes) -> "Forest":
        return cls(**np.load(io.BytesIO(data)))

    def totals(self, codebooks: np.ndarray) -> np.ndarray:
        """Return the sum of the points nearest to each codebook entry, followed by their count, per subspace."""
        totals = np.zeros((codebooks[..., 0].size, codebooks.shape[2] + 1), np.int64)
        for ball_ids, ball_codes, point_ids, point_codes in self.descend(codebooks):
            np.add.at(
                totals,
                ball_codes,
                np.column_stack(
                    [self.balls["sum"][ball_ids], self.balls["count"][ball_ids]]
                ),
            )
            np.add.at(
                totals,
                point_codes,
                np.column_stack([self.points[point_ids], np.ones_like(point_ids)]),
            )
        return totals.reshape(*codebooks.shape[:2], -1)

    def assign(self, codebooks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the nearest codebook entry and its squared distance for each vector and subspace."""
        codes = np.empty(len(self.points), np.int64)
        for ball_ids, ball_codes, point_ids, point_codes in self.descend(codebooks):
            codes[point_ids] = point_codes
            while len(ball_ids):
                balls = self.balls[ball_ids]
                is_leaf = balls["children"][:, 0] < 0
                counts = balls["count"][is_leaf]
                codes[_expand_ranges(balls["start"][is_leaf], counts)] = np.repeat(
                    ball_codes[is_leaf], counts
                )
                ball_ids = balls["children"][~is_leaf].ravel()
                ball_codes = np.repeat(ball_codes[~is_leaf], 2)
        n_subspaces, n_entries, subspace_dim = codebooks.shape
        errors = _squared_norms(
            self.points - codebooks.reshape(-1, subspace_dim)[codes]
        )
        input_order = np.argsort(self.origins).reshape(-1, n_subspaces)
        return codes[input_order] % n_entries, errors[input_order]

    def descend(
        self, codebooks: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
        """Yield, per level, the balls assigned whole and their codes, then individual points and their codes.

        A code is an entry's index across all codebooks. Each ball inherits its parent's candidates and prunes any whose
        bisector with the candidate nearest to the centroid does not intersect the ball. Per-point distances are
        computed only for leaves with several candidates left.
        """
        entries = codebooks.reshape(-1, codebooks.shape[2])
        # Deduplicate entries: only the first duplicate can be selected, and duplicates cannot prune each other.
        unique_ids = [
            np.sort(np.unique(codebook, axis=0, return_index=True)[1])
            for codebook in codebooks
        ]
        frontier = np.arange(len(codebooks))
        sizes = np.array(list(map(len, unique_ids)))
        candidates = (
            np.concatenate(unique_ids) + np.repeat(frontier, sizes) * codebooks.shape[1]
        )
        while len(frontier):
            balls = self.balls[frontier]
            ball_idx = segment_ids(sizes)
            coords = entries[candidates]
            distances = _squared_norms(coords - _centroids(balls)[ball_idx])
            nearest = _segment_argmin(distances, sizes)[ball_idx]
            bound = (
                2
                * balls["radius"][ball_idx]
                * np.sqrt(_squared_norms(coords - coords[nearest]))
            )
            keep_mask = distances - distances[nearest] <= bound + _TOLERANCE * (
                distances + 1
            )
            candidates = candidates[keep_mask]
            sizes = np.bincount(ball_idx[keep_mask])

            starts = np.cumsum(sizes) - sizes
            is_leaf = balls["children"][:, 0] < 0
            resolved = sizes == 1
            to_scan = (sizes > 1) & is_leaf
            to_expand = (sizes > 1) & ~is_leaf
            counts = balls["count"][to_scan]
            point_ids = _expand_ranges(balls["start"][to_scan], counts)
            n_codes = np.repeat(sizes[to_scan], counts)
            codes = candidates[
                _expand_ranges(np.repeat(starts[to_scan], counts), n_codes)
            ]
            errors = _squared_norms(
                entries[codes] - np.repeat(self.points[point_ids], n_codes, axis=0)
            )
            yield frontier[resolved], candidates[starts[resolved]], point_ids, codes[
                _segment_argmin(errors, n_codes)
            ]

            frontier = balls["children"][to_expand].ravel()
            sizes = np.repeat(sizes[to_expand], 2)
            candidates = candidates[
                _expand_ranges(np.repeat(starts[to_expand], 2), sizes)
            ]


def _assign_anchors(
    points: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each point's anchor id, numbered across all segments, and the number of anchors per segment."""
    segments = segment_ids(counts)
    target_counts = np.ceil(np.sqrt(counts)).astype(np.int64)
    pivots = np.zeros((len(counts), target_counts.max(), points.shape[1]), np.int64)
    pivots[:, 0] = points[np.cumsum(counts) - counts]
    anchor_ids = segments * pivots.shape[1]
    distances = _squared_norms(points - pivots[segments, 0])
    for i in range(1, pivots.shape[1]):
        pivots[:, i] = points[_segment_argmin(-distances, counts)]
        # Triangle inequality: skip points within half the distance from their anchor to the new one.
        bounds = _squared_norms(pivots - pivots[:, i, None]) // 4
        bounds[target_counts <= i] = np.iinfo(np.int64).max
        to_check = np.flatnonzero(distances > bounds.take(anchor_ids))
        new_distances = _squared_norms(
            points.take(to_check, axis=0)
            - pivots[:, i].take(segments[to_check], axis=0)
        )
        is_nearer = new_distances < distances[to_check]
        moved = to_check[is_nearer]
        anchor_ids[moved], distances[moved] = (
            segments[moved] * pivots.shape[1] + i,
            new_distances[is_nearer],
        )
    is_used = np.bincount(anchor_ids, minlength=pivots[..., 0].size) > 0
    return (np.cumsum(is_used) - 1)[anchor_ids], is_used.reshape(len(counts), -1).sum(
        axis=1
    )


def _merge_bottom_up(
    balls: np.ndarray, siblings: np.ndarray, parents: np.ndarray
) -> np.ndarray:
    """Merge each row of ``siblings`` into its parent's two children, and return ``balls`` plus the new balls."""
    rows = np.arange(len(siblings))
    size = siblings.shape[1]
    roots = balls[siblings]
    removed = np.zeros(siblings.shape, bool)
    added = []
    radii = _merged_radius(roots[:, :, None], roots[:, None]) + np.diag(
        np.full(size, np.inf)
    )
    for _ in range(size - 2):
        a, b = np.divmod(radii.reshape(len(rows), -1).argmin(axis=1), size)
        merged, other = roots[rows, a], roots[rows, b]
        merged["sum"] += other["sum"]
        merged["count"] += other["count"]
        merged["radius"] = radii[rows, a, b]
        merged["children"] = np.column_stack([siblings[rows, a], siblings[rows, b]])
        roots[rows, a], siblings[rows, a], removed[rows, b] = (
            merged,
            len(balls) + len(added) * len(rows) + rows,
            True,
        )
        added.append(merged)
        radii[rows, a] = radii[rows, :, a] = np.where(
            removed, np.inf, _merged_radius(merged[:, None], roots)
        )
        radii[rows, b] = radii[rows, :, b] = radii[rows, a, a] = np.inf
    balls["children"][parents] = siblings[~removed].reshape(-1, 2)
    return np.concatenate([balls, *added])


def _build_leaves(
    points: np.ndarray, counts: np.ndarray, positions: np.ndarray
) -> np.ndarray:
    """Build one leaf per segment of points. ``positions`` are the points' indices in the forest."""
    stat_fields = [("sum", "i8", (points.shape[1],)), ("count", "i4"), ("radius", "f8")]
    balls = np.zeros(
        len(counts), [*stat_fields, ("children", "i4", (2,)), ("start", "i4")]
    )
    starts = np.cumsum(counts) - counts
    balls["sum"], balls["count"] = np.add.reduceat(points, starts), counts
    balls["radius"] = np.sqrt(
        np.maximum.reduceat(
            _squared_norms(points - np.repeat(_centroids(balls), counts, axis=0)),
            starts,
        )
    )
    balls["children"], balls["start"] = -1, positions[starts]
    return balls


def _merged_radius(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Return the radius around the combined centroid that encloses both balls."""
    shift_per_point = np.sqrt(_squared_norms(_centroids(a) - _centroids(b))) / (
        a["count"] + b["count"]
    )
    return np.maximum(
        a["radius"] + shift_per_point * b["count"],
        b["radius"] + shift_per_point * a["count"],
    )


def _centroids(balls: np.ndarray) -> np.ndarray:
    return balls["sum"] / balls["count"][..., None]


def _squared_norms(differences: np.ndarray) -> np.ndarray:
    return np.einsum("...i,...i->...", differences, differences)


def _expand_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    return np.repeat(starts, counts) + segment_positions(counts)


def _segment_argmin(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Return the index in ``values`` of each segment's first minimum."""
    starts = np.cumsum(counts) - counts
    min_indices = np.flatnonzero(
        values == np.repeat(np.minimum.reduceat(values, starts), counts)
    )
    return min_indices[np.searchsorted(min_indices, starts)]
