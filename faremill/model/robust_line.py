"""Robust linear regression with the smooth-L1 loss, fitted from sums that are additive across partitions.

A point is an *inlier* (near) if its absolute residual is below 1, where the loss is quadratic,
and an *outlier* (far) otherwise.
"""

from collections.abc import Callable

import numpy as np

from faremill.model.network import smooth_l1

# Weights of the outliers' curvature in a step. 1 gives iteratively reweighted least squares, which always
# descends; almost 0 gives Newton's step, which is exact once the set of inliers stops changing.
DAMPINGS = np.array([1, 1 / 4, 1 / 32, 1 / 1024, 1e-9])
MAX_PASSES = 200
TOLERANCE = 1e-12

# Indices into the output of `line_sums`. A curvature is three sums, over 1, x and x * x, that fill a symmetric matrix.
_LOSS = 0
_GRADIENT = slice(1, 3)
_NEAR_CURVATURE = slice(3, 6)
_FAR_CURVATURE = slice(6, 9)
_HESSIAN_INDICES = [[0, 1], [1, 2]]

# Computes `line_sums` in one pass over the points, given group indices and each group's candidate lines.
LineSumsFn = Callable[[np.ndarray, np.ndarray], np.ndarray]


def line_sums(
    x: np.ndarray, y: np.ndarray, group_sizes: np.ndarray, lines: np.ndarray
) -> np.ndarray:
    """Sum the loss, gradient, and inlier and outlier curvature for each line.

    `lines[group, candidate]` is an (intercept, slope) pair. The points must be ordered by group,
    with `group_sizes` giving the number in each.
    """
    intercepts, slopes = np.repeat(lines.T, group_sizes, axis=2)
    residuals = intercepts + slopes * x - y
    losses, grads = smooth_l1(residuals)
    inlier_w = (np.abs(residuals) < 1).astype(float)
    outlier_w = (1 - inlier_w) / np.maximum(np.abs(residuals), 1)
    terms = (
        losses,
        grads,
        grads * x,
        inlier_w,
        inlier_w * x,
        inlier_w * x**2,
        outlier_w,
        outlier_w * x,
        outlier_w * x**2,
    )
    return np.array(
        [
            np.add.reduceat(term, np.cumsum(group_sizes) - group_sizes, axis=1)
            for term in terms
        ]
    ).T


def optimize_lines(
    compute_sums: LineSumsFn, start: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each group's minimum-loss line and its loss, starting from one initial line per group.

    Each pass tries one step per damping factor and keeps the best. Converged groups are skipped in later passes.
    """
    active = np.arange(len(start))
    lines = start.copy()
    sums = compute_sums(active, start[:, None])[:, 0]
    for _ in range(MAX_PASSES):
        current_sums = sums[active, None]
        curvature = (
            current_sums[..., _NEAR_CURVATURE]
            + DAMPINGS[:, None] * current_sums[..., _FAR_CURVATURE]
        )
        steps = (
            np.linalg.pinv(curvature[..., _HESSIAN_INDICES], hermitian=True)
            @ current_sums[..., _GRADIENT, None]
        )
        candidates = lines[active, None] - steps[..., 0]
        candidate_sums = compute_sums(active, candidates)
        best = np.arange(len(active)), candidate_sums[..., _LOSS].argmin(axis=1)
        improvement = current_sums[:, 0, _LOSS] - candidate_sums[best][:, _LOSS]
        improved = improvement > 0
        lines[active[improved]], sums[active[improved]] = (
            candidates[best][improved],
            candidate_sums[best][improved],
        )
        active = active[improvement > TOLERANCE * (1 + sums[active, _LOSS])]
        if not active.size:
            return lines, sums[:, _LOSS]
    raise ArithmeticError(
        f"The lines of {active.size} groups still gain after {MAX_PASSES} passes."
    )


def fit_lines(
    x: np.ndarray, y: np.ndarray, group_sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run `optimize_lines` on in-memory points, starting from least squares. Each group's x should be centred."""
    group_ids = np.repeat(np.arange(len(group_sizes)), group_sizes)

    def compute_sums(groups: np.ndarray, lines: np.ndarray) -> np.ndarray:
        mask = np.isin(group_ids, groups)
        return line_sums(x[mask], y[mask], group_sizes[groups], lines)

    means = np.bincount(group_ids, y) / group_sizes
    slopes = np.bincount(group_ids, x * (y - means[group_ids])) / np.bincount(
        group_ids, x * x
    )
    return optimize_lines(compute_sums, np.column_stack([means, slopes]))
