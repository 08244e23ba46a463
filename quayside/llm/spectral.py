"""Eigenvectors of a symmetric matrix by spectral divide and conquer.

The polar factor U of a shifted matrix A - s*I has the eigenvectors of A and the signs of the shifted
eigenvalues, so (U + I) / 2 projects on the space of the eigenvalues above s.  That splits the problem in
two smaller ones, which are split again until a single component is left.  Polar factors come from the
dynamically weighted Halley iteration on QR factors (QDWH), which needs no inverse and about six steps.
"""

from __future__ import annotations

import numpy as np

_EPS = float(np.finfo(np.float64).eps)


def polar_factor(a: np.ndarray) -> np.ndarray:
    """The orthogonal (here symmetric) polar factor of a symmetric matrix that isn't zero."""
    n = len(a)
    x = a / np.linalg.norm(a)
    # A lower bound of the smallest singular value; one that is too low costs a step, no accuracy.
    low = _EPS
    for _ in range(40):
        square = low * low
        d = (4 * (1 - square) / square**2) ** (1 / 3)
        first = np.sqrt(1 + d) + np.sqrt(8 - 4 * d + 8 * (2 - square) / (square * np.sqrt(1 + d))) / 2
        second = (first - 1) ** 2 / 4
        third = first + second - 1
        q, _ = np.linalg.qr(np.vstack([np.sqrt(third) * x, np.eye(n)]))
        new = second / third * x + (first - second / third) / np.sqrt(third) * (q[:n] @ q[n:].T)
        new = (new + new.T) / 2
        low = min(1.0, low * (first + second * square) / (1 + third * square))
        moved = np.linalg.norm(new - x)
        x = new
        if moved < _EPS ** (1 / 3) and abs(1 - low) < 1e-8:
            break
    return x


def _split(a: np.ndarray) -> tuple[np.ndarray, int] | None:
    """Orthonormal basis whose first columns span the eigenvalues above a shift, and their number."""
    n = len(a)
    diagonal = np.sort(np.diag(a))
    # The eigenvalues' median lies near the diagonal's; other shifts follow if one has all eigenvalues on one side.
    for shift in (np.median(diagonal), np.trace(a) / n, (diagonal[0] + diagonal[-1]) / 2):
        shifted = a - shift * np.eye(n)
        if not np.linalg.norm(shifted) > 4 * _EPS * np.linalg.norm(a):
            continue
        projector = (polar_factor(shifted) + np.eye(n)) / 2
        above = round(float(np.trace(projector)))
        if not 0 < above < n:
            continue
        # Two rounds of subspace iteration with the projector, from its largest columns.
        start = projector[:, np.argsort(-np.diag(projector), kind="stable")[:above]]
        basis = np.linalg.qr(projector @ np.linalg.qr(start)[0])[0]
        full = np.linalg.qr(np.hstack([basis, np.eye(n)]))[0]
        rotated = full.T @ a @ full
        if np.linalg.norm(rotated[above:, :above]) <= 1e-12 * np.linalg.norm(a):
            return full, above
    return None


def _rotate_pairs(a: np.ndarray) -> np.ndarray:
    """Eigenvectors of a matrix that no shift splits, its eigenvalues being all but equal, by plane rotations."""
    n, a, vectors = len(a), a.copy(), np.eye(len(a))
    for _ in range(30):
        if np.linalg.norm(a - np.diag(np.diag(a))) <= _EPS * np.linalg.norm(a):
            break
        for i in range(n - 1):
            for j in range(i + 1, n):
                if a[i, j]:
                    angle = np.arctan2(2 * a[i, j], a[i, i] - a[j, j]) / 2
                    turn = np.array([[np.cos(angle), -np.sin(angle)], [np.sin(angle), np.cos(angle)]])
                    a[:, [i, j]] = a[:, [i, j]] @ turn
                    a[[i, j]] = turn.T @ a[[i, j]]
                    vectors[:, [i, j]] = vectors[:, [i, j]] @ turn
    return vectors


def _components(a: np.ndarray) -> np.ndarray:
    if len(a) == 1:
        return np.eye(1)
    parts = _split(a) if len(a) > 2 else None
    if parts is None:
        return _rotate_pairs(a)
    basis, above = parts
    rotated = basis.T @ a @ basis
    rotated = (rotated + rotated.T) / 2
    return np.hstack([basis[:, :above] @ _components(rotated[:above, :above]), basis[:, above:] @ _components(rotated[above:, above:])])


def eigen_components(a: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues in falling order and unit eigenvectors, as columns, of a symmetric matrix."""
    a = (a + a.T) / 2
    vectors = _components(a)
    values = np.einsum("ij,ij->j", vectors, a @ vectors)
    order = np.argsort(-values, kind="stable")
    return values[order], vectors[:, order]
