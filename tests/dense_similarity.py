"""Dense brute-force versions of the similarity views, for comparison on small inputs."""

from __future__ import annotations

import numpy as np

WEIGHTS = [0.75, 0.3, 0.8, 0.15]


def score(a, b):
    total = 0.0
    for i, w in enumerate(WEIGHTS):
        same = a[i] == b[i] and (i < 3 or a[i] is not None)
        total += w if same else 0.0
    return total


def matrix(rows):
    """rows: list of (line_no, ip, size, endpoint, clock) sorted by line_no -> (ids, N x (N-1) matrix)."""
    keys = [r[1:] for r in rows]
    ids = [r[0] for r in rows]
    m = np.array([[score(keys[i], keys[j]) for j in range(1, len(rows))] for i in range(len(rows))])
    return ids, m


def first_distinct(rows, k):
    seen, out = [], []
    for i, r in enumerate(rows):
        if r[1:] not in seen:
            seen.append(r[1:])
            out.append(i)
        if len(out) == k:
            break
    return out


def lloyd(x, seeds, max_iter=20, decimals=6):
    centers = x[seeds].copy()
    assign = None
    for _ in range(max_iter):
        d = ((x[:, None, :] - centers[None, :, :]) ** 2).sum(axis=2)
        new = np.argmin(np.round(d, decimals), axis=1)
        moved = assign is None or (new != assign).any()
        assign = new
        for c in range(len(seeds)):
            if (assign == c).any():
                centers[c] = x[assign == c].mean(axis=0)
        if not moved:
            break
    d = ((x - centers[assign]) ** 2).sum(axis=1)
    return assign, centers, d
