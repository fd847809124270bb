"""Brute-force versions of the spatial operators used by the tests.

Plain NumPy/Python over small inputs: every pair is examined directly, so
they are slow but obviously right.
"""

from __future__ import annotations

import math

import numpy as np


def neighbors_within(x: np.ndarray, y: np.ndarray, eps: float) -> list[np.ndarray]:
    """Indices within eps of each point (itself included), d² <= eps²."""
    order = np.argsort(x, kind="stable")
    xs = x[order]
    out = []
    for i in range(len(x)):
        lo = np.searchsorted(xs, x[i] - eps, "left")
        hi = np.searchsorted(xs, x[i] + eps, "right")
        cand = order[lo:hi]
        d2 = (x[cand] - x[i]) ** 2 + (y[cand] - y[i]) ** 2
        out.append(cand[d2 <= eps * eps])
    return out


def dbscan(x, y, key, eps: float, min_samples: int) -> np.ndarray:
    """Labels with clusters numbered by their first core point in ``key`` order,
    border points to the lowest-numbered reachable cluster."""
    x = np.asarray(x, dtype=np.float64)
    y = np.asarray(y, dtype=np.float64)
    nb = neighbors_within(x, y, eps)
    core = np.array([len(n) >= min_samples for n in nb])
    parent = list(range(len(x)))

    def find(v):
        while parent[v] != v:
            parent[v] = parent[parent[v]]
            v = parent[v]
        return v

    for i in np.flatnonzero(core):
        for j in nb[i]:
            if core[j]:
                a, b = find(i), find(j)
                if a != b:
                    parent[max(a, b)] = min(a, b)
    roots = {}
    for i in sorted(np.flatnonzero(core), key=lambda k: key[k]):
        r = find(i)
        if r not in roots:
            roots[r] = len(roots)
    labels = np.full(len(x), -1, dtype=np.int64)
    for i in np.flatnonzero(core):
        labels[i] = roots[find(i)]
    for i in np.flatnonzero(~core):
        cl = [labels[j] for j in nb[i] if core[j]]
        if cl:
            labels[i] = min(cl)
    return labels


def kde(qx, qy, px, py, h: float) -> np.ndarray:
    qx = np.asarray(qx, dtype=np.float64)
    qy = np.asarray(qy, dtype=np.float64)
    px = np.asarray(px, dtype=np.float64)
    py = np.asarray(py, dtype=np.float64)
    out = np.empty(len(qx))
    for k in range(0, len(qx), 256):
        d2 = (qx[k:k + 256, None] - px[None, :]) ** 2 + (qy[k:k + 256, None] - py[None, :]) ** 2
        out[k:k + 256] = np.exp(-d2 / (2 * h * h)).sum(axis=1)
    return out / (len(px) * 2 * math.pi * h * h)


def silhouette(x, y, labels, variant: str = "standard") -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per-point a, b, s for clustered points (labels >= 0), exact."""
    x = np.asarray(x, dtype=np.float64)
    y = np.asarray(y, dtype=np.float64)
    labels = np.asarray(labels)
    m = labels >= 0
    x, y, labels = x[m], y[m], labels[m]
    cl = np.unique(labels)
    a = np.zeros(len(x))
    b = np.zeros(len(x))
    s = np.zeros(len(x))
    for i in range(len(x)):
        d = np.sqrt((x - x[i]) ** 2 + (y - y[i]) ** 2)
        own = labels == labels[i]
        if variant == "standard":
            n_own = own.sum()
            a[i] = d[own].sum() / (n_own - 1) if n_own > 1 else 0.0
        else:
            pos = own & (d > 0)
            a[i] = d[pos].mean() if pos.any() else 0.0
        others = [d[labels == c].mean() for c in cl if c != labels[i]]
        b[i] = min(others) if others else 0.0
        mx = max(a[i], b[i])
        s[i] = (b[i] - a[i]) / mx if mx > 0 else 0.0
        if variant == "standard" and own.sum() == 1:
            s[i] = 0.0
    return a, b, s
