"""Connected components of a block of links held in memory, beside those of a whole table of links."""

from __future__ import annotations

import numpy as np

from shoplake.operators.components import connected_components, stored

__all__ = ["connected_components", "local_labels", "stored"]


def local_labels(size: int, a: np.ndarray, b: np.ndarray, labels: np.ndarray | None = None) -> np.ndarray:
    """The smallest reachable position for each of ``size`` positions linked by pairs ``a[i], b[i]``.

    ``labels`` continues from an earlier result, so links can be added in blocks.
    """
    labels = np.arange(size) if labels is None else labels
    while len(a):
        left, right = labels[a], labels[b]
        apart = left != right
        if not apart.any():
            break
        a, b, left, right = a[apart], b[apart], left[apart], right[apart]
        low = np.minimum(left, right)
        np.minimum.at(labels, np.maximum(left, right), low)
        while True:
            shorter = labels[labels]
            if (shorter == labels).all():
                break
            labels = shorter
    return labels
