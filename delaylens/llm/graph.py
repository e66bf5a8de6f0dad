"""Connected components of links held in memory by one task."""

from __future__ import annotations

import numpy as np


def local_components(size: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For rows 0 to ``size - 1`` with links ``a[i]``-``b[i]``: the smallest row each is linked to."""
    label = np.arange(size)
    while True:
        low = np.minimum(label[a], label[b])
        new = label.copy()
        np.minimum.at(new, a, low)
        np.minimum.at(new, b, low)
        new = new[new]
        if (new == label).all():
            return label
        label = new
