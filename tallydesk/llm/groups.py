"""Pairwise comparison within large groups, without loading a group or its pairs into one task."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F


def explode_tiles(block: Column, num_blocks: Column) -> Column:
    """Explode into ``(low, high)`` tiles pairing ``block`` with each block below ``num_blocks``."""
    return F.explode(
        F.transform(
            F.sequence(F.lit(0), num_blocks - 1),
            lambda other: F.struct(
                F.least(block, other).alias("low"),
                F.greatest(block, other).alias("high"),
            ),
        )
    )


def union_edges(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Add edges to a union-find forest where ``roots[i]`` is the smallest node connected to ``i``.

    Tasks emit this forest instead of the full edge list, since it preserves connectivity with at
    most one edge per node.
    """
    while (unmerged := roots[left] != roots[right]).any():
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(compressed := roots[roots], roots):
            roots = compressed
    return roots
