"""Find near-duplicate embeddings by exact cosine similarity, using `cover_tree` dual traversal.

Spark handles the top level of the tree. Vectors are deduplicated and assigned to the Voronoi cell
of their nearest pivot, their home cell. Each is also replicated to higher-numbered cells whose
covering ball and boundary are both within the search radius. Cells of any size are split into
blocks, and each task traverses the trees of one tile (a pair of blocks). Pivots only affect
partitioning: every pair is found regardless of which are chosen.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallydesk.llm.cover_tree import (
    TOLERANCE,
    CoverTree,
    cosine_to_euclidean,
    find_close_pairs,
)
from tallydesk.llm.groups import union_edges, explode_tiles
from tallydesk.operators.components import connected_components
from tallydesk.operators.joins import join_key_summary, null_safe_join
from tallydesk.sources.workspace import materialize

_ROUTING_BATCH_SIZE = 256


@dataclass(frozen=True)
class PartitionConfig:
    """Partitioning settings, which never affect results.

    About one in ``cell_size`` vectors is sampled as a pivot, capped at ``max_pivots`` because
    pivots are broadcast. Each task holds two blocks of about ``block_size`` vectors.
    """

    cell_size: int = 4096
    max_pivots: int = 4096
    block_size: int = 4096


def cluster_near_duplicates(
    embeddings_df: DataFrame,
    min_cosine: float = 0.98,
    config: PartitionConfig = PartitionConfig(),
) -> DataFrame:
    """Cluster embeddings, returning ``vec_id``, ``n_links``, ``component_id`` and ``kept`` per row.

    The input must have ``vec_id``, ``embedding`` and ``label``; other columns are ignored. Vectors
    with the same label and dimension are linked if their double-precision cosine similarity is at
    least ``min_cosine``. ``component_id`` is the smallest id in the connected component, and that
    row is marked ``kept``. Rows are never linked if the label is null, or if the vector is null,
    empty, zero or has a null or non-finite element. Duplicate rows link to each other. Tasks emit
    counts and spanning forests, so large clusters are never materialized as pairs.
    """
    distinct_df = _deduplicate_vectors(embeddings_df)
    tile_links_df = materialize(
        _assign_tiles(distinct_df, min_cosine, config)
        .groupBy("space", "cell", "low", "high")
        .applyInArrow(
            lambda tile: _link_tile(tile, min_cosine),
            "node string, links long, root string",
        )
    )
    roots_df = connected_components(tile_links_df.select("node", "root"))
    link_counts_df = tile_links_df.groupBy("node").agg(F.sum("links").alias("links"))
    nodes_df = distinct_df.select(
        "node", "first_id", "copies", F.col("copies").alias("_rows")
    )
    nodes_df = nodes_df.join(link_counts_df, "node", "left").join(
        roots_df, "node", "left"
    )
    nodes_df = nodes_df.withColumn("root", F.coalesce("root", "node"))
    components_df = nodes_df.groupBy("root").agg(
        F.min("first_id").alias("component_id")
    )

    valid_df = embeddings_df.filter(_is_valid_embedding()).select(
        "vec_id", _node_id().alias("node")
    )
    n_links = F.coalesce("links", F.lit(0)) + F.col("copies") - 1
    clustered_df = join_key_summary(
        valid_df, null_safe_join(nodes_df, components_df, ["root"]), ["node"]
    )
    invalid_df = embeddings_df.filter(~_is_valid_embedding()).select(
        "vec_id", F.lit(0), "vec_id"
    )
    result_df = clustered_df.select(
        "vec_id", n_links.alias("n_links"), "component_id"
    ).union(invalid_df)
    return result_df.withColumn(
        "kept", F.col("vec_id").eqNullSafe(F.col("component_id"))
    )


def find_similar_pairs(
    embeddings_df: DataFrame,
    min_cosine: float = 0.98,
    config: PartitionConfig = PartitionConfig(),
) -> DataFrame:
    """Return each `cluster_near_duplicates` link once, as ``one``, ``other`` and ``cosine``.

    Identical vectors are represented by their smallest id.
    """

    def build_pair_table(tile: pa.Table) -> pa.Table:
        left, right, cosines = map(
            np.concatenate, zip(*_find_tile_pairs(tile, min_cosine))
        )
        ids = tile["first_id"]
        return pa.table(
            {"one": ids.take(left), "other": ids.take(right), "cosine": cosines}
        )

    tiles_df = _assign_tiles(_deduplicate_vectors(embeddings_df), min_cosine, config)
    id_type = dict(embeddings_df.dtypes)["vec_id"]
    schema = f"one {id_type}, other {id_type}, cosine double"
    return tiles_df.groupBy("space", "cell", "low", "high").applyInArrow(
        build_pair_table, schema
    )


def _is_valid_embedding() -> Column:
    is_finite = F.forall("embedding", lambda value: F.abs(value) < float("inf"))
    is_nonzero = F.exists("embedding", lambda value: value != 0)
    return F.coalesce(F.col("label").isNotNull() & is_finite & is_nonzero, F.lit(False))


def _node_id() -> Column:
    """Return a 128-bit hash shared by identical vectors with the same label."""
    hashes = (F.xxhash64(F.lit(salt), "label", "embedding") for salt in range(2))
    return F.concat_ws("-", *map(F.hex, hashes))


def _deduplicate_vectors(embeddings_df: DataFrame) -> DataFrame:
    space = F.concat_ws("/", F.col("label").cast("string"), F.size("embedding"))
    return materialize(
        embeddings_df.filter(_is_valid_embedding())
        .groupBy(_node_id().alias("node"), space.alias("space"), "embedding")
        .agg(F.min("vec_id").alias("first_id"), F.count("*").alias("copies"))
    )


def _assign_tiles(
    distinct_df: DataFrame, min_cosine: float, config: PartitionConfig
) -> DataFrame:
    """Return one row per vector for each block pair (``low``, ``high``) it belongs to."""
    if not -1 <= min_cosine <= 1:
        raise ValueError("min_cosine must lie between -1 and 1")
    sc = distinct_df.sparkSession.sparkContext
    sampled_df = distinct_df.filter(
        F.pmod(F.xxhash64("node"), F.lit(config.cell_size)) == 0
    )
    pivot_table = sampled_df.orderBy("node").limit(config.max_pivots).toArrow()
    pivots = sc.broadcast(
        {space: points for space, _, points in _group_by_space(pivot_table)}
    )

    distances_df = distinct_df.mapInArrow(
        partial(_compute_nearest_pivot_distances, pivots=pivots),
        "space string, cell long, distance double",
    )
    radii = {
        space: np.full(len(points), -np.inf) for space, points in pivots.value.items()
    }
    for space, cell, radius in (
        distances_df.groupBy("space", "cell").max("distance").collect()
    ):
        radii[space][cell] = radius

    route = partial(
        _route_to_cells,
        pivots=pivots,
        radii=radii,
        reach=cosine_to_euclidean(min_cosine) + TOLERANCE,
    )
    schema = distinct_df.withColumns(
        {"cell": F.lit(0).cast("long"), "home": F.lit(True)}
    ).schema
    routed_df = materialize(distinct_df.mapInArrow(route, schema))
    home_count = F.count_if(F.col("home"))
    replica_count = F.count_if(~F.col("home"))
    cells_df = routed_df.groupBy("space", "cell").agg(
        F.ceil(home_count / config.block_size).alias("home_blocks"),
        F.ceil(replica_count / config.block_size).alias("visiting_blocks"),
        F.count("*").alias("_rows"),
    )
    # Home blocks are numbered first and pair with all blocks; replica blocks pair only with them.
    is_home = F.col("home")
    home_blocks = F.col("home_blocks")
    replica_blocks = F.col("visiting_blocks")
    row_hash = F.xxhash64("node", "cell")
    block = F.when(is_home, F.pmod(row_hash, home_blocks)).otherwise(
        home_blocks + F.pmod(row_hash, replica_blocks)
    )
    num_paired_blocks = F.when(is_home, home_blocks + replica_blocks).otherwise(
        home_blocks
    )
    return (
        join_key_summary(routed_df, cells_df.filter(home_blocks > 0), ["space", "cell"])
        .withColumn("block", block)
        .withColumn("tile", explode_tiles(F.col("block"), num_paired_blocks))
        .select(*distinct_df.columns, "cell", "block", "tile.*")
    )


def _to_unit_vectors(table: pa.Table) -> np.ndarray:
    values = table["embedding"].combine_chunks().flatten().to_numpy()
    points = values.astype(np.float64).reshape(len(table), -1)
    points /= np.abs(points).max(axis=1, keepdims=True)
    return points / np.linalg.norm(points, axis=1, keepdims=True)


def _group_by_space(table: pa.Table) -> Iterator[tuple[str, pa.Table, np.ndarray]]:
    """Yield each space (label and dimension) with its rows and unit vectors."""
    table, offset = table.sort_by("space"), 0
    for group in table["space"].value_counts().to_pylist():
        group_rows = table.slice(offset, group["counts"])
        offset += len(group_rows)
        yield group["values"], group_rows, _to_unit_vectors(group_rows)


def _compute_pivot_cosines(
    batches: Iterator[pa.RecordBatch], pivots: dict[str, np.ndarray]
) -> Iterator[tuple[str, pa.Table, np.ndarray | None]]:
    """Yield row chunks with their cosines to their space's pivots, or None if it has no pivots."""
    for batch in batches:
        for space, rows, points in _group_by_space(pa.Table.from_batches([batch])):
            for offset in range(0, len(rows), _ROUTING_BATCH_SIZE):
                chunk = slice(offset, offset + _ROUTING_BATCH_SIZE)
                yield space, rows[chunk], (
                    points[chunk] @ pivots[space].T if space in pivots else None
                )


def _compute_nearest_pivot_distances(
    batches: Iterator[pa.RecordBatch], pivots: Broadcast
) -> Iterator[pa.RecordBatch]:
    """Yield each vector's distance to its nearest pivot, including ties within rounding error."""
    for space, _, cosines in _compute_pivot_cosines(batches, pivots.value):
        if cosines is not None:
            rows, cells = np.nonzero(
                cosines >= cosines.max(axis=1, keepdims=True) - TOLERANCE**2
            )
            distances = cosine_to_euclidean(cosines[rows, cells])
            yield pa.record_batch(
                {
                    "space": pa.repeat(space, len(rows)),
                    "cell": cells,
                    "distance": distances,
                }
            )


def _route_to_cells(
    batches: Iterator[pa.RecordBatch],
    pivots: Broadcast,
    radii: dict[str, np.ndarray],
    reach: float,
) -> Iterator[pa.RecordBatch]:
    """Route each vector to its home cell and any higher-numbered cell that may hold a neighbour."""
    for space, rows, cosines in _compute_pivot_cosines(batches, pivots.value):
        home_cells = np.zeros(len(rows), np.int64)
        route_mask = np.ones((len(rows), 1), bool)
        if cosines is not None:
            centers = pivots.value[space]
            home_cells = cosines.argmax(axis=1)
            margin = cosines.max(axis=1, keepdims=True) - cosines
            near_boundary = margin <= reach * (
                cosine_to_euclidean(centers[home_cells] @ centers.T) + TOLERANCE
            )
            near_ball = cosine_to_euclidean(cosines) <= radii[space] + reach
            route_mask = (
                near_boundary
                & near_ball
                & (np.arange(len(centers)) > home_cells[:, None])
            )
            route_mask[np.arange(len(rows)), home_cells] = True
        row_indices, cells = np.nonzero(route_mask)
        for offset in range(0, len(row_indices), 16 * _ROUTING_BATCH_SIZE):
            chunk = slice(offset, offset + 16 * _ROUTING_BATCH_SIZE)
            routed = rows.take(row_indices[chunk]).append_column("cell", [cells[chunk]])
            is_home = cells[chunk] == home_cells[row_indices[chunk]]
            yield from routed.append_column("home", [is_home]).to_batches()


def _find_tile_pairs(
    tile: pa.Table, min_cosine: float
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield similar row pairs across a tile's two blocks, or within a single-block tile."""
    points = _to_unit_vectors(tile)
    blocks = tile["block"].to_numpy()
    low, high = (
        np.flatnonzero(blocks == tile[side][0].as_py()) for side in ("low", "high")
    )
    if not (len(low) and len(high)):
        yield low[:0], high[:0], np.zeros(0)
        return
    is_self_join = low[0] == high[0]
    left_tree = CoverTree(points[low])
    right_tree = left_tree if is_self_join else CoverTree(points[high])
    for left, right, cosines in find_close_pairs(left_tree, right_tree, min_cosine):
        unique_pairs = left < right if is_self_join else slice(None)
        yield low[left[unique_pairs]], high[right[unique_pairs]], cosines[unique_pairs]


def _link_tile(tile: pa.Table, min_cosine: float) -> pa.Table:
    """Return each linked vector in a tile with its linked row count and local component root."""
    tile = tile.sort_by("node")
    copy_counts = tile["copies"].to_numpy()
    link_counts = np.zeros(len(tile), np.int64)
    roots = np.arange(len(tile))
    for left, right, _ in _find_tile_pairs(tile, min_cosine):
        np.add.at(link_counts, left, copy_counts[right])
        np.add.at(link_counts, right, copy_counts[left])
        roots = union_edges(roots, left, right)
    nodes = tile["node"]
    return pa.table(
        {"node": nodes, "links": link_counts, "root": nodes.take(roots)}
    ).filter(link_counts > 0)
