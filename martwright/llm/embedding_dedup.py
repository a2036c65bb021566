"""Near-duplicate vector detection using multi-pass sorted random-projection LSH (Charikar, 2002).

Each pass concatenates the signs of random projections into a hash and sorts the vectors of a group by it. A vector
is then compared, by exact cosine similarity, with a bounded window of its neighbours in that order. If a *bucket*
(the vectors sharing a hash prefix) exceeds the window, the rest of it is compared too, tile by tile, so dense buckets
do not reduce recall. The prefix length grows with the logarithm of the largest group's size, and the number of passes
is chosen to reach the target recall at the threshold.

Large groups of duplicates stay cheap:

* Identical vectors are collapsed into one weighted point.
* Vectors within half the threshold angle of a common centroid are all linked, by the triangle inequality. Such a
  *clique* is counted without comparing its members with each other.
* A pair that shares a prefix is counted locally in its task, in the first pass in which it collides. Only pairs
  found by the window alone are shuffled, to deduplicate them across passes.
"""

import math
from dataclasses import dataclass
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.llm.arrays import list_array_from_offsets, get_lengths
from martwright.llm.batches import with_computed_columns
from martwright.llm.linking import find_connected_components, reduce_to_star_edges
from martwright.operators.joins import lookup, prepare_for_skew_join, union_all
from martwright.operators.numbering import add_row_numbers
from martwright.storage.scratch import materialize

SIMILARITY_THRESHOLD = 0.93
WINDOW_SIZE = 64
TARGET_RECALL = 0.999
TILE_SIZE = 1024
MAX_CLIQUE_CENTROIDS = 64
"""Vectors outside every clique are compared as usual, so this limit does not affect the result."""

_HASH_BITS = 31
_MIN_PREFIX_BITS = 4
_CELL_BITS = 24
_NO_CLIQUE = -1
_PASSES_PER_JOB = 16
_COMPONENTS_PER_BATCH = 1 << 18
_MATCHES_SCHEMA = "node long, other long, count long, other_count long"


def group_similar_vectors(
    vectors: DataFrame,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str | None = None,
    threshold: float = SIMILARITY_THRESHOLD,
    window: int = WINDOW_SIZE,
    recall: float = TARGET_RECALL,
    tile_size: int = TILE_SIZE,
    seed: int = 0,
) -> DataFrame:
    """Link vectors with the same dimension and label whose float64 cosine similarity is at least ``threshold``.

    Pairs below the threshold are never linked. A pair exactly at it is found with probability at least ``recall``,
    and closer pairs with higher probability. Returns one row per input row: its id, ``n_links`` (other rows linked
    directly), ``component_id`` (the smallest id in its connected component) and ``kept`` (whether that is its own id).

    Vectors that are null, empty or zero, contain a null or non-finite element, or have a null label are never linked.
    Duplicate rows link with each other. A component's id is null only if all its ids are null. Other columns
    are ignored, and an empty input gives an empty result.
    """
    if not (0 < threshold < 1 and 0 < recall < 1):
        raise ValueError("threshold and recall must lie between 0 and 1")
    prepared_df = _prepare_vectors(vectors, id_column, vector_column, label_column)
    by_vector = prepared_df.filter("group IS NOT NULL").groupBy(
        "group", "digest", "vector"
    )
    points = by_vector.agg(F.min("id").alias("first"), F.count("*").alias("weight"))
    points = materialize(
        points.withColumn("node", F.monotonically_increasing_id()), "points"
    )

    max_group_size = points.groupBy("group").count().agg(F.max("count")).first()[0] or 1
    search = _Search.planned(max_group_size, threshold, window, recall, seed)
    signed = _with_lsh_signatures(points, search, _find_centroids(points, window, seed))
    tiles = _tiles(signed, search, tile_size)
    findings = union_all(
        [
            _find_matches(tiles, signed, search, pass_ids)
            for pass_ids in batched(range(search.passes), _PASSES_PER_JOB)
        ]
    )

    summary_df = points.select("group", "digest", "node").join(
        _summarise_matches(signed, findings), "node"
    )
    component_id = F.coalesce("smallest", "id")
    return lookup(prepared_df, summary_df, ["group", "digest"]).select(
        F.col("id").alias(id_column),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        F.col("id").eqNullSafe(component_id).alias("kept"),
    )


@dataclass(frozen=True)
class _Search:
    threshold: float
    window: int
    prefix_bits: int
    passes: int
    seed: int

    @classmethod
    def planned(
        cls, group_size: int, threshold: float, window: int, recall: float, seed: int
    ) -> "_Search":
        """Choose a prefix length giving about ``window`` random vectors per bucket, and enough passes for ``recall``."""
        bits = min(
            max(math.ceil(math.log2(group_size / window)), _MIN_PREFIX_BITS), _HASH_BITS
        )
        collision_prob = (1 - math.acos(threshold) / math.pi) ** bits
        return cls(
            threshold,
            window,
            bits,
            math.ceil(math.log1p(-recall) / math.log1p(-collision_prob)),
            seed,
        )


def _prepare_vectors(
    vectors: DataFrame, id_column: str, vector_column: str, label_column: str | None
) -> DataFrame:
    """Select each row's ``id`` and, if valid, its ``vector``, 128-bit ``digest`` and blocking key ``group``."""
    vector = F.col(vector_column)
    label = F.col(label_column).cast("string") if label_column else F.lit("")
    is_valid = (
        F.forall(vector, lambda x: F.abs(x) < math.inf)
        & F.exists(vector, lambda x: x != 0)
        & F.isnotnull(label)
    )
    group = F.concat(F.size(vector).cast("string"), F.lit(":"), label)
    digest = F.struct(F.xxhash64(vector), F.xxhash64(F.lit(1), vector))
    fields = F.when(
        is_valid,
        F.struct(group.alias("group"), digest.alias("digest"), vector.alias("vector")),
    )
    return vectors.select(F.col(id_column).alias("id"), fields.alias("usable")).select(
        "id", "usable.*"
    )


def _normalise_vectors(vectors: pa.Array) -> np.ndarray:
    """Convert valid vectors of the same dimension to a matrix with L2-normalised rows."""
    matrix = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _group_by_dimension(vectors: pa.Array) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return the row indices and unit vectors for each distinct vector dimension."""
    dims = get_lengths(vectors)
    groups = (np.flatnonzero(dims == dim) for dim in np.unique(dims))
    return [(rows, _normalise_vectors(vectors.take(rows))) for rows in groups]


def _random_projection_hash(units: np.ndarray, bits: int, *seed: int) -> np.ndarray:
    hyperplanes = np.random.default_rng([bits, *seed]).standard_normal(
        (units.shape[1], bits)
    )
    return (units @ hyperplanes > 0) @ (1 << np.arange(bits))


def _find_centroids(points: DataFrame, window: int, seed: int) -> list[np.ndarray]:
    """Hash points into fine-grained cells and return the unit centroids of the densest cells."""

    def assign_cells(vectors: pa.Array) -> list[np.ndarray]:
        cell_ids = np.empty(len(vectors), np.int64)
        for rows, units in _group_by_dimension(vectors):
            cell_ids[rows] = units.shape[1] << _CELL_BITS | _random_projection_hash(
                units, _CELL_BITS, seed
            )
        return [cell_ids]

    cells_df = with_computed_columns(
        points.select("vector"),
        "vector",
        assign_cells,
        "cell long",
        _COMPONENTS_PER_BATCH,
    )
    cell_counts = cells_df.groupBy("cell").count().filter(F.col("count") > window)
    dense_cells = [
        row.cell
        for row in cell_counts.orderBy(F.desc("count"), "cell").take(
            MAX_CLIQUE_CENTROIDS
        )
    ]
    if not dense_cells:
        return []
    scale = F.greatest(F.array_max("vector"), -F.array_min("vector")).alias("scale")
    elements = cells_df.filter(F.col("cell").isin(dense_cells)).select(
        "cell", "vector", scale
    )
    elements = elements.select("cell", "scale", F.posexplode("vector"))
    sums = elements.groupBy("cell", "pos").agg(
        F.sum(F.col("col") / F.col("scale")).alias("sum")
    )
    totals = dict(
        sums.groupBy("cell")
        .agg(F.sort_array(F.collect_list(F.struct("pos", "sum")))["sum"])
        .collect()
    )
    return [
        np.array(totals[cell]) / np.linalg.norm(totals[cell]) for cell in dense_cells
    ]


def _with_lsh_signatures(
    points: DataFrame, search: _Search, centroids: list[np.ndarray]
) -> DataFrame:
    """Add ``hashes`` (one per pass) and ``clique`` (the index of the first centroid within half the threshold angle)."""
    min_cosine = math.cos(math.acos(search.threshold) / 2) + 1e-9

    def hash_batch(vectors: pa.Array) -> list:
        hashes = np.empty((len(vectors), search.passes), np.int32)
        cliques = np.full(len(vectors), _NO_CLIQUE)
        for rows, units in _group_by_dimension(vectors):
            for pass_id in range(search.passes):
                hashes[rows, pass_id] = _random_projection_hash(
                    units, _HASH_BITS, search.seed, pass_id
                )
            for clique_id, centroid in reversed(list(enumerate(centroids))):
                if len(centroid) == units.shape[1]:
                    cliques[rows[units @ centroid >= min_cosine]] = clique_id
        return [
            list_array_from_offsets(
                hashes.ravel(), np.arange(len(vectors) + 1) * search.passes
            ),
            cliques,
        ]

    signed = with_computed_columns(
        points,
        "vector",
        hash_batch,
        "hashes array<int>, clique int",
        _COMPONENTS_PER_BATCH,
    )
    return materialize(signed.drop("digest"), "signed")


def _tiles(signed: DataFrame, search: _Search, tile_size: int) -> DataFrame:
    """Return each point's ``rank`` in each pass, with one row per tile that the point belongs to.

    The sorted points are split into blocks, and a tile compares blocks ``low`` and ``high``. A point's block is paired
    with the blocks that overlap its window or its bucket, excluding the bucket range occupied by its own clique.
    """
    bucket_keys = ["turn", "group", "prefix"]
    entries = signed.select(
        "node", "group", "clique", "first", F.posexplode("hashes").alias("turn", "hash")
    )
    entries = entries.withColumn(
        "prefix", F.shiftright("hash", _HASH_BITS - search.prefix_bits)
    )
    ranked = add_row_numbers(
        entries,
        [*bucket_keys, "clique", "hash", "first", "node"],
        "rank",
        after=search.window,
    )
    ranked = materialize(ranked.select("node", *bucket_keys, "clique", "rank"), "ranks")

    ranges = ranked.groupBy(*bucket_keys, "clique").agg(
        F.min("rank").alias("head"), F.max("rank").alias("tail")
    )
    buckets = ranges.groupBy(*bucket_keys).agg(
        F.collect_list(F.struct("clique", "head", "tail")).alias("stretches")
    )
    large_buckets = buckets.filter(
        F.array_max("stretches.tail") - F.array_min("stretches.head") > search.window
    )

    candidate_ranges = f"filter(coalesce(stretches, array()), s -> s.clique != clique OR clique = {_NO_CLIQUE})"
    bucket_blocks = f"flatten(transform({candidate_ranges}, s -> sequence(s.head DIV {tile_size}, s.tail DIV {tile_size})))"
    window_blocks = f"sequence((rank - {search.window}) DIV {tile_size}, (rank + {search.window}) DIV {tile_size})"
    block_pairs = lookup(
        ranked, prepare_for_skew_join(large_buckets), bucket_keys
    ).selectExpr(
        "node",
        "turn",
        "rank",
        f"rank DIV {tile_size} AS own",
        f"explode(array_union({window_blocks}, {bucket_blocks})) AS met",
    )
    return block_pairs.selectExpr(
        "node",
        "turn",
        "rank",
        "least(own, met) AS low",
        "greatest(own, met) AS high",
        "own",
    )


def _find_matches(
    tiles: DataFrame, signed: DataFrame, search: _Search, pass_ids: tuple[int, ...]
) -> DataFrame:
    """Materialise the matches of the given passes, so their replicated vectors can be freed before the next job."""
    tile_vectors = tiles.filter(F.col("turn").isin(*pass_ids)).join(
        signed.drop("first"), "node"
    )
    by_tile = tile_vectors.groupBy("turn", "group", "low", "high")
    return materialize(
        by_tile.applyInArrow(lambda tile: _compare_tile(tile, search), _MATCHES_SCHEMA),
        "findings",
    )


def _compare_tile(tile: pa.Table, search: _Search) -> pa.Table:
    """Verify a tile's candidate pairs. Each output row has a node's link ``count``, an edge to ``other``, or both.

    Only pairs that other passes may find again have both, plus ``other_count``, the links they add to ``other``.
    """
    node, rank, clique, weight, block = (
        tile[name].to_numpy() for name in ("node", "rank", "clique", "weight", "own")
    )
    pass_id, low, high = (tile[name][0].as_py() for name in ("turn", "low", "high"))
    units = _normalise_vectors(tile["vector"].combine_chunks())
    hashes = tile["hashes"].combine_chunks().flatten().to_numpy().reshape(len(tile), -1)
    prefixes = np.ascontiguousarray(hashes.T) >> (_HASH_BITS - search.prefix_bits)

    left = np.flatnonzero(block == low)
    right = np.flatnonzero(block == high)
    if clique[0] != _NO_CLIQUE and (clique == clique[0]).all():
        left = left[:0]
    rank_diff = rank[right] - rank[left, None]
    candidates = (rank_diff > 0) & (
        (rank_diff <= search.window)
        | (prefixes[pass_id, left, None] == prefixes[pass_id, right])
    )
    candidates &= (clique[left, None] != clique[right]) | (clique[right] == _NO_CLIQUE)
    rows, columns = np.nonzero(
        candidates & (units[left] @ units[right].T >= search.threshold)
    )
    src, dst = left[rows], right[columns]

    first_collision = np.full(len(src), -1)
    for other_pass in reversed(range(search.passes)):
        first_collision[prefixes[other_pass, src] == prefixes[other_pass, dst]] = (
            other_pass
        )
    local_src = src[first_collision == pass_id]
    local_dst = dst[first_collision == pass_id]
    counts = np.zeros(len(tile), np.int64)
    np.add.at(
        counts,
        np.concatenate((local_src, local_dst)),
        weight[np.concatenate((local_dst, local_src))],
    )
    src = src[first_collision < 0]
    dst = dst[first_collision < 0]
    findings = [
        {
            "node": node[src],
            "other": node[dst],
            "count": weight[dst],
            "other_count": weight[src],
        },
        {"node": node[counts > 0], "count": counts[counts > 0]},
        dict(
            zip(
                ("node", "other"),
                reduce_to_star_edges(node[local_src], node[local_dst]),
            )
        ),
    ]
    return pa.concat_tables(map(pa.table, findings), promote_options="default")


def _summarise_matches(signed: DataFrame, findings: DataFrame) -> DataFrame:
    """Return each ``node``'s ``n_links`` and the ``smallest`` id in its connected component."""
    members = signed.filter(F.col("clique") != _NO_CLIQUE)
    cliques = members.groupBy("group", "clique").agg(
        F.min("node").alias("other"), F.sum("weight").alias("mates")
    )
    implied_links = lookup(signed, prepare_for_skew_join(cliques), ["group", "clique"])
    implied_links = implied_links.selectExpr(
        "node", "other", "coalesce(mates, weight) - 1 AS count"
    )

    forward = "struct(node, other, count)"
    reverse = "struct(other AS node, node AS other, other_count AS count)"
    pairs = (
        findings.filter("other_count IS NOT NULL")
        .selectExpr(f"inline(array({forward}, {reverse}))")
        .distinct()
    )
    all_links = union_all(
        [implied_links, pairs, findings.filter("other_count IS NULL")]
    )

    counts = all_links.groupBy("node").agg(F.sum("count").alias("n_links"))
    return counts.join(
        find_connected_components(
            signed.select("node", "first"), all_links.filter("other IS NOT NULL")
        ),
        "node",
    )
