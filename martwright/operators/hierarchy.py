"""Traverse parent-child hierarchies of any depth, which may contain orphans and cycles.

Both traversals use pointer jumping: in each iteration, a node advances by following the pointer of
its current ancestor. The number of iterations is logarithmic in the depth, and the state stays at one
row per node, whereas a full transitive closure would be quadratic for a long chain.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.operators.joins import lookup, prepare_for_skew_join
from martwright.storage.scratch import materialize, materialize_measuring

_JUMPS_PER_PASS = 3


def resolve_hierarchy(nodes: DataFrame) -> DataFrame:
    """Follow ``parent`` from each distinct ``node`` to find its topmost ancestor (``top``) and ``depth``.

    ``status`` is 'rooted' if that ancestor has no parent, 'orphaned' if its parent does not exist, and
    'loop', with a null top and depth, if the path leads into a cycle.
    """
    parent_keys = nodes.select(
        F.col("node").alias("parent"), F.lit(True).alias("_known")
    )
    terminal_status = F.when(F.isnull("parent"), "rooted").when(
        F.isnull("_known"), "orphaned"
    )
    paths = lookup(nodes, prepare_for_skew_join(parent_keys), "parent").select(
        "node",
        terminal_status.alias("status"),
        F.when(terminal_status.isNull(), F.col("parent"))
        .otherwise(F.col("node"))
        .alias("top"),
        terminal_status.isNull().cast("bigint").alias("depth"),
    )

    # Each iteration resolves at least one path while any acyclic ones remain. The rest lead into cycles.
    previous_unresolved_count = None
    while True:
        paths, metrics = materialize_measuring(
            paths, "chains", unfinished=F.count_if(F.isnull("status"))
        )
        if metrics["unfinished"] in (0, previous_unresolved_count):
            break
        previous_unresolved_count = metrics["unfinished"]
        paths = paths.filter(F.isnotnull("status")).unionByName(_jump_pointers(paths))

    is_resolved = F.isnotnull("status")
    return paths.select(
        "node",
        F.coalesce("status", F.lit("loop")).alias("status"),
        F.when(is_resolved, F.col("top")).alias("top"),
        F.when(is_resolved, F.col("depth")).cast("int").alias("depth"),
    )


def _jump_pointers(paths: DataFrame) -> DataFrame:
    ancestors = paths.selectExpr(
        "node AS top", "status AS _status", "top AS _top", "depth AS _depth"
    )
    unresolved = paths.filter(F.isnull("status"))
    for _ in range(_JUMPS_PER_PASS):
        unresolved = unresolved.join(ancestors, "top").selectExpr(
            "node", "_status AS status", "_top AS top", "depth + _depth AS depth"
        )
    return unresolved


def compute_subtree_totals(nodes: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Add ``total_<measure>``: the sum over each ``node`` and all of its descendants via ``parent``.

    Measures must not be null. Each node is counted once, even in a cycle, whose members all get the
    total of the cycle and its descendants.
    """
    initial_pointers = {"_ancestor": F.col("parent"), "_lowest": F.col("node")}
    state = nodes.withColumns(
        {**initial_pointers, **{f"total_{name}": F.col(name) for name in measures}}
    )
    state = materialize(state, "subtrees")

    # Once the set of reached nodes stops shrinking, it contains exactly the nodes that are in cycles.
    previous_reached_count = None
    while True:
        state, metrics = materialize_measuring(
            _double_rollup_depth(state, measures),
            "subtrees",
            reached=F.count_if("_reached"),
            renamed=F.count_if(F.col("_reached") & F.col("_lowered")),
        )
        if metrics["reached"] in (0, previous_reached_count) and not metrics["renamed"]:
            break
        previous_reached_count = metrics["reached"]

    columns = [*nodes.columns, *(f"total_{name}" for name in measures)]
    return (
        state.filter("NOT _reached")
        .select(columns)
        .union(_compute_cycle_totals(state, measures).select(columns))
    )


def _double_rollup_depth(state: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Given totals for depths below ``n`` and the ancestor ``n`` levels up, compute both for ``2n``.

    ``_lowest`` tracks the smallest node on the ancestor path, which eventually serves as the cycle ID.
    """
    descendant_totals = state.groupBy(F.col("_ancestor").alias("node")).agg(
        F.count("*").alias("_senders"),
        *(F.sum(f"total_{name}").alias(f"_below_{name}") for name in measures),
    )
    ancestors = state.selectExpr(
        "node AS _ancestor", "_ancestor AS _next_ancestor", "_lowest AS _next_lowest"
    )
    joined = lookup(lookup(state, ancestors, "_ancestor"), descendant_totals, "node")
    updates = {
        "_ancestor": F.col("_next_ancestor"),
        "_lowest": F.least("_lowest", "_next_lowest"),
        "_lowered": F.expr("_next_lowest < _lowest"),
        "_reached": F.isnotnull("_senders"),
        **{
            f"total_{name}": F.expr(f"total_{name} + coalesce(_below_{name}, 0)")
            for name in measures
        },
    }
    return joined.withColumns(updates).select(
        list(dict.fromkeys([*state.columns, *updates]))
    )


def _compute_cycle_totals(state: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Compute each cycle's totals from its nodes' own values and the totals of their attached subtrees."""
    totals = [f"total_{name}" for name in measures]
    cycle_nodes = state.filter("_reached").drop(*totals)
    child_totals = state.groupBy(F.col("parent").alias("node")).agg(
        *(
            F.expr(f"sum(if(_reached, {name}, total_{name})) AS total_{name}")
            for name in measures
        )
    )
    cycles = (
        cycle_nodes.join(child_totals, "node")
        .groupBy("_lowest")
        .agg(*(F.sum(name).alias(name) for name in totals))
    )
    return cycle_nodes.join(prepare_for_skew_join(cycles), "_lowest")
