"""Range filters that enable data skipping when scanning for a small set of keys."""

from itertools import batched, pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_RANGES = 64

_MAX_CELLS = 10_000
_CELL_BITS = range(8, 64, 8)


def build_range_filter(df: DataFrame, key: str) -> Column:
    """Build a Parquet pushdown predicate that matches every non-null value of the integer column ``key`` in ``df``.

    The predicate combines at most ``MAX_RANGES`` ranges, split at the widest gaps, so a few late-arriving keys do
    not widen one range to the whole table. Values between the keys may also match.
    """
    keys = df.select(key).dropna()
    for bits in _CELL_BITS:
        buckets = (
            keys.groupBy(F.shiftright(key, bits))
            .agg(F.min(key), F.max(key))
            .take(_MAX_CELLS + 1)
        )
        if len(buckets) <= _MAX_CELLS:
            break
    if not buckets:
        return F.lit(False)
    buckets = sorted((low, high) for _, low, high in buckets)
    gaps = sorted(
        ((end, start) for (_, end), (start, _) in pairwise(buckets)),
        key=lambda gap: gap[0] - gap[1],
    )
    widest_gaps = sorted(
        (end, start)
        for end, start in gaps[: MAX_RANGES - 1]
        if (start - end) >> _CELL_BITS[0]
    )
    bounds = [
        buckets[0][0],
        *(bound for gap in widest_gaps for bound in gap),
        buckets[-1][1],
    ]
    return F.expr(
        " OR ".join(
            f"(`{key}` >= {low}L AND `{key}` <= {high}L)"
            for low, high in batched(bounds, 2)
        )
    )
