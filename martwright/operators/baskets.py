"""Exact co-occurrence counts for item pairs in baskets of any size.

Pair counting is quadratic in basket size, so items below the minimum support are pruned first.
Large baskets get two further optimisations:

* Prefix filtering (Chaudhuri et al., 2006) excludes each item from its ``min_baskets - 1`` largest
  baskets. A frequent pair is still generated from the smallest basket containing both items, and the
  excluded baskets are counted afterwards by lookup. The very largest baskets are never exploded.
* The remaining items are split into tiles, so that no task holds or explodes an entire large basket.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martwright.operators.joins import lookup, semi_join, prepare_for_skew_join
from martwright.session import get_shuffle_partitions
from martwright.storage.scratch import materialize, materialize_measuring

TILE_SIZE = 512


def frequent_pairs(
    items: DataFrame, min_baskets: int, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Return item pairs that co-occur in at least ``min_baskets`` baskets, given distinct (``basket``, ``item``) rows.

    The result has ``item_a`` < ``item_b`` and ``baskets``, the number of baskets containing both.
    """
    frequent_items = items.groupBy("item").count().filter(F.col("count") >= min_baskets)
    items = materialize(
        semi_join(items, prepare_for_skew_join(frequent_items), "item"),
        "frequent-items",
    )
    sizes = items.groupBy("basket").agg(F.count("*").alias("size"))
    large_baskets, counts = materialize_measuring(
        sizes.filter(F.col("size") > tile_size), "baskets", large=F.count("*")
    )
    small_basket_items = items.join(large_baskets, "basket", "left_anti")
    pairs = _pairs_within_tiles(
        small_basket_items.groupBy("basket").agg(F.collect_list("item").alias("items"))
    )
    if not counts["large"]:
        return _count_pairs(pairs).filter(F.col("baskets") >= min_baskets)

    large_basket_items = materialize(
        items.join(large_baskets, "basket"), "large-baskets"
    )
    rank = F.row_number().over(
        Window.partitionBy("item").orderBy(F.desc("size"), "basket")
    )
    excluded_items = (
        large_basket_items.withColumn("rank", rank)
        .filter(F.col("rank") < min_baskets)
        .select("basket", "item")
    )
    tiles = _split_into_tiles(
        large_basket_items.join(excluded_items, ["basket", "item"], "left_anti"),
        tile_size,
    )
    candidate_pairs = _count_pairs(
        pairs.union(_pairs_within_tiles(tiles)).union(_pairs_across_tiles(tiles))
    )
    return _add_excluded_basket_counts(
        candidate_pairs, excluded_items, large_basket_items
    ).filter(F.col("baskets") >= min_baskets)


def _count_pairs(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy("item_a", "item_b").agg(F.count("*").alias("baskets"))


def _split_into_tiles(items: DataFrame, tile_size: int) -> DataFrame:
    tile = F.pmod(F.xxhash64("item"), F.ceil(F.col("size") / tile_size))
    return items.groupBy("basket", tile.alias("tile")).agg(
        F.collect_list("item").alias("items")
    )


def _pairs_within_tiles(tiles: DataFrame) -> DataFrame:
    """Generate each pair within a tile once, with ``item_a`` < ``item_b``."""
    exploded = tiles.selectExpr("sort_array(items) AS items").selectExpr(
        "posexplode(items) AS (place, item_a)", "items"
    )
    return exploded.selectExpr(
        "item_a", "explode(slice(items, place + 2, size(items))) AS item_b"
    )


def _pairs_across_tiles(tiles: DataFrame) -> DataFrame:
    later_tiles = tiles.filter("tile > 0").selectExpr(
        "basket",
        "tile AS later_tile",
        "items AS later_items",
        "explode(sequence(0, tile - 1)) AS tile",
    )
    # Use an explicit partition count, or AQE would coalesce these small partitions before the explode.
    tile_pairs = later_tiles.join(tiles, ["basket", "tile"]).repartition(
        get_shuffle_partitions(tiles.sparkSession), "basket", "tile", "later_tile"
    )
    return (
        tile_pairs.select(F.explode("items").alias("one"), "later_items")
        .select("one", F.explode("later_items").alias("other"))
        .select(
            F.least("one", "other").alias("item_a"),
            F.greatest("one", "other").alias("item_b"),
        )
    )


def _add_excluded_basket_counts(
    pairs: DataFrame, excluded_items: DataFrame, large_basket_items: DataFrame
) -> DataFrame:
    """Add to each pair's count the baskets that contain both items but were prefix-filtered for either one."""
    baskets_by_item = prepare_for_skew_join(
        excluded_items.groupBy("item").agg(F.collect_list("basket").alias("skipped"))
    )
    probes = lookup(pairs, baskets_by_item.toDF("item_a", "skipped_a"), "item_a")
    probes = lookup(probes, baskets_by_item.toDF("item_b", "skipped_b"), "item_b")
    excluded_baskets = F.array_union(
        F.coalesce("skipped_a", F.array()), F.coalesce("skipped_b", F.array())
    )
    probes = probes.select(
        "item_a", "item_b", "baskets", F.explode_outer(excluded_baskets).alias("basket")
    )
    for item_column in ("item_a", "item_b"):
        membership = large_basket_items.select(
            "basket",
            F.col("item").alias(item_column),
            F.lit(True).alias(f"holds_{item_column}"),
        )
        probes = lookup(probes, membership, ["basket", item_column])
    return probes.groupBy("item_a", "item_b").agg(
        F.expr("max(baskets) + count_if(holds_item_a AND holds_item_b)").alias(
            "baskets"
        )
    )
