"""Deduplication and upserts for type 1 slowly changing dimensions (SCD Type 1)."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def get_latest_per_key(
    df: DataFrame, key_cols: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest row for each key according to ``order_by``, using partial aggregation."""
    values = F.struct(*(name for name in df.columns if name not in key_cols))
    latest = df.groupBy(*key_cols).agg(
        F.max_by(values, F.struct(*order_by)).alias("_latest")
    )
    return latest.select(*key_cols, "_latest.*")


def upsert(
    existing: DataFrame,
    snapshot: DataFrame,
    key_cols: Sequence[str],
    as_of: str | None = None,
) -> DataFrame:
    """Merge ``snapshot`` into ``existing``: update matched rows, insert new ones and retain the rest.

    Both sides must have one row per key. The added ``outcome`` column is 'inserted', 'updated', 'unchanged' or
    'retained'. ``as_of`` names the effective date column: an existing row that is newer than the snapshot row is
    retained, and a newer date alone does not count as an update.
    """
    non_key_cols = [name for name in snapshot.columns if name not in key_cols]
    old = existing.select(*key_cols, F.struct(*non_key_cols).alias("_old"))
    new = snapshot.select(*key_cols, F.struct(*non_key_cols).alias("_new"))
    unchanged_sql = " AND ".join(
        f"_old.`{name}` <=> _new.`{name}`" for name in non_key_cols if name != as_of
    )
    is_retained = F.expr(
        f"_new IS NULL OR _new.`{as_of}` < _old.`{as_of}`" if as_of else "_new IS NULL"
    )
    outcome = (
        F.when(F.isnull("_old"), "inserted")
        .when(is_retained, "retained")
        .when(F.expr(unchanged_sql), "unchanged")
        .otherwise("updated")
    )
    row = F.when(is_retained, F.col("_old")).otherwise(F.col("_new"))
    merged = old.join(new, list(key_cols), "full_outer").withColumn("_row", row)
    return merged.select(*key_cols, "_row.*", outcome.alias("outcome"))
