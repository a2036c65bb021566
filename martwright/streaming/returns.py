"""Join streaming returns to their order lines, regardless of which arrives first."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from martwright.functions.dates import parse_date
from martwright.functions.money import from_cents, line_total_cents, to_cents
from martwright.model.spec import DATE, LONG, MONEY, TableSpec
from martwright.operators.joins import lookup, union_all
from martwright.operators.ranges import build_range_filter
from martwright.session import run_in_parallel
from martwright.storage.appends import partition_by_batch, stage_append
from martwright.storage.buckets import Bucketing, partition_by_bucket, read_buckets
from martwright.storage.namespace import Draft, Namespace
from martwright.storage.scratch import materialize
from martwright.streaming.batches import start_micro_batches

_RETURN_FIELDS = {"return_code": LONG, "order_detail_code": LONG, "return_date": DATE}
_LINE_BUCKETING = Bucketing("order_detail_code", run_length=1 << 16)

PRICED_RETURNS = partition_by_batch(
    TableSpec(
        "priced_returns",
        {
            **_RETURN_FIELDS,
            "product_number": LONG,
            "return_quantity": LONG,
            "refund": MONEY,
        },
        key=("return_code",),
    )
)
PENDING_RETURNS = partition_by_bucket(
    TableSpec(
        "waiting_returns",
        {**_RETURN_FIELDS, "return_quantity": LONG},
        key=("return_code",),
    )
)
LINE_PRICES = partition_by_batch(
    TableSpec(
        "line_prices",
        {"order_detail_code": LONG, "product_number": LONG, "sale_cents": LONG},
        key=("order_detail_code",),
    )
)


def start_return_matching(
    returns_df: DataFrame,
    lines_df: DataFrame,
    target: Namespace,
    interval: str | None = None,
) -> StreamingQuery:
    """Append each return to ``PRICED_RETURNS`` as soon as both it and its order line have arrived.

    Order lines are stored in ``LINE_PRICES`` for later returns, and unmatched returns stay in
    ``PENDING_RETURNS`` until their line arrives. Each batch reads only its own join key ranges from both tables.
    """
    combined_df = returns_df.withColumn("is_return", F.lit(True)).unionByName(
        lines_df.withColumn("is_return", F.lit(False)), allowMissingColumns=True
    )
    tables = [PRICED_RETURNS, LINE_PRICES, PENDING_RETURNS]
    return start_micro_batches(
        combined_df, target, tables, partial(_stage_matches, target), interval
    )


def _stage_matches(target: Namespace, batch: DataFrame) -> list[Draft]:
    join_key = "order_detail_code"
    lines_df = batch.filter("NOT is_return").select(
        join_key, "product_number", to_cents("unit_sale_price").alias("sale_cents")
    )
    returns_df = batch.filter(f"is_return AND {join_key} IS NOT NULL").withColumn(
        "return_date", parse_date("return_date")
    )
    returns_df = returns_df.select(*_RETURN_FIELDS, "return_quantity")
    line_prices_draft, return_range_filter, line_range_filter = run_in_parallel(
        target.spark,
        lambda: stage_append(target, LINE_PRICES, lines_df),
        lambda: build_range_filter(returns_df, join_key),
        lambda: build_range_filter(lines_df, join_key),
    )

    # A new return can match any order line, but a pending return can only match a new one.
    candidate_lines_df = (
        target.read(LINE_PRICES)
        .filter(return_range_filter)
        .select(lines_df.columns)
        .union(lines_df)
    )
    new_returns_df = lookup(
        returns_df, candidate_lines_df.withColumn("has_line", F.lit(True)), join_key
    )
    resolved_df = (
        target.read(PENDING_RETURNS).filter(line_range_filter).join(lines_df, join_key)
    )
    resolved_df = resolved_df.withColumns(
        {"has_line": F.lit(True), "waited": F.lit(True)}
    )
    joined_df = materialize(
        union_all([resolved_df.drop("bucket"), new_returns_df]), "met-returns"
    )

    matched_df = joined_df.filter("has_line").withColumn(
        "refund_cents", line_total_cents("return_quantity", "sale_cents")
    )
    priced_returns_draft, pending_returns_draft = run_in_parallel(
        target.spark,
        lambda: stage_append(
            target,
            PRICED_RETURNS,
            matched_df.withColumn("refund", from_cents("refund_cents")),
        ),
        lambda: _stage_pending_returns(
            target, joined_df.filter("has_line IS NULL"), joined_df.filter("waited")
        ),
    )
    return [priced_returns_draft, line_prices_draft, pending_returns_draft]


def _stage_pending_returns(
    target: Namespace, unmatched_df: DataFrame, resolved_df: DataFrame
) -> Draft:
    """Add unmatched returns and remove resolved ones, rewriting only the affected buckets."""
    buckets = _LINE_BUCKETING.touched_by(unmatched_df.union(resolved_df))
    pending_df = read_buckets(target, PENDING_RETURNS, buckets).join(
        resolved_df, "return_code", "left_anti"
    )
    return _LINE_BUCKETING.stage(
        target,
        PENDING_RETURNS,
        pending_df.unionByName(unmatched_df.select(pending_df.columns)),
        buckets,
    )
