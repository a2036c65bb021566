"""Streaming tests for out-of-order data, failures and batch replays. All test data is synthetic."""

from collections import Counter
from datetime import date
from decimal import Decimal

import pytest
from pyspark.errors import StreamingQueryException

from martwright.model.staging import INVENTORY_FEED, STAGING_TABLES
from martwright.operators.history import MIN_VALID_FROM
from martwright.plans.dimensions import derived_dimensions
from martwright.plans.feed_corrections import get_corrected_spec, get_quarantine_spec
from martwright.sources.landing import Landing
from martwright.storage.appends import BATCH_COLUMNS
from martwright.storage.namespace import Namespace
from martwright.streaming.batches import read_parquet_stream
from martwright.streaming.feeds import read_csv_stream, start_feed
from martwright.streaming.orders import (
    LIVE_ORDER_FACTS,
    MONTHLY_SALES,
    start_monthly_sales,
    start_order_facts,
)
from martwright.streaming.returns import (
    PRICED_RETURNS,
    PENDING_RETURNS,
    start_return_matching,
)
from martwright.streaming.staff import (
    STAFF_HISTORY,
    STAFF_SNAPSHOTS,
    start_staff_history,
)
from tests.landings import write_landing
from tests.support import (
    assert_tables_equal,
    make_df,
    collect_row_counts,
    run_reference_sql,
)

ORDER_DETAILS_SCHEMA = STAGING_TABLES["order_details"].schema
RETURNED_ITEM_SCHEMA = STAGING_TABLES["returned_item"].schema


def write_and_read_stream(spark, input_dir, schema, *rows):
    make_df(spark, schema, rows).coalesce(1).write.mode("append").parquet(
        str(input_dir)
    )
    return read_parquet_stream(spark, str(input_dir), schema)


def test_late_csv_file_does_not_overwrite_newer_records(spark, namespace, tmp_path):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    files = {
        "2020-03.csv": "inventory_count,product_number,inventory_year,inventory_month\n30,1,2020,1\n31,1,2020,1\n7,1\n",
        "2020-02.csv": "inventory_year,inventory_month,product_number,inventory_count\n2020,1,1,10\n2020,1,2,20\n",
    }
    for file_name, content in files.items():
        (input_dir / file_name).write_text(content)
        start_feed(
            read_csv_stream(spark, str(input_dir)), INVENTORY_FEED, namespace
        ).awaitTermination()

    counts = collect_row_counts(
        namespace.read(get_corrected_spec(INVENTORY_FEED)),
        "product_number",
        "inventory_count",
        "file_name",
    )
    assert counts == Counter([(1, 31, "2020-03.csv"), (2, 20, "2020-02.csv")])
    quarantined = collect_row_counts(
        namespace.read(get_quarantine_spec(INVENTORY_FEED)).drop(*BATCH_COLUMNS)
    )
    assert quarantined == Counter([("2020-03.csv", 4, "field_count", b"7,1")])


@pytest.mark.parametrize(
    "published", [False, True], ids=["before publishing", "after publishing"]
)
def test_batch_replay_after_failure_is_idempotent(
    spark, namespace, tmp_path, monkeypatch, published
):
    orders = [
        {"order_number": 1, "order_date": "2020-01-31"},
        {"order_number": 2, "order_date": "01-06-2020"},
    ]
    source = Landing(spark, write_landing(tmp_path / "landing", order_header=orders))
    line_stream = write_and_read_stream(
        spark,
        tmp_path / "inbox",
        ORDER_DETAILS_SCHEMA,
        (1, 2, 7, 1, 1.0, 1.0, 2.5),
        (2, 1, 7, 2, 1.0, 1.0, 1.005),
    )
    start_monthly_sales(line_stream, source, namespace).awaitTermination()

    def interrupt_publish(drafts):
        if published:
            Namespace.publish(namespace, drafts)
        raise InterruptedError

    monkeypatch.setattr(namespace, "publish", interrupt_publish)
    line_stream = write_and_read_stream(
        spark,
        tmp_path / "inbox",
        ORDER_DETAILS_SCHEMA,
        (3, 1, 7, 10, 1.0, 1.0, 1.0),
        (4, 99, 7, 1, 1.0, 1.0, 1.0),
    )
    with pytest.raises(StreamingQueryException):
        start_monthly_sales(line_stream, source, namespace).awaitTermination()

    reopened_namespace = Namespace(spark, namespace.name, namespace.location)
    start_monthly_sales(line_stream, source, reopened_namespace).awaitTermination()
    expected = [
        (7, 2020, 1, 2, 12, Decimal("12.02")),
        (7, 2020, 6, 1, 1, Decimal("2.50")),
    ]
    assert collect_row_counts(
        reopened_namespace.read(MONTHLY_SALES).drop("period")
    ) == Counter(expected)


def test_streaming_order_facts_match_batch_results(
    spark, namespace, tmp_path, odd_folder
):
    source = Landing(spark, odd_folder)
    input_dir = str(tmp_path / "inbox")
    source.table("order_details").repartition(3).write.parquet(input_dir)
    line_stream = read_parquet_stream(
        spark, input_dir, ORDER_DETAILS_SCHEMA, files_per_batch=1
    )
    start_order_facts(
        line_stream, source, derived_dimensions(source), namespace
    ).awaitTermination()

    streamed_df = namespace.read(LIVE_ORDER_FACTS)
    assert len(collect_row_counts(streamed_df, "batch_id")) == 3
    actual_df = streamed_df.drop(*BATCH_COLUMNS, "sales_staff_code")
    query = f"-- uses: fact_order_details\nSELECT {', '.join(actual_df.columns)} FROM fact_order_details"
    assert_tables_equal(actual_df.toArrow(), run_reference_sql(odd_folder, query))


def test_return_is_priced_whether_it_arrives_before_or_after_order_line(
    spark, namespace, tmp_path
):
    batches = [
        (
            [
                (1, "2020-01-05", 10, 1, 2),
                (2, "never", 404, 1, 1),
                (3, None, None, 1, 1),
            ],
            [],
        ),
        ([], [(10, 1, 7, 5, 1.0, 4.0, 2.5)]),
        (
            [(4, "bad date", 10, 1, None), (5, "06-01-2020", 11, 1, 9)],
            [(11, 1, None, 1, 1.0, 1.0, 1.0)],
        ),
    ]
    for returns, lines in batches:
        return_stream = write_and_read_stream(
            spark, tmp_path / "returns", RETURNED_ITEM_SCHEMA, *returns
        )
        line_stream = write_and_read_stream(
            spark, tmp_path / "lines", ORDER_DETAILS_SCHEMA, *lines
        )
        start_return_matching(return_stream, line_stream, namespace).awaitTermination()

    assert collect_row_counts(
        namespace.read(PRICED_RETURNS).drop(*BATCH_COLUMNS)
    ) == Counter(
        [
            (1, 10, date(2020, 1, 5), 7, 2, Decimal("5.00")),
            (4, 10, None, 7, None, None),
            (5, 11, date(2020, 1, 6), None, 9, Decimal("9.00")),
        ]
    )
    assert collect_row_counts(
        namespace.read(PENDING_RETURNS), "return_code"
    ) == Counter([(2,)])


def test_late_snapshot_splits_and_shifts_validity_intervals(spark, namespace, tmp_path):
    schema = "person_code bigint, extract_date date, position_en string, premises_code bigint, manager_code bigint"
    january, february, march, april = (date(2020, month, 1) for month in range(1, 5))
    batches = [
        [(1, february, "Agent"), (1, april, "Agent"), (2, april, "Lead")],
        [(1, march, "Lead"), (1, january, "Trainee"), (1, april, "Agent")],
    ]
    for rows in batches:
        start_staff_history(
            write_and_read_stream(spark, tmp_path / "inbox", schema, *rows), namespace
        ).awaitTermination()

    assert collect_row_counts(
        namespace.read(STAFF_HISTORY),
        "person_code",
        "position_en",
        "valid_from",
        "valid_till",
    ) == Counter(
        [
            (1, "Trainee", MIN_VALID_FROM, february),
            (1, "Agent", february, march),
            (1, "Lead", march, april),
            (1, "Agent", april, None),
            (2, "Lead", MIN_VALID_FROM, None),
        ]
    )


def files_by_bucket(namespace, spec):
    return set(
        collect_row_counts(
            namespace.read(spec).selectExpr("bucket", "input_file_name()").distinct()
        )
    )


def test_small_snapshot_batch_rewrites_only_affected_bucket(spark, namespace, tmp_path):
    schema = "person_code bigint, extract_date date, position_en string, premises_code bigint, manager_code bigint"
    files_by_batch = []
    for rows in (
        [(code, date(2020, 1, 1), "Agent") for code in range(2560)],
        [(700, date(2020, 2, 1), "Lead")],
    ):
        start_staff_history(
            write_and_read_stream(spark, tmp_path / "inbox", schema, *rows), namespace
        ).awaitTermination()
        files_by_batch.append(
            files_by_bucket(namespace, STAFF_HISTORY)
            | files_by_bucket(namespace, STAFF_SNAPSHOTS)
        )
    assert len(files_by_batch[0]) == 20 and {
        bucket for bucket, _ in files_by_batch[0] ^ files_by_batch[1]
    } == {2}
    assert namespace.read(STAFF_HISTORY).count() == 2561


def test_matching_pending_return_does_not_rewrite_other_buckets(
    spark, namespace, tmp_path
):
    files_by_batch = []
    for returns, lines in (
        ([(code, None, code << 16, 1, 1) for code in range(6)], []),
        ([], [(3 << 16,)]),
    ):
        streams = write_and_read_stream(
            spark, tmp_path / "back", RETURNED_ITEM_SCHEMA, *returns
        ), write_and_read_stream(spark, tmp_path / "in", ORDER_DETAILS_SCHEMA, *lines)
        start_return_matching(*streams, namespace).awaitTermination()
        files_by_batch.append(files_by_bucket(namespace, PENDING_RETURNS))
    assert files_by_batch[1] < files_by_batch[0] and {
        bucket for bucket, _ in files_by_batch[1]
    } == {0, 1, 2, 4, 5}
    assert collect_row_counts(namespace.read(PRICED_RETURNS), "return_code") == Counter(
        [(3,)]
    )
