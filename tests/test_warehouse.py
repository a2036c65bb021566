"""Warehouse tests for behavior the reference SQL cannot cover: surrogate keys, refreshes and rejected loads."""

from collections import Counter
from datetime import date

import pytest
from pyspark.sql import functions as F

from martwright.jobs import JOBS, WAREHOUSE_REPORTS
from martwright.model import warehouse as model
from martwright.operators.history import MIN_VALID_FROM, StaleSnapshotError
from martwright.plans import facts
from martwright.plans.audit import BUILD_AUDIT, FINDINGS
from martwright.plans.warehouse_load import InvalidWarehouseError, load_warehouse
from martwright.sources.landing import Landing
from martwright.storage.namespace import Namespace
from tests.landings import EXTRACT_DATES, write_landing
from tests.support import (
    assert_matches_reference,
    collect_row_counts,
    run_reference_sql,
    spy_on_reads,
)

VALID_FROM_COLUMNS = {
    model.DIM_CUSTOMER_SITE: "site_from",
    model.DIM_CUSTOMER_CONTACT: "contact_from",
    model.DIM_SALES_REPRESENTATIVE: "staff_from",
    model.DIM_SALES_BRANCH: "branch_from",
}


@pytest.fixture(scope="module")
def source(spark, odd_folder):
    return Landing(spark, odd_folder)


@pytest.fixture(scope="module")
def refreshed(spark, source):
    """Load the edge-case data in two runs; return the warehouse and its versioned dimensions after the first run."""
    warehouse = Namespace.scratch(spark, "warehouse")
    load_warehouse(source, warehouse, EXTRACT_DATES[1], model.VERSIONED_DIMENSIONS)
    initial_dimensions = {
        spec: warehouse.read(spec) for spec in model.VERSIONED_DIMENSIONS
    }
    load_warehouse(source, warehouse)
    return warehouse, initial_dimensions


@pytest.fixture
def warehouse(refreshed):
    return refreshed[0]


def test_publishes_exactly_the_expected_tables(warehouse):
    assert warehouse.tables() == sorted(model.WAREHOUSE_TABLES)
    assert len(model.WAREHOUSE_TABLES) == 19


@pytest.mark.parametrize("spec", model.VERSIONED_DIMENSIONS, ids=lambda spec: spec.name)
def test_refresh_preserves_surrogate_keys_and_matches_full_build(
    refreshed, odd_folder, spec
):
    warehouse, initial_dimensions = refreshed
    (surrogate_key,), dimension_df = spec.key, warehouse.read(spec)
    key_columns = (surrogate_key, spec.business_key, "valid_from")
    assert collect_row_counts(
        initial_dimensions[spec], *key_columns
    ) < collect_row_counts(dimension_df, *key_columns)
    assert collect_row_counts(
        dimension_df.filter(F.col(surrogate_key) < 1), *key_columns
    ) == Counter([(-1, -1, MIN_VALID_FROM)])
    assert_matches_reference(
        dimension_df.filter("NOT is_unknown").drop(*model.METADATA_COLUMNS),
        odd_folder,
        spec.name,
    )


@pytest.mark.parametrize("spec", model.FACTS, ids=lambda spec: spec.name)
def test_refreshed_facts_match_full_build(warehouse, odd_folder, spec):
    assert_matches_reference(
        warehouse.read(spec).drop(*model.REPORTING_COLUMNS), odd_folder, spec.name
    )


@pytest.mark.parametrize(
    ("spec", "code"),
    list(
        zip(
            VALID_FROM_COLUMNS,
            [
                "retailer_site_code",
                "retailer_contact_code",
                "sales_staff_code",
                "sales_branch_code",
            ],
        )
    ),
)
def test_order_lines_reference_dimension_version_with_matching_business_key(
    warehouse, source, spec, code
):
    lines_df = warehouse.read(model.FACT_ORDER_DETAILS).select(
        "order_number", *spec.key, VALID_FROM_COLUMNS[spec]
    )
    versions_df = warehouse.read(spec).select(
        *spec.key, F.col(spec.business_key).alias("member"), "valid_from"
    )
    joined_df = lines_df.join(
        source.table("order_header"), "order_number", "left"
    ).join(versions_df, list(spec.key), "left")
    references = collect_row_counts(
        joined_df, *spec.key, VALID_FROM_COLUMNS[spec], code, "member", "valid_from"
    )
    for (
        surrogate_key,
        fact_valid_from,
        source_key,
        business_key,
        valid_from,
    ) in references:
        assert (
            (surrogate_key == -1)
            if fact_valid_from is None
            else ((business_key, valid_from) == (source_key, fact_valid_from))
        )


def test_sql_report_on_star_schema_matches_reference(spark, warehouse, odd_folder):
    report_df = spark.sql(f"""
        SELECT product_line_en, order_year, quarter AS order_quarter, count(*) AS line_count,
            zeroifnull(sum(quantity)) AS units, zeroifnull(sum(turnover)) AS turnover, zeroifnull(sum(profit)) AS profit
        FROM {warehouse.name}.fact_order_details
        JOIN {warehouse.name}.dim_product USING (product_number)
        LEFT JOIN {warehouse.name}.dim_date ON full_date = order_date
        GROUP BY ALL""")
    assert_matches_reference(report_df, odd_folder, "sales_by_line_quarter")


@pytest.mark.parametrize("name", WAREHOUSE_REPORTS)
def test_warehouse_report_matches_reference_without_reading_source_files(
    spark, warehouse, odd_folder, name
):
    report_df = JOBS[name](spark, warehouse)
    assert_matches_reference(report_df, odd_folder, name)
    assert not any(odd_folder in path for path in report_df.inputFiles())


def test_unused_folders_are_not_referenced_by_any_table(warehouse):
    namespaces = (warehouse, warehouse.audit)
    unused_folders = [
        folder.rpartition("/")[2]
        for namespace in namespaces
        for folder in namespace.unused_folders()
    ]
    input_files = [
        path
        for namespace in namespaces
        for table in namespace.tables()
        for path in namespace.read(table).inputFiles()
    ]
    assert unused_folders and any("_rejects-" in path for path in input_files)
    assert not [
        path for path in input_files if any(folder in path for folder in unused_folders)
    ]


def test_rejected_rows_are_stored_with_their_reason(warehouse, odd_folder):
    reject_counts = Counter()
    for spec in model.PERIODIC_FACTS:
        for row in warehouse.audit.read(facts.get_rejects_spec(spec)).collect():
            reject_counts[spec.name, row.reason] += row.row_count
    expected = run_reference_sql(
        odd_folder, "-- uses: fact_reject_reasons\nFROM fact_reject_reasons"
    ).to_pylist()
    assert reject_counts == {
        (row["table_name"], row["reason"]): row["row_count"] for row in expected
    }


def test_out_of_bounds_values_are_reported_and_not_truncated(warehouse):
    findings_df = warehouse.audit.read(FINDINGS)
    assert {row.rule for row in findings_df.collect()} == {
        "too_long",
        "too_large",
        "unknown_office",
    }
    reported_df = findings_df.filter(
        "table_name = 'fact_order_details' AND column_name = 'retailer_name'"
    )
    too_long_df = warehouse.read(model.FACT_ORDER_DETAILS).filter(
        "length(retailer_name) = 101"
    )
    assert (
        collect_row_counts(reported_df, "key_text")
        == collect_row_counts(too_long_df.selectExpr("string(order_code)"))
        != Counter()
    )


def test_rejects_stale_load_date(warehouse, source):
    with pytest.raises(StaleSnapshotError):
        load_warehouse(source, warehouse, EXTRACT_DATES[0], [model.DIM_SALES_BRANCH])


@pytest.mark.parametrize(
    ("damage", "error"),
    [
        (lambda df: df.union(df.limit(1)), "1 repeated"),
        (lambda df: df.filter("year <> 2022"), "input rows"),
        (
            lambda df: df.withColumn(
                "course_code", F.concat("course_code", F.lit("x"))
            ),
            "missing_parent",
        ),
        (lambda df: df.withColumn("staff_from", F.lit(None)), "not_null"),
    ],
)
def test_invalid_build_is_not_published(warehouse, source, monkeypatch, damage, error):
    original_fact_rows = facts.fact_rows

    def corrupt_fact_rows(*args):
        result = original_fact_rows(*args)
        return facts.FactRows(damage(result.accepted), result.rejected)

    monkeypatch.setattr(facts, "fact_rows", corrupt_fact_rows)
    affected_specs = (model.FACT_TRAINING, model.DIM_COURSE)
    files_before = [warehouse.read(spec).inputFiles() for spec in affected_specs]
    with pytest.raises(InvalidWarehouseError, match=error):
        load_warehouse(source, warehouse, tables=[model.FACT_TRAINING])
    assert [
        warehouse.read(spec).inputFiles() for spec in affected_specs
    ] == files_before
    assert (
        warehouse.audit.read(BUILD_AUDIT).orderBy(F.desc("logged_at")).first().status
        == "failed"
    )


def test_history_with_late_arriving_source_matches_full_build(
    spark, namespace, tmp_path
):
    january, february, march = (date(2020, month, 1) for month in (1, 2, 3))

    def load_extracts(folder_name, extracts, tables):
        """Load the extracts. Key 1 moves to city B in February in the preferred source only; key 2 never changes."""
        premises = [
            {
                "source_table": table,
                "extract_date": extract_date,
                "premises_code": code,
                "city": "B" if has_moved else "A",
            }
            for source_tables, extract_dates, reports_move in extracts
            for table in source_tables
            for extract_date in extract_dates
            for code, has_moved in (
                (1, reports_move and extract_date > january),
                (2, False),
            )
        ]
        contact = {
            "source_table": "customer_contact",
            "person_code": 5,
            "premises_code": 2,
        }
        order = {
            "order_number": 1,
            "order_date": "2020-02-10",
            "sales_branch_code": 2,
            "retailer_site_code": 1,
        }
        landing_dir = write_landing(
            tmp_path / folder_name,
            premises=premises,
            person=[
                {**contact, "extract_date": extract_date}
                for extract_date in extracts[0][1]
            ],
            order_header=[order],
            order_details=[{"order_detail_code": 1, "order_number": 1}],
        )
        load_warehouse(Landing(spark, landing_dir), namespace, tables=tables)
        return namespace.read(model.DIM_SALES_BRANCH).filter("NOT is_unknown")

    on_time_tables = ("sales_branch", "retailer_site")
    late_tables = ("sales_office", "customer_store")
    initial_extracts = [
        (on_time_tables, [january, february], False),
        (late_tables, [january], True),
    ]
    initial_keys = collect_row_counts(
        load_extracts("first", initial_extracts, [model.FACT_ORDER_DETAILS]),
        "sales_branch_sk",
        "branch_code",
        "valid_from",
    )
    all_extracts = [
        (on_time_tables, [january, february, march], False),
        (late_tables, [january, february, march], True),
    ]
    branches_df = load_extracts("second", all_extracts, [model.DIM_SALES_BRANCH])

    assert collect_row_counts(
        branches_df,
        "branch_code",
        "city",
        "pk_sales_office",
        "valid_from",
        "valid_till",
    ) == Counter(
        [
            (1, "A", "1", MIN_VALID_FROM, february),
            (1, "B", "1", february, None),
            (2, "A", "2", MIN_VALID_FROM, None),
        ]
    )
    assert (
        collect_row_counts(branches_df, "sales_branch_sk", "branch_code", "valid_from")
        < initial_keys
    )
    contacts_df = namespace.read(model.DIM_CUSTOMER_CONTACT).filter("NOT is_unknown")
    assert collect_row_counts(
        contacts_df, "site_from", "valid_from", "valid_till"
    ) == Counter([(MIN_VALID_FROM, MIN_VALID_FROM, None)])
    assert collect_row_counts(
        namespace.read(model.FACT_ORDER_DETAILS), "branch_from", "site_from"
    ) == {(MIN_VALID_FROM, february): 1}


def test_loading_single_fact_table_extends_date_dimensions(spark, namespace, tmp_path):
    for year, table in ((2023, model.DIM_DATE), (2025, model.FACT_ORDER_DETAILS)):
        order = {"order_number": 1, "order_date": f"{year}-03-04"}
        line = {"order_detail_code": 1, "order_number": 1}
        landing_dir = write_landing(
            tmp_path / str(year), order_header=[order], order_details=[line]
        )
        load_warehouse(Landing(spark, landing_dir), namespace, tables=[table])
    assert collect_row_counts(namespace.read(model.DIM_YEAR)) == Counter(
        zip([2023, 2024, 2025])
    )
    assert (
        namespace.read(model.DIM_DATE).filter("full_date = '2025-03-04'").count() == 1
    )


def test_single_scan_computes_date_range_and_input_counts_including_nulls_and_duplicates(
    spark, namespace, tmp_path, monkeypatch
):
    attendance = {
        "source_table": "training",
        "sales_representative_code": 1,
        "course_code": 1,
    }
    landing_dir = write_landing(
        tmp_path / "landing",
        code_list=[{"source_table": "course", "code": 1}],
        person=[
            {
                "source_table": "sales_representative",
                "person_code": 1,
                "extract_date": date(2020, 1, 1),
            }
        ],
        staff_record=[
            *({**attendance, "record_year": year} for year in (2020, 2020, 23, None)),
            {"source_table": "training", "record_year": 2022},
        ],
    )
    fact_specs = [model.FACT_TRAINING, model.FACT_SATISFACTION]
    reads = spy_on_reads(monkeypatch, spark, "staff_record.parquet")
    audit_df = load_warehouse(
        Landing(spark, landing_dir), namespace, tables=fact_specs
    ).filter("table_name LIKE 'fact%'")

    expected = [("fact_training", 5, 1, 4), ("fact_satisfaction", 0, 0, 0)]
    assert collect_row_counts(
        audit_df, "table_name", "input_rows", "row_count", "rejected_rows"
    ) == Counter(expected)
    assert collect_row_counts(namespace.read(model.DIM_YEAR)) == Counter(
        zip([2020, 2021, 2022])
    )
    # One shared scan, plus two reads per fact table: one for accepted rows and one for rejected rows.
    assert len(reads) == 1 + 2 * len(fact_specs)
