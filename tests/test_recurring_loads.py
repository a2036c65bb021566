"""Tests for incremental loads: load cycles, late-arriving deliveries and reject retries. All records are synthetic."""

from collections import Counter
from datetime import date

import pytest

from martwright.model import warehouse as model
from martwright.operators.history import MIN_VALID_FROM, StaleSnapshotError
from martwright.plans.facts import get_rejects_spec
from martwright.plans.late_extracts import load_delivery
from martwright.plans.rejects import retry_rejects
from martwright.plans.warehouse_load import load_warehouse
from martwright.reports.offices import employee_office_timeline
from martwright.sources.landing import Landing
from martwright.storage.namespace import Namespace
from tests.landings import make_feed_lines, write_landing
from tests.support import collect_row_counts

JAN, FEB, MAR, APR = (date(2023, month, 1) for month in range(1, 5))


def make_premises_record(table, extract_date, city, **extra_fields):
    return {
        "source_table": table,
        "extract_date": extract_date,
        "premises_code": 1,
        "city": city,
        **extra_fields,
    }


def make_employee_record(table, extract_date, code, position):
    employee_fields = {"person_code": code, "position_en": position, "premises_code": 1}
    return {"source_table": table, "extract_date": extract_date, **employee_fields}


def test_late_extract_completes_snapshot_using_only_stored_state(
    spark, namespace, tmp_path
):
    def run_load(name, load_date=None, **tables):
        reopened = Namespace(spark, namespace.name, namespace.location)
        delivery = Landing(spark, write_landing(tmp_path / name, **tables))
        load_delivery(delivery, reopened, load_date, model.VERSIONED_DIMENSIONS)
        versions_df = reopened.read(model.DIM_SALES_BRANCH).filter("NOT is_unknown")
        return sorted(
            collect_row_counts(
                versions_df, "valid_from", "city", "sales_branch_sk"
            ).elements()
        )

    sites = [make_premises_record("retailer_site", day, "S") for day in (JAN, FEB)]
    branches = [
        make_premises_record("sales_office", JAN, "A"),
        *(make_premises_record("sales_branch", day, "Other") for day in (JAN, FEB)),
    ]
    initial_versions = run_load(
        "first",
        premises=sites + branches,
        person=[make_employee_record("customer_contact", JAN, 3, "Buyer")],
    )
    assert [version[:2] for version in initial_versions] == [
        (MIN_VALID_FROM, "A"),
        (FEB, "Other"),
    ]

    remaining_records = [
        make_premises_record("sales_office", FEB, "A"),
        make_premises_record("sales_office", MAR, "B"),
        make_premises_record("sales_branch", MAR, "Other"),
    ]
    updated_versions = run_load("second", premises=remaining_records)
    assert [version[:2] for version in updated_versions] == [
        (MIN_VALID_FROM, "A"),
        (MAR, "B"),
    ]
    assert (
        updated_versions[0] == initial_versions[0]
        and updated_versions[1][2] != initial_versions[1][2]
    )
    assert run_load("again", premises=remaining_records) == updated_versions
    with pytest.raises(StaleSnapshotError):
        run_load(
            "too_old",
            APR,
            premises=[make_premises_record("sales_office", date(2023, 1, 15), "C")],
        )


def test_retry_rejects_is_idempotent_after_interruption(
    spark, namespace, tmp_path, monkeypatch
):
    attendances = [
        (2024, 7, 1),
        (2024, 8, 1),
        (2024, 8, 1),
        (2024, 9, 1),
        (2024, 8, 2),
        (24, 9, 2),
        (24, None, 1),
    ]
    fields = ("record_year", "sales_representative_code", "course_code")
    initial_folder = write_landing(
        tmp_path / "first",
        person=[make_employee_record("sales_staff", JAN, 7, "Junior")],
        code_list=[{"source_table": "course", "code": 1}],
        staff_record=[
            {"source_table": "training", **dict(zip(fields, row))}
            for row in attendances
        ],
        feed_line=make_feed_lines(
            "product_forecast",
            "a",
            b"PRODUCT_NUMBER,YEAR,MONTH,EXPECTED_VOLUME",
            b"5,2023,1,9",
        ),
    )
    load_warehouse(
        Landing(spark, initial_folder), namespace, tables=model.PERIODIC_FACTS
    )
    employees = [
        make_employee_record("sales_staff", FEB, 7, "Senior"),
        make_employee_record("sales_staff", FEB, 8, "Junior"),
    ]
    updated_source = Landing(
        spark,
        write_landing(
            tmp_path / "later", person=employees, product=[{"product_number": 5}]
        ),
    )

    def interrupt_publish(_):
        raise InterruptedError

    with monkeypatch.context() as patcher, pytest.raises(InterruptedError):
        patcher.setattr(namespace.audit, "publish", interrupt_publish)
        retry_rejects(updated_source, namespace)

    for rewrites_forecasts in (True, False):
        audit = {
            row.table_name: row
            for row in retry_rejects(updated_source, namespace).collect()
        }
        assert audit["fact_training"].input_rows == len(attendances)
        assert ("fact_product_forecast" in audit) == rewrites_forecasts
        assert collect_row_counts(
            namespace.read(model.FACT_PRODUCT_FORECAST)
        ) == Counter([(5, 2023, 1, 9)])
        loaded_rows = collect_row_counts(
            namespace.read(model.FACT_TRAINING),
            "sales_representative_code",
            "staff_from",
        )
        assert loaded_rows == Counter([(7, FEB), (8, MIN_VALID_FROM)])
        reasons = (
            "repeated",
            "unknown_employee",
            "unknown_code",
            "invalid_year",
            "null_key",
        )
        rejects_df = namespace.audit.read(get_rejects_spec(model.FACT_TRAINING))
        assert collect_row_counts(rejects_df, "reason", "row_count") == Counter(
            (reason, 1) for reason in reasons
        )


def test_non_office_branch_versions_merge_into_one_unknown_period(spark, tmp_path):
    premises = [
        make_premises_record("sales_branch", JAN, "A"),
        make_premises_record("sales_branch", FEB, "B"),
        make_premises_record("sales_office", MAR, "C"),
    ]
    employees = [
        make_employee_record("sales_representative", JAN, 7, "Junior"),
        make_employee_record("sales_staff", APR, 7, "Senior"),
    ]
    timeline_df = employee_office_timeline(
        spark, write_landing(tmp_path, premises=premises, person=employees)
    )
    assert collect_row_counts(
        timeline_df, "period_from", "period_till", "city", "link_state"
    ) == Counter(
        [
            (MIN_VALID_FROM, MAR, None, "unknown_office"),
            (MAR, APR, "C", "linked"),
            (APR, None, None, "no_code"),
        ]
    )
