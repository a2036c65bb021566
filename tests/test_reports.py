"""Tests for reports and quality checks against hand-calculated results on a small synthetic dataset."""

from collections import Counter
from datetime import date
from decimal import Decimal

import pytest

from martwright.quality.relationships import check_return_consistency
from martwright.reports.customers import net_sales_by_customer, sales_by_age_band
from martwright.reports.sales import branch_year_to_date, sales_by_line_quarter
from martwright.reports.staff import representative_scorecard, target_attainment
from martwright.reports.stock import stock_cover
from martwright.sources.landing import Landing
from tests.landings import make_feed_lines, write_landing
from tests.support import collect_row_counts


def make_records(columns, *rows):
    return [dict(zip(columns.split(), row)) for row in rows]


# Site 1 is reassigned from retailer 10 to retailer 20 in February 2023. Site 9 and employee 8 have no master record.
TABLES = {
    "order_header": make_records(
        "order_number order_date retailer_site_code sales_branch_code sales_staff_code",
        (1, "2022-01-15", 1, 3, 7),
        (2, "10-03-2022", 1, 3, 7),
        (3, "2023-02-01", 1, 3, 7),
        (4, "2023-03-31", 9, 3, 8),
        (5, "2023-02-29", 1, 3, 7),
    ),
    # Turnover per order line is 100, 20.02, 50, 200, null, 30, 8 and 1.
    "order_details": make_records(
        "order_detail_code order_number product_number quantity unit_cost unit_sale_price",
        (11, 1, 1, 10, 6.0, 10.0),
        (12, 1, 2, 2, 5.0, 10.005),
        (21, 2, 1, 5, 6.0, 10.0),
        (31, 3, 1, 20, None, 10.0),
        (32, 3, 2, None, 5.0, 10.0),
        (41, 4, 2, 3, 5.0, 10.0),
        (51, 5, 1, 1, 6.0, 8.0),
        (61, 6, 1, 1, 1.0, 1.0),
    ),
    "returned_item": make_records(
        "return_code order_detail_code return_date return_quantity",
        (1, 11, "2022-01-14", 6),
        (2, 11, "2023-01-02", 5),
        (3, 21, "2022-03-10", 5),
        (4, 32, "bad date", 99),
        (5, 77, "2022-06-01", 1),
        (6, None, "2022-06-01", 1),
        (7, 51, "2023-01-01", None),
    ),
    "product": make_records("product_number product_type_code", (1, 1), (2, None)),
    "premises": make_records(
        "source_table premises_code extract_date customer_code",
        ("retailer_site", 1, date(2022, 6, 1), 10),
        ("retailer_site", 1, date(2023, 2, 1), 20),
    ),
    "person": make_records(
        "source_table person_code extract_date",
        ("sales_representative", 7, date(2022, 6, 1)),
    ),
    "customer_company": make_records(
        "customer_code company_name customer_codemr",
        (10, "Alder", 100),
        (20, "Birch", 200),
    ),
    "customer_headquarters": make_records("customer_codemr", (100,), (200,)),
    "sales_demographic": make_records(
        "customer_codemr age_group_code sales_percent",
        (100, 1, 25),
        (100, 2, 50),
        (200, 1, 120),
    ),
    "staff_record": make_records(
        "source_table sales_representative_code record_year course_code satisfaction_type_code",
        ("training", 7, 2022, 1, None),
        ("training", 7, 2022, 1, None),
        ("training", 7, 2022, 404, None),
        ("satisfaction", 7, 2021, None, 1),
    ),
    "code_list": make_records(
        "source_table code code_name parent_code lower_age upper_age",
        ("age_group", 1, None, None, 0, 20),
        ("age_group", 2, None, None, 21, 30),
        ("product_type", 1, "Tents", 1),
        ("product_line", 1, "Camping"),
        ("course", 1),
        ("satisfaction_type", 1),
    ),
    "feed_line": [
        *make_feed_lines(
            "inventory_levels",
            "stock",
            b"inventory_year,inventory_month,product_number,inventory_count",
            *(
                b"2022,3,1,30",
                b"2022,4,1,30",
                b"2022,6,1,30",
                b"2022,1,2,0",
                b"2022,13,1,5",
            ),
        ),
        *make_feed_lines(
            "sales_target",
            "targets",
            b"sales_staff_code,sales_year,sales_period,product_number,retailer_code,sales_target",
            *(
                b"7,2022,3,1,10,60",
                b"7,2022,3,2,10,40",
                b"7,2022,4,1,10,25",
                b"8,2023,3,1,10,500",
            ),
        ),
    ],
}

EMPTY_AGE_GROUPS = ("age31_40", "age41_50", "age51_60", "age61_70")
JANUARY = Decimal("120.02")
FIRST_QUARTER = Decimal("170.02")

EXPECTED = {
    sales_by_line_quarter: [
        ("Camping", 2022, 1, 2, 15, 150, 60),
        (None, 2022, 1, 1, 2, Decimal("20.02"), Decimal("10.02")),
        ("Camping", 2023, 1, 1, 20, 200, 0),
        (None, 2023, 1, 2, 3, 30, 15),
        ("Camping", None, None, 2, 2, 9, 2),
    ],
    net_sales_by_customer: [
        (20, "Birch", 6, 4, Decimal("378.02"), 1150, Decimal("-771.98")),
        (None, None, 2, 0, 31, 0, 31),
    ],
    branch_year_to_date: [
        (3, 2022, 1, JANUARY, JANUARY, 0, 0, None),
        (3, 2022, 3, 50, FIRST_QUARTER, 0, 0, None),
        (3, 2023, 2, 200, 200, 0, JANUARY, 79.98 / 120.02),
        (3, 2023, 3, 30, 230, 50, FIRST_QUARTER, 59.98 / 170.02),
    ],
    sales_by_age_band: [
        (2022, "age0_20", Decimal("42.505")),
        (2022, "age21_30", Decimal("85.01")),
        (2022, "unallocated", Decimal("42.505")),
        (2023, "age0_20", 240),
        (2023, "age21_30", 0),
        (2023, "unallocated", -10),
        *((year, band, 0) for year in (2022, 2023) for band in EMPTY_AGE_GROUPS),
    ],
    stock_cover: [
        (1, 2022, 3, 30, 15, 6.0, "moving"),
        (1, 2022, 4, 30, 5, 18.0, "moving"),
        (1, 2022, 6, 30, 0, None, "idle"),
        (2, 2022, 1, 0, 2, 0.0, "empty"),
    ],
    target_attainment: [
        (7, 2022, 1, 0, None, JANUARY, None),
        (7, 2022, 3, 2, 100, 50, 0.5),
        (7, 2022, 4, 1, 25, 0, 0.0),
        (7, 2023, 2, 0, None, 200, None),
        (8, 2023, 3, 0, None, 30, None),
    ],
    representative_scorecard: [
        (7, 2021, 0, 0, 0, 0, 0, 0, 1),
        (7, 2022, 2, FIRST_QUARTER, Decimal("70.02"), 11, 125, 1, 0),
        (7, 2023, 1, 200, 0, 5, 0, 0, 0),
        (8, 2023, 1, 30, 15, 0, 0, 0, 0),
    ],
    check_return_consistency: [
        (1, "before_order", 11),
        (1, "over_returned", 11),
        (2, "over_returned", 11),
        (5, "no_line", 77),
        (6, "no_line", None),
    ],
}


@pytest.fixture(scope="module")
def source(spark, tmp_path_factory):
    return Landing(spark, write_landing(tmp_path_factory.mktemp("by-hand"), **TABLES))


@pytest.mark.parametrize("job", EXPECTED, ids=lambda job: job.__name__)
def test_job_returns_expected_rows(spark, source, job):
    assert collect_row_counts(job(spark, source)) == Counter(EXPECTED[job])
