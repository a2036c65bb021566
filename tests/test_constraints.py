"""Tests for schema binding, type coercion and constraint validation."""

import random
from collections import Counter
from datetime import date

import pytest
from pyspark.errors import PySparkException

from martwright.model.spec import (
    DATE,
    DOUBLE,
    LONG,
    TEXT,
    Field,
    TableSpec,
    foreign_key_to,
    text,
)
from martwright.operators import constraints, key_checks
from martwright.operators.binding import (
    BindingError,
    bind_by_name,
    bind_by_position,
    coerce_types,
    coerce_types_strict,
)
from martwright.operators.history import MIN_VALID_FROM
from martwright.operators.key_checks import (
    count_orphan_rows,
    get_foreign_key_links,
    key_findings,
)
from martwright.storage.scratch import materialize
from tests.support import (
    make_df,
    sum_plan_metric,
    collect_row_counts,
    count_scanned_rows,
    settings,
    shuffled_rows,
    spy_on_materialize,
    spy_on_reads,
)

ITEM = TableSpec("item", {"code": LONG, "price": DOUBLE, "label": TEXT}, key=("code",))
MONTH = TableSpec("month", {"year": LONG, "month": LONG}, key=("year", "month"))
SALE = TableSpec(
    "sale",
    {"code": LONG, "follows": LONG, "year": LONG, "month": LONG},
    key=("code",),
    foreign_keys=(
        foreign_key_to("sale", follows="code"),
        foreign_key_to("month", "year", "month"),
        foreign_key_to("absent", "code"),
    ),
)
VIOLATION_COLUMNS = ("table_name", "column_name", "rule", "key_text", "row_count")


def test_bind_by_position_ignores_names_and_checks_column_count(spark):
    df = make_df(spark, "label bigint, b double, code string", [(1, 2.0, "x")])
    assert bind_by_position(df, ITEM).first().asDict() == {
        "code": 1,
        "price": 2.0,
        "label": "x",
    }
    with pytest.raises(BindingError, match="3 columns"):
        bind_by_position(df.drop("b"), ITEM)


def test_bind_by_name_fills_missing_columns_and_rejects_unknown_or_duplicate_columns(
    spark,
):
    df = make_df(spark, "LABEL string, Code bigint", [("x", 1)])
    assert bind_by_name(df, ITEM).first().asDict() == {
        "code": 1,
        "price": None,
        "label": "x",
    }
    with pytest.raises(BindingError, match="no column colour"):
        bind_by_name(df.toDF("colour", "code"), ITEM)
    with pytest.raises(BindingError, match="twice"):
        bind_by_name(df.toDF("CODE", "code"), ITEM)


def test_coerce_types_rejects_failed_and_truncating_casts(spark):
    rows = [
        ("7", "1.5", 1),
        ("7.0", None, 2),
        (None, "2", 3),
        ("7.5", "1", 4),
        ("x", "y", 5),
        ("9" * 19, "1", 6),
    ]
    valid_df, rejected_df = coerce_types(
        make_df(spark, "code string, price string, label int", rows), ITEM
    )
    assert collect_row_counts(valid_df) == Counter(
        [(7, 1.5, "1"), (7, None, "2"), (None, 2.0, "3")]
    )
    assert collect_row_counts(rejected_df, "label", "rejected_columns") == Counter(
        [(4, "code"), (5, "code,price"), (6, "code")]
    )


def test_coerce_types_strict_reports_invalid_value(spark):
    df = make_df(
        spark, "code double, price int, label string", [(1.0, 2, "a"), (1.5, None, "b")]
    )
    assert collect_row_counts(
        coerce_types_strict(df.filter("code = 1"), ITEM)
    ) == Counter([(1, 2.0, "a")])
    with pytest.raises(PySparkException, match="item.code cannot hold 1.5"):
        coerce_types_strict(df, ITEM).collect()


def test_violations_are_reported_per_rule(spark):
    spec = TableSpec(
        "site",
        {
            "code": LONG,
            "flag": Field("bigint", required=True, domain=(0, 1)),
            "city": text(2),
        },
    )
    df = make_df(
        spark,
        spec.schema,
        [(1, 0, "📦📦"), (2, 2, "abc"), (3, None, None), (4, 1, "a  ")],
    )
    violations = constraints.find_violations(df, constraints.get_declared_rules(spec))
    expected = [
        (2, "domain", None),
        (2, "too_long", 3),
        (3, "not_null", None),
        (4, "too_long", 3),
    ]
    assert collect_row_counts(violations, "code", "rule", "actual") == Counter(expected)


def test_money_must_be_finite_and_in_range_after_rounding(spark):
    prices = [
        9999999999999.99,
        -9999999999999.996,
        float("nan"),
        float("inf"),
        None,
        1.0,
    ]
    df = make_df(spark, "code int, price double", enumerate(prices))
    assert collect_row_counts(
        constraints.find_violations(df, [constraints.fits_money_type("price")]), "code"
    ) == Counter(zip([1, 2, 3]))


@pytest.fixture
def tables(spark):
    months = [(2020, 1), (2020, 1), (2020, None), (2020, None), (202, 1)]
    sales = [
        (1, None, 2020, 1),
        (2, 1, 2020, 13),
        (3, 99, 2020, 13),
        (3, 99, 2020, 13),
        (None, 99, 1999, None),
    ]
    return {
        MONTH: make_df(spark, MONTH.schema, months),
        SALE: make_df(spark, SALE.schema, sales),
    }


def test_null_keys_are_reported_separately_from_duplicates(tables):
    assert collect_row_counts(
        key_findings(tables, unique=tables), *VIOLATION_COLUMNS
    ) == Counter(
        [
            ("month", "year,month", "repeated", "2020|1", 2),
            ("month", "year,month", "null_in_key", "2020|", 2),
            ("sale", "code", "repeated", "3", 2),
            ("sale", "code", "null_in_key", "", 1),
        ]
    )


def test_self_referencing_and_composite_foreign_keys_skip_nulls_and_count_orphans_once(
    tables,
):
    findings = key_findings(tables, links=get_foreign_key_links(tables))
    expected = [
        ("sale", "follows", "missing_parent", "99", 3),
        ("sale", "year,month", "missing_parent", "2020|13", 3),
    ]
    assert collect_row_counts(findings, *VIOLATION_COLUMNS) == Counter(expected)
    assert count_orphan_rows(tables, findings) == {"sale": 4}


def test_count_orphan_rows_does_not_reread_table(spark, tables, monkeypatch):
    tables[SALE] = materialize(tables[SALE].coalesce(1), "sale")
    reads = spy_on_reads(monkeypatch, spark, *tables[SALE].inputFiles())
    findings = materialize(
        key_findings(tables, unique=tables, links=get_foreign_key_links(tables)),
        "findings",
    )
    assert count_orphan_rows(tables, findings) == {"sale": 4}
    assert len(reads) == 2


def test_only_orphan_rows_are_shuffled_when_multiple_foreign_keys_are_violated(
    spark, tables
):
    sales = spark.range(50_000, numPartitions=4).selectExpr(
        "id", "id + 2", "2020L", "if(id % 5 = 4, 13L, 1L)"
    )
    tables[SALE] = sales.toDF(*SALE.columns)
    findings = key_findings(tables, links=get_foreign_key_links(tables))
    assert shuffled_rows(findings) < 10_100
    assert collect_row_counts(findings, "key_text", "row_count") == Counter(
        [("50000", 1), ("50001", 1), ("2020|13", 10_000)]
    )
    assert count_orphan_rows(tables, findings) == {"sale": 10_001}


@pytest.mark.parametrize(
    ("threshold", "codes"),
    [("10m", range(400)), ("-1", [*range(396), 7, 7, None, None])],
)
def test_orphan_counts_across_foreign_keys_are_exact_with_nulls_strings_and_duplicates(
    spark, threshold, codes
):
    tag_spec = TableSpec("tag", {"label": TEXT}, key=("label",))
    foreign_keys = (
        foreign_key_to("item", item="code"),
        foreign_key_to("item", spare="code"),
        foreign_key_to("tag", "label"),
    )
    line_spec = TableSpec(
        "line",
        {"code": LONG, "item": LONG, "spare": LONG, "label": TEXT},
        ("code",),
        foreign_keys,
    )
    rng = random.Random(7)
    item_codes = [-(2**63), -65, -64, -1, 0, 1, 63, 64, 2**63 - 1, None]
    lines = [
        (code, *rng.choices(item_codes, k=2), rng.choice(["a", "b", "", None]))
        for code in codes
    ]
    parent_keys = {"item": item_codes[::2], "spare": item_codes[::2], "label": ["a"]}
    violations_by_row = [
        [
            (name, str(value))
            for name, value in zip(parent_keys, values)
            if value not in (None, *parent_keys[name])
        ]
        for _, *values in lines
    ]
    expected = [
        (*violation, count)
        for violation, count in Counter(
            violation for violations in violations_by_row for violation in violations
        ).items()
    ]
    expected += [("code", "7", 3), ("code", "", 2)] if None in codes else []

    star_tables = {
        line_spec: make_df(spark, line_spec.schema, lines),
        ITEM: make_df(spark, ITEM.schema, zip(parent_keys["item"])),
        tag_spec: make_df(spark, tag_spec.schema, zip(parent_keys["label"])),
    }
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
        findings = materialize(
            key_findings(
                star_tables,
                unique=star_tables,
                links=get_foreign_key_links(star_tables),
            ),
            "findings",
        )
    assert collect_row_counts(
        findings, "column_name", "key_text", "row_count"
    ) == Counter(expected)
    assert count_orphan_rows(star_tables, findings) == {
        "line": sum(map(bool, violations_by_row))
    }


def test_key_checks_are_exact_across_block_boundaries_and_at_bigint_limits(spark):
    rng = random.Random(5)
    values = [
        centre + offset
        for centre in (-(2**63) + 70, 0, 2**40, 2**63 - 70)
        for offset in range(-70, 70)
    ]
    sales = [(rng.choice(values), rng.choice(values)) for _ in range(500)]
    primary_key_counts, foreign_key_counts = (Counter(column) for column in zip(*sales))
    expected = [
        ("repeated", str(code), count)
        for code, count in primary_key_counts.items()
        if count > 1
    ]
    expected += [
        ("missing_parent", str(code), count)
        for code, count in foreign_key_counts.items()
        if code not in primary_key_counts
    ]

    tables = {SALE: make_df(spark, SALE.schema, sales)}
    findings = key_findings(tables, unique=tables, links=get_foreign_key_links(tables))
    assert collect_row_counts(findings, "rule", "key_text", "row_count") == Counter(
        expected
    )


def test_shuffle_size_scales_with_distinct_keys_not_row_count(spark, tables):
    sales = spark.range(300_000, numPartitions=4).selectExpr(
        "id", "bigint(NULL)", "2020L", "1 + id % 3 * 6"
    )
    tables[SALE] = sales.toDF(*SALE.columns)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        findings = key_findings(tables, links=get_foreign_key_links(tables))
        assert shuffled_rows(findings) < 50
    assert collect_row_counts(findings, "key_text", "row_count") == Counter(
        [("2020|7", 100_000), ("2020|13", 100_000)]
    )


def test_rows_are_not_exploded_per_foreign_key(spark, tables, monkeypatch):
    item_columns = [f"item_{i}" for i in range(6)]
    foreign_keys = (
        *(foreign_key_to("item", **{column: "code"}) for column in item_columns),
        foreign_key_to("month", "year", "month"),
    )
    fact_spec = TableSpec(
        "fact",
        dict.fromkeys(["id", *item_columns, "year", "month"], LONG),
        key=("id",),
        foreign_keys=foreign_keys,
    )
    item_exprs = [*["id % 2"] * 4, "nullif(id % 2, 1)", "if(id < 3, -64, 0L)"]
    df = spark.range(10_000).selectExpr(
        "id", *item_exprs, "2020L", "CASE id WHEN 0 THEN 0 WHEN 1 THEN NULL ELSE 1L END"
    )
    star_tables = {
        fact_spec: df.toDF(*fact_spec.columns),
        ITEM: make_df(spark, ITEM.schema, [(0,), (1,)]),
        MONTH: tables[MONTH],
    }
    materialized_dfs = spy_on_materialize(monkeypatch, key_checks)
    findings = key_findings(
        star_tables, unique=[fact_spec], links=get_foreign_key_links(star_tables)
    )
    expected = [
        ("fact", "item_5", "missing_parent", "-64", 3),
        ("fact", "year,month", "missing_parent", "2020|0", 1),
    ]
    assert collect_row_counts(findings, *VIOLATION_COLUMNS) == Counter(expected)
    assert sum_plan_metric(materialized_dfs[0], "numOutputRows", "Generate") < 11_000


def test_foreign_keys_share_one_scan_with_mixed_types_nulls_and_duplicates(
    spark, tables, monkeypatch
):
    tag_spec = TableSpec("tag", {"label": TEXT}, key=("label",))
    item_columns = [f"item_{i}" for i in range(5)]
    fields = {
        **dict.fromkeys(["id", *item_columns, "year", "month"], LONG),
        "label": TEXT,
    }
    item_foreign_keys = (
        foreign_key_to("item", **{column: "code"}) for column in item_columns
    )
    foreign_keys = (
        *item_foreign_keys,
        foreign_key_to("month", "year", "month"),
        foreign_key_to("tag", "label"),
    )
    fact_spec = TableSpec("fact", fields, key=("id",), foreign_keys=foreign_keys)
    orphan_row = (2, 0, None, 0, 0, 64, 2020, 13, "")
    rows = [
        (1, 0, 0, 0, 0, 0, 2020, 1, "a"),
        orphan_row,
        orphan_row,
        (3, 0, 0, 0, 0, 0, 1999, None, None),
        (None,),
    ]
    star_tables = {
        fact_spec: materialize(make_df(spark, fact_spec.schema, rows), "fact"),
        ITEM: make_df(spark, ITEM.schema, [(0,)]),
        MONTH: tables[MONTH],
        tag_spec: make_df(spark, tag_spec.schema, [("a",)]),
    }
    materialized_dfs = spy_on_materialize(monkeypatch, key_checks)
    assert collect_row_counts(
        key_findings(
            star_tables, unique=[fact_spec], links=get_foreign_key_links(star_tables)
        ),
        *VIOLATION_COLUMNS,
    ) == Counter(
        [
            ("fact", "id", "repeated", "2", 2),
            ("fact", "id", "null_in_key", "", 1),
            ("fact", "item_4", "missing_parent", "64", 2),
            ("fact", "year,month", "missing_parent", "2020|13", 2),
            ("fact", "label", "missing_parent", "", 2),
        ]
    )
    assert count_scanned_rows(materialized_dfs[0]) == 2 * len(rows)
    assert key_findings(
        {**star_tables, fact_spec: make_df(spark, fact_spec.schema, [])},
        links=get_foreign_key_links(star_tables),
    ).isEmpty()


def test_find_invalid_intervals_detects_gaps_overlaps_and_invalid_bounds(spark):
    spec = TableSpec(
        "dim",
        {"code": TEXT, "valid_from": DATE, "valid_till": DATE},
        business_key="code",
    )
    march, april = date(2020, 3, 1), date(2020, 4, 1)
    intervals_by_code = {
        "sound": [(MIN_VALID_FROM, march), (march, april), (april, None)],
        "gap": [(MIN_VALID_FROM, march), (april, None)],
        "overlap": [(MIN_VALID_FROM, april), (march, None)],
        "open twice": [(MIN_VALID_FROM, None), (march, None)],
        "never open": [(MIN_VALID_FROM, march)],
        "late start": [(march, None)],
        "empty version": [(MIN_VALID_FROM, march), (march, march), (march, None)],
    }
    df = make_df(
        spark,
        spec.schema,
        [
            (code, *interval)
            for code, intervals in intervals_by_code.items()
            for interval in intervals
        ],
    )
    assert {
        row.key_text for row in constraints.find_invalid_intervals({spec: df}).collect()
    } == set(intervals_by_code) - {"sound"}
