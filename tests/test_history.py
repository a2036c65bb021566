"""Tests for SCD Type 2 history, upserts and surrogate key assignment across incremental loads."""

from collections import Counter
from datetime import date

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from martwright.model.spec import DATE, LONG, TEXT, TableSpec
from martwright.operators.history import (
    MIN_VALID_FROM,
    StaleSnapshotError,
    build_history,
    is_valid_on,
    lookup_version,
)
from martwright.plans.load_window import LoadWindow
from martwright.plans.stored_history import (
    assign_surrogate_keys,
    extend_history,
    merge_snapshots,
    upsert_snapshots,
)
from martwright.storage.namespace import Namespace
from tests.landings import write_landing
from tests.support import make_df, collect_row_counts, shuffled_rows

JANUARY, FEBRUARY, MARCH, APRIL = DAYS = [date(2020, month, 1) for month in range(1, 5)]

CITIES = TableSpec(
    "cities",
    {
        "sk": LONG,
        "code": LONG,
        "city": TEXT,
        "valid_from": DATE,
        "valid_till": DATE,
        "opened_on": DATE,
    },
    key=("sk",),
    business_key="code",
)
SNAPSHOT_SCHEMA = "code bigint, extract_date date, city string"
VERSION_COLUMNS = ("code", "city", "valid_from", "valid_till")


def merge_city_snapshot(namespace, extract_date, **cities):
    snapshot = [
        (int(code.removeprefix("site")), extract_date, city)
        for code, city in cities.items()
    ]
    return merge_snapshots(
        namespace,
        CITIES,
        make_df(namespace.spark, SNAPSHOT_SCHEMA, snapshot),
        extract_date,
    )


@pytest.fixture
def history(spark):
    return build_history(
        make_df(
            spark,
            SNAPSHOT_SCHEMA,
            [(1, JANUARY, "A"), (1, FEBRUARY, "A"), (1, MARCH, None)],
        ),
        ["code"],
    )


def test_change_to_null_creates_version_and_unchanged_value_does_not(history):
    assert collect_row_counts(history, *VERSION_COLUMNS) == Counter(
        [(1, "A", MIN_VALID_FROM, MARCH), (1, None, MARCH, None)]
    )


def test_swapped_column_values_create_new_version(spark):
    snapshots = make_df(
        spark,
        "code int, extract_date date, a int, b int",
        [(1, JANUARY, 1, None), (1, MARCH, None, 1)],
    )
    assert build_history(snapshots, ["code"]).count() == 2


def test_valid_from_is_inclusive_and_valid_till_is_exclusive(spark, history):
    day_before_change = date(2020, 2, 29)
    facts = make_df(
        spark,
        "site bigint, day date",
        [
            (1, MIN_VALID_FROM),
            (1, day_before_change),
            (1, MARCH),
            (1, None),
            (2, MARCH),
        ],
    )
    result_df = lookup_version(
        facts, history, ("site", "code"), "day", {"start": "valid_from"}
    )
    expected = [
        (1, MIN_VALID_FROM, MIN_VALID_FROM),
        (1, day_before_change, MIN_VALID_FROM),
        (1, MARCH, MARCH),
        (1, None, None),
        (2, MARCH, None),
    ]
    assert collect_row_counts(result_df) == Counter(expected)
    assert [
        history.filter(is_valid_on(as_of_date)).first().city
        for as_of_date in (day_before_change, MARCH, None)
    ] == ["A", None, None]


def test_merge_closes_changed_inserts_new_and_retains_other_versions(namespace):
    initial_keys = collect_row_counts(
        merge_city_snapshot(namespace, JANUARY, site1="A", site2="B", site3="C"),
        "sk",
        "code",
        "valid_from",
    )
    merged_df = merge_city_snapshot(
        namespace, MARCH, site1="A", site2="moved", site4="new"
    )
    assert initial_keys <= collect_row_counts(merged_df, "sk", "code", "valid_from")
    assert len(collect_row_counts(merged_df, "sk")) == 5
    assert collect_row_counts(merged_df, *VERSION_COLUMNS) == Counter(
        [
            (1, "A", MIN_VALID_FROM, None),
            (2, "B", MIN_VALID_FROM, MARCH),
            (2, "moved", MARCH, None),
            (3, "C", MIN_VALID_FROM, None),
            (4, "new", MIN_VALID_FROM, None),
        ]
    )
    assert collect_row_counts(
        merge_city_snapshot(namespace, MARCH, site1="A", site2="moved", site4="new")
    ) == collect_row_counts(merged_df)


def test_same_day_correction_preserves_surrogate_key(namespace):
    merge_city_snapshot(namespace, JANUARY, site1="A", site3="C")
    initial_keys = collect_row_counts(
        merge_city_snapshot(namespace, MARCH, site1="typo", site2="typo", site3="C"),
        "sk",
        "code",
        "valid_from",
    )
    corrected_df = merge_city_snapshot(
        namespace, MARCH, site1="right", site2="right", site3="overlooked"
    )
    assert initial_keys <= collect_row_counts(corrected_df, "sk", "code", "valid_from")
    assert collect_row_counts(corrected_df, *VERSION_COLUMNS) == Counter(
        [
            (1, "A", MIN_VALID_FROM, MARCH),
            (1, "right", MARCH, None),
            (2, "right", MIN_VALID_FROM, None),
            (3, "C", MIN_VALID_FROM, MARCH),
            (3, "overlooked", MARCH, None),
        ]
    )


def test_stale_snapshot_is_rejected_after_no_op_merge(spark, namespace):
    merge_city_snapshot(namespace, JANUARY, site1="A")
    stored_rows = collect_row_counts(merge_city_snapshot(namespace, MARCH, site1="A"))
    reopened_namespace = Namespace(spark, namespace.name, namespace.location)
    with pytest.raises(StaleSnapshotError):
        merge_city_snapshot(reopened_namespace, FEBRUARY, site1="B")
    assert collect_row_counts(reopened_namespace.read(CITIES)) == stored_rows


@pytest.mark.parametrize("load_date", [None, FEBRUARY, MARCH, APRIL])
@pytest.mark.parametrize(
    "offered",
    [[FEBRUARY], [JANUARY], DAYS],
    ids=["unseen", "seen before", "among newer ones"],
)
def test_stale_snapshot_is_rejected_for_any_load_date(offered, load_date):
    watermark = LoadWindow.after(None, {"sites": [JANUARY, MARCH]}, None).mark
    with pytest.raises(StaleSnapshotError):
        LoadWindow.after(watermark, {"sites": offered}, load_date)


def test_late_arriving_extract_requires_other_extracts_for_same_date():
    watermark = LoadWindow.after(
        None, {"branch": [JANUARY, MARCH], "office": [JANUARY]}, None
    ).mark
    window = LoadWindow.after(
        watermark, {"branch": [MARCH], "office": [MARCH, APRIL]}, None
    )
    assert (window.first_day, window.redoes_first_day) == (MARCH, True)
    with pytest.raises(StaleSnapshotError, match="without branch of 2020-03-01"):
        LoadWindow.after(watermark, {"office": [MARCH, APRIL]}, None)


def test_date_only_watermark_resumes_from_next_day():
    window = LoadWindow.after("2020-02-15", {"sites": DAYS}, None)
    assert (window.first_day, window.redoes_first_day) == (date(2020, 2, 16), False)


def test_merge_without_load_date_uses_latest_snapshot(spark, namespace):
    merge_snapshots(
        namespace, CITIES, make_df(spark, SNAPSHOT_SCHEMA, [(1, JANUARY, "A")]), APRIL
    )
    merged_df = merge_snapshots(
        namespace, CITIES, make_df(spark, SNAPSHOT_SCHEMA, [(1, MARCH, "B")])
    )
    assert collect_row_counts(merged_df, *VERSION_COLUMNS) == Counter(
        [(1, "A", MIN_VALID_FROM, MARCH), (1, "B", MARCH, None)]
    )
    with pytest.raises(StaleSnapshotError):
        merge_snapshots(
            namespace,
            CITIES,
            make_df(spark, SNAPSHOT_SCHEMA, [(1, FEBRUARY, "C")]),
            APRIL,
        )


def test_closed_versions_are_not_shuffled(spark, namespace):
    daily_snapshots = spark.range(5000).selectExpr(
        "1L AS code", "date_add('2000-01-01', int(id)) AS extract_date", "id AS city"
    )
    stored_df = merge_snapshots(namespace, CITIES, daily_snapshots)
    extended_df = extend_history(
        CITIES,
        stored_df,
        make_df(spark, SNAPSHOT_SCHEMA, [(1, MARCH, "B")]),
        LoadWindow(),
    )
    assert shuffled_rows(extended_df) < 10 and extended_df.count() == 5001


@settings(max_examples=4, deadline=None, database=None, derandomize=True)
@given(
    st.dictionaries(
        st.tuples(st.integers(0, 30), st.sampled_from(DAYS)),
        st.sampled_from(["A", "a", None]),
        min_size=50,
    ),
    st.sets(st.sampled_from(DAYS[:-1]), min_size=1),
)
def test_incremental_merges_match_full_backfill(spark, cities, load_dates):
    snapshots = make_df(
        spark, SNAPSHOT_SCHEMA, [(*key, city) for key, city in cities.items()]
    )
    target = Namespace.scratch(spark, "history")
    for load_date in [*sorted(load_dates), APRIL]:
        merged_df = merge_snapshots(target, CITIES, snapshots, load_date)
    assert collect_row_counts(merged_df, *VERSION_COLUMNS) == collect_row_counts(
        build_history(snapshots, ["code"]), *VERSION_COLUMNS
    )
    assert max(collect_row_counts(merged_df, "sk").values()) == 1


def test_upsert_updates_inserts_and_retains_rows(spark, namespace):
    spec = TableSpec(
        "current",
        {"code": LONG, "city": TEXT, "last_seen": DATE, "outcome": TEXT},
        key=("code",),
    )
    initial_df = make_df(
        spark,
        SNAPSHOT_SCHEMA,
        [(1, JANUARY, "A"), (2, JANUARY, "B"), (3, JANUARY, None)],
    )
    upsert_snapshots(namespace, spec, initial_df)
    latest_df = make_df(
        spark,
        SNAPSHOT_SCHEMA,
        [(2, MARCH, None), (3, MARCH, None), (4, MARCH, "D"), (4, MARCH, "D")],
    )
    stored_df = upsert_snapshots(namespace, spec, latest_df)
    expected = [
        (1, "A", "retained"),
        (2, None, "updated"),
        (3, None, "unchanged"),
        (4, "D", "inserted"),
    ]
    assert collect_row_counts(stored_df, "code", "city", "outcome") == Counter(expected)
    assert collect_row_counts(
        upsert_snapshots(namespace, spec, latest_df).drop("outcome")
    ) == collect_row_counts(stored_df.drop("outcome"))


def test_older_extract_does_not_overwrite_newer_value(spark, namespace):
    spec = TableSpec(
        "current",
        {"code": LONG, "city": TEXT, "last_seen": DATE, "outcome": TEXT},
        key=("code",),
    )
    upsert_snapshots(
        namespace, spec, make_df(spark, SNAPSHOT_SCHEMA, [(1, MARCH, "new")])
    )
    stored_df = upsert_snapshots(
        namespace,
        spec,
        make_df(spark, SNAPSHOT_SCHEMA, [(1, JANUARY, "old"), (2, JANUARY, "only")]),
    )
    assert collect_row_counts(stored_df) == Counter(
        [(1, "new", MARCH, "retained"), (2, "only", JANUARY, "inserted")]
    )


def test_incremental_load_assigns_surrogate_keys_only_to_new_people(
    spark, namespace, tmp_path
):
    def load_and_get_keys(extract_date, codes):
        people = [
            {
                "source_table": "sales_staff",
                "extract_date": extract_date,
                "person_code": code,
            }
            for code in codes
        ]
        keys = assign_surrogate_keys(
            spark, write_landing(tmp_path / str(extract_date), person=people), namespace
        )
        return dict(keys.select("person_code", "surrogate_key").collect())

    assert load_and_get_keys(MARCH, [30, 10]) == {10: 1, 30: 2}
    assert load_and_get_keys(APRIL, [30, 20, 5]) == {10: 1, 30: 2, 5: 3, 20: 4}
