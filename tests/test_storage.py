"""Tests for namespaces and scratch storage."""

import logging
from collections import Counter
from dataclasses import replace
from pathlib import Path
from types import SimpleNamespace
from unittest.mock import Mock
from urllib.parse import urlparse

import pytest

from martwright.model.spec import INT, LONG, TEXT, TableSpec
from martwright.operators.binding import BindingError
from martwright.operators.ranges import build_range_filter
from martwright.session import map_in_parallel, once_per_key
from martwright.storage.appends import partition_by_batch, stage_append
from martwright.storage.inspection import count_rows, describe_columns, reset_and_report
from martwright.storage.namespace import Namespace
from martwright.storage.scratch import materialize, scratch_scope, get_shared_folder
from tests.support import make_df, collect_row_counts, count_scanned_rows

NOTES = TableSpec("notes", {"code": LONG, "year": INT, "note": TEXT}, key=("code",))
PARTITIONED_NOTES = replace(NOTES, name="yearly", partition_by="year")


def make_notes_df(spark, *rows):
    return make_df(spark, NOTES.schema, rows)


def get_input_files(df):
    return [Path(urlparse(uri).path) for uri in df.inputFiles()]


def test_create_preserves_existing_rows(spark, namespace):
    namespace.create([NOTES])
    namespace.append(NOTES, make_notes_df(spark, (1, 2020, "a")))
    namespace.create([NOTES])
    expected = [
        ("notes", "code", 1, "bigint", 1),
        ("notes", "year", 2, "int", 1),
        ("notes", "note", 3, "string", 1),
    ]
    assert collect_row_counts(describe_columns(namespace)) == Counter(expected)


def test_appends_resolve_columns_by_name_and_can_run_concurrently(spark, namespace):
    batch_dfs = [
        make_df(spark, "NOTE string, code int", [("x", code)]) for code in range(4)
    ]
    map_in_parallel(spark, lambda df: namespace.append(NOTES, df), batch_dfs)
    assert collect_row_counts(namespace.read(NOTES)) == Counter(
        (code, None, "x") for code in range(4)
    )
    with pytest.raises(BindingError):
        namespace.append(NOTES, make_df(spark, "colour string", [("red",)]))


def test_staged_writes_are_invisible_until_published_together(spark, namespace):
    old_snapshot_df = namespace.replace(NOTES, make_notes_df(spark, (1, 2020, "old")))
    staged_writes = [
        namespace.stage(spec, make_notes_df(spark, (2, 2021, "new"), (3, None, "new")))
        for spec in (NOTES, PARTITIONED_NOTES)
    ]
    assert count_rows(namespace) == {"notes": 1}
    namespace.publish(staged_writes)
    assert count_rows(namespace) == {"notes": 2, "yearly": 2}
    assert collect_row_counts(old_snapshot_df) == Counter([(1, 2020, "old")])


def test_full_overwrite_drops_other_partitions_and_partition_overwrite_preserves_them(
    spark, namespace
):
    namespace.replace(
        PARTITIONED_NOTES,
        make_notes_df(spark, (1, 2020, "a"), (2, 2021, "b"), (3, None, "c")),
    )
    namespace.publish(
        [
            namespace.stage_partitions(
                PARTITIONED_NOTES, make_notes_df(spark, (4, 2021, "d"), (5, 2022, "e"))
            )
        ]
    )
    assert collect_row_counts(namespace.read(PARTITIONED_NOTES), "code") == Counter(
        zip([1, 3, 4, 5])
    )
    assert collect_row_counts(
        namespace.replace(PARTITIONED_NOTES, make_notes_df(spark, (6, None, "f")))
    ) == Counter([(6, None, "f")])
    assert namespace.replace(PARTITIONED_NOTES, make_notes_df(spark)).isEmpty()


def test_new_catalog_restores_tables_and_marks_from_location(spark, tmp_path):
    location = str(tmp_path / "it's a folder")
    original = Namespace(spark, "first_session", location)
    original.append(NOTES, make_notes_df(spark, (1, 2020, "a")))
    original.replace(
        PARTITIONED_NOTES, make_notes_df(spark, (2, 2021, "b"), (3, None, "c")), mark=7
    )

    restored = Namespace(spark, "second_session", location)
    assert count_rows(restored) == {"notes": 1, "yearly": 2}
    assert restored.mark("yearly") == "7"


def test_interrupted_publish_is_completed_on_reopen(spark, namespace, monkeypatch):
    namespace.publish(
        [
            namespace.stage(spec, make_notes_df(spark, (1, 2020, "old")))
            for spec in (NOTES, PARTITIONED_NOTES)
        ]
    )
    staged_writes = [
        namespace.stage(spec, make_notes_df(spark, (2, 2021, "new")))
        for spec in (NOTES, PARTITIONED_NOTES)
    ]
    with monkeypatch.context() as patcher, pytest.raises(InterruptedError):
        patcher.setattr(
            "martwright.storage.namespace.repoint_table",
            Mock(side_effect=InterruptedError),
        )
        namespace.publish(staged_writes)
    assert namespace.read(NOTES).first().note == "old"

    reopened = Namespace(spark, namespace.name, namespace.location)
    assert [
        collect_row_counts(reopened.read(spec)) for spec in (NOTES, PARTITIONED_NOTES)
    ] == [Counter([(2, 2021, "new")])] * 2


def test_conflicting_write_fails_to_prevent_lost_update(spark, namespace):
    concurrent_writer = Namespace(spark, namespace.name, namespace.location)
    namespace.replace(NOTES, make_notes_df(spark, (1, 2020, "first")))
    with pytest.raises(FileExistsError):
        concurrent_writer.replace(NOTES, make_notes_df(spark, (2, 2020, "second")))
    assert namespace.read(NOTES).first().note == "first"


def test_reset_truncates_all_tables_in_namespace_and_nothing_outside(
    spark, namespace, caplog
):
    df = make_notes_df(spark, (1, 2020, "a/b"), (2, None, "c"))
    retained_files = get_input_files(namespace.replace(NOTES, df))
    namespace.replace(PARTITIONED_NOTES, df)
    df.write.partitionBy("year", "note").saveAsTable(f"{namespace.name}.foreign")
    spark.sql(f"CREATE VIEW {namespace.name}.a_view AS SELECT 1 AS one")
    namespace.audit.append(NOTES, df)

    with caplog.at_level(logging.INFO, "martwright"):
        report_df = reset_and_report(namespace)
    assert collect_row_counts(report_df) == Counter(
        (table, 2, 0, 3) for table in ("foreign", "notes", "yearly")
    )
    assert sum("emptied table" in message for message in caplog.messages) == 3
    assert namespace.audit.read(NOTES).count() == 2
    assert all(path.exists() for path in retained_files)

    namespace.reset()
    namespace.append(NOTES, df)
    assert count_rows(namespace) == {"foreign": 0, "notes": 2, "yearly": 0}


def test_unused_folders_lists_only_unreferenced_folders(spark, namespace):
    replaced_write = namespace.stage(NOTES, make_notes_df(spark, (1, 2020, "a")))
    partially_replaced_write = namespace.stage(
        PARTITIONED_NOTES, make_notes_df(spark, (1, 2020, "a"), (2, 2021, "b"))
    )
    namespace.publish([replaced_write, partially_replaced_write])
    updates_df = make_notes_df(spark, (3, 2021, "c"))
    namespace.publish(
        [
            namespace.stage(NOTES, updates_df),
            namespace.stage_partitions(PARTITIONED_NOTES, updates_df),
        ]
    )
    unpublished_write = namespace.stage(NOTES, updates_df)
    assert sorted(namespace.unused_folders()) == sorted(
        [replaced_write.folder, unpublished_write.folder]
    )

    shared_write = namespace.stage(PARTITIONED_NOTES, updates_df)
    namespace.publish(
        [
            namespace.adopt(
                replace(NOTES, name="one_year"), f"{shared_write.folder}/year=2021", 1
            )
        ]
    )
    assert shared_write.folder not in namespace.unused_folders()


def test_replace_evolves_schema_when_spec_adds_column(spark, namespace):
    namespace.replace(
        replace(NOTES, fields={"code": LONG}), make_notes_df(spark, (1, 2020, "a"))
    )
    assert collect_row_counts(
        namespace.replace(NOTES, make_notes_df(spark, (2, 2021, "b")))
    ) == Counter([(2, 2021, "b")])


def test_appended_partitions_are_compacted_without_data_loss(
    spark, namespace, monkeypatch
):
    monkeypatch.setattr("martwright.storage.appends.FOLD", 2)
    spec = partition_by_batch(NOTES)
    namespace.create([spec])
    for batch in range(18):
        rows = [(batch, 2020, "a")] * (batch % 3)
        namespace.publish([stage_append(namespace, spec, make_notes_df(spark, *rows))])
    assert collect_row_counts(namespace.read(spec), "code", "batch_id") == +Counter(
        {(n, n): n % 3 for n in range(18)}
    )
    assert spark.sql(f"SHOW PARTITIONS {namespace.name}.notes").count() <= 5


def test_range_filter_skips_most_appended_rows_for_sparse_keys(spark, namespace):
    spec = partition_by_batch(NOTES)
    namespace.create([spec])
    unsorted_df = spark.range(1_000_003, numPartitions=1).selectExpr(
        "id * 7919 % 1000003", "2020", "'a'"
    )
    namespace.publish([stage_append(namespace, spec, unsorted_df.toDF(*NOTES.columns))])
    keys_df = make_df(spark, "code bigint", zip([17, None, 999_990, 999_999]))
    candidates_df = namespace.read(spec).filter(build_range_filter(keys_df, "code"))
    assert count_scanned_rows(candidates_df) < 70_000
    assert candidates_df.join(keys_df, "code").count() == 3


def test_range_filter_covers_any_number_of_scattered_keys(spark):
    keys_df = spark.range(30_000).selectExpr("xxhash64(id) AS code")
    keys_df = keys_df.union(make_df(spark, "code bigint", zip([-(2**63), 2**63 - 1])))
    assert keys_df.filter(build_range_filter(keys_df, "code")).count() == 30_002
    assert keys_df.filter(build_range_filter(keys_df.limit(0), "code")).isEmpty()


def test_scratch_scope_deletes_temp_files_but_preserves_memoized_results(spark):
    memoized_fn = once_per_key(lambda label: materialize(spark.range(3), label))
    with scratch_scope(spark):
        temp_files = map_in_parallel(
            spark,
            lambda label: get_input_files(materialize(spark.range(3), label)),
            ["a", "b"],
        )
        memoized_df = memoized_fn("c")
    assert not any(path.exists() for paths in temp_files for path in paths)
    assert memoized_df.count() == 3
    assert get_input_files(memoized_df)[0].is_relative_to(
        urlparse(get_shared_folder(spark)).path
    )


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    assert (
        get_shared_folder(
            SimpleNamespace(
                sparkContext=context, conf={"spark.checkpoint.dir": "/shared"}
            )
        )
        == "/shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
