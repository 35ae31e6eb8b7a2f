"""Tests for CSV, snapshot, table and file I/O. The malformed CSV records are synthetic."""

import os
from datetime import UTC, date, datetime
from pathlib import Path

import pytest

from passagemill.sources import csv_corpus, storage
from passagemill.sources.files import (
    RunFolder,
    copy_files,
    list_files,
    resolve_filesystem,
)
from passagemill.sources.parts import KeyedTable, MultipartTable
from passagemill.sources.snapshots import SnapshotStore
from passagemill.sources.tables import read_table
from tests.support import (
    assert_same_rows,
    inject_task_failure,
    get_file_mtimes,
    create_df,
    collect_sorted_tuples,
)

DAYS = [date(2025, 1, day) for day in range(1, 4)]


def write_files(root: Path, files: dict[str, bytes]) -> None:
    for name, content in files.items():
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_bytes(content)


def read_files(root: Path) -> dict[str, bytes]:
    return {name: (root / name).read_bytes() for name in get_file_mtimes(root)}


def test_csv_round_trip_preserves_rows_and_overwrites_existing_output(
    spark, any_tables, tmp_path
):
    answers = read_table(spark, any_tables, "answers")
    csv_path = f"{tmp_path}/c"
    parquet_path = f"{tmp_path}/p"
    storage.write_parquet(spark.range(3), parquet_path)
    csv_corpus.write_csv(answers, csv_path)
    assert_same_rows(
        csv_corpus.csv_to_parquet(spark, csv_path, parquet_path).toArrow(),
        answers.toArrow(),
    )


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_read_csv_preserves_embedded_line_breaks(spark, tmp_path, line_end):
    lines = [
        csv_corpus.HEADER,
        '"1";"";"a\r\nb\nc\rd ""e"" \\";""',
        '2;3;"";4',
        "3;;;",
        "4;; x ;-1",
        "",
    ]
    write_files(tmp_path, {"corpus.csv": line_end.join(lines).encode()})
    assert collect_sorted_tuples(
        csv_corpus.read_csv(spark, str(tmp_path), line_end=line_end)
    ) == [
        (1, None, 'a\r\nb\nc\rd "e" \\', None),
        (2, 3, "", 4),
        (3, None, None, None),
        (4, None, " x ", -1),
    ]


@pytest.mark.parametrize("target", ["", "notes.txt"])
def test_write_parquet_refuses_to_overwrite_non_parquet_data(spark, tmp_path, target):
    write_files(tmp_path, {"notes.txt": b"precious"})
    with pytest.raises(FileExistsError):
        storage.write_parquet(spark.range(1), str(tmp_path / target), replace=True)
    assert read_files(tmp_path) == {"notes.txt": b"precious"}


def test_read_csv_infers_schema_with_unnamed_column(spark, tmp_path):
    write_files(tmp_path, {"other.csv": b';body;score\n1;"a;b";\n2;c;0.5\n'})
    df = csv_corpus.read_csv(spark, str(tmp_path), schema=None)
    assert collect_sorted_tuples(df) == [(1, "a;b", None), (2, "c", 0.5)]


@pytest.mark.parametrize(
    "record", ["x;2;a;3", "1;2;a", "1;2;a;3;4", '1;2;"a"b";3', "1;2;a;1.5"]
)
def test_malformed_csv_record_fails_conversion(spark, tmp_path, record):
    write_files(
        tmp_path, {"csv/corpus.csv": f"{csv_corpus.HEADER}\n{record}\n".encode()}
    )
    with pytest.raises(
        Exception, match="FAILED_READ_FILE|TASK_WRITE_FAILED|does not fit"
    ):
        csv_corpus.csv_to_parquet(spark, f"{tmp_path}/csv", f"{tmp_path}/parquet")


def test_failed_conversion_preserves_existing_output(spark, tmp_path):
    write_files(
        tmp_path, {"csv/corpus.csv": f"{csv_corpus.HEADER}\nx;2;a;3\n".encode()}
    )
    storage.write_parquet(spark.range(3), f"{tmp_path}/parquet")
    mtimes_before = get_file_mtimes(tmp_path / "parquet")
    with pytest.raises(
        Exception, match="FAILED_READ_FILE|TASK_WRITE_FAILED|does not fit"
    ):
        csv_corpus.csv_to_parquet(spark, f"{tmp_path}/csv", f"{tmp_path}/parquet")
    assert get_file_mtimes(tmp_path / "parquet") == mtimes_before
    assert spark.read.parquet(f"{tmp_path}/parquet").count() == 3


def test_replaced_output_is_kept_in_hidden_directory(spark, tmp_path):
    for n_rows in (3, 5):
        storage.write_parquet(spark.range(n_rows), f"{tmp_path}/day=1", replace=True)
    (backup_dir,) = tmp_path.glob(".*.replaced")
    assert (
        spark.read.parquet(str(tmp_path)).count() == 5
        and (backup_dir / "_SUCCESS").exists()
    )


def test_malformed_records_are_quarantined_with_their_raw_text(spark, tmp_path):
    records = create_df(
        spark, [(1, "1;2;a;3"), (2, '1;2;"a;3')], "record_id bigint, raw_record string"
    )
    csv_corpus.import_records(records, f"{tmp_path}/out")
    assert collect_sorted_tuples(
        spark.read.parquet(f"{tmp_path}/out/status=ok"), "text"
    ) == [("a",)]
    assert collect_sorted_tuples(
        spark.read.parquet(f"{tmp_path}/out/status=malformed"), "raw_record"
    ) == [('1;2;"a;3',)]


def test_snapshot_rerun_overwrites_only_its_partition_even_when_empty(spark, tmp_path):
    schema = "exec_date date, n int"
    store = SnapshotStore(spark, str(tmp_path), schema)
    assert store.write_many(create_df(spark, list(zip(DAYS, range(3))), schema)) == DAYS
    mtimes_before = get_file_mtimes(store.path(DAYS[2]))
    store.write(create_df(spark, [], schema), DAYS[0])
    store.write_many(create_df(spark, [(DAYS[1], 9)], schema))
    assert store.dates() == DAYS and collect_sorted_tuples(store.read_all()) == [
        (DAYS[1], 9),
        (DAYS[2], 2),
    ]
    assert get_file_mtimes(store.path(DAYS[2])) == mtimes_before
    assert all(
        "2025-01-03" in name and ".zstd." in name
        for name in store.read(DAYS[2]).inputFiles()
    )
    with pytest.raises(FileNotFoundError):
        store.read(date(2024, 1, 1))


def test_writing_two_weeks_of_snapshots_avoids_sort(spark, tmp_path):
    store = SnapshotStore(spark, str(tmp_path), "exec_date date, n int")
    rows = [(date(2025, 1, 1 + n % 14), n) for n in range(500)]
    store.write_many(create_df(spark, rows, "exec_date date, n int"))
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    last_execution = (
        spark._jsparkSession.sharedState().statusStore().executionsList().last()
    )
    plan = last_execution.physicalPlanDescription()
    assert "WriteFiles" in plan and "Sort" not in plan
    assert collect_sorted_tuples(store.read_all()) == sorted(rows)
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters", None) is None


def test_write_many_handles_more_partitions_than_concurrent_writers(spark, tmp_path):
    store = SnapshotStore(spark, str(tmp_path), "exec_date date, n int")
    rows = [(date(2025, 1, 1 + n % 31), n) for n in range(500)]
    assert (
        len(
            store.write_many(
                create_df(spark, rows, "exec_date date, n int").coalesce(1)
            )
        )
        == 31
    )
    assert collect_sorted_tuples(store.read_all()) == sorted(rows)


def test_table_writes_are_atomic_and_idempotent_per_label(spark, tmp_path):
    table = MultipartTable(spark, str(tmp_path), "id bigint")
    assert collect_sorted_tuples(table.read()) == []
    assert [table.append(spark.range(2), "a") for _ in range(2)] == [2, 0]
    previous_df = table.read()
    with pytest.raises(Exception, match="stopped on purpose"):
        table.replace(inject_task_failure(spark.range(5, 9), "id = 8", "id"), "b")
    assert collect_sorted_tuples(table.read()) == [(0,), (1,)] and not table.holds("b")
    table.replace(table.read().selectExpr("id + 10 AS id"), "b")
    assert collect_sorted_tuples(table.read()) == [
        (10,),
        (11,),
    ] and collect_sorted_tuples(previous_df) == [(0,), (1,)]


def test_upserts_keep_latest_version_across_compactions(spark, tmp_path):
    schema = "key int, version int, item int"
    table = KeyedTable(spark, str(tmp_path), schema, ["key"], ["version"])
    table.upsert(create_df(spark, [(0, None, 0), (1, None, 0), (2, 99, 0)], schema))
    for step, version in enumerate([3, 1, 7, 2, 7, 5, 4, 6, 0]):
        rows = [(1, version, step), (1, version, -step), (2, version, step)]
        table.upsert(create_df(spark, rows, schema).coalesce(1), f"step {step}")
    assert collect_sorted_tuples(table.read()) == [
        (0, None, 0),
        (1, 7, -4),
        (1, 7, 4),
        (2, 99, 0),
    ]
    assert len(table.live_folders()) == 3 and table.holds("step 0")


def test_temporary_tables_cleans_up_only_tables_created_in_context(spark):
    outer_df = storage.materialize(spark.range(3))
    with storage.temporary_tables(spark):
        temp_files = storage.materialize(outer_df).inputFiles()
    assert temp_files and not any(storage.exists(spark, name) for name in temp_files)
    assert outer_df.count() == 3


def test_copy_files_copies_all_files_exactly_and_overwrites_existing(spark, tmp_path):
    files = {
        "top": b"\x00\xff",
        "d/_SUCCESS": b"",
        "d/.hidden": b"h",
        "d/ü 1%20#?/x.gz": b"not gzip",
    }
    source = tmp_path / "snap 100%"
    target = tmp_path / "live"
    write_files(source, files)
    write_files(target, {"top": b"much longer than the new content", "own": b"stays"})
    mtimes_before = get_file_mtimes(source)
    assert copy_files(spark, str(source), str(target)) == len(files)
    assert (
        read_files(target) == files | {"own": b"stays"}
        and get_file_mtimes(source) == mtimes_before
    )
    with pytest.raises(ValueError, match="overlap"):
        copy_files(spark, str(source), str(source / "d"))


def test_list_files_is_empty_for_missing_root(spark, tmp_path):
    assert list_files(spark, str(tmp_path / "nothing"), fan_out_levels=2).count() == 0


def test_expire_deletes_by_mtime_only_within_run_folder(spark, tmp_path):
    folder = RunFolder(spark, "retention")
    root = Path(resolve_filesystem(folder.root)[1])
    cutoff = datetime(2025, 1, 2, tzinfo=UTC).timestamp()
    mtime_offsets = {
        "2030-01-01/a": -1,
        "2030-01-01/_SUCCESS": -1,
        "2020-01-01/b": 0,
        "c": 1,
    }
    write_files(root, dict.fromkeys(mtime_offsets, b""))
    write_files(tmp_path, {"outside": b""})
    for path, offset in [
        (tmp_path / "outside", -1),
        *((root / name, offset) for name, offset in mtime_offsets.items()),
    ]:
        os.utime(path, (cutoff + offset, cutoff + offset))
    assert [folder.expire(date(2025, 1, 2)) for _ in range(2)] == [2, 0]
    assert (
        sorted(get_file_mtimes(root)) == ["2020-01-01/b", "c"]
        and (tmp_path / "outside").exists()
    )
