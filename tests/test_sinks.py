import json
import time
from collections import Counter, defaultdict
from dataclasses import dataclass
from functools import partial
from pathlib import Path
from urllib.error import HTTPError

import pytest

from passagemill.jobs.indexing import push_to_search_server
from passagemill.plans import indexing
from passagemill.sources.endpoint import Endpoint
from passagemill.sources.sinks import (
    Delivery,
    FlakyFolderClient,
    write_to_sink,
    summarize_receipts,
)
from tests.support import get_file_mtimes, create_df, read_rows, collect_sorted_tuples

CHUNKS_SCHEMA = "chunk_id bigint, chunk string, embedding array<float>"


class RecordingFailingClient:
    """Sink client that fails every send and logs each call to a file."""

    def __init__(self, path, writer_no):
        self.path = path
        self.note("open")

    def note(self, event):
        with open(self.path, "a") as log_file:
            print(event, time.monotonic(), file=log_file)

    def send(self, batch_no, rows):
        self.note(f"send:{batch_no}:{len(rows)}")
        raise TimeoutError("no answer")

    def close(self):
        self.note("close")


def test_batched_sink_balances_full_batches_and_returns_receipt_per_row(
    spark, any_tables
):
    is_null_by_id = {
        row["chunk_id"]: row["embedding"] is None
        for row in read_rows(any_tables, "chunk_vectors")
    }
    receipts = indexing.batched_sink(spark, any_tables).collect()
    assert sorted((row.chunk_id, row.status == "failed") for row in receipts) == sorted(
        is_null_by_id.items()
    )
    batches_by_writer = defaultdict(lambda: defaultdict(list))
    for row in receipts:
        batches_by_writer[row.writer_no][row.batch_no].append(row)
    assert sorted(batches_by_writer) == list(range(len(batches_by_writer)))
    for batches in batches_by_writer.values():
        sizes = [len(batches[batch_no]) for batch_no in range(len(batches))]
        assert set(sizes[:-1]) <= {300} and 0 < sizes[-1] <= 300
        assert sum(sizes) <= 0.4 * len(receipts)
        for batch in batches.values():
            expected_attempts = (
                3 if any(is_null_by_id[row.chunk_id] for row in batch) else 2
            )
            assert {row.attempts for row in batch} == {expected_attempts}


def test_rebalance_distributes_all_rows_evenly(spark, sample_tables):
    row_counts = Counter(
        row.writer_no for row in indexing.rebalance(spark, sample_tables).collect()
    )
    assert row_counts.total() == len(read_rows(sample_tables, "chunk_vectors"))
    assert (
        sorted(row_counts) == [0, 1, 2]
        and max(row_counts.values()) - min(row_counts.values()) <= 1
    )


def test_retries_do_not_duplicate_rows_in_sink(spark, tmp_path):
    df = create_df(
        spark,
        [(i, "x", None if i % 7 == 0 else [1.0]) for i in range(50)],
        CHUNKS_SCHEMA,
    )
    client_factory = partial(FlakyFolderClient, str(tmp_path / "sink"))
    write_to_sink(
        df,
        client_factory,
        f"{tmp_path}/receipts",
        delivery=Delivery(batch_rows=4, pause_seconds=0),
    )
    stored = collect_sorted_tuples(spark.read.parquet(f"{tmp_path}/sink"), "chunk_id")
    assert stored == [(i,) for i in range(50) if i % 7]


def test_writer_opens_once_retries_pauses_after_full_batches_and_closes(
    spark, tmp_path
):
    df = create_df(spark, [(i, "x", [1.0]) for i in range(3)], CHUNKS_SCHEMA)
    log_path = tmp_path / "diary"
    delivery = Delivery(writers=1, batch_rows=2, pause_seconds=0.3)
    receipts = write_to_sink(
        df,
        partial(RecordingFailingClient, log_path),
        f"{tmp_path}/receipts",
        delivery=delivery,
    )
    expected = ("failed", 3, "TimeoutError('no answer')")
    assert (
        collect_sorted_tuples(receipts, "status", "attempts", "error_text")
        == [expected] * 3
    )
    events, timestamps = zip(
        *(line.split() for line in log_path.read_text().splitlines())
    )
    assert list(events) == ["open", *["send:0:2"] * 3, *["send:1:1"] * 3, "close"]
    assert float(timestamps[4]) - float(timestamps[3]) >= 0.3


def test_writer_numbers_are_contiguous_with_empty_partitions(spark, tmp_path):
    client_factory = partial(FlakyFolderClient, str(tmp_path / "sink"))
    df = create_df(spark, [(1, "x", [1.0])], CHUNKS_SCHEMA)
    delivery = Delivery(writers=7)
    receipts = write_to_sink(
        df, client_factory, f"{tmp_path}/receipts", delivery=delivery
    )
    assert collect_sorted_tuples(receipts, "writer_no", "batch_no") == [(0, 0)]


@dataclass(frozen=True)
class FakeSearchServer(Endpoint):
    """Stores the index mapping and documents as files, rejecting chunks with the text ``bad``."""

    folder: Path = Path()

    def exchange(self, request):
        mapping_path = self.folder / "mapping"
        if request.method == "HEAD" and not mapping_path.exists():
            raise HTTPError(request.full_url, 404, "", {}, None)
        if request.method == "PUT":
            with mapping_path.open("xb") as file:
                file.write(request.data)
        if request.method != "POST":
            return b""
        lines = list(map(json.loads, request.data.splitlines()))
        items = []
        for action, document in zip(lines[::2], lines[1::2]):
            items.append({"index": {"error": {}} if document["chunk"] == "bad" else {}})
            if document["chunk"] != "bad":
                (self.folder / f"{action['index']['_id']}.json").write_text(
                    json.dumps(document)
                )
        return json.dumps({"items": items}).encode()


def test_push_to_search_server_is_idempotent(spark, tmp_path):
    server = FakeSearchServer("http://search.test", folder=tmp_path)
    df = create_df(
        spark,
        [(1, "good", [0.123456, -0.5]), (2, "bad", [1.0, 0.0]), (3, "?", None)],
        CHUNKS_SCHEMA,
    )
    for run in ("first", "second"):
        receipts = push_to_search_server(
            df, server, "chunks", f"{tmp_path}/{run}", dim=2
        )
        assert collect_sorted_tuples(receipts, "chunk_id", "status") == [
            (1, "stored"),
            (2, "failed"),
        ]
    documents = [json.loads(path.read_text()) for path in tmp_path.glob("*.json")]
    assert documents == [{"chunk_id": 1, "chunk": "good", "em": [0.12346, -0.49999]}]
    mapping = json.loads((tmp_path / "mapping").read_text())
    assert mapping["mappings"]["properties"]["em"]["dims"] == 2
    assert collect_sorted_tuples(
        spark.read.parquet(f"{tmp_path}/first/rejected"), "chunk_id"
    ) == [(3,)]


def test_delivery_config_rejects_zero_writers():
    with pytest.raises(ValueError):
        Delivery(writers=0)


def test_delivery_report_covers_every_writer_without_resending(
    spark, any_tables, tmp_path
):
    rows = read_rows(any_tables, "chunk_vectors")
    row_counts = Counter(row["exec_date"] for row in rows)
    null_counts = Counter(row["exec_date"] for row in rows if row["embedding"] is None)
    client_factory = partial(FlakyFolderClient, str(tmp_path))
    delivery = Delivery(batch_rows=20, pause_seconds=0)
    report = indexing.delivery_report(spark, any_tables, client_factory, delivery)
    mtimes_before = get_file_mtimes(tmp_path)
    writer_stats = sorted(report.collect())
    assert get_file_mtimes(tmp_path) == mtimes_before
    assert [stats[:4] for stats in writer_stats] == [
        (day, writer_no, row_counts[day], null_counts[day])
        for day in sorted(row_counts)
        for writer_no in range(3)
    ]
    for stats in writer_stats:
        assert stats.n_batches == -(-(stats.rows_stored + stats.rows_failed) // 20)
        assert bool(stats.rows_failed) <= stats.n_abandoned <= stats.rows_failed
        assert stats.n_attempts == 2 * stats.n_batches + stats.n_abandoned
        row_counts[stats.exec_date] -= stats.rows_stored + stats.rows_failed
        null_counts[stats.exec_date] -= stats.rows_failed
    assert not any(row_counts.values()) and not any(null_counts.values())


def test_idle_writer_is_reported_with_zero_counts(spark):
    schema = "status string, writer_no int, batch_no int, attempts int"
    receipts = create_df(
        spark, [("stored", 0, 0, 3), ("failed", 0, 0, 3), ("stored", 0, 1, 1)], schema
    )
    assert collect_sorted_tuples(summarize_receipts(receipts, 2)) == [
        (0, 2, 1, 2, 1, 4),
        (1, 0, 0, 0, 0, 0),
    ]
