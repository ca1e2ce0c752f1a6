"""Tests for the consumer and its listing store across batches, restarts, crashes and replays."""

import shutil
import time

import pytest
from pyspark.errors import StreamingQueryException

from hearthline.schemas import LISTING_COLUMNS
from hearthline.sources import keyed_table
from hearthline.sources.folders import unique_suffix
from hearthline.sources.listing_store import CatalogStore
from hearthline.sources.tables import stream_table
from hearthline.streaming.consumer import Consumer
from hearthline.streaming.runner import Until
from tests.odd_rows import make_timestamp, make_message
from tests.support import (
    append_table_file,
    get_physical_plan,
    collect_rows,
    write_tables,
)


@pytest.fixture
def consumer(spark, tmp_path):
    store = CatalogStore(
        spark, f"{tmp_path}/the agent's store", f"test_{unique_suffix()}.properties"
    )
    return Consumer(spark, store, str(tmp_path))


def run_consumer(consumer, *messages, batches=1, **options):
    if messages:
        append_table_file(consumer.folder, "listing_messages", list(messages))
    stream = stream_table(
        consumer.spark, consumer.folder, "listing_messages", consumer.folder, batches
    )
    consumer.run(stream, **options)
    return {
        row["link"]: row
        for row in collect_rows(consumer.spark.table(consumer.store.name))
    }


def count_deliveries(consumer):
    return sum(entry["deliveries"] for entry in collect_rows(consumer.ledger()))


def test_upsert_replaces_whole_rows_and_ignores_late_or_rejected_messages(consumer):
    initial_fields = {"price": "1", "floor_plan": "plan", "pictures": ["u"]}
    run_consumer(
        consumer,
        *[
            make_message(
                offset, {"link": link} | initial_fields, make_timestamp(hours=1)
            )
            for offset, link in enumerate("abc")
        ],
    )
    listings = run_consumer(
        consumer,
        make_message(
            3, {"link": "a", "price": "", "pictures": []}, make_timestamp(hours=2)
        ),
        make_message(4, {"link": "b", "price": "late"}, make_timestamp(hours=0)),
        make_message(5, {"link": "c", "pictures": [None]}, make_timestamp(hours=2)),
    )
    assert list(listings["a"].items()) == list(
        (dict.fromkeys(LISTING_COLUMNS) | {"link": "a", "price": ""}).items()
    )
    assert listings["b"]["price"] == listings["c"]["price"] == "1"
    assert [
        (row["msg_offset"], row["reason"])
        for row in collect_rows(consumer.quarantine())
    ] == [(5, "null_picture")]


def test_stopped_consumer_resumes_without_reprocessing_batches(consumer):
    for offset in range(3):
        append_table_file(
            consumer.folder,
            "listing_messages",
            [make_message(offset, {"link": str(offset)})],
        )
    assert len(run_consumer(consumer, batches=3, until=Until(batches=1))) == 1
    assert len(run_consumer(consumer, batches=3)) == 3
    batch_names = [consumer.position().batch_name(batch_id) for batch_id in (0, 1, 2)]
    assert (
        sorted(entry["batch"] for entry in collect_rows(consumer.ledger()))
        == batch_names
    )
    run_consumer(consumer, until=Until(batches=1))
    assert count_deliveries(consumer) == 3


def test_batch_retry_after_crash_before_commit_is_idempotent(consumer):
    class CrashingConsumer(Consumer):
        def apply_batch(self, *args):
            super().apply_batch(*args)
            raise RuntimeError("lost before the position was saved")

    with pytest.raises(StreamingQueryException):
        run_consumer(
            CrashingConsumer(consumer.spark, consumer.store, consumer.folder),
            make_message(0, {"link": "a"}),
            make_message(1, b"x"),
        )
    assert list(run_consumer(consumer)) == ["a"]
    assert (
        count_deliveries(consumer),
        consumer.quarantine().count(),
        consumer.store.rows.log().count(),
    ) == (2, 1, 1)


def test_replay_leaves_store_and_quarantine_unchanged(consumer):
    run_consumer(
        consumer, make_message(0, {"link": "a", "price": "old"}), make_message(1, b"x")
    )
    listings = run_consumer(consumer, make_message(2, {"link": "a", "price": "new"}))
    assert (
        run_consumer(consumer, batches=2, position="again", until=Until(batches=1))
        == listings
    )
    assert consumer.quarantine().count() == 1


def test_checkpoint_loss_does_not_drop_messages(consumer):
    run_consumer(consumer, make_message(0, {"link": "a"}))
    shutil.rmtree(f"{consumer.folder}/positions")
    assert sorted(run_consumer(consumer, make_message(1, {"link": "b"}))) == ["a", "b"]
    assert count_deliveries(consumer) == 2


def test_consumer_stops_after_time_limit(consumer):
    assert list(run_consumer(consumer, make_message(0, {"link": "a"}))) == ["a"]
    stream = stream_table(
        consumer.spark, consumer.folder, "listing_messages", consumer.folder
    )
    start_time = time.monotonic()
    consumer.run(stream, until=Until(seconds=3))
    assert 3 <= time.monotonic() - start_time < 30
    assert not consumer.spark.streams.active


def test_store_recovers_rows_after_catalog_entries_are_dropped(spark, consumer):
    listings = run_consumer(consumer, make_message(0, {"link": "a"}))
    spark.sql(f"DROP VIEW {consumer.store.name}")
    spark.sql(f"DROP TABLE {consumer.store.name}_log")
    assert run_consumer(consumer) == listings


def test_store_compacts_when_change_log_exceeds_threshold(consumer, monkeypatch):
    run_consumer(consumer, make_message(0, {"link": "a", "price": "0"}))
    monkeypatch.setattr(keyed_table, "COMPACT_ABOVE_BYTES", 0)
    assert (
        run_consumer(consumer, make_message(2, {"link": "a", "price": "2"}))["a"][
            "price"
        ]
        == "2"
    )
    assert consumer.spark.table(f"{consumer.store.name}_log").count() == 1
    assert (
        run_consumer(consumer, make_message(1, {"link": "a", "price": "late"}))["a"][
            "price"
        ]
        == "2"
    )


def test_link_filter_is_pushed_down_to_file_scan(spark, consumer):
    consumer.store.ensure()
    assert "EqualTo(link,a)" in get_physical_plan(
        spark.table(consumer.store.name).where("link = 'a'")
    )


def test_growing_source_file_is_consumed_without_duplicates(consumer):
    messages = [make_message(offset, {"link": str(offset)}) for offset in range(9)]
    for count in (3, 9, 9):
        write_tables(consumer.folder, listing_messages=messages[:count])
        assert len(run_consumer(consumer)) == count_deliveries(consumer) == count
