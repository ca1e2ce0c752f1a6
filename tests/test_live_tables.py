"""Tests that live tables are up to date after each batch, despite out-of-order input and batch replays."""

import json
import random
import shutil

import pytest
from pyspark.errors import StreamingQueryException

from hearthline.schemas import USER_COLUMNS
from hearthline.session import STATE_BUCKETS
from hearthline.sources import keyed_table
from hearthline.sources.tables import stream_table
from hearthline.sources.topics import USER_TOPIC, FolderTopic
from hearthline.streaming import market, monitors, users
from hearthline.streaming.copies import MESSAGE_DEDUP_KEY, run_deduplicated_stream
from hearthline.streaming.live_table import LiveTable
from hearthline.streaming.runner import Until
from tests.expected import compute_expected_rows
from tests.odd_rows import (
    make_timestamp,
    make_message,
    make_edge_case_tables,
    make_profile_json,
    make_user_response,
)
from tests.support import (
    assert_same_rows,
    append_table_file,
    get_physical_plan,
    collect_rows,
    run_concurrently,
    settings,
    write_tables,
)

STREAMING_TABLES = (
    "listing_messages",
    "user_responses",
    "detail_pages",
    "model_replies",
)


def delete_last_commit(out_dir):
    """Delete the latest checkpoint commit to simulate a crash after a batch has written its output."""
    (commits_dir,) = out_dir.glob("position/*/commits")
    last_batch_id = max(
        int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
    )
    for name in (f"{last_batch_id}", f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)


def run_in_three_batches(spark, job, base_dir):
    """Run the job on randomly ordered batches with one simulated crash, yielding (output rows, cumulative input path)."""
    tables = make_edge_case_tables()
    source_dir = base_dir / "live"
    out_dir = base_dir / "out"
    cumulative_tables = {"stored_listings": tables["stored_listings"]}
    append_table_file(source_dir, "stored_listings", tables["stored_listings"])
    for name in STREAMING_TABLES:
        random.Random(name).shuffle(tables[name])
    for batch_index in range(3):
        for name in STREAMING_TABLES:
            append_table_file(source_dir, name, tables[name][batch_index::3])
            cumulative_tables[name] = (
                cumulative_tables.get(name, []) + tables[name][batch_index::3]
            )
        yield collect_rows(job(spark, str(source_dir), str(out_dir))), write_tables(
            base_dir / f"after-{batch_index}", **cumulative_tables
        )
        if batch_index == 1:
            delete_last_commit(out_dir)


@pytest.fixture(scope="module")
def runs(spark, tmp_path_factory, selected_jobs):
    base_dir = tmp_path_factory.mktemp("deliveries")
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(keyed_table.ChangeLog, "needs_compaction", lambda table: True)
        return run_concurrently(
            lambda job: list(run_in_three_batches(spark, job, base_dir / job.__name__)),
            selected_jobs,
        )


@pytest.mark.parametrize(
    "job",
    [
        users.user_feed,
        users.user_directory,
        monitors.stream_ingest_hourly,
        monitors.stream_model_error_rate,
        monitors.stream_page_reply_join,
        market.stream_new_listings,
        market.stream_price_drops,
        market.stream_market_spells,
        market.stream_district_prices,
    ],
)
def test_table_is_up_to_date_after_each_batch(runs, job):
    for actual, cumulative_dir in runs[job].result():
        assert_same_rows(actual, compute_expected_rows(job, cumulative_dir))


def test_late_message_merges_two_market_spells(spark, tmp_path):
    def run_and_get_spell_sizes(*days):
        source_dir = append_table_file(
            tmp_path,
            "listing_messages",
            [
                make_message(day, {"link": "a"}, make_timestamp(days=day))
                for day in days
            ],
        )
        return sorted(
            row["messages"]
            for row in collect_rows(
                market.stream_market_spells(spark, source_dir, f"{tmp_path}/out")
            )
        )

    assert run_and_get_spell_sizes(0, 28) == [1, 1]
    assert run_and_get_spell_sizes(14, 28) == [3]


def test_dedup_state_is_stored_as_bitmaps_and_filtered_by_day(
    spark, tmp_path, monkeypatch
):
    batch_counts = []
    lookups = []
    original_before = LiveTable.before

    def record_lookup(*args):
        state_df = original_before(*args)
        lookups.append(
            (state_df.count(), "EqualTo(_day" in get_physical_plan(state_df))
        )
        return state_df

    monkeypatch.setattr(LiveTable, "before", record_lookup)
    messages = [
        make_message(offset, b"{}", make_timestamp(days=offset // 640))
        for offset in range(1_290)
    ]
    for batch in (messages[:1_000] + messages[:1] * 500, messages[700:1_280]):
        stream = stream_table(
            spark,
            append_table_file(tmp_path, "listing_messages", batch),
            "listing_messages",
            "",
            1,
        )
        with settings(spark, {"spark.sql.maxMetadataStringLength": 1_000}):
            run_deduplicated_stream(
                stream,
                MESSAGE_DEDUP_KEY,
                lambda batch_df, _: batch_counts.append(batch_df.count()),
                f"{tmp_path}/out",
            )
    assert (batch_counts, lookups[1]) == ([1_000, 280], (6, True))


@pytest.mark.parametrize(
    "job",
    [
        market.stream_new_listings,
        market.stream_market_spells,
        market.stream_district_prices,
    ],
)
def test_later_batch_does_not_read_store_or_output_table(spark, tmp_path, job):
    append_table_file(tmp_path, "stored_listings", [{"link": "known"}])
    job(
        spark,
        append_table_file(
            tmp_path, "listing_messages", [make_message(0, {"link": "a"})]
        ),
        f"{tmp_path}/out",
    )
    existing_files = [
        *tmp_path.glob("out/table/**/*.parquet"),
        *tmp_path.glob("stored_listings.parquet/*"),
    ]
    original_contents = {file: file.read_bytes() for file in existing_files}
    # Temporarily corrupt the files so that the batch fails if it reads them.
    for file in existing_files:
        file.write_bytes(b"unreadable")
    job(
        spark,
        append_table_file(
            tmp_path, "listing_messages", [make_message(1, {"link": "b"})]
        ),
        f"{tmp_path}/out",
    )
    for file, content in original_contents.items():
        file.write_bytes(content)
    rows = collect_rows(job(spark, str(tmp_path), f"{tmp_path}/out", Until(batches=0)))
    assert sum(row.get("listings", 1) for row in rows) == 2


def test_links_share_state_buckets_and_bucket_count_ignores_config_changes(
    spark, tmp_path
):
    def make_listing_messages(link_ids, day, district, price):
        listing = {"address": f"1 Mill Lane, {district}", "price": price}
        return [
            make_message(
                day * 100 + link_id,
                listing | {"link": f"é/{link_id}"},
                make_timestamp(days=day),
            )
            for link_id in link_ids
        ]

    def run_district_prices(messages, num_buckets):
        source_dir = append_table_file(tmp_path, "listing_messages", messages)
        with settings(spark, {STATE_BUCKETS.key: num_buckets}):
            return sorted(
                market.stream_district_prices(
                    spark, source_dir, f"{tmp_path}/out"
                ).collect()
            )

    assert run_district_prices(
        make_listing_messages(range(60), 1, "AB1", "100"), 3
    ) == [("AB1", 60, 60, 6_000, 100.0)]
    district_updates = make_listing_messages(range(20), 2, "CD2", "POA")
    late_messages = make_listing_messages(range(10, 40), 0, "EF3", "7")
    duplicates = make_listing_messages(range(30, 50), 1, "AB1", "100")
    assert run_district_prices(district_updates + late_messages + duplicates, 7) == [
        ("AB1", 40, 40, 4_000, 100.0),
        ("CD2", 20, 0, 0, None),
    ]
    (checkpoint_dir,) = tmp_path.glob("out/position/*")
    assert spark.read.format("statestore").load(str(checkpoint_dir)).count() == 3


def test_listing_is_removed_from_price_drops_when_price_recovers(spark, tmp_path):
    def run_and_count_price_drops(prices_by_offset):
        messages = [
            make_message(offset, {"link": "a", "price": price})
            for offset, price in prices_by_offset.items()
        ]
        return market.stream_price_drops(
            spark,
            append_table_file(tmp_path, "listing_messages", messages),
            f"{tmp_path}/out",
        ).count()

    assert run_and_count_price_drops({0: "100", 1: "95"}) == 1
    assert (
        market.stream_price_drops(
            spark, str(tmp_path), f"{tmp_path}/out", Until(batches=0)
        ).count()
        == 1
    )
    assert run_and_count_price_drops({2: "96"}) == 0


def test_live_table_rejects_stream_with_missing_checkpoint(spark, odd_dir, tmp_path):
    monitors.stream_model_error_rate(spark, odd_dir, str(tmp_path))
    shutil.rmtree(tmp_path / "position")
    with pytest.raises(StreamingQueryException, match="lost its position"):
        monitors.stream_model_error_rate(spark, odd_dir, str(tmp_path))


def test_user_messages_include_all_fields_and_preserve_postcode_type(spark, tmp_path):
    postcodes = [123, "01", "123", None, 1.5, 'É "1"', {"z": 1, "a": "é"}]
    bodies = [
        make_profile_json("location.postcode", postcode) for postcode in postcodes
    ] + ["<html>"]
    data_dir = write_tables(
        tmp_path / "data",
        user_responses=[make_user_response(*entry) for entry in enumerate(bodies)],
    )
    users.user_feed(spark, data_dir, f"{tmp_path}/out")
    published_df = (
        FolderTopic(f"{tmp_path}/out/topics", USER_TOPIC)
        .read(spark)
        .orderBy("msg_offset")
    )
    published_users = [
        json.loads(row["msg_value"]) for row in collect_rows(published_df)
    ]
    assert [user["postcode"] for user in published_users] == postcodes
    assert all(
        sorted(user) == sorted(USER_COLUMNS) and user["first_name"] == "Zoë"
        for user in published_users
    )
    quarantine_df = spark.read.parquet(
        f"{tmp_path}/out/quarantine/responses", recursiveFileLookup=True
    )
    assert [
        (row["request_id"], row["reason"]) for row in collect_rows(quarantine_df)
    ] == [(len(postcodes), "malformed")]
