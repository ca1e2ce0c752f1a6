"""Tests that pages and replies arriving after their run was extracted give the same result as on-time input."""

import random
from collections import Counter

import pytest

from hearthline.plans.extraction import Extraction, summarise_card_history
from hearthline.plans.inputs import read_crawl, read_store
from hearthline.schemas import LISTING_COLUMNS
from hearthline.sources.folders import unique_suffix
from hearthline.sources.listing_store import open_store
from hearthline.sources.snapshots import read_snapshots
from hearthline.sources.topics import LISTING_TOPIC, FolderTopic
from hearthline.streaming.consumer import Consumer, crawl_to_store
from tests.brute_force import crawl as plain
from tests.brute_force.common import group_by, select_fields
from tests.odd_rows import (
    BASE_URL,
    make_timestamp,
    make_card,
    make_detail_page,
    make_edge_case_tables,
    response,
    make_search_page,
)
from tests.support import assert_same_rows, load_tables, collect_rows, write_tables

LANDING_TABLES = ("search_pages", "detail_pages", "model_replies")


def test_out_of_order_input_matches_full_recompute(spark, tmp_path):
    tables = make_edge_case_tables()
    out_dir = str(tmp_path / "out")
    for name in LANDING_TABLES:
        random.Random(name).shuffle(tables[name])
    for percent in (60, 85, 100):
        landed_tables = {
            name: tables[name][: len(tables[name]) * percent // 100]
            for name in LANDING_TABLES
        }
        data_dir = write_tables(tmp_path / f"data-{percent}", **tables | landed_tables)
        assert_same_rows(
            collect_rows(crawl_to_store(spark, data_dir, out_dir)),
            list(plain.crawl_to_store(load_tables(data_dir))),
        )
    expected_records = plain.listing_extraction(load_tables(data_dir))
    topic = FolderTopic(f"{out_dir}/topics", LISTING_TOPIC)
    assert_same_rows(
        collect_rows(Extraction(spark, topic, out_dir).records()), expected_records
    )
    records_by_run = group_by(expected_records, "run_id")
    for snapshot in collect_rows(read_snapshots(spark, f"{out_dir}/snapshots")):
        assert snapshot["listings"] == [
            select_fields(record, *LISTING_COLUMNS)
            for record in records_by_run[snapshot["run_id"]]
        ]
    published_count = topic.read(spark).count()
    crawl_to_store(spark, data_dir, out_dir)
    assert topic.read(spark).count() == published_count


def write_two_crawl_runs(data_dir, late_replies):
    """Write two crawl runs that share a link. The second is unfinished and also fetches a stored link and a new one."""
    fetches = [(1, "/both"), (2, "/both"), (2, "/stored"), (2, "/new")]
    replies = {0: response({"price": "first run"})} | late_replies
    page_defaults = {"url": "", "fetched_at": make_timestamp()}
    return write_tables(
        data_dir,
        crawl_runs=[
            {
                "run_id": run_id,
                "location_id": 1,
                "started_at": make_timestamp(days=run_id),
            }
            for run_id in (1, 2)
        ],
        search_pages=[
            page_defaults
            | {
                "search_id": run_id,
                "run_id": run_id,
                "page_num": 1,
                "html": make_search_page(*cards),
            }
            for run_id, cards in (
                (
                    run_id,
                    [
                        make_card(href)
                        for fetch_run_id, href in fetches
                        if fetch_run_id == run_id
                    ],
                )
                for run_id in (1, 2)
            )
        ],
        detail_pages=[
            page_defaults
            | {
                "detail_id": detail_id,
                "run_id": run_id,
                "url": BASE_URL + href,
                "html": make_detail_page(),
            }
            for detail_id, (run_id, href) in enumerate(fetches)
        ],
        model_replies=[
            {
                "detail_id": detail_id,
                "attempt": 1,
                "sent_at": make_timestamp(),
                "http_status": 200,
                "body": body,
            }
            for detail_id, body in replies.items()
        ],
        stored_listings=[{"link": f"{BASE_URL}/stored", "price": "stored"}],
    )


@pytest.mark.parametrize("adopted", [False, True])
def test_withdrawing_records_restores_previous_link_state(spark, tmp_path, adopted):
    initial_dir = write_two_crawl_runs(tmp_path / "early", {})
    corrected_dir = write_two_crawl_runs(tmp_path / "late", {1: response("no JSON")})
    out_dir = str(tmp_path / "out")
    table_name = f"default.corrected_{unique_suffix()}"
    if adopted:
        read_store(spark, initial_dir).write.saveAsTable(table_name)
    store = open_store(spark, f"{out_dir}/store", table_name)
    topic = FolderTopic(f"{out_dir}/topics", LISTING_TOPIC)
    if not adopted:
        store.seed(read_store(spark, initial_dir))
    extraction = Extraction(spark, topic, out_dir)
    consumer = Consumer(spark, store, out_dir, topic)

    def run_and_get_prices(data_dir, checkpoint_name="main"):
        extraction.run(read_crawl(spark, data_dir))
        consumer.run(topic.stream(spark), checkpoint_name)
        return {
            row["link"].removeprefix(BASE_URL): row["price"]
            for row in collect_rows(spark.table(table_name))
        }

    assert run_and_get_prices(initial_dir) == {
        "/both": None,
        "/stored": None,
        "/new": None,
    }
    assert (
        run_and_get_prices(corrected_dir)
        == run_and_get_prices(corrected_dir, "replay")
        == {"/both": "first run", "/stored": "stored"}
    )
    assert dict(extraction.done_runs().select("run_id", "revision").collect()) == {
        1: 0,
        2: 1,
    }
    change_counts = Counter(
        row["change"] for row in collect_rows(summarise_card_history(topic.read(spark)))
    )
    assert (change_counts, topic.read(spark).count()) == (
        {"unchanged": 1, "withdrawn": 3},
        4 + 3,
    )
    assert consumer.quarantine().isEmpty()
