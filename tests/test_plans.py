"""Tests for the physical plan properties that determine how the jobs scale."""

import re

import pytest

from hearthline.operators.attribute_rules import RuleReader
from hearthline.operators.crawl import Crawl, listing_records, trace_runs
from hearthline.operators.enrich import with_facts
from hearthline.operators.images import group_links_by_image, explode_listing_images
from hearthline.operators.messages import get_accepted_messages, get_latest_listings
from hearthline.operators.model_calls import parse_model_answers
from hearthline.operators.users import validate_responses, flatten_users
from hearthline.plans.steps import fetched_pages
from hearthline.sources.tables import read_table
from tests.support import get_physical_plan, settings


@pytest.fixture
def table(spark, sample_dir):
    untruncated_plan_conf = {
        "spark.sql.debug.maxToStringFields": 1_000,
        "spark.sql.maxMetadataStringLength": 1_000,
    }
    with settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": -1, **untruncated_plan_conf}
    ):
        yield lambda name: read_table(spark, sample_dir, name)


def find_plan_nodes(df, node_name):
    return [
        line
        for line in get_physical_plan(df).splitlines()
        if line.lstrip(" :+-").startswith(node_name)
    ]


def test_latest_listings_shuffle_once_after_partial_aggregation(table):
    plan = get_physical_plan(get_latest_listings(table("listing_messages")))
    assert plan.count("Exchange") == 1
    assert plan.index("Exchange") < plan.index("partial_max_by")


def test_json_is_parsed_in_jvm_and_not_reparsed_in_filters(table):
    for df in (
        get_latest_listings(table("listing_messages")),
        parse_model_answers(table("model_replies")).where("outcome = 'ok'"),
        flatten_users(validate_responses(table("user_responses"))),
    ):
        assert "Python" not in get_physical_plan(
            df
        ) and "Arrow" not in get_physical_plan(df)
        assert not [
            line
            for line in get_physical_plan(df).splitlines()
            if "Filter " in line and "from_json" in line
        ]


def test_offset_filter_is_pushed_down_to_file_scan(table):
    (scan,) = find_plan_nodes(
        get_accepted_messages(table("listing_messages")).where("msg_offset < 5"),
        "FileScan",
    )
    assert "LessThan(msg_offset,5)" in scan
    assert "msg_key" not in scan


def test_derived_fact_reads_only_its_source_column(table):
    plan = get_physical_plan(
        with_facts(table("stored_listings"), ["price_gbp"]).select("price_gbp")
    )
    assert "ReadSchema: struct<price:string>" in plan


@pytest.mark.parametrize("reader", [None, RuleReader()])
def test_crawl_scans_each_page_once_without_shuffling_html(table, reader):
    crawl = Crawl(
        *map(table, ("crawl_runs", "search_pages", "detail_pages", "model_replies")),
        reader,
    )
    plan_lines = get_physical_plan(listing_records(trace_runs(crawl))).splitlines()
    scan_indices = [
        index for index, line in enumerate(plan_lines) if "MapInArrow" in line
    ]
    assert len(scan_indices) == 2
    for index in scan_indices:
        subplan = "\n".join(plan_lines[index:])
        assert "Exchange" not in subplan[: subplan.index("FileScan")]


def test_html_from_each_scan_is_shuffled_at_most_once(spark, sample_dir, table, capsys):
    fetched_pages(spark, sample_dir).explain("formatted")
    shuffled_html_columns = re.findall(
        r"\) Exchange\nInput .*(html#\d+)", capsys.readouterr().out
    )
    assert len(shuffled_html_columns) == len(set(shuffled_html_columns)) >= 2


def test_links_per_image_are_limited_before_shuffle(table):
    listings_df = table("stored_listings")
    plan = get_physical_plan(
        group_links_by_image(explode_listing_images(listings_df, listings_df.pictures))
    )
    assert plan.count("Exchange") == 1
    assert "WindowGroupLimit" in plan[plan.index("Exchange") :]
