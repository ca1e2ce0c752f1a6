"""Tests that history jobs decode and shuffle messages once, whether or not skewed links are split into slices."""

from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from hearthline.operators.messages import get_accepted_messages
from hearthline.operators.ordered import (
    SlicedWindow,
    lead_row,
    group_size,
    position,
    lag_row,
)
from hearthline.plans import history
from hearthline.session import SLICE_ROWS
from hearthline.sources.tables import read_table
from tests.expected import compute_expected_rows
from tests.odd_rows import make_timestamp, make_message
from tests.support import (
    assert_same_rows,
    get_physical_plan,
    collect_rows,
    settings,
    write_tables,
)

JOBS = [history.listing_versions, history.listing_field_changes]
SLICE_SIZES = [SLICE_ROWS.default, 8]


@pytest.fixture(scope="module")
def promoted_dir(spark, tmp_path_factory):
    """Write messages skewed to one link whose price stays constant across slices. Every third message is duplicated."""
    hot_key_payloads = [
        {"link": "promoted", "price": [None, "1", "", "1"][i // 20 % 4]}
        for i in range(100)
    ]
    regular_payloads = [
        {"link": "a"},
        {"link": "a", "pictures": []},
        {"link": "a", "pictures": ["x"]},
        {"link": "b"},
    ]
    # The invalid payloads are synthetic test data.
    invalid_payloads = [
        None,
        b'{"link": "a", "pri',
        {"price": "1"},
        {"link": ""},
        {"link": "a", "pictures": [None]},
    ]
    payloads = enumerate([*hot_key_payloads, *regular_payloads, *invalid_payloads])
    messages = [
        make_message(
            offset, payload, make_timestamp(hours=offset // 7), partition=offset % 2
        )
        for offset, payload in payloads
    ]
    return write_tables(
        tmp_path_factory.mktemp("promoted"), listing_messages=messages + messages[::3]
    )


@pytest.mark.parametrize("slice_rows", SLICE_SIZES)
@pytest.mark.parametrize("job", JOBS)
def test_messages_are_decoded_once_and_shuffled_once(
    spark, promoted_dir, monkeypatch, job, slice_rows
):
    monkeypatch.setattr(history, "save_table", lambda df, path: df)
    monkeypatch.setattr("hearthline.sources.tables.spread_if_small", lambda df: df)
    with settings(spark, {SLICE_ROWS.key: slice_rows}):
        result_df = job(spark, promoted_dir)
    assert_same_rows(collect_rows(result_df), compute_expected_rows(job, promoted_dir))
    plan_nodes = [
        line.lstrip(" :+-")
        for line in get_physical_plan(result_df)
        .partition("Initial Plan")[0]
        .splitlines()
    ]
    assert (
        len([node for node in plan_nodes if "Generate" in node and "[_parsed#" in node])
        == 1
    )
    shuffle_inputs = [
        child for node, child in pairwise(plan_nodes) if node.startswith("Exchange")
    ]
    slice_aggregates = [
        node for node in shuffle_inputs if "Aggregate" in node and "_slice#" in node
    ]
    assert len(shuffle_inputs) - len(slice_aggregates) == 1


@pytest.mark.parametrize("slice_rows", SLICE_SIZES)
def test_distinct_removes_only_exact_duplicates_and_keeps_null_keys(spark, slice_rows):
    rows = [("hot", i, None if i % 3 else "text") for i in range(40)]
    rows += [
        (None, 1, None),
        (None, 2, ""),
        ("tied", 1, None),
        ("tied", 1, ""),
        ("tied", 1, "text"),
    ]
    duplicated_df = spark.createDataFrame(rows * 2, "key string, id int, value string")
    with settings(spark, {SLICE_ROWS.key: slice_rows}):
        window = SlicedWindow.fit(duplicated_df, ["key"], ["id"])
    assert_same_rows(
        collect_rows(window.distinct(duplicated_df).select(*duplicated_df.columns)),
        collect_rows(duplicated_df.distinct()),
    )
    no_ties_df = duplicated_df.where(~F.col("key").eqNullSafe("tied"))
    window_functions = {
        "before": lag_row("value"),
        "after": lead_row("value"),
        "place": position(),
        "size": group_size(),
    }
    expected_df = SlicedWindow(["key"], ["id"], cuts=None).scan(
        no_ties_df.distinct(), **window_functions
    )
    assert_same_rows(
        collect_rows(
            window.scan(window.distinct(no_ties_df), **window_functions).select(
                *expected_df.columns
            )
        ),
        collect_rows(expected_df),
    )


def test_heavily_duplicated_messages_are_deduplicated_before_shuffle(spark, tmp_path):
    messages = [make_message(0, {"link": "a"})] * 500 + [
        make_message(1, {"link": "a", "price": "1"}),
        make_message(2, {"link": "b"}),
    ]
    deliveries_df = read_table(
        spark, write_tables(tmp_path, listing_messages=messages), "listing_messages"
    )
    with settings(spark, {SLICE_ROWS.key: 50}):
        deduplicated_df, _ = history._prepare_link_histories(deliveries_df)
    plan = get_physical_plan(deduplicated_df)
    expected_df = get_accepted_messages(deliveries_df)
    assert plan.rindex("Exchange hashpartitioning") < plan.rindex("HashAggregate")
    assert_same_rows(
        collect_rows(deduplicated_df.select(*expected_df.columns)),
        collect_rows(expected_df),
    )
