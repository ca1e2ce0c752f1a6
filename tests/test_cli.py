"""Tests for the CLI, run against the shared test SparkSession."""

import json

import pytest

from hearthline import cli
from hearthline.plans import snapshots, store
from hearthline.schemas import LISTING_COLUMNS
from hearthline.sources.topics import USER_TOPIC, FolderTopic
from tests.brute_force import crawl, users
from tests.brute_force.common import select_fields
from tests.expected import EXACT_JOBS, compute_expected_rows
from tests.support import assert_same_rows, load_tables, collect_rows


@pytest.fixture
def hearthline(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    return lambda *args: cli.main(list(map(str, args)))


def test_jobs_lists_every_job_with_description(hearthline, capsys):
    hearthline("jobs")
    descriptions_by_job = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert {job.__name__ for job in EXACT_JOBS} <= descriptions_by_job.keys()


def test_run_saves_result(hearthline, spark, odd_dir, tmp_path):
    hearthline(
        "run", "listing_amounts", "--data", odd_dir, "--save", tmp_path / "result"
    )
    assert_same_rows(
        collect_rows(spark.read.parquet(f"{tmp_path}/result")),
        compute_expected_rows(store.listing_amounts, odd_dir),
    )


def test_live_model_job_requires_model_url(hearthline, odd_dir):
    with pytest.raises(SystemExit, match="--model-url"):
        hearthline("run", "attributes_by_live_model", "--data", odd_dir)


def test_extract_then_consume_then_compact(hearthline, spark, odd_dir, tmp_path):
    hearthline("extract", "--data", odd_dir, "--out", tmp_path)
    hearthline(
        "consume",
        "--out",
        tmp_path,
        "--table",
        "property_streams.from_the_command_line",
    )
    hearthline(
        "compact",
        "--out",
        tmp_path,
        "--table",
        "property_streams.from_the_command_line",
    )
    expected = crawl.crawl_to_store(load_tables(odd_dir) | {"stored_listings": []})
    stored_rows = collect_rows(spark.table("property_streams.from_the_command_line"))
    assert_same_rows(
        stored_rows, [select_fields(row, *LISTING_COLUMNS) for row in expected]
    )


def test_feed_users_publishes_to_given_topics_directory(
    hearthline, spark, odd_dir, tmp_path
):
    hearthline(
        "feed-users",
        "--data",
        odd_dir,
        "--out",
        tmp_path / "feed",
        "--topics",
        tmp_path / "topics",
    )
    published_df = FolderTopic(f"{tmp_path}/topics", USER_TOPIC).read(spark)
    assert published_df.count() == len(users.user_feed(load_tables(odd_dir)))


def test_import_snapshots_is_idempotent(hearthline, spark, tmp_path):
    text = json.dumps(
        [{"link": "a", "price": "£1"}, {"link": "a"}], indent=4, ensure_ascii=False
    )
    (tmp_path / "homes_19-08-2024_08-08-30.json").write_text(text, encoding="utf-8")
    (tmp_path / "homes_20-08-2024_00-00-00.json").write_text("[]")
    for _ in range(2):
        hearthline(
            "import-snapshots",
            tmp_path,
            "--location-id",
            4,
            "--data",
            tmp_path / "data",
        )
    records = collect_rows(
        snapshots.snapshot_records(spark, f"{tmp_path}/data").orderBy("record_pos")
    )
    assert [
        (row["location_id"], row["taken_at"].day, row["price"]) for row in records
    ] == [(4, 19, "£1"), (4, 19, None)]
