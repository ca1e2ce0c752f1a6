"""Tests for the consumer's target table and the store's redrive, republish and archive jobs."""

import re
from collections import Counter
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from hearthline.operators.messages import get_accepted_deliveries, get_latest_listings
from hearthline.plans.store import stale_listing_archive, build_store_messages
from hearthline.schemas import LISTING_COLUMNS, listing_ddl
from hearthline.session import BROADCAST_ROWS
from hearthline.sources.folders import unique_suffix
from hearthline.sources.listing_store import (
    STORE_TABLE,
    CassandraStore,
    CatalogStore,
    open_store,
    derive_table_name,
)
from hearthline.sources.tables import read_table
from hearthline.streaming.consumer import listing_consumer, quarantine_redrive
from tests.expected import compute_expected_rows
from tests.odd_rows import make_timestamp, make_message
from tests.support import (
    assert_same_rows,
    get_physical_plan,
    collect_rows,
    settings,
    write_tables,
)


def write_listing_messages(folder, *listings):
    return write_tables(
        folder, listing_messages=[make_message(*entry) for entry in enumerate(listings)]
    )


def collect_prices_by_link(df):
    return dict(df.select("link", "price").collect())


def create_preexisting_table(spark, transform=lambda df: df):
    table_name = f"default.owned_{unique_suffix()}"
    listings_df = spark.createDataFrame(
        [{"link": link, "price": "1", "title": "t"} for link in ("a", "b", "")],
        listing_ddl(),
    )
    transform(
        listings_df.select(F.lit("theirs").alias("note"), *sorted(LISTING_COLUMNS))
    ).write.saveAsTable(table_name)
    return table_name


def test_upsert_into_existing_table_preserves_other_rows_and_columns(spark, tmp_path):
    table_name = create_preexisting_table(spark)
    columns = spark.table(table_name).columns
    files = spark.table(table_name).inputFiles()
    messages = [
        make_message(0, {"link": "a", "price": "2"}, make_timestamp(hours=2)),
        make_message(1, {"link": "c", "price": "3"}),
        make_message(2, {"link": "a", "price": "late"}, make_timestamp(hours=1)),
    ]
    data_dir = write_tables(tmp_path / "data", listing_messages=messages)
    assert listing_consumer(spark, data_dir, f"{tmp_path}/out", table_name).columns == [
        *LISTING_COLUMNS,
        "note",
    ]
    assert spark.table(table_name).columns == columns
    assert sorted(
        spark.table(table_name).select("link", "price", "title", "note").collect()
    ) == [
        ("", "1", "t", "theirs"),
        ("a", "2", None, "theirs"),
        ("b", "1", "t", "theirs"),
        ("c", "3", None, None),
    ]
    original_paths = [Path(file.removeprefix("file://")) for file in files]
    assert all(path.exists() for path in original_paths)
    assert len(list(Path(f"{original_paths[0].parent}-versions").iterdir())) == 2


def test_upsert_scans_existing_table_once_for_keys_and_once_for_data(
    spark, tmp_path, monkeypatch
):
    table_name = create_preexisting_table(spark)
    plans = []
    listings_df = get_accepted_deliveries(
        read_table(
            spark, write_listing_messages(tmp_path, {"link": "a"}), "listing_messages"
        )
    )

    def capture_plans(cls, method_name, get_df):
        original_method = getattr(cls, method_name)

        def wrapper(self, *args):
            plans.append(get_physical_plan(get_df(self)))
            return original_method(self, *args)

        monkeypatch.setattr(cls, method_name, wrapper)

    capture_plans(type(listings_df), "checkpoint", lambda df: df)
    for method_name in ("parquet", "save"):
        capture_plans(DataFrameWriter, method_name, lambda writer: writer._df)
    open_store(spark, f"{tmp_path}/store", table_name).upsert(listings_df)
    assert "".join(plans).count(f"FileScan parquet spark_catalog.{table_name}") == 2


def test_existing_duplicate_and_null_keys_survive_batch_replay_and_revocation(
    spark, tmp_path
):
    def add_duplicate_and_null_keys(df):
        template_df = df.where("link = 'a'")
        return df.union(template_df.withColumn("note", F.lit(None))).union(
            template_df.withColumn("link", F.lit(None))
        )

    def collect_row_counts():
        return Counter(
            map(
                tuple, spark.table(table_name).select("link", "price", "note").collect()
            )
        )

    table_name = create_preexisting_table(spark, add_duplicate_and_null_keys)
    original_counts = collect_row_counts()
    store = open_store(spark, f"{tmp_path}/store", table_name)
    data_dir = write_listing_messages(
        tmp_path,
        {"link": "a", "price": "late"},
        {"link": "b"},
        {"link": "a", "price": "2"},
        {"link": "c"},
    )
    listings_df = get_accepted_deliveries(
        read_table(spark, data_dir, "listing_messages")
    )
    listings_df = listings_df.withColumn(
        "msg_partition", F.col("msg_partition").cast("bigint")
    )
    batch_filters = {
        "first": "msg_offset >= 2",
        "empty": "msg_offset < 0",
        "late": "msg_offset < 2",
    }
    for batch_id in [*batch_filters, "late"]:
        store.upsert(listings_df.where(batch_filters[batch_id]), batch_id)
    upserted_rows = [
        ("a", "2", "theirs"),
        ("a", "2", None),
        ("b", None, "theirs"),
        ("c", None, None),
    ]
    assert collect_row_counts() == Counter(
        [(None, "1", "theirs"), ("", "1", "theirs"), *upserted_rows]
    )
    store.revoke(listings_df, listings_df.limit(0))
    assert collect_row_counts() == original_counts


@pytest.mark.parametrize(
    "change",
    [lambda df: df.drop("tenure"), lambda df: df.withColumn("tenure", F.lit(1))],
)
def test_rejects_incompatible_schema_without_modifying_table(spark, tmp_path, change):
    table_name = create_preexisting_table(spark, change)
    with pytest.raises(ValueError, match="lacks the columns tenure string"):
        listing_consumer(
            spark, write_listing_messages(tmp_path, {"link": "a"}), table=table_name
        )
    assert collect_prices_by_link(spark.table(table_name)) == dict.fromkeys(
        ["a", "b", ""], "1"
    )


def test_second_job_reuses_store_with_same_table_name(spark, tmp_path):
    table_name = f"test_{unique_suffix()}.properties"
    listing_consumer(
        spark,
        write_listing_messages(tmp_path / "first", {"link": "a"}),
        f"{tmp_path}/first/out",
        table_name,
    )
    listing_consumer(
        spark,
        write_listing_messages(tmp_path / "second", {"link": "b"}),
        f"{tmp_path}/second/out",
        table_name,
    )
    assert collect_prices_by_link(spark.table(table_name)).keys() == {"a", "b"}
    with pytest.raises(ValueError, match="already names"):
        CatalogStore(spark, f"{tmp_path}/third", table_name).ensure()


def test_default_table_points_to_latest_trial_run(spark, tmp_path):
    first_run_df = listing_consumer(
        spark, write_listing_messages(tmp_path / "first", {"link": "a"})
    )
    listing_consumer(spark, write_listing_messages(tmp_path / "second", {"link": "b"}))
    assert (
        list(collect_prices_by_link(first_run_df)),
        list(collect_prices_by_link(spark.table(STORE_TABLE))),
    ) == (["a"], ["b"])


def count_shuffled_rows(df):
    """Execute the DataFrame and return the total row count across its shuffle stages."""
    df.collect()
    execution = df._jdf.queryExecution()
    plan = df.sparkSession._jvm.PythonSQLUtils.explainString(execution, "formatted")
    return sum(
        map(
            float,
            re.findall(
                r"ShuffleQueryStage \(\d+\), Statistics\(.*rowCount=([^)]+)\)", plan
            ),
        )
    )


# Expected shuffle: two changed rows, their two bitmap words and one base row. A one-word bitmap adds about 2 in 64 other base rows as false positives.
@pytest.mark.parametrize(
    ("bitmap_words", "most_shuffled"), [(BROADCAST_ROWS.default, 5), (1, 50)]
)
def test_full_read_avoids_shuffling_most_unchanged_rows(
    spark, tmp_path, bitmap_words, most_shuffled
):
    store = CatalogStore(
        spark, f"{tmp_path}/store", derive_table_name(spark, str(tmp_path))
    )
    store.seed(
        spark.createDataFrame(
            [{"link": str(link), "price": "old"} for link in range(900)], listing_ddl()
        )
    )
    store.ensure()
    assert "Exchange" not in get_physical_plan(store.read())
    data_dir = write_listing_messages(
        tmp_path / "data",
        {"link": "7", "price": "changed"},
        {"link": "x", "price": "new"},
    )
    store.upsert(
        get_accepted_deliveries(read_table(spark, data_dir, "listing_messages"))
    )
    with settings(spark, {BROADCAST_ROWS.key: bitmap_words}):
        current_df = store.read()
    assert 0 < count_shuffled_rows(current_df) <= most_shuffled
    assert collect_prices_by_link(current_df) == dict.fromkeys(
        map(str, range(900)), "old"
    ) | {"7": "changed", "x": "new"}
    assert_same_rows(collect_rows(current_df), collect_rows(spark.table(store.name)))


def test_cassandra_store_runs_ddl_and_writes_one_timestamped_row_per_link(
    spark, tmp_path
):
    statements, writes = [], []
    store = CassandraStore(SimpleNamespace(sql=statements.append), "ring")
    store.write = lambda df: writes.append(
        {row["link"]: row for row in collect_rows(df)}
    )
    store.ensure()
    assert statements == [
        "CREATE NAMESPACE IF NOT EXISTS ring.property_streams "
        "WITH DBPROPERTIES (class = 'SimpleStrategy', replication_factor = '3')",
        f"CREATE TABLE IF NOT EXISTS ring.{STORE_TABLE} ({listing_ddl()}) USING cassandra PARTITIONED BY (link)",
    ]
    data_dir = write_listing_messages(
        tmp_path,
        {"link": "a", "price": "1"},
        {"link": "a", "price": "2"},
        {"link": "b", "price": "3"},
    )
    listings_df = get_accepted_deliveries(
        read_table(spark, data_dir, "listing_messages")
    )
    base_micros = make_timestamp().timestamp() * 1e6
    store.upsert(listings_df)
    store.revoke(
        listings_df.where("msg_offset > 0"), listings_df.where("msg_offset = 0")
    )
    assert (
        list(writes[0]["a"]) == list(writes[1]["a"]) == [*LISTING_COLUMNS, "written_at"]
    )
    assert [
        {
            link: (row["price"], row["written_at"] - base_micros)
            for link, row in rows.items()
        }
        for rows in writes
    ] == [
        {"a": ("2", 0), "b": ("3", 0)},
        {"a": ("1", 1), "b": (None, 1)},
    ]


def test_republished_row_is_superseded_by_any_crawl_or_later_republish(spark, tmp_path):
    def build_republished_messages(price):
        stored_df = spark.createDataFrame(
            [{"link": link, "price": price} for link in "ab"], listing_ddl()
        )
        return build_store_messages(stored_df).checkpoint()

    crawled_df = read_table(
        spark,
        write_listing_messages(tmp_path, {"link": "a", "price": "crawled"}),
        "listing_messages",
    )
    messages_df = (
        build_republished_messages("first")
        .union(build_republished_messages("second"))
        .unionByName(crawled_df, allowMissingColumns=True)
    )
    assert collect_prices_by_link(get_latest_listings(messages_df)) == {
        "a": "crawled",
        "b": "second",
    }


def test_redrive_stores_repaired_messages_without_overwriting_newer_rows(
    spark, tmp_path
):
    messages = [
        make_message(0, {"link": "a", "price": "old"}),
        make_message(1, {"link": "a", "price": "repaired", "pictures": [None]}),
        make_message(2, {"price": "outdated"}) | {"msg_key": b"b"},
        make_message(3, {"link": "b", "price": "newer"}),
        make_message(4, {"link": "", "price": "by key"}) | {"msg_key": b"c"},
        make_message(5, {"price": "lost"}) | {"msg_key": b"\xff"},
    ]
    data_dir = write_tables(tmp_path / "data", listing_messages=messages)
    output_dir = f"{tmp_path}/out"
    for _ in range(2):
        outcomes = dict(
            quarantine_redrive(spark, data_dir, output_dir)
            .select("msg_offset", "outcome")
            .collect()
        )
        assert outcomes == {
            1: "stored",
            2: "superseded",
            4: "stored",
            5: "unrepairable",
        }
        assert collect_prices_by_link(
            spark.table(derive_table_name(spark, output_dir))
        ) == {"a": "repaired", "b": "newer", "c": "by key"}


def test_archive_recovers_from_failure_without_data_loss_or_duplicates(
    spark, odd_dir, tmp_path, monkeypatch
):
    def simulate_failure(*_):
        raise RuntimeError("lost before the rows left the store")

    with monkeypatch.context() as patch, pytest.raises(RuntimeError):
        patch.setattr(CatalogStore, "remove", simulate_failure)
        stale_listing_archive(spark, odd_dir, str(tmp_path))
    expected = compute_expected_rows(stale_listing_archive, odd_dir)
    for _ in range(2):
        assert_same_rows(
            collect_rows(stale_listing_archive(spark, odd_dir, str(tmp_path))), expected
        )
    archived_count = spark.read.parquet(
        f"{tmp_path}/archive", recursiveFileLookup=True
    ).count()
    assert archived_count == sum(row["held_in"] == "archive" for row in expected) > 0
