"""Tests for folder I/O, Kafka record conversion and batch job output tables."""

from collections import Counter
from types import SimpleNamespace

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from hearthline.plans import snapshots, store
from hearthline.schemas import LISTING_COLUMNS
from hearthline.sources.folders import read_batches, get_shared_folder, write_once
from hearthline.sources.tables import read_table
from hearthline.sources.topics import from_kafka_records, to_kafka_records
from tests.brute_force import topic
from tests.support import assert_same_rows, load_tables, collect_rows


def test_write_once_is_atomic_and_idempotent(spark, tmp_path):
    failing_df = spark.range(8, numPartitions=8).where("assert_true(id < 7) IS NULL")
    with pytest.raises(Exception, match="is not true"):
        write_once(failing_df, f"{tmp_path}/batch")
    assert read_batches(spark, str(tmp_path), "id bigint").isEmpty()
    write_once(spark.range(2), f"{tmp_path}/batch")
    write_once(spark.range(5), f"{tmp_path}/batch")
    assert read_batches(spark, str(tmp_path), "id bigint").count() == 2


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_shared_folder_requires_checkpoint_dir_on_cluster(master):
    session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_folder(session)
    session.conf["spark.checkpoint.dir"] = "hdfs:///shared"
    assert get_shared_folder(session) == "hdfs:///shared"


def test_kafka_record_round_trip_preserves_message_order(spark, odd_dir):
    messages_df = read_table(spark, odd_dir, "listing_messages").withColumn(
        "msg_revokes", F.expr("nullif(msg_offset, 7)")
    )
    broker_columns = {
        "partition": F.lit(3),
        "offset": F.lit(9).cast("bigint"),
        "timestamp": F.current_timestamp(),
    }
    records_df = to_kafka_records(messages_df).withColumns(broker_columns)
    received_df = from_kafka_records(records_df)
    assert_same_rows(
        collect_rows(received_df),
        collect_rows(messages_df.select(*received_df.columns)),
    )
    headerless_df = from_kafka_records(
        records_df.withColumn("headers", F.when(F.lit(False), F.col("headers")))
    )
    assert headerless_df.select("msg_partition", "msg_offset").distinct().collect() == [
        (3, 9)
    ]


def test_store_merge_is_idempotent(spark, odd_dir, tmp_path):
    store.listing_store_merge(spark, odd_dir, str(tmp_path))
    assert (
        tuple(spark.read.parquet(f"{tmp_path}/stored_listings.parquet").columns)
        == LISTING_COLUMNS
    )
    assert {"inserted", "updated"} <= {
        row["action"] for row in collect_rows(spark.read.parquet(f"{tmp_path}/actions"))
    }
    rejected_df = spark.read.parquet(f"{tmp_path}/quarantine/messages")
    assert_same_rows(
        collect_rows(rejected_df), topic.listing_message_rejects(load_tables(odd_dir))
    )
    (tmp_path / "listing_messages.parquet").symlink_to(
        f"{odd_dir}/listing_messages.parquet"
    )
    rerun_df = store.listing_store_merge(spark, str(tmp_path))
    assert {row["action"] for row in collect_rows(rerun_df)} == {
        "unchanged",
        "untouched",
    }
    with pytest.raises(AnalysisException, match="already exists"):
        store.listing_store_merge(spark, str(tmp_path), str(tmp_path))


def test_backfill_quarantines_invalid_files_and_records(spark, odd_dir, tmp_path):
    snapshots.snapshot_backfill(spark, odd_dir, str(tmp_path))

    def count_reasons(kind):
        return Counter(
            row["reason"]
            for row in collect_rows(spark.read.parquet(f"{tmp_path}/quarantine/{kind}"))
        )

    assert count_reasons("files") == {"unreadable": 12, "undated": 6}
    assert count_reasons("records").keys() == {"no_link", "empty_link", "null_picture"}
