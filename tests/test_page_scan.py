"""Tests that page scans use bounded memory regardless of how many pages a task reads. The pages are synthetic."""

import sys

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from hearthline.operators import pages
from hearthline.website import DEFAULT_SITE
from tests.support import settings

MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def create_numbered_pages_df(spark, num_pages, html_length):
    """Create one partition of pages whose HTML starts with their id. Every seventh has null HTML (a failed fetch)."""
    html = F.when(
        F.col("id") % 7 != 0, F.rpad(F.col("id").cast("string"), html_length, " ")
    )
    return spark.range(num_pages, numPartitions=1).withColumns(
        {"url": F.format_string("/%d", "id"), "html": html}
    )


def test_scan_keeps_few_parsed_pages_in_memory(spark):
    sentinel = []

    def find_parts(html, site, wanted):
        # Each result references the sentinel, so its refcount tracks how many results are still in memory.
        return {
            "token": sentinel,
            "details_html": html.strip(),
            "plan_srcset": str(sys.getrefcount(sentinel)),
        }

    parts = ["details_html", "plan_srcset"]
    rows = pages._scan_pages(
        create_numbered_pages_df(spark, 1_002, 10_000), find_parts, parts, DEFAULT_SITE
    ).collect()
    assert [row[:3] for row in rows] == [
        (page_id, f"/{page_id}", str(page_id) if page_id % 7 else None)
        for page_id in range(1_002)
    ]
    assert max(int(row.plan_srcset or 0) for row in rows) < 50


@pytest.mark.parametrize("scan", [pages.scan_search_pages, pages.scan_detail_pages])
@pytest.mark.parametrize("chosen", [None, 1 << 20])
def test_scan_uses_small_arrow_batches_unless_size_is_configured(spark, scan, chosen):
    def get_batch_sizes(batches):
        for batch in batches:
            yield pa.record_batch({"size": [batch.nbytes]})

    pages_df = create_numbered_pages_df(spark, 2_000, 10_000)
    with settings(spark, {MAX_BATCH_BYTES_KEY: chosen or 1}):
        if chosen is None:
            spark.conf.unset(MAX_BATCH_BYTES_KEY)
        scan(pages_df, ["has_container", "has_root"])
        max_batch_bytes = (
            pages_df.mapInArrow(get_batch_sizes, "size long")
            .agg(F.max("size"))
            .first()[0]
        )
    assert max_batch_bytes == pytest.approx(chosen or 4 << 20, rel=0.05)
