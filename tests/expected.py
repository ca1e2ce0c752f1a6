"""Expected output for jobs with exact results, computed from reference SQL or a brute-force implementation."""

from hearthline.plans import (
    attributes,
    attributes_sql,
    duplicates,
    duplicates_sql,
    extraction,
    history,
    market,
    market_sql,
    messages,
    messages_sql,
    pages,
    pages_sql,
    snapshots,
    store,
    store_sql,
    users,
)
from hearthline.streaming import consumer, monitors, monitors_sql
from hearthline.streaming import market as live_market
from hearthline.streaming import users as live_users
from tests.brute_force import crawl as plain_crawl
from tests.brute_force import pages as plain_pages
from tests.brute_force import snapshots as plain_snapshots
from tests.brute_force import store as plain_store
from tests.brute_force import topic as plain_topic
from tests.brute_force import users as plain_users
from tests.support import load_tables, run_sql

SQL_BY_JOB = {
    pages.search_frontier: pages_sql.SEARCH_FRONTIER,
    attributes.model_call_outcomes: attributes_sql.MODEL_CALL_OUTCOMES,
    attributes.model_usage_daily: attributes_sql.MODEL_USAGE_DAILY,
    messages.topic_partition_audit: messages_sql.TOPIC_PARTITION_AUDIT,
    store.store_completeness: store_sql.STORE_COMPLETENESS,
    store.listing_amounts: store_sql.LISTING_AMOUNTS,
    store.listing_features: store_sql.LISTING_FEATURES,
    market.district_market_summary: market_sql.DISTRICT_MARKET_SUMMARY,
    market.market_cube: market_sql.MARKET_CUBE,
    market.leasehold_costs: market_sql.LEASEHOLD_COSTS,
    market.price_outliers: market_sql.PRICE_OUTLIERS,
    market.district_bargains: market_sql.DISTRICT_BARGAINS,
    market.comparable_listings: market_sql.COMPARABLE_LISTINGS,
    duplicates.link_variants: duplicates_sql.LINK_VARIANTS,
    duplicates.shared_pictures: duplicates_sql.SHARED_PICTURES,
    duplicates.approx_similar_galleries: duplicates_sql.APPROX_SIMILAR_GALLERIES,
    duplicates.similar_address_pairs: duplicates_sql.SIMILAR_ADDRESS_PAIRS,
    monitors.stream_model_error_rate: monitors_sql.STREAM_MODEL_ERROR_RATE,
    monitors.stream_page_reply_join: monitors_sql.STREAM_PAGE_REPLY_JOIN,
}

# Each brute-force module defines a function with the same name as the job.
BRUTE_FORCE_JOBS_BY_MODULE = {
    plain_pages: [
        pages.search_cards,
        pages.gallery_sources,
        pages.detail_page_media,
        pages.details_blocks,
        pages.selector_drift_daily,
        attributes.attributes_by_rules,
    ],
    plain_crawl: [
        attributes.model_attributes,
        attributes.attributes_by_recorded_model,
        attributes.model_rule_agreement,
        attributes.model_answer_cache,
        pages.search_page_status,
        pages.detail_page_scan,
        pages.card_outcomes,
        pages.recrawl_queue,
        pages.crawl_run_report,
        extraction.listing_extraction,
        extraction.listing_extraction_by_rules,
        extraction.listing_extraction_lenient,
        extraction.listing_extraction_resume,
        extraction.run_snapshot_export,
        consumer.crawl_to_store,
        consumer.late_crawl_corrections,
    ],
    plain_topic: [
        messages.listing_messages_decode,
        messages.listing_message_rejects,
        messages.message_schema_drift,
        store.listing_store_merge,
        history.listing_versions,
        history.listing_field_changes,
        history.listing_best_known,
        history.price_changes,
        history.weekly_market_stock,
        history.repeat_price_index,
        duplicates.property_time_on_market,
        consumer.listing_consumer,
        consumer.listing_consumer_replay,
        consumer.listing_consumer_resume,
        consumer.quarantine_redrive,
        monitors.stream_ingest_hourly,
        live_market.stream_new_listings,
        live_market.stream_price_drops,
        live_market.stream_market_spells,
        live_market.stream_district_prices,
    ],
    plain_snapshots: [
        snapshots.snapshot_records,
        snapshots.snapshot_backfill,
        snapshots.snapshot_diff,
        snapshots.store_snapshot_reconcile,
    ],
    plain_users: [
        users.user_response_rejects,
        users.user_cohorts,
        live_users.user_feed,
        live_users.user_directory,
    ],
    plain_store: [
        market.district_price_levels,
        duplicates.duplicate_property_groups,
        store.stale_listing_archive,
    ],
}
REFERENCE_IMPLEMENTATIONS = {
    job: getattr(module, job.__name__)
    for module, jobs in BRUTE_FORCE_JOBS_BY_MODULE.items()
    for job in jobs
}
EXACT_JOBS = [*SQL_BY_JOB, *REFERENCE_IMPLEMENTATIONS]


def compute_expected_rows(job, data_dir):
    if job in SQL_BY_JOB:
        return run_sql(data_dir, SQL_BY_JOB[job]).to_pylist()
    return list(REFERENCE_IMPLEMENTATIONS[job](load_tables(data_dir)))
