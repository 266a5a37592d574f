"""Check the schema and rows of each built-in job with an exact result against its reference SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from millrace.jobs import (
    counts,
    counts_sql,
    exports,
    exports_sql,
    file_feeds,
    file_feeds_sql,
    health,
    health_sql,
    indexing,
    indexing_sql,
    joins,
    joins_sql,
    progress,
    progress_sql,
    recovery,
    recovery_sql,
    reshaping,
    reshaping_sql,
    topic_feeds,
    topic_feeds_sql,
)
from tests.support import assert_matches_sql

EXPECTED = {
    file_feeds.csv_people_to_index: file_feeds_sql.INDEXED_PEOPLE,
    file_feeds.csv_people_to_json_folder: file_feeds_sql.ENRICHED_PEOPLE,
    file_feeds.csv_people_to_topic: file_feeds_sql.PEOPLE_MESSAGES,
    file_feeds.name_prefix_extract: file_feeds_sql.NAMES_WITH_PREFIX,
    file_feeds.json_feed_by_name: file_feeds_sql.NESTED_PEOPLE,
    file_feeds.csv_options_typed: file_feeds_sql.TYPED_ACCOUNTS,
    file_feeds.csv_quarantine: file_feeds_sql.QUARANTINED_LINES,
    file_feeds.quarantine_replay: file_feeds_sql.LINES_BY_OUTCOME,
    file_feeds.text_files_without_schema: file_feeds_sql.ROSTER_LINES,
    file_feeds.paced_file_catch_up: file_feeds_sql.FILES_BY_BATCH,
    topic_feeds.topic_to_enriched_topic: topic_feeds_sql.WRAPPED_MESSAGES,
    topic_feeds.topics_to_json_folder: topic_feeds_sql.ARCHIVED_MESSAGES,
    topic_feeds.topic_to_index: topic_feeds_sql.INDEXED_INTAKE_PEOPLE,
    topic_feeds.topic_replay_from_time: topic_feeds_sql.RECORDS_FROM_TIME,
    topic_feeds.topic_json_flatten: topic_feeds_sql.FLAT_INTAKE,
    topic_feeds.gateway_log_parse: topic_feeds_sql.GATEWAY_REQUESTS,
    topic_feeds.payload_field_census: topic_feeds_sql.FIELD_PROFILE,
    topic_feeds.live_service_delivery: topic_feeds_sql.DOCUMENTS_BY_POSITION,
    reshaping.add_constants: reshaping_sql.TAGGED_FOLLOWUPS,
    reshaping.remove_columns: reshaping_sql.DEIDENTIFIED_EVENTS,
    reshaping.filter_rows: reshaping_sql.PURCHASE_FUNNEL_EVENTS,
    reshaping.select_exprs: reshaping_sql.RESHAPED_EVENTS,
    reshaping.step_chain: reshaping_sql.FINISHED_FOLLOWUPS,
    reshaping.stamp_batch_time: reshaping_sql.TIMESTAMP_RANKS,
    reshaping.masked_feed_export: reshaping_sql.MASKED_EVENTS,
    joins.joined_feeds_to_console: joins_sql.PEOPLE_ON_ROSTER,
    joins.roster_joined_with_topic: joins_sql.ROSTER_ACTIVITIES,
    joins.equi_join: joins_sql.EVENTS_WITH_EARLIER_CHANGES,
    joins.daily_equi_join: joins_sql.EARLIER_CHANGES_BY_RUN,
    joins.interval_join: joins_sql.FOLLOWED_UP_EVENTS,
    joins.interval_join_late_rows: joins_sql.ON_TIME_PAIRS,
    joins.sql_condition_join: joins_sql.ACCEPTED_OR_ELSEWHERE,
    joins.followup_then_payment_join: joins_sql.RECOVERED_CARTS,
    joins.multi_join: joins_sql.EVENTS_AWAY_FROM_HOME,
    joins.pre_join_steps: joins_sql.ACCEPTED_PAYMENTS,
    joins.view_then_click_join: joins_sql.VIEWS_WITH_CLICKS,
    joins.order_feeds_join: joins_sql.WIDE_ORDER_LINES,
    joins.join_then_count: joins_sql.HOURLY_PAIR_COUNTS,
    joins.joined_window_counts: joins_sql.HOURLY_VOLUMES,
    counts.declared_job_run: counts_sql.ADULT_DEVICE_COUNTS,
    counts.stamped_count_to_console: counts_sql.RUN_TIME_COUNTS,
    counts.events_sliding_count: counts_sql.EVENT_TYPE_COUNTS,
    counts.arrival_rate_count: counts_sql.ARRIVAL_COUNTS,
    counts.sliding_count: counts_sql.NAME_COUNTS,
    counts.watermark_late_rows: counts_sql.ON_TIME_ACTIVITY_COUNTS,
    counts.topic_counts_to_topic: counts_sql.INTAKE_ACTIVITY_COUNTS,
    counts.stacked_window_counts: counts_sql.HOURLY_BURSTS,
    counts.tumbling_count: counts_sql.HOURLY_ACTIVITY_COUNTS,
    counts.tag_window_count: counts_sql.TAG_COUNTS,
    counts.rolling_day_count: counts_sql.ROLLING_DAY_COUNTS,
    exports.partitioned_folder_sink: exports_sql.DAILY_PARTITION_TOTALS,
    exports.csv_sink_options: exports_sql.EXPORTED_RECORDS,
    exports.nested_rows_to_topic: exports_sql.EVENT_MESSAGES,
    exports.chained_jobs: exports_sql.DAILY_PAYMENTS,
    exports.fan_out_jobs: exports_sql.FANNED_OUT_EVENTS,
    indexing.documents_to_index: indexing_sql.DOCUMENTS_BY_LANGUAGE,
    indexing.index_upsert_by_id: indexing_sql.LATEST_CHANGES,
    indexing.index_merge_by_id: indexing_sql.MERGED_ACCOUNTS,
    indexing.updating_counts_to_index: indexing_sql.OUTCOME_COUNTS,
    recovery.restart_folder_delivery: recovery_sql.EVENTS_BY_RUN,
    recovery.restart_window_count: recovery_sql.SITE_COUNTS_BY_RUN,
    recovery.restart_interval_join: recovery_sql.PAIRS_BY_RUN,
    recovery.restart_with_changed_steps: recovery_sql.PEOPLE_BY_VERSION,
    recovery.restart_topic_from_latest: recovery_sql.RECORDS_SINCE_FIRST_START,
    recovery.crash_replay_to_topic: recovery_sql.RELAYED_COPIES,
    recovery.late_count_repair: recovery_sql.REPAIRED_SITE_COUNTS,
    recovery.backfill_then_stream: recovery_sql.PAYMENTS_BY_LOAD,
    progress.progress_table: progress_sql.RECORDED_EVENTS,
    progress.progress_topic: progress_sql.JOB_SUMMARIES,
    progress.failed_run_report: progress_sql.RUN_OUTCOMES,
    progress.metrics_topic_to_table: progress_sql.TYPED_METRICS,
    progress.slow_batch_alerts: progress_sql.BATCH_ALERTS,
    health.metrics_file_split: health_sql.SINGLE_REPORTS,
    health.metrics_file_outcomes: health_sql.DAILY_OUTCOMES,
    health.hourly_throughput: health_sql.HOURLY_THROUGHPUT,
    health.metrics_topic_throughput: health_sql.PUBLISHED_THROUGHPUT,
    health.batch_cost_fit: health_sql.BATCH_COSTS,
    health.restart_audit: health_sql.AUDITED_RUNS,
    health.offset_continuity: health_sql.OFFSET_DISCONTINUITIES,
    health.state_growth_by_run: health_sql.STATE_GROWTH,
    health.watermark_stall_by_run: health_sql.LONGEST_STALLS,
    health.feed_lineage: health_sql.SHORTEST_LINEAGE_PATHS,
    health.lateness_profile: health_sql.LATE_ROWS_BY_DELAY,
    health.join_key_profile: health_sql.SKEWED_JOIN_KEYS,
}


@pytest.mark.parametrize("job", EXPECTED, ids=lambda job: job.__name__)
def test_job_matches_reference_sql(spark, sample, awkward, empty, job):
    archives = [sample, awkward, empty]
    # Running concurrently also verifies that runs of the same job are isolated.
    with ThreadPoolExecutor() as executor:
        results = list(executor.map(lambda archive: job(spark, archive), archives))
    for archive, result in zip(archives, results):
        assert_matches_sql(result, archive, EXPECTED[job])
