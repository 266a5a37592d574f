"""DuckDB reference queries for the expected output of the jobs in `indexing`."""

from millrace.jobs.common_sql import CHANGES, FOLLOWUPS, delivery_index, assign_windows

DOCUMENTS_BY_LANGUAGE = """
SELECT doc_id::VARCHAR AS document_id,
    'docs-' || CASE WHEN lang <> '' THEN lower(lang) ELSE 'none' END AS index_name,
    text, lang, source
FROM documents"""

LATEST_CHANGES = f"""
WITH {CHANGES}
SELECT account_id, change_id, name, surname, age, tier, site_id, updated_at
FROM changes WHERE account_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY account_id ORDER BY updated_at DESC NULLS LAST, change_id DESC) = 1"""

MERGED_ACCOUNTS = """
SELECT account_id,
    last(name ORDER BY change_id) FILTER (name IS NOT NULL) AS name,
    last(surname ORDER BY change_id) FILTER (surname IS NOT NULL) AS surname,
    last(age ORDER BY change_id) FILTER (age IS NOT NULL) AS age,
    last(tier ORDER BY change_id) FILTER (tier IS NOT NULL) AS tier,
    last(site_id ORDER BY change_id) FILTER (site_id IS NOT NULL) AS site_id,
    max(change_id) AS last_change_id
FROM account_changes WHERE account_id IS NOT NULL GROUP BY account_id"""

REJECTED_CHANGES = f"WITH {CHANGES} SELECT * FROM changes WHERE account_id IS NULL"

OUTCOME_COUNTS = f"""
WITH {FOLLOWUPS}
SELECT window_start, window_end, outcome, count(*) AS row_count,
    count(DISTINCT {delivery_index("landed_at")}) AS times_sent
FROM {assign_windows("followups", "event_time", 15)} GROUP BY ALL"""
