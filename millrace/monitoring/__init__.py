"""Parse and analyze streaming job metrics as DataFrames.

Most functions take a *reports* DataFrame with one progress report per job trigger:

    query_id, run_id, query_name, batch_no, triggered_at, input_rows,
    duration_ms {add_batch, get_offset, query_planning, wal_commit, trigger_execution},
    max_event_time, watermark_at,
    state_operators [{rows_total, rows_updated, memory_bytes}],
    sources [{description, start_offset, end_offset, input_rows}], sink

`reports.from_json` builds it from the progress JSON recorded by listeners.
"""
