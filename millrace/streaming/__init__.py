"""Job execution: sessions, triggers, restarts, backfills and progress listeners."""
