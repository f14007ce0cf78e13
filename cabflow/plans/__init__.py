"""End-to-end plans: the flagship ranking, reports, backfills and batch jobs."""
