"""End-to-end plans: the daily bid run, backfills, archiving and the published tables."""
