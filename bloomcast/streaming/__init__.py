"""Structured Streaming jobs: continuous ingestion, change bursts, refresh on change, daily
air extremes and forecast writes. Each runs micro-batches one at a time through
``foreachBatch`` into versioned snapshot tables, so a replayed batch changes nothing and a
restart resumes from the checkpoint."""
