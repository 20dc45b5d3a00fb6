"""Structured Streaming jobs: running totals with checkpointed state, windowed counts, landings."""
