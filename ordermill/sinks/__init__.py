"""Idempotent writers: keyed merge of totals, partitioned landings and quarantine tables."""
