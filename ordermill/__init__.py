"""ordermill: Spark jobs that turn API-gateway logs into exact daily order metrics.

The package is organised by role:

* ``sources``   -- readers for the raw tables and message streams, with declared schemas.
* ``functions`` -- column expressions shared by many operators (text checks, JSON payload access,
  log-pattern catalogue).
* ``operators`` -- DataFrame-to-DataFrame steps: log structuring, order extraction, totals, reports.
* ``plans``     -- whole jobs over a folder of tables (backfills, reports, landings).
* ``streaming`` -- Structured Streaming jobs with checkpointed state.
* ``sinks``     -- idempotent writers (keyed upsert, partitioned landings, quarantine).
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
