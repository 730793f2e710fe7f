"""runlens: Spark jobs for the diagnostic logs that data-orchestration pipelines emit.

The library ingests JSON log envelopes from a message stream, lands one row per record,
normalizes pipeline and activity records into one event table, tracks the latest state
of every run, maintains a star schema insert-only, and reports the headline measures
(events, failures, success rate, average duration, average ingestion latency).

Everything is a function over DataFrames, so batch jobs, Structured Streaming queries
and tests share the same logic.
"""

__all__ = ["session", "schemas", "functions", "sources", "operators", "plans", "streaming"]
