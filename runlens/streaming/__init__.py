"""Structured Streaming jobs: continuous ingest and continuously maintained tables.

Every query keeps its read position (and state) in a checkpoint folder, so a stopped
query resumes where it left off, and every sink is idempotent per micro-batch, so a
batch that runs again adds nothing.
"""
