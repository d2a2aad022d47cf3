"""Structured Streaming jobs: file ingest, gold upserts per micro-batch and
running aggregates, all with progress kept in a checkpoint folder."""
