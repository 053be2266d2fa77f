"""Structured Streaming ingest of vendor responses with whole-contract upserts."""
