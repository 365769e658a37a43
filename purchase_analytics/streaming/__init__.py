"""Structured Streaming: ingestion of raw purchase lines and live aggregates."""
