"""Structured Streaming form of the ack job: stateful deduplication and idempotent sinks."""
