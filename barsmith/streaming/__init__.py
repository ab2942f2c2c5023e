"""Structured Streaming ingest of the per-symbol topics into the bar store."""

__all__ = []
