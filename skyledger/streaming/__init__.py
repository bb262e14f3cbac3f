"""Streaming pipeline: publish API responses as messages and ingest them into the store and derived tables."""
