"""Streaming ingest of arriving screen files."""
