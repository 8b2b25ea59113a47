"""Readers of raw screen tables and writers of result data sets."""
