"""Readers for exports and lookups, and the Parquet tables that the jobs write."""
