"""Readers and writers for tables, CSV exports, JSON requests and shared storage."""
