"""Readers and writers for stored tables, offer files, published tables and scratch storage."""
