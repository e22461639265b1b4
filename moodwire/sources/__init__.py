"""Readers that parse saved feeds, pages, messages and snapshots into typed rows."""
