"""Test data, brute-force reference implementations and result comparison helpers."""
