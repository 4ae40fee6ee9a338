"""Readers and writers for input tables, archives, raw CSV, exchange formats and the data lake layers."""
