"""Readers and writers for staged tables, raw CSV files, reports and incrementally merged tables."""
