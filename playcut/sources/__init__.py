"""Readers and writers for log files, the lookup table, JSON segments, text reports and stored tables."""
