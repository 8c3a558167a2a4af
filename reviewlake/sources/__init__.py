"""Readers and writers: topic messages, TSV lines, stored review tables and CSV reports."""
