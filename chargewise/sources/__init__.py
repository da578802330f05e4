"""Readers and writers: input tables, user tables, the ratio cache, reports."""
