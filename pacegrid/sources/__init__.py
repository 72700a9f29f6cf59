"""Readers and writers for input tables, files, day-partitioned tables, topics and databases."""
