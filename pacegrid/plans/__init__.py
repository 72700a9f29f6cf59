"""Batch jobs, one module per subject area. ``sql/`` contains the equivalent SQL queries."""
