"""Readers for the raw crash tables: files, point lines, city reports, sites."""
