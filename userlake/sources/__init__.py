"""Readers and writers for input tables, JSON and CSV formats, the data lake, the landing zone and the catalog."""
