"""Bulk synthetic user generation. Output is deterministic for a given seed, regardless of partitioning."""
