"""Fuzzy matching of dirty values to reference cities, and record linkage between accounts."""
