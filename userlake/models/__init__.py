"""Lightweight models fitted to the collected records using Spark aggregations."""
