"""Data quality audits for API responses, the silver transform and daily landing files."""
