"""Batch jobs that move user data between the API, the landing area, the lake and the catalog."""
