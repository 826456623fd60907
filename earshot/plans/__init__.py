"""Whole jobs: each takes a session and the catalog folder, and returns a DataFrame."""
