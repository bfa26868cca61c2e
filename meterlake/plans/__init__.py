"""Batch jobs: each takes sources, settings and target locations, and writes its results."""
