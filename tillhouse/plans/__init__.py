"""Batch jobs: ingestion, star schema load, revenue rollup and customer features."""
