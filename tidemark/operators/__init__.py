"""Operators built from Spark's DataFrame API where a single call does not express the job.

Each one keeps hot keys from landing on a single task: aggregates are combined map-side
before any shuffle, and per-key orderings are cut into time chunks that are stitched
together from small per-chunk summaries.
"""
