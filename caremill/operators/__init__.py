"""Reusable ``DataFrame -> DataFrame`` transformations with no healthcare-specific logic.

All of them are designed for skewed data, where a single key may account for a large share of the rows. Groups are
pre-aggregated before the shuffle, and joins are structured so that Spark can split a hot key across several tasks.
"""
