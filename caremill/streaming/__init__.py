"""Structured Streaming versions of the daily encounter loads, for sites that deliver files throughout the day.

Each job takes a streaming DataFrame and a warehouse, and returns a writer that checkpoints to that warehouse. Start it
with any trigger to run continuously, or pass it to :func:`~caremill.streaming.runner.run_available_now` to process the
available data and stop.
"""
