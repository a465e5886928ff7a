"""Readers for the source tables and for the files and JSON payloads delivered by upstream systems.

Every reader has an explicit schema. Malformed input is flagged as rejected (see :mod:`caremill.sources.rejects`) rather
than silently dropped or allowed to fail the job.
"""
