"""Diabetes and hypertension programme reporting: testing, visit coverage, disease control and outreach.

Every event table is aggregated to one row per member before it is joined to the cohort. A member with millions of
rows, such as a catch-all ID, therefore does not skew the joins, and all joins share the same partitioning by member.
"""
