"""Spark jobs for the data loads, patient populations and care indicators of a multi-site outpatient provider."""

from caremill.dates import ALL_DATES, DateRange
from caremill.session import build_session
from caremill.sources.inputs import Inputs
from caremill.storage import JdbcStore, Warehouse

__all__ = [
    "ALL_DATES",
    "DateRange",
    "Inputs",
    "JdbcStore",
    "Warehouse",
    "build_session",
]
