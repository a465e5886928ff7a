"""Storage layer: table definitions, the warehouse and JDBC stores, the load ledger and file exports."""

from caremill.storage.jdbc import JdbcStore
from caremill.storage.table import Table
from caremill.storage.warehouse import Warehouse

__all__ = ["JdbcStore", "Table", "Warehouse"]
