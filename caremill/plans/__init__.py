"""Pipeline jobs, organised into one package per domain.

Each package has three layers:

* transforms, which take and return DataFrames;
* jobs ``(inputs, warehouse, dates)``, which check the ledger, run a transform and write the result;
* ``queries``, which run a job over an entire data directory in a temporary warehouse and return its output table.

An adjacent ``.sql`` file holds the DuckDB reference implementation of the query with the same name. The tests compare
the two results.
"""
