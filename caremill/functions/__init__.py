"""Column expressions for cleaning and deriving values.

All use Spark built-in functions, so they run in generated JVM code. None raises on malformed input,
with ANSI mode on or off, and none depends on the session time zone.
"""
