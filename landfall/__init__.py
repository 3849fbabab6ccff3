"""landfall: Spark jobs for data that keeps arriving as files.

Operators take and return DataFrames and work on both streams and tables.
Sources read drop folders of CSV files, sinks write restartable outputs, the
runner starts and finishes streaming queries, and ``plans`` holds the named
jobs built from those parts.
"""

__all__ = ["functions", "operators", "plans", "schemas", "session", "sources", "streaming"]
