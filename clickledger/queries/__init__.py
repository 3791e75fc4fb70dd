"""Ready-to-run queries: functions that take a SparkSession and the warehouse data directory.

Default dates and rules can be overridden with keyword arguments. Queries that write data do so in a new
workspace under the shared directory, then read the output back and return it.
"""
