"""Predefined queries: functions that take a Spark session and a directory of input tables and return a DataFrame.

Queries that run a job or a stream use a temporary warehouse and read their results from its tables. To persist
the tables, call the job in :mod:`gridcast.jobs` or :mod:`gridcast.streaming` with your own warehouse.

Each module has a ``<module>_sql`` counterpart with an independent DuckDB SQL implementation used by the tests.
"""
