"""Jobs and analyses exposed through the registry.

Each module has three kinds of function: DataFrame transformations, jobs that write their result to a
:class:`~carepanel.sources.lake.Lake`, and queries that take ``(spark, data_dir)`` and run them on a directory of input
tables. A companion ``*_sql`` module provides the DuckDB reference SQL that the tests compare results against.
"""
