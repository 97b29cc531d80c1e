"""Predefined jobs that run against a directory of archived tables.

Every public function takes ``(spark, data_dir)`` and returns a DataFrame. Jobs that write tables use
a new lake under the session's checkpoint directory; ``data_dir`` is never modified. They apply
:func:`vanewatch.session.tune` to the session. The ``*_sql`` modules provide equivalent DuckDB
reference queries, which the tests compare against the Spark results.
"""
