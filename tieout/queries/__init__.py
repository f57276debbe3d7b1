"""Entry points for every job and report, called as ``query(spark, data_dir)`` on a folder of Parquet tables.

``tables`` defines the input tables. Queries that write output use a new folder under the shared
checkpoint directory and return the data read back from it. Most modules have a companion ``_sql``
module with equivalent DuckDB SQL, which the tests use as a reference.
"""
