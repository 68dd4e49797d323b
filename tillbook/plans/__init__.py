"""Predefined queries and jobs over a directory of input tables.

Every public function in these modules takes a SparkSession and the data directory, and returns a
DataFrame. Those that write tables take an ``out_dir``, which defaults to a new directory under
``spark.checkpoint.dir``. Each module has a matching ``<module>_sql.py`` with equivalent DuckDB SQL;
the tests compare the results of the two.
"""
