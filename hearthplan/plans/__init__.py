"""Named jobs. Each takes a SparkSession and a directory of input tables and returns a DataFrame.

Pass a :class:`hearthplan.sources.tables.Inputs` instead of the directory to read the output of upstream jobs.
Jobs that write output also take an ``output_dir``, which defaults to a new scratch directory.
Each module has a companion ``<module>_sql`` with equivalent queries in plain DuckDB SQL, which the
tests use as the reference for the jobs' results.
"""
