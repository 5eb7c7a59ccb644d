"""Predefined queries over an input directory, each a function of ``(spark, input_dir)``.

Queries that write output use a new directory under ``spark.checkpoint.dir``. To keep the outputs,
call the job in :mod:`panelwatch.plans` or :mod:`panelwatch.streaming` with your own output directory.

Most queries have a matching ``*_SQL`` constant with equivalent DuckDB SQL over views named after
the input tables. It is the readable reference implementation that the tests compare the query against.
"""
