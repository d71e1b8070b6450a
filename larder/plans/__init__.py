"""The jobs.  Each module holds DataFrame transforms, a ``run_*`` entry point taking
``(spark, tables_dir)`` and, where a query's result can be stated in SQL, a reference SQL text
(DuckDB dialect, over views named like the input tables) used by the tests."""
