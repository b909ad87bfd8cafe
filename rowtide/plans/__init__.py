"""Ready-to-run jobs over a shop's change data, each a function of ``(spark, data_dir)``.

A plan applies the library's operators and jobs to the tables defined in :mod:`rowtide.plans.shop`.
It never modifies those tables; all output is written to a new directory under
``spark.checkpoint.dir``. Each module has a companion ``<module>_sql`` with equivalent DuckDB SQL
queries, and the tests compare their results.
"""
