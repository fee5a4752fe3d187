"""sparkwright: catalogue reports, title ETL and a retail warehouse as Spark jobs.

Layout:

* ``sources``   -- readers and writers: Parquet/catalog tables, CSV, keyed JSON,
  document arrays, ZIP archives, JDBC.
* ``functions`` -- column expressions: missing-value tokens, strict number
  parsing, type inference predicates.
* ``operators`` -- DataFrame -> DataFrame building blocks: projections, filters,
  joins (with hot-key salting), ordering, de-duplication, sketches.
* ``plans``     -- the jobs themselves, each a function of ``(spark, root)``
  where ``root`` is the folder holding the input tables.
* ``streaming`` -- Structured Streaming versions of the staging loads.
"""

__all__ = ["operators", "sources", "functions", "plans", "streaming"]
