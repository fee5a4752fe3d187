"""The jobs. Each job is a function of ``(spark, root)`` that reads the input tables
under ``root`` and returns its result DataFrame; the ``*_of`` functions next to them
take DataFrames and parameters instead."""
