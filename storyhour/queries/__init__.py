"""Entry points for running each job against a folder of input tables.

Each public function takes ``(spark, data_dir)`` and returns a DataFrame. Any output is written
to a new folder under ``spark.checkpoint.dir``; to persist tables, call the job in ``plans`` or
``streaming`` with your own output paths. Dates are keyword arguments, with defaults defined in
``season``. The ``sql`` folder contains DuckDB reference SQL for the exact queries.
"""
