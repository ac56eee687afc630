"""cadenza: DataFrame jobs for a music-streaming service's catalogue and activity data.

The package is organised by what each layer does:

* ``sources``   -- reading stored tables and raw files, writing partitioned copies and exports
* ``functions`` -- column expressions (JSON, text, geometry, dates, encodings)
* ``operators`` -- reusable DataFrame-to-DataFrame building blocks
* ``plans``     -- the named jobs and reports, each taking ``(spark, base_dir)``
* ``streaming`` -- Structured Streaming jobs over the same tables
"""

__version__ = "0.1.0"
