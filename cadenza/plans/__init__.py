"""The named jobs and reports.

Every job is a function ``job(spark, base)`` that reads the stored tables under ``base`` and
returns a DataFrame.  Jobs with a DuckDB twin define it beside them as ``<JOB>_SQL``, over
views named after the tables; tests compare the two.
"""
