"""tapflow: back-office analytics for contactless transit payments on Apache Spark.

Card taps, payment windows, authorization attempts, clearing runs and the
denylist are read as Spark DataFrames.  Every report, reconciliation audit,
health check and bulk correction is a function from DataFrames to a
DataFrame, so one plan covers all tenants at once and Catalyst decides the
physical strategy.

Layout:

* ``tapflow.sources``   -- reading tables, token lists, logs and CSV reports.
* ``tapflow.functions`` -- reusable column expressions (case folding, stages, legs).
* ``tapflow.operators`` -- the DataFrame operators, grouped by business area.
* ``tapflow.sinks``     -- CSV reports, compressed log extracts and versioned snapshots.
* ``tapflow.plans``     -- runnable jobs: read the tables of a folder, apply the
  operators with run parameters, write what the job must write.
* ``tapflow.streaming`` -- Structured Streaming monitors and ingestion jobs.
"""

__version__ = "0.1.0"
