"""eventloom: Spark jobs that turn raw shop click events into analysis-ready tables.

The package is organised by what each piece touches:

* ``functions``  column expressions (category levels, error predicates, dates, report lines)
* ``operators``  ``DataFrame -> DataFrame`` transforms that chain with ``df.transform``
* ``sources``    readers and writers (Parquet tables, lossless CSV, JDBC, dated snapshots)
* ``plans``      whole jobs: the daily and historic runs, warehouse loads and every report
* ``streaming``  Structured Streaming versions of the feed jobs

Transforms never read the clock and never do I/O; run dates, paths and credentials are
arguments.
"""

__version__ = "0.1.0"
