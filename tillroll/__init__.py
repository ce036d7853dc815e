"""tillroll: retail purchase analytics as composable Spark DataFrame jobs.

Operators in :mod:`tillroll.operators` are plain ``DataFrame -> DataFrame``
transformations (cleaning, period sales, customer segments, category
breakdowns, distributions, samples, trace statistics, catalog changes).
:mod:`tillroll.sources` reads and writes tables, CSV uploads, workbooks,
JDBC tables and saved results. :mod:`tillroll.plans` wires operators into
runnable jobs that take ``(spark, base_dir)``, and :mod:`tillroll.streaming`
runs the incremental variants with Structured Streaming.
"""

__version__ = "0.1.0"
