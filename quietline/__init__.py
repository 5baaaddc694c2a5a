"""quietline: subscriber dormancy analytics on Apache Spark.

The library answers one question for a cohort of mobile subscribers: on each day
of a look-back window, how many consecutive days has each subscriber gone without
usage or charge?  It is organised the way a Spark job is written:

* ``sources``   -- declared-schema readers and partition-aware writers (Parquet).
* ``functions`` -- column expressions and small helpers (dates, measures, joins).
* ``operators`` -- DataFrame -> DataFrame building blocks (cohort, usage,
  charges, ledger, idle streaks).
* ``plans``     -- end-to-end jobs composed from the operators, plus reports and
  audits built on their results.
* ``streaming`` -- Structured Streaming versions of the daily usage roll-up.
"""

from quietline.params import RunParams

__all__ = ["RunParams"]
