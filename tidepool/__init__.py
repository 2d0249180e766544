"""tidepool: network-traffic statistics, anomaly detection, reports and audio search on Spark.

The package is a set of ``DataFrame -> DataFrame`` operators (``tidepool.operators``),
readers and writers (``tidepool.sources``), column-expression helpers
(``tidepool.functions``), whole jobs that wire tables to operators
(``tidepool.plans``) and Structured Streaming versions of the traffic and
capture jobs (``tidepool.streaming``).
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
