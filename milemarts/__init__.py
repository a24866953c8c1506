"""Product metrics for a loyalty-miles app, computed with Spark.

Landed event records become a typed raw table and a cleaned fact; from the
fact come active users by segment, per-user activity, growth accounting,
cohort retention triangles, data-quality checks and report-ready views.
"""

__version__ = "0.1.0"
