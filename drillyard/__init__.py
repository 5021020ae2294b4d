"""drillyard: fleet analytics for land drilling rigs on Apache Spark.

Every job is a function from DataFrames to DataFrames, answered for every key
of the fleet at once: roll-ups per rig and company, maintenance due states,
contract expiry, bill-of-materials trees, two-stage transfer approvals, audit
history, notifications, data-quality checks and batch changes replayed from an
API call log.
"""

__version__ = "0.1.0"
