"""epiflow: public-health surveillance analytics on Apache Spark.

Hospital, health-department and WHO feeds are landed, cleaned, merged by
place and day and analysed (grouped totals, population alerts, correlation,
standard deviation, linear regression, moving averages) with the DataFrame
API in batch and with Structured Streaming on message streams.
"""

__version__ = "0.1.0"
