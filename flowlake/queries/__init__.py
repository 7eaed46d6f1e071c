"""Entry points for all jobs and reports. Each takes a SparkSession and an input data directory.

Queries that write use a temporary warehouse and return the written data. To persist the tables,
call the underlying job with your own `Warehouse`.
"""
