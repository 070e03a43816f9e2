"""E-commerce clickstream analytics on Spark.

``functions``  column expressions
``sources``    input tables, CSV exports and the Parquet warehouse
``operators``  DataFrame transformations
``plans``      batch jobs that keep the warehouse up to date
``streaming``  streaming equivalents for the live event feed
``models``     predictive models trained on the events
``queries``    job entry points, each taking a SparkSession and a data directory
"""

__version__ = "0.1.0"
