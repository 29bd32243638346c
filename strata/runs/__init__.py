"""Runnable warehouse jobs.  Each takes a SparkSession and the folder of
source tables, writes what the job publishes, and returns its result."""
