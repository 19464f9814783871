"""Peer-relative payment risk review on Spark.

Builds behaviour profiles of merchants and users from raw payment tables,
compares each one with its peer group, and ranks them in explainable review
queues; also profiles data quality, plants labelled anomalies for back-tests
and measures how many of them the queues recover.
"""
