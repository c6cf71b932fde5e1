"""Descriptive reports. Each takes a SparkSession and a source, reads cleaned facts and returns a DataFrame.

TTM is the trailing twelve closed months, PY is the prior twelve, and all-time applies no month filter.
A doctor is "placed" when their territory and its region both exist in the dimension tables.
"""
