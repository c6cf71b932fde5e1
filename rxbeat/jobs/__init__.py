"""Batch jobs. Each publishes tables to a target folder and returns a DataFrame summarising the run.

If no target is given, the job writes to a new folder in the cluster's shared scratch space.
"""
