"""Debugging queries that expose intermediate results of the history and report pipelines.

Use them to find which step produced an incorrect history row or chart slice. Each query runs on
a full data directory, stops after one step and returns the columns relevant to that step.
"""
