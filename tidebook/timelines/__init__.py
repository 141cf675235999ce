"""Timelines derived from the history: when each rule applied and when each fishery was closed.

Series can be heavily skewed, so every job aggregates each series to one row per day before applying
window functions. This bounds the work per task by the number of days rather than the row count.
"""
