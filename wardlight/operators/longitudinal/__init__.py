"""Longitudinal analyses of patient records.

Only valid YYYY-MM-DD dates are included. Large patient histories are aggregated to one row per day
before per-patient windowing, or split into slices, so window partitions do not grow with row count.
"""
