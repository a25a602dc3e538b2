"""Logical plans: functions from DataFrames to DataFrames, no I/O."""
