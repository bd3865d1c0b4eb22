"""Batch jobs that execute the plans, write their output and report the results."""
