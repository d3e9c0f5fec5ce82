"""Batch jobs: each reads its inputs, applies a plan and writes to the warehouse.

Every job is idempotent and can be rerun or restarted after an interruption. `as_of` is the local
time of the run; it is passed in rather than read from the system clock, so that runs are reproducible.
"""
