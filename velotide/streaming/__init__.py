"""Streaming versions of the batch jobs, plus streaming-only monitors.

Each function starts a query and returns it. With `every=None` the query processes all available data
and stops; with a trigger interval such as '1 minute' it keeps running. Offsets and state are
checkpointed in the warehouse, so a restarted stream resumes where it left off.
"""
