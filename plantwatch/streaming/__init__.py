"""Structured Streaming forms of the monitoring job.

The same operators as in batch run on streaming DataFrames with an event-time
watermark.  Windows are emitted once, when the watermark closes them; alert
state per machine lives in the checkpointed state store.
"""
