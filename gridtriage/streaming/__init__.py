"""Structured Streaming jobs that incrementally update tables as files and rows arrive.

Each job returns a configured `DataStreamWriter`, to which the caller adds a checkpoint location
and a trigger. The first micro-batch creates the table, and from then on the table and checkpoint
must be kept together. Deliveries may be weeks late, so no job sets a watermark or drops late
data. Batch writes are idempotent, so a job can resume after an interruption without losing or
duplicating rows.
"""
