"""Structured Streaming: run a streaming DataFrame to the end of its input into a sink.

Event-time jobs use the same DataFrame functions as batch; this package adds watermarks,
replay sources and sinks with checkpoints, so a job stopped and restarted with the same
checkpoint neither loses nor repeats output.
"""
