"""Structured Streaming jobs over the request log.

Every job reads a streaming DataFrame of log rows (for example
``requests_stream`` over a folder that receives files in arrival order),
keeps its progress in a checkpoint folder so a restart resumes where it
stopped, and writes to a sink that tolerates replays of a micro-batch.
"""
