"""Structured Streaming jobs that incrementally update target tables.

Each ``follow_*`` function takes streaming DataFrames from any source, processes all available data
and returns. Checkpoints are stored alongside the tables, so the next call resumes from there. Late
data is always accepted, so no watermarks are used. Each ``stream_*`` job replays input tables
through one of these functions.
"""
