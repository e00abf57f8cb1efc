"""Batch DataFrame transformations that analyze stored topics, traces, logs and progress reports."""
