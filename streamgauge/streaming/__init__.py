"""Structured Streaming utilities: triggers, watermarks, sinks, tables and progress logging."""
