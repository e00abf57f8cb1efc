"""Statistical models for traces, logs and progress reports."""
