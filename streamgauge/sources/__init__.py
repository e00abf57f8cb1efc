"""Data sources: topics, stored tables, replays, text logs and generated load."""
