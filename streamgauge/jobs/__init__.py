"""Jobs that read from a source and write their results to an output directory.

A streaming job takes a session, a source, an output directory and a trigger, and returns a
:class:`~streamgauge.streaming.runner.Job`. It resumes when restarted with the same directory.
"""
