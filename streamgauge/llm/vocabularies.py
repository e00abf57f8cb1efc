"""Locate and read tokenizer files. The files do not need to be accessible from executors."""

from __future__ import annotations

import os
from pathlib import Path


def read_vocabulary(path: str) -> bytes:
    """Read a tokenizer file as bytes, resolving relative paths against ``TOKENIZER_DIR`` if set."""
    return Path(os.environ.get("TOKENIZER_DIR", ""), path).read_bytes()
