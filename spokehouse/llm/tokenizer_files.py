"""Tokenizer file paths. Files are read on the driver and sent to the executors, which need no local copy."""

from __future__ import annotations

import os
from pathlib import Path

PIECE_MODEL = "piece_bpe_32k.model"


def tokenizer_path(name: str = PIECE_MODEL, folder: str | None = None) -> Path:
    """Return the path to a tokenizer file in ``folder`` (default: the ``TOKENIZER_DIR`` environment variable)."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name)
