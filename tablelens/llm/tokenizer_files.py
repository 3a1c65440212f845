"""Finding and reading tokenizer files, which are then sent to the tasks that need them."""

from __future__ import annotations

import os
from pathlib import Path

MAX_FILE_BYTES = 64 * 2**20


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """The file ``name`` in ``folder``, which defaults to the variable ``TOKENIZER_DIR``."""
    return str(Path(folder or os.environ["TOKENIZER_DIR"]) / name)


def read_tokenizer(path: str) -> bytes:
    """The content of a file on the submitting machine, if it is small enough to broadcast."""
    if Path(path).stat().st_size > MAX_FILE_BYTES:
        raise ValueError(
            f"{path} is larger than the {MAX_FILE_BYTES} bytes a tokenizer may have"
        )
    return Path(path).read_bytes()
