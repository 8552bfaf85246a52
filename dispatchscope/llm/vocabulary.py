"""Vocabulary files of byte-level tokenizers."""

from __future__ import annotations

import base64
import os

#: The file of ranks within a tokenizer folder.
RANKS_FILE = "byte_bpe_50k.tiktoken"


def ranks_path(path: str | None = None) -> str:
    """``path``, or the default file in the folder that ``TOKENIZER_DIR`` names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE)


def read_ranks(path: str | None = None) -> bytes:
    """The content of a rank file: a line per token, its bytes in base 64 and its rank.

    The caller's process reads it, and tasks get the content (under 1 MB) with
    their code, so the file need not exist on other machines.
    """
    with open(ranks_path(path), "rb") as file:
        return file.read()


def tokens_by_rank(content: bytes) -> dict[bytes, int]:
    """Each token's bytes and its rank."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, content.splitlines() if content else [])}
