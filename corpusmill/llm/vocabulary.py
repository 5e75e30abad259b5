"""Load public byte-level vocabularies from rank files."""

import base64
import os
from pathlib import Path


def read_pieces(path: str | None, default_name: str) -> list[bytes]:
    """Return the tokens of a ``.tiktoken`` rank file, ordered by token id.

    The file is read only on the submitting machine. If no ``path`` is given, ``default_name`` is
    read from the directory set in the ``TOKENIZER_DIR`` environment variable.
    """
    file = Path(path) if path else Path(os.environ["TOKENIZER_DIR"], default_name)
    entries = (line.rpartition(b" ") for line in file.read_bytes().splitlines() if line)
    pieces_by_rank = {int(rank): base64.b64decode(piece) for piece, _, rank in entries}
    pieces = [pieces_by_rank[rank] for rank in range(len(pieces_by_rank))]
    if len({piece for piece in pieces if len(piece) == 1}) < 256:
        raise ValueError(
            f"{file} lacks some single bytes, so it cannot spell every text."
        )
    return pieces
