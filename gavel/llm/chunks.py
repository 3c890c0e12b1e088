"""A cache that lets byte-level BPE encoders see each frequent word once.

The usual split patterns join a space only to what follows it, so a text can be cut before a
space that stands between other characters: the parts' ids, put together, are the text's ids.
Texts where a space has white space on both sides (or ends the text after white space) are encoded
whole, since a run of white space may then be one match.
"""

from __future__ import annotations

import re
from collections.abc import Callable

_RUN = re.compile(r"\s (?:\s|\Z)")
LIMIT = 600_000


class ChunkCache:
    """encode_all: list of texts -> list of ids in bytes."""

    def __init__(self, encode_all: Callable[[list[str]], list[bytes]], limit: int = LIMIT):
        self.encode_all, self.limit, self.known = encode_all, limit, {}

    def encode(self, texts: list[str]) -> list[bytes]:
        cut = [None if _RUN.search(text) else text.split(" ") for text in texts]
        if len(self.known) > self.limit:
            self.known.clear()
        new = list(set().union(*(parts[1:] for parts in cut if parts)) - self.known.keys())
        self.known.update(zip(new, self.encode_all([" " + part for part in new])))
        first = iter(self.encode_all([parts[0] if parts else text for text, parts in zip(texts, cut)]))
        get = self.known.__getitem__
        return [next(first) + b"".join(map(get, parts[1:] if parts else ())) for parts in cut]
