"""Token ids of whole texts from the tokenizers library."""

from __future__ import annotations

import os
from functools import lru_cache

import numpy as np
import pyarrow as pa

from campaignlens.llm.subwords import MARKS, TextEncoder, byte_letters


class LibraryEncoder:
    """Hands distinct pieces of words to the library's model."""

    def __init__(self, definition: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_str(definition)
        added = tokenizer.get_added_tokens_decoder()
        self.special = {token.content: i for i, token in sorted(added.items())}
        self.largest_id = max(tokenizer.get_vocab().values())
        self.model = tokenizer.model
        self.letters = byte_letters()

    def encode(self, pieces: pa.Array) -> list[pa.Array]:
        """Ids of each piece as little-endian unsigned 32-bit integers."""
        special = dict(zip(MARKS, self.special.values()))
        ids, sizes = [], [0]
        for text in pieces.to_pylist():
            if text in special:
                ids.append(special[text])
            else:
                if not (text.isascii() and text.isprintable()):
                    text = "".join([self.letters[b] for b in text.encode()])
                ids += [t.id for t in self.model.tokenize(text)]
            sizes.append(len(ids))
        return [pa.Array.from_buffers(
            pa.binary(), len(pieces), [None, pa.py_buffer(np.array(sizes, np.int32) * np.int32(4)),
                                       pa.py_buffer(np.array(ids, "<u4"))])]


@lru_cache(maxsize=2)
def text_encoder(definition: str) -> tuple[TextEncoder, int]:
    """Encoder of texts, and the largest id it can return."""
    library = LibraryEncoder(definition)
    return TextEncoder(library.encode, list(library.special)), library.largest_id
