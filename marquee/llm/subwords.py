"""Fast subword ids of whole texts with a public byte-level tokenizer."""

from __future__ import annotations

import base64
import os

import numpy as np

#: How the tokenizer splits a text before it merges bytes.
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Begins the names of the tokenizer's special tokens.
_SPECIAL = "<|"


class SubwordEncoder:
    """Ids of texts by a ``tokenizers`` file.

    A file of the same name that ends in ``.tiktoken`` holds the same
    vocabulary as ranks.  They encode a text several times faster, but know no
    special tokens and no endless white space, so texts with either go through
    the first file.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs one task per core
        import tiktoken
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        with open(path.removesuffix(".json") + ".tiktoken", "rb") as file:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
        self.ranks = tiktoken.Encoding("ranks", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens={})

    def _ids(self, text: str) -> np.ndarray:
        if _SPECIAL not in text:
            try:
                return self.ranks.encode_to_numpy(text, disallowed_special=())
            except ValueError:  # a run of white space too long for its pattern
                pass
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, np.uint32)

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, one text after the other, and the number of ids of each text."""
        ids = [self._ids(text) for text in texts]
        return np.concatenate([np.empty(0, np.uint32), *ids]), np.array([len(x) for x in ids], np.int64)
