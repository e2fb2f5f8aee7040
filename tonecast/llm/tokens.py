"""Token ids of a public byte-level BPE vocabulary, packed as little-endian 32-bit numbers."""

from __future__ import annotations

import base64
import functools
import json
import os

import numpy as np
import tiktoken

# How the vocabulary's texts are cut before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Encoded words a worker process keeps, about 150 bytes each.
KEPT_WORDS = 600_000


class WordIds(dict):
    """Ids of words with the space before them, encoded when first asked for."""

    def __init__(self, encoding: tiktoken.Encoding) -> None:
        super().__init__()
        self.encoding = encoding

    def __missing__(self, word: str) -> bytes:
        ids = packed(self.encoding.encode_ordinary(" " + word))
        if len(word) <= 64:
            if len(self) >= KEPT_WORDS:
                self.clear()
            self[word] = ids
        return ids


def packed(ids: list[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()


class ByteBpe:
    """Encodes whole texts. The vocabulary's added tokens, such as its end-of-text mark, have ids of
    their own wherever they stand in a text."""

    def __init__(self, folder: str) -> None:
        with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        with open(os.path.join(folder, "byte_bpe_50k.json"), encoding="utf-8") as described:
            self.added = {t["content"]: t["id"] for t in json.load(described)["added_tokens"]}
        self.encoding = tiktoken.Encoding("byte_bpe_50k", pat_str=SPLIT_PATTERN,
                                          mergeable_ranks=ranks, special_tokens=self.added)
        self.words = WordIds(self.encoding)

    def encode(self, text: str) -> bytes:
        """The pattern never joins what a single space separates, and the space goes with the
        word after it. So a text without double or outer spaces is encoded word by word."""
        if any(token in text for token in self.added):
            return packed(self.encoding.encode(text, allowed_special="all"))
        first, *words = text.split(" ")
        if not first or "" in words:
            return packed(self.encoding.encode_ordinary(text))
        return packed(self.encoding.encode_ordinary(first)) + b"".join(
            map(self.words.__getitem__, words))


@functools.cache
def byte_bpe(folder: str) -> ByteBpe:
    """The encoder of a worker process, kept between tasks."""
    return ByteBpe(folder)
