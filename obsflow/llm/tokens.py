"""Fast byte-pair encoding of whole documents with a remembered vocabulary of words."""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken

# The split pattern that belongs to the rank file.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPECIAL = {"<|endoftext|>": 50256}
# Texts that cannot be split at each space: white space on both sides of one, or a special token.
ENTANGLED = re.compile(r"(?:\s\s|^\s)\s|\s\s\Z|<\|endoftext\|>")
BATCH_CHARS = 1 << 22
MOST_WORDS = 1 << 20


class ByteBpe(dict):
    """Encodes texts to ids; a dict from words with their leading space to the ids' bytes.

    A single space between other characters always starts a new token, so a text's ids are those
    of its space-separated parts.  Each part is encoded once and then looked up.
    """

    def __init__(self, folder: str):
        with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as file:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
        self.encoding = tiktoken.Encoding("byte_bpe_50k", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=SPECIAL)

    @staticmethod
    @cache
    def load(folder: str) -> ByteBpe:
        """The encoder of a folder, read once per Python process."""
        return ByteBpe(folder)

    def encode(self, text: str) -> bytes:
        """Ids of a text as little-endian unsigned 32-bit numbers, special tokens included."""
        return self.encoding.encode_to_numpy(text, allowed_special="all").astype("<u4").tobytes()

    def __missing__(self, part: str) -> bytes:
        # A mark after a letter is a token of its own, so the word alone is worth remembering.
        if part[-1:] in (",", ".") and part[-2:-1].isalpha():
            ids = self[part[:-1]] + self[part[-1]]
        else:
            ids = self.encode(part)
        self[part] = ids
        return ids

    def encode_batches(self, texts: pa.Array) -> Iterator[tuple[range, list[bytes]]]:
        """Encode a column of texts without nulls, a bounded amount at a time."""
        sizes = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64))
        at = 0
        while at < len(texts):
            limit = (sizes[at - 1] if at else 0) + BATCH_CHARS
            end = max(at + 1, int(np.searchsorted(sizes, limit, side="right")))
            yield range(at, end), self._encode_all(texts.slice(at, end - at))
            at = end

    def _encode_all(self, texts: pa.Array) -> list[bytes]:
        if len(self) > MOST_WORDS:
            self.clear()
        whole = texts.to_pylist()
        plain = np.array([not ENTANGLED.search(t) for t in whole])
        parts = pc.split_pattern(texts.filter(pa.array(plain)), " ")
        distinct = parts.flatten().dictionary_encode()
        known = [self[" " + p] for p in distinct.dictionary.to_pylist()]
        lengths = np.array([len(k) // 4 for k in known], dtype=np.int64)
        ids = np.frombuffer(b"".join(known), dtype="<u4")
        starts = np.cumsum(lengths) - lengths
        index = distinct.indices.to_numpy()
        size = lengths[index]
        total = np.concatenate([[0], np.cumsum(size)])
        flat = ids[np.repeat(starts[index] - total[:-1], size) + np.arange(total[-1])]
        data = flat.tobytes()
        bounds = parts.offsets.to_numpy() - parts.offsets[0].as_py()
        out, k = [], 0
        for text, simple in zip(whole, plain.tolist(), strict=True):
            if not simple:
                out.append(self.encode(text))
                continue
            # The first part has no space before it.
            first = text.partition(" ")[0]
            out.append((self.encode(first) if first else b"") + data[4 * total[bounds[k] + 1]:4 * total[bounds[k + 1]]])
            k += 1
        return out
