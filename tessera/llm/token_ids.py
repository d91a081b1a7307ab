"""Byte-level BPE token ids of whole texts, as packed little-endian 32-bit numbers."""

from __future__ import annotations

import base64
import json
import os
import re
from array import array
from collections.abc import Callable
from functools import cache

import tiktoken

# The rank file of the byte-level vocabulary and the pattern that splits text before merging.
# The tokenizer file of the same name beside it lists the added tokens.
VOCABULARY = "byte_bpe_50k.tiktoken"
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# The id that ends a document.
END_OF_TEXT = 0
# Words kept with their ids by each Python worker; beyond this the table starts anew.
CACHED_WORDS = 250_000

# Where two white-space characters meet, a token may span the gap between words.
_GAP = re.compile(r"\s\s")


def vocabulary_path(folder: str | None = None) -> str:
    """The vocabulary file in ``folder`` (default: the folder named by TOKENIZER_DIR)."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY)


class _WordIds(dict):
    """Ids of a word with the space before it, filled on first use."""

    def __init__(self, encode: Callable[[str], bytes]):
        self.encode = encode

    def __missing__(self, word: str) -> bytes:
        ids = self.encode(" " + word)
        if len(word) < 64:
            if len(self) >= CACHED_WORDS:
                self.clear()
            self[word] = ids
        return ids


@cache
def encoder(path: str) -> Callable[[str], bytes]:
    """A function from text to its ids under the vocabulary file at ``path``.

    An added token inside a text, such as ``<|endoftext|>``, gets its own id.
    A word's ids do not depend on its neighbours unless white space runs
    together, so each word is looked up once; texts with such runs or with
    added tokens are encoded as a whole.
    """
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    with open(os.path.splitext(path)[0] + ".json", encoding="utf-8") as file:
        added = {token["content"]: token["id"] for token in json.load(file)["added_tokens"]}
    encoding = tiktoken.Encoding("byte-level", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=added)

    def whole(text: str) -> bytes:
        if any(token in text for token in added):
            return array("I", encoding.encode(text, allowed_special="all")).tobytes()
        return array("I", encoding.encode_ordinary(text)).tobytes()

    words = _WordIds(whole)

    def encode(text: str) -> bytes:
        if not text or text[0].isspace() or text[-1].isspace() or _GAP.search(text) \
                or any(token in text for token in added):
            return whole(text)
        first, *rest = text.split(" ")
        return whole(first) + b"".join(map(words.__getitem__, rest))

    return encode
