"""Token ids of whole texts from a tokenizer file, as little-endian unsigned 32-bit bytes."""

from __future__ import annotations

import functools
import json
import os
import re
from array import array

import regex

#: Words remembered by one Python worker before it starts afresh; bounds memory, not results.
REMEMBERED = 250_000
END_ID = b"\x00\x00\x00\x00"
#: How byte-level tokenizers split texts before they merge bytes.
PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
SPACE_RUN = re.compile(r" \s")


def _byte_characters() -> dict[int, int]:
    """The characters that byte-level vocabularies write bytes with: printable ones as they are, others from 256."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [byte for byte in range(256) if byte not in printable]
    return {byte: byte for byte in printable} | {byte: 256 + i for i, byte in enumerate(others)}


class _KnownWords(dict):
    """Ids of each word that followed ``lead`` in a text, looked up in the tokenizer's merges once."""

    def __init__(self, model, lead: str):
        super().__init__()
        self.tokenize, self.lead, self.characters = model.tokenize, lead, _byte_characters()

    def __missing__(self, word: str) -> bytes:
        ids = [token.id for piece in PIECES.findall(self.lead + word) for token in self.tokenize(
            piece.encode("utf-8").decode("latin-1").translate(self.characters))]
        found = self[word] = array("I", ids).tobytes()
        return found


class TextEncoder:
    """Encodes texts, remembering the ids of words that come again.

    A byte-level tokenizer that splits by its standard pattern never merges across a space next to no
    other white space. Texts are cut at those spaces. Texts with runs of white space, and all texts of
    other tokenizers, are encoded whole.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.added = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        spec = json.loads(self.tokenizer.to_str())
        split = spec.get("pre_tokenizer") or {}
        self.by_word = (split.get("type") == "ByteLevel" and split.get("use_regex", True)
                        and not split.get("add_prefix_space") and not spec.get("normalizer"))
        self.first, self.later = _KnownWords(self.tokenizer.model, ""), _KnownWords(self.tokenizer.model, " ")

    def encode(self, text: str | None) -> bytes:
        """The ids of one text; null counts as empty."""
        if not text:
            return b""
        if not self.by_word or SPACE_RUN.search(text) or any(token in text for token in self.added):
            return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()
        first, *later = text.split(" ")
        if len(self.later) + len(self.first) > REMEMBERED:
            self.first.clear()
            self.later.clear()
        return self.first[first] + b"".join(map(self.later.__getitem__, later))


@functools.lru_cache(maxsize=1)
def encoder(path: str) -> TextEncoder:
    """The worker's encoder for a tokenizer file; it outlives single tasks."""
    return TextEncoder(path)
