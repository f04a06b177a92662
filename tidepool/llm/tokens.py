"""Fast use of public tokenizer files on whole partitions of text."""

from __future__ import annotations

import json
import re
from array import array
from collections import defaultdict
from collections.abc import Callable
from functools import cache
from itertools import count, islice

import numpy as np

MOST_WORDS = 500_000  # that an encoder remembers before it starts afresh

# tiktoken steps back through a run of white space and fails on a million characters.
LONG_SPACE = 100_000
LONG_SPACES = re.compile(r"(?<!\s)\s{%d}" % LONG_SPACE)


@cache
def byte_encoder(path: str) -> Callable[[str], np.ndarray]:
    """Encoder for a byte-level BPE ``tokenizer.json`` whose ids follow the order
    of its merges.  The vocabulary is run by tiktoken, which gives the same ids
    several times faster.  Texts with very long white space, on which it fails,
    and those that hold an added token's string go to the slower library."""
    import tiktoken

    with open(path, encoding="utf-8") as file:
        read = json.load(file)
    special = {t["content"] for t in read["added_tokens"]}
    symbols = byte_symbols()
    ranks = {bytes(symbols[c] for c in token): i for token, i in read["model"]["vocab"].items() if token not in special}
    pattern = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
    encoding = tiktoken.Encoding("bytes", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})

    @cache
    def whole():
        from tokenizers import Tokenizer

        return Tokenizer.from_file(path)

    def encode(text: str) -> np.ndarray:
        if any(token in text for token in special) or (len(text) >= LONG_SPACE and LONG_SPACES.search(text)):
            return np.array(whole().encode(text, add_special_tokens=False).ids, np.uint32)
        return np.array(encoding.encode_ordinary(text), np.uint32)

    return encode


def byte_symbols() -> dict[str, int]:
    """The printable character that byte-level vocabularies write for each byte:
    itself where it is printable Latin-1, else the next one from U+0100."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(0x100 + i): b for i, b in enumerate(rest)}


class WordEncoder:
    """Encoder for a ``tokenizer.json`` that drops white space and never joins
    what it separates, so that every distinct word is encoded only once."""

    # For printable ASCII and the letters of Latin-1, which normalise to
    # themselves in lower case, the file's split pattern comes down to this.
    PLAIN = re.compile("[!-~\u00c0-\u00ff]+")
    SPLIT = re.compile("'s|'t|'re|'ve|'m|'ll|'d|[a-z\u00df-\u00f6\u00f8-\u00ff]+|[0-9]|[^a-z0-9\u00df-\u00f6\u00f8-\u00ff]+")

    def __init__(self, path: str) -> None:
        from tokenizers import Tokenizer

        self.whole = Tokenizer.from_file(path)
        self.added = [t.content for t in self.whole.get_added_tokens_decoder().values()]
        self.tokenize = self.whole.model.tokenize  # kept, as each look-up of the model copies it
        self.pieces: dict[str, bytes] = {}
        self.forget()
        self.symbols = {b: c for c, b in byte_symbols().items()}

    def word(self, word: bytes) -> bytes:
        """Ids, as 32-bit numbers, of a run of text without ASCII white space.
        Bytes take less memory than lists, and the garbage collector skips them."""
        text = word.decode("utf-8")
        if not self.PLAIN.fullmatch(text) or any(token in text for token in self.added):
            return array("I", self.whole.encode(text, add_special_tokens=False).ids).tobytes()
        found = self.SPLIT.findall(text.lower())
        for piece in found:
            if piece not in self.pieces:
                symbols = piece if piece.isascii() else piece.encode().decode("latin-1").translate(self.symbols)
                self.pieces[piece] = array("I", [t.id for t in self.tokenize(symbols)]).tobytes()
        return b"".join([self.pieces[piece] for piece in found])

    def forget(self) -> None:
        """Start with no words, to keep memory bounded."""
        self.pieces.clear()
        self.index: dict[bytes, int] = defaultdict(count().__next__)  # numbers words as they come
        self.sizes, self.flat = np.empty(0, np.int64), np.empty(0, np.uint32)

    def encode(self, texts: list[bytes]) -> list[np.ndarray]:
        """Ids of each UTF-8 text."""
        if len(self.index) > MOST_WORDS:
            self.forget()
        seen = len(self.index)
        codes = [np.array(list(map(self.index.__getitem__, t.split())), np.int64) for t in texts]
        found = [self.word(w) for w in islice(self.index, seen, None)]
        self.sizes = np.append(self.sizes, np.fromiter(map(len, found), np.int64, len(found)) // 4)
        self.flat = np.append(self.flat, np.frombuffer(b"".join(found), np.uint32))
        begins = np.cumsum(self.sizes) - self.sizes
        out = []
        for code in codes:
            n = self.sizes[code]
            place = np.repeat(begins[code] - (np.cumsum(n) - n), n) + np.arange(int(n.sum()))
            out.append(self.flat[place])
        return out
