"""Token ids of whole texts from a public byte-level tokenizer file.

Encoding is much slower than looking a word up, and words repeat, so each
Python worker remembers the ids of the stretches between single spaces.  That
changes no id: the tokenizer never joins a space to what stands before it
unless white space meets white space, and texts are not cut there.
"""

from __future__ import annotations

import functools
import re
import struct
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.models import BPE

from salesflow.llm.worker import held

#: Stretches a worker remembers, and the longest one worth remembering.
CACHE_STRETCHES = 1_200_000
CACHE_CHARACTERS = 48
BETWEEN_WORDS = re.compile(r"(?<=\S) (?=\S)")
#: Stretches of Latin letters and ASCII punctuation, which the tokenizer splits between the two.
PLAIN_WORD = re.compile("([A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u024f]+)([!-/:-@\\[-`{-~]*)")
#: Stretches with one line break, which is a token of its own.
BROKEN = re.compile(r"(\S+)\n(\S+)")
BESIDE_SPACE = re.compile(r" \s|\s ")
#: The same for Arrow, whose white space is ASCII only unless listed, and texts with a space at either end.
WHITE = r"[\x09-\x0D\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
UNEVEN = rf" {WHITE}|{WHITE} |\A | \z"
#: Texts are encoded together in runs of about this many bytes.
RUN_BYTES = 1 << 23


def stretches(text: str) -> list[str]:
    """The text cut at every single space that stands between two other characters."""
    if BESIDE_SPACE.search(text) or text[:1] == " " or text[-1:] == " ":
        return BETWEEN_WORDS.split(text)
    return text.split(" ")


def _byte_letters() -> dict[int, str]:
    """The printable character that byte-level vocabularies write for each byte."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(256 + k) for k, b in enumerate(others)}


BYTE_LETTERS = _byte_letters()


class _Stretches(dict):
    """Ids of stretches as little-endian 32-bit bytes, encoded when first asked for.

    A full cache stays as it is, since common words come early, until very many
    others have been asked for.
    """

    def __init__(self, tokenizer: Tokenizer, before: str, limit: int, unspaced: _Stretches | None = None):
        super().__init__()
        self.limit = limit
        self.tokenizer, self.model, self.before, self.missed = tokenizer, tokenizer.model, before, 0
        self.unspaced = self if unspaced is None else unspaced
        self.opening = before.translate(BYTE_LETTERS)
        self.packed = [struct.pack("<I", k) for k in range(max(tokenizer.get_vocab().values()) + 1)] if unspaced is None else unspaced.packed

    def _encode(self, stretch: str) -> bytes:
        if stretch.isascii() and stretch.isalpha():  # most words: their bytes are written as they are
            return self._word(stretch)
        plain = PLAIN_WORD.fullmatch(stretch)
        if plain and plain[2]:
            return self[plain[1]] + _marks(self.model, plain[2])
        if plain:
            return self._word(stretch.encode().decode("latin-1").translate(BYTE_LETTERS))
        if broken := BROKEN.fullmatch(stretch):
            return self[broken[1]] + _marks(self.model, BYTE_LETTERS[0x0A]) + self.unspaced[broken[2]]
        ids = self.tokenizer.encode(self.before + stretch, add_special_tokens=False).ids
        return struct.pack(f"<{len(ids)}I", *ids)

    def _word(self, letters: str) -> bytes:
        return b"".join([self.packed[token.id] for token in self.model.tokenize(self.opening + letters)])

    def __missing__(self, stretch: str) -> bytes:
        coded = self._encode(stretch)
        if len(self) >= self.limit:
            self.missed += 1
            if self.missed > 8 * self.limit:
                self.clear()
                self.missed = 0
        elif len(stretch) <= CACHE_CHARACTERS:
            self[stretch] = coded
        return coded


@functools.lru_cache(maxsize=4096)
def _marks(model: BPE, marks: str) -> bytes:
    """Ids of punctuation that follows a word, or of a line break."""
    ids = [token.id for token in model.tokenize(marks)]
    return struct.pack(f"<{len(ids)}I", *ids)


class TextEncoder:
    """Encodes texts with a `tokenizers` file; strings of special tokens in a text count as plain text."""

    def __init__(self, path: str, cached: int = CACHE_STRETCHES):
        tokenizer = Tokenizer.from_file(path)
        tokenizer.encode_special_tokens = True
        self.first = _Stretches(tokenizer, "", cached)
        self.later = _Stretches(tokenizer, " ", cached, self.first)

    def encode(self, text: str | None) -> bytes:
        """Ids of the text, 4 little-endian bytes each; none for null or empty text."""
        if not text:
            return b""
        head, *rest = stretches(text)
        return self.first[head] + b"".join(map(self.later.__getitem__, rest))

    def encode_all(self, texts: pa.StringArray) -> Iterator[bytes]:
        """What `encode` gives for each text, looking each different stretch up once for many texts."""
        sizes = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
        start = 0
        while start < len(texts):
            before = sizes[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(sizes, before + RUN_BYTES, "right")))
            yield from self._encode_run(texts[start:stop])
            start = stop

    def _encode_run(self, texts: pa.StringArray) -> Iterator[bytes]:
        even = pc.fill_null(pc.invert(pc.match_substring_regex(texts, UNEVEN)), False)
        parts = pc.split_pattern(texts.filter(even), " ")
        bounds = np.append(0, np.cumsum(pc.list_value_length(parts).to_numpy(), dtype=np.int64))
        words = parts.flatten().dictionary_encode()
        places = words.indices.to_numpy().astype(np.int64)
        heads, head_places = np.unique(places[bounds[:-1]], return_inverse=True)
        places[bounds[:-1]] = len(words.dictionary) + head_places
        coded = [self.later[word] for word in words.dictionary.to_numpy(zero_copy_only=False)]
        coded += [self.first[word] if word else b"" for word in words.dictionary.take(pa.array(heads)).to_pylist()]
        ids = pa.array(coded, pa.large_binary()).take(pa.array(places))
        ends = np.append(0, np.cumsum(pc.binary_length(ids).to_numpy(), dtype=np.int64))[bounds].tolist()
        joined = memoryview(ids.buffers()[2] or b"")
        together = (bytes(joined[start:end]) for start, end in pairwise(ends))
        for text, simple in zip(texts, even.to_pylist(), strict=True):
            yield next(together) if simple else self.encode(text.as_py())


def text_encoder(path: str, cached: int = CACHE_STRETCHES) -> TextEncoder:
    """The worker's encoder, kept between tasks; it remembers up to `cached` stretches, about 250 bytes each."""
    return held(("text encoder", path, cached), lambda: TextEncoder(path, cached))
