"""Token counts of byte-level BPE tokenizers, for texts of any length.

A huge text is encoded in overlapping chunks.  The pre-tokenizer looks only
ahead, so from a position where a pre-token starts in the whole text, encoding
goes on in the same way whatever came before.  The first chunk starts at such a
position.  Where one of its pre-tokens and one of the next chunk's start at the
same place, that place is one too: counting goes over to the next chunk there.
If the two have no common start, the overlap is widened.

Other texts are cut before spaces that are followed by a word, where a
pre-token always starts, and counts of units already seen are looked up.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from adlens.llm.words import row_slices

CHUNK_CHARACTERS = 1 << 15
OVERLAP_CHARACTERS = 64
_REMEMBERED_UNITS = 600_000
_TOGETHER = 10_000  # units that are encoded in one call; what the library returns is far larger than they are
_UNIT = re.compile(r" (?=\S)")


class TokenCounter:
    """Counts the tokens of texts; special tokens inside texts count as the library has them."""

    def __init__(self, tokenizer: str, chunk: int = CHUNK_CHARACTERS, overlap: int = OVERLAP_CHARACTERS):
        spec = json.loads(tokenizer)
        before = spec.get("pre_tokenizer") or {}
        if spec.get("normalizer") or before.get("type") != "ByteLevel" or not before.get("use_regex"):
            raise ValueError("only byte-level tokenizers without a normalizer are supported")
        if before.get("add_prefix_space") or any(t["lstrip"] or t["rstrip"] for t in spec["added_tokens"]):
            raise ValueError("tokenizers that add or strip spaces are not supported")
        self.library = Tokenizer.from_str(tokenizer)
        self.library.no_padding()
        self.library.no_truncation()
        self.special = [t["content"] for t in spec["added_tokens"]]
        self.margin = max(map(len, self.special), default=0) + 1
        self.chunk, self.overlap = max(chunk, 4 * self.margin), overlap
        self.units: dict[str, int] = {}

    def _starts(self, text: str, at: int, size: int) -> tuple[dict[int, int], int]:
        """Where pre-tokens of a chunk start, with the tokens before each; tokens in all."""
        found = self.library.encode(text[at : at + size], add_special_tokens=False)
        starts: dict[int, int] = {}
        last = None
        for i, (word, (begin, _)) in enumerate(zip(found.word_ids, found.offsets, strict=True)):
            if word != last:
                starts[at + begin] = i
                last = word
        return starts, len(found)

    def count_in_chunks(self, text: str) -> int:
        total, at, size = 0, 0, self.chunk
        starts, tokens = self._starts(text, at, size)
        counted = 0  # tokens of this chunk that belong to text before the last splice
        while at + size < len(text):
            sure, overlap = at + size - self.margin, self.overlap + self.margin
            while True:
                begin = at + size - overlap
                if begin <= at:  # no common start in the whole chunk: take a longer one
                    size *= 2
                    starts, tokens = self._starts(text, at, size)
                    break
                following, more = self._starts(text, begin, self.chunk)
                common = [p for p in following if p <= sure and starts.get(p, -1) >= counted]
                if common:
                    splice = min(common)
                    total += starts[splice] - counted
                    starts, tokens, counted = following, more, following[splice]
                    at, size = begin, self.chunk
                    break
                overlap *= 2
        return total + tokens - counted

    def count(self, texts: list[str | None]) -> list[int]:
        cut: list[list[str] | None] = []
        new: dict[str, int] = {}
        counts = []
        for text in texts:
            text = text or ""
            if len(text) > self.chunk:
                counts.append(self.count_in_chunks(text))
                cut.append(None)
            elif any(s in text for s in self.special):
                counts.append(len(self.library.encode(text, add_special_tokens=False)))
                cut.append(None)
            else:
                first, *units = _UNIT.split(text)
                counts.append(len(self.library.encode(first, add_special_tokens=False)) if first else 0)
                cut.append(units)
                new.update(dict.fromkeys(set(units).difference(self.units), 0))
        unseen = list(new)
        for at in range(0, len(unseen), _TOGETHER):
            group = unseen[at : at + _TOGETHER]
            found = self.library.encode_batch_fast([" " + u for u in group], add_special_tokens=False)
            new.update(zip(group, map(len, found), strict=True))
        seen = self.units
        if len(seen) + len(new) > _REMEMBERED_UNITS:
            used = {u for units in cut if units for u in units}
            seen = {u: seen[u] for u in used if u in seen}
        seen.update(new)
        self.units = seen
        return [
            n if units is None else n + sum(map(seen.__getitem__, units))
            for n, units in zip(counts, cut, strict=True)
        ]


@lru_cache(maxsize=1)
def _token_counter(tokenizer: str, chunk: int, overlap: int) -> TokenCounter:
    """One for all tasks of a worker: building one takes far more memory than keeping it."""
    return TokenCounter(tokenizer, chunk, overlap)


def count_tokens(
    text: Column,
    tokenizer_path: str,
    chunk_characters: int = CHUNK_CHARACTERS,
    overlap_characters: int = OVERLAP_CHARACTERS,
) -> Column:
    """Number of tokens of each text, without begin or end tokens; null counts as empty."""
    tokenizer = Path(tokenizer_path).read_text(encoding="utf-8")

    @F.arrow_udf("bigint")
    def count(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = _token_counter(tokenizer, chunk_characters, overlap_characters)
        for column in texts:
            counts: list[int] = []
            for at, end in row_slices(column):
                counts += counter.count(column[at:end].to_pylist())
            yield pa.array(counts, pa.int64())

    return count(text)
