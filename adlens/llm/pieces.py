"""Exact encoding and decoding with merge-type (BPE) SentencePiece models.

The library merges the best-scored pair of neighbours until none is left.  Its
result is the only sequence of pieces in which every two neighbours stay apart
when they are merged again on their own.  So a word is encoded from its start:
an Aho-Corasick automaton gives the longest piece at each position, neighbours
are checked by re-merging them, and if they don't stay apart the next shorter
piece is tried.  Positions from which no way leads to the end are marked in a
bit field and not tried again.

Texts are cut where no piece can reach across (before spaces, and between
characters that never meet inside a piece), and words already seen are looked
up, so cost follows the number of different words a worker meets.
"""

from __future__ import annotations

import codecs
import heapq
import re
from array import array
from collections.abc import Iterator
from itertools import groupby
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

from adlens.llm.words import row_slices

SPACE = "▁"  # stands for a space inside pieces
_REMEMBERED_WORDS = 200_000
_REMEMBERED_PARTS = 100_000
_REMEMBERED_PAIRS = 250_000
_LONG = 100  # characters; results of longer arguments are not remembered
_RUNS = re.compile(r"\w+|\W")  # between these, pieces seldom reach across


class _Memory(dict):
    """Results of ``compute`` by argument; emptied when ``limit`` entries are reached."""

    def __init__(self, compute, limit: int):
        super().__init__()
        self.compute, self.limit = compute, limit

    def __missing__(self, key):
        value = self.compute(key)
        if len(key) > _LONG:
            return value
        if len(self) >= self.limit:
            self.clear()
        self[key] = value
        return value


class PieceEncoder:
    """Text to ids, for models that keep texts as they are and have byte pieces."""

    def __init__(self, model: bytes):
        spec = sentencepiece_model_pb2.ModelProto.FromString(model)
        kinds = spec.SentencePiece
        normal = spec.normalizer_spec
        if (
            spec.trainer_spec.model_type != sentencepiece_model_pb2.TrainerSpec.BPE
            or normal.precompiled_charsmap
            or normal.remove_extra_whitespaces
            or not (normal.add_dummy_prefix and normal.escape_whitespaces)
            or any(p.type in (kinds.USER_DEFINED, kinds.UNUSED) for p in spec.pieces)
        ):
            raise ValueError("only plain BPE models with identity normalisation are supported")
        self.texts = [p.piece for p in spec.pieces]
        self.bytes = {int(p.piece[3:5], 16): i for i, p in enumerate(spec.pieces) if p.type == kinds.BYTE}
        self.ids = {p.piece: i for i, p in enumerate(spec.pieces) if p.type == kinds.NORMAL}
        self.scores = [p.score for p in spec.pieces]
        self.characters = {p for p in self.ids if len(p) == 1}
        self.meeting = {p[i : i + 2] for p in self.ids for i in range(len(p) - 1)}
        if len(self.bytes) != 256 or not {c for p in self.ids for c in p} <= self.characters:
            raise ValueError("the model must have every byte, and every character of its pieces")
        self.automaton = ahocorasick.Automaton()
        for piece, i in self.ids.items():
            self.automaton.add_word(piece, i)
        self.automaton.make_automaton()
        self.sizes = [len(p) for p in self.texts]
        # The next shorter piece that a piece starts with, or -1.
        self.shorter = [
            next((self.ids[p[:n]] for n in range(len(p) - 1, 0, -1) if p[:n] in self.ids), -1)
            for p in self.texts
        ]
        self.stay_apart = _Memory(self._stay_apart, _REMEMBERED_PAIRS)
        self.part_ids = _Memory(self._part, _REMEMBERED_PARTS)
        self.word_ids = _Memory(self._word, _REMEMBERED_WORDS)

    def merge(self, text: str) -> list[int]:
        """Ids of a text of known characters by merging: best score first, then leftmost."""
        parts = list(text)
        ids, scores = self.ids, self.scores
        after, before = list(range(1, len(parts) + 1)), list(range(-1, len(parts) - 1))
        heap = [
            (-scores[ids[a + b]], left, a + b)
            for left, (a, b) in enumerate(zip(parts, parts[1:], strict=False))
            if a + b in ids
        ]
        heapq.heapify(heap)
        parts.append("")
        while heap:
            _, left, joined = heapq.heappop(heap)
            right = after[left]
            if not parts[left] or right >= len(after) or parts[left] + parts[right] != joined:
                continue  # one of the two has been merged with another neighbour
            parts[left], parts[right] = joined, ""
            after[left] = follow = after[right]
            if follow < len(after):
                before[follow] = left
                if (pair := joined + parts[follow]) in ids:
                    heapq.heappush(heap, (-scores[ids[pair]], left, pair))
            if (ahead := before[left]) >= 0 and (pair := parts[ahead] + joined) in ids:
                heapq.heappush(heap, (-scores[ids[pair]], ahead, pair))
        return [ids[p] for p in parts if p]

    def _stay_apart(self, pair: tuple[int, int]) -> bool:
        left, right = self.texts[pair[0]], self.texts[pair[1]]
        return left[-1] + right[0] not in self.meeting or self.merge(left + right) == [*pair]

    def _part(self, part: str) -> bytes:
        """Ids of a part; characters that no piece has become bytes."""
        if self.characters.issuperset(part):
            return self._search(part)
        out = []
        for known, group in groupby(part, self.characters.__contains__):
            text = "".join(group)
            ids = () if known else [self.bytes[b] for b in text.encode()]
            out.append(self._search(text) if known else array("i", ids).tobytes())
        return b"".join(out)

    def _search(self, part: str) -> bytes:
        """Ids of a part of known characters, whose every position starts some piece."""
        longest, shorter, apart, sizes = self.automaton.iter_long, self.shorter, self.stay_apart, self.sizes
        chosen: list[int] = []
        at, end = 0, len(part)
        failed = bytearray(end // 8 + 1)  # a bit for each position from which the end can't be reached
        piece = next(longest(part))[1] if end else -1
        while at < end:
            while piece >= 0:
                to = at + sizes[piece]
                if not failed[to >> 3] >> (to & 7) & 1 and (not chosen or apart[chosen[-1], piece]):
                    break
                piece = shorter[piece]
            if piece >= 0:
                chosen.append(piece)
                at += sizes[piece]
                piece = next(longest(part, at))[1] if at < end else -1
            else:
                failed[at >> 3] |= 1 << (at & 7)
                piece = chosen.pop()
                at -= sizes[piece]
                piece = shorter[piece]
        return array("i", chosen).tobytes()

    def _word(self, word: str) -> bytes:
        """Ids of a word and the space before it."""
        parts: list[str] = []
        for run in _RUNS.findall(SPACE + word):
            if parts and parts[-1][-1] + run[0] in self.meeting:
                parts[-1] += run
            else:
                parts.append(run)
        if len(parts) == 1:  # remembered as a word
            return self._part(parts[0])
        return b"".join(map(self.part_ids.__getitem__, parts))

    def encode(self, text: str) -> bytes:
        """Ids as 32-bit integers, without begin or end."""
        if not text:
            return b""
        text = text.replace(SPACE, " ")
        if text[0] == " " or "  " in text:
            words = [w[1:].replace(" ", SPACE) for w in re.findall(" +[^ ]*", " " + text)]
        else:
            words = text.split(" ")
        return b"".join(map(self.word_ids.__getitem__, words))


class PieceDecoder:
    """Ids to text, by the rules of the library's ``decode``."""

    def __init__(self, model: bytes):
        sp = SentencePieceProcessor(model_proto=model)
        self.end = sp.eos_id()
        surfaces = []
        for i in range(sp.get_piece_size()):
            piece = sp.id_to_piece(i)
            if sp.is_byte(i):
                surfaces.append(bytes([int(piece[3:5], 16)]))
            elif sp.is_control(i):
                surfaces.append(b"")
            elif sp.is_unknown(i):
                surfaces.append(" ⁇ ".encode())
            else:
                surfaces.append(piece.replace(SPACE, " ").encode())
        # A second set for the first piece of a text, which loses the space put before every text.
        first = [s[1:] if s[:1] == b" " and sp.id_to_piece(i)[0] == SPACE else s for i, s in enumerate(surfaces)]
        self.surfaces = pa.array(surfaces + first, pa.large_binary())
        self.size = len(surfaces)
        self.silent = np.array([sp.is_control(i) for i in range(self.size)])

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Texts of the id sequences ``ids[offsets[i]:offsets[i + 1]]``."""
        ids = ids.astype(np.int64)
        spoken = np.flatnonzero(~self.silent[ids])
        at = np.searchsorted(spoken, offsets[:-1])
        held = at < np.searchsorted(spoken, offsets[1:])
        ids[spoken[at[held]]] += self.size
        found = self.surfaces.take(pa.array(ids))
        ends = np.frombuffer(found.buffers()[1], np.int64)[: len(ids) + 1]
        data = found.buffers()[2] or pa.py_buffer(b"")
        texts = pa.Array.from_buffers(
            pa.large_string(), len(offsets) - 1, [None, pa.py_buffer(ends[offsets].copy()), data]
        )
        try:
            texts.validate(full=True)
            return texts
        except pa.ArrowInvalid:
            return pa.array(
                [t.decode("utf-8", "each-byte") for t in texts.view(pa.large_binary()).to_pylist()],
                pa.large_string(),
            )


# Each byte that is not part of a character becomes one replacement character.
codecs.register_error("each-byte", lambda e: ("�" * (e.end - e.start), e.end))


def encode_pieces(text: Column, model_path: str, end: bool = True) -> Column:
    """Ids of each text as the library gives them, with the end id if wanted; null counts as empty."""
    model = Path(model_path).read_bytes()

    @F.arrow_udf("array<int>")
    def encode(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = PieceEncoder(model)
        last = np.int32(PieceDecoder(model).end).tobytes() if end else b""
        for column in texts:
            parts, counts = [], []
            for at, to in row_slices(column):
                found = [encoder.encode(t or "") + last for t in column[at:to].to_pylist()]
                counts += [len(x) // 4 for x in found]
                parts.append(b"".join(found))
            ends = np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)
            yield pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(parts), np.int32)))

    return encode(text)


def decode_pieces(ids: Column, model_path: str) -> Column:
    """Text of each id array as the library's ``decode`` gives it; null counts as empty."""
    model = Path(model_path).read_bytes()

    @F.arrow_udf("string")
    def decode(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        decoder = PieceDecoder(model)
        for column in arrays:
            lengths = column.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
            offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int64)
            values = column.flatten().to_numpy(zero_copy_only=False)
            yield decoder.decode(values, offsets).cast(pa.string())

    return decode(ids)
