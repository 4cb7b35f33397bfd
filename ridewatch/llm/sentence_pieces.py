"""Encoding and decoding texts with a SentencePiece vocabulary of merged pieces.

Merging joins the best-scored neighbours of a text until none is left to join. The result is also the
only way to cut the text into pieces of which any two neighbours stay apart when merged by themselves.
So no text is merged as a whole. An automaton finds the longest piece at every place, and pieces are laid
from left to right. Each must go with the one before it, which merging the two tells. Where none does,
the place is marked as failed and the piece before it gives way to a shorter one.

Spaces only start pieces, so texts are cut before them and each part is encoded once per task.
Characters without a piece become the pieces of their bytes. A null or empty text has no pieces but the
marks of its beginning and end. Repeated rows are encoded each, and texts of any length as a whole.
"""

from __future__ import annotations

import codecs
import os
import re
from collections.abc import Iterator
from functools import cache, lru_cache
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ridewatch.llm.tables import extended, slices

MODEL_FILE = "piece_bpe_32k.model"
SPACE = "▁"
APART = float("-inf")
#: Parts of texts that a task remembers with their ids.
REMEMBERED = 500_000

codecs.register_error("each_byte", lambda error: ("�" * (error.end - error.start), error.end))


class Vocabulary:
    """The pieces of a model file with their scores. Only plain merging with pieces for single bytes is supported."""

    def __init__(self, path: str):
        import ahocorasick
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        every = [model.id_to_piece(i) for i in range(model.vocab_size())]
        self.bytes = [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        if not all(map(model.is_byte, self.bytes)) or model.normalize("ﬁ  x") != f"{SPACE}ﬁ{SPACE}{SPACE}x" or max(map(len, every)) > 255:
            raise ValueError(f"{path}: needs pieces for single bytes, none longer than 255, and texts that are taken as they are")
        self.begin, self.end = model.bos_id(), model.eos_id()
        self.controls = frozenset(i for i in range(len(every)) if model.is_control(i))
        named = [i for i in range(len(every)) if not (model.is_control(i) or model.is_byte(i) or model.is_unknown(i) or model.is_unused(i))]
        self.ids = {every[i]: i for i in named}
        self.scores = {every[i]: model.get_score(i) for i in named}

        self.raw = [piece.replace(SPACE, " ").encode() for piece in every]
        for b, i in enumerate(self.bytes):
            self.raw[i] = bytes([b])
        self.raw[model.unk_id()] = " ⁇ ".encode()
        self.spaced = frozenset(i for i in named if every[i].startswith(SPACE))

        self.automaton = ahocorasick.Automaton()
        for piece in self.ids:
            self.automaton.add_word(piece, len(piece))
        self.automaton.make_automaton()
        letters = set("".join(self.ids))
        apart = re.escape("".join(c for c in map(chr, range(32)) if c not in letters))
        inner = any(SPACE in piece.lstrip(SPACE) for piece in self.ids)
        self.parts = re.compile("(?s).+" if inner else f"{SPACE}*[^{SPACE}{apart}]+|{SPACE}+|[{apart}]")
        self.known: dict[str, bytes] = {}
        self.goes = lru_cache(1 << 18)(self._goes)

    def merge(self, text: str) -> list[str]:
        """Join the best-scored neighbours, the leftmost of equals, until none is a piece."""
        parts = list(text)
        score = self.scores.get
        joined = [score(a + b, APART) for a, b in zip(parts, parts[1:], strict=False)]
        while joined and (best := max(joined)) != APART:
            i = joined.index(best)
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
            del joined[i]
            if i:
                joined[i - 1] = score(parts[i - 1] + parts[i], APART)
            if i < len(joined):
                joined[i] = score(parts[i] + parts[i + 1], APART)
        return parts

    def _goes(self, before: str, piece: str) -> bool:
        """Whether a piece can follow another one (or start a text, after an empty one)."""
        return self.merge(before + piece) == [before, piece][not before :]

    def shorter(self, piece: str) -> int:
        """The length of the next shorter piece that starts alike; single characters always do."""
        length = len(piece) - 1
        while length > 1 and piece[:length] not in self.ids:
            length -= 1
        return length

    def cut(self, text: str) -> list[str]:
        """The pieces of a text, by laying the longest that go together and stepping back from dead ends."""
        longest = bytearray(b"\1") * len(text)
        for end, length in self.automaton.iter(text):
            longest[end - length + 1] = length  # later matches from a place are longer
        failed = bytearray(len(text) // 8 + 1)
        starts: list[int] = []
        place, length = 0, longest[0] if text else 0
        while place < len(text):
            before = text[starts[-1] : place] if starts else ""
            while length:
                after = place + length
                if not failed[after >> 3] >> (after & 7) & 1 and self.goes(before, text[place:after]):
                    break
                length = self.shorter(text[place:after])
            if length:
                starts.append(place)
                place += length
                length = longest[place] if place < len(text) else 0
            else:
                failed[place >> 3] |= 1 << (place & 7)
                after, place = place, starts.pop()
                length = self.shorter(text[place:after])
        return [text[a:b] for a, b in zip(starts, [*starts[1:], len(text)], strict=True)]

    def _encode_part(self, part: str) -> bytes:
        ids: list[int] = []
        for piece in self.cut(part):
            found = self.ids.get(piece)
            ids += [self.bytes[b] for b in piece.encode()] if found is None else [found]
        if len(self.known) >= REMEMBERED:
            self.known.clear()
        packed = self.known[part] = np.array(ids, "<u4").tobytes()
        return packed

    def encode(self, text: str) -> bytes:
        """The ids of a text, with begin and end, as little-endian 32-bit integers."""
        out = bytearray(self.begin.to_bytes(4, "little"))
        if text:
            for part in self.parts.finditer((SPACE + text).replace(" ", SPACE)):
                out += self.known.get(part[0]) or self._encode_part(part[0])
        return bytes(out + self.end.to_bytes(4, "little"))

    def decode(self, ids: list[int]) -> str:
        """The text of ids: marks give nothing, the first piece loses its space, and each stray byte becomes a replacement character."""
        out = []
        for control, run in groupby(ids, self.controls.__contains__):
            if not control:
                run = list(run)
                data = b"".join(map(self.raw.__getitem__, run))
                out.append(data[not out and run[0] in self.spaced :].decode(errors="each_byte"))
        return "".join(out)


@cache
def vocabulary(tokenizer_dir: str | None = None) -> Vocabulary:
    """The vocabulary of a folder (by default the one that ``TOKENIZER_DIR`` names), read once per Python process."""
    return Vocabulary(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], MODEL_FILE))


def encode_texts(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """The columns of ``docs`` with ``piece_ids``, from ``text``: ids as little-endian 32-bit integers. An earlier column of that name is replaced."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = vocabulary(tokenizer_dir)
        for batch in slices(batches):
            ids = [pieces.encode(t.as_py() or "") for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(ids, pa.binary())], names=[*batch.schema.names, "piece_ids"])

    plain = docs.drop("piece_ids")
    return plain.mapInArrow(run, extended(plain.schema, piece_ids="binary"))


def decode_texts(rows: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """The columns of ``rows`` with ``decoded``, the text of ``piece_ids`` (null: null). An earlier column of that name is replaced."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = vocabulary(tokenizer_dir)
        for batch in slices(batches, "piece_ids"):
            texts = [pieces.decode(np.frombuffer(i.as_buffer(), "<u4").tolist()) if i.is_valid else None for i in batch.column("piece_ids")]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], names=[*batch.schema.names, "decoded"])

    plain = rows.drop("decoded")
    return plain.mapInArrow(run, extended(plain.schema, decoded="string"))
