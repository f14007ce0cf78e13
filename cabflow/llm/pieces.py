"""Encode texts into the pieces of a SentencePiece BPE model, and decode them.

A merge-type BPE encoding is the only sequence of pieces in which every two
neighbours are compatible: merging the text of the two anew gives the same
two pieces. The encoder therefore needs no merge queue over the text. It walks
through a segment from left to right, takes the longest piece that an
Aho-Corasick automaton finds at the position and that is compatible with the
piece before it, and goes back when no piece fits. A bit field keeps the
positions from which no encoding exists, so each is tried once.
"""

from __future__ import annotations

import functools
import re
from collections.abc import Iterable, Iterator
from itertools import chain, groupby, pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import types as T

SPACE = "▁"
CACHED_SEGMENTS = 1_000_000
LONGEST_CACHED = 40  # characters; longer segments hardly ever come back
CACHED_PAIRS = 1_000_000
BATCH_CHARS = 4_000_000


def segments(pieces: Iterable[str]) -> re.Pattern:
    """A pattern that cuts marked text only where no piece can cross the cut.

    Words are cut off from the punctuation around them, except next to the few
    word characters that some piece joins with punctuation, such as ``_``.
    """
    joining = set()
    for piece in pieces:
        if re.search(f"\n|[^{SPACE}]{SPACE}", piece):
            raise ValueError(f"pieces that cross words aren't supported: {piece!r}")
        for a, b in re.findall(rf"(?=(\w)[^\w{SPACE}]|[^\w{SPACE}](\w))", piece):
            joining.add(a or b)
    join = "".join(map(re.escape, sorted(joining | {"_"})))
    return re.compile(rf"{SPACE}*[^\W{join}{SPACE}]++(?![{join}])|{SPACE}*[^\w{SPACE}\n]++(?![{join}])|{SPACE}*[^{SPACE}\n]+|{SPACE}+|\n+")


class PieceEncoder(dict):
    """Encodes with one model; as a dict, it maps segments to their piece ids."""

    def __init__(self, model_path: str) -> None:
        super().__init__()
        model = sentencepiece.SentencePieceProcessor(model_file=model_path)
        count = model.get_piece_size()
        self.end_id = model.eos_id()
        self.pieces: dict[str, int] = {}
        self.score: list[float] = [0.0] * count
        self.length = [0] * count
        self.byte_ids = [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.piece_bytes = [b""] * count
        for b, i in enumerate(self.byte_ids):
            self.piece_bytes[i] = bytes([b])
        self.automaton = ahocorasick.Automaton()
        for i in range(count):
            if model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i):
                continue
            piece = model.id_to_piece(i)
            self.pieces[piece], self.score[i] = i, model.get_score(i)
            self.piece_bytes[i] = piece.replace(SPACE, " ").encode()
            self.length[i] = len(piece)
            self.automaton.add_word(piece, i)
        self.automaton.make_automaton()
        self.shorter = [-1] * count  # for each piece, the longest other piece that it begins with
        for piece, i in self.pieces.items():
            self.shorter[i] = next((j for n in range(len(piece) - 1, 0, -1) if (j := self.pieces.get(piece[:n])) is not None), -1)
        self.text_of = {i: piece for piece, i in self.pieces.items()}
        self.cut = segments(self.pieces).findall
        self.pairs: dict[tuple[int, int], bool] = {}

    def merged(self, text: str) -> list[int]:
        """The pieces of a short text, by merging the best neighbours again and again."""
        parts = list(text)
        while True:
            pairs = [self.pieces.get(a + b) for a, b in pairwise(parts)]
            found = [(-self.score[i], k) for k, i in enumerate(pairs) if i is not None]
            if not found:
                return [self.pieces.get(part, -1) for part in parts]
            _, k = min(found)
            parts[k : k + 2] = [parts[k] + parts[k + 1]]

    def compatible(self, before: int, piece: int) -> bool:
        """Whether the piece can follow the other one (or -1: begin a segment)."""
        known = self.pairs.get((before, piece))
        if known is None:
            if len(self.pairs) >= CACHED_PAIRS:
                self.pairs.clear()
            expected = [piece] if before < 0 else [before, piece]
            known = self.merged("".join(self.text_of[i] for i in expected)) == expected
            self.pairs[before, piece] = known
        return known

    def encode_known(self, text: str) -> list[int]:
        """Encode a text in which every character is a piece."""
        longest = [-1] * len(text)
        for end, piece in self.automaton.iter(text):
            longest[end + 1 - self.length[piece]] = piece  # later ends overwrite shorter pieces
        ids: list[int] = []
        failed, at, before, piece = 0, 0, -1, longest[0]
        while at < len(text):
            while piece >= 0 and (failed >> at + self.length[piece] & 1 or not self.compatible(before, piece)):
                piece = self.shorter[piece]
            if piece >= 0:
                ids.append(piece)
                at += self.length[piece]
                before, piece = piece, longest[at] if at < len(text) else -1
            elif ids:
                failed |= 1 << at
                last = ids.pop()
                at -= self.length[last]
                before, piece = ids[-1] if ids else -1, self.shorter[last]
            else:
                return self.merged(text)  # only a model with pieces that merging can't make leads here
        return ids

    def __missing__(self, segment: str) -> tuple[int, ...]:
        ids: list[int] = []
        for known, run in groupby(segment, self.pieces.__contains__):
            part = "".join(run)
            ids += self.encode_known(part) if known else [self.byte_ids[b] for b in part.encode()]
        found = tuple(ids)
        if len(segment) <= LONGEST_CACHED:
            if len(self) >= CACHED_SEGMENTS:
                self.clear()
            self[segment] = found
        return found

    def encode(self, text: str) -> list[int]:
        """All piece ids of a text, without an end id. An empty text has none."""
        if not text:
            return []
        marked = SPACE + text.replace(" ", SPACE)
        return list(chain.from_iterable(map(self.__getitem__, self.cut(marked))))

    def decode(self, ids: list[int]) -> str:
        """The text of piece ids; control ids have no text."""
        return b"".join(map(self.piece_bytes.__getitem__, ids)).decode("utf-8", "replace").removeprefix(" ")


@functools.lru_cache(maxsize=1)
def encoder(model_path: str) -> PieceEncoder:
    """One encoder per Python worker, kept from task to task."""
    return PieceEncoder(model_path)


def encode_documents(docs: DataFrame, model_path: str, text: str = "text") -> DataFrame:
    """Add ``piece_ids`` (array of int, an end id last) and ``decoded_text`` to documents.

    ``model_path`` names the model file, which every executor must be able to
    read. A null text counts as empty: it has the end id alone and decodes to an
    empty text. Other columns pass through; columns with the two new names are
    replaced. Rows are independent, so repeated rows give repeated results and
    an empty table an empty one. Texts are encoded whole, however long.
    """
    kept = docs.drop("piece_ids", "decoded_text")
    schema = T.StructType([*kept.schema.fields, T.StructField("piece_ids", T.ArrayType(T.IntegerType())), T.StructField("decoded_text", T.StringType())])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = encoder(model_path)
        for batch in batches:
            column = batch.column(batch.schema.get_field_index(text))
            begin, size = 0, 0
            for row in range(batch.num_rows):
                size += len(column[row].as_py() or "")
                if size >= BATCH_CHARS or row == batch.num_rows - 1:
                    part = batch.slice(begin, row + 1 - begin)
                    ids = [[*codec.encode(t or ""), codec.end_id] for t in column.slice(begin, row + 1 - begin).to_pylist()]
                    ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
                    flat = np.fromiter(chain.from_iterable(ids), np.int32, ends[-1])
                    yield pa.RecordBatch.from_arrays(
                        [*part.columns, pa.ListArray.from_arrays(pa.array(ends), pa.array(flat)), pa.array([codec.decode(x) for x in ids])],
                        names=[*part.schema.names, "piece_ids", "decoded_text"],
                    )
                    begin, size = row + 1, 0

    return kept.mapInArrow(encode, schema)
