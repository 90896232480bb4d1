"""SentencePiece encoding and decoding by a lattice of vocabulary pieces.

A word's lattice has an edge for each of its substrings that is a piece.  For models of the merge (BPE) kind,
additive scores cannot tell the right path; but a path is the model's own encoding exactly if every two
neighbouring pieces would stay apart when their joined text is encoded alone.  So the fold over
the lattice keeps one edge for each end position: the one that can follow the edge kept at
its beginning.  Words are cut before white space, which no piece of such a model contains after a letter.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pressbox.functions.shipping import ship_by_value
from pressbox.llm.utf8 import slices
from pressbox.llm.workers import kept_by_worker

ship_by_value(__name__)

SPACE = "▁"

#: Words, and pairs of pieces, that a task remembers before it starts afresh.
REMEMBERED = 500_000


def read_pieces(model_path: str) -> list[tuple[str, float, str]]:
    """Text, score and kind ("piece", "byte" or "control") of every id of a model file."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=model_path)
    kind = lambda i: "byte" if model.is_byte(i) else "control" if model.is_control(i) or model.is_unknown(i) else "piece"
    return [(model.id_to_piece(i), model.get_score(i), kind(i)) for i in range(model.get_piece_size())]


class PieceLattice:
    """Encodes and decodes texts with the pieces of a merge model with byte fallback."""

    def __init__(self, pieces: list[tuple[str, float, str]]):
        self.texts = [text for text, _, _ in pieces]
        self.kinds = [kind for _, _, kind in pieces]
        self.ids = {text: i for i, (text, _, kind) in enumerate(pieces) if kind == "piece"}
        self.scores = [score for _, score, _ in pieces]
        self.bytes = [self.texts.index(f"<0x{b:02X}>") for b in range(256)]
        self.longest = max(map(len, self.ids))
        if any(SPACE in text.lstrip(SPACE) for text in self.ids):
            raise ValueError("pieces that join words across spaces are not supported")
        self.cut = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
        self.words: dict[str, list[int]] = {}
        self.apart: dict[tuple[str, str], bool] = {}
        # Pieces that merging never arrives at belong to no path.
        self.whole: dict[str, bool] = {}

    def merged(self, text: str) -> list[str]:
        """Pieces of a short text by repeated merging of the best-scored pair, the left-most first."""
        parts = list(text)
        while len(parts) > 1:
            best, at = None, -1
            for i in range(len(parts) - 1):
                found = self.ids.get(parts[i] + parts[i + 1])
                if found is not None and (best is None or self.scores[found] > best):
                    best, at = self.scores[found], i
            if at < 0:
                break
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def is_whole(self, piece: str) -> bool:
        known = self.whole.get(piece)
        if known is None:
            known = self.whole[piece] = len(self.merged(piece)) == 1
        return known

    def stay_apart(self, left: str, right: str) -> bool:
        known = self.apart.get((left, right))
        if known is None:
            known = self.apart[left, right] = self.merged(left + right) == [left, right]
        return known

    def path(self, word: str) -> list[str]:
        """The word's pieces; characters without a piece stand for themselves."""
        last = [""] * (len(word) + 1)
        for end in range(1, len(word) + 1):
            for start in range(max(0, end - self.longest), end):
                piece = word[start:end]
                if (end - start == 1 or piece in self.ids and self.is_whole(piece)) and (
                        start == 0 or self.stay_apart(last[start], piece)):
                    last[end] = piece
                    break
        found, end = [], len(word)
        while end:
            found.append(last[end])
            end -= len(last[end])
        return found[::-1]

    def encode_word(self, word: str) -> list[int]:
        found = []
        for piece in self.path(word):
            if piece in self.ids:
                found.append(self.ids[piece])
            else:
                found += [self.bytes[b] for b in piece.encode()]
        return found

    def encode(self, text: str) -> list[int]:
        """Ids of a text, with a space put before its first word as the model expects."""
        if len(self.words) > REMEMBERED or len(self.apart) > REMEMBERED:
            self.words, self.apart = {}, {}
        found: list[int] = []
        for word in self.cut.findall(SPACE + text.replace(" ", SPACE)) if text else []:
            ids = self.words.get(word)
            if ids is None:
                ids = self.words[word] = self.encode_word(word)
            found += ids
        return found

    def decode(self, ids: list[int]) -> str:
        """The text that ``encode`` was given; control ids stand for nothing."""
        data = b"".join(bytes([int(self.texts[i][3:5], 16)]) if self.kinds[i] == "byte" else self.texts[i].encode()
                        for i in ids if self.kinds[i] != "control")
        return data.decode("utf-8", "replace").replace(SPACE, " ")[1:]


def encode_pieces(docs: DataFrame, model_path: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Piece ids of every whole text: the id, ``n_pieces``, ``pieces`` and ``round_trip``.

    ``round_trip`` says whether decoding gives the text back; it is false only for texts that hold the
    character that stands for a space.  Null and empty texts have no pieces; repeated rows are encoded each.
    """
    pieces, key = docs.sparkSession.sparkContext.broadcast(read_pieces(model_path)), uuid.uuid4().hex

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lattice = kept_by_worker(key, lambda: PieceLattice(pieces.value))
        for batch in batches:
            for part in slices(batch, "text"):
                texts = pc.fill_null(part.column("text"), "").to_pylist()
                found = [lattice.encode(t) for t in texts]
                yield pa.RecordBatch.from_arrays([
                    part.column("id"), pa.array(map(len, found), pa.int64()), pa.array(found, pa.list_(pa.int32())),
                    pa.array([lattice.decode(ids) == t for ids, t in zip(found, texts)])], ["id", "n_pieces", "pieces", "round_trip"])

    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return (rows.mapInArrow(run, f"id {kind}, n_pieces bigint, pieces array<int>, round_trip boolean")
            .withColumnRenamed("id", id_column))
