"""Encoding texts into subword pieces, and decoding them, with a streaming Viterbi search.

The best segmentation has the highest sum of piece scores. The search keeps
only a window as long as the longest piece; as soon as all paths that are
still open run through one boundary, the ids before it are final. Characters
without a piece are spelled as their UTF-8 bytes.
"""

from __future__ import annotations

import functools
import re
from array import array
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame, SparkSession

from rosterlens.llm.frames import table, vocabulary_folder

MODEL_FILE = "piece_bpe_32k.model"
#: Stands for a space inside pieces.
SPACE = "▁"
#: Segments whose ids a task remembers.
REMEMBERED = 1 << 20


class PieceVocabulary:
    """Pieces with ids and scores, and both directions of coding."""

    def __init__(self, pieces: dict[str, tuple[int, float]], byte_ids: list[int]) -> None:
        self.pieces, self.byte_ids = pieces, byte_ids
        self.longest = max(map(len, pieces), default=1)
        #: Every end of a piece, with its score if it is a piece itself. Looking back stops at a text that isn't here.
        self.endings: dict[str, float | None] = {p[i:]: None for p in pieces for i in range(len(p))}
        self.endings.update((p, score) for p, (_, score) in pieces.items())
        #: Below any piece, so that bytes are used only where no piece fits.
        self.byte_score = min((score for _, score in pieces.values()), default=0.0) - 10.0
        self.texts = {i: p.replace(SPACE, " ").encode() for p, (i, _) in pieces.items()} | {i: bytes([b]) for b, i in enumerate(byte_ids)}

        # no piece has a space after another character, so a segmentation always breaks there
        self.joined = not any(SPACE in p.lstrip(SPACE) for p in pieces)
        self.remembered: dict[str, array] = {}

    @classmethod
    def load(cls, path: str) -> PieceVocabulary:
        """The vocabulary of a SentencePiece model file with byte fallback."""
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        ids = [i for i in range(model.get_piece_size()) if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
        return cls({model.id_to_piece(i): (i, model.get_score(i)) for i in ids}, [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)])

    def stream(self, characters: Iterator[str]) -> Iterator[int]:
        """Ids of a text, given out while its characters come in (spaces as ``SPACE``, others literal)."""
        window: list[str] = []  # characters since the last final boundary
        endings = self.endings
        scores, back = [0.0], [0]  # best score up to each boundary in the window, and where its last piece starts
        for character in characters:
            window.append(character)
            end = len(window)
            best, start = scores[end - 1] + self.byte_score, end - 1
            text = ""
            for i in range(end - 1, max(-1, end - 1 - self.longest), -1):
                text = window[i] + text
                if text not in endings:
                    break
                score = endings[text]
                if score is not None and scores[i] + score > best:
                    best, start = scores[i] + score, i
            scores.append(best)
            back.append(start)
            if end >= 2 * self.longest:
                final = self._shared(back, end)
                if final:
                    yield from self._ids(window, back, final)
                    offset = scores[final]
                    window, scores, back = window[final:], [s - offset for s in scores[final:]], [max(0, b - final) for b in back[final:]]
        yield from self._ids(window, back, len(window))

    def _shared(self, back: list[int], end: int) -> int:
        """The last boundary that the best paths to all boundaries within reach of a further piece share."""
        open_ = set(range(max(0, end - self.longest + 1), end + 1))
        while len(open_) > 1:
            last = max(open_)
            open_.remove(last)
            open_.add(back[last])
        return open_.pop()

    def _ids(self, window: list[str], back: list[int], end: int) -> list[int]:
        """Ids of the best path from the window's start to ``end``."""
        out: list[int] = []
        while end:
            start = back[end]
            piece = self.pieces.get("".join(window[start:end]))
            out.extend([piece[0]] if piece else [self.byte_ids[b] for b in reversed(window[start].encode())])
            end = start
        return out[::-1]

    def encode(self, text: str) -> array:
        """Ids of a text; a space is put before it. ``decode`` gives the text back exactly."""
        ids = array("i")
        # the space mark itself isn't a space: it is spelled in bytes
        for i, part in enumerate(text.split(SPACE)):
            if i:
                ids.extend(self.byte_ids[b] for b in SPACE.encode())
            part = (part if i else f" {part}").replace(" ", SPACE)
            for segment in SEGMENT.findall(part) if self.joined else [part]:
                found = self.remembered.get(segment)
                if found is None:
                    found = array("i", self.stream(iter(segment)))
                    if len(self.remembered) >= REMEMBERED:
                        self.remembered.clear()
                    if len(segment) <= 64:
                        self.remembered[segment] = found
                ids.extend(found)
        return ids

    def decode(self, ids: array) -> str:
        """The text of ids from ``encode``."""
        return b"".join(map(self.texts.__getitem__, ids)).decode()[1:]


#: Spaces and the characters after them.
SEGMENT = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")


@functools.cache
def piece_vocabulary(folder: str) -> PieceVocabulary:
    """The vocabulary in a folder, loaded once per task process."""
    return PieceVocabulary.load(f"{folder}/{MODEL_FILE}")


def encode_texts(docs: DataFrame, vocabularies: str | None = None) -> DataFrame:
    """doc_id, ids, n_ids, and whether decoding gives the text back; one row per row of ``docs``.

    A null text is empty: its ids are those of the space before it.
    """
    folder = vocabulary_folder(vocabularies)

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = piece_vocabulary(folder)
        for whole in batches:
            for first in range(0, len(whole), 1000):
                batch = whole.slice(first, 1000)
                ids, ends, exact = array("i"), array("i", [0]), []
                for text in batch.column("text").to_pylist():
                    found = vocabulary.encode(text or "")
                    exact.append(vocabulary.decode(found) == (text or ""))
                    ids.extend(found)
                    ends.append(len(ids))
                lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids, pa.int32()))
                yield pa.RecordBatch.from_arrays([batch.column("doc_id"), lists, pa.compute.list_value_length(lists), pa.array(exact)], names=["doc_id", "ids", "n_ids", "exact"])

    rows = docs.select("doc_id", "text")
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(encoded, f"doc_id {kind}, ids array<int>, n_ids int, exact boolean")


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Piece ids of every row of ``documents``."""
    return encode_texts(table(spark, folder, "documents"))
