"""SentencePiece encoding and decoding.

The best segmentation of a text has the largest sum of piece scores.  An
Aho-Corasick automaton over all pieces reads the text once; at each character
its output links name every piece that ends there, and each of these may improve
the best score known for that position.

Scores decide, as in a unigram model.  For a file of a BPE model the ids decode to
the same text, but they are not those that its merges give.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.llm.bpe import UnitEncoder, vocabulary_file
from pitwall.llm.components import whole_texts

SPACE = "▁"
#: What a character without a piece costs below the lowest score of any piece.
UNKNOWN_PENALTY = 10.0

_models: dict[str, PieceModel] = {}


def piece_model(path: str) -> PieceModel:
    """The process's model of a file."""
    if path not in _models:
        _models[path] = PieceModel(path)
    return _models[path]


class PieceModel(UnitEncoder):
    """Pieces, scores and byte pieces of a model file.

    No piece continues behind a space that follows another character, so texts
    are cut before such spaces and each distinct word is segmented once.
    """

    def __init__(self, path: str):
        super().__init__()
        library = sentencepiece.SentencePieceProcessor(model_file=path)
        self.automaton, self.bytes_, self.surface = ahocorasick.Automaton(), {}, []
        lowest = 0.0
        for i in range(library.get_piece_size()):
            piece = library.id_to_piece(i)
            if library.is_byte(i):
                self.bytes_[int(piece[3:5], 16)] = i
                self.surface.append(bytes([int(piece[3:5], 16)]))
            elif library.is_control(i) or library.is_unknown(i) or library.is_unused(i):
                self.surface.append(b"")
            else:
                if SPACE in piece.lstrip(SPACE):
                    raise ValueError(f"piece {i} holds a space behind another character")
                lowest = min(lowest, library.get_score(i))
                self.automaton.add_word(piece, (i, len(piece), library.get_score(i)))
                self.surface.append(piece.replace(SPACE, " ").encode())
        self.automaton.make_automaton()
        self.unknown_id, self.unknown = library.unk_id(), lowest - UNKNOWN_PENALTY

    def cuts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        cut = np.zeros(len(data), bool)
        cut[1:] = (data[1:] == 0x20) & (data[:-1] != 0x20)
        # The escaped space, written out in a text, counts as a space.
        cut[3:] &= ~((data[:-3] == 0xE2) & (data[1:-2] == 0x96) & (data[2:-1] == 0x81))
        cut[offsets[:-1][np.diff(offsets) > 0]] = True
        return np.flatnonzero(cut)

    def encode_units(self, units: list[str]) -> list[list[int]]:
        return [self.segment(u.replace(" ", SPACE)) for u in units]

    def segment(self, text: str) -> list[int]:
        """The ids of the best segmentation; of equal ones, that with the longer
        last piece.  Characters without a piece become their bytes."""
        best = [0.0] + [float("-inf")] * len(text)
        via: list[tuple[int, int]] = [(-1, 0)] * (len(text) + 1)
        done = 0  # characters up to here have been given their chance to be unknown

        def close(until: int) -> None:
            for end in range(done + 1, until + 1):
                if single[end] == 0 and best[end - 1] + self.unknown > best[end]:
                    best[end], via[end] = best[end - 1] + self.unknown, (-1, 1)

        single = [0] * (len(text) + 1)
        for last, (piece, size, score) in self.automaton.iter(text):
            end = last + 1
            if end - 1 > done:
                close(end - 1)
                done = end - 1
            if size == 1:
                single[end] = 1
            total = best[end - size] + score
            if total > best[end]:
                best[end], via[end] = total, (piece, size)
        close(len(text))
        ids: list[int] = []
        end = len(text)
        while end:
            piece, size = via[end]
            if piece >= 0:
                ids.append(piece)
            else:
                ids += [self.bytes_.get(b, self.unknown_id) for b in reversed(text[end - 1].encode())] if self.bytes_ else [self.unknown_id]
            end -= size
        return ids[::-1]

    def decode(self, ids: np.ndarray) -> str:
        """The text of some ids, without the space that encoding puts in front."""
        text = b"".join(map(self.surface.__getitem__, ids.tolist())).decode("utf-8", "replace")
        return text[1:] if text[:1] == " " else text


def encode_pieces(docs: DataFrame, model: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id`` and ``piece_ids`` of every row; null and empty texts have none."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = piece_model(model)
        for batch in batches:
            texts = batch.column(1).fill_null("")
            texts = pc.if_else(pc.equal(texts, ""), "", pc.binary_join_element_wise(" ", texts, ""))
            for row, lengths, ids in pieces.encode(texts):
                offsets = pa.array(np.concatenate(([0], np.cumsum(lengths))), pa.int32())
                lists = pa.ListArray.from_arrays(offsets, pa.array(ids.astype(np.int32)))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(row, len(lengths)), lists], ["doc_id", "piece_ids"])

    kind = docs.select(F.col(doc_id)).schema[0].dataType.simpleString()
    return whole_texts(docs).select(doc_id, text).mapInArrow(encode, f"doc_id {kind}, piece_ids array<int>")


def decode_pieces(encoded: DataFrame, model: str) -> DataFrame:
    """Add the ``text`` that each row's ``piece_ids`` stand for; null for null."""

    @F.arrow_udf("string")
    def decode(lists: pa.Array) -> pa.Array:
        pieces = piece_model(model)
        return pa.array([None if x.values is None else pieces.decode(x.values.to_numpy(zero_copy_only=False)) for x in lists], pa.string())

    return encoded.withColumn("text", decode("piece_ids"))


def sentence_pieces(spark: SparkSession, root: str) -> DataFrame:
    """The piece ids of all documents, and the texts decoded from them."""
    model = vocabulary_file("piece_bpe_32k.model")
    return decode_pieces(encode_pieces(spark.read.parquet(f"{root}/documents.parquet"), model), model)
