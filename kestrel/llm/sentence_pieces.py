"""SentencePiece encoding and decoding of whole texts with a given BPE model.

Distinct words are encoded once per task, all together in NumPy: every round looks up the
pieces that neighbouring symbols would form, by substring hashes in the sorted piece keys, and
each word takes its best one. The result equals the library's own. Decoding joins the pieces.

The model file is read on Spark's driver; tasks get its pieces.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.text import SpanHasher, mix
from kestrel.sources.tables import read_table

MODEL_FILE = "piece_bpe_32k.model"
SPACE = "▁"  # stands for a space inside pieces
#: Pieces hold spaces at their start only and no line feeds, so words are encoded separately.
WORD = re.compile(r"\n| *[^ \n]+| +")
CACHED_WORDS = 1_000_000
SLICE = 500_000  # characters encoded at once
NONE = np.iinfo(np.int64).max


def _codes(text: str) -> np.ndarray:
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    return mix(points.astype(np.uint64) + np.uint64(0x632BE59BD9B4E019))


class Pieces:
    """The pieces of a model, with keys for lookup by hash."""

    def __init__(self, path: str) -> None:
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        ids = range(model.get_piece_size())
        self.surface = [b""] * len(ids)
        self.byte_ids = np.zeros(256, dtype=np.int32)
        normal, scores = [], []
        for i in ids:
            piece = model.id_to_piece(i)
            if model.is_byte(i):
                self.surface[i] = bytes([int(piece[3:5], 16)])
                self.byte_ids[int(piece[3:5], 16)] = i
            elif not (model.is_control(i) or model.is_unknown(i)):
                if SPACE in piece.lstrip(SPACE) or "\n" in piece:
                    raise ValueError("pieces that cross words are not supported")
                self.surface[i] = piece.replace(SPACE, " ").encode()
                normal.append((i, piece))
                scores.append(model.get_score(i))
        order = np.argsort(-np.array(scores), kind="stable")
        #: Piece ids from the first merge to the last.
        self.by_rank = np.array([normal[k][0] for k in order], dtype=np.int32)
        text = "".join(normal[k][1] for k in order)
        ends = np.cumsum([len(normal[k][1]) for k in order])
        keys = SpanHasher(_codes(text))(np.concatenate([[0], ends[:-1]]), ends)
        self.sorting = np.argsort(keys)
        self.keys = keys[self.sorting]

    def ranks(self, hashes: np.ndarray) -> np.ndarray:
        """Rank of the piece with each hash, NONE where there is none."""
        at = np.minimum(np.searchsorted(self.keys, hashes), len(self.keys) - 1)
        return np.where(self.keys[at] == hashes, self.sorting[at], NONE)


def encode_words(words: list[str], pieces: Pieces) -> tuple[np.ndarray, np.ndarray]:
    """Piece ids of all words in one array, and the number of ids per word."""
    text = "".join(words).replace(" ", SPACE)
    hashed = SpanHasher(_codes(text))
    lengths = np.array([len(w) for w in words])
    start = np.arange(len(text))
    end = start + 1
    word = np.repeat(np.arange(len(words)), lengths)
    piece = pieces.ranks(hashed(start, end))
    done: list[tuple[np.ndarray, ...]] = []
    pair = np.full(len(text), NONE)  # rank of each symbol joined with the next of its word
    inner = np.flatnonzero(word[1:] == word[:-1])
    pair[inner] = pieces.ranks(hashed(start[inner], end[inner + 1]))
    while len(start):
        first = np.flatnonzero(np.concatenate([[True], word[1:] != word[:-1]]))
        sizes = np.diff(np.concatenate([first, [len(start)]]))
        best = np.repeat(np.minimum.reduceat(pair, first), sizes)
        if (over := best == NONE).any():
            done.append((start[over], end[over], piece[over]))
            start, end, word, piece, pair, best = (v[~over] for v in (start, end, word, piece, pair, best))
            if not len(start):
                break
        chosen = np.flatnonzero(pair == best)
        # Of overlapping equal pairs, every other one from the left is joined.
        run = np.concatenate([[True], np.diff(chosen) > 1])
        since = np.arange(len(chosen)) - np.flatnonzero(run)[np.cumsum(run) - 1]
        chosen = chosen[since % 2 == 0]
        end[chosen] = end[chosen + 1]
        piece[chosen] = pair[chosen]
        keep = np.ones(len(start), dtype=bool)
        keep[chosen + 1] = False
        moved = np.cumsum(keep)[chosen] - 1
        start, end, word, piece, pair = (v[keep] for v in (start, end, word, piece, pair))
        touched = np.unique(np.concatenate([moved, moved[moved > 0] - 1]))
        pair[touched] = NONE
        touched = touched[touched < len(start) - 1]
        touched = touched[word[touched] == word[touched + 1]]
        pair[touched] = pieces.ranks(hashed(start[touched], end[touched + 1]))
    start, end, piece = (np.concatenate(v) for v in zip(*done))
    order = np.argsort(start)
    start, piece = start[order], piece[order]
    owner = np.searchsorted(np.cumsum(lengths), start, side="right")
    missing = np.flatnonzero(piece == NONE)
    ids = pieces.by_rank[np.where(piece == NONE, 0, piece)]
    width = np.ones(len(ids), dtype=np.int64)
    spelled = [text[start[k]].encode("utf-8", "surrogatepass") for k in missing]
    width[missing] = [len(s) for s in spelled]
    out = np.repeat(ids, width)
    offsets = np.cumsum(width) - width
    if len(missing):
        # Characters without a piece are spelled in bytes.
        places = np.repeat(offsets[missing] - (np.cumsum(width[missing]) - width[missing]), width[missing]) + np.arange(width[missing].sum())
        out[places] = pieces.byte_ids[np.frombuffer(b"".join(spelled), dtype=np.uint8)]
    return out, np.bincount(owner, weights=width, minlength=len(words)).astype(np.int64)


class Encoder:
    """Encodes texts, remembering the words it has met."""

    def __init__(self, pieces: Pieces) -> None:
        self.pieces = pieces
        self._forget()

    def _forget(self) -> None:
        self.known: dict[str, int] = {}
        self.ids = np.empty(0, dtype=np.int32)
        self.starts = self.counts = np.empty(0, dtype=np.int64)

    def _learn(self, words: list[str]) -> None:
        found, counts, part, size = [self.ids], [self.counts], [], 0
        for k, word in enumerate(words):
            part.append(word)
            size += len(word)
            if size >= SLICE or k == len(words) - 1:
                ids, n = encode_words(part, self.pieces)
                found.append(ids)
                counts.append(n)
                part, size = [], 0
        self.ids, self.counts = np.concatenate(found), np.concatenate(counts)
        self.starts = np.cumsum(self.counts) - self.counts

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        """Piece ids of each text; none for null and empty texts."""
        if len(self.known) > CACHED_WORDS:
            self._forget()
        known, before = self.known, len(self.known)
        rows = []
        for text in texts:
            words = WORD.findall(" " + text) if text else []
            rows.append(np.array([known.setdefault(w, len(known)) for w in words], dtype=np.int64))
        self._learn(list(known)[before:])
        out = []
        for row in rows:
            counts = self.counts[row]
            ends = np.cumsum(counts)
            total = int(ends[-1]) if len(ends) else 0
            out.append(self.ids[np.arange(total) + np.repeat(self.starts[row] - (ends - counts), counts)])
        return out


def decode(ids: np.ndarray, pieces: Pieces) -> str:
    """The text of piece ids, without the space that encoding puts in front."""
    return b"".join(map(pieces.surface.__getitem__, ids.tolist())).decode("utf-8", "surrogatepass")[1:]


def model_path(folder: str | None = None) -> str:
    """The model file in ``folder``, or in the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], MODEL_FILE)


def encode_texts(docs: DataFrame, path: str) -> DataFrame:
    """(doc_id, n_tokens, ids, restored) for each row of (doc_id, text), repeated rows included.

    ``restored`` tells whether decoding the ids gives the text back exactly, which only texts
    that contain the piece alphabet's own space sign don't. Null and empty texts have no ids."""
    shared = docs.sparkSession.sparkContext.broadcast(Pieces(path))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pieces = shared.value
        encoder = Encoder(pieces)
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.iloc[at : at + 500]
                texts = [t if isinstance(t, str) else "" for t in part["text"]]
                ids = encoder.encode(texts)
                restored = [decode(i, pieces) == t for i, t in zip(ids, texts)]
                yield pd.DataFrame({"doc_id": part["doc_id"].to_numpy(), "n_tokens": [len(i) for i in ids], "ids": ids, "restored": restored})

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInPandas(run, f"doc_id {kind}, n_tokens long, ids array<int>, restored boolean")


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Piece ids of every document."""
    return encode_texts(read_table(spark, data_dir, "documents"), model_path())
