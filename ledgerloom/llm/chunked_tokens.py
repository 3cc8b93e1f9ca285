"""Byte-level encoding of texts of any length by a table of token ranks, and decoding.

A text is cut into pieces by the vocabulary's pattern (words, numbers, signs, white space), and each piece is
merged by rank. The pattern has to run from the start of a text, which ties a long text to one
task. So long texts are cut into overlapping chunks that are spread over the cluster and cut into
pieces each from its own start. Two neighbours soon agree on a boundary within their overlap, and from there on on
all that follow. There they are stitched together, and the pieces are encoded.
"""

from __future__ import annotations

import base64
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.byte_pairs import NO_RANK, PIECES, SHORT, merge_piece, merge_short_pieces

# How far beyond a piece's end the pattern looks before it settles that end, at most, in code points.
LOOKAHEAD = 3

REMEMBERED_PIECES = 400_000
TEXTS_AT_ONCE = 200
LONG_TEXTS_AT_ONCE = 20


class Chunks(NamedTuple):
    """Code points from one chunk's start to the next one's, and how far each chunk goes on after that."""

    size: int = 16_384
    overlap: int = 512


class RankedVocabulary:
    """A vocabulary read from lines that hold a token's bytes in base 64 and its rank, which is also its id.

    Any two neighbours merge if their joint bytes are a token, those of lowest rank first.
    """

    def __init__(self, source: str):
        self.ids = {base64.b64decode(token): int(rank) for token, rank in map(str.split, source.splitlines())}
        self.byte_ids = [self.ids[bytes([b])] for b in range(256)]
        self.merges = {}
        for token, rank in self.ids.items():
            for i in range(1, len(token)):
                left, right = self.ids.get(token[:i]), self.ids.get(token[i:])
                if left is not None and right is not None:
                    self.merges[left << 20 | right] = rank << 20 | rank
        pairs = sorted(self.merges)
        self.pairs = np.array([*pairs, 1 << 62])
        self.ranks = np.array([*(self.merges[p] >> 20 for p in pairs), NO_RANK])
        self.merged = np.arange(max(self.ids.values()) + 1)


class PieceIds(dict):
    """The ids of pieces of text, as bytes of 32-bit integers, remembered from text to text."""

    def __init__(self, vocabulary: RankedVocabulary):
        super().__init__()
        self.vocabulary = vocabulary

    def learn(self, pieces: set[str]) -> None:
        if len(self) > REMEMBERED_PIECES:
            self.clear()
        short = []
        for piece in pieces - self.keys():
            content = piece.encode()
            if content in self.vocabulary.ids:
                self[piece] = np.int32(self.vocabulary.ids[content]).tobytes()
            elif len(content) <= SHORT:
                short.append((piece, content))
            else:
                self[piece] = np.array(merge_piece(content, self.vocabulary), np.int32).tobytes()
        for start in range(0, len(short), 10_000):
            names, contents = zip(*short[start:start + 10_000])
            self.update(zip(names, merge_short_pieces(contents, self.vocabulary)))

    def encode(self, texts: Iterable[list[str]]) -> pa.Array:
        """The ids of texts that are given as their pieces."""
        texts = list(texts)
        self.learn(set().union(*texts))
        ids = [b"".join(map(self.__getitem__, pieces)) for pieces in texts]
        ends = np.cumsum([0, *(len(i) // 4 for i in ids)], dtype=np.int32)
        return pa.ListArray.from_arrays(ends, np.frombuffer(b"".join(ids), np.int32))


_WORKER: dict[int, PieceIds] = {}


def _piece_ids(source: str) -> PieceIds:
    """This worker's ids for a vocabulary; they outlive the task that made them."""
    key = hash(source)
    if key not in _WORKER:
        _WORKER.clear()
        _WORKER[key] = PieceIds(RankedVocabulary(source))
    return _WORKER[key]


def piece_ends(text: str, pattern: regex.Pattern, is_last: bool) -> np.ndarray:
    """Where the pieces of a chunk end. Ends that text after the chunk could still move are left out."""
    ends = np.cumsum([len(p) for p in pattern.findall(text)], dtype=np.int64)
    return ends if is_last else ends[ends <= len(text) - LOOKAHEAD]


def stitched(chunks: list[str], ends: list[np.ndarray], size: int, pattern: regex.Pattern) -> Iterator[str]:
    """The pieces of a whole text, from its chunks and where their pieces end.

    Each chunk's own pieces count from the first boundary that it shares with the chunk before it. Where two
    share none, because one piece fills their overlap, they are joined and cut anew from the last shared boundary,
    with twice as many chunks each time, so that even a text of one single piece takes linear work.
    """
    def pieces(until: int) -> Iterator[str]:
        cuts = [at, *own[(own > at) & (own <= until)].tolist()]
        return (text[a - begin:b - begin] for a, b in zip(cuts, cuts[1:]))

    text, own, begin, at, following, joined = chunks[0], ends[0], 0, 0, 1, 1
    while following < len(chunks):
        start = following * size
        shared = np.intersect1d(own, np.append(ends[following] + start, start))
        shared = shared[shared >= at]
        if len(shared):
            yield from pieces(shared[0])
            at, text, own, begin = int(shared[0]), chunks[following], ends[following] + start, start
            following, joined = following + 1, 1
        else:
            more = chunks[following:following + joined]
            text = "".join([text[at - begin:start - begin], *(c[:size] for c in more[:-1]), more[-1]])
            following, joined, begin = following + len(more), 2 * joined, at
            own = piece_ends(text, pattern, following == len(chunks)) + begin
    yield from pieces(begin + len(text))


def token_ids(texts: DataFrame, vocabulary: str, doc_id: str = "doc_id", text: str = "text",
              chunks: Chunks = Chunks(), pattern: str = PIECES) -> DataFrame:
    """``doc_id`` and ``ids`` (array of int) for each row of ``texts``; no other columns are read.

    ``vocabulary`` is the content of a file of ranks. Null and empty texts have no ids. Special tokens
    have no meaning: their strings are encoded like any text. Rows may repeat.
    """
    size, overlap = chunks

    @F.arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known, cut = _piece_ids(vocabulary), regex.compile(pattern)
        for batch in batches:
            for start in range(0, len(batch), TEXTS_AT_ONCE):
                yield known.encode(cut.findall(t or "") for t in batch.slice(start, TEXTS_AT_ONCE).to_pylist())

    @F.arrow_udf("array<string>")
    def in_chunks(batch: pa.Array) -> pa.Array:
        # The last chunk begins before the text ends.
        return pa.array([[t[i:i + size + overlap] for i in range(0, len(t), size)] for t in batch.to_pylist()],
                        pa.list_(pa.string()))

    @F.arrow_udf("array<int>")
    def cut_chunks(parts: pa.Array, are_last: pa.Array) -> pa.Array:
        # Lengths take less room in a shuffle than ends.
        cut = regex.compile(pattern)
        return pa.array([np.diff(piece_ends(p, cut, last), prepend=0)
                         for p, last in zip(parts.to_pylist(), are_last.to_pylist())], pa.list_(pa.int32()))

    @F.arrow_udf("array<int>")
    def encode_stitched(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known, cut = _piece_ids(vocabulary), regex.compile(pattern)

        def pieces(row: pa.Array) -> list[str]:
            parts = row.flatten()
            ends = [np.cumsum(lengths, dtype=np.int64) for lengths in parts.field("lengths").to_pylist()]
            return list(stitched(parts.field("part").to_pylist(), ends, size, cut))

        for batch in batches:
            for start in range(0, len(batch), LONG_TEXTS_AT_ONCE):
                some = range(start, min(start + LONG_TEXTS_AT_ONCE, len(batch)))
                yield known.encode(pieces(batch.slice(i, 1)) for i in some)

    rows = texts.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    is_long = F.coalesce(F.length("text") > size, F.lit(False))
    short = rows.filter(~is_long).select("doc_id", encode("text").alias("ids"))

    # A long text is known by its id and a digest. Rows that repeat both are counted and encoded once.
    parts = (rows.filter(is_long).select("doc_id", F.sha2("text", 256).alias("digest"), in_chunks("text").alias("parts"))
             .select("doc_id", "digest", F.size("parts").alias("count"), F.posexplode("parts").alias("place", "part"))
             .groupBy("doc_id", "digest", "place", "count").agg(F.first("part").alias("part"), F.count("*").alias("copies")))
    long = (parts.withColumn("lengths", cut_chunks("part", F.col("place") == F.col("count") - 1))
            .groupBy("doc_id", "digest", "copies")
            .agg(F.sort_array(F.collect_list(F.struct("place", "part", "lengths"))).alias("parts"))
            .select("doc_id", "copies", encode_stitched("parts").alias("ids"))
            .select("doc_id", "ids", F.explode(F.sequence(F.lit(1), "copies"))).select("doc_id", "ids"))
    return short.union(long)


def _looked_up(ids: Column, values: Iterable[bytes]) -> Column:
    table = F.split(F.lit(",".join(v.hex() for v in values)), ",")
    return F.unhex(F.array_join(F.transform(ids, lambda i: F.get(table, i)), ""))


def decoded_bytes(ids: Column, vocabulary: str) -> Column:
    """The bytes of all tokens, one after another; they are UTF-8 only if the ids end where a character does.
    Null ids and ids outside the vocabulary are skipped. Null gives null."""
    tokens = RankedVocabulary(vocabulary).ids
    at = {i: token for token, i in tokens.items()}
    return _looked_up(ids, (at.get(i, b"") for i in range(max(at) + 1)))


def packed_ids(ids: Column, vocabulary: str) -> Column:
    """Ids as token files hold them: unsigned 32-bit integers, the lowest byte first."""
    return _looked_up(ids, (i.to_bytes(4, "little") for i in range(len(RankedVocabulary(vocabulary).merged))))
