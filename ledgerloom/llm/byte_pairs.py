"""Byte-pair encoding and decoding of whole texts with a published byte-level vocabulary.

A piece of text (a word with its leading space, a number, a run of signs) is merged with a
segment tree over the ranks of its adjacent symbol pairs. The root holds the leftmost pair
of lowest rank; each merge updates three leaves. A piece of n bytes therefore takes
O(n log n) steps, also when a text is one unbroken run of letters.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

# How byte-level vocabularies cut a text into pieces before merging.
PIECES = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")

# Words whose ids a Python worker remembers between groups of texts, and texts in a group.
REMEMBERED_WORDS = 600_000
TEXTS_AT_ONCE = 200

# Pieces of at most this many bytes are merged side by side; a power of two.
SHORT = 16

DOUBLE_SPACE = re.compile(r"\s\s")

_NO_PAIR = 1 << 100
NO_RANK = 1 << 40


def byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in a byte-level vocabulary: printable
    Latin-1 characters stand for themselves, the others take letters from U+0100 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    letters = {chr(b): b for b in plain}
    others = (b for b in range(256) if chr(b) not in letters)
    return letters | {chr(0x100 + i): b for i, b in enumerate(others)}


class Vocabulary:
    """A byte-level vocabulary read from the text of a tokenizer's JSON file."""

    def __init__(self, source: str):
        spec = json.loads(source)
        letters, ids = byte_letters(), spec["model"]["vocab"]
        self.byte_ids = [0] * 256
        for letter, byte in letters.items():
            self.byte_ids[byte] = ids[letter]
        self.merges = {}  # (left id, right id) -> (rank, merged id), 20 bits an id
        for rank, pair in enumerate(spec["model"]["merges"]):
            left, right = pair.split(" ") if isinstance(pair, str) else pair
            self.merges[ids[left] << 20 | ids[right]] = rank << 20 | ids[left + right]
        found = sorted(self.merges.items())
        self.pairs = np.array([pair for pair, _ in found] + [1 << 62])
        self.ranks = np.array([merge >> 20 for _, merge in found] + [NO_RANK])
        self.merged = np.zeros(len(found), np.int64)
        self.merged[self.ranks[:-1]] = [merge & 0xFFFFF for _, merge in found]
        self.added = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.bytes_of = [b""] * (1 + max([*ids.values(), *self.added.values()]))
        for token, i in ids.items():
            self.bytes_of[i] = bytes(letters[c] for c in token)
        for token, i in self.added.items():
            self.bytes_of[i] = token.encode()


def merge_short_pieces(pieces: list[bytes], vocabulary: Vocabulary) -> Iterator[bytes]:
    """The ids (as bytes of 32-bit integers) of many pieces of at most ``SHORT`` bytes, all merged side by side: row i of each
    array belongs to piece i, and ``tree`` holds a segment tree in each row."""
    count = len(pieces)
    letters = np.frombuffer(b"".join(p.ljust(SHORT, b"\0") for p in pieces), np.uint8).reshape(count, SHORT)
    lengths = np.array([len(p) for p in pieces])
    # One more column, always -1, stands for what lies before the first and after the last symbol.
    symbols = np.full((count, SHORT + 1), -1)
    inside = np.arange(SHORT) < lengths[:, None]
    symbols[:, :SHORT][inside] = np.array(vocabulary.byte_ids)[letters[inside]]
    before = np.tile(np.arange(-1, SHORT), (count, 1))
    after = np.tile(np.arange(1, SHORT + 1), (count, 1))
    after[after >= lengths[:, None]] = SHORT

    def leaf(left: np.ndarray, right: np.ndarray, place: np.ndarray) -> np.ndarray:
        pair = np.where((left < 0) | (right < 0), -1, left << 20 | right)
        at = np.searchsorted(vocabulary.pairs, pair)
        return np.where(vocabulary.pairs[at] == pair, vocabulary.ranks[at] * SHORT + place, NO_RANK * SHORT)

    tree = np.full((count, 2 * SHORT), NO_RANK * SHORT)
    tree[:, SHORT:] = leaf(symbols[:, :-1], symbols[:, 1:], np.arange(SHORT))
    node = SHORT
    while node > 1:
        tree[:, node // 2:node] = np.minimum(tree[:, node:2 * node:2], tree[:, node + 1:2 * node:2])
        node //= 2
    rows = np.arange(count)

    def put(rows: np.ndarray, place: np.ndarray, value: np.ndarray | int) -> None:
        node = SHORT + place
        tree[rows, node] = value
        for _ in range(SHORT.bit_length() - 1):
            node = node >> 1
            tree[rows, node] = np.minimum(tree[rows, 2 * node], tree[rows, 2 * node + 1])

    while len(rows := rows[tree[rows, 1] < NO_RANK * SHORT]):
        rank, i = np.divmod(tree[rows, 1], SHORT)
        gone = after[rows, i]
        following, start = after[rows, gone], before[rows, i]
        merged = symbols[rows, i] = vocabulary.merged[rank]
        symbols[rows, gone] = -1
        after[rows, i] = following
        before[rows, following] = i
        put(rows, gone, NO_RANK * SHORT)
        put(rows, i, leaf(merged, symbols[rows, following], i))
        has = start >= 0
        put(rows[has], start[has], leaf(symbols[rows[has], start[has]], merged[has], start[has]))
    left = symbols >= 0
    ends = (4 * left.sum(axis=1).cumsum()).tolist()
    ids = symbols[left].astype(np.int32).tobytes()
    return (ids[a:b] for a, b in zip([0, *ends], ends))


def merge_piece(piece: bytes, vocabulary: Vocabulary) -> list[int]:
    """The ids of one piece: merge the leftmost pair of lowest rank until none is left.

    Leaf i of the tree stands for the pair that begins at symbol i. It holds the pair's
    merge (rank, then merged id) followed by i, so the smallest value is the next merge.
    """
    merges = vocabulary.merges
    symbols = [vocabulary.byte_ids[b] for b in piece]
    n = len(symbols)
    if n < 2:
        return symbols
    places = n.bit_length()
    leaves = 1 << (n - 1).bit_length()
    tree = [_NO_PAIR] * (2 * leaves)
    left = symbols[0]
    for i in range(1, n):
        right = symbols[i]
        found = merges.get(left << 20 | right)
        if found is not None:
            tree[leaves + i - 1] = found << places | i - 1
        left = right
    for node in range(leaves - 1, 0, -1):
        a, b = tree[2 * node], tree[2 * node + 1]
        tree[node] = a if a < b else b
    before, after = list(range(-1, n - 1)), list(range(1, n + 1))
    while (first := tree[1]) != _NO_PAIR:
        i = first & (1 << places) - 1
        merged = symbols[i] = first >> places & 0xFFFFF
        gone = after[i]
        symbols[gone] = -1
        tree[leaves + gone] = tree[leaves + i] = _NO_PAIR
        following = after[i] = after[gone]
        if following < n:
            before[following] = i
            found = merges.get(merged << 20 | symbols[following])
            if found is not None:
                tree[leaves + i] = found << places | i
        start = before[i]
        if start < 0:
            start = i
        else:
            found = merges.get(symbols[start] << 20 | merged)
            tree[leaves + start] = _NO_PAIR if found is None else found << places | start
        # The changed leaves lie within two tokens, so few nodes change on each level.
        low, high = leaves + start >> 1, leaves + gone >> 1
        while low:
            for node in range(low, high + 1):
                a, b = tree[2 * node], tree[2 * node + 1]
                tree[node] = a if a < b else b
            low >>= 1
            high >>= 1
    return [s for s in symbols if s >= 0]


class Encoder(dict):
    """Ids of whole texts; as a dict, the ids (as bytes of 32-bit integers) of what follows a single space.

    A single space between two other characters always begins a piece. So a text without
    double white space is cut at its spaces, and the ids of most words with their signs are
    remembered. Words that a group of texts brings in are merged together.
    """

    def __init__(self, vocabulary: Vocabulary):
        super().__init__()
        self.vocabulary = vocabulary
        self.pieces = regex.compile(PIECES)
        added = "|".join(regex.escape(t) for t in sorted(vocabulary.added, key=len, reverse=True))
        self.added = regex.compile(f"({added})") if added else None

    def merged(self, parts: list[str]) -> Iterator[bytes]:
        """The ids of parts of texts, as bytes of 32-bit integers."""
        # An ASCII word after a space is one piece, which spares the pattern.
        cut = {p: self.pieces.findall(p) for p in parts if not (p[:1] == " " and p.isascii() and p[1:].isalpha())}
        pieces = {p for p in parts if p not in cut}.union(*cut.values())
        encoded = {p: p.encode() for p in pieces}
        short = [p for p, b in encoded.items() if len(b) <= SHORT]
        ids = {p: np.array(merge_piece(b, self.vocabulary), np.int32).tobytes()
               for p, b in encoded.items() if len(b) > SHORT}
        for i in range(0, len(short), 10_000):
            some = short[i:i + 10_000]
            ids.update(zip(some, merge_short_pieces([encoded[p] for p in some], self.vocabulary)))
        return (b"".join(map(ids.__getitem__, cut[p])) if p in cut else ids[p] for p in parts)

    def encode_all(self, texts: list[str | None]) -> Iterator[np.ndarray]:
        for start in range(0, len(texts), TEXTS_AT_ONCE):
            if len(self) > REMEMBERED_WORDS:
                self.clear()
            # Each text as parts: added tokens at odd places, other text between them.
            split = [self.added.split(t or "") if self.added else [t or ""]
                     for t in texts[start:start + TEXTS_AT_ONCE]]
            words = [[None if i % 2 or DOUBLE_SPACE.search(part) else part.split(" ") for i, part in enumerate(own)]
                     for own in split]
            unknown = {w for own in words for part in own if part for w in part[1:] if w not in self}
            self.update(zip(unknown, self.merged([" " + w for w in unknown])))
            whole = {part[0] if part else text: () for own, parts in zip(words, split)
                     for i, (part, text) in enumerate(zip(own, parts)) if not i % 2}
            whole = dict(zip(whole, self.merged(list(whole))))
            for own, parts in zip(words, split):
                ids: list[bytes] = []
                for i, (part, text) in enumerate(zip(own, parts)):
                    if i % 2:
                        ids.append(np.int32(self.vocabulary.added[text]).tobytes())
                    elif part is None:
                        ids.append(whole[text])
                    else:
                        ids.append(whole[part[0]])
                        ids.extend(map(self.__getitem__, part[1:]))
                yield np.frombuffer(b"".join(ids), np.int32)


_ENCODERS: dict[int, Encoder] = {}


def _encoder(source: str) -> Encoder:
    """This worker's encoder for a vocabulary; it outlives the task that made it."""
    key = hash(source)
    if key not in _ENCODERS:
        _ENCODERS.clear()
        _ENCODERS[key] = Encoder(Vocabulary(source))
    return _ENCODERS[key]


def read_vocabulary(path: str) -> str:
    """The text of a tokenizer's JSON file, read once where the job is planned."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def token_ids(text: Column, vocabulary: str) -> Column:
    """The token ids (array of int) of each whole text.

    A null or empty text has no tokens. The strings of added tokens, wherever they occur,
    become those tokens. ``vocabulary`` is what ``read_vocabulary`` returns.
    """

    @F.arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = _encoder(vocabulary)
        for texts in batches:  # a batch may be large, so it is turned into Python strings bit by bit
            for start in range(0, len(texts), TEXTS_AT_ONCE):
                ids = list(encoder.encode_all(texts.slice(start, TEXTS_AT_ONCE).to_pylist()))
                ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
                yield pa.ListArray.from_arrays(ends, np.concatenate(ids))

    return encode(text)


def decoded_text(ids: Column, vocabulary: str) -> Column:
    """The text that token ids stand for.

    Null or no ids give an empty text. Null ids and ids outside the vocabulary are skipped,
    and bytes that are not UTF-8 become U+FFFD. SQL functions alone do this, so the ids need not
    go back to Python.
    """
    tokens = F.split(F.lit(",".join(t.hex() for t in Vocabulary(vocabulary).bytes_of)), ",")
    digits = F.array_join(F.transform(ids, lambda i: F.get(tokens, i)), "")
    return F.coalesce(F.make_valid_utf8(F.unhex(digits).cast("string")), F.lit(""))
