import base64
import os

import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ledgerloom.llm.byte_pairs import PIECES, read_vocabulary
from ledgerloom.llm.chunked_tokens import Chunks, decoded_bytes, packed_ids, piece_ends, stitched, token_ids

SOURCE = read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
RANKS = {base64.b64decode(a): int(b) for a, b in map(str.split, SOURCE.splitlines())}
LIBRARY = tiktoken.Encoding("own", pat_str=PIECES, mergeable_ranks=RANKS, special_tokens={})
PATTERN = regex.compile(PIECES)
PARTS = ["a", "the", " ", "  ", "\n", "'", "'s", "'re", "r", "e", "é", "7", "٣", "!?", " ", "東京", "x" * 9, "\t" * 9]


@settings(max_examples=500, deadline=None)
@given(st.lists(st.sampled_from(PARTS), max_size=40).map("".join), st.integers(1, 12), st.integers(0, 9))
def test_stitched_pieces_equal_those_of_the_whole_text(text, size, overlap):
    parts = [text[i:i + size + overlap] for i in range(0, len(text), size)] or [""]
    ends = [piece_ends(p, PATTERN, i == len(parts) - 1) for i, p in enumerate(parts)]
    assert list(stitched(parts, ends, size, PATTERN)) == PATTERN.findall(text)


@pytest.mark.parametrize("chunks", [Chunks(), Chunks(size=50, overlap=10)])
def test_ids_equal_those_of_the_library(spark, chunks):
    texts = ["", None, " ", "Two  spaces\n\n and\tmore ", "<|endoftext|>", "don't I'LL 123abc naïve 東京 😀 " * 40,
             "ab" * 5_000, "word " * 9_000, " " * 400, "\x00\x1f\x85 end "]
    rows = [(i, t, "x") for i, t in enumerate([*texts, *texts])] + [(None, "of no id " * 20, None)]
    found = token_ids(spark.createDataFrame(rows, "doc_id int, text string, ids string").repartition(3), SOURCE, chunks=chunks)
    found = found.select("*", decoded_bytes(F.col("ids"), SOURCE).alias("back"),
                         packed_ids(F.col("ids"), SOURCE).alias("packed")).collect()
    assert len(found) == len(rows)
    want = {i: t or "" for i, t, _ in rows}
    for row in found:
        assert row.ids == LIBRARY.encode_ordinary(want[row.doc_id])
        assert row.back.decode() == want[row.doc_id]
        assert row.packed == b"".join(i.to_bytes(4, "little") for i in row.ids)


def test_decoding_joins_raw_bytes_and_skips_what_is_no_token(spark):
    first, second = RANKS[b"\xc3"], RANKS[b"\xa9"]
    df = spark.createDataFrame([([first, second],), ([first],), ([None, -1, 999999],), ([],), (None,)], "ids array<int>")
    assert [r[0] for r in df.select(decoded_bytes(F.col("ids"), SOURCE)).collect()] == [b"\xc3\xa9", b"\xc3", b"", b"", None]
    assert token_ids(spark.createDataFrame([], "doc_id int, text string"), SOURCE).collect() == []
