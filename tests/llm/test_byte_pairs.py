import os

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerloom.llm.byte_pairs import Encoder, Vocabulary, decoded_text, read_vocabulary, token_ids

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
SOURCE, LIBRARY = read_vocabulary(PATH), Tokenizer.from_file(PATH)
ENCODER = Encoder(Vocabulary(SOURCE))
TEXTS = ["", " ", "a", "Two  spaces\n\n and\tmore ", "naïve 東京 😀", "<|endoftext|>x<|endoftext|>", "don't I'LL 123abc",
         "ab" * 5000, "\x00\x1f\x85 end "]


@settings(max_examples=300, deadline=None)
@given(st.lists(st.sampled_from([*TEXTS[:7], "the", " ", "'s", "é", "\n", " ", "ing", "7"]), max_size=12).map("".join))
def test_ids_equal_those_of_the_library(text):
    assert next(ENCODER.encode_all([text])).tolist() == LIBRARY.encode(text, add_special_tokens=False).ids


def test_round_trip_with_odd_rows(spark):
    df = spark.createDataFrame([(i, t) for i, t in enumerate([*TEXTS, *TEXTS, None])], "ids int, text string")
    rows = df.select("text", token_ids(F.col("text"), SOURCE).alias("t")).select(
        "*", decoded_text(F.col("t"), SOURCE).alias("back")).collect()
    assert len(rows) == 2 * len(TEXTS) + 1
    for row in rows:
        assert row.t == LIBRARY.encode(row.text or "", add_special_tokens=False).ids
        assert row.back == (row.text or "")


def test_decoding_skips_what_is_no_token(spark):
    df = spark.createDataFrame([([40, None, -1, 999999],), (None,), ([],)], "ids array<int>")
    want = LIBRARY.decode([40])
    assert [r[0] for r in df.select(decoded_text(F.col("ids"), SOURCE)).collect()] == [want, "", ""]
