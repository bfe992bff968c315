import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import EDGE_CASE_TEXTS, split_into_words
from tillhouse.llm.arrays import pack_int_columns, unpack_int_columns
from tillhouse.llm.words import plain_words, rabin_karp, split_words, text_blocks

TEXTS = st.lists(st.none() | st.text("ab \t\n\x00\x1c é😀", max_size=60), max_size=6)
INTEGERS = st.integers(-(2**63), 2**63 - 1)


def to_word_lists(words):
    codes, vocabulary = words.distinct()
    return [
        vocabulary.take(codes[start:end]).to_pylist()
        for start, end in zip(words.first, words.first[1:])
    ]


@given(TEXTS)
@settings(database=None, deadline=None)
def test_words_and_hashes_match_reference_tokenizer(texts):
    words = split_words(pa.array(["skipped", *texts], pa.string())[1:])
    assert to_word_lists(words) == [split_into_words(text) for text in texts]
    expected_words = [word for text in texts for word in split_into_words(text)]
    hashes = words.hashes().tolist()
    assert (
        len(set(zip(expected_words, hashes)))
        == len(set(expected_words))
        == len(set(hashes))
    )


def test_long_word_hash_depends_on_every_byte():
    words = [
        "x" * index + "y" + "x" * (length - index)
        for length in range(50)
        for index in range(length + 1)
    ]
    assert len(set(split_words(pa.array(words)).hashes())) == len(words)


def test_plain_words_lowercases_and_strips_punctuation():
    assert to_word_lists(
        plain_words(pa.array(["«Ärger», I said—twice… 4.0", None]))
    ) == [
        ["ärger", "i", "said", "twice", "4", "0"],
        [],
    ]


def test_rolling_hash_of_ngram_is_independent_of_position():
    starts = np.arange(6)
    fingerprints = rabin_karp(
        split_words(pa.array(["a b c b a a b c"])).hashes(), starts, starts + 3
    ).tolist()
    assert fingerprints[0] == fingerprints[5] and len(set(fingerprints)) == 5


def test_text_blocks_do_not_split_drop_or_duplicate_texts():
    blocks = [block.to_pylist() for block in text_blocks(pa.array(EDGE_CASE_TEXTS), 16)]
    assert len(blocks) > 3 and sum(blocks, []) == EDGE_CASE_TEXTS


@given(st.lists(st.tuples(INTEGERS, INTEGERS)))
@settings(database=None, deadline=None)
def test_pack_and_unpack_int_columns_round_trip(pairs):
    columns = np.array(pairs, np.int64).reshape(-1, 2).T
    assert (
        unpack_int_columns(pack_int_columns(*columns), 2).tolist() == columns.tolist()
    )
