import os
import sys
import unicodedata
from pathlib import Path

import pytest
import regex
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from dayweave.llm.token_counts import TokenCounter, count_tokens, read_tokenizer
from tests.llm.corpus import (
    create_df,
    make_edge_case_documents,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal

TOKENIZER_FILE = "byte_bpe_50k.json"
FRAGMENTS = ["<|endoftext|>", "<|endoftext", " ", "  ", "\n", "\x1c", "\x85", "\u3000"]
FRAGMENTS += ["'s", "'LL", "aaa", " the", "1²Ⅷ"]


@pytest.fixture(scope="module")
def library_count():
    tokenizer = Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
    )
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False))


@pytest.fixture(scope="module")
def counter():
    return TokenCounter(*read_tokenizer(TOKENIZER_FILE))


@settings(deadline=None, database=None, max_examples=500)
@given(
    st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=6), max_size=12).map("".join)
)
def test_counts_match_tokenizers_library(counter, library_count, text):
    assert counter.count(text) == library_count(text)


def test_counts_match_library_for_newly_assigned_unicode_alphanumerics(
    counter, library_count
):
    chars = regex.findall(r"[\p{L}\p{N}]", "".join(map(chr, range(sys.maxunicode + 1))))
    texts = [
        f"a{char}'s {char}1" for char in chars if unicodedata.category(char) == "Cn"
    ]
    assert list(map(counter.count, texts)) == list(map(library_count, texts))


def test_bpe_merges_lowest_rank_first_with_leftmost_tiebreak():
    assert TokenCounter([(b"b", b"c"), (b"a", b"b"), (b"c", b"d")]).count("abcd") == 3
    assert TokenCounter([(b"a", b"a"), (b"a", b"b")]).count("aaab") == 2


def test_counts_tokens_in_edge_case_rows_without_truncation(spark, library_count):
    counts_df = count_tokens(
        with_conflicting_columns(create_df(spark, make_edge_case_documents())),
        TOKENIZER_FILE,
    )
    expected = [
        (doc_id, library_count(text), "mine")
        for doc_id, text in make_edge_case_documents()
    ]
    assert_rows_equal(counts_df.select("doc_id", "n_tokens", "size"), expected)
    assert count_tokens(create_df(spark, []), TOKENIZER_FILE).collect() == []


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        read_tokenizer("word_bpe_49k.json")
