"""Test token counts computed per pre-token against full-text tokenization."""

import os
import random
from functools import cache

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tests.helpers import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    article,
    make_documents_df,
    with_conflicting_columns,
)
from tieout.llm.token_counts import count_tokens
from tieout.llm.vocabularies import load_vocabulary

TOKENIZER_FILES = ["piece_bpe_32k.model", "byte_bpe_50k.json", "word_bpe_49k.json"]
FRAGMENTS = [
    " ",
    "    ",
    "\r",
    "\n",
    *"▁ ); the ing 's 12 <s> <|endoftext|> <|STARTOFTEXT|> é".split(),
]


def get_tokenizer_path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@cache
def counters(name):
    """Return the vocabulary and an independent reference function that counts the tokens in a full text."""
    if name.endswith(".model"):
        processor = SentencePieceProcessor(model_file=get_tokenizer_path(name))
        return load_vocabulary(get_tokenizer_path(name)), lambda text: len(
            processor.encode(text)
        )
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    return load_vocabulary(get_tokenizer_path(name)), lambda text: len(
        tokenizer.encode(text, add_special_tokens=False)
    )


@pytest.mark.parametrize("name", TOKENIZER_FILES)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=4)).map("".join),
        min_size=1,
        max_size=3,
    )
)
@settings(max_examples=300, deadline=None, database=None)
def test_no_token_spans_two_pre_tokens(name, texts):
    vocabulary, count_reference_tokens = counters(name)
    pre_tokens, lengths = vocabulary.pre_tokenize([text.encode() for text in texts])
    piece_counts = iter(vocabulary.count_pieces(pre_tokens.to_pylist()))
    assert [
        sum(next(piece_counts) for _ in range(length)) for length in lengths
    ] == list(map(count_reference_tokens, texts))


@pytest.mark.parametrize(
    ("name", "max_common"), [(TOKENIZER_FILES[0], 0), (TOKENIZER_FILES[1], 20)]
)
def test_counts_do_not_depend_on_which_pre_tokens_are_broadcast(
    spark, name, max_common
):
    rows = [
        (i % 7 or None, text)
        for i, text in enumerate([*EDGE_CASE_TEXTS, *[article(random.Random(1))] * 3])
    ]
    counts_df = count_tokens(
        with_conflicting_columns(make_documents_df(spark, rows)),
        get_tokenizer_path(name),
        max_common,
    )
    assert_same_rows(
        counts_df,
        [
            (doc_id, len((text or "").encode()), counters(name)[1](text or ""))
            for doc_id, text in rows
        ],
    )


def test_rejects_unsupported_tokenizer_format():
    with pytest.raises(ValueError, match="neither"):
        load_vocabulary("ranks.txt")
