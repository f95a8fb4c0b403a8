import tracemalloc

import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from costloom.llm.tokenizer import Tokenizer
from tests.llm.support import generate_prose

# Synthetic text fragments: whitespace variants, contractions and the encoder's internal markers.
TEXT_FRAGMENTS = [
    *" \n\t\r\x00\x1c\x85\xa0\u2003\u3000<>[]'1.àé語",
    "  ",
    "the",
    "'s",
    "< >",
    "[ ]",
    "<|endoftext|>",
]
TEXTS = st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30).map("".join) | st.text()


@pytest.fixture(scope="module")
def tokenizer() -> Tokenizer:
    return Tokenizer.from_file()


@pytest.fixture(scope="module")
def agrees(tokenizer):
    encode = tokenizer.document_encoder()
    reference_encode = tokenizer.encoding().encode_ordinary

    def matches_reference(
        texts: list[str], arrow_type: pa.DataType = pa.string()
    ) -> bool:
        encoded = encode(pa.array(["sliced off", *texts], arrow_type)[1:])
        return [tokens.tolist() for tokens in encoded] == [
            [*reference_encode(text), tokenizer.end_of_text] for text in texts
        ]

    return matches_reference


@settings(max_examples=500, deadline=None)
@given(
    texts=st.lists(TEXTS, max_size=5),
    kind=st.sampled_from([pa.string(), pa.large_string()]),
)
@example(texts=["", ""], kind=pa.string())
def test_encoding_distinct_words_matches_full_text_encoding(agrees, texts, kind):
    assert agrees(texts, kind)


def test_long_texts_and_newline_separated_words_match_reference(agrees):
    assert agrees(
        [
            generate_prose(1),
            generate_prose(2, 2000) * 900,
            "",
            "\n".join(generate_prose(3, 9000).split()),
        ]
    )


def test_large_batch_peak_memory_stays_below_input_size(tokenizer):
    encode = tokenizer.document_encoder()
    texts = pa.array([generate_prose(n, 600) for n in range(100)] * 100)
    expected = 100 * sum(map(len, encode(texts[:100])))
    tracemalloc.start()
    try:
        assert sum(map(len, encode(texts))) == expected
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < texts.nbytes


def test_oversized_word_is_split_losslessly(tokenizer):
    text = "start " + "語x" * 50_000 + " " * 20_000 + "end"
    (tokens,) = tokenizer.document_encoder()(pa.array([text]))
    assert tokenizer.encoding().decode(tokens[:-1].tolist()) == text
