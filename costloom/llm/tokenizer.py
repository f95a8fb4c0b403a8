"""A pretrained byte-level BPE tokenizer, loaded once and serialized with the tasks that use it."""

import base64
import os
import re
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass, field
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
DEFAULT_VOCABULARY = "byte_bpe_50k.tiktoken"
# The vocabulary's published pre-tokenization regex. The group lets all but the lookahead run without backtracking.
SPLIT_PATTERN = r"""(?:'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+)|\s+(?!\S)|\s+"""

# Long runs without spaces are encoded in chunks that end at line breaks. A run is split at an arbitrary position
# only if it has no such boundary within the chunk limit, because BPE merging takes quadratic time.
_MAX_CHUNK_CHARS = 8192
_CHUNK_PATTERN = re.compile(
    rf".{{1,{_MAX_CHUNK_CHARS}}}\Z|.{{0,{_MAX_CHUNK_CHARS - 1}}}\S(?=[ \n])|.{{1,{_MAX_CHUNK_CHARS}}}",
    re.DOTALL,
)
# These sentinels cannot occur inside a word, because it would have been split at the space they contain.
_WORD_END, _STRETCH_END = "< >", "[ ]"
# The last UTF-8 byte of each whitespace character. The highest is the ideographic space (U+3000).
_WHITESPACE_FINAL_BYTES = sorted(
    {chr(code).encode()[-1] for code in range(0x3000 + 1) if chr(code).isspace()}
)
# Limit the batch size, since the word offset and token arrays use many times the memory of the input text.
_BYTES_PER_BATCH = 2 << 20


@dataclass(frozen=True)
class Tokenizer:
    ranks: dict[bytes, int] = field(repr=False)
    pattern: str = SPLIT_PATTERN

    @classmethod
    def from_file(cls, path: str | os.PathLike | None = None) -> "Tokenizer":
        """Load a `.tiktoken` rank file. Defaults to `DEFAULT_VOCABULARY` in the `TOKENIZER_DIR` directory."""
        if path is None and TOKENIZER_DIR_ENV_VAR not in os.environ:
            raise ValueError(
                f"give the path of a vocabulary, or set {TOKENIZER_DIR_ENV_VAR} to its folder"
            )
        lines = (
            Path(path or Path(os.environ[TOKENIZER_DIR_ENV_VAR], DEFAULT_VOCABULARY))
            .read_bytes()
            .splitlines()
        )
        return cls(
            {
                base64.b64decode(token): int(rank)
                for token, rank in map(bytes.split, lines)
            }
        )

    @property
    def end_of_text(self) -> int:
        return max(self.ranks.values()) + 1

    def encoding(
        self, special_tokens: Mapping[str, int] | None = None
    ) -> tiktoken.Encoding:
        special_ids = dict(special_tokens or {})
        return tiktoken.Encoding(
            "corpus",
            pat_str=self.pattern,
            mergeable_ranks=self.ranks,
            special_tokens=special_ids,
        )

    def document_encoder(self) -> Callable[[pa.Array], Iterator[np.ndarray]]:
        """Return a function that encodes non-null texts as token IDs, appending `end_of_text` to each.

        Input text can never produce the `end_of_text` token itself. Most words in a corpus are duplicates, so
        each distinct word is BPE-encoded only once per batch of a few megabytes. This requires a `pattern` that
        never attaches a space to the preceding word.
        """
        end_of_text_id, word_end_id, chunk_end_id = (
            np.arange(3, dtype=np.int32) + self.end_of_text
        )
        encoding = self.encoding(
            {_WORD_END: int(word_end_id), _STRETCH_END: int(chunk_end_id)}
        )

        def encode_words(words: Iterable[str]) -> pa.ListArray:
            chunked_words = (
                (
                    word
                    if len(word) <= _MAX_CHUNK_CHARS
                    else _STRETCH_END.join(_CHUNK_PATTERN.findall(word))
                )
                for word in words
            )
            tokens = encoding.encode_to_numpy(
                _WORD_END.join([*chunked_words, ""]), allowed_special="all"
            ).view(np.int32)
            tokens = tokens[tokens != chunk_end_id]
            ends = np.flatnonzero(tokens == word_end_id)
            return pa.ListArray.from_arrays(
                np.append(0, ends - np.arange(len(ends))), np.delete(tokens, ends)
            )

        def encode(texts: pa.Array) -> Iterator[np.ndarray]:
            for batch in _batch_texts(texts):
                words, text_offsets = _split_words(batch)
                words = words.dictionary_encode()
                word_tokens = encode_words(
                    words.dictionary.to_numpy(zero_copy_only=False)
                ).take(words.indices)
                tokens = word_tokens.flatten().to_numpy()
                for start, stop in pairwise(
                    word_tokens.offsets.to_numpy()[text_offsets]
                ):
                    yield np.append(tokens[start:stop], end_of_text_id)

        return encode


def _batch_texts(texts: pa.Array) -> Iterator[pa.Array]:
    batch_ids = (
        np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)
        // _BYTES_PER_BATCH
    )
    starts = np.flatnonzero(np.diff(batch_ids, prepend=-1))
    return (texts[start:stop] for start, stop in pairwise([*starts, len(texts)]))


def _split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts before each space that follows a word. Return the word array and each text's offsets into it."""
    texts = texts.cast(pa.large_string())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    content = np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]]
    bounds = bounds - bounds[0]
    spaces = np.flatnonzero(content[1:] == ord(" "))
    is_boundary = np.zeros(len(content) + 1, bool)
    is_boundary[spaces + 1] = ~np.isin(content[spaces], _WHITESPACE_FINAL_BYTES)
    is_boundary[bounds] = True
    word_offsets = np.flatnonzero(is_boundary)
    words = pa.LargeStringArray.from_buffers(
        len(word_offsets) - 1, pa.py_buffer(word_offsets), pa.py_buffer(content)
    )
    return words, np.searchsorted(word_offsets, bounds)
