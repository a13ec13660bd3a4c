"""Token counting with a pretrained tokenizer."""

from __future__ import annotations

import base64
import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

from matinee.llm.arrays import iter_batch_slices

DEFAULT_TOKENIZER = "byte_bpe_50k.tiktoken"

TokenCounter = Callable[[list[str]], list[int]]

# The pre-tokenization pattern that byte-level BPE applies before merging bytes.
_PRETOKENIZE_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# tiktoken's built-in pre-tokenizer overflows the stack on a piece of a million characters.
_MAX_SAFE_CHARS = 400_000
_SLICE_BYTES = 1 << 20


def token_count(
    spark: SparkSession, text: Column | str, path: str | None = None
) -> Column:
    """Count the tokens in a text, excluding special tokens. Null counts as 0.

    `path` is a `.tiktoken` rank file, a `tokenizers` `.json` file or a SentencePiece `.model`, and
    defaults to the byte-level BPE in TOKENIZER_DIR. The file only needs to exist on the driver.
    """
    file = Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    loaders = {
        ".tiktoken": _load_tiktoken_counter,
        ".json": _load_huggingface_counter,
        ".model": _load_sentencepiece_counter,
    }
    if file.suffix not in loaders:
        raise ValueError(
            f"a tokenizer file must end in one of {', '.join(loaders)}: {file}"
        )
    load_counter = loaders[file.suffix]
    content = spark.sparkContext.broadcast(file.read_bytes())

    def count_tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = load_counter(content.value)
        for texts in batches:
            chunks = (
                texts[batch_slice].fill_null("").to_pylist()
                for batch_slice in iter_batch_slices(texts, _SLICE_BYTES)
            )
            yield pa.array([n for chunk in chunks for n in counter(chunk)], pa.int64())

    return arrow_udf(count_tokens, "long")(text)


def _load_tiktoken_counter(content: bytes) -> TokenCounter:
    import regex
    import tiktoken

    ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, content.splitlines())
    }

    def build_encoder(pattern: str) -> Callable[[str], list[int]]:
        return tiktoken.Encoding(
            "bpe", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
        ).encode_ordinary

    encode_text = build_encoder(_PRETOKENIZE_PATTERN)

    def count_tokens(text: str) -> int:
        if len(text) <= _MAX_SAFE_CHARS:
            return len(encode_text(text))
        encode_piece = build_encoder(r"(?s).+")
        return sum(
            len(encode_piece(piece[0]))
            for piece in regex.finditer(_PRETOKENIZE_PATTERN, text)
        )

    return lambda texts: [count_tokens(text) for text in texts]


def _load_huggingface_counter(content: bytes) -> TokenCounter:
    import tokenizers

    tokenizer = tokenizers.Tokenizer.from_buffer(content)
    tokenizer.encode_special_tokens = True
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return lambda texts: [
        len(tokenizer.encode(text, add_special_tokens=False)) for text in texts
    ]


def _load_sentencepiece_counter(content: bytes) -> TokenCounter:
    import sentencepiece

    processor = sentencepiece.SentencePieceProcessor(model_proto=content)
    return lambda texts: [len(processor.encode(text)) for text in texts]
