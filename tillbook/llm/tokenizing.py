"""Fast bulk encoding of text to token IDs with a `tokenizers` vocabulary."""

import re
import string
from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tillbook.llm.arrays import to_list_array
from tillbook.llm.words import CachedWordEncoder

_WHITESPACE = " \t\r\n"
_LETTERS = string.ascii_letters + "".join(
    filter(str.isalpha, map(chr, range(0xC0, 0x100)))
)
_PLAIN_WORD_PATTERN = f"^[{_WHITESPACE}]?[{_LETTERS}]+$"
_PROBE_TEXT = (
    f"It's  of the\n\n New York,\tcafé    (e.g. 12.5)...\r\n iPhone {_LETTERS}\n"
)
_PROBE_TEXT += " ".join(f"word{mark}s{mark}{mark}" for mark in string.punctuation)
_TOKEN_IDS_TYPE = pa.list_(pa.int32())


def build_word_encoder(tokenizer: Tokenizer) -> CachedWordEncoder:
    """Build an encoder matching the tokenizer's IDs, without special tokens, padding or truncation.

    If the tokenizer discards whitespace, each distinct word is encoded once, and words of Latin
    letters go directly to its model. Falls back to encoding whole texts if word-level encoding
    changes the IDs of a probe text, or if an added token is a plain word.
    """
    tokenizer.no_truncation()
    tokenizer.no_padding()
    # Disable the model's cache: it outlives the model and would leak memory in a reused worker.
    if resize_cache := getattr(tokenizer.model, "_resize_cache", None):
        resize_cache(0)

    def encode_with_pipeline(texts: pa.Array) -> pa.ListArray:
        encode = partial(tokenizer.encode, add_special_tokens=False)
        return pa.array(
            (encode(text).ids for text in texts.to_numpy(False)), _TOKEN_IDS_TYPE
        )

    added_tokens = [
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    ]
    if not any(re.match(_PLAIN_WORD_PATTERN, token) for token in added_tokens):
        split_table = np.zeros((256, 256), bool)
        split_table[:, list(_WHITESPACE.encode())] = True
        split_table[
            np.ix_(
                list(string.ascii_letters.encode()), list(string.punctuation.encode())
            )
        ] = True
        for token_bytes in (list(token.encode()) for token in added_tokens):
            split_table[token_bytes[:-1], token_bytes[1:]] = False
        encoder = CachedWordEncoder(
            split_table, _with_fast_path(tokenizer, encode_with_pipeline)
        )
        probe = pa.array([_PROBE_TEXT])
        if encoder.encode(probe)[0].tolist() == encode_with_pipeline(probe)[0].as_py():
            return encoder
    return CachedWordEncoder(np.zeros((256, 256), bool), encode_with_pipeline)


def _with_fast_path(
    tokenizer: Tokenizer, fallback: Callable
) -> Callable[[pa.Array], pa.ListArray]:
    """Return an encode function that sends plain words to the model and the rest to `fallback`.

    Normalization and pre-tokenization cost far more than the model. They treat each letter
    independently, so a precomputed translation table replaces them for plain words.
    """

    def preprocess(text: str) -> str:
        if tokenizer.normalizer is not None:
            text = tokenizer.normalizer.normalize_str(text)
        if tokenizer.pre_tokenizer is not None:
            text = "".join(
                part for part, _ in tokenizer.pre_tokenizer.pre_tokenize_str(text)
            )
        return text

    translation_table = [preprocess(chr(code)) for code in range(256)]
    tokenize = tokenizer.model.tokenize

    def encode_with_model(words: pa.Array) -> pa.ListArray:
        ids, offsets = [], [0]
        for word in words.to_numpy(False):
            ids += [token.id for token in tokenize(word.translate(translation_table))]
            offsets.append(len(ids))
        return to_list_array(np.array(ids, np.int32), np.array(offsets))

    def encode(words: pa.Array) -> pa.ListArray:
        is_plain = pc.match_substring_regex(words, _PLAIN_WORD_PATTERN).to_numpy(False)
        ids = pa.concat_arrays(
            [
                encode_with_model(words.filter(is_plain)),
                fallback(words.filter(~is_plain)),
            ]
        )
        return ids.take(
            np.where(
                is_plain, np.cumsum(is_plain), is_plain.sum() + np.cumsum(~is_plain)
            )
            - 1
        )

    return encode
