"""Encode batches of texts to token IDs, tokenizing each distinct word only once per batch."""

import json
import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from tokenizers import Tokenizer

ID_TYPE = np.dtype("<u4")
ID_BYTES = ID_TYPE.itemsize
WORDS_PER_CALL = 256
# The byte-level pre-tokenizer's split regex, and the bytes that map to themselves in its vocabulary.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))
# tiktoken merges faster, but it is quadratic in word length and uses its own Unicode tables. Limit the fast path to
# texts up to this length that have no added tokens and use only stable Unicode alphabet and punctuation ranges.
FAST_LENGTH = 16_384
FAST_CHARACTERS = r"\x00-\u052f\u2010-\u2027"


class Encoder:
    """Batch encoder that exactly matches a `tokenizers` definition, without adding special tokens.

    Token IDs are packed as little-endian uint32. Byte-level BPE never merges a space with a preceding visible
    character, so texts can be split into words at those boundaries and the words encoded separately or concatenated.
    """

    def __init__(self, tokenizer_json: str) -> None:
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        config = json.loads(tokenizer_json)
        self._by_word = _is_plain_byte_level(config)
        self._fast = _to_tiktoken_encoding(config["model"]) if self._by_word else None
        self._added_tokens = [
            token["content"] for token in config.get("added_tokens", ())
        ]
        self._suits_fast = re.compile(
            f"[{FAST_CHARACTERS}]{{0,{FAST_LENGTH}}}+"
        ).fullmatch
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = [
            len(token) for token in vocabulary
        ]

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the packed token IDs of each text, without truncation. Null texts produce no tokens."""
        texts = texts.fill_null("").cast(pa.large_string())
        if not self._by_word or not len(texts):
            return self._one_by_one(texts)
        offsets, data = _offsets_and_data(texts)
        spaces = np.flatnonzero(data == ord(" "))
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[spaces[_follows_visible(data, spaces)]] = is_boundary[offsets] = (
            True
        )
        word_offsets = np.flatnonzero(is_boundary)
        words = _array_from_buffers(
            pa.large_string(), word_offsets, data
        ).dictionary_encode()
        id_offsets, ids = _offsets_and_data(
            self._encode_words(words.dictionary).take(words.indices)
        )
        return _array_from_buffers(
            pa.large_binary(), id_offsets[np.searchsorted(word_offsets, offsets)], ids
        )

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Encode words in batches where they can be safely concatenated.

        A text's first word may lack a leading space and its last may end in whitespace, so these are encoded singly.
        """
        offsets, data = _offsets_and_data(words)
        can_concat = (data[offsets[:-1]] == ord(" ")) & _follows_visible(
            data, offsets[1:]
        )
        batchable = words.filter(can_concat)
        batches = [
            self._together(batchable[start : start + WORDS_PER_CALL])
            for start in range(0, len(batchable), WORDS_PER_CALL)
        ]
        encoded = pa.concat_arrays(
            [self._one_by_one(words.filter(~can_concat)), *batches]
        )
        return encoded.take(
            pc.inverse_permutation(np.argsort(can_concat, kind="stable"))
        )

    def _together(self, words: pa.Array) -> pa.Array:
        """Encode the concatenated words, then split the IDs by word using each token's byte length."""
        offsets, data = _offsets_and_data(words)
        ids = self._ids(data.tobytes().decode())
        token_offsets = np.searchsorted(
            self._token_bytes[ids].cumsum(), offsets, side="right"
        )
        return _array_from_buffers(pa.large_binary(), token_offsets * ID_BYTES, ids)

    def _one_by_one(self, texts: pa.Array) -> pa.Array:
        return pa.array(
            [self._ids(text.as_py()).tobytes() for text in texts], pa.large_binary()
        )

    def _ids(self, text: str) -> np.ndarray:
        if (
            self._fast
            and self._suits_fast(text)
            and not any(token in text for token in self._added_tokens)
        ):
            return np.array(self._fast.encode_ordinary(text), ID_TYPE)
        return np.array(
            self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids,
            ID_TYPE,
        )


def _follows_visible(data: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return True where the preceding UTF-8 character is visible ASCII or in U+00C0-U+07FF, which has no whitespace."""
    prev_byte = data.take(positions - 1, mode="clip")
    lead_byte = data.take(positions - 2, mode="clip")
    return (prev_byte > 0x20) & (prev_byte < 0x7F) | (lead_byte >= 0xC3) & (
        lead_byte <= 0xDF
    )


def _offsets_and_data(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return zero-based offsets and a zero-copy view of the bytes of a large string or binary array."""
    offsets = np.frombuffer(values.buffers()[1], np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        offsets - offsets[0],
        np.frombuffer(values.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]],
    )


def _array_from_buffers(
    kind: pa.DataType, offsets: np.ndarray, data: np.ndarray
) -> pa.Array:
    return pa.Array.from_buffers(
        kind, len(offsets) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    )


def _to_tiktoken_encoding(model: dict) -> tiktoken.Encoding | None:
    """Convert the vocabulary for tiktoken. Return None unless its IDs are the 256 bytes, then the merges in order."""
    merged_tokens = ["".join(merge).replace(" ", "") for merge in model["merges"]]
    non_printable = [byte for byte in range(256) if byte not in PRINTABLE_BYTES]
    byte_decoder = {0x100 + index: byte for index, byte in enumerate(non_printable)}
    tokens = [*map(chr, (*PRINTABLE_BYTES, *byte_decoder)), *merged_tokens]
    if list(map(model["vocab"].get, tokens)) != list(range(len(tokens))):
        return None
    ranks = {
        token.translate(byte_decoder).encode("latin-1"): rank
        for rank, token in enumerate(tokens)
    }
    return tiktoken.Encoding(
        "ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def _is_plain_byte_level(config: dict) -> bool:
    """Check for plain byte-level BPE, which can be encoded word by word. Other tokenizers receive whole texts."""
    pre_tokenizer = config.get("pre_tokenizer") or {}
    model = config["model"]
    return (
        config.get("normalizer") is None
        and (
            pre_tokenizer.get("type"),
            pre_tokenizer.get("use_regex"),
            pre_tokenizer.get("add_prefix_space"),
        )
        == ("ByteLevel", 1, 0)
        and model.get("type") == "BPE"
        and not any(
            map(
                model.get,
                (
                    "dropout",
                    "unk_token",
                    "continuing_subword_prefix",
                    "end_of_word_suffix",
                ),
            )
        )
        and all(
            re.fullmatch("[!-~]+", t["content"]) and not t["rstrip"]
            for t in config.get("added_tokens", ())
        )
    )
