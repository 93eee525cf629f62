"""Wrappers that run public tokenizers once per distinct pre-token instead of once per text.

A pre-token is a substring between two boundaries that no token can span. Tokenizing a text is
therefore equivalent to tokenizing its pre-tokens, most of which repeat often in natural text.
"""

import json
import os
import string
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain, pairwise
from pathlib import Path
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tokenizers

from linemeter.llm import arrays
from linemeter.llm.words import hash_strings

# Size limit for the cache of pre-tokens and their ids that a Python worker keeps across batches.
CACHE_BYTES = 32 << 20

# Split pattern of tokenizers that use end-of-word markers. Whitespace is dropped.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
# Normalizers whose output does not depend on the surrounding words.
_LOCAL_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)
_BLANKS, _LETTERS, _MARKS, _DIGITS = (
    list(chars.encode())
    for chars in (
        string.whitespace,
        string.ascii_letters,
        string.punctuation,
        string.digits,
    )
)


@dataclass(frozen=True)
class PreTokens:
    """Dictionary-encoded pre-tokens.

    Text i consists of ``distinct[slot]`` for each slot in ``slots[bounds[i]:bounds[i + 1]]``.
    """

    distinct: pa.StringArray
    slots: np.ndarray
    bounds: np.ndarray


class _PreTokenCache:
    """Direct-mapped cache from recent pre-tokens to their packed ids, backed by two flat arrays."""

    def __init__(self):
        self._places = np.zeros(1 << 22, np.int32)
        self._pre_tokens = pa.array([None], pa.string())
        self._ids = pa.array([b""])

    @property
    def is_full(self) -> bool:
        return self._pre_tokens.nbytes + self._ids.nbytes > CACHE_BYTES

    def recall(
        self,
        pre_tokens: pa.StringArray,
        encode: Callable[[pa.StringArray], pa.BinaryArray],
    ) -> pa.BinaryArray:
        """Return the ids of distinct pre-tokens, calling ``encode`` only on the cache misses."""
        buckets = hash_strings(pre_tokens) % np.uint64(len(self._places))
        indices = self._places[buckets]
        is_hit = pc.equal(self._pre_tokens.take(indices), pre_tokens).fill_null(False)
        misses = np.flatnonzero(~is_hit.to_numpy(zero_copy_only=False))
        uncached = pre_tokens.take(misses)
        indices[misses] = len(self._ids) + np.arange(len(uncached))
        self._ids = pa.concat_arrays([self._ids, encode(uncached)])
        self._pre_tokens = pa.concat_arrays([self._pre_tokens, uncached])
        self._places[buckets[misses]] = indices[misses]
        return self._ids.take(indices)


class Tokenizer:
    """Produces the underlying library's token ids, without added tokens, truncation or padding."""

    def __init__(self, vocabulary_size: int, split_table: np.ndarray):
        self.id_type = np.dtype("<u2" if vocabulary_size <= 1 << 16 else "<u4")
        self._cuts = split_table.ravel()
        self._memory = _PreTokenCache()

    def pre_tokenize(self, texts: pa.StringArray) -> PreTokens:
        """Split the texts between every pair of adjacent bytes that no token can span."""
        content, bounds = arrays.from_binary(self._normalize(texts))
        is_start = np.ones(len(content) + 1, bool)
        for offset in range(0, len(content) - 1, 1 << 18):
            chunk = content[offset : offset + (1 << 18) + 1].astype(np.uint16)
            is_start[offset + 1 : offset + len(chunk)] = self._cuts.take(
                chunk[:-1] << 8 | chunk[1:]
            )
        is_start[bounds] = True
        starts = np.flatnonzero(is_start)
        dict_encoded = (
            arrays.to_binary(content, starts).view(pa.string()).dictionary_encode()
        )
        return PreTokens(
            dict_encoded.dictionary,
            dict_encoded.indices.to_numpy(),
            np.searchsorted(starts, bounds),
        )

    def count(self, pre_tokens: pa.StringArray) -> np.ndarray:
        """Return the number of tokens in each pre-token."""
        counts = [
            self._library_ids(batch)[1] for batch in _batch_pre_tokens(pre_tokens)
        ]
        return np.concatenate(counts)

    def encode(
        self, texts: pa.StringArray, end_id: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated ids, with ``end_id`` after each text, and the texts' bounds."""
        if self._memory.is_full:
            self._memory = _PreTokenCache()
        pre_tokens = self.pre_tokenize(texts)
        canonical = self._respell(pre_tokens.distinct).dictionary_encode()
        packed_ids = self._memory.recall(canonical.dictionary, self._packed_ids).take(
            canonical.indices
        )
        id_lookup = pa.concat_arrays(
            [packed_ids, pa.array([np.array(end_id, self.id_type).tobytes()])]
        )
        slots = np.insert(pre_tokens.slots, pre_tokens.bounds[1:], len(packed_ids))
        ids, id_bounds = arrays.from_binary(id_lookup.take(slots), self.id_type)
        return ids, id_bounds[pre_tokens.bounds + np.arange(len(pre_tokens.bounds))]

    def _packed_ids(self, pre_tokens: pa.StringArray) -> pa.BinaryArray:
        ids, counts = map(
            np.concatenate, zip(*map(self._library_ids, _batch_pre_tokens(pre_tokens)))
        )
        return arrays.to_binary(ids, arrays.sizes_to_bounds(counts))

    def _normalize(self, texts: pa.StringArray) -> pa.StringArray:
        return texts

    def _respell(self, pre_tokens: pa.StringArray) -> pa.StringArray:
        """Map pre-tokens that are guaranteed to have the same ids to one canonical form."""
        return pre_tokens

    def _library_ids(self, pre_tokens: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated ids of the pre-tokens and the token count of each."""
        raise NotImplementedError


class _JsonTokenizer(Tokenizer):
    """Wraps a ``tokenizers`` file. Unrecognized configurations treat each text as one pre-token."""

    def __init__(self, content: bytes):
        # Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._library = tokenizers.Tokenizer.from_buffer(content)
        self._library.no_truncation()
        self._library.no_padding()
        config = json.loads(content)
        split_table = self._safe_cuts(config)
        drops_whitespace = split_table[ord("\n"), ord("a")]
        self._ignores_case_and_spaces = (
            drops_whitespace
            and {"type": "Lowercase"}
            in _get_pipeline_steps(config["normalizer"], "normalizers")
            and not any(
                token["content"].strip().isalpha() for token in config["added_tokens"]
            )
        )
        super().__init__(self._library.get_vocab_size(), split_table)

    @staticmethod
    def _safe_cuts(config: dict) -> np.ndarray:
        split_table = np.zeros((256, 256), bool)
        added_tokens = config["added_tokens"]
        normalizers = _get_pipeline_steps(config["normalizer"], "normalizers")
        pre_tokenizers = _get_pipeline_steps(config["pre_tokenizer"], "pretokenizers")
        if (
            not pre_tokenizers
            or any(step not in _LOCAL_NORMALIZERS for step in normalizers)
            or any(step["type"] != "ByteLevel" for step in pre_tokenizers[1:])
            or any(step.get("add_prefix_space") for step in pre_tokenizers)
            or any(
                token[flag]
                for token in added_tokens
                for flag in ("lstrip", "rstrip", "single_word")
            )
            or (normalizers and any(token["normalized"] for token in added_tokens))
        ):
            return split_table
        first_step = pre_tokenizers[0]
        if (
            first_step.get("pattern") == {"Regex": _WORD_PATTERN}
            and first_step["behavior"] == "Removed"
        ):
            split_table[:, _BLANKS] = split_table[_BLANKS, :] = True
            # Keep each space attached to the next word, which halves the number of pre-tokens.
            split_table[ord(" "), :] = False
        elif first_step["type"] == "ByteLevel" and first_step["use_regex"]:
            split_table[np.ix_(_LETTERS + _DIGITS + _MARKS, _BLANKS)] = True
        else:
            return split_table
        split_table[np.ix_(_LETTERS, _MARKS)] = True
        for token in added_tokens:
            for pair in pairwise(token["content"].encode()):
                split_table[pair] = False
        return split_table

    def _respell(self, pre_tokens: pa.StringArray) -> pa.StringArray:
        if not self._ignores_case_and_spaces:
            return pre_tokens
        trimmed = pc.ascii_ltrim_whitespace(pre_tokens)
        return pc.if_else(
            pc.utf8_is_alpha(trimmed), pc.ascii_lower(trimmed), pre_tokens
        )

    def _library_ids(self, pre_tokens: list[str]) -> tuple[np.ndarray, np.ndarray]:
        encoding = self._library.encode(
            pre_tokens, is_pretokenized=True, add_special_tokens=False
        )
        counts = np.bincount(
            np.array(encoding.word_ids, np.int64), minlength=len(pre_tokens)
        )
        return np.array(encoding.ids, self.id_type), counts


class _SentencePieceTokenizer(Tokenizer):
    """Wraps a ``sentencepiece`` model. Texts are split between characters that no piece spans."""

    # A private-use sentinel on both sides prevents the library from adding or trimming spaces.
    _FENCE = "\ue000"

    def __init__(self, content: bytes):
        self._library = processor = sentencepiece.SentencePieceProcessor(
            model_proto=content
        )
        vocabulary_size = processor.get_piece_size()
        if not any(map(processor.is_byte, range(vocabulary_size))):
            raise ValueError("the sentencepiece model must have byte fallback")
        split_table = np.ones((256, 256), bool)
        split_table[:, 0x80:0xC0] = False
        for piece_id in range(vocabulary_size):
            if not (processor.is_byte(piece_id) or processor.is_control(piece_id)):
                for pair in pairwise(
                    _restore_spaces(processor.id_to_piece(piece_id)).encode()
                ):
                    split_table[pair] = False
        self._lead = len(processor.encode(self._FENCE))
        self._trail = len(processor.encode(self._FENCE * 2)) - self._lead
        super().__init__(vocabulary_size, split_table)

    def _normalize(self, texts: pa.StringArray) -> pa.StringArray:
        normalize = self._library.normalize
        return pa.array(
            [_restore_spaces(normalize(text)) for text in texts.to_pylist()],
            pa.string(),
        )

    def _library_ids(self, pre_tokens: list[str]) -> tuple[np.ndarray, np.ndarray]:
        wrapped = [f"{self._FENCE}{pre_token}{self._FENCE}" for pre_token in pre_tokens]
        encoded = self._library.encode(wrapped, num_threads=1)
        stripped_ids = [ids[self._lead : -self._trail] for ids in encoded]
        return np.fromiter(chain(*stripped_ids), self.id_type), np.fromiter(
            map(len, stripped_ids), np.int64
        )


@dataclass(frozen=True)
class TokenizerFile:
    """A vocabulary file's content, serialized with the tasks so executors need no local copy."""

    suffix: str
    content: bytes

    @classmethod
    def read(cls, path: str | Path) -> Self:
        """Read a tokenizers ``.json`` file or a sentencepiece ``.model`` file."""
        path = Path(path)
        if path.suffix not in (".json", ".model"):
            raise ValueError(f"{path} is neither a .json nor a .model file")
        return cls(path.suffix, path.read_bytes())

    def load(self) -> Tokenizer:
        """Return the tokenizer for this file, cached per process."""
        return _load(self)


@lru_cache(maxsize=1)
def _load(file: TokenizerFile) -> Tokenizer:
    return (_JsonTokenizer if file.suffix == ".json" else _SentencePieceTokenizer)(
        file.content
    )


def _batch_pre_tokens(pre_tokens: pa.StringArray) -> Iterator[list[str]]:
    """Yield small batches to limit the library's memory use. Always yields at least one."""
    strings = pre_tokens.to_numpy(zero_copy_only=False)
    return (
        strings[start : start + 500].tolist()
        for start in range(0, len(strings) or 1, 500)
    )


def _get_pipeline_steps(config: dict | None, sequence_key: str) -> list[dict]:
    return config.get(sequence_key, [config]) if config else []


def _restore_spaces(text: str) -> str:
    return text.replace("▁", " ")
