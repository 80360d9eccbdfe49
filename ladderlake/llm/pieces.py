"""Pre-tokenize texts into deduplicated pieces for byte-pair encoding (BPE).

Most words in a block of text are duplicates, so texts are first split into chunks at boundaries
that no piece can span. Only the distinct chunks are then normalized and split into pieces.
"""

import json
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from tokenizers import Tokenizer

from ladderlake.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    to_object_array,
    utf8_buffers,
)

# Two pre-tokenization modes are supported: words keep their leading space, or whitespace is dropped.
_SPACE_PRESERVING_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
_SPACE_DROPPING_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_SPACE_DROPPING_SPLIT = {
    "type": "Split",
    "pattern": {"Regex": _SPACE_DROPPING_PATTERN},
    "behavior": "Removed",
    "invert": True,
}
_SPACE_DROPPING_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]

# Possible UTF-8 lead bytes of a whitespace character.
_WHITESPACE_LEAD_BYTES = (*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3)


def _build_byte_alphabet() -> str:
    fallbacks = count(256)
    return "".join(
        chr(byte if chr(byte).isprintable() and byte != 32 else next(fallbacks))
        for byte in range(256)
    )


# Vocabularies map visible bytes to themselves and all others to consecutive code points from U+0100.
BYTE_ALPHABET = _build_byte_alphabet()
_CODE_POINT_TO_BYTE = {ord(char): byte for byte, char in enumerate(BYTE_ALPHABET)}


def token_to_bytes(token: str) -> bytes:
    """Decode a byte-level vocabulary token into its raw bytes."""
    return token.translate(_CODE_POINT_TO_BYTE).encode("latin-1")


@dataclass(frozen=True)
class PreTokenizedBlock:
    """A dictionary-encoded block: ``texts`` index into ``chunks``, which index into ``distinct`` pieces.

    ``special_ids`` holds each distinct piece's special token id, or -1 if it is not a special token.
    """

    texts: pa.ListArray
    chunks: pa.ListArray
    distinct: pa.StringArray
    special_ids: np.ndarray

    def summed(self, values: np.ndarray) -> np.ndarray:
        """Return the sum for each text, given one value per distinct piece."""
        for level in (self.chunks, self.texts):
            values = np.diff(lengths_to_offsets(values[level.values])[level.offsets])
        return values

    def concatenated(self, lists: pa.ListArray) -> pa.ListArray:
        """Return the concatenated list for each text, given one list per distinct piece."""
        for level in (self.chunks, self.texts):
            parts = lists.take(level.values)
            lists = pa.ListArray.from_arrays(
                parts.offsets.take(level.offsets), parts.values
            )
        return lists


def _split_chunks(
    texts: pa.StringArray, starts_word: np.ndarray
) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split before whitespace that precedes a word in the same text, and before a period or comma after a word."""
    data, offsets = utf8_buffers(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[:-2] = ((data[:-1] == 32) | (data[:-1] == 10)) & starts_word[data[1:]]
    punct_positions = np.flatnonzero((data == ord(".")) | (data == ord(",")))
    is_boundary[punct_positions] = (data[punct_positions - 1] >= ord("a")) & (
        data[punct_positions - 1] <= ord("z")
    )
    is_boundary[offsets - 1] = False
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary).astype(np.int32)
    chunks = pa.StringArray.from_buffers(
        len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(data)
    )
    return chunks.dictionary_encode(), np.searchsorted(boundaries, offsets)


def _drops_spaces(spec: dict) -> bool:
    """Return whether the tokenizer drops whitespace. Raise ``ValueError`` if it uses neither supported mode."""
    normalizer = spec["normalizer"] or {}
    pre_tokenizer = spec["pre_tokenizer"] or {}
    *splits, last_step = pre_tokenizer.get("pretokenizers", [pre_tokenizer])
    if last_step.get("type") == "ByteLevel" and not last_step["add_prefix_space"]:
        use_regex = last_step.get("use_regex", True)
        if use_regex and not splits and not normalizer:
            return False
        if (
            not use_regex
            and splits == [_SPACE_DROPPING_SPLIT]
            and normalizer.get("normalizers") == _SPACE_DROPPING_NORMALIZERS
        ):
            return True
    raise ValueError("Unsupported tokenizer: unknown normalizer or pre-tokenizer.")


class PreTokenizer:
    """Runs the steps before BPE merging: special token matching, normalization and splitting."""

    def __init__(self, source: str):
        spec = json.loads(source)
        tokenizer = Tokenizer.from_str(source)
        self._normalizer = tokenizer.normalizer
        self._pre_tokenizer = tokenizer.pre_tokenizer
        self._is_bare = _drops_spaces(spec)
        self._pattern = regex.compile(
            _SPACE_DROPPING_PATTERN if self._is_bare else _SPACE_PRESERVING_PATTERN
        )
        for token in spec["added_tokens"]:
            has_options = any(
                token[name]
                for name in ("single_word", "lstrip", "rstrip", "normalized")
            )
            if (
                has_options
                or regex.search(r"\s", token["content"])
                or self._pattern.fullmatch(token["content"])
            ):
                raise ValueError(
                    f"Unsupported tokenizer: the added token {token['content']!r}."
                )
        self.special_ids = {
            token["content"]: token["id"] for token in spec["added_tokens"]
        }
        longest_first = sorted(self.special_ids, key=len, reverse=True)
        self._special = regex.compile(
            f"({'|'.join(map(regex.escape, longest_first)) or '(?!)'})"
        )
        # Whitespace before a special token is split like trailing whitespace, so it is not a chunk boundary either.
        special_lead_bytes = [token.encode()[0] for token in self.special_ids]
        self._starts_word = ~np.isin(
            np.arange(256), [*_WHITESPACE_LEAD_BYTES, *special_lead_bytes]
        )

    def split(self, texts: pa.StringArray) -> PreTokenizedBlock:
        """Split a block of non-null texts into pieces."""
        chunks, text_offsets = _split_chunks(texts, self._starts_word)
        is_plain = self._are_plain(chunks.dictionary)
        is_word, words = self._single_words(chunks.dictionary, is_plain)
        pieces, offsets = [], [0]
        find_all = self._pattern.findall
        lowercase = self._is_bare
        for chunk, plain in zip(
            to_object_array(chunks.dictionary.filter(~is_word)),
            is_plain[~is_word].tolist(),
        ):
            pieces += (
                find_all(chunk.lower() if lowercase else chunk)
                if plain
                else self._split_any(chunk)
            )
            offsets.append(len(pieces))
        encoded = pa.concat_arrays(
            [words, pa.array(pieces, pa.string())]
        ).dictionary_encode()
        words_first = to_list_array(
            encoded.indices,
            np.append(np.arange(len(words)), np.add(offsets, len(words))),
        )
        chunk_indices = (
            np.where(is_word, np.cumsum(is_word), len(words) + np.cumsum(~is_word)) - 1
        )
        special_indices = pc.index_in(
            encoded.dictionary, pa.array(list(self.special_ids), pa.string())
        )
        return PreTokenizedBlock(
            to_list_array(chunks.indices, text_offsets),
            words_first.take(chunk_indices),
            encoded.dictionary,
            pa.array(self.special_ids.values(), pa.int32())
            .take(special_indices)
            .fill_null(-1)
            .to_numpy(),
        )

    def _are_plain(self, chunks: pa.StringArray) -> np.ndarray:
        """Return a mask of the chunks eligible for the regex fast path.

        Characters below U+0300 never compose and, except for U+0130, have the same classes and case
        in all Unicode tables. Chunks that might contain a special token are excluded.
        """
        special_lead_chars = [rf"\x{{{ord(token[0]):x}}}" for token in self.special_ids]
        slow_path_pattern = "|".join(
            [r"[^\x00-\x{12F}\x{131}-\x{2FF}]", *special_lead_chars]
        )
        return ~to_object_array(pc.match_substring_regex(chunks, slow_path_pattern))

    def _single_words(
        self, chunks: pa.StringArray, is_plain: np.ndarray
    ) -> tuple[np.ndarray, pa.StringArray]:
        """Return a mask of the single-word chunks, and their pieces.

        These contain only letters after an optional leading space, so they need no regex splitting.
        """
        trimmed = pc.ascii_ltrim(chunks, " ")
        is_word = is_plain & to_object_array(
            pc.and_not(pc.utf8_is_alpha(trimmed), pc.starts_with(chunks, "  "))
        )
        return is_word, (
            pc.utf8_lower(trimmed.filter(is_word))
            if self._is_bare
            else chunks.filter(is_word)
        )

    def _split_any(self, chunk: str) -> list[str]:
        """Split any chunk using the tokenizer's own Unicode tables (the slow path)."""
        pieces = []
        for part in self._special.split(chunk):
            if part in self.special_ids:
                pieces.append(part)
            else:
                normalized = (
                    self._normalizer.normalize_str(part) if self._is_bare else part
                )
                pre_tokens = self._pre_tokenizer.pre_tokenize_str(normalized)
                pieces += [token_to_bytes(token).decode() for token, _ in pre_tokens]
        return pieces
