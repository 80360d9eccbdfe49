"""Load a byte-level BPE tokenizer from a Hugging Face ``tokenizers`` JSON file."""

import json
import os
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa

from ladderlake.llm.pieces import BYTE_ALPHABET, PreTokenizer, token_to_bytes


@dataclass(frozen=True, eq=False)
class Vocabulary:
    """Tokenizer data used by executors. It is serialized with the tasks, so only the driver needs the file.

    ``byte_ids`` maps each byte to its token id, and ``last_byte_ids`` to its id at the end of a pre-token.
    Row r of ``merges`` holds the left, right and merged ids of the pair with rank r. ``tokens`` maps
    each id to its decoded bytes, which are joined with ``separator``.
    """

    splitter: PreTokenizer
    byte_ids: np.ndarray
    last_byte_ids: np.ndarray
    merges: np.ndarray
    tokens: pa.BinaryArray
    separator: bytes


def _merges(model: dict) -> np.ndarray:
    vocab = model["vocab"]
    pairs = (
        pair.split(" ") if isinstance(pair, str) else pair for pair in model["merges"]
    )
    merges = np.array(
        [(vocab[a], vocab[b], vocab[a + b]) for a, b in pairs], np.int32
    ).reshape(-1, 3)
    ranks = np.arange(len(merges))
    max_rank_by_token = np.full(max(vocab.values()) + 1, -1)
    np.maximum.at(max_rank_by_token, merges[:, 2], ranks)
    if (max_rank_by_token[merges[:, :2]] >= ranks[:, None]).any():
        raise ValueError(
            "Unsupported tokenizer: a merge uses a token that a later merge makes."
        )
    return merges


def load_vocabulary(file: str, folder: str | None = None) -> Vocabulary:
    """Load a tokenizer from ``file``, resolving relative paths against ``folder`` (default: TOKENIZER_DIR).

    Raises ValueError if this package's operators can't reproduce the tokenizer's output exactly.
    """
    raw_json = Path(folder or os.environ.get("TOKENIZER_DIR", ""), file).read_text(
        encoding="utf-8"
    )
    spec = json.loads(raw_json)
    model = spec["model"]
    decoder = (spec["decoder"] or {}).get("type")
    options = [
        name
        for name in ("dropout", "continuing_subword_prefix", "ignore_merges")
        if model.get(name)
    ]
    if model["type"] != "BPE" or options or decoder not in (None, "ByteLevel"):
        raise ValueError(
            f"Unsupported tokenizer: {model['type']} with {options} and decoder {decoder}."
        )

    pretokenizer = PreTokenizer(raw_json)
    vocab = model["vocab"]
    suffix = model.get("end_of_word_suffix") or ""
    tokens = {
        token_id: token_to_bytes(token) if decoder else token.encode()
        for token, token_id in vocab.items()
    }
    tokens |= {
        token_id: token.encode() for token, token_id in pretokenizer.special_ids.items()
    }
    return Vocabulary(
        pretokenizer,
        np.array([vocab[char] for char in BYTE_ALPHABET], np.int32),
        np.array([vocab[char + suffix] for char in BYTE_ALPHABET], np.int32),
        _merges(model),
        pa.array(map(tokens.get, range(max(tokens) + 1)), pa.binary()),
        b"" if decoder else b" ",
    )
