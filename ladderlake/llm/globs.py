"""Match many glob patterns at once with a bit-parallel Shift-And automaton.

Each pattern gets a start bit and one bit per literal byte or ``?``, and all patterns are packed into
as many 64-bit words as needed. A star wildcard is a self-loop on the preceding state. Each input byte
costs a shift and two masks per word, regardless of the number of wildcards, with no backtracking.
"""

import re
from collections.abc import Sequence

import numpy as np
import pyarrow as pa

from ladderlake.llm.arrays import utf8_buffers

_BYTES = np.arange(256)
_NO_BYTE = np.zeros(256, bool)
_SEGMENT_BYTES = ~np.isin(_BYTES, list(b"/?"))
_UTF8_CONTINUATION_BYTES = _BYTES >> 6 == 2

# Number of 64-bit state words processed per batch.
_STATE_WORDS = 1 << 17


def escape_glob(text: str) -> str:
    """Escape glob metacharacters so that the pattern matches ``text`` literally."""
    return re.sub(r"[\\*?]", r"\\\g<0>", text)


def _compile_states(pattern: str) -> list[list[np.ndarray]]:
    """Return the byte masks of the incoming transition and the self-loop for each state of a pattern."""
    states = [[_NO_BYTE, _NO_BYTE]]
    for token in re.findall(r"\\.|\*\*+|.", pattern, re.DOTALL):
        if token[0] == "*":
            states[-1][1] = _SEGMENT_BYTES if token == "*" else ~_NO_BYTE
        elif token == "?":
            states.append(
                [_SEGMENT_BYTES & ~_UTF8_CONTINUATION_BYTES, _UTF8_CONTINUATION_BYTES]
            )
        else:
            states += [[_BYTES == byte, _NO_BYTE] for byte in token[-1].encode()]
    return states


def _pack_bits(bits: np.ndarray) -> np.ndarray:
    padded = np.pad(bits, [(0, 0), (0, -bits.shape[1] % 64)])
    return np.ascontiguousarray(np.packbits(padded, axis=1, bitorder="little")).view(
        "<u8"
    )


class GlobAutomaton:
    """An automaton that matches whole strings against one or more glob patterns.

    ``**`` matches any sequence of characters, ``*`` a sequence without ``/`` or ``?``, and ``?``
    one such character. A backslash escapes the next character.
    """

    def __init__(self, patterns: Sequence[str]):
        states = [_compile_states(pattern) for pattern in patterns]
        self._owners = np.repeat(
            np.arange(len(patterns), dtype=np.int32), list(map(len, states))
        )
        self._enter, self._stay = map(
            _pack_bits, np.concatenate(states).transpose(1, 2, 0)
        )
        self._start = _pack_bits(np.diff([self._owners], prepend=-1) != 0)
        self._final = _pack_bits(np.diff([self._owners], append=-1) != 0)

    def first_match(self, strings: pa.StringArray) -> pa.Array:
        """Return the index of the first matching pattern for each string, or null if none matches."""
        batch_size = max(_STATE_WORDS // self._start.size, 1)
        return pa.concat_arrays(
            [
                self._run(strings[i : i + batch_size])
                for i in range(0, len(strings), batch_size)
            ]
        )

    def _run(self, strings: pa.StringArray) -> pa.Array:
        data, offsets = utf8_buffers(strings)
        # Sort by length so that the unfinished strings always form a contiguous slice at the end.
        order = np.argsort(np.diff(offsets))
        starts = offsets[order]
        lengths = np.diff(offsets)[order]
        states = np.repeat(self._start, len(strings), axis=0)
        for position, n_finished in enumerate(
            np.searchsorted(lengths, np.arange(lengths[-1]), "right")
        ):
            active = states[n_finished:]
            input_bytes = data[starts[n_finished:] + position]
            shifted = active << 1
            shifted[:, 1:] |= active[:, :-1] >> 63
            active[:] = (
                shifted & self._enter[input_bytes] | active & self._stay[input_bytes]
            )
        accepted = (states & self._final)[np.argsort(order)]
        bits = np.unpackbits(accepted.view(np.uint8), axis=1, bitorder="little")
        return pa.array(self._owners[bits.argmax(axis=1)], mask=~accepted.any(axis=1))
