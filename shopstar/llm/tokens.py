"""Token ids of many texts at once.

Most words of a corpus repeat, so a block of texts is cut into pieces that the
tokenizer treats on their own, each distinct piece is encoded once, and the ids
are put back in place with numpy. The ids equal those of encoding whole texts.
A worker remembers the pieces it has encoded, up to a fixed number.
"""

from __future__ import annotations

import os
from functools import cache
from itertools import chain

import numpy as np
import pyarrow as pa

from shopstar.llm.textblocks import LOWER, SPACE, Block

#: Bytes of text encoded together; more find more repeats, at about 15 bytes of memory each.
BLOCK_BYTES = 12 << 20
#: Pieces that a worker remembers before it starts afresh, at about 150 bytes each.
REMEMBERED = 500_000

_FOLDED = np.where(SPACE, 32, LOWER).astype(np.uint8)
_LETTER = np.array([chr(b).isalpha() and b < 128 for b in range(256)])
_MARK = np.array([32 < b < 127 and not chr(b).isalnum() and b != 39 for b in range(256)])
_SOLID = np.array([32 < b < 127 for b in range(256)])


class PieceEncoder:
    """Ids of single pieces, end to end in ``ids``; piece k has ``lengths[k]`` of them from ``begins[k]``."""

    def __init__(self, tokenizer):
        self.tokenizer = tokenizer
        told_apart = "".join(map(chr, [*range(65, 91), *np.flatnonzero(SPACE).tolist()]))
        #: Whether the tokenizer itself lower-cases texts and makes all white space blanks.
        self.folds = tokenizer.normalizer is not None and all(
            tokenizer.normalizer.normalize_str(x) == chr(_FOLDED[ord(x)]) for x in told_apart)
        #: Strings that the tokenizer takes out of a text before anything else, folded.
        self.added = [_FOLDED[np.frombuffer(token.content.encode(), np.uint8)].tobytes()
                      for token in tokenizer.get_added_tokens_decoder().values()]
        self.forget()

    def forget(self) -> None:
        self.numbers: dict[str, int] = {}
        self.ids, self.lengths = np.zeros(0, np.uint32), np.zeros(0, np.int64)
        self.begins = self.lengths

    def number(self, pieces: list[str]) -> np.ndarray:
        """The number of each piece; new pieces are encoded."""
        if len(self.numbers) > REMEMBERED:
            self.forget()
        new = [p for p in pieces if p not in self.numbers]
        if new:
            coded = [x.ids for x in self.tokenizer.encode_batch_fast(new, add_special_tokens=False)]
            self.numbers.update(zip(new, range(len(self.numbers), len(self.numbers) + len(new))))
            self.lengths = np.append(self.lengths, np.fromiter(map(len, coded), np.int64, len(coded)))
            self.ids = np.append(self.ids, np.fromiter(chain.from_iterable(coded), np.uint32))
            self.begins = np.cumsum(self.lengths) - self.lengths
        return np.fromiter(map(self.numbers.__getitem__, pieces), np.int64, len(pieces))


@cache
def load_tokenizer(path: str) -> PieceEncoder:
    """The tokenizer of a file on the executor."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task per core already
    from tokenizers import Tokenizer

    return PieceEncoder(Tokenizer.from_file(path))


def added_tokens(encoder: PieceEncoder, folded: np.ndarray) -> list[tuple[int, int]]:
    """Start and end of all places where an added token may stand, in any case of letters."""
    text, found = folded.tobytes(), []
    for token in encoder.added:
        at = text.find(token)
        while at >= 0:
            found.append((at, at + len(token)))
            at = text.find(token, at + 1)
    return found


def cuts(block: Block, whole: list[tuple[int, int]]) -> np.ndarray:
    """Where pieces start: at each text, before white space, and before a mark that follows a letter.

    The spans in ``whole`` are neither cut nor parted from what is next to them,
    as an added token may depend on it.

    Split patterns of the supported tokenizers always end a match there: a
    match takes white space only at its start, and letters never share one with
    marks, apart from the apostrophe, which is left alone. Behind a character
    beyond ASCII a cut is made only if it lies in U+00C0 to U+00FF, where there are
    letters but neither white space nor combining characters.
    """
    data = block.data
    start = np.zeros(len(data), bool)
    space, mark = SPACE[data], _MARK[data]
    start[1:] = (space[1:] & _SOLID[data[:-1]]) | (mark[1:] & _LETTER[data[:-1]])
    start[2:] |= space[2:] & (data[:-2] == 0xC3) & (data[1:-1] >= 0x80)
    for a, b in whole:
        start[a : b + 1] = False
    first = block.offsets[:-1]
    start[first[first < len(data)]] = True
    return np.flatnonzero(start)


def encode_block(encoder: PieceEncoder, block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all texts end to end (unsigned 32-bit), and where each text's ids start (one more at the end)."""
    data, folded = block.data, _FOLDED[block.data]
    whole = added_tokens(encoder, folded)
    starts = cuts(block, whole)
    if not len(starts):
        return np.zeros(0, np.uint32), np.zeros(len(block) + 1, np.int64)
    edges = pa.py_buffer(np.append(starts, len(data)).astype(np.int64))
    if encoder.folds:  # but a letter that may combine with the character after it stays
        folded = np.where(np.append(data[1:], 0) < 0x80, folded, data)
        for a, b in whole:  # and so does what would only look like an added token
            folded[a:b] = data[a:b]
        data = folded
    pieces = pa.LargeStringArray.from_buffers(len(starts), edges, pa.py_buffer(data)).dictionary_encode()
    which = encoder.number(pieces.dictionary.to_pylist())[pieces.indices.to_numpy()]
    counts = encoder.lengths[which]
    ends = np.cumsum(counts)
    places = np.repeat(encoder.begins[which] - (ends - counts), counts) + np.arange(ends[-1])
    before = np.concatenate([[0], ends])
    return encoder.ids[places], before[np.searchsorted(starts, block.offsets)]


def with_end(ids: np.ndarray, edges: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """The same texts, each followed by ``end_id``."""
    return np.insert(ids, edges[1:], np.uint32(end_id)), edges + np.arange(len(edges))
