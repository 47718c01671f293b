"""Byte-level BPE over distinct stretches of text.

A stretch is white space with the run of other characters after it. The tokenizer
never forms a token across its start, so a text's tokens are those of its stretches
in turn. What is worked out for a stretch is remembered for when it comes again.
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable
from functools import lru_cache

import numpy as np
from tokenizers import Tokenizer

from freightline.llm.arrays import SPACE, Hasher, forget

#: Places for remembered stretches are a power of two.
PLACE_BITS = 21


@lru_cache(maxsize=2)
def load_tokenizer(path: str) -> Tokenizer:
    """A tokenizer file whose tokens respect stretches: byte-level BPE, no normalizer, no added prefix space."""
    with open(path, encoding="utf-8") as f:
        spec = json.load(f)
    before = spec["pre_tokenizer"] or {}
    if spec["model"]["type"] != "BPE" or before.get("type") != "ByteLevel" or before["add_prefix_space"] or spec["normalizer"] or any(t["lstrip"] or t["rstrip"] or any(map(str.isspace, t["content"])) for t in spec["added_tokens"]):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
    # Spark runs a task on every core already; more threads in each would only take memory.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


forget.append(load_tokenizer.cache_clear)


class Memory:
    """One number for each stretch, by hash. A stretch may take the place of another, which is then forgotten."""

    def __init__(self):
        self.keys, self.values = np.zeros(1 << PLACE_BITS, np.uint64), np.zeros(1 << PLACE_BITS, np.int64)

    def recall(self, hashes: np.ndarray, learn: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
        """The number of each stretch. ``learn`` gives those of unknown ones, for the places of one example each."""
        place = (hashes >> np.uint64(64 - PLACE_BITS)).astype(np.int64)
        values, new = self.values[place], np.flatnonzero(self.keys[place] != hashes)
        if len(new):
            asked, example, which = np.unique(hashes[new], return_index=True, return_inverse=True)
            learned = learn(new[example])
            values[new] = learned[which]
            place = place[new[example]]
            self.keys[place], self.values[place] = asked, learned
            wrong = self.keys[place] != asked  # two new stretches for one place
            self.values[place[~wrong]] = learned[~wrong]
        return values


def stretches(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Where the stretches of all texts begin and end, their hashes, and the index of each text's first one."""
    begins = np.zeros(len(data) + 1, bool)
    np.logical_and(SPACE[data[1:]], data[:-1] > 0x20, out=begins[1:-1])
    # Texts aren't split after other white space, which outside ASCII ends in a byte from 0x80 on.
    wide = np.flatnonzero(begins[1:-1] & (data[:-1] >= 0x80)) + 1
    if len(wide):
        last, two, three = data[wide - 1], data[wide - 2], data[np.maximum(wide - 3, 0)]
        blank = (two == 0xC2) & ((last == 0x85) | (last == 0xA0)) | (three >= 0xE1) & (three <= 0xE3)
        begins[wide[blank]] = False
    begins[offsets[:-1]] = True
    start = np.flatnonzero(begins[:-1])
    end = np.append(start[1:], len(data))[: len(start)]
    return start, end, Hasher(data).spans(start, end), np.searchsorted(start, offsets)
