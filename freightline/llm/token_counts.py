"""Exact token counts of texts and of all their prefixes, by dynamic programming over prefixes.

The tokens of a prefix are those of a shorter prefix and one more token, and only
one last token is possible: the one that the tokenizer leaves apart from the token
before it. So each prefix's count follows from a shorter prefix's count.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from freightline.llm.arrays import Hasher, forget, mix, slices, text_bytes
from freightline.llm.bpe import Memory, load_tokenizer, stretches


#: Bytes of pieces whose tables are made side by side; longer pieces are done one by one.
SIDE_BY_SIDE = 48
#: Remembered pairs of tokens are a power of two.
PAIR_BITS = 21

LETTER, DIGIT, OTHER, BLANK, HARD = range(5)
KIND = np.full(256, HARD, np.uint8)
KIND[0x21:0x7F] = OTHER
KIND[0x30:0x3A] = DIGIT
KIND[[*range(0x41, 0x5B), *range(0x61, 0x7B)]] = LETTER
KIND[[0x20, 0x0A]] = BLANK
KIND[[0x27, 0x3C]] = HARD  # contractions, special strings


def _bytes_of_alphabet() -> dict[str, int]:
    """The byte that each character of byte-level vocabularies stands for."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + k): b for k, b in enumerate(hidden)}


def _blank(character: str) -> bool:
    """White space as the tokenizer sees it, unlike str.isspace without the separators U+001C to U+001F."""
    return character.isspace() and not "\x1c" <= character <= "\x1f"


class PrefixCounter:
    """Counts tokens of prefixes for one tokenizer; remembers the counts of distinct stretches."""

    def __init__(self, path: str):
        self.tokenizer = load_tokenizer(path)
        self.merges = Tokenizer(self.tokenizer.model)
        self.alphabet = _bytes_of_alphabet()
        self.vocabulary = self.tokenizer.get_vocab(with_added_tokens=False)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.memory, self.automaton, self.known_pairs = Memory(), None, {}
        size = max(self.vocabulary.values()) + 1
        self.tokens = [""] * (size + 1)  # the last stands for the start of a piece
        for token, i in self.vocabulary.items():
            if all(c in self.alphabet for c in token):
                self.tokens[i] = token
        spelled = [bytes(map(self.alphabet.get, t)) for t in self.tokens]
        self.longest, ends = max(map(len, spelled)), np.cumsum([len(t) for t in spelled])
        self.hashes = Hasher(np.frombuffer(b"".join(spelled), np.uint8)).spans(np.append(0, ends[:-1]), ends)
        self.hashes[[not t for t in spelled]] = 0
        self.places, left = [], np.flatnonzero(self.hashes)
        while len(left):  # tokens whose place is taken go to a further table
            place = np.full(1 << 20, size, np.int32)
            at = self._place(self.hashes[left], len(self.places))
            place[at] = left
            self.places.append(place)
            left = left[place[at] != left]
        self.pairs, self.apart = np.full(1 << PAIR_BITS, -1, np.int64), np.zeros(1 << PAIR_BITS, bool)

    @staticmethod
    def _place(hashes: np.ndarray, table: int) -> np.ndarray:
        return (hashes >> np.uint64(44 - 9 * table)).astype(np.int64) & 0xFFFFF

    def _token_ids(self, hashes: np.ndarray) -> np.ndarray:
        """Tokens with these hashes, or the number after the last token."""
        none = len(self.tokens) - 1
        found = np.full(len(hashes), none)
        for k, place in enumerate(self.places):
            token = place[self._place(hashes, k)]
            found = np.where(self.hashes[token] == hashes, token, found)
        return found

    def _stay_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Whether the tokenizer leaves each pair of adjacent tokens as it is."""
        pair = left.astype(np.int64) << 32 | right
        place = (mix(pair.astype(np.uint64)) >> np.uint64(64 - PAIR_BITS)).astype(np.int64)
        out, new = self.apart[place], np.flatnonzero(self.pairs[place] != pair)
        if len(new):
            asked, first, which = np.unique(pair[new], return_index=True, return_inverse=True)
            sides = [(a, b) for a, b in zip((asked >> 32).tolist(), (asked & 0xFFFFFFFF).tolist())]
            none = len(self.tokens) - 1
            encoded = self.merges.encode_batch_fast([self.tokens[a] + self.tokens[b] for a, b in sides], add_special_tokens=False)
            answer = np.array([e.ids == ([b] if a == none else [a, b]) for e, (a, b) in zip(encoded, sides)], bool)
            out[new] = answer[which]
            self.pairs[place[new[first]]], self.apart[place[new[first]]] = asked, answer
        return out

    def tables(self, data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Token counts of the prefixes of data[start:end], a row each; entries past an end mean nothing."""
        hasher, none = Hasher(data), len(self.tokens) - 1
        size = end - start
        order = np.argsort(-size, kind="stable")
        start, size = start[order], size[order]
        longest = int(size[0]) if len(size) else 0
        counts, last = np.zeros((len(start), longest + 1), np.int32), np.full((len(start), longest + 1), none, np.int32)
        for stop in range(1, longest + 1):
            open_ = np.arange(np.searchsorted(-size, -stop, side="right"))
            for begin in range(max(0, stop - self.longest), stop):
                token = self._token_ids(hasher.spans(start[open_] + begin, start[open_] + stop))
                maybe = np.flatnonzero(token != none)
                if len(maybe):
                    rows = open_[maybe]
                    right = self._stay_apart(last[rows, begin], token[maybe])
                    rows, token = rows[right], token[maybe][right]
                    counts[rows, stop], last[rows, stop] = counts[rows, begin] + 1, token
                    open_ = np.delete(open_, maybe[right])
                if not len(open_):
                    break
            if len(open_):
                raise ValueError("the vocabulary can't spell this text")
        back = np.empty_like(counts)
        back[order] = counts
        return back

    def piece(self, piece: str) -> list[int]:
        """Token counts of the prefixes of one piece in the tokenizer's byte alphabet: one entry per byte, after a 0."""
        if len(piece) > SIDE_BY_SIDE:
            return self._long_piece(piece)
        data = np.frombuffer(bytes(map(self.alphabet.get, piece)), np.uint8)
        return self.tables(data, np.array([0]), np.array([len(data)]))[0].tolist()

    def _long_piece(self, piece: str) -> list[int]:
        """As ``piece``; an automaton of the vocabulary finds the tokens that end at each byte, so time grows with the length alone."""
        if self.automaton is None:
            self.automaton = ahocorasick.Automaton()
            for i, token in enumerate(self.tokens):
                if token:
                    self.automaton.add_word(token, i)
            self.automaton.make_automaton()
        counts, last = [0] + [-1] * len(piece), [len(self.tokens) - 1] * (len(piece) + 1)
        for at, token in self.automaton.iter(piece):
            stop, begin = at + 1, at + 1 - len(self.tokens[token])
            if counts[stop] < 0 <= counts[begin]:
                pair = last[begin] << 32 | token
                apart = self.known_pairs.get(pair)
                if apart is None:
                    if len(self.known_pairs) >> PAIR_BITS:
                        self.known_pairs.clear()
                    left = self.tokens[last[begin]]
                    found = self.merges.encode(left + self.tokens[token], add_special_tokens=False).ids
                    apart = self.known_pairs[pair] = found == ([last[begin], token] if left else [token])
                if apart:
                    counts[stop], last[stop] = counts[begin] + 1, token
        if min(counts) < 0:
            raise ValueError("the vocabulary can't spell this text")
        return counts

    def _easy(self, data: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Counts of stretches made of one blank at most, letters, digits and signs; and which ones are such."""
        size = end - start
        first = np.concatenate([[0], np.cumsum(size)])
        text = data[np.repeat(start - first[:-1], size) + np.arange(first[-1])]
        kind = np.append(KIND[text], HARD)
        follows = np.append(text, 0)[1:]
        # Letters from U+00C0 to U+017F take two bytes.
        two = np.flatnonzero((text == 0xC3) & (follows != 0x97) & (follows != 0xB7) | (text == 0xC4) | (text == 0xC5))
        kind[two] = kind[two + 1] = LETTER
        kind = kind[:-1]
        starts = np.zeros(len(text), bool)
        starts[first[:-1]] = True
        hard = (kind == HARD) | (kind == BLANK) & ~starts
        easy = (np.add.reduceat(hard, first[:-1], dtype=np.int64) == 0) & (size <= SIDE_BY_SIDE) & (size > 1)
        new = np.append(True, kind[1:] != kind[:-1]) | starts
        after_space = np.flatnonzero(starts & (text == 0x20)) + 1
        new[after_space[after_space < len(text)]] = False
        new[first[:-1]] = True
        at = np.flatnonzero(new)
        owner = np.searchsorted(first, at, side="right") - 1
        keep = easy[owner]
        stop = np.append(at[1:], len(text))
        at, stop, owner = at[keep], stop[keep], owner[keep]
        totals = np.zeros(len(start), np.int64)
        if len(at):
            _, example, which = np.unique(Hasher(text).spans(at, stop), return_index=True, return_inverse=True)
            each = self.tables(text, at[example], stop[example])[np.arange(len(example)), (stop - at)[example]]
            np.add.at(totals, owner, each[which])
        return totals, easy

    def _plain_parts(self, text: str) -> Iterator[str | None]:
        """The text between special strings, and None for each of those."""
        while text:
            at, special = min(((i, s) for s in self.special if (i := text.find(s)) >= 0), default=(len(text), ""))
            if at:
                yield text[:at]
            if special:
                yield None
            text = text[at + len(special) :]

    def count(self, text: str) -> int:
        """Tokens of a text, from the last entry of each piece's table."""
        return sum(1 if part is None else sum(self.piece(p)[-1] for p, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(part)) for part in self._plain_parts(text))

    def prefixes(self, text: str) -> np.ndarray:
        """Token count of text[:k] for k from 0 to the text's length.

        Where the end of a prefix changes how its last characters are cut into pieces
        (white space, contractions, special strings), these are counted anew.
        """
        out, before, at = np.zeros(len(text) + 1, np.int64), 0, 0
        for part in self._plain_parts(text):
            if part is None:
                special = next(s for s in self.special if text.startswith(s, at))
                blank = at
                while blank and _blank(text[blank - 1]):
                    blank -= 1
                for k in range(1, len(special)):
                    out[at + k] = out[blank] + self.count(text[blank : at + k])
                at, before = at + len(special), before + 1
                out[at] = before
                continue
            blank_from, blank_before = 0, before
            for piece, (start, end) in self.tokenizer.pre_tokenizer.pre_tokenize_str(part):
                table, original = self.piece(piece), part[start:end]
                if start and not _blank(part[start - 1]):
                    blank_from, blank_before = start, before
                used = 0
                for k, character in enumerate(original, 1):
                    used += len(character.encode())
                    if all(map(_blank, part[blank_from : start + k])):
                        out[at + start + k] = blank_before + self.count(part[blank_from : start + k])
                    elif original[0] == "'" and k > 1:
                        out[at + start + k] = before + self.count(original[:k])
                    else:
                        out[at + start + k] = before + table[used]
                before += table[-1]
            at += len(part)
        return out

    def totals(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Tokens of each text of a byte array."""
        if not len(data):
            return np.zeros(len(offsets) - 1, np.int64)
        start, end, hashes, first = stretches(data, offsets)

        def learn(rows: np.ndarray) -> np.ndarray:
            counts, easy = self._easy(data, start[rows], end[rows])
            for i in np.flatnonzero(~easy):
                counts[i] = self.count(data[start[rows[i]] : end[rows[i]]].tobytes().decode())
            return counts

        return np.diff(np.concatenate([[0], np.cumsum(self.memory.recall(hashes, learn))])[first])


@lru_cache(maxsize=2)
def counter(path: str) -> PrefixCounter:
    return PrefixCounter(path)


forget.append(counter.cache_clear)


def token_counts(docs: DataFrame, tokenizer_path: str, limit: int = 512) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): doc_id, n_bytes, n_tokens, and over_limit (more than ``limit`` tokens).

    Null and empty texts have no tokens. Rows with null or repeated ids keep a row
    each; other columns are ignored. Special strings inside texts count as one token
    each. The tokenizer file is read on the executors.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            data, offsets = text_bytes(part.column("text"))
            n = counter(tokenizer_path).totals(data, offsets)
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(np.diff(offsets)), pa.array(n), pa.array(n > limit)], ["doc_id", "n_bytes", "n_tokens", "over_limit"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, n_bytes long, n_tokens long, over_limit boolean")


def longest_prefixes(docs: DataFrame, tokenizer_path: str, budget: int) -> DataFrame:
    """Per row: doc_id and the longest prefix of its text that has at most ``budget`` tokens, as ``text``; null stays null."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            cut = [None if t is None else t[: int(np.flatnonzero(counter(tokenizer_path).prefixes(t) <= budget)[-1])] for t in part.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(cut, pa.string())], ["doc_id", "text"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, text string")
