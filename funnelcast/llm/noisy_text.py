"""Reading disguised words: a lattice of what each character may stand for, and a character language model.

Writers hide words from filters by putting digits and marks in place of letters
(``1d10t``), by spreading letters (``i d i o t``, ``i.d.i.o.t``) and by repeating
them (``idiooot``). Each of these can be undone in several ways. The ways form a
lattice; the Viterbi path through it is the reading that the language model, after
the cost of each change, finds likeliest. A token that can be read in one way only
is left as it is.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Symbols of the language model: 0 for all that isn't a letter, a to z, the small letters from U+00DF to U+00FF, and one for all others.
OTHER = 63
_LETTERS = "abcdefghijklmnopqrstuvwxyz" + "".join(chr(c) for c in range(0xDF, 0x100) if c != 0xF7)
#: Letters that digits and marks stand for.
STANDS_FOR = {"0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g",
              "@": "a", "$": "s", "!": "i", "|": "il", "€": "e"}
#: Costs, in natural logarithms: a character read as a letter it resembles, a separator or repetition left out, and
#: another character that stays what it is between letters.
LIKENESS, LEFT_OUT, KEPT = 1.0, 0.5, 5.0
SEPARATORS = " ._*-"

_LEET = re.escape("".join(STANDS_FOR))
_LETTER = r"[^\W\d_]"
#: One-character tokens in a row, as in spread words.
SPREAD = re.compile(rf"(?<!\S)(?:{_LETTER}|[{_LEET}])(?: (?:{_LETTER}|[{_LEET}])){{2,}}(?!\S)")
_DOTTED = re.compile(rf"(?:{_LETTER}|[{_LEET}])(?:([._*-])(?:{_LETTER}|[{_LEET}]))(?:\1(?:{_LETTER}|[{_LEET}]))+")
_MIXED = re.compile(rf"{_LETTER}[{_LEET}]|[{_LEET}]{_LETTER}")
_TRIPLE = re.compile(rf"({_LETTER})\1\1")
_WORDS = re.compile(rf"{_LETTER}+")
_RUNS = re.compile(r"(.)\1*", re.DOTALL)
#: Marks at the end of a token close a sentence or a bracket; marks that look like letters stay if single.
_TAIL = re.compile(r"(?:[^\w@$|€]|([@$|€])(?=\1)|(?<=([@$|€]))\2)+$")


def _symbol_table() -> np.ndarray:
    table = np.zeros(0x10000, dtype=np.uint8)
    for code in range(0x10000):
        letter = chr(code).lower()
        if letter.isalpha():
            table[code] = _LETTERS.find(letter) + 1 or OTHER
    return table


SYMBOLS = _symbol_table()


def count_characters(docs: DataFrame) -> np.ndarray:
    """How often each three symbols follow one another in all texts of ``docs``."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << 18, dtype=np.int64)
        for batch in batches:
            for at in range(0, len(batch), 200):
                texts = "\n\n".join(text or "" for text in batch["text"].slice(at, 200).to_pylist())
                codes = np.frombuffer(f"\n\n{texts}\n\n".encode("utf-32-le", "replace"), dtype="<u4")
                symbols = SYMBOLS[np.minimum(codes, 0xFFFF)].astype(np.int32)
                counts += np.bincount(symbols[:-2] << 12 | symbols[1:-1] << 6 | symbols[2:], minlength=1 << 18)
        found = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(counts[found])], ["code", "n"])

    counts = np.zeros(1 << 18, dtype=np.int64)
    # At most one row for each three symbols reaches the driver.
    for row in docs.select("text").mapInArrow(counted, "code long, n long").groupBy("code").agg(F.sum("n").alias("n")).collect():
        counts[row.code] = row.n
    return counts


def character_costs(counts: np.ndarray) -> np.ndarray:
    """Negative logarithm of each symbol's chance after two others, smoothed by shorter contexts."""
    three = counts.reshape(64, 64, 64).astype(float)
    two = three.sum(axis=0)
    one = two.sum(axis=0)
    chance = (one + 1) / (one.sum() + 64)
    chance = (two + 5 * chance) / (two.sum(axis=1, keepdims=True) + 5)
    chance = (three + 5 * chance) / (three.sum(axis=2, keepdims=True) + 5)
    return -np.log(chance).astype(np.float32).ravel()


class Reader:
    """Finds the likeliest reading of disguised tokens."""

    def __init__(self, costs: np.ndarray):
        self.costs = costs.tolist()

    def read(self, token: str) -> str:
        """The likeliest reading of a lower-case token; a space stands for what isn't a letter."""
        costs = self.costs
        # By the last two symbols: the cost so far, and the reading as a chain of letters.
        states: dict[int, tuple[float, tuple | None]] = {0: (0.0, None)}
        for match in _RUNS.finditer(token):
            char, n = match[1], len(match[0])
            if char.isalpha():
                options = [(char * n, 0.0)] if n < 3 else [(char, LEFT_OUT), (char * 2, LEFT_OUT)]
            else:
                options = [(letter * k, LIKENESS * k + LEFT_OUT * (k < n)) for letter in STANDS_FOR.get(char, "")
                           for k in range(1, min(n, 2) + 1)]
                options.append((" ", 0.0 if char in SEPARATORS else KEPT))
                if char in SEPARATORS:
                    options.append(("", LEFT_OUT * n))
            after: dict[int, tuple[float, tuple | None]] = {}
            for state, (cost, chain) in states.items():
                for text, extra in options:
                    at, total, links = state, cost + extra, chain
                    for c in text:
                        code = at << 6 | int(SYMBOLS[min(ord(c), 0xFFFF)])
                        total += costs[code]
                        at, links = code & 0xFFF, (links, c)
                    if at not in after or total < after[at][0]:
                        after[at] = total, links
            states = after
        chain = min((cost + costs[state << 6], i, links) for i, (state, (cost, links)) in enumerate(states.items()))[2]
        letters = []
        while chain:
            chain, letter = chain
            letters.append(letter)
        return "".join(reversed(letters))

    def words_of(self, token: str) -> list[str]:
        """The words of a lower-case token without white space, read anew where it looks disguised."""
        if token.isalpha() and not _TRIPLE.search(token):
            return [token]
        if _DOTTED.fullmatch(token) or _TRIPLE.search(token) or _MIXED.search(_TAIL.sub("", token)):
            token = self.read(_TAIL.sub("", token))
        return _WORDS.findall(token)

    def restored(self, text: str) -> str:
        """A whole text in lower case with disguised words read anew."""
        text = SPREAD.sub(lambda match: self.read(match[0]), text.lower())
        return " ".join(word for token in text.split() for word in self.words_of(token))
