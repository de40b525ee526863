"""Token ids of whole texts.

A vocabulary whose ids follow the order of its merges is encoded from these ranks
directly. For others, and for texts with unusual characters, words are looked up:
the tokenizers split a text at white space, and between letters and marks, before
they merge anything, so the ids of a text are the ids of its pieces one after
another. Each Python worker keeps the ids of pieces it
has met, up to a fixed number, and gives the tokenizer only new ones. Pieces met
again stay longer than those seen once.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Callable, Iterable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Characters with Unicode's White_Space property, as the tokenizers' patterns see them.
WHITE = "\\t-\\r\\x20\\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000"
LETTERS = "A-Za-z\\u00c0-\\u00d6\\u00d8-\\u00f6\\u00f8-\\u00ff"
#: ASCII punctuation without the apostrophe, which can begin a contraction.
MARKS = "!-&(-/:-@\\[-`{-~"


def _pieces(before: str) -> str:
    """Runs of plain letters or of plain marks, and whole words where the two rules don't hold."""
    return (f"{before}[{LETTERS}]+(?=[{MARKS}{WHITE}]|\\Z)|{before}[{MARKS}]+(?=[{LETTERS}{WHITE}]|\\Z)"
            f"|{before}[^{WHITE}]+")


#: Pieces without the white space around them, for tokenizers that drop white space.
BARE_PIECE = re.compile(_pieces(""))
#: Pieces with the white space before them, for tokenizers that keep white space.
SPACED_PIECE = re.compile(_pieces(f"[{WHITE}]*") + f"|[{WHITE}]+")
SPACED_WORD = re.compile(f"[{WHITE}]*[^{WHITE}]+|[{WHITE}]+")
#: Pieces that one worker remembers (about 200 bytes each): half of them seen once, half met again.
MAX_PIECES = 400_000


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """The file ``name`` in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def load_tokenizer(path: str):
    """The tokenizer in ``path``, encoding in one thread with truncation and padding off."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


#: Two white-space characters in a row, which a tokenizer that keeps white space may take together.
DOUBLE_SPACE = r"[\t-\r\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]{2}"


class PieceEncoder:
    """Ids of texts, from a function that gives the ids of short pieces.

    A batch of texts is split into words and each distinct word is looked up
    once, piece by piece, so that ``encode`` only sees pieces new to this
    worker.
    """

    def __init__(self, tokenizer, encode: Callable[[list[str]], Iterable[Sequence[int]]], limit: int = MAX_PIECES):
        def ids(text: str) -> list[int]:
            return tokenizer.encode(text, add_special_tokens=False).ids

        self.keeps_space = ids("a  b") != ids("a b")
        self.lowers = ids("A") == ids("a")
        self.n_ids = tokenizer.get_vocab_size()
        self.encode, self.limit = encode, limit
        self.known: dict[str, bytes] = {}
        self.recurring: dict[str, bytes] = {}

    def _ids_of_words(self, words: Sequence[str]) -> list[bytes]:
        known = self.known
        # What a later batch asks for again is kept when the rest is let go.
        self.recurring.update((word, known[word]) for word in words if word in known)
        if len(self.recurring) > self.limit // 2:
            self.recurring.clear()
        if len(known) > self.limit:
            self.known = known = dict(self.recurring)
        new = [word for word in words if word not in known]
        split = (SPACED_PIECE if self.keeps_space else BARE_PIECE).findall
        # A special token is one piece, though it consists of letters and marks.
        pieces = [split(word) if "<|" not in word else [word] for word in new]
        missing = [piece for piece in {piece for each in pieces for piece in each} if piece not in known]
        known.update(zip(missing, (array("I", ids).tobytes() for ids in self.encode(missing))))
        for word, each in zip(new, pieces):
            if each != [word]:
                known[word] = b"".join([known[piece] for piece in each])
        return [known[word] for word in words]

    def _words(self, texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
        """Where each text's words begin among all words, and the words."""
        if not self.keeps_space:
            if self.lowers and not pc.any(pc.match_substring(texts, "<|")).as_py():
                texts = pc.ascii_lower(texts)
            lists = pc.split_pattern(pc.replace_substring(texts, "\n", " "), " ")
            return lists.offsets.to_numpy(), lists.flatten()
        # Splitting before each space or line break; the space itself comes back below.
        lists = pc.split_pattern(pc.replace_substring(texts, "\n", " \n"), " ")
        offsets, words = lists.offsets.to_numpy(), lists.flatten()
        first = np.zeros(len(words), dtype=bool)
        first[offsets[:-1]] = True
        bare = pc.or_(pa.array(first), pc.starts_with(words, "\n"))
        return offsets, pc.if_else(bare, words, pc.binary_join_element_wise(*(pa.scalar(x, words.type) if isinstance(x, str) else x for x in ("", words, " "))))

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts one after another (``uint32``), and where each text's ids begin and end.

        An absent or empty text has no ids.
        """
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        odd = np.zeros(len(texts), dtype=bool)
        if self.keeps_space:
            odd = pc.match_substring_regex(texts, DOUBLE_SPACE).to_numpy(zero_copy_only=False)
        offsets, words = self._words(pc.if_else(pa.array(odd), pa.scalar("", texts.type), texts))
        coded = words.dictionary_encode()
        values = self._ids_of_words(coded.dictionary.to_numpy(zero_copy_only=False))
        lengths = np.array([len(value) // 4 for value in values], dtype=np.int64)
        begins = np.concatenate([[0], np.cumsum(lengths)])[:-1]
        codes = coded.indices.to_numpy()
        n = lengths[codes]
        ends = np.concatenate([[0], np.cumsum(n)])
        ids = np.frombuffer(b"".join(values), dtype="<u4")[np.repeat(begins[codes] - ends[:-1], n) + np.arange(ends[-1])]
        bounds = ends[offsets]
        if not odd.any():
            return ids, bounds
        each = np.split(ids, bounds[1:-1])
        for k in np.flatnonzero(odd):
            text = texts[int(k)].as_py()
            each[k] = np.frombuffer(b"".join(self._ids_of_words(SPACED_WORD.findall(text))), dtype="<u4")
        return np.concatenate(each), np.concatenate([[0], np.cumsum([len(x) for x in each])])


#: How byte-level tokenizers split a text before they merge bytes.
BYTE_LEVEL_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


#: How word-level tokenizers do; white space belongs to no piece, and each piece ends a word.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
WORD_END = "</w>"


def merge_ranks(path: str) -> tuple[bool, dict[bytes, int], dict[str, int]] | None:
    """Ids by byte sequence, and special tokens, of a tokenizer whose ids follow its merges; none for others.

    First comes whether tokens at the end of a word are tokens of their own. In
    the byte sequences a zero byte stands for that end.
    """
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    model, before, normal = spec["model"], spec.get("pre_tokenizer") or {}, spec.get("normalizer")
    word_ends = model.get("end_of_word_suffix") == WORD_END
    if word_ends:
        first = (before.get("pretokenizers") or [{}])[0]
        steps = [step["type"] for step in (normal or {}).get("normalizers", [])]
        known = first.get("pattern") == {"Regex": WORD_PATTERN} and first.get("invert") and steps == ["NFC", "Replace", "Lowercase"]
    else:
        known = before.get("type") == "ByteLevel" and before.get("use_regex") and not before.get("add_prefix_space") and not normal
    merged = [model["vocab"]["".join(pair if isinstance(pair, list) else pair.split(" "))] for pair in model["merges"]]
    if not known or model.get("continuing_subword_prefix") or any(a >= b for a, b in zip(merged, merged[1:])):
        return None
    # Vocabulary files write printable bytes as themselves and the others, in order, as characters from U+0100.
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    byte_of = {chr(b): b for b in printable} | {chr(0x100 + i): b for i, b in enumerate(others)}

    def key(token: str) -> bytes:
        ends = word_ends and token.endswith(WORD_END)
        return bytes(byte_of[c] for c in token.removesuffix(WORD_END if ends else "")) + b"\0" * ends

    special = {token["content"]: token["id"] for token in spec.get("added_tokens", [])}
    return word_ends, {key(token): i for token, i in model["vocab"].items() if token not in special}, special


class RankEncoder:
    """Ids of texts from the ranks of byte sequences; called like ``PieceEncoder``."""

    def __init__(self, path: str, ranks: dict[bytes, int], special: dict[str, int], pattern: str = BYTE_LEVEL_PATTERN):
        import tiktoken

        self.encoding = tiktoken.Encoding(os.path.basename(path), pat_str=pattern, mergeable_ranks=ranks, special_tokens=special)
        self.tokenizer = load_tokenizer(path)
        self.n_ids = self.tokenizer.get_vocab_size()

    def ids(self, text: str) -> np.ndarray:
        try:
            return self.encoding.encode_to_numpy(text, allowed_special="all")
        except ValueError:  # a run of about a million white-space characters, which the split pattern can't take
            return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, dtype=np.uint32)

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        each = [self.ids(text or "") for text in texts.to_pylist()]
        return np.concatenate([np.zeros(0, np.uint32), *each]), np.cumsum([0, *map(len, each)], dtype=np.int64)


_CONTRACTION = re.compile("'(?:[stmd]|re|ve|ll)", re.IGNORECASE | re.ASCII)
_SPACE, _LETTER, _DIGIT, _MARK, _UNSURE = range(5)


def _latin_tables() -> tuple[bytes, bytes]:
    """The kind of each character up to U+00FF, and its small letter; white space becomes the filler ``\\x01``."""
    kinds, small = bytearray([_MARK] * 256), bytearray(range(256))
    for code in range(256):
        c = chr(code)
        if re.match(f"[{WHITE}]", c):
            kinds[code], small[code] = _SPACE, 1
        elif re.match(f"[{LETTERS}]", c):
            kinds[code], small[code] = _LETTER, ord(c.lower())
        elif c.isascii() and c.isdigit():
            kinds[code] = _DIGIT
        elif code < 2 or code > 127:
            # Word ends and fillers have these codes, and the marks above ASCII include letters and digits of other kinds.
            kinds[code] = _UNSURE
    return bytes(kinds), bytes(small)


class WordRankEncoder(RankEncoder):
    """``RankEncoder`` for tokenizers with word ends.

    Texts of plain Latin letters are split by the kinds of their characters;
    others go to a ``PieceEncoder``.
    """

    def __init__(self, path: str, ranks: dict[bytes, int], others: PieceEncoder):
        super().__init__(path, ranks, {}, r"[^\x00]+\x00")
        self.kinds, self.small = _latin_tables()
        self.others = others

    def ids(self, text: str) -> np.ndarray:
        try:
            codes = text.encode("latin-1")
        except UnicodeEncodeError:
            codes = b"\0"
        shown = codes.translate(self.kinds)
        if "<|" in text or bytes([_UNSURE]) in shown:
            return self.others(pa.array([text]))[0]
        kinds = np.frombuffer(shown, dtype=np.uint8)
        ends = kinds == _DIGIT
        ends[:-1] |= kinds[1:] != kinds[:-1]
        ends[-1:] = True
        ends &= kinds != _SPACE
        # A contraction ("'s", "'ll") is a piece of its own where no other mark comes before it.
        for match in _CONTRACTION.finditer(text) if "'" in text else ():
            if match.start() == 0 or kinds[match.start() - 1] != _MARK:
                ends[match.start()], ends[match.end() - 1] = False, True
        marked = np.empty((len(codes), 2), dtype=np.uint8)
        marked[:, 0] = np.frombuffer(codes.translate(self.small), dtype=np.uint8)
        marked[:, 1] = ~ends
        return self.encoding.encode_to_numpy(marked.tobytes().translate(None, b"\x01").decode("latin-1"))


_encoders: dict[str, PieceEncoder | RankEncoder] = {}


def text_encoder(path: str) -> PieceEncoder | RankEncoder:
    """The encoder for the tokenizer in ``path``, without special tokens added.

    A worker keeps it, with the pieces it has met, for all of its tasks.
    """
    if path not in _encoders:
        found = merge_ranks(path)
        if found and not found[0]:
            _encoders[path] = RankEncoder(path, *found[1:])
            return _encoders[path]
        tokenizer = load_tokenizer(path)
        encoder = PieceEncoder(tokenizer, None)
        encoder.encode = _fast_encode(tokenizer, encoder.lowers)
        _encoders[path] = WordRankEncoder(path, found[1], encoder) if found else encoder
    return _encoders[path]


def plain_letters(tokenizer, lowers: bool) -> tuple[Callable[[str], object], dict[int, str]]:
    """What tells a piece that is one run of plain letters, and how the merging model writes its characters.

    The model reads each byte as one printable character; the pre-tokenizer
    knows which.
    """
    letters = [chr(c) for c in range(0x100) if re.match(f"[{LETTERS}]", chr(c))]
    if lowers:
        letters = [c for c in letters if c == c.lower()]
    shown = {ord(c): tokenizer.pre_tokenizer.pre_tokenize_str(c)[0][0] for c in letters}
    if not lowers:
        shown[ord(" ")] = tokenizer.pre_tokenizer.pre_tokenize_str(" a")[0][0][0]
    return re.compile(f"{'' if lowers else ' ?'}[{''.join(letters)}]+").fullmatch, shown


def _fast_encode(tokenizer, lowers: bool) -> Callable[[list[str]], Iterable[list[int]]]:
    """Ids of pieces: a run of plain letters goes to the merging model directly, which is three times as fast."""
    plain, shown = plain_letters(tokenizer, lowers)
    merge = tokenizer.model.tokenize

    def encode(pieces: list[str]) -> Iterable[list[int]]:
        kinds = [plain(piece) for piece in pieces]
        others = [piece for piece, letters in zip(pieces, kinds) if not letters]
        found = iter(tokenizer.encode_batch_fast(others, add_special_tokens=False))
        for piece, letters in zip(pieces, kinds):
            yield [token.id for token in merge(piece.translate(shown))] if letters else next(found).ids

    return encode
