"""Token ids of whole texts, from vocabulary files of the ``tokenizers`` library.

The vocabularies are byte-pair encodings, which ``tiktoken`` applies several
times faster than ``tokenizers`` does and with the same ids. A vocabulary that
marks the ends of words gets the mark as a zero byte after each word. Texts
that hold the name of an added token, or that such a mark or a language's own
case rules could confuse, go through ``tokenizers`` itself.
"""

from __future__ import annotations

import json
import os
import re
import unicodedata

import numpy as np

END_ID = 1
MARK = "\0"
#: Letters of distinct words whose ids are remembered.
KEPT_LETTERS = 2_000_000
#: How the vocabularies split a text before they merge bytes.
SPACED_PIECES = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
WORD_PIECES = r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\p{White_Space}\p{L}\p{N}]+"
ASCII_WORD_PIECES = r"'s|'t|'re|'ve|'m|'ll|'d|[a-z]+|[0-9]|[^ \t-\ra-z0-9]+"
UNUSUAL = re.compile("[\0Σİ]")
RARE = re.compile("[^\0-\uffff]")


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _byte_names() -> dict[int, int]:
    """The printable character that stands for each byte in a vocabulary file, as ``str.translate`` takes it."""
    plain = [b for b in range(256) if chr(b).isprintable() and b not in (0x20, 0xA0, 0xAD)]
    others = [b for b in range(256) if b not in plain]
    return {b: b for b in plain} | {256 + k: b for k, b in enumerate(others)}


def common_word_pieces() -> re.Pattern:
    """``WORD_PIECES`` for characters up to U+FFFF, which ``re`` looks up in a table and so finds faster."""
    import regex

    characters, pattern = "".join(map(chr, range(0x10000))), WORD_PIECES
    for name in ("L", "N", "White_Space"):
        runs = regex.findall(rf"\p{{{name}}}+", characters)
        members = "".join(f"{re.escape(run[0])}-{re.escape(run[-1])}" for run in runs)
        pattern = pattern.replace(rf"|\p{{{name}}}", f"|[{members}]").replace(rf"\p{{{name}}}", members)
    return re.compile(pattern)


class TextEncoder:
    """Encodes whole texts as ``tokenizers`` does without adding special tokens; their names in a text get their ids."""

    def __init__(self, path: str):
        import regex
        import tiktoken

        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        self.path, self.tokenizer = path, None
        suffix, names = spec["model"].get("end_of_word_suffix") or "", _byte_names()
        special = {t["content"] for t in spec["added_tokens"]}
        # names are looked for in any case, since a vocabulary may lower it first
        self.named = re.compile("|".join(map(re.escape, sorted(special))) or r"(?!)", re.IGNORECASE)
        ranks = {}
        for token, i in spec["model"]["vocab"].items():
            if token not in special:
                ends = bool(suffix) and token.endswith(suffix)
                own = token[:-len(suffix)] if ends else token
                ranks[own.translate(names).encode("latin-1") + MARK.encode() * ends] = i
        size = 1 + max([*spec["model"]["vocab"].values(), *(t["id"] for t in spec["added_tokens"])])
        self.marks_words = bool(suffix)
        self.dtype = np.dtype("<u2" if size <= 65536 else "<u4")
        self.pieces, self.ascii_pieces = regex.compile(WORD_PIECES), re.compile(ASCII_WORD_PIECES)
        self.common_pieces = common_word_pieces() if suffix else None
        self.merger = tiktoken.Encoding("file", pat_str=r"[^\x00]+\x00" if suffix else SPACED_PIECES,
                                        mergeable_ranks=ranks, special_tokens={})
        self.word_ids: dict[str, bytes] = {}
        self.letters = 0
        self.closes = np.zeros(size, bool)
        self.closes[[i for token, i in ranks.items() if suffix and token.endswith(MARK.encode())]] = True

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        """One id array per text; null counts as empty."""
        return [np.asarray(self._ids(t) if t else [], self.dtype) for t in texts]

    def _ids(self, text: str) -> list[int] | np.ndarray:
        if self.named.search(text) or self.marks_words and UNUSUAL.search(text):
            return self._ids_by_library(text)
        if not self.marks_words:
            return self.merger.encode_ordinary(text)
        if text.isascii():
            words = self.ascii_pieces.findall(text.lower())
        else:
            text = unicodedata.normalize("NFC", text).lower()
            words = (self.pieces if RARE.search(text) else self.common_pieces).findall(text)
        return self._ids_of_words(words)

    def _ids_by_library(self, text: str) -> list[int]:
        """Ids from ``tokenizers``, whose vocabulary is loaded when the first text needs it."""
        if self.tokenizer is None:
            from tokenizers import Tokenizer

            self.tokenizer = Tokenizer.from_file(self.path)
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def _ids_of_words(self, words: list[str]) -> np.ndarray:
        """Ids of the words in a row; only words not met lately are encoded, all at once."""
        if self.letters > KEPT_LETTERS:
            self.word_ids, self.letters = {}, 0
        new = list(set(words).difference(self.word_ids))
        if new:
            text = MARK.join(new) + MARK
            ids = np.array(self.merger.encode_ordinary(text), self.dtype)
            ends = ((np.flatnonzero(self.closes[ids]) + 1) * ids.itemsize).tolist()
            packed = ids.tobytes()
            self.word_ids.update(zip(new, [packed[i:j] for i, j in zip([0, *ends], ends)], strict=True))
            self.letters += len(text)
        return np.frombuffer(b"".join(map(self.word_ids.__getitem__, words)), self.dtype)


def text_slices(batches, column: str, max_bytes: int = 2_000_000):
    """Arrow batches cut so that each holds few bytes of text, however long single texts are."""
    import pyarrow.compute as pc

    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False).astype(np.int64)
        group = (np.cumsum(sizes) - sizes) // max_bytes
        cuts = np.flatnonzero(np.diff(group, prepend=-1)).tolist() + [batch.num_rows]
        for a, b in zip(cuts, cuts[1:]):
            yield batch.slice(a, b - a)
