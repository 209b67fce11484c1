"""Token ids of short pieces of text, as the tokenizers library gives them, but faster.

The library spends most of its time on splitting text.  Most pieces are plain words,
so they are split here by the vocabulary's own pattern, narrowed to the letters that
plain words have; the library's model then merges each part, and recurring parts are
remembered.  Any other piece goes through the library whole.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import groupby

import numpy as np

from adledger.llm.texts import Remembered

LETTERS = "A-Za-zÀ-ÖØ-öø-ÿ"
PLAIN = re.compile(f"[ \n]?[!-~{LETTERS}]+")
PLAIN_TEXT = re.compile(f"[ \t-\r!-~{LETTERS}]*")
ASCII_SPACE = re.compile("[ \t-\r]+")
# How byte-level vocabularies split text when their file names no pattern.
BYTE_LEVEL_SPLIT = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?[\p{L}]+| ?[\p{N}]+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
REMEMBERED_PARTS = 400_000


def _byte_letters() -> dict[int, str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = [b for b in range(256) if b not in shown]
    return {b: chr(b) for b in shown} | {b: chr(256 + i) for i, b in enumerate(hidden)}


class PieceEncoder:
    """Encodes pieces by one vocabulary file of the tokenizers library."""

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.library = Tokenizer.from_file(path)
        self.library.no_truncation()
        self.library.no_padding()
        made = json.loads(self.library.to_str())
        self.special = [t["content"] for t in made["added_tokens"]]
        splitter = made["pre_tokenizer"]
        steps = splitter.get("pretokenizers", [splitter])
        named = [s["pattern"]["Regex"] for s in steps if s["type"] == "Split"]
        split = named[0] if named else BYTE_LEVEL_SPLIT
        split = split.replace(r"\p{L}", LETTERS).replace(r"\p{N}", "0-9")
        self.parts = re.compile(split).findall
        self.lower = '"Lowercase"' in json.dumps(made["normalizer"])
        self.letters = _byte_letters()
        self.known: dict[str, list[int]] = {}
        suffix = made["model"]["end_of_word_suffix"]
        self.merger = self._merger(made["model"]["vocab"], suffix) if suffix else None

    def _merger(self, vocabulary: dict[str, int], suffix: str):
        """Merges whole texts, for vocabularies that mark the last token of each part.

        A line break after each part stands for the mark.  Ids rise in the order of merges,
        and every token of such a vocabulary is what its own text merges to, so merging any
        neighbours that make a token, lowest id first, gives the library's ids.
        """
        import tiktoken

        byte_of = {letter: bytes([byte]) for byte, letter in self.letters.items()}
        ranks = {
            b"".join(map(byte_of.get, token.removesuffix(suffix))) + b"\n" * token.endswith(suffix): number
            for token, number in vocabulary.items()
            if token not in self.special
        }
        return tiktoken.Encoding("parts", pat_str=r"[^\n]*\n", mergeable_ranks=ranks, special_tokens={})

    def _plain(self, text: str, pattern: re.Pattern = PLAIN) -> bool:
        return pattern.fullmatch(text) is not None and not any(s in text for s in self.special)

    def text_ids(self, text: str) -> np.ndarray:
        """The ids of a whole text by a vocabulary with marked last tokens, which drop white space.

        Only words with other than plain letters go through the library.
        """
        if self._plain(text, PLAIN_TEXT):
            parts = self.parts(text.lower() if self.lower else text)
            return self.merger.encode_to_numpy("\n".join([*parts, ""]), disallowed_special=())
        found = []
        for plain, words in groupby(ASCII_SPACE.split(text), self._plain):
            if plain:
                found.append(self.text_ids(" ".join(words)))
            else:
                found += [self.ids(word) for word in words if word]
        return np.concatenate([np.array(ids, "<u4") for ids in [[], *found]])

    def ids(self, piece: str) -> list[int]:
        if not self._plain(piece):
            return self.library.encode(piece, None, False, False).ids
        found: list[int] = []
        for part in self.parts(piece.lower() if self.lower else piece):
            ids = self.known.get(part)
            if ids is None:
                shown = part.encode().decode("latin-1").translate(self.letters)
                ids = [token.id for token in self.library.model.tokenize(shown)]
                if len(self.known) < REMEMBERED_PARTS:
                    self.known[part] = ids
            found += ids
        return found


@lru_cache(maxsize=4)
def encoder(path: str) -> PieceEncoder:
    """The worker's encoder for one vocabulary file."""
    return PieceEncoder(path)


@lru_cache(maxsize=4)
def word_ids(path: str) -> Remembered:
    """Word (UTF-8 bytes) to its token ids as little-endian 32-bit integers, per worker.

    Joining the ids of a text's words gives the ids of the text for vocabularies
    whose tokens never span white space and that drop it.
    """
    ids = encoder(path).ids

    def encode(words: Iterable[bytes]) -> Iterator[bytes]:
        return (np.array(ids(w.decode("utf-8", "replace")), "<u4").tobytes() for w in words)

    return Remembered(encode)
