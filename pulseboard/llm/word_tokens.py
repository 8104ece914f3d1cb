"""Token ids of whole texts by a word-level BPE tokenizer file, at the speed of a dictionary.

White space always ends a token here, so a text's ids are those of its words one
after another, and each distinct word is encoded once per process. Latin words take
a short way: lower-casing, the file's own split pattern and its merges as ranks of a
byte-pair encoder. All other words go through the tokenizer itself.
"""

from __future__ import annotations

import json
from functools import cache

import numpy as np
import regex
import tiktoken
from tokenizers import Tokenizer

#: Words kept at once in a process, about 200 bytes each.
CACHED_WORDS = 600_000
#: Printable characters below the combining marks: composed already, and of one case mapping.
LATIN = regex.compile("[!-~¡-ɏ]+")


def byte_letters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(spare)) for b in range(256)]


class WordEncoder:
    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        pattern = next(x["pattern"]["Regex"] for x in spec["pre_tokenizer"]["pretokenizers"] if x["type"] == "Split")
        self.split = regex.compile(pattern).findall
        vocabulary, end = spec["model"]["vocab"], spec["model"]["end_of_word_suffix"]
        letters = byte_letters()
        byte = {c: bytes([i]) for i, c in enumerate(letters)}

        def spelled(token: str) -> bytes:
            """A space, which no word holds, stands for the end of a word."""
            body = token.removesuffix(end)
            return b"".join(byte[c] for c in body) + b" " * (body != token)

        merges = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        tokens = [*letters, *(c + end for c in letters), *(a.removesuffix(end) + b for a, b in merges)]
        self.ids = np.array([vocabulary[t] for t in tokens], "<u4")
        self.ends = np.array([t.endswith(end) for t in tokens])
        self.ranks = tiktoken.Encoding("words", pat_str="[^ ]+ ", mergeable_ranks={spelled(t): i for i, t in enumerate(tokens)}, special_tokens={})
        self.known: dict[bytes, bytes] = {}

    def learn(self, words: set[bytes]) -> None:
        short, other = [], []
        for word in words:
            text = word.decode()
            (short if LATIN.fullmatch(text) else other).append((word, text))
        pieces, counts = [], []
        for _, text in short:
            found = self.split(text.lower())
            pieces += found
            counts.append(len(found))
        if pieces:
            ranks = np.array(self.ranks.encode_ordinary(" ".join(pieces) + " "))
            ends = np.concatenate([[0], np.flatnonzero(self.ends[ranks]) + 1])
            to = (4 * ends[np.cumsum(counts)]).tolist()
            ids, at = self.ids[ranks].tobytes(), 0
            for (word, _), end in zip(short, to, strict=True):
                self.known[word] = ids[at:end]
                at = end
        for (word, _), found in zip(other, self.tokenizer.encode_batch([t for _, t in other], add_special_tokens=False), strict=True):
            self.known[word] = np.array(found.ids, "<u4").tobytes()

    def encode(self, texts: list[bytes]) -> list[bytes]:
        """The ids of each text as little-endian 32-bit numbers."""
        split = [text.split() for text in texts]
        if len(self.known) > CACHED_WORDS:
            self.known.clear()
        self.learn(set().union(*split) - self.known.keys())
        return [b"".join(map(self.known.__getitem__, words)) for words in split]


@cache
def word_encoder(path: str) -> WordEncoder:
    return WordEncoder(path)
