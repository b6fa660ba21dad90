"""Tokenisers run chunk by chunk with a cache, giving exactly the whole text's ids.

Both kinds of tokeniser never join characters across the end of a word, so a
text's ids are those of its words in order. Words repeat, and a word met before
costs one dictionary lookup instead of a run of merges.
"""

from __future__ import annotations

import os
import sys
from collections.abc import Callable
from itertools import islice
from types import ModuleType

import regex

TOKENIZER_DIR = "TOKENIZER_DIR"


def once_per_worker(make: Callable, *args):
    """``make(*args)``, kept for the later tasks of the same Python worker process.

    Task functions travel by value, so their own module's globals start anew in
    each task; a module registered in the process does not.
    """
    kept = sys.modules.setdefault("_sillon_worker", ModuleType("_sillon_worker")).__dict__
    key = (make.__qualname__, *args)
    if key not in kept:
        kept[key] = make(*args)
    return kept[key]


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that the environment variable ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ[TOKENIZER_DIR], name)


class WordCache:
    """Results by word in ``known``, made for all new words of a batch at once.

    A cache over ``limit`` words forgets the later half: common words were met early and stay.
    """

    def __init__(self, make: Callable[[list[str]], list], limit: int = 400_000):
        self.make, self.limit, self.known = make, limit, {}

    def learn(self, texts: list[list[str]]) -> None:
        if len(self.known) > self.limit:
            self.known = dict(islice(self.known.items(), self.limit // 2))
        new = list(set().union(*(set(words).difference(self.known) for words in texts)))
        self.known.update(zip(new, self.make(new)))


def _byte_alphabet() -> dict[str, int]:
    """How byte-level vocabularies write bytes: visible Latin-1 characters as they are, the others from 256 on in order."""
    hidden = [b for b in range(256) if b <= 32 or not chr(b).isprintable()]
    return {chr(b): b for b in range(256) if b not in hidden} | {chr(256 + n): b for n, b in enumerate(hidden)}


class ByteBpe:
    """The ids that a byte-level BPE file of the ``tokenizers`` library gives, as little-endian unsigned 32-bit bytes.

    Its pre-tokeniser starts a token wherever white space follows other
    characters, so texts are cut there and words are encoded once. New words
    are merged by ``tiktoken`` over the file's vocabulary, whose ids are in the
    order of the merges; that takes a fraction of the time. Texts that hold a
    special token's string go to ``tokenizers`` whole.
    """

    CHUNK, SPACES = regex.compile(r"\s*\S+|\s+"), regex.compile(r"\s\s")
    #: The split pattern of byte-level vocabularies.
    PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

    def __init__(self, path: str):
        from tiktoken import Encoding
        from tokenizers import Tokenizer

        self.library = Tokenizer.from_file(path)
        self.special = [t.content for t in self.library.get_added_tokens_decoder().values()]
        pieces = {p: i for p, i in self.library.get_vocab().items() if p not in self.special}
        alphabet = _byte_alphabet()
        ranks = {bytes(map(alphabet.__getitem__, p)): i for p, i in pieces.items()}
        self.merge = Encoding(path, pat_str=self.PATTERN, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
        self.packed = [i.to_bytes(4, "little") for i in range(self.library.get_vocab_size())]
        self.words = WordCache(lambda new: [self._pack(self.merge(self._text(w))) for w in new])

    def _pack(self, ids: list[int]) -> bytes:
        return b"".join(map(self.packed.__getitem__, ids))

    @staticmethod
    def _text(word: str) -> str:
        """What a key of the cache stands for: itself when it starts with a line end or, after one space, as is."""
        return word[1:] if word.startswith(" ") else word if word.startswith("\n") else " " + word

    def _words(self, text: str) -> list[str]:
        if self.SPACES.search(text) or text[0] == " ":
            return [" " + c for c in self.CHUNK.findall(text)]
        # White space stands alone here, so each space or line end starts a chunk.
        words = text.replace("\n", " \n").split(" ")
        words[0] = " " + words[0]
        return words if len(words[0]) > 1 else words[1:]

    def encode(self, texts: list[str | None]) -> list[bytes]:
        whole = {n for n, t in enumerate(texts) if t and any(s in t for s in self.special)}
        chunks = [self._words(t) if t and n not in whole else [] for n, t in enumerate(texts)]
        self.words.learn(chunks)
        known = self.words.known.__getitem__
        return [self._pack(self.library.encode(texts[n], add_special_tokens=False).ids) if n in whole
                else b"".join(map(known, c)) for n, c in enumerate(chunks)]
