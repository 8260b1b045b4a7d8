"""Tokenizer encoding with a cache of word pieces.

The tokenizers used here never join characters across the change from
visible text to white space, so a text can be cut in front of every run of
white space and its pieces encoded one by one with the same result.  Words
repeat a lot, so most pieces come from the cache.
"""

from __future__ import annotations

import array
import os
import re
import string

# Characters with the Unicode property White_Space.
_SPACE = "\t-\r \x85\xa0  -     　"
_PIECE = re.compile(f"[{_SPACE}]*[^{_SPACE}]+|[{_SPACE}]+")
_LONGEST_CACHED = 48
# ASCII marks that may end a piece and stay one token run of their own.
_MARKS = string.punctuation
# In texts with these, words can't be folded: marks that join the letter before
# them, and control characters that str.split takes for white space.
_UNFOLDABLE = re.compile("[\x1c-\x1f\u0300-\u036f]")


def tokenizer_path(name: str) -> str:
    """A tokenizer file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _ends_token(letter: str) -> bool:
    """Latin letters that stay one letter in lower case; the dotted capital I becomes two characters."""
    return letter < "\u0250" and letter.isalpha() and letter != "\u0130"


class CachedEncoder:
    """Encodes whole texts to little-endian unsigned 32-bit ids.

    ``cache_pieces`` bounds the cache; a full cache is emptied and refilled.
    The ids are those of the tokenizers library at its defaults: the string of
    a special token inside a text becomes that token.  Texts that hold such a
    string are encoded in one piece.
    """

    _shared: dict[str, "CachedEncoder"] = {}

    def __init__(self, path: str, cache_pieces: int = 1_200_000):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        self._folds = self._ignores_space_and_case()
        self._special = [self._fold(t.content) for t in self._tokenizer.get_added_tokens_decoder().values()]
        self._limit = cache_pieces
        self._cache: dict[str, bytes] = {}

    @classmethod
    def shared(cls, path: str) -> "CachedEncoder":
        """The encoder of this Python worker, whose cache outlives one task."""
        if path not in cls._shared:
            cls._shared[path] = cls(path)
        return cls._shared[path]

    def _ignores_space_and_case(self) -> bool:
        """Whether white space only parts words and letters A to Z count as lower case."""
        space = [c for c in map(chr, range(0x3001)) if re.match(f"[{_SPACE}]", c)]
        spaced = self._encode_pieces(["a", *(f"{c}a{c}" for c in space)])
        upper, lower = (self._encode_pieces(list(letters)) for letters in (string.ascii_uppercase, string.ascii_lowercase))
        return len(set(spaced)) == 1 and upper == lower

    def _fold(self, text: str) -> str:
        """Letters A to Z in lower case, if the tokenizer doesn't tell them apart."""
        return text.encode("utf-8", "surrogatepass").lower().decode("utf-8", "surrogatepass") if self._folds else text

    def _cut(self, text: str, folded: str) -> list[str]:
        """The pieces of a text; without white space and capitals where they make no difference."""
        return folded.split() if self._folds and not _UNFOLDABLE.search(text) else _PIECE.findall(text)

    def _encode_pieces(self, pieces: list[str]) -> list[bytes]:
        found = self._tokenizer.encode_batch_fast(pieces, add_special_tokens=False)
        return [array.array("I", e.ids).tobytes() for e in found]

    def _learn(self, pieces: set[str]) -> dict[str, bytes]:
        """Ids of unseen pieces.  A Latin letter followed by ASCII marks ends a token,
        so a piece with marks at its end is its word plus the marks."""
        marked = {}
        for p in pieces:
            if p[-1] in _MARKS and (word := p.rstrip(_MARKS)) and _ends_token(word[-1]):
                marked[p] = word, p[len(word):]
        cache = self._cache
        parts = pieces.difference(marked).union(*marked.values()) if marked else pieces
        new = [p for p in parts if p not in cache]
        known = dict(zip(new, self._encode_pieces(new)))
        for p, (word, marks) in marked.items():
            known[p] = (known.get(word) or cache.get(word, b"")) + (known.get(marks) or cache.get(marks, b""))
        if len(cache) + len(known) > self._limit:
            cache.clear()
        cache.update((p, ids) for p, ids in known.items() if len(p) <= _LONGEST_CACHED)
        return known

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text; a null text has none."""
        folded = [self._fold(t) if t else "" for t in texts]
        whole = {i for i, t in enumerate(folded) if any(s in t for s in self._special)}
        cut = [self._cut(t, f) if t and i not in whole else [] for i, (t, f) in enumerate(zip(texts, folded))]
        get = self._cache.get
        ids = [list(map(get, pieces)) for pieces in cut]
        open_texts = [i for i, got in enumerate(ids) if None in got]
        missing = {p for i in open_texts for p, got in zip(cut[i], ids[i]) if got is None}
        if missing:
            known = self._learn(missing)
            for i in open_texts:
                ids[i] = [known[p] if got is None else got for p, got in zip(cut[i], ids[i])]
        return [self._encode_pieces([texts[i]])[0] if i in whole else b"".join(got) for i, got in enumerate(ids)]
