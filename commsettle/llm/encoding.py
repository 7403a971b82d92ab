"""Token ids of many texts, each distinct piece encoded once per worker.

A tokenizer file first splits a text by a pattern, then merges bytes within
each piece. So the ids of a text are those of its pieces one after the other,
and a worker keeps the ids of the pieces it has met. Texts in Latin letters are
split here by the file's own pattern. In other texts, the safe places to cut
are those before a lone space, and the library encodes what lies between. A
text that spells out an added token, such as an end mark, is encoded whole, so
it gets that token's id as from the library. The tests hold the ids against
those of whole texts.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Sequence

import numpy as np

#: A place before a single space that stands between two other characters.
_CUT = re.compile(r"(?<=\S)(?= \S)")
#: Set between words that are encoded as one text; a word that contains it is encoded alone.
_BETWEEN = "\x01"
_TOGETHER = 256
#: Characters outside ASCII, Latin letters and common punctuation. Without them, normal form C changes nothing.
_NOT_LATIN = re.compile("[^\\x00-\\x1b\\x20-\\u024f\\u2010-\\u2027]")
#: The classes that split patterns use, within those characters.
_LATIN_CLASSES = {r"\p{L}": "A-Za-z\xaa\xb5\xba\xc0-\xd6\xd8-\xf6\xf8-\u024f", r"\p{N}": "0-9\xb2\xb3\xb9\xbc-\xbe"}
#: How byte-level tokenizers split a text unless their file says otherwise.
_BYTE_LEVEL_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?[\p{L}]+| ?[\p{N}]+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
_LOWER = [{"type": "NFC"}, {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}, {"type": "Lowercase"}]
_encoders: dict[tuple[str, int], PieceEncoder] = {}


def _byte_letters() -> dict[int, str]:
    """The visible character by which byte-level vocabularies write each byte."""
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = [b for b in range(256) if b not in visible]
    return {b: chr(b) for b in visible} | {b: chr(256 + i) for i, b in enumerate(hidden)}


_BYTE_LETTERS = _byte_letters()


def latin_split(spec: dict) -> tuple[re.Pattern, bool] | None:
    """How a tokenizer splits Latin text, and whether it lower-cases it before; None if unknown."""
    split, normal = spec["pre_tokenizer"] or {}, spec["normalizer"]
    if split.get("type") == "ByteLevel" and split["use_regex"] and not split["add_prefix_space"] and normal is None:
        pattern, lower = _BYTE_LEVEL_SPLIT, False
    elif [p["type"] for p in split.get("pretokenizers", [])] == ["Split", "ByteLevel"] and (normal or {}).get("normalizers") == _LOWER:
        first, second = split["pretokenizers"]
        # Only what the pattern finds becomes a piece, so white space is left out.
        if (first["behavior"], first["invert"]) != ("Removed", True) or second["use_regex"] or second["add_prefix_space"]:
            return None
        pattern, lower = first["pattern"]["Regex"], True
    else:
        return None
    for name, characters in _LATIN_CLASSES.items():
        pattern = pattern.replace(name, characters)
    return re.compile(pattern), lower


class PieceEncoder:
    """Encodes texts with a tokenizer file; at most `limit` pieces and as many words are remembered."""

    def __init__(self, path: str, limit: int = 500_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.dtype = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self.limit = limit
        spec = json.loads(self.tokenizer.to_str())
        self.latin = latin_split(spec)
        # Where a token is looked for in the normalised text, any text may have it.
        self.added = {"" if t["normalized"] and spec["normalizer"] else t["content"] for t in spec["added_tokens"]}
        self.pieces: dict[str, bytes] = {}
        self.words: dict[str, bytes | None] = {}
        self.between = self.tokenizer.encode(f" {_BETWEEN}", add_special_tokens=False).ids

    def _encode_words(self, words: Sequence[str]) -> list[bytes]:
        """Ids of " word" for each word; encoding many as one text saves most of the calls' cost."""
        out: list[bytes] = []
        groups = [words[i : i + _TOGETHER] for i in range(0, len(words), _TOGETHER)]
        texts = ["".join([f" {w} {_BETWEEN}" for w in group]) for group in groups]
        size, mark = self.dtype.itemsize, len(self.between)
        for group, found in zip(groups, self.tokenizer.encode_batch_fast(texts, add_special_tokens=False), strict=True):
            ids = np.array(found.ids, self.dtype)
            ends = np.flatnonzero(ids == self.between[-1]) + 1
            if len(ends) != len(group):
                out += self._encode([" " + w for w in group])
                continue
            packed, start = ids.tobytes(), 0
            for end in (ends * size).tolist():
                out.append(packed[start : end - mark * size])
                start = end
        return out

    def _encode(self, pieces: Sequence[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(pieces, add_special_tokens=False)
        return [np.array(x.ids, self.dtype).tobytes() for x in found]

    def encode(self, texts: Sequence[str]) -> list[bytes]:
        """Ids of each text, packed as little-endian integers of `dtype`."""
        marked = [i for i, t in enumerate(texts) if any(a in t for a in self.added)]
        found = dict(zip(marked, self._encode([texts[i] for i in marked]), strict=True))
        others = [i for i, t in enumerate(texts) if i not in found and (self.latin is None or _NOT_LATIN.search(t))]
        found |= zip(others, self._encode_by_words([texts[i] for i in others]), strict=True)
        return [found[i] if i in found else self._encode_latin(t) for i, t in enumerate(texts)]

    def _encode_latin(self, text: str) -> bytes:
        pattern, lower = self.latin
        split = pattern.findall(text.lower() if lower else text)
        known = self.pieces
        try:
            return b"".join([known[p] for p in split])
        except KeyError:
            new = set(split).difference(known)
        if len(known) + len(new) > self.limit:
            known.clear()
            new = set(split)
        merge, size = self.tokenizer.model.tokenize, self.dtype.itemsize
        for p in new:
            known[p] = b"".join([t.id.to_bytes(size, "little") for t in merge(p.encode().decode("latin-1").translate(_BYTE_LETTERS))])
        return b"".join([known[p] for p in split])

    def _encode_by_words(self, texts: Sequence[str]) -> list[bytes]:
        split = [t.split(" ") for t in texts]
        new = list({w for words in split for w in words[1:]}.difference(self.words))
        if len(self.words) + len(new) > self.limit:
            self.words = {}
            new = list({w for words in split for w in words[1:]})
        # A word that is empty or has white space at its edge is not a piece of its own: null.
        whole = [w for w in new if w and not w[0].isspace() and not w[-1].isspace()]
        known = self.words
        known.update(dict.fromkeys(new))
        known.update(zip(whole, self._encode_words(whole), strict=True))
        out = []
        heads = self._encode([words[0] for words in split])
        for text, words, head in zip(texts, split, heads, strict=True):
            tail = [known[w] for w in words[1:]]
            if tail and (None in tail or words[0][-1:].isspace()):
                out.append(b"".join(self._encode(_CUT.split(text))))
            else:
                out.append(head + b"".join(tail))
        return out


def encoder(path: str, limit: int = 500_000) -> PieceEncoder:
    """This worker's encoder for a tokenizer file."""
    key = (path, limit)
    if key not in _encoders:
        _encoders[key] = PieceEncoder(path, limit)
    return _encoders[key]


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """A tokenizer file in `folder`, or else in the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
