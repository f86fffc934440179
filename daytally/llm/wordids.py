"""Token ids of texts by looking up their words.

In vocabularies whose tokens never span white space, a text's ids are those of its words in
order. Each worker process remembers the words it has met, so only new words are encoded.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterable, Iterator

import numpy as np
from tokenizers import Tokenizer, pre_tokenizers

#: Words and word parts a worker remembers (about 40 MB); beyond that, it keeps those that are still in use.
#: Parts take longer to encode, and many words share them.
REMEMBERED_WORDS, REMEMBERED_PARTS = 40_000, 180_000
#: Texts are handled together up to about this many characters.
_TOGETHER = 2_000_000

#: Normalisation and splitting of the lower-casing word vocabularies that ``_Parts`` can follow.
_NORMALIZERS = ["NFC", "Replace", "Lowercase"]
_SPLIT = "'s|'t|'re|'ve|'m|'ll|'d|[\\p{L}]+|[\\p{N}]|[^\\s\\p{L}\\p{N}]+"
#: The same split for printable characters up to U+024F, where the superscripts and fractions are
#: the only characters that count as numbers besides the digits.
_LATIN_PARTS = re.compile(r"[^\W\d_²³¹¼½¾]+|'(?:s|t|re|ve|m|ll|d)|[\d²³¹¼½¾]|(?:[^\w\s]|_)+|\n")
_NOT_LATIN = re.compile(r"[^\n\x21-\x7e\xa1-\u024f]|<\|")
#: Stands between words; no id has these bytes.
_GAP = b"\xff\xff\xff\xff"


def byte_letters() -> dict[int, str]:
    """The letter that stands for each byte in byte-level vocabularies."""
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = [b for b in range(256) if b not in shown]
    return {b: chr(b) for b in shown} | {b: chr(256 + i) for i, b in enumerate(hidden)}


class _Parts(dict):
    """Ids of word parts: runs of letters, single digits, runs of other characters."""

    def __init__(self, tokenizer: Tokenizer):
        super().__init__({"\n": _GAP})
        self.model = Tokenizer(tokenizer.model)
        self.model.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
        self.letters = byte_letters() | {32: " "}
        self.last = np.zeros(tokenizer.get_vocab_size() + 1, bool)
        for token, i in tokenizer.get_vocab().items():
            self.last[i] = token.endswith("</w>")

    def words(self, lines: str) -> list[bytes]:
        """Ids of each word; ``lines`` has one a line."""
        parts = _LATIN_PARTS.findall(lines.lower())
        distinct = dict.fromkeys(parts)
        if len(self) > REMEMBERED_PARTS:
            used = {part: self[part] for part in distinct if part in self}
            self.clear()
            self.update(used, **{"\n": _GAP})
        new = [part for part in distinct if part not in self]
        if new:
            spelled = " ".join(new).encode().decode("latin-1").translate(self.letters)
            ids = np.array(self.model.encode_batch_fast([spelled], add_special_tokens=False)[0].ids, "<u4")
            ends = (4 * np.flatnonzero(self.last[ids]) + 4).tolist()
            raw = ids.tobytes()
            self.update(zip(new, map(raw.__getitem__, map(slice, [0, *ends], ends))))
        return b"".join(map(self.__getitem__, parts)).split(_GAP)


class WordIds(dict):
    """Ids of words as little-endian unsigned 32-bit numbers, keyed by the word in UTF-8."""

    _current: tuple[int, WordIds] | None = None

    def __init__(self, tokenizer_json: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        told = json.loads(tokenizer_json)
        normalizers = [n["type"] for n in (told.get("normalizer") or {}).get("normalizers", [])]
        split = ((told.get("pre_tokenizer") or {}).get("pretokenizers") or [{}])[0]
        followed = normalizers == _NORMALIZERS and (split.get("pattern") or {}).get("Regex") == _SPLIT
        self.parts = _Parts(self.tokenizer) if followed else None

    @classmethod
    def of(cls, tokenizer_json: str) -> WordIds:
        """The process's own copy, kept from task to task."""
        key = hash(tokenizer_json)
        if cls._current is None or cls._current[0] != key:
            cls._current = (key, cls(tokenizer_json))
        return cls._current[1]

    def _learn(self, words: set[bytes]) -> None:
        plain, rest = list(words), []
        lines = b"\n".join(plain).decode()
        if self.parts is None:
            plain, rest = [], plain
        elif _NOT_LATIN.search(lines):
            kinds: tuple[list[str], list[str]] = [], []
            for word in lines.split("\n"):
                kinds[_NOT_LATIN.search(word) is not None].append(word)
            lines = "\n".join(kinds[0])
            plain, rest = ([word.encode() for word in kind] for kind in kinds)
        if plain:
            self.update(zip(plain, self.parts.words(lines)))
        coded = self.tokenizer.encode_batch_fast([word.decode() for word in rest], add_special_tokens=False)
        self.update((word, np.array(c.ids, "<u4").tobytes()) for word, c in zip(rest, coded))

    def ids(self, texts: Iterable[str]) -> Iterator[bytes]:
        """Ids of each text, without any special token at its ends."""
        held: list[list[bytes]] = []
        size = 0
        for text in texts:
            held.append(text.encode().split())
            size += len(text)
            if size > _TOGETHER:
                yield from self._coded(held)
                held, size = [], 0
        yield from self._coded(held)

    def _coded(self, split: list[list[bytes]]) -> Iterator[bytes]:
        distinct = set().union(*split)
        new = distinct.difference(self)
        if len(self) > REMEMBERED_WORDS:
            used = {word: self[word] for word in distinct - new}
            self.clear()
            self.update(used)
        if new:
            self._learn(new)
        for words in split:
            yield b"".join(map(self.__getitem__, words))
