"""Token ids of whole texts from a word-level tokenizer file, with frequent words encoded once.

Works for tokenizers whose tokens never span white space: a text's ids are
then the ids of its words, in order.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable
from functools import lru_cache
from itertools import groupby
from struct import pack
from unicodedata import category

import regex

#: Words remembered by one Python worker before those not asked for lately are dropped.
REMEMBERED = 200_000
#: Texts whose normal form is their lower case: printable ASCII and Latin letters.
PLAIN = re.compile("[ -~À-ɏ]*").fullmatch
#: The characters of lower-cased plain texts.
LOWERED = sorted({c for point in (*range(0x20, 0x7F), *range(0xC0, 0x250)) for c in chr(point).lower()})


class _Known(dict):
    """Packed ids by word; a missing word is worked out when it is first asked for.

    Words come in two halves. When the newer half is full it becomes the older
    one, from which words that are asked for again return.
    """

    def __init__(self, learn: Callable[[str], bytes], most: int):
        self._learn, self._half = learn, most // 2
        self._older: dict[str, bytes] = {}

    def __missing__(self, word: str) -> bytes:
        ids = self._older.get(word)
        if ids is None:
            ids = self._learn(word)
        if len(self) >= self._half:
            self._older = dict(self)
            self.clear()
        self[word] = ids
        return ids


def _is_plain(text: str) -> bool:
    return PLAIN(text) is not None and "<|" not in text


def _plain_pattern(pattern: str) -> Callable[[str], list[str]]:
    r"""``findall`` of a pattern for lower-cased plain texts.

    With ``\p{L}`` and ``\p{N}`` spelled out, Python's own ``re`` can search,
    in less than half the time that ``regex`` takes.
    """
    members = {rf"\p{{{kind}}}": "".join(c for c in LOWERED if category(c)[0] == kind) for kind in "LN"}

    def spell_out(found: re.Match) -> str:
        for name, characters in members.items():
            if found[0] == name:
                return f"[{characters}]"
        return re.sub(r"\\p\{[LN]\}", lambda name: members[name[0]], found[0])

    try:
        return re.compile(re.sub(r"\[(?:\\.|[^\]\\])*\]|\\p\{[LN]\}", spell_out, pattern)).findall
    except re.error:
        return regex.compile(pattern).findall


class WordTokenizer:
    """Encodes texts to little-endian 32-bit ids with a ``tokenizers`` JSON definition.

    The definition has to lower-case, to split with one pattern and to map
    bytes to characters; other definitions are refused.
    """

    def __init__(self, definition: str):
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel

        self._tokenizer = Tokenizer.from_str(definition)
        self._segment = self._tokenizer.model.tokenize
        to_characters = ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
        self._characters = {ord(c): to_characters(c)[0][0] for c in LOWERED}
        rules = json.loads(definition)
        normal = [step["type"] for step in rules["normalizer"]["normalizers"]]
        split, *rest = rules["pre_tokenizer"]["pretokenizers"]
        if normal != ["NFC", "Replace", "Lowercase"] or split["type"] != "Split" or [s["type"] for s in rest] != ["ByteLevel"]:
            raise ValueError("the tokenizer does not lower-case and split words by one pattern")
        self._split = _plain_pattern(split["pattern"]["Regex"])
        self._parts = _Known(self._part, REMEMBERED)
        self._others = _Known(self._other, REMEMBERED // 10)

    def _part(self, part: str) -> bytes:
        ids = [token.id for token in self._segment(part if part.isascii() else part.translate(self._characters))]
        return pack(f"<{len(ids)}I", *ids)

    def _other(self, word: str) -> bytes:
        ids = self._tokenizer.encode(word, add_special_tokens=False).ids
        return pack(f"<{len(ids)}I", *ids)

    def _plain(self, text: str) -> bytes:
        return b"".join(map(self._parts.__getitem__, self._split(text.lower())))

    def encode(self, text: str) -> bytes:
        """The packed ids of a text."""
        text = text.replace("\n", " ")
        if _is_plain(text):
            return self._plain(text)
        return b"".join(
            self._plain(" ".join(words)) if plain else b"".join(map(self._others.__getitem__, words))
            for plain, words in groupby(text.split(" "), _is_plain)
        )


@lru_cache(maxsize=1)
def shared_tokenizer(definition: str) -> WordTokenizer:
    """One tokenizer for all tasks of a Python worker, so that learned words are kept."""
    return WordTokenizer(definition)
