"""Longest-match text normalization with a SentencePiece model's character map.

The tokenizers library has a normalizer for these maps, but it replaces a whole grapheme using the
rule for its first character. That drops combining marks and leaves Hangul and kana uncomposed.
"""

import re
import struct
from collections import defaultdict
from collections.abc import Iterable, Iterator

# Bit layout of a unit in the map's double-array trie.
_LABEL = 0xFF
_ENDS_RULE = 1 << 8
_FAR_OFFSET = 1 << 9
_OFFSET_SHIFT = 10
_IS_VALUE = 1 << 31


class CharacterMap:
    """Normalizes text with the rules of a ``compiled`` map, leaving ``protected`` strings unchanged."""

    def __init__(self, compiled: bytes, protected: Iterable[str] = ()):
        self._rules = dict(read_rules(compiled))
        self._protected = {text: text for text in protected}
        rules = self._rules | self._protected
        self._singles = {
            ord(source): target for source, target in rules.items() if len(source) == 1
        }
        self._longest = max(map(len, rules), default=1)
        # A match can only extend over a rule's non-initial characters, so only runs of those need a search.
        continuation_chars = "".join(
            {character for source in rules for character in source[1:]}
        )
        self._runs = re.compile(
            f"(.[{re.escape(continuation_chars)}]+)" if continuation_chars else "(?!)",
            re.DOTALL,
        )

    def __call__(self, text: str) -> str:
        segments = self._runs.split(text)
        segments[::2] = [segment.translate(self._singles) for segment in segments[::2]]
        segments[1::2] = ["".join(self._rewritten(run)) for run in segments[1::2]]
        return "".join(segments)

    def _rewritten(self, run: str) -> Iterator[str]:
        start = 0
        while start < len(run):
            source, target = self._match(run[start : start + self._longest])
            start += len(source)
            yield target

    def _match(self, text: str) -> tuple[str, str]:
        """Return the longest matching prefix and its replacement. Protected strings take precedence over rules."""
        for rules in (self._protected, self._rules):
            for end in range(len(text), 0, -1):
                if text[:end] in rules:
                    return text[:end], rules[text[:end]]
        return text[0], text[0]


def read_rules(compiled: bytes) -> Iterator[tuple[str, str]]:
    """Yield (source, target) pairs from a map serialized as trie size, source trie and null-terminated targets."""
    [trie_size] = struct.unpack_from("<I", compiled)
    units = struct.unpack_from(f"<{trie_size // 4}I", compiled, 4)
    targets = compiled[4 + trie_size :]
    children = defaultdict(list)
    for index, unit in enumerate(units):
        if (label := unit & _LABEL) and not unit & _IS_VALUE:
            children[index ^ label].append((index, bytes([label])))

    stack = [(0, b"")]
    while stack:
        index, source = stack.pop()
        unit = units[index]
        base = index ^ (unit >> _OFFSET_SHIFT << (8 if unit & _FAR_OFFSET else 0))
        if unit & _ENDS_RULE:
            start = units[base] & ~_IS_VALUE
            yield source.decode(), targets[start : targets.index(0, start)].decode()
        stack += [(child, source + label) for child, label in children[base]]
