"""Fast token ids of Latin words, for lower-casing byte-pair tokenizers that mark word ends.

``tokenizers`` spends far more time around the merges of a short word than on
them.  ``tiktoken`` merges many words in one call, but knows no word ends, so
here an end is a byte of its own that no such word contains.
"""

from __future__ import annotations

import json
import re

import numpy as np

_END, _NEXT = "\x00", "\x01"  # end of a unit that merges stay in, start of the next word
_LATIN = [chr(c) for c in range(256)]
_CLASSES = {  # of the characters up to U+00FF
    r"\p{L}": "".join(c for c in _LATIN if c.isalpha()),
    r"\p{N}": "".join(c for c in _LATIN if c.isnumeric()),
    r"\s": r"\x00-\x20\x7f-\xa0",
}


def _bytes_by_letter() -> dict[str, bytes]:
    """The letters that byte-level vocabularies write for bytes: visible ones stand for themselves, others from U+0100 on."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): bytes([b]) for b in visible} | {chr(256 + i): bytes([b]) for i, b in enumerate(hidden)}


class LatinWords:
    """Ids of words within U+0021 to U+00FF that hold none of the tokenizer's added tokens.

    Words of over 200 letters aren't covered: merging them here could take time that grows with their square.
    """

    def __init__(self, definition: dict):
        import tiktoken

        pattern = definition["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        for name, letters in _CLASSES.items():
            pattern = pattern.replace(name, letters)
        self.units = re.compile(pattern)
        added = "|".join(re.escape(token["content"]) for token in definition["added_tokens"])
        # Neither white space nor control characters, and no added token.
        self.covers = re.compile((f"(?!.*(?:{added}))" if added else "") + "[!-~\xa1-\xff]{1,200}").fullmatch
        letters = _bytes_by_letter()
        ranks = {}
        for token, number in definition["model"]["vocab"].items():
            plain = token.removesuffix("</w>")
            ranks[b"".join(map(letters.__getitem__, plain)) + _END.encode() * (plain != token)] = number
        self.next = ranks[_NEXT.encode()]
        self.merges = tiktoken.Encoding("latin-words", pat_str=f"{_NEXT}|[^{_END}{_NEXT}]+{_END}", mergeable_ranks=ranks,
                                        special_tokens={})

    @classmethod
    def of(cls, definition: str) -> LatinWords | None:
        """None for tokenizers of another kind."""
        parts = json.loads(definition)
        steps = [[step["type"] for step in (parts[name] or {}).get(f"{name.replace('_', '')}s", [])]
                 for name in ("normalizer", "pre_tokenizer")]
        fitting = steps == [["NFC", "Replace", "Lowercase"], ["Split", "ByteLevel"]]
        return cls(parts) if fitting and parts["model"].get("end_of_word_suffix") == "</w>" else None

    def ids(self, words: list[str]) -> list[bytes]:
        """The ids of each word as unsigned 32-bit numbers."""
        marked = self.units.sub(rf"\g<0>{_END}", _NEXT.join([*words, ""]).lower())
        found = np.array(self.merges.encode_ordinary(marked), "<u4")
        last = np.flatnonzero(found == self.next)
        data = np.delete(found, last).tobytes()
        ends = (4 * (last - np.arange(len(last)))).tolist()
        return [data[first:end] for first, end in zip([0, *ends], ends)]
