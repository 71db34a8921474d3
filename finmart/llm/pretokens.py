"""Splitting text into the pieces that a byte-level BPE merges within."""

from __future__ import annotations

import json
from dataclasses import dataclass, field

import regex

# The split pattern of byte-level BPE vocabularies; white space is the Unicode property.
SPLIT = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)


def read_tokenizer(path: str) -> dict:
    """The tokenizer file's content, read where the job is planned; its size is that of a vocabulary."""
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    plain = spec.get("normalizer") is None and spec["model"]["type"] == "BPE"
    if not plain or spec["pre_tokenizer"]["type"] != "ByteLevel" or spec["pre_tokenizer"]["add_prefix_space"]:
        raise ValueError(f"{path} is not a plain byte-level BPE")
    return spec


def byte_characters() -> list[str]:
    """The printable character that stands for each byte value in a byte-level vocabulary."""
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b) if b in shown else chr(next(spare)) for b in range(256)]


@dataclass
class Splitter:
    """Splits whole texts; strings of added tokens come out as pieces of their own."""

    added: dict[str, int] = field(default_factory=dict)

    def __post_init__(self) -> None:
        self._pieces = regex.compile(SPLIT).findall
        names = sorted(self.added, key=len, reverse=True)
        self._added = regex.compile("(" + "|".join(map(regex.escape, names)) + ")") if names else None

    def __call__(self, text: str) -> list[str]:
        if self._added is None or not any(name in text for name in self.added):
            return self._pieces(text)
        pieces: list[str] = []
        for part in self._added.split(text):
            pieces += [part] if part in self.added else self._pieces(part)
        return pieces


def added_tokens(spec: dict) -> dict[str, int]:
    """Strings that are one token wherever they stand in a text."""
    return {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
