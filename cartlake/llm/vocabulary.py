"""A byte-level BPE tokenizer file, as the arrays and the splitting rules that tasks work with."""

from __future__ import annotations

import json
import re
import unicodedata
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from tokenizers import Tokenizer

from cartlake.functions.text import WHITESPACE

NO_MERGE = -1

# The pattern that a byte-level pre-tokenizer applies unless its file gives another.
_BYTE_LEVEL_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
_IRREGULAR_WHITESPACE_PATTERN = re.compile(f"[{WHITESPACE}](?:[{WHITESPACE}]+|(?<! ))")
_NON_LATIN_PATTERN = re.compile("[^\x00-ſ]")


def _build_byte_alphabet() -> list[str]:
    """The character that spells each byte in tokens: itself if it is visible, else the next free one from 256."""
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    free = iter(range(256, 512))
    return [chr(byte if byte in visible else next(free)) for byte in range(256)]


_BYTE_TO_CHAR = _build_byte_alphabet()
_CHAR_TO_BYTE = {character: byte for byte, character in enumerate(_BYTE_TO_CHAR)}


def _token_to_bytes(token: str) -> bytes:
    return bytes(map(_CHAR_TO_BYTE.__getitem__, token))


def _is_unicode_version_sensitive(character: str) -> bool:
    """Whether Unicode versions may disagree on a character's class, case or composition."""
    then = unicodedata.ucd_3_2_0.category(character)
    now = unicodedata.category(character)
    return now == "Cn" or (then != now and now[0] not in "PS")


def _get_steps(part: Mapping | None, members: str) -> list[Mapping]:
    return (
        [] if part is None else part[members] if part["type"] == "Sequence" else [part]
    )


def _build_normalizer(step: Mapping) -> Callable[[str], str]:
    match step:
        case {"type": "NFC" | "NFD" | "NFKC" | "NFKD" as form}:
            return partial(unicodedata.normalize, form)
        case {"type": "Lowercase"}:
            # Tokenizers fold each character alone, so a capital sigma never becomes the word-final form.
            return lambda text: text.replace("Σ", "σ").lower()
        case {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}:
            return partial(_IRREGULAR_WHITESPACE_PATTERN.sub, " ")
        case {"type": "Replace", "pattern": {"Regex": pattern}, "content": content}:
            return partial(regex.sub, pattern, content.replace("\\", r"\\"))
    raise ValueError(f"unsupported normalizer: {step}")


def _get_word_pattern(steps: Sequence[Mapping]) -> str:
    match steps:
        case [{"type": "ByteLevel", "add_prefix_space": False} as step] if step.get(
            "use_regex", True
        ):
            return _BYTE_LEVEL_PATTERN
        case [
            {
                "type": "Split",
                "pattern": {"Regex": pattern},
                "behavior": "Removed",
                "invert": True,
            },
            {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
        ]:
            return pattern
    raise ValueError(f"unsupported pre-tokenizer: {steps}")


class PreTokenizer:
    """Normalizes a text and cuts it into the words within which tokens are merged."""

    def __init__(self, file: Mapping) -> None:
        if any(
            token[flag]
            for token in file["added_tokens"]
            for flag in ("single_word", "lstrip", "rstrip")
        ):
            raise ValueError(
                "added tokens that depend on their surroundings are not supported"
            )
        self._normalizers = [
            _build_normalizer(step)
            for step in _get_steps(file["normalizer"], "normalizers")
        ]
        if self._normalizers and any(
            token["normalized"] for token in file["added_tokens"]
        ):
            raise ValueError(
                "added tokens that are matched after normalizing are not supported"
            )
        self._word = regex.compile(
            _get_word_pattern(_get_steps(file["pre_tokenizer"], "pretokenizers"))
        )
        self._added = {token["content"]: token["id"] for token in file["added_tokens"]}
        longest_first = sorted(self._added, key=len, reverse=True)
        self._added_token = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        rules_only = {
            **file,
            "added_tokens": [],
            "model": {"type": "BPE", "vocab": {}, "merges": []},
        }
        self._own_rules = Tokenizer.from_str(json.dumps(rules_only))

    def split(self, text: str) -> list[str | int]:
        """The words of a text. Added tokens such as `<|endoftext|>` are given by their ids."""
        words = []
        for at, part in enumerate(self._added_token.split(text)):
            words += [self._added[part]] if at % 2 else self._words(part)
        return words

    def _words(self, text: str) -> list[str]:
        if not text.isascii() and any(
            map(_is_unicode_version_sensitive, set(_NON_LATIN_PATTERN.findall(text)))
        ):
            # Python's Unicode tables may differ here from those of the file's own library, which is much slower.
            if self._own_rules.normalizer:
                text = self._own_rules.normalizer.normalize_str(text)
            return [
                _token_to_bytes(word).decode()
                for word, _ in self._own_rules.pre_tokenizer.pre_tokenize_str(text)
            ]
        for normalize in self._normalizers:
            text = normalize(text)
        return self._word.findall(text)


@dataclass(frozen=True)
class Vocabulary:
    """Tokens and merges. `merges` has the left, right and merged id of each rank; `pairs` is sorted for lookups."""

    splitter: PreTokenizer
    byte_ids: np.ndarray
    last_byte_ids: np.ndarray
    merges: np.ndarray
    pairs: np.ndarray
    pair_ranks: np.ndarray
    spellings: pa.Array
    separator: bytes

    @classmethod
    def from_file(cls, path: str | Path) -> Vocabulary:
        """Read a file of the `tokenizers` library on the submitting machine. Unsupported options raise ValueError."""
        file = json.loads(Path(path).read_text(encoding="utf-8"))
        model = file["model"]
        decoder = (file["decoder"] or {}).get("type")
        options = ("dropout", "continuing_subword_prefix", "ignore_merges")
        if (
            model["type"] != "BPE"
            or any(map(model.get, options))
            or decoder not in (None, "ByteLevel")
        ):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")

        ids = model["vocab"]
        suffix = model.get("end_of_word_suffix") or ""
        parts = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        merges = np.fromiter(
            ((ids[left], ids[right], ids[left + right]) for left, right in parts),
            (np.int32, 3),
        )
        made_at = np.full(max(ids.values()) + 1, -1)
        np.maximum.at(made_at, merges[:, 2], np.arange(len(merges)))
        if (made_at[merges[:, :2]] >= np.arange(len(merges))[:, None]).any():
            raise ValueError(f"{path} has a merge that precedes one of its parts")

        spelled = {
            number: _token_to_bytes(token) if decoder else token.encode()
            for token, number in ids.items()
        }
        spelled |= {
            token["id"]: token["content"].encode() for token in file["added_tokens"]
        }
        pairs = _pack_pair_keys(merges[:, 0], merges[:, 1])
        order = np.argsort(pairs)
        return cls(
            splitter=PreTokenizer(file),
            byte_ids=np.array(
                [ids[character] for character in _BYTE_TO_CHAR], np.int32
            ),
            last_byte_ids=np.array(
                [ids[character + suffix] for character in _BYTE_TO_CHAR], np.int32
            ),
            merges=merges,
            pairs=np.append(pairs[order], np.iinfo(np.int64).max),
            pair_ranks=np.append(order, NO_MERGE).astype(np.int32),
            spellings=pa.array(map(spelled.get, range(max(spelled) + 1)), pa.binary()),
            separator=b"" if decoder else b" ",
        )

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank at which each pair of token ids merges, or `NO_MERGE`."""
        keys = _pack_pair_keys(left, right)
        places = np.searchsorted(self.pairs, keys)
        return np.where(self.pairs[places] == keys, self.pair_ranks[places], NO_MERGE)


def _pack_pair_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (left.astype(np.int64) << 32) | right
