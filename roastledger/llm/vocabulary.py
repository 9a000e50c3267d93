"""A byte-pair encoding (BPE) vocabulary in the JSON format of the `tokenizers` library."""

from __future__ import annotations

import json
import os
import re
from heapq import heapify, heappop, heappush
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

TOMBSTONE = -1

# Vocabulary files store printable bytes as themselves and map the rest to U+0100 onwards.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_NON_PRINTABLE_BYTES = [byte for byte in range(256) if byte not in _PRINTABLE_BYTES]
_BYTE_TO_CHAR = {byte: chr(0x100 + i) for i, byte in enumerate(_NON_PRINTABLE_BYTES)}
_CHAR_TO_BYTE = {ord(char): byte for byte, char in _BYTE_TO_CHAR.items()}

# Pre-tokenization patterns for vocabularies that drop whitespace and those that preserve it.
_BARE_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_SPACED_WORD_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?[\p{L}]+| ?[\p{N}]+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

# Basic Latin through Latin Extended-B: no combining marks, and nothing that NFC changes.
_LATIN_CHARS = "".join(map(chr, range(0x250)))
# A single word of Latin-1 letters, which lowercase identically in every Unicode version.
_PLAIN_WORD_PATTERN = "[A-Za-zÀ-ÖØ-öø-ÿ]+"
_ASCII_SPACES = " \t\n\v\f\r"

# Normalizer and pre-tokenizer configs for the two supported vocabulary families.
_BYTE_LEVEL = {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True}
_VERBATIM_PIPELINE = [None, {**_BYTE_LEVEL, "use_regex": True}]
_NORMALIZED_PIPELINE = [
    {
        "type": "Sequence",
        "normalizers": [
            {"type": "NFC"},
            {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
            {"type": "Lowercase"},
        ],
    },
    {
        "type": "Sequence",
        "pretokenizers": [
            {
                "type": "Split",
                "pattern": {"Regex": _BARE_WORD_PATTERN},
                "behavior": "Removed",
                "invert": True,
            },
            {**_BYTE_LEVEL, "use_regex": False},
        ],
    },
]
_MODEL_OPTIONS = ("dropout", "continuing_subword_prefix", "ignore_merges")
_ADDED_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip", "normalized")


def token_to_bytes(token: str) -> bytes:
    """Decode a token from a vocabulary file to its raw bytes."""
    return token.translate(_CHAR_TO_BYTE).encode("latin-1")


class Vocabulary:
    """Rules for pre-tokenizing text into words and merging each word's bytes into tokens.

    `merges` lists (left, right, result) by rank, and `added` maps added tokens to their ids.
    """

    def __init__(self, tokenizer_json: str) -> None:
        spec = json.loads(tokenizer_json)
        _check_supported(spec)
        model = spec["model"]
        ids = model["vocab"]
        suffix = model.get("end_of_word_suffix") or ""
        self.added = {token["content"]: token["id"] for token in spec["added_tokens"]}
        self.special_ids = [
            token["id"] for token in spec["added_tokens"] if token["special"]
        ]
        self.tokens = {
            token_id: token for token, token_id in {**ids, **self.added}.items()
        }
        self.size = max(self.tokens) + 1
        self.decodes_to_bytes = spec["decoder"] is not None

        alphabet = [_BYTE_TO_CHAR.get(byte, chr(byte)) for byte in range(256)]
        self.inner_symbols = [ids[char] for char in alphabet]
        self.final_symbols = [ids[char + suffix] for char in alphabet]
        pairs = (
            pair.split() if isinstance(pair, str) else pair for pair in model["merges"]
        )
        self.merges = [
            (ids[left], ids[right], ids[left + right]) for left, right in pairs
        ]
        # The extra, empty entry at the end handles lookups of TOMBSTONE (-1).
        self._ranks: list[dict[int, int]] = [{} for _ in range(self.size + 1)]
        for rank, (left, right, _) in enumerate(self.merges):
            self._ranks[left][right] = rank

        tokenizer = Tokenizer.from_str(tokenizer_json)
        self._normalizer = tokenizer.normalizer
        self._splitter = tokenizer.pre_tokenizer
        self._folds = spec["normalizer"] is not None
        self._latin_words = _compile_latin_pattern(
            _BARE_WORD_PATTERN if self._folds else _SPACED_WORD_PATTERN
        )
        added_regex = (
            "|".join(map(re.escape, sorted(self.added, key=len, reverse=True)))
            or "(?!)"
        )
        self._added = re.compile(f"({added_regex})")
        self._unusual = re.compile(rf"[^\t-\r -{_LATIN_CHARS[-1]}]|{added_regex}")

    @classmethod
    def load(cls, name: str, folder: str | None = None) -> Vocabulary:
        """Load a file from `folder` (default `$TOKENIZER_DIR`). Executors do not need the file."""
        return cls(Path(folder or os.environ["TOKENIZER_DIR"], name).read_text("utf-8"))

    def words(self, text: str) -> list[str | int]:
        """Split text into normalised words, replacing each added token with its id.

        Latin text behaves the same in every Unicode version, so it uses a single-regex fast path.
        Anything else falls back to the library's character tables, which is several times slower.
        """
        if not self._unusual.search(text):
            return self._latin_words.findall(text.lower() if self._folds else text)
        words: list[str | int] = []
        for part in self._added.split(text):
            if part in self.added:
                words.append(self.added[part])
                continue
            normalized = self._normalizer.normalize_str(part) if self._folds else part
            pre_tokens = self._splitter.pre_tokenize_str(normalized)
            words += [token_to_bytes(word).decode() for word, _ in pre_tokens]
        return words

    def plain_words(self, texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
        """Return a mask of texts that are a single Latin-1 word, and those words (vectorized)."""
        pattern = f"^[{_ASCII_SPACES if self._folds else ' '}]?{_PLAIN_WORD_PATTERN}$"
        is_plain = pc.match_substring_regex(texts, pattern).to_numpy(
            zero_copy_only=False
        )
        is_plain &= not any(token.isalpha() for token in self.added)
        words = texts.filter(is_plain)
        if self._folds:
            words = pc.utf8_lower(pc.ascii_ltrim(words, _ASCII_SPACES))
        return is_plain, words

    def symbols(self, word: str) -> list[int]:
        """Return a word's token ids before any merges, one per byte."""
        data, inner = word.encode(), self.inner_symbols
        symbols = [inner[byte] for byte in data]
        symbols[-1] = self.final_symbols[data[-1]]
        return symbols

    def merge(self, symbols: list[int]) -> int:
        """Apply all merges in place and return their count. Consumed symbols become TOMBSTONE.

        The symbols form a doubly linked list, and a heap holds every mergeable adjacent pair,
        ordered by rank and then position. Stale entries are skipped when popped. Runs in
        O(n log n) for a word of n bytes.
        """
        ranks = self._ranks
        merges = self.merges
        length = len(symbols)
        symbols.append(TOMBSTONE)
        heap = [
            rank * length + pos
            for pos in range(length)
            if (rank := ranks[symbols[pos]].get(symbols[pos + 1])) is not None
        ]
        heapify(heap)
        prev_links = list(range(-1, length))
        next_links = list(range(1, length + 1))
        num_merges = 0
        while heap:
            rank, pos = divmod(heappop(heap), length)
            left, right, merged = merges[rank]
            right_pos = next_links[pos]
            if symbols[pos] != left or symbols[right_pos] != right:
                continue
            symbols[pos], symbols[right_pos] = merged, TOMBSTONE
            prev_pos = prev_links[pos]
            next_pos = next_links[right_pos]
            next_links[pos], prev_links[next_pos] = next_pos, pos
            num_merges += 1
            if (rank := ranks[symbols[prev_pos]].get(merged)) is not None:
                heappush(heap, rank * length + prev_pos)
            if (rank := ranks[merged].get(symbols[next_pos])) is not None:
                heappush(heap, rank * length + pos)
        symbols.pop()
        return num_merges


def _compile_latin_pattern(pattern: str) -> re.Pattern:
    """Compile a word pattern, expanding its letter and number classes to Latin characters."""
    chars = _LATIN_CHARS + _LATIN_CHARS.lower()
    letters, numbers = (
        "".join(filter(pred, chars)) for pred in (str.isalpha, str.isnumeric)
    )
    return re.compile(pattern.replace(r"\p{L}", letters).replace(r"\p{N}", numbers))


def _check_supported(spec: dict) -> None:
    """Raise ValueError for settings that would tokenize differently from the library."""
    model = spec["model"]
    added_tokens = spec["added_tokens"]
    violations = {
        "model": model["type"] != "BPE" or any(map(model.get, _MODEL_OPTIONS)),
        "word splitting": [spec["normalizer"], spec["pre_tokenizer"]]
        not in (_VERBATIM_PIPELINE, _NORMALIZED_PIPELINE),
        "decoder": spec["decoder"] is not None
        and spec["decoder"]["type"] != "ByteLevel",
        "added tokens": any(
            any(map(token.get, _ADDED_TOKEN_OPTIONS))
            or re.search(r"\s", token["content"])
            for token in added_tokens
        ),
    }
    if unsupported := [
        setting for setting, is_unsupported in violations.items() if is_unsupported
    ]:
        raise ValueError(
            f"The tokenizer file has unsupported settings: {', '.join(unsupported)}"
        )
