"""Whole-text encoding with a public tokenizer file.

The merges of byte-level files (whole words with their leading space, or lower-case
words with an end mark) are handed to tiktoken, which encodes a text some times faster
than the tokenizers library. Texts for which the two could differ, and files of any
other kind, go to the tokenizers library itself.
"""

from __future__ import annotations

import functools
import json
import os
import re
import unicodedata
from collections.abc import Callable

import numpy as np
import regex
import tiktoken
from tokenizers import Tokenizer

WORD_END = "</w>"
# Characters that all versions of the Unicode tables class and lower-case alike: Latin, Cyrillic,
# punctuation and symbols, East Asian scripts and pictographs.
SETTLED = re.compile(
    "[\x01-\u036f\u0400-\u04ff\u1e00-\u1eff\u2000-\u20bf\u2100-\u218b\u3000-\u30ff\u4e00-\u9fef\uac00-\ud7a3\U0001f300-\U0001f64f]*+")
LONG_GAP = re.compile(r"\s{1000}")


CLASSES = re.compile(r"\[(\^?)((?:\\p\{[LN]\}|\\s)+)\]")


def _ascii_pattern(pattern: str) -> re.Pattern | regex.Pattern:
    """A pattern for ASCII texts only, its classes of letters, numbers and spaces written out as ranges.

    The standard library then matches it about twice as fast as the regex module,
    which is kept for patterns with anything else to translate.
    """
    if "\\" in CLASSES.sub("", pattern):
        return regex.compile(pattern)
    signs = "".join(map(chr, range(128)))

    def ranges(found: re.Match) -> str:
        runs = regex.finditer(f"[{found[2]}]+", signs)
        return f"[{found[1]}" + "".join(rf"\x{r.start():02x}-\x{r.end() - 1:02x}" for r in runs) + "]"

    return re.compile(CLASSES.sub(ranges, pattern))


def _byte_signs() -> dict[str, int]:
    """The characters that stand for single bytes in byte-level files: printable ones for themselves, others from U+0100 on."""
    own = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    others = [b for b in range(256) if b not in own]
    return {**{chr(b): b for b in own}, **{chr(256 + i): b for i, b in enumerate(others)}}


def _merging(model: dict, pattern: str) -> tuple[tiktoken.Encoding, np.ndarray]:
    """An encoding over the file's merges in their order, and the file's id of each of its tokens.

    A word's end mark becomes a zero byte, which first merges with the byte before it.
    """
    signs, vocabulary = _byte_signs(), model["vocab"]
    ranks: dict[bytes, int] = {}
    ids: list[int] = []

    def add(token: str) -> None:
        word = token.removesuffix(WORD_END)
        raw = bytes(signs[c] for c in word) + b"\0" * (word != token)
        if raw not in ranks:
            ranks[raw] = len(ids)
            ids.append(vocabulary[token])

    for sign in signs:
        add(sign)
    if model.get("end_of_word_suffix"):
        for sign in signs:
            add(sign + WORD_END)
    for merge in model["merges"]:
        add("".join(merge.split(" ") if isinstance(merge, str) else merge))
    return tiktoken.Encoding("merges", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}), np.array(ids, dtype="<u4")


def _fast_encoder(spec: dict) -> Callable[[str], np.ndarray] | None:
    """An encoder for texts of settled characters, if the file is of a known kind."""
    model, steps = spec["model"], spec["pre_tokenizer"] or {}
    if model["type"] != "BPE" or model.get("byte_fallback") or model.get("ignore_merges") or model.get("dropout"):
        return None
    if steps.get("type") == "ByteLevel" and steps["use_regex"] and not steps["add_prefix_space"] and not spec["normalizer"]:
        pattern = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
        merges, ids = _merging(model, pattern)
        return lambda text: ids[merges.encode_to_numpy(text, disallowed_special=())]
    parts = steps.get("pretokenizers", [])
    normal = [n["type"] for n in (spec["normalizer"] or {}).get("normalizers", [])]
    if model.get("end_of_word_suffix") == WORD_END and normal == ["NFC", "Replace", "Lowercase"] and [p["type"] for p in parts] == ["Split", "ByteLevel"]:
        pattern = parts[0]["pattern"]["Regex"]
        words, ascii_words = regex.compile(pattern), _ascii_pattern(pattern)
        merges, ids = _merging(model, r"[^\x00]+\x00")

        def encode(text: str) -> np.ndarray:
            found = ascii_words.findall(text.lower()) if text.isascii() else words.findall(unicodedata.normalize("NFC", text).lower())
            return ids[merges.encode_to_numpy("\0".join([*found, ""]), disallowed_special=())]

        return encode
    return None


class TextEncoder:
    """Encodes whole texts exactly as the tokenizers library does with a file, without special tokens of its own."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        self.tokenizer = Tokenizer.from_file(path)
        self.special = [t["content"] for t in spec["added_tokens"]]
        self.fast = _fast_encoder(spec)

    def encode(self, text: str | None) -> bytes:
        """Ids of the text as little-endian unsigned 32-bit integers; null counts as empty."""
        if not text:
            return b""
        if self.fast and SETTLED.fullmatch(text) and not LONG_GAP.search(text) and not any(s in text for s in self.special):
            return self.fast(text).tobytes()
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, dtype="<u4").tobytes()


@functools.lru_cache(maxsize=2)
def text_encoder(path: str) -> TextEncoder:
    """The encoder of a tokenizer file, one per Python worker."""
    return TextEncoder(path)
