"""Token ids of byte-level BPE tokenizer files."""

from __future__ import annotations

import functools
import json
from pathlib import Path

import numpy as np
import tiktoken
from tokenizers import Tokenizer

# How byte-level BPE cuts a text into pieces before merging.
PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def _byte_of_symbol() -> dict[str, int]:
    """Byte-level vocabularies spell bytes as printable characters; the others are moved up to 256 and on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    moved = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(moved)}


def _fast_encoding(settings: dict) -> tiktoken.Encoding | None:
    """The same merges in a quicker encoder, or None if the file's rules are of another kind."""
    model, before = settings["model"], settings.get("pre_tokenizer") or {}
    byte_level = before.get("type") == "ByteLevel" and not before.get("add_prefix_space") and before.get("use_regex", True)
    if model.get("type") != "BPE" or not byte_level or settings.get("normalizer"):
        return None
    vocab = model["vocab"]
    merged = [vocab["".join(pair.split(" ") if isinstance(pair, str) else pair)] for pair in model["merges"]]
    if merged != sorted(merged):  # an id must be its merge's rank
        return None
    symbols, special = _byte_of_symbol(), {token["content"] for token in settings.get("added_tokens", [])}
    ranks = {bytes(symbols[c] for c in token): i for token, i in vocab.items() if token not in special}
    return tiktoken.Encoding("from-file", pat_str=PIECES, mergeable_ranks=ranks, special_tokens={})


class TextEncoder:
    """Encodes texts exactly as ``Tokenizer.encode(text, add_special_tokens=False)`` does.

    Texts that hold the string of a special token go through the tokenizer
    itself, and so does everything if the file isn't byte-level BPE.
    """

    def __init__(self, path: str):
        settings = json.loads(Path(path).read_text(encoding="utf-8"))
        self.tokenizer = Tokenizer.from_file(path)
        self.fast = _fast_encoding(settings)
        self.added = [token["content"] for token in settings.get("added_tokens", [])]

    def encode(self, text: str | None) -> np.ndarray:
        """Unsigned 32-bit ids; none for null."""
        if not text:
            return np.empty(0, dtype="<u4")
        if self.fast is None or any(token in text for token in self.added):
            return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, dtype="<u4")
        return np.array(self.fast.encode_ordinary(text), dtype="<u4")


@functools.lru_cache(maxsize=2)
def load_encoder(path: str) -> TextEncoder:
    """The encoder of a tokenizer file, shared by the tasks of a Python worker."""
    return TextEncoder(path)
