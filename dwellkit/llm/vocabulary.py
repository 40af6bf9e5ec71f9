"""Token ids of whole texts from a tokenizer file."""

from __future__ import annotations

import json
import os
from collections.abc import Callable
from functools import cache
from hashlib import sha256
from importlib.metadata import version
from pathlib import Path

import numpy as np

#: How byte-level vocabularies split text before they merge bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def vocabulary_path(vocabulary: str) -> str:
    """``vocabulary`` itself if it is an absolute path, else that file in the folder TOKENIZER_DIR."""
    return os.path.join(os.environ.get("TOKENIZER_DIR", ""), vocabulary)


def vocabulary_digest(path: str) -> str:
    """Digest of what decides the ids: the file and the version of its library."""
    library = "sentencepiece" if path.endswith(".model") else "tokenizers"
    return sha256(Path(path).read_bytes() + f"{library} {version(library)}".encode()).hexdigest()


def _byte_names() -> dict[str, int]:
    """The character that stands for each byte in a byte-level vocabulary."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + k): b for k, b in enumerate(hidden)}


def _rank_encoding(settings: dict):
    """The same vocabulary for ``tiktoken``, which is several times as fast, or None if it has no such form.

    That library merges the pair with the lowest id first, so ids must rise in merge order.
    """
    import tiktoken

    before, model = settings["pre_tokenizer"] or {}, settings["model"]
    plain = {"type": "ByteLevel", "use_regex": True, "add_prefix_space": False}
    if settings["normalizer"] or model["type"] != "BPE" or any(before.get(k) != v for k, v in plain.items()):
        return None
    merged = [model["vocab"]["".join(pair if isinstance(pair, list) else pair.split(" "))] for pair in model["merges"]]
    added = settings["added_tokens"]
    if merged != sorted(merged) or any(t["single_word"] or t["lstrip"] or t["rstrip"] for t in added):
        return None
    names, special = _byte_names(), {t["content"]: t["id"] for t in added}
    ranks = {bytes(names[c] for c in token): k for token, k in model["vocab"].items() if token not in special}
    return tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=special)


@cache
def text_encoder(path: str) -> Callable[[str], np.ndarray]:
    """A function from a text to its ids, as the file's own library gives them.

    ``path`` is a ``tokenizers`` file (.json) or a ``sentencepiece`` model (.model).
    Nothing is added at the ends, cut or padded; special strings inside a text are
    treated as the library does by default.
    """
    if path.endswith(".model"):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        return lambda text: np.asarray(model.encode(text, num_threads=1), dtype=np.uint32)

    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def own(text: str) -> np.ndarray:
        return np.asarray(tokenizer.encode(text, add_special_tokens=False).ids, dtype=np.uint32)

    ranks = _rank_encoding(json.loads(tokenizer.to_str()))
    if ranks is None:
        return own

    def fast(text: str) -> np.ndarray:
        try:
            return ranks.encode_to_numpy(text, allowed_special="all")
        except ValueError:  # its pattern engine gives up on very long runs of blanks
            return own(text)

    return fast
