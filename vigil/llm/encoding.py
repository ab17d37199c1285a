"""Tokenizer files as plain encoders: text in, token ids out.

A byte-level BPE file of the ``tokenizers`` library is run by ``tiktoken``
where both are bound to agree (no normalizer, the standard split pattern,
merges in id order); that is about nine times faster. Any other ``.json``
file is run by ``tokenizers`` itself, and so is a text that ``tiktoken``
gives up on: one with a million blanks in a row. Special strings inside a
text are treated as each library does by default.
"""

from __future__ import annotations

import base64
import functools
import hashlib
import json
from collections.abc import Callable

Encoder = Callable[[list[str]], list[list[int]]]

#: The split pattern of byte-level BPE vocabularies.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def file_version(path: str) -> str:
    """A digest of the tokenizer file, so that counts of two versions never mix."""
    with open(path, "rb") as file:
        return hashlib.sha256(file.read()).hexdigest()[:16]


def load_encoder(path: str) -> Encoder:
    """The encoder of a ``.json``, ``.tiktoken`` or ``.model`` file, without begin, end or added tokens."""
    if path.endswith(".model"):
        import sentencepiece

        return sentencepiece.SentencePieceProcessor(model_file=path).encode
    if path.endswith(".tiktoken"):
        with open(path, "rb") as file:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
        return _byte_level(ranks, {})
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    ranks = _ranks_in_id_order(spec)
    if ranks is not None:
        return _with_reserve(_byte_level(ranks, {t["content"]: t["id"] for t in spec["added_tokens"]}), path)
    return _from_library(path)


def _from_library(path: str) -> Encoder:
    import tokenizers

    tokenizer = tokenizers.Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return lambda texts: [e.ids for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]


def _with_reserve(fast: Encoder, path: str) -> Encoder:
    """``fast``, but a text it cannot split goes to the library of the file, loaded when first needed."""
    library = functools.cache(lambda: _from_library(path))

    def encode(texts: list[str]) -> list[list[int]]:
        try:
            return fast(texts)
        except ValueError:
            if len(texts) > 1:
                return [encode([text])[0] for text in texts]
            return library()(texts)

    return encode


def _byte_level(ranks: dict[bytes, int], special: dict[str, int]) -> Encoder:
    import tiktoken

    encoding = tiktoken.Encoding("file", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=special)
    if special:
        return lambda texts: [encoding.encode(text, allowed_special="all") for text in texts]
    return lambda texts: [encoding.encode_ordinary(text) for text in texts]


def _ranks_in_id_order(spec: dict) -> dict[bytes, int] | None:
    """The vocabulary by bytes if plain byte-level BPE gives this file's ids, else None."""
    split, model = spec.get("pre_tokenizer") or {}, spec["model"]
    plain = (spec.get("normalizer") is None and split.get("type") == "ByteLevel"
             and not split.get("add_prefix_space") and split.get("use_regex", True)
             and model.get("type", "BPE") == "BPE" and not model.get("dropout")
             and not model.get("continuing_subword_prefix") and not model.get("end_of_word_suffix")
             and not any(t["lstrip"] or t["rstrip"] or t["single_word"] or t["normalized"]
                         for t in spec.get("added_tokens", [])))
    if not plain:
        return None
    vocab = model["vocab"]
    merged = ["".join(m if isinstance(m, list) else m.split(" ")) for m in model["merges"]]
    ids = [vocab[token] for token in merged]
    if ids != sorted(set(ids)):
        return None
    # Printable Latin-1 stands for itself; the other bytes follow from code point 256 on.
    shown = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or 174 <= b <= 255]
    byte_of = {chr(b): b for b in shown}
    byte_of |= {chr(256 + k): b for k, b in enumerate(sorted(set(range(256)) - set(shown)))}
    added = {t["content"] for t in spec.get("added_tokens", [])}
    return {bytes(byte_of[c] for c in token): i for token, i in vocab.items() if token not in added}
