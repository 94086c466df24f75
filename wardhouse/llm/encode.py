"""Token ids of texts under the public byte-level BPE vocabulary.

The vocabulary comes from the tokenizer's own file; the ids equal those its library returns, at a
fraction of the time, since only ids are built and no offsets or token strings.
"""

from __future__ import annotations

import functools
import json
import os

import numpy as np
import tiktoken
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def default_tokenizer() -> str:
    """The byte-level BPE file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@functools.lru_cache(maxsize=1)
def encoding(spec: str) -> tiktoken.Encoding:
    """The encoder for a tokenizer's JSON text, kept by a worker process between tasks."""
    vocabulary, special = Tokenizer.from_str(spec).get_vocab(with_added_tokens=False), json.loads(spec)["added_tokens"]
    # Byte-level vocabularies write byte b as one printable character: itself, or one from 256 on.
    letters = sorted(ByteLevel.alphabet())
    plain = [ord(c) for c in letters if ord(c) < 256]
    byte_of = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(sorted(set(range(256)) - set(plain)))}
    marked = {x["content"]: x["id"] for x in special}
    ranks = {bytes(byte_of[c] for c in word): i for word, i in vocabulary.items() if word not in marked}
    return tiktoken.Encoding("byte_bpe", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=marked)


@functools.lru_cache(maxsize=1)
def patient_encoder(spec: str) -> Tokenizer:
    """The slower encoder, which also takes runs of white space of any length."""
    return Tokenizer.from_str(spec)


def encode(spec: str, text: str | None) -> np.ndarray:
    """The ids of one whole text, as unsigned 32-bit integers."""
    try:
        ids = encoding(spec).encode(text or "", allowed_special="all", disallowed_special=())
    except ValueError:  # the split pattern ran out of stack on one very long run
        ids = patient_encoder(spec).encode(text, add_special_tokens=False).ids
    return np.array(ids, dtype=np.uint32)
