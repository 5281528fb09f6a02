"""Token ids of texts under a byte-level BPE vocabulary file.

The file is one of the ``tokenizers`` library (JSON). It is compiled for
``tiktoken``, which gives the same ids at about 40% of the CPU time; that holds
when merges are listed in the order of their ids, which is checked.
"""

from __future__ import annotations

import json
import os
from functools import lru_cache

import tiktoken

BYTE_BPE_FILE = "byte_bpe_50k.json"
PIECE_BPE_FILE = "piece_bpe_32k.model"
# How byte-level BPE vocabularies split a text before any merge.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """``name`` in ``folder``, by default the one that TOKENIZER_DIR names; every executor must see it."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _byte_of() -> dict[str, int]:
    """The byte behind each character of a vocabulary: printable Latin-1 stands for itself, the rest for 256 and up."""
    plain = [b for b in range(256) if 0x21 <= b <= 0x7E or 0xA1 <= b <= 0xFF and b != 0xAD]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(sorted(set(range(256)) - set(plain)))}


@lru_cache(maxsize=2)
def byte_bpe(path: str) -> tiktoken.Encoding:
    """The vocabulary at ``path``, loaded once per Python process."""
    with open(path, encoding="utf-8") as file:
        given = json.load(file)
    vocabulary, merges = given["model"]["vocab"], given["model"]["merges"]
    special = {t["content"]: t["id"] for t in given["added_tokens"]}
    made = [vocabulary["".join(m if isinstance(m, list) else m.split(" "))] for m in merges]
    if given["pre_tokenizer"]["type"] != "ByteLevel" or given["pre_tokenizer"]["add_prefix_space"] or made != sorted(made):
        raise ValueError(f"{path} is not a byte-level BPE vocabulary with merges in the order of their ids")
    byte = _byte_of()
    ranks = {bytes(byte[c] for c in token): i for token, i in vocabulary.items() if token not in special}
    return tiktoken.Encoding(os.path.basename(path), pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)
