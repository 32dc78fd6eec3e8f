"""Token ids of texts as the ``tokenizers`` library gives them for a JSON file.

Most such files describe plain byte-level BPE, where a merge's place in the list
is also its token's id.  ``tiktoken`` then finds the same ids several times
faster.  Texts with special tokens, and all other files, go to ``tokenizers``.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from hashlib import sha256

import numpy as np

from shoplytics.llm.byte_bpe import SPLIT_PATTERN
from shoplytics.llm.rows import kept_by_worker

# Splitting such a run can exhaust the pattern's backtracking.
_LONG_SPACE = re.compile(r"\s{10000}")


def ranks_of(rules: dict) -> dict[bytes, int] | None:
    """Token bytes and ids of a tokenizer file, if it is plain byte-level BPE with
    the ids in the order of the merges."""
    model, before = rules["model"], rules.get("pre_tokenizer") or {}
    plain = (rules.get("normalizer") is None and before.get("type") == "ByteLevel" and before.get("use_regex", True)
             and not before.get("add_prefix_space") and "merges" in model
             and not any(model.get(k) for k in ("dropout", "unk_token", "continuing_subword_prefix", "end_of_word_suffix", "ignore_merges")))
    if not plain:
        return None
    merged = ["".join(m if isinstance(m, list) else m.split(" ")) for m in model["merges"]]
    # The format writes printable bytes as themselves and numbers the others from 256 on.
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    letters = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
    by_id = sorted(model["vocab"], key=model["vocab"].get)
    if set(by_id[:256]) != set(letters) or by_id[256:] != merged or model["vocab"][by_id[-1]] != len(by_id) - 1:
        return None
    return {bytes(letters[c] for c in token): i for i, token in enumerate(by_id)}


class FileEncoder:
    """Ids without added begin or end tokens, of whole texts."""

    def __init__(self, file: bytes):
        import json
        import os

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tiktoken import Encoding
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(file.decode())
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        rules = json.loads(file)
        ranks = ranks_of(rules)
        self.plain = ranks and Encoding("file", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.special = [t["content"] for t in rules.get("added_tokens", [])]

    def ids(self, text: str) -> np.ndarray:
        if self.plain and not any(s in text for s in self.special) and not _LONG_SPACE.search(text):
            return np.array(self.plain.encode_ordinary(text), np.int32)
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, np.int32)


def file_encoder(file: bytes) -> FileEncoder:
    """The worker's encoder for a tokenizer file."""
    return kept_by_worker(f"encoder {sha256(file).hexdigest()}", lambda: FileEncoder(file))
