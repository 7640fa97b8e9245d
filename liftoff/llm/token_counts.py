"""Token counts of whole texts, looked up by pre-token.

A byte-level BPE tokenizer cuts a text into pre-tokens and encodes each on its
own, so a text has as many tokens as its pre-tokens together. Their counts come
from two tiers: a table of the pre-tokens that the vocabulary itself holds,
which are the frequent ones and go to every executor, and a cache of each
worker for all others. No pre-token is ever shuffled.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from liftoff.llm.common import received, send, text_blocks

#: How byte-level tokenizers of this family split a text.
PRE_TOKENS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Characters of which all Unicode versions say alike whether they are letters, numbers or spaces.
#: A text with any other goes to the tokenizer whole.
SETTLED = "\\x00-\u0557\u2000-\u208e\u20a0-\u20bf\u2100-\u218b\u2190-\u23ff\u3000-\u312d\u3131-\u318e\u4e00-\u9fa5\uac00-\ud7a3\uff00-\uffef"
#: Pre-tokens that a worker remembers.
CACHE = 500_000


class TokenCounter:
    """Counts tokens as the tokenizer of a JSON file does, without special tokens around the text.

    It travels to the workers as plain data; each builds its tokenizer once.
    """

    def __init__(self, definition: str):
        self.definition = definition
        parts = json.loads(definition)
        split = parts.get("pre_tokenizer") or {}
        self.by_pre_token = (
            parts.get("normalizer") is None
            and split.get("type") == "ByteLevel"
            and split.get("use_regex", True)
            and not split.get("add_prefix_space")
            and parts["model"]["type"] == "BPE"
        )
        self.special = [t["content"] for t in parts.get("added_tokens", [])]
        self.tokenizer = None
        self._start()
        words = self.tokenizer.decode_batch([[i] for i in range(self.tokenizer.get_vocab_size(with_added_tokens=False))], skip_special_tokens=False)
        whole = [w for w in dict.fromkeys(words) if "\ufffd" not in w and self.pattern.findall(w) == [w]]
        self.frequent = dict(zip(whole, self._encoded(whole), strict=True)) if self.by_pre_token else {}
        self.tokenizer = None

    def __getstate__(self) -> dict:
        return {k: v for k, v in self.__dict__.items() if k not in ("tokenizer", "pattern", "unsettled", "known")}

    def __setstate__(self, state: dict) -> None:
        self.__dict__ |= state | {"tokenizer": None}

    def _start(self) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        self.tokenizer = Tokenizer.from_str(self.definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.pattern, self.unsettled = regex.compile(PRE_TOKENS), regex.compile(f"[^{SETTLED}]")

    def _encoded(self, texts: list[str]) -> list[int]:
        return [len(e.ids) for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def count(self, texts: list[str]) -> list[int]:
        if self.tokenizer is None:
            self._start()
            self.known = dict(self.frequent)
        pieces: list[list[str] | None] = []
        for text in texts:
            plain = self.by_pre_token and not any(s in text for s in self.special) and (text.isascii() or not self.unsettled.search(text))
            pieces.append(self.pattern.findall(text) if plain else None)
        new = list(set().union(*filter(None, pieces)).difference(self.known))
        if len(self.known) + len(new) > CACHE + len(self.frequent):
            self.known = dict(self.frequent)
            new = list(set().union(*filter(None, pieces)).difference(self.known))
        self.known.update(zip(new, self._encoded(new), strict=True))
        look_up = self.known.__getitem__
        return [self._encoded([t])[0] if p is None else sum(map(look_up, p)) for t, p in zip(texts, pieces, strict=True)]


def count_tokens(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text", *, limit: int = 512) -> DataFrame:
    """(doc_id, n_bytes, n_tokens, over_limit) for every row of ``docs``; a NULL text counts as empty.

    ``tokenizer_file`` is a JSON file of the tokenizers library, read here and
    sent to the workers. Its special strings inside a text count as it does by
    default: as one token each.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        shared = send(docs.sparkSession, TokenCounter(f.read()))
    docs = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_blocks(batches):
            tokens = np.array(received(shared).count(batch.column(1).to_pylist()), dtype=np.int64)
            sizes = pa.compute.binary_length(batch.column(1)).cast(pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), sizes, pa.array(tokens), pa.array(tokens > limit)], ["doc_id", "n_bytes", "n_tokens", "over_limit"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(run, f"doc_id {id_type}, n_bytes long, n_tokens long, over_limit boolean")
