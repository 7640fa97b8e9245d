"""SentencePiece encoding and decoding of whole texts, by one pass over a trie of their distinct words.

The pieces of a model never reach across the start of a marked word, so a text
is encoded word by word; punctuation makes words of its own. Sorted words visit a trie depth first: a forward pass
keeps, for each prefix, the last piece of its best path, and the next word
takes up the pass where it parts from the word before.

In a model of independent pieces (unigram) the best path has the highest sum of
scores (Viterbi). In a model of merges (BPE) it is the one in which every two
neighbouring pieces would also stay apart on their own; exactly one piece can
then follow at each position, so no sums are needed.
"""

from __future__ import annotations

import heapq
import re
from collections.abc import Iterator
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from liftoff.llm.common import received, send, text_blocks

SPACE = "\u2581"
#: What pieces never leave: letters or other characters, with the marks before them, and line ends.
UNITS = re.compile(rf"{SPACE}*[^\W\d_²³¹¼½¾]+|{SPACE}*(?:[^\w{SPACE}\n]+|[\d_²³¹¼½¾]+)+|{SPACE}+|\n+")
#: Words, and pairs of neighbouring pieces, that a worker remembers.
CACHE = 800_000
#: What a character without a piece scores below the worst piece of a unigram model.
UNKNOWN_PENALTY = 10.0
_UNIGRAM, _BPE = 1, 2


class PieceModel:
    """The vocabulary of a SentencePiece model (unigram or BPE) that takes texts as they are and falls back to bytes."""

    def __init__(self, serialized: bytes):
        from sentencepiece.sentencepiece_model_pb2 import ModelProto  # only here, as it can't be sent to executors

        proto = ModelProto.FromString(serialized)
        kind, norm = proto.trainer_spec.model_type, proto.normalizer_spec
        if kind not in (_UNIGRAM, _BPE):
            raise ValueError("only unigram and BPE models can be encoded")
        if norm.precompiled_charsmap or norm.remove_extra_whitespaces or not norm.add_dummy_prefix or proto.trainer_spec.treat_whitespace_as_suffix:
            raise ValueError("the model changes texts before it encodes them, or marks words at their end")
        self.unigram = kind == _UNIGRAM
        model = sentencepiece.SentencePieceProcessor(model_proto=serialized)
        size = range(model.get_piece_size())
        self.bytes_at = model.piece_to_id("<0x00>")
        if not model.is_byte(self.bytes_at):
            raise ValueError("the model has no byte pieces, so it can't encode every text")
        plain = [i for i in size if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
        self.ids = {model.id_to_piece(i): i for i in plain}
        self.packed = {p: np.int32(i).tobytes() for p, i in self.ids.items()}
        self.rank = {p: -model.get_score(i) for p, i in self.ids.items()}
        if any(len(UNITS.findall(p)) != 1 for p in self.ids):
            raise ValueError("the model has pieces that reach from one word into the next")
        self.openings = {p[:n] for p in self.ids for n in range(1, len(p) + 1)}
        self.output = {i: model.id_to_piece(i).replace(SPACE, " ").encode() for i in plain} | {self.bytes_at + b: bytes([b]) for b in range(256)}
        self.unknown = min((-r for r in self.rank.values()), default=0.0) - UNKNOWN_PENALTY
        self.right, self.left = {}, {}  # the last and first parts of a piece, largest first, each with the rank at which it grows
        for piece in () if self.unigram else self.ids:
            if piece.strip(SPACE):
                self._split(piece)
        self.made = {p for p, spine in self.right.items() if spine}
        self.words: dict[str, bytes] = {}
        self.apart: dict[tuple[str, str], bool] = {}

    def merged(self, text: str) -> list[str]:
        """The pieces of ``text`` by the definition: merge the best pair, the first of equals, until none is left."""
        parts: list[str | None] = [*text]
        after, before = [*range(1, len(parts) + 1)], [*range(-1, len(parts) - 1)]
        queue: list[tuple[float, int, str]] = []

        def offer(i: int, j: int) -> None:
            if i >= 0 and j < len(parts) and (rank := self.rank.get(pair := parts[i] + parts[j])) is not None:
                heapq.heappush(queue, (rank, i, pair))

        for i in range(len(parts) - 1):
            offer(i, i + 1)
        while queue:
            _, i, pair = heapq.heappop(queue)
            j = after[i]
            if parts[i] is None or j >= len(parts) or parts[i] + parts[j] != pair:
                continue
            parts[i], parts[j], after[i] = pair, None, after[j]
            if after[j] < len(parts):
                before[after[j]] = i
            offer(before[i], i)
            offer(i, after[i])
        return [p for p in parts if p is not None]

    def _split(self, piece: str) -> None:
        """Notes the parts from which ``piece`` grows at its two ends."""
        if piece in self.right:
            return
        own = (piece, float("inf"))
        if len(piece) == 1:
            self.right[piece] = self.left[piece] = [own]
            return
        rank = self.rank.pop(piece)  # without its own merge, the two parts of the last step are left
        parts = self.merged(piece)
        self.rank[piece] = rank
        if len(parts) != 2:  # merges never make this piece
            self.right[piece] = self.left[piece] = []
            return
        for part in parts:
            self._split(part)
        grown = lambda spine: [(p, min(r, rank)) for p, r in spine]
        self.right[piece] = [own, *grown(self.right[parts[1]])]
        self.left[piece] = [own, *grown(self.left[parts[0]])]

    def _stay_apart(self, a: str, b: str) -> bool:
        """Whether ``a`` followed by ``b`` keeps its border: no parts meet there and merge before one of them grows.

        The answer is kept in ``apart``.
        """
        known = not any(
            (rank := self.rank.get(x + y)) is not None and rank < x_grows and rank <= y_grows
            for x, x_grows in self.right.get(a, [(a, float("inf"))])
            for y, y_grows in self.left.get(b, [(b, float("inf"))])
        )
        if len(self.apart) > CACHE:
            self.apart.clear()
        self.apart[a, b] = known
        return known

    def encode_words(self, words: list[str]) -> Iterator[list[str]]:
        """The pieces of each of the sorted words, none of which begins with more than one mark."""
        last: list[str] = []  # by end, the last piece of the path to there
        begun: list[list[int]] = [[]]  # by end, where pieces begin that may reach further
        before, openings, made, apart = "", self.openings, self.made, self.apart
        for word in words:
            shared = len(commonprefix((before, word)))
            del last[shared:], begun[shared + 1 :]
            for end in range(shared + 1, len(word) + 1):
                begins = [b for b in begun[-1] if word[b:end] in openings]
                begins.append(end - 1)
                begun.append(begins)
                for begin in begins:
                    piece = word[begin:end]
                    if piece not in made and end - begin > 1:
                        continue
                    if begin and (known := apart.get(pair := (last[begin - 1], piece))) is not True:
                        if known is False or not self._stay_apart(*pair):
                            continue
                    last.append(piece)
                    break
            path, end = [], len(word)
            while end:
                path.append(last[end - 1])
                end -= len(path[-1])
            yield path[::-1]
            before = word

    def best_paths(self, words: list[str]) -> Iterator[list[str]]:
        """The pieces of each of the sorted words with the highest sum of scores.

        Of equal sums, that with the longer last piece counts. The library adds
        up a whole text in single precision, so there chance decides such ties.
        """
        last: list[int] = []  # by end, where the last piece of the best path to there begins
        best = [0.0]  # by end, the score of that path
        before, ids, rank, openings = "", self.ids, self.rank, self.openings
        begun: list[list[int]] = [[]]  # by end, where pieces begin that may reach further
        for word in words:
            shared = len(commonprefix((before, word)))
            del last[shared:], best[shared + 1 :], begun[shared + 1 :]
            for end in range(shared + 1, len(word) + 1):
                begins = [b for b in (*begun[-1], end - 1) if word[b:end] in openings]
                begun.append(begins)
                paths = [(best[b] - rank[word[b:end]], -b) for b in begins if word[b:end] in ids]
                if word[end - 1] not in ids:
                    paths.append((best[end - 1] + self.unknown, 1 - end))
                score, begin = max(paths)
                best.append(score)
                last.append(-begin)
            path, end = [], len(word)
            while end:
                path.append(word[last[end - 1] : end])
                end = last[end - 1]
            yield path[::-1]
            before = word

    def _packed(self, pieces: list[str]) -> bytes:
        """The ids of ``pieces`` as bytes; a piece that has none is spelt in byte pieces."""
        for piece in pieces:
            if piece not in self.packed:
                self.packed[piece] = np.array([self.bytes_at + b for b in piece.encode()], dtype=np.int32).tobytes()
        return b"".join([self.packed[piece] for piece in pieces])

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text."""
        units = [UNITS.findall(SPACE + t.replace(" ", SPACE)) if t else [] for t in texts]
        new = set().union(*units)
        if len(self.words) + len(new) > CACHE:
            self.words.clear()
        new.difference_update(self.words)
        if self.unigram:
            words = sorted(new)
            self.words.update((w, self._packed(path)) for w, path in zip(words, self.best_paths(words), strict=True))
            new = set()
        # Further marks before a word merge last, among themselves and with a mark that the word left alone.
        marked = {u: u.lstrip(SPACE) for u in new}
        words = sorted({SPACE * (len(w) < len(u)) + w for u, w in marked.items() if w})
        pieces = dict(zip(words, self.encode_words(words), strict=True))
        for unit, word in marked.items():
            marks = len(unit) - len(word)
            path = pieces[SPACE * (marks > 0) + word] if word else []
            if marks > 1 or not word:
                free = path[:1] == [SPACE] or not word
                path = self.merged(SPACE * (marks - (not free))) + path[free if word else 0 :]
            self.words[unit] = self._packed(path)
        return [np.frombuffer(b"".join(map(self.words.__getitem__, u)), dtype=np.int32) for u in units]

    def decode(self, ids: np.ndarray) -> str:
        """The text of the ids, without the space that encoding puts first."""
        return b"".join(map(self.output.__getitem__, ids.tolist())).decode("utf-8", "replace")[1:]


def encode_pieces(docs: DataFrame, model_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, piece_ids, n_pieces, exact) for every row of ``docs``; a NULL text counts as empty.

    ``exact`` tells whether decoding the ids gives the text again. It fails
    only for texts that contain U+2581, which the model reads as a space.
    """
    with open(model_file, "rb") as f:
        shared = send(docs.sparkSession, PieceModel(f.read()))
    docs = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = received(shared)
        for batch in text_blocks(batches):
            texts = batch.column(1).to_pylist()
            ids = model.encode(texts)
            exact = pa.array([model.decode(i) == t for i, t in zip(ids, texts, strict=True)])
            sizes = np.array([len(i) for i in ids], dtype=np.int32)
            lists = pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32), np.concatenate(ids))
            yield pa.RecordBatch.from_arrays([batch.column(0), lists, pa.array(sizes), exact], ["doc_id", "piece_ids", "n_pieces", "exact"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(run, f"doc_id {id_type}, piece_ids array<int>, n_pieces int, exact boolean")


def decode_pieces(encoded: DataFrame, model_file: str) -> DataFrame:
    """(doc_id, text) from the ids of ``encode_pieces``; NULL ids give an empty text."""
    with open(model_file, "rb") as f:
        shared = send(encoded.sparkSession, PieceModel(f.read()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = received(shared)
        for batch in batches:
            texts = [model.decode(np.array(ids or [], dtype=np.int32)) for ids in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], ["doc_id", "text"])

    id_type = encoded.schema["doc_id"].dataType.simpleString()
    return encoded.select("doc_id", "piece_ids").mapInArrow(run, f"doc_id {id_type}, text string")
