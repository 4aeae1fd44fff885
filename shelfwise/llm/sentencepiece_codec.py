"""SentencePiece encoding by shared-prefix Viterbi search, and decoding."""

from __future__ import annotations

import re
import string
from collections.abc import Iterable, Iterator
from itertools import chain
from math import inf
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2

from shelfwise.llm.words import text_slices

#: Stands for a space in a model's pieces. Texts and pieces are compared with real spaces here, so a text
#: that holds this character itself keeps it, spelled in bytes.
SPACE_MARK = "▁"
#: What a character without a piece of its own costs below the lowest score of all pieces.
UNKNOWN_PENALTY = 10.0
LETTER = "[A-Za-zÀ-ɏ]"
TEXT_PIECE, BYTE_PIECE, USER_PIECE = 1, 6, 4
BPE = 2
#: Bytes encoded at a time, and words whose ids are remembered; both bound a task's memory.
CHUNK_BYTES, KNOWN_WORDS = 1 << 21, 600_000
KNOWN_PAIRS = 1_000_000
SPACED = re.compile(" +[^ ]*")


class MergeOrder:
    """Tells which pieces can stand side by side after byte-pair encoding.

    ``rank`` holds the pieces that merges make; those of lower rank are made first, and of equal rank the leftmost.
    ``known`` remembers the answers for up to ``KNOWN_PAIRS`` pairs.
    """

    def __init__(self, rank: dict[str, float]):
        self.rank = rank
        self.halves: dict[str, tuple[str, str] | None] = {}
        self.known: dict[tuple[str, str], bool] = {}

    def stay_apart(self, left: str, right: str) -> bool:
        """Whether the merges of the two pieces' joined text lead to these two pieces; the left one may be empty."""
        if len(self.known) >= KNOWN_PAIRS:
            self.known.clear()
        answer = self.made(right) and (not left or self.made(left) and self._no_merge_between(left, right, inf))
        self.known[left, right] = answer
        return answer

    def made(self, piece: str) -> bool:
        """Whether merging the piece's own text leads to the piece."""
        return len(piece) == 1 or self._split(piece) is not None

    def _split(self, piece: str) -> tuple[str, str] | None:
        """The two pieces whose merge makes this one; None if other merges prevent it."""
        if piece not in self.halves:
            ways = ((piece[:k], piece[k:]) for k in range(1, len(piece)))
            known = (w for w in ways if all(len(x) == 1 or x in self.rank and self.made(x) for x in w))
            self.halves[piece] = next((w for w in known if self._no_merge_between(*w, self.rank[piece])), None)
        return self.halves[piece]

    def _no_merge_between(self, left: str, right: str, limit: float) -> bool:
        """Undo the merges of both pieces, last ones first. At no time may the two symbols at the border have a
        merge that comes before the one undone last, as it would have joined them."""
        inclusive = False
        while True:
            across = self.rank.get(left + right, inf)
            if across < limit or inclusive and across == limit:
                return False
            of_left, of_right = (self.rank[x] if len(x) > 1 else -inf for x in (left, right))
            if of_left == of_right == -inf:
                return True
            # Of equal merges the leftmost comes first: one inside the left piece before, one inside the right after.
            if of_left > of_right:
                limit, inclusive, left = of_left, False, self._split(left)[1]
            else:
                limit, inclusive, right = of_right, True, self._split(right)[0]


class PieceModel:
    """The pieces and scores of a SentencePiece model file.

    In a unigram model, a word's encoding is the sequence of pieces with the largest sum of scores. Where several
    have the largest sum, the one whose last piece is longest wins. In a BPE model, scores say which neighbours are
    merged first, and the encoding is what those merges leave. Characters without a piece are spelled in UTF-8 byte pieces.
    """

    def __init__(self, model: bytes):
        proto = sentencepiece_model_pb2.ModelProto.FromString(model)
        spec = proto.normalizer_spec
        if spec.precompiled_charsmap or spec.remove_extra_whitespaces or not (spec.escape_whitespaces and spec.add_dummy_prefix):
            raise ValueError("only models that put a space before a text, and else leave it as it is, are supported")
        pieces = {p.piece.replace(SPACE_MARK, " "): (p.score, k) for k, p in enumerate(proto.pieces) if p.type in (TEXT_PIECE, USER_PIECE)}
        if any(" " in piece.lstrip(" ") for piece in pieces):
            raise ValueError("a piece reaches over the start of a word")
        spelled = {int(p.piece[1:-1], 16): k for k, p in enumerate(proto.pieces) if p.type == BYTE_PIECE}
        if len(spelled) != 256:
            raise ValueError("the model has no byte pieces to spell unknown characters with")
        self.bytes = [spelled[b] for b in range(256)]
        self.unknown = min(score for score, _ in pieces.values()) - UNKNOWN_PENALTY
        self.ids = {piece: k for piece, (_, k) in pieces.items()}
        self.merges = None
        if proto.trainer_spec.model_type == BPE:
            if any(p.type == USER_PIECE for p in proto.pieces):
                raise ValueError("BPE models with pieces defined by users are not supported")
            self.merges = MergeOrder({piece: -score for piece, (score, _) in pieces.items() if len(piece) > 1})
        #: The score of every ending of a piece; minus infinity if it is no piece itself.
        self.endings = {x[k:]: -inf for x in pieces for k in range(len(x))} | {x: score for x, (score, _) in pieces.items()}
        texts = {k: piece.encode() for piece, (_, k) in pieces.items()} | {k: bytes([b]) for b, k in spelled.items()}
        self.texts = [texts.get(k, b"") for k in range(len(proto.pieces))]
        # No piece goes on over a control character that no piece holds, nor from a letter to a sign that follows
        # a letter in none. A marked word (a word with the spaces before it) is searched in parts that end there.
        alone = re.escape("".join(c for c in map(chr, range(32)) if c not in self.endings)) or "\\0"
        joined = "".join(x for x in pieces if re.search(f"{LETTER}[^\\w ]", x))
        signs = re.escape("".join(c for c in string.punctuation if not re.search(LETTER + re.escape(c), joined))) or "\\0"
        self.part = re.compile(f" *{LETTER}+(?=[{signs}])| *[^ {alone}]+| +|[{alone}]")

    def encode_words(self, words: Iterable[str]) -> Iterator[tuple[str, tuple[int, ...]]]:
        """The piece ids of every part of a marked word, each given once.

        The words are visited in sorted order, which is the depth-first order of their trie. ``last`` and
        ``scores`` hold the forward search on the path from the root to the current word's end: what
        belongs to the prefix that a word shares with the one before is kept, and only the rest is
        searched.
        """
        search = self._search_merges if self.merges else self._search_scores
        last: list[str] = [""]  # last piece of the best path to here
        scores: list[float] = [0.0]
        before = ""
        for word in sorted(words):
            shared = len(commonprefix((before, word)))
            del last[shared + 1 :], scores[shared + 1 :]
            search(word, last, scores)
            before = word
            ids, end = [], len(word)
            while end:
                piece = last[end]
                known = self.ids.get(piece)
                if known is not None:
                    ids.append(known)
                else:
                    ids.extend(self.bytes[b] for b in reversed(piece.encode()))
                end -= len(piece)
            yield word, tuple(reversed(ids))

    def _search_scores(self, word: str, last: list[str], scores: list[float]) -> None:
        """Extend the search to the word's end: each prefix ends in the piece that gives the largest sum of scores."""
        endings, unknown = self.endings.get, self.unknown
        for end in range(len(last), len(word) + 1):
            first = end - 1
            best = scores[first] + unknown
            for start in range(first, -1, -1):
                ending = endings(word[start:end])
                if ending is None:
                    break
                score = scores[start] + ending
                if score >= best:
                    best, first = score, start
            scores.append(best)
            last.append(word[first:end])

    def _search_merges(self, word: str, last: list[str], scores: list[float]) -> None:
        """Extend the search to the word's end: each prefix ends in the one piece that its merges leave beside the
        last piece before it. Merges have no sums, so ``scores`` stays as it is."""
        endings, known, stay_apart = self.endings.get, self.merges.known.get, self.merges.stay_apart
        for end in range(len(last), len(word) + 1):
            found = word[end - 1]
            for start in range(end - 1, -1, -1):
                piece = word[start:end]
                ending = endings(piece)
                if ending is None:
                    break
                if ending > -inf:
                    apart = known((last[start], piece))
                    if apart is None:
                        apart = stay_apart(last[start], piece)
                    if apart:
                        found = piece
                        break
            last.append(found)

    def encode(self, texts: list[str], known: dict[str, tuple[int, ...]]) -> list[list[int]]:
        """Piece ids of each text. ``known`` maps marked words, without their first space, to ids; it grows."""
        marked = [x.split(" ") if x and x[0] != " " and "  " not in x else [w[1:] for w in SPACED.findall(" " + x)] if x else [] for x in texts]
        if len(known) > KNOWN_WORDS:
            known.clear()
        parts = {word: self.part.findall(" " + word) for word in set(chain.from_iterable(marked)).difference(known)}
        found = dict(self.encode_words(set(chain.from_iterable(parts.values()))))
        known.update((word, tuple(chain.from_iterable(map(found.__getitem__, x)))) for word, x in parts.items())
        return [list(chain.from_iterable(map(known.__getitem__, words))) for words in marked]

    def decode(self, ids: Iterable[int]) -> str:
        """The text of a sequence of piece ids; control pieces have none."""
        return b"".join(map(self.texts.__getitem__, ids)).decode("utf-8", "replace").removeprefix(" ")


def encode_documents(docs: DataFrame, model: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id``, ``token_ids`` and ``lossless`` of every document.

    Whole texts are encoded where they are read, without a shuffle: each task searches every distinct
    word once. ``lossless`` tells whether the ids decode to the very same text. A null text has null
    ids and is lossless; an empty one has no ids. Repeated rows and rows without an id are kept.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def batches(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec, known = PieceModel(shared.value), {}
        for batch in source:
            for rows in text_slices(batch, 1, CHUNK_BYTES):
                texts = rows.column(1).to_pylist()
                ids = codec.encode([x or "" for x in texts], known)
                lossless = [codec.decode(k) == (x or "") for k, x in zip(ids, texts)]
                ids = [None if x is None else k for k, x in zip(ids, texts)]
                arrays = [rows.column(0), pa.array(ids, pa.list_(pa.int32())), pa.array(lossless, pa.bool_())]
                yield pa.RecordBatch.from_arrays(arrays, ["id", "token_ids", "lossless"])

    rows = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(batches, "id bigint, token_ids array<int>, lossless boolean")


def decode_documents(encoded: DataFrame, model: bytes, id_col: str = "id", ids_col: str = "token_ids") -> DataFrame:
    """``id`` and ``text`` of every row of piece ids; null ids give a null text."""
    shared = encoded.sparkSession.sparkContext.broadcast(model)

    def batches(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = PieceModel(shared.value)
        for batch in source:
            texts = [None if x.as_py() is None else codec.decode(x.as_py()) for x in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], ["id", "text"])

    rows = encoded.select(F.col(id_col).cast("bigint").alias("id"), F.col(ids_col).alias("ids"))
    return rows.mapInArrow(batches, "id bigint, text string")
