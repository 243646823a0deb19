"""SentencePiece encoding and decoding of whole tables, word by word over a shared-prefix trie.

The vocabulary is a SentencePiece model, of scored pieces (unigram) or of byte-pair merges, and the ids equal the
ones its own library gives.  Blanks become the piece alphabet's mark, and texts are cut into words wherever no piece
holds both neighbouring characters.  Each batch's new distinct words are sorted, which lays them out as a trie in
depth-first order: going from one word to the next, the forward states of their common prefix are kept.

With scored pieces the state of a prefix is the score of its best segmentation and that one's last piece, as in the
Viterbi algorithm.  With merges each prefix has one valid segmentation, and its last piece is the state; a longer
prefix adds the one piece that the vocabulary's merges would not fuse differently with the piece before it.

A null text gives null, an empty one no ids.  Decoding gives back the text; only a literal marker character
comes back as a blank, as in the library.  A scored vocabulary may normalize texts first and may lack byte pieces;
decoding then gives the normalized text, without the characters that the vocabulary doesn't know.
"""

from __future__ import annotations

import os
from array import array
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from ledgerlens.session import ship_package

MARK = "▁"
MODEL_FILE = "piece_bpe_32k.model"
CACHED_WORDS = 200_000
TAIL = 5
#: How much worse than the worst piece a character is that the vocabulary lacks.
UNKNOWN_PENALTY = 10.0


def parts_of(word: str, last: list[str]) -> list[str]:
    """The pieces of a word, from the last piece of each of its prefixes."""
    parts, end = [], len(word)
    while end:
        parts.append(last[end])
        end -= len(last[end])
    return parts[::-1]


class Pieces:
    """A vocabulary of byte-pair merges, with what they do."""

    def __init__(self, model: bytes):
        own = SentencePieceProcessor(model_proto=model)
        every = range(own.get_piece_size())
        plain = [k for k in every if not (own.is_control(k) or own.is_unknown(k) or own.is_byte(k) or own.is_unused(k))]
        self.ids = {own.id_to_piece(k): k for k in plain}
        self.scores = {own.id_to_piece(k): own.get_score(k) for k in plain}
        self.bytes = {int(own.id_to_piece(k)[3:5], 16): k for k in every if own.is_byte(k)}
        self.endings: dict[str, set[int]] = {}  # the lengths of the pieces with the same last characters
        for piece in self.ids:
            self.endings.setdefault(piece[-TAIL:], set()).add(len(piece))
        self.sizes: dict[str, list[int]] = {}
        letters = sorted(set().union(*(p for p in self.ids if len(p) > 1)))
        self.letter = np.zeros(0x110000, np.int16)  # 0: in no piece but its own
        self.letter[[ord(c) for c in letters]] = np.arange(1, len(letters) + 1)
        self.together = np.zeros((len(letters) + 1, len(letters) + 1), bool)
        for piece in self.ids:
            at = self.letter[[ord(c) for c in piece]]
            self.together[at[:-1], at[1:]] = True
        texts = [b"" if own.is_control(k) or own.is_unknown(k) else own.id_to_piece(k).replace(MARK, " ").encode()
                 for k in every]
        for byte, k in self.bytes.items():
            texts[k] = bytes([byte])
        self.texts = pa.array(texts, pa.binary())
        self.fits: dict[tuple[str, str], bool] = {}
        self.words: dict[str, bytes] = {}

    def merged(self, text: str) -> list[str]:
        """Fuse the neighbouring pieces with the best score, the leftmost first, until none fit."""
        parts, score = list(text), self.scores.get
        fused = [score(a + b, -np.inf) for a, b in zip(parts, parts[1:], strict=False)]
        while fused and (best := max(fused)) > -np.inf:
            k = fused.index(best)
            parts[k:k + 2] = [parts[k] + parts[k + 1]]
            del fused[k]
            if k:
                fused[k - 1] = score(parts[k - 1] + parts[k], -np.inf)
            if k < len(fused):
                fused[k] = score(parts[k] + parts[k + 1], -np.inf)
        return parts

    def fit(self, before: str, piece: str) -> bool:
        """Whether the merges of both pieces' text leave exactly these two."""
        key = before, piece
        if (known := self.fits.get(key)) is None:
            if len(self.fits) > 2 * CACHED_WORDS:
                self.fits.clear()
            known = self.fits[key] = self.merged(before + piece) == ([before, piece] if before else [piece])
        return known

    def sizes_ending(self, tail: str) -> list[int]:
        """The lengths, longest first, of the pieces that may end in ``tail``, a word's last characters so far."""
        if len(self.sizes) > CACHED_WORDS:
            self.sizes.clear()
        found = {1}.union(*(self.endings.get(tail[k:], ()) for k in range(len(tail))))
        self.sizes[tail] = sorted(found, reverse=True)
        return self.sizes[tail]

    def encode_sorted(self, words: Iterable[str]) -> Iterator[tuple[str, list[str]]]:
        """The pieces of each word; ``words`` are sorted, so that common prefixes follow each other."""
        ids, fits, sizes = self.ids, self.fits, self.sizes
        before, last = "", [""]  # last[k]: the last piece of the first k characters
        for word in words:
            shared = len(os.path.commonprefix((before, word)))
            del last[shared + 1:]
            for end in range(shared + 1, len(word) + 1):
                tail = word[max(0, end - TAIL):end]
                for size in sizes.get(tail) or self.sizes_ending(tail):
                    piece = word[end - size:end] if size <= end else ""
                    if piece in ids or size == 1:
                        known = fits.get((last[end - size], piece))
                        if known or known is None and self.fit(last[end - size], piece):
                            last.append(piece)
                            break
            before = word
            yield word, parts_of(word, last)

    def numbers(self, piece: str) -> list[int]:
        """A piece's id, or its bytes' ids if the vocabulary lacks the character."""
        known = self.ids.get(piece)
        return [known] if known is not None else [self.bytes[b] for b in piece.encode("utf-8", "surrogatepass")]

    def marked(self, text: str) -> str:
        """The text with marks for blanks, and one before it."""
        return MARK + text.replace(" ", MARK)

    def words_of(self, text: str) -> list[str]:
        """The marked text, cut where no piece reaches across."""
        if not text:
            return []
        marked = self.marked(text)
        at = self.letter[np.frombuffer(marked.encode("utf-32-le", "surrogatepass"), np.uint32)]
        cuts = (np.flatnonzero(~self.together[at[:-1], at[1:]]) + 1).tolist()
        return [marked[a:b] for a, b in zip([0, *cuts], [*cuts, len(marked)], strict=True)]

    def encode(self, texts: list[str | None]) -> list[bytes | None]:
        """The ids of each text as 32-bit integers."""
        split = [self.words_of(text or "") for text in texts]
        if len(self.words) > CACHED_WORDS:
            self.words.clear()
        new = set().union(*split).difference(self.words)
        for word, parts in self.encode_sorted(sorted(new)):
            self.words[word] = array("i", [n for p in parts for n in self.numbers(p)]).tobytes()
        return [None if text is None else b"".join(map(self.words.__getitem__, words))
                for text, words in zip(texts, split, strict=True)]

    def decode(self, ids: pa.ListArray) -> list[str | None]:
        """The text of each list of ids, without the first word's blank."""
        places = ids.offsets.to_numpy()
        parts = self.texts.take(ids.values[places[0]:places[-1]])
        lists = pa.ListArray.from_arrays(pa.array(places - places[0]), parts, mask=ids.is_null())
        return [text if text is None else text.removeprefix(b" ").decode("utf-8", "replace")
                for text in pc.binary_join(lists, b"").to_pylist()]


class ScoredPieces(Pieces):
    """A vocabulary of scored pieces: a text's segmentation is the one with the greatest sum of scores."""

    def __init__(self, model: bytes):
        super().__init__(model)
        self.own = SentencePieceProcessor(model_proto=model)
        self.unknown = min(self.scores.values(), default=0.0) - UNKNOWN_PENALTY

    def encode_sorted(self, words: Iterable[str]) -> Iterator[tuple[str, list[str]]]:
        """The best pieces of each word; ``words`` are sorted, so that common prefixes follow each other."""
        before, best, last = "", [0.0], [""]  # best[k], last[k]: score and last piece of the best path to character k
        for word in words:
            shared = len(os.path.commonprefix((before, word)))
            del best[shared + 1:], last[shared + 1:]
            for end in range(shared + 1, len(word) + 1):
                most, chosen = -np.inf, ""
                tail = word[max(0, end - TAIL):end]
                for size in self.sizes.get(tail) or self.sizes_ending(tail):  # of equal paths, the longest last piece
                    if size > end:
                        continue
                    piece = word[end - size:end]
                    score = best[end - size] + self.scores.get(piece, self.unknown if size == 1 else -np.inf)
                    if score > most:
                        most, chosen = score, piece
                best.append(most)
                last.append(chosen)
            before = word
            yield word, parts_of(word, last)

    def numbers(self, piece: str) -> list[int]:
        return super().numbers(piece) if self.bytes else [self.ids.get(piece, self.own.unk_id())]

    def marked(self, text: str) -> str:
        return self.own.normalize(text)

    def encode(self, texts: list[str | None]) -> list[bytes | None]:
        """The ids of each text as 32-bit integers; neighbouring unknown characters share one id."""
        found = super().encode(texts)
        if self.bytes:
            return found
        for k, ids in enumerate(found):
            unknown = np.frombuffer(ids or b"", np.int32) == self.own.unk_id()
            if (again := unknown[1:] & unknown[:-1]).any():
                found[k] = np.frombuffer(ids, np.int32)[np.append(True, ~again)].tobytes()
        return found


_LOADED: dict[bytes, Pieces] = {}


def loaded(model: bytes) -> Pieces:
    """One vocabulary, with its cached words, for all tasks of a Python worker."""
    if model not in _LOADED:
        scored = ModelProto.FromString(model).trainer_spec.model_type == TrainerSpec.UNIGRAM
        _LOADED[model] = (ScoredPieces if scored else Pieces)(model)
    return _LOADED[model]


def read_model(folder: str | None = None) -> bytes:
    """The model file's bytes, from ``folder`` or the one that TOKENIZER_DIR names; they travel with the tasks."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], MODEL_FILE), "rb") as file:
        return file.read()


def add_ids(batches: Iterator[pa.RecordBatch], model: bytes, text: str, ids: str) -> Iterator[pa.RecordBatch]:
    """The batches, cut smaller, with the ids of the column ``text`` at the end."""
    pieces = loaded(model)
    for whole in batches:
        for start in range(0, len(whole), 500):
            batch = whole.slice(start, 500)
            found = pieces.encode(batch.column(text).to_pylist())
            ends = np.cumsum([0, *(len(f or b"") // 4 for f in found)], dtype=np.int32)
            values = pa.array(np.frombuffer(b"".join(f or b"" for f in found), np.int32))
            lists = pa.ListArray.from_arrays(pa.array(ends), values, mask=pa.array([f is None for f in found]))
            yield pa.RecordBatch.from_arrays([*batch.columns, lists], [*batch.schema.names, ids])


def add_texts(batches: Iterator[pa.RecordBatch], model: bytes, ids: str, text: str) -> Iterator[pa.RecordBatch]:
    """The batches, cut smaller, with the text of the column ``ids`` at the end."""
    pieces = loaded(model)
    for whole in batches:
        for start in range(0, len(whole), 500):
            batch = whole.slice(start, 500)
            texts = pa.array(pieces.decode(batch.column(ids)), pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns, texts], [*batch.schema.names, text])


def encode_pieces(docs: DataFrame, model: bytes, text: str = "text", ids: str = "piece_ids") -> DataFrame:
    """``docs`` with the array column ``ids`` added, or replaced if there is one of that name."""
    docs = docs.drop(ids)
    ship_package(docs.sparkSession)
    return docs.mapInArrow(lambda batches: add_ids(batches, model, text, ids),
                           T.StructType([*docs.schema, T.StructField(ids, T.ArrayType(T.IntegerType()))]))


def decode_pieces(docs: DataFrame, model: bytes, ids: str = "piece_ids", text: str = "decoded_text") -> DataFrame:
    """``docs`` with the column ``text`` added, or replaced, holding what the ids say."""
    docs = docs.drop(text)
    ship_package(docs.sparkSession)
    return docs.mapInArrow(lambda batches: add_texts(batches, model, ids, text),
                           T.StructType([*docs.schema, T.StructField(text, T.StringType())]))


def round_trip(docs: DataFrame, folder: str | None = None) -> DataFrame:
    """Every document's ids, and whether decoding them gives the text back; one Python worker does both."""
    ship_package(docs.sparkSession)
    model = read_model(folder)

    def there_and_back(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoded = add_ids(batches, model, "text", "piece_ids")
        for batch in add_texts(encoded, model, "piece_ids", "decoded"):
            same = [a == (b if b is None else b.replace(MARK, " ")) for a, b in
                    zip(batch.column("decoded").to_pylist(), batch.column("text").to_pylist(), strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("piece_ids"), pa.array(same, pa.bool_())],
                                             ["doc_id", "piece_ids", "same_text"])

    return (docs.select(F.col("doc_id").cast("long"), "text")
            .mapInArrow(there_and_back, "doc_id long, piece_ids array<int>, same_text boolean")
            .select("doc_id", "piece_ids", F.coalesce(F.size("piece_ids"), F.lit(0)).cast("long").alias("n_pieces"),
                    "same_text"))
