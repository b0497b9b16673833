"""SentencePiece encoding and decoding, with giant documents encoded in parallel by a max-plus scan.

Ordinary documents go through the SentencePiece library. A giant one is cut into chunks for many tasks, though its tokens
respect no cut. What makes that possible: a token sequence is the model's encoding exactly if each pair of neighbours
encodes to itself. So a chunk can be read without its predecessors for every token that may cross its left edge. The
result is a matrix from those tokens to the ones that may cross its right edge: 0 where valid neighbours
lead from one to the other, else minus infinity. Max-plus products join matrices in any grouping; the state at each edge
then follows, and every chunk traces its own tokens back from it.

The vocabulary comes from a model file, by default ``piece_bpe_32k.model`` in the folder that the environment variable
TOKENIZER_DIR names. Decoding restores every text exactly, the library's own space mark (U+2581) included.

NULL and empty texts have no tokens. Repeated rows are encoded alike. An empty table gives an empty result.
"""

from __future__ import annotations

import os
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedpulse.llm.frames import checkpointed, read_documents

GIANT_CHARS = 100_000
CHUNK_CHARS = 16_384
ROWS_AT_ONCE = 256  # tokens are handed on in small batches, so that a task's memory does not grow with Spark's batch size
SPACE = "▁"
_OWN_SPACE_MARK = "\ud800"  # stands for U+2581 in a text; no valid text holds a lone surrogate


def default_model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


class Vocabulary:
    """The pieces of a SentencePiece BPE model, and which of them may be neighbours."""

    def __init__(self, path: str) -> None:
        self.library = library = sentencepiece.SentencePieceProcessor(model_file=path)
        ids = range(library.get_piece_size())
        self.bytes_of = [b""] * len(ids)
        self.byte_ids = [0] * 256
        self.ids: dict[str, int] = {}
        self.scores: dict[str, float] = {}
        for i in ids:
            piece = library.id_to_piece(i)
            if library.is_byte(i):
                self.byte_ids[int(piece[3:5], 16)] = i
                self.bytes_of[i] = bytes([int(piece[3:5], 16)])
            elif not (library.is_control(i) or library.is_unknown(i) or library.is_unused(i)):
                self.ids[piece], self.scores[piece] = i, library.get_score(i)
                self.bytes_of[i] = piece.replace(SPACE, " ").encode()
        self.longest = max(map(len, self.ids))
        self._pairs: dict[tuple[str, str], bool] = {}

    def neighbours(self, left: str, right: str) -> bool:
        """Whether the model splits the two joined pieces just there."""
        known = self._pairs.get((left, right))
        if known is None:
            parts = list(left + right)
            while True:
                merges = [(-self.scores[pair], k) for k in range(len(parts) - 1) if (pair := parts[k] + parts[k + 1]) in self.scores]
                if not merges:
                    break
                k = min(merges)[1]
                parts[k: k + 2] = [parts[k] + parts[k + 1]]
            known = self._pairs[left, right] = parts == [left, right]
        return known

    def spelled(self, piece: str) -> list[int]:
        """A piece's id, or its bytes' if it is a character that the vocabulary lacks."""
        known = self.ids.get(piece)
        return [known] if known is not None else [self.byte_ids[b] for b in piece.replace(_OWN_SPACE_MARK, SPACE).encode()]

    def encode(self, text: str) -> np.ndarray:
        if SPACE in text:
            return np.array(Chunk(self, marked(text), 0, len(text) + 1).whole(), np.int32)
        return np.array(self.library.encode(text), np.int32)

    def decode(self, ids: np.ndarray) -> str:
        return b"".join(map(self.bytes_of.__getitem__, ids.tolist())).decode("utf-8", "replace")[1:]


def marked(text: str) -> str:
    """A text as the model reads it: a space before it, and spaces as marks."""
    return SPACE + text.replace(SPACE, _OWN_SPACE_MARK).replace(" ", SPACE) if text else ""


class Chunk:
    """The part ``text[start:end]`` of a marked text, whose margins show what may cross its edges."""

    def __init__(self, words: Vocabulary, text: str, start: int, end: int) -> None:
        self.words, self.text, self.start, self.end = words, text, start, end
        self.reached: dict[int, dict[str, int]] = defaultdict(dict)  # by end: last piece, and a bit for each entry that leads there
        entries = [(0, "")] if start == 0 else [
            (stop - start, piece) for stop in range(start, min(len(text), start + words.longest) + 1)
            for first, piece in self._ending(stop) if first < start]
        self.entries = entries
        for k, (over, piece) in enumerate(entries):
            self.reached[start + over][piece] = 1 << k
        for stop in range(start + 1, min(len(text), end + words.longest - 1) + 1):
            for first, piece in self._ending(stop):
                if start <= first < end and first in self.reached:
                    found = 0
                    for before, bits in self.reached[first].items():
                        if not before or words.neighbours(before, piece):
                            found |= bits
                    if found:
                        self.reached[stop][piece] = self.reached[stop].get(piece, 0) | found
        self.exits = [(stop - end, piece) for stop in range(end, len(text) + 1) if stop in self.reached
                      for piece in self.reached[stop] if stop - len(piece) < end and (stop > start or not text)]

    def _ending(self, stop: int) -> Iterator[tuple[int, str]]:
        for length in range(1, min(self.words.longest, stop) + 1):
            piece = self.text[stop - length: stop]
            if length == 1 or piece in self.words.ids:
                yield stop - length, piece

    def matrix(self) -> np.ndarray:
        found = [[0.0 if self.reached[self.end + over][piece] >> k & 1 else -np.inf for over, piece in self.exits] for k in range(len(self.entries))]
        return np.array(found).reshape(len(self.entries), len(self.exits))

    def trace(self, entry: tuple[int, str], exit_: tuple[int, str]) -> list[int]:
        """The token ids after the entry up to the exit."""
        bit, pieces = 1 << self.entries.index(entry), []
        stop, piece = self.end + exit_[0], exit_[1]
        while (stop - self.start, piece) != entry:
            pieces.append(piece)
            stop -= len(piece)
            piece = next(before for before, bits in self.reached[stop].items() if bits & bit and (not before or self.words.neighbours(before, piece)))
        return [i for piece in reversed(pieces) for i in self.words.spelled(piece)]

    def whole(self) -> list[int]:
        """The ids of a text that is one chunk."""
        return self.trace(self.entries[0], next(e for e in self.exits if e[0] == 0)) if self.text else []


def max_plus(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The best way through two chunks, by entry of the first and exit of the second."""
    return (a[:, :, None] + b[None, :, :]).max(axis=1, initial=-np.inf)


def edge_states(matrices: list[np.ndarray]) -> list[int]:
    """The state at each edge of a chain of chunks, as a column of the matrix before it."""
    before, states = [matrices[0]], []
    for matrix in matrices[1:]:
        before.append(max_plus(before[-1], matrix))
    after = np.zeros((matrices[-1].shape[1], 1))
    for to_here, matrix in zip(reversed(before), reversed(matrices)):
        states.append(int((to_here[0] + after[:, 0]).argmax()))
        after = max_plus(matrix, after)
    return states[::-1]


def _chunks_of(words: Vocabulary, text: str, size: int) -> Iterator[tuple[int, str, int, int]]:
    """Number, text with margins, and bounds therein of each chunk of a marked text."""
    for number, start in enumerate(range(0, len(text), size)):
        end = min(len(text), start + size)
        low, high = max(0, start - words.longest), min(len(text), end + words.longest)
        yield number, text[low:high], start - low, end - low


def encode_giants(docs: DataFrame, model: str, chunk_chars: int) -> DataFrame:
    """Encodes rows (row, text), chunk by chunk: row, token_ids."""
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words = Vocabulary(model)
        for batch in batches:
            for row, text in zip(batch["row"], batch["text"]):
                for number, part, start, end in _chunks_of(words, marked(text), chunk_chars):
                    yield pd.DataFrame({"row": [row], "number": [number], "part": [part.encode("utf-8", "surrogatepass")],
                                        "start": [start], "end": [end]})

    def read(words: Vocabulary, part: bytes, start: int, end: int) -> Chunk:
        return Chunk(words, bytes(part).decode("utf-8", "surrogatepass"), start, end)

    def transfer(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words = Vocabulary(model)
        for batch in batches:
            chunks = [read(words, *c) for c in zip(batch["part"], batch["start"], batch["end"])]
            yield pd.DataFrame({
                "row": batch["row"], "number": batch["number"], "entries": [[f"{o}:{p}" for o, p in c.entries] for c in chunks],
                "exits": [[f"{o}:{p}" for o, p in c.exits] for c in chunks], "matrix": [c.matrix().ravel() for c in chunks]})

    def scan(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("number")
        matrices, names = [], None
        for entries, exits, flat in zip(rows["entries"], rows["exits"], rows["matrix"]):
            matrix, entries = np.asarray(flat, float).reshape(len(entries), len(exits)), list(entries)
            if names is not None:  # what leaves one chunk enters the next
                order = [entries.index(name) for name in names]
                matrix = matrix[order]
            matrices.append(matrix)
            names = list(exits)
        final = [0.0 if name.startswith("0:") else -np.inf for name in names]
        matrices[-1] = matrices[-1] + np.array(final)
        leaving = [list(exits)[k] for exits, k in zip(rows["exits"], edge_states(matrices))]
        return pd.DataFrame({"row": rows["row"], "number": rows["number"], "entry": ["0:"] + leaving[:-1], "exit": leaving})

    def trace(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words = Vocabulary(model)

        def state(name: str) -> tuple[int, str]:
            over, piece = name.split(":", 1)
            return int(over), piece

        for batch in batches:
            ids = [read(words, c.part, c.start, c.end).trace(state(c.entry), state(c.exit)) for c in batch.itertuples()]
            yield pd.DataFrame({"row": batch["row"], "number": batch["number"], "ids": ids})

    chunks = checkpointed(docs.mapInPandas(cut, "row long, number int, part binary, start int, end int").repartition("row", "number"))
    matrices = chunks.mapInPandas(transfer, "row long, number int, entries array<string>, exits array<string>, matrix array<double>")
    states = matrices.groupBy("row").applyInPandas(scan, "row long, number int, entry string, exit string")
    traced = chunks.join(states, ["row", "number"]).mapInPandas(trace, "row long, number int, ids array<int>")
    in_order = F.sort_array(F.collect_list(F.struct("number", "ids")))
    return traced.groupBy("row").agg(F.flatten(F.transform(in_order, lambda part: part["ids"])).alias("token_ids"))


def encode_documents(docs: DataFrame, model: str | None = None, giant_chars: int = GIANT_CHARS, chunk_chars: int = CHUNK_CHARS) -> DataFrame:
    """Per document: doc_id, token_ids, n_tokens, and restored: whether decoding gives the text back."""
    model = model or default_model()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = Vocabulary(model)
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(start, ROWS_AT_ONCE)
                texts = part.column("text").to_pylist()
                ids = [words.encode(text) for text in texts]
                ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
                tokens = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(ids).astype(np.int32)))
                restored = pa.array([words.decode(i) == text for i, text in zip(ids, texts)])
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), tokens, restored], ["doc_id", "token_ids", "restored"])

    @F.pandas_udf("boolean")
    def restores(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        words = Vocabulary(model)
        for ids, texts in batches:
            yield pd.Series([words.decode(np.asarray(i)) == text for i, text in zip(ids, texts)], dtype=bool)

    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    is_giant = F.char_length("text") > giant_chars
    encoded_as = T.StructType([docs.schema["doc_id"], T.StructField("token_ids", T.ArrayType(T.IntegerType())), T.StructField("restored", T.BooleanType())])
    ordinary = texts.filter(~is_giant).mapInArrow(encode, encoded_as)
    giants = checkpointed(texts.filter(is_giant).withColumn("row", F.monotonically_increasing_id()))
    encoded = giants.join(encode_giants(giants.select("row", "text"), model, chunk_chars), "row")
    both = ordinary.unionByName(encoded.select("doc_id", "token_ids", restores("token_ids", "text").alias("restored")))
    return both.select("doc_id", "token_ids", F.size("token_ids").cast("long").alias("n_tokens"), "restored")


def run_piece_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encodes every document and checks that decoding restores it."""
    return encode_documents(read_documents(spark, data_dir))
