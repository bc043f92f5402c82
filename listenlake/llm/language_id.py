"""Language identification with unigram pieces, summed over all segmentations.

Every language has a probability for each piece of a fixed public vocabulary.  The
probability of a word is the sum over all ways to cut it into pieces, found by the
forward algorithm, and that of a text is the product over its words.  Pieces never
cross white space, so each distinct word is scored once per task and then looked up.

The probabilities are fitted by expectation maximisation on the words of a bounded
sample of labelled documents.  Any byte can also stand alone, with a small fixed
probability that is the same for all languages.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listenlake.llm.texts import blocks, prefix_hashes, substring_hashes

SAMPLE_DOCUMENTS = 500
ITERATIONS = 3
PART_BYTES = 32
MAX_CACHED_WORDS = 500_000
ROWS_AT_ONCE = 500
UNKNOWN_BYTE = 1e-7
SMOOTHING = 0.1
UNDETERMINED = "und"

_LETTER = re.compile(r"[^\W\d_]")
_WORD_START = "\u2581".encode()


class PieceModel:
    """Piece probabilities of each language, and the forward algorithm over them."""

    def __init__(self, pieces: list[str], languages: list[str]):
        self.languages = languages
        block = next(blocks(pa.array(pieces, pa.string()), 1 << 40))
        sums, down = prefix_hashes(block.data)
        self.hashes = np.unique(substring_hashes(sums, down, block.bounds[:-1], block.bounds[1:]))
        self.longest = int(np.diff(block.bounds).max())
        self.present = np.zeros(1 << 22, bool)
        self.present[self.hashes >> np.uint64(42)] = True
        self.probability = np.full((len(self.hashes), len(languages)), 1 / len(self.hashes))

    def _edges(self, parts: list[bytes]) -> Iterator[tuple[np.ndarray, list[list[tuple[int, np.ndarray, np.ndarray]]]]]:
        """Words of equal length together: their numbers, and for each end the (start, words, pieces) that fit."""
        lengths = np.array([len(part) for part in parts])
        begins = np.cumsum(lengths) - lengths
        sums, down = prefix_hashes(np.frombuffer(b"".join(parts), np.uint8))
        for length in np.unique(lengths):
            alike = np.flatnonzero(lengths == length)
            ends = []
            for end in range(1, length + 1):
                fits = []
                for start in range(max(0, end - self.longest), end):
                    hashes = substring_hashes(sums, down, begins[alike] + start, begins[alike] + end)
                    near = np.flatnonzero(self.present[hashes >> np.uint64(42)])
                    piece = np.minimum(np.searchsorted(self.hashes, hashes[near]), len(self.hashes) - 1)
                    same = self.hashes[piece] == hashes[near]
                    if same.any():
                        fits.append((start, near[same], piece[same]))
                ends.append(fits)
            yield alike, ends

    def _forward(self, ends: list, count: int) -> np.ndarray:
        """Probability of every beginning of the words, summed over its segmentations."""
        total = np.ones((len(ends) + 1, count, len(self.languages)))
        for end, fits in enumerate(ends, 1):
            total[end] = total[end - 1] * UNKNOWN_BYTE
            for start, word, piece in fits:
                total[end][word] += total[start][word] * self.probability[piece]
        return total

    def log_probability(self, parts: list[bytes]) -> np.ndarray:
        """Log probability of each word part in each language."""
        out = np.zeros((len(parts), len(self.languages)))
        for alike, ends in self._edges(parts):
            out[alike] = np.log(self._forward(ends, len(alike))[-1])
        return out

    def refit(self, parts: list[bytes], weights: np.ndarray) -> None:
        """One step of expectation maximisation on weighted word parts (a weight for each language)."""
        counts = np.full(self.probability.shape, SMOOTHING)
        for alike, ends in self._edges(parts):
            total = self._forward(ends, len(alike))
            behind = np.zeros_like(total)
            behind[-1] = weights[alike] / total[-1]
            for end in range(len(ends), 0, -1):
                behind[end - 1] += behind[end] * UNKNOWN_BYTE
                for start, word, piece in ends[end - 1]:
                    use = self.probability[piece] * behind[end][word]
                    behind[start][word] += use
                    np.add.at(counts, piece, total[start][word] * use)
        self.probability = counts / counts.sum(axis=0)


def word_parts(word: bytes) -> list[bytes]:
    """A word with its start mark, cut every 32 bytes so that no word costs more than its length."""
    return [(b"" if at else _WORD_START) + word[at : at + PART_BYTES] for at in range(0, len(word), PART_BYTES)]


def read_pieces(vocabulary: str) -> list[str]:
    """The pieces of a SentencePiece model file, without control and byte pieces."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=vocabulary)
    ids = range(model.get_piece_size())
    return [model.id_to_piece(i) for i in ids if not (model.is_control(i) or model.is_byte(i) or model.is_unknown(i))]


def fit_piece_model(labelled: DataFrame, vocabulary: str, lang_col: str = "lang", text_col: str = "text") -> PieceModel:
    """Fit piece probabilities on a sample of the labelled documents.

    The sample takes up to 500 documents of each language, spread by hash, whole; their
    words are counted before the driver gets them.  Rows without a language or a text are left out.
    """
    sample = (
        labelled.where(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull())
        .select(
            F.col(lang_col).alias("lang"),
            F.col(text_col).alias("text"),
            F.xxhash64(text_col).alias("spread"),
        )
        .groupBy("lang", F.pmod("spread", F.lit(SAMPLE_DOCUMENTS)).alias("slot"))
        .agg(F.min_by("text", "spread").alias("text"))
        .select("lang", F.explode(F.split("text", r"[\x20\x09-\x0D]+")).alias("word"))
        .where("word <> ''")
        .groupBy("lang", "word")
        .agg(F.count("*").alias("n"))
        .toPandas()
    )
    languages = sorted(sample["lang"].unique())
    model = PieceModel(read_pieces(vocabulary), languages)
    if not languages:
        return model
    table = sample.pivot(index="word", columns="lang", values="n").fillna(0.0)
    parts = [word_parts(word.encode()) for word in table.index]
    weights = np.repeat(table.to_numpy(), [len(p) for p in parts], axis=0)
    for _ in range(ITERATIONS):
        model.refit([part for p in parts for part in p], weights)
    return model


def identify_language(
    docs: DataFrame, labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", vocabulary: str | None = None
) -> DataFrame:
    """The most probable learned language of every text: (id_col, lang_pred, score).

    The score is the posterior probability with all languages alike beforehand.
    Texts that are null or have no letter are ``und`` with score 0, as is every text
    if nothing was learned.  ``vocabulary`` is the path of a SentencePiece model; by
    default ``piece_bpe_32k.model`` in the folder that TOKENIZER_DIR names.
    """
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model = docs.sparkSession.sparkContext.broadcast(fit_piece_model(labelled, vocabulary))

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scores = _WordScores(model.value)
        for batch in batches:
            for first in range(0, batch.num_rows, ROWS_AT_ONCE):
                rows = batch.slice(first, ROWS_AT_ONCE)
                found = scores.best(rows.column(1).to_pylist())
                yield pa.RecordBatch.from_arrays(
                    [rows.column(0), pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())],
                    [id_col, "lang_pred", "score"],
                )

    id_type = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(predict, f"`{id_col}` {id_type}, lang_pred string, score double")


class _WordScores:
    """Log probabilities of the words met so far; new words are scored together."""

    def __init__(self, model: PieceModel):
        self.model = model
        self._forget()

    def _forget(self) -> None:
        self.row: dict[bytes, int] = {}
        self.scores = np.zeros((0, len(self.model.languages)), np.float32)

    def _learn(self, new: list[bytes]) -> None:
        parts = [word_parts(word) for word in new]
        each = self.model.log_probability([part for p in parts for part in p])
        whole = np.add.reduceat(each, np.cumsum([0, *(len(p) for p in parts[:-1])]))
        self.row.update(zip(new, range(len(self.row), len(self.row) + len(new))))
        self.scores = np.concatenate([self.scores, whole.astype(np.float32)])

    def best(self, texts: list[str | None]) -> list[tuple[str, float]]:
        """The most probable language of each text, with its posterior probability."""
        known = bool(self.model.languages)
        words = [text.encode().split() if known and text and _LETTER.search(text) else [] for text in texts]
        if len(self.row) > MAX_CACHED_WORDS:
            self._forget()
        if new := list(set().union(*words) - self.row.keys()):
            self._learn(new)
        out = []
        for own in words:
            if not own:
                out.append((UNDETERMINED, 0.0))
                continue
            total = self.scores[[self.row[word] for word in own]].sum(axis=0, dtype=np.float64)
            chosen = int(total.argmax())
            out.append((self.model.languages[chosen], float(1 / np.exp(total - total[chosen]).sum())))
        return out
