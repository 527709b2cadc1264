"""Number of word pieces of a text under greedy longest match, in one pass over its characters.

The vocabulary is a trie. Where no arc goes on from a state, its failure link
leads to the state of what is left after the longest pieces at its start are
taken off, and the number of those pieces is stored with the state. So a word
costs a step for each character and no piece is ever built.
"""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from draftwise.llm import spans
from draftwise.llm.store import read_table

# Stands for the white space before a word in the vocabulary.
WORD_START = "▁"

# Bytes of text whose words are looked at together, each different word once.
_TOGETHER = 8 << 20


def vocabulary(model_file: str) -> list[str]:
    """The ordinary pieces of a SentencePiece model."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=model_file)
    ids = range(model.get_piece_size())
    return [model.id_to_piece(i) for i in ids if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]


class PieceCounter:
    """Counts the pieces that greedy longest match takes from a word.

    A character that is no piece counts as one piece for each of its UTF-8 bytes.
    """

    def __init__(self, pieces: list[str]):
        self._next: list[dict[str, int]] = [{}]
        self._fail = [0]
        self._taken = [0]
        whole = {0: False}
        for piece in pieces:
            state = 0
            for char in piece:
                if char not in self._next[state]:
                    self._next[state][char] = len(self._next)
                    whole[len(self._next)] = False
                    self._next.append({})
                state = self._next[state][char]
            whole[state] = state > 0
        self._fail = [0] * len(self._next)
        self._taken = [0] * len(self._next)
        level = [0]
        while level:  # shorter prefixes first
            following = []
            for parent in level:
                for char, state in self._next[parent].items():
                    if whole[state]:
                        self._taken[state] = 1
                    elif not parent:
                        self._taken[state] = len(char.encode())
                    else:
                        rest, taken = self._step(self._fail[parent], char)
                        self._fail[state], self._taken[state] = rest, self._taken[parent] + taken
                    following.append(state)
            level = following

    def _step(self, state: int, char: str) -> tuple[int, int]:
        """The state after ``char`` and the number of pieces taken off on the way."""
        taken = 0
        while char not in self._next[state]:
            if not state:
                return 0, taken + len(char.encode())
            taken += self._taken[state]
            state = self._fail[state]
        return self._next[state][char], taken

    def __call__(self, word: str) -> int:
        state = total = 0
        arcs, fail, taken = self._next, self._fail, self._taken
        for char in word:
            following = arcs[state].get(char)
            if following is None:
                following, more = self._step(state, char)
                total += more
            state = following
        while state:
            total += taken[state]
            state = fail[state]
        return total


def piece_counts(docs: DataFrame, pieces: list[str]) -> DataFrame:
    """(doc_id, n_words, n_pieces) of every row of ``docs`` (doc_id, text).

    A word is a run of characters other than ASCII white space and is matched
    with the word-start mark before it. A NULL, empty or blank text has 0 of
    both. Repeated rows stay; other columns are ignored.
    """

    def run(batches):
        count = PieceCounter(pieces)
        for batch in spans.sliced(batches, "text", _TOGETHER):
            texts = spans.texts_of(batch["text"])
            words = spans.words(texts)
            _, first, which = np.unique(spans.keys(texts, words.start, words.end), return_index=True, return_inverse=True)
            each = [count(WORD_START + w) for w in spans.strings(texts, words.start[first], words.end[first])]
            total = np.concatenate([[0], np.cumsum(np.array(each, np.int64)[which])])
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(np.diff(words.first)), pa.array(np.diff(total[words.first]).astype(np.int64))],
                ["doc_id", "n_words", "n_pieces"],
            )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, n_words long, n_pieces long")


def document_piece_counts(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Word pieces of every document under a public 32,000-piece vocabulary, to plan token budgets."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return piece_counts(read_table(spark, data_dir, "documents"), vocabulary(f"{folder}/piece_bpe_32k.model"))
