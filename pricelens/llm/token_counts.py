"""Count the tokens of a unigram tokenizer without building them.

An Aho-Corasick automaton finds every vocabulary piece in a word at once.  For each end of a piece the
best score so far is carried together with its number of pieces, so no path is kept.  Among equal
scores the longest last piece wins, as in the tokenizer itself.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

SPACE = "▁"
UNKNOWN_PENALTY = 10.0
CACHED_WORDS = 1_000_000


def read_pieces(path: str) -> list[tuple[str, float]]:
    """The ordinary pieces of a SentencePiece model file and their scores."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    return [(model.id_to_piece(i), model.get_score(i)) for i in range(model.get_piece_size())
            if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]


class WordCounts(dict):
    """Tokens of a word with its leading space, remembered for words seen before."""

    def __init__(self, pieces: list[tuple[str, float]]):
        import ahocorasick

        self.automaton = ahocorasick.Automaton()
        for piece, score in pieces:
            self.automaton.add_word(piece, (len(piece), score))
        self.automaton.make_automaton()
        self.unknown = min(score for _, score in pieces) - UNKNOWN_PENALTY

    def __missing__(self, word: str) -> int:
        if len(self) >= CACHED_WORDS:
            self.clear()
        count = self[word] = self.count(SPACE + word)
        return count

    def count(self, word: str) -> int:
        """Tokens on the best path; neighbouring characters that no piece holds are one token."""
        best, tokens, unknown = [0.0], [0], [False]
        matches = self.automaton.iter(word)
        end, found = next(matches, (len(word), None))
        for at in range(len(word)):
            score, count, odd, single = None, 0, False, False
            while end == at:
                length, value = found
                single |= length == 1
                value += best[at + 1 - length]
                if score is None or value > score:
                    score, count = value, tokens[at + 1 - length] + 1
                end, found = next(matches, (len(word), None))
            if not single and (score is None or best[at] + self.unknown > score):
                score, count, odd = best[at] + self.unknown, tokens[at] + (not unknown[at]), True
            best.append(score)
            tokens.append(count)
            unknown.append(odd)
        return tokens[-1]

    def of(self, text: str) -> int:
        text = text.replace(SPACE, " ")
        return sum(map(self.__getitem__, text.removeprefix(" ").split(" "))) if text else 0


_loaded: dict[str, WordCounts] = {}


def count_tokens(docs: DataFrame, model_file: str) -> DataFrame:
    """``doc_id, n_tokens`` for every row of ``docs``, from its whole ``text``.

    ``model_file`` is a SentencePiece file that every worker can read; its pieces and scores are taken
    as a unigram vocabulary.  Texts begin with a space and are cut at spaces.  NULL and empty texts
    have no tokens.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if model_file not in _loaded:
            _loaded[model_file] = WordCounts(read_pieces(model_file))
        counts = _loaded[model_file]
        for batch in batches:
            n = [counts.of(text or "") for text in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(n, pa.int64())], ["doc_id", "n_tokens"])

    return docs.select("doc_id", "text").mapInArrow(count, "doc_id long, n_tokens long")
