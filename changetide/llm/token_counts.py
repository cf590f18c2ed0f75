"""Token counts of a unigram tokenizer without building its tokens.

An Aho-Corasick automaton finds every vocabulary piece in a word.  A Viterbi
pass then keeps, for each end, the best score and the number of pieces that
reach it.  Ties follow the tokenizers library: among equal scores the path
whose last piece is longest wins.  A character that no piece matches alone
may be passed as unknown, at ``UNKNOWN_PENALTY`` below the lowest score;
unknown characters in a row are one token.
"""

from __future__ import annotations

import math

import ahocorasick
from pyspark.sql import DataFrame

from changetide.llm.texts import map_texts

UNKNOWN_PENALTY = 10.0
MARK = "▁"
_CACHED_WORDS = 400_000


def ranked_pieces(path: str) -> list[tuple[str, float]]:
    """Pieces of a sentencepiece model, scored by Zipf's law from their rank.

    This makes a unigram vocabulary of any ranked one; control, unknown and
    byte pieces are left out.
    """
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    special = lambda i: model.is_control(i) or model.is_unknown(i) or model.is_byte(i)
    pieces = [model.id_to_piece(i) for i in range(model.get_piece_size()) if not special(i)]
    return [(piece, -math.log(rank + 10)) for rank, piece in enumerate(pieces)]


class PieceCounter(dict):
    """Number of tokens by word (a blank, written as a mark, and what follows it)."""

    def __init__(self, pieces: list[tuple[str, float]]):
        super().__init__()
        self.pieces = pieces
        self.unknown = min((s for _, s in pieces), default=0.0) - UNKNOWN_PENALTY
        self.automaton = ahocorasick.Automaton()
        for piece, score in pieces:
            self.automaton.add_word(piece, (len(piece), score))
        if pieces:
            self.automaton.make_automaton()

    def __reduce__(self):
        return PieceCounter, (self.pieces,)

    def __missing__(self, word: str) -> int:
        self[word] = count = self._best(MARK + word)
        return count

    def _best(self, word: str) -> int:
        size = len(word)
        found: list[list | None] = [None] * size
        for end, piece in self.automaton.iter(word) if self.pieces else ():
            if found[end] is None:
                found[end] = [piece]
            else:
                found[end].append(piece)
        scores, counts, unknown = [0.0] * (size + 1), [0] * (size + 1), [False] * (size + 1)
        for end, pieces in enumerate(found, 1):
            best, count, alone = -math.inf, 0, False
            for length, score in pieces or ():  # longest first
                score += scores[end - length]
                if score > best:
                    best, count = score, counts[end - length] + 1
                alone = alone or length == 1
            if not alone and scores[end - 1] + self.unknown > best:
                best = scores[end - 1] + self.unknown
                count, unknown[end] = counts[end - 1] + (not unknown[end - 1]), True
            scores[end], counts[end] = best, count
        return counts[size]

    def count(self, text: str) -> int:
        """Tokens of a whole text; blanks begin words and the text begins with one."""
        if not text:
            return 0
        if len(self) > _CACHED_WORDS:
            self.clear()
        words = text.replace(MARK, " ").split(" ")
        total = sum(map(self.__getitem__, words))
        return total - self[""] if not words[0] else total


def count_tokens(docs: DataFrame, pieces: list[tuple[str, float]]) -> DataFrame:
    """doc_id and n_tokens of every document; null and empty texts have none.

    Repeated rows are counted each; other columns are not read.
    """
    counter = PieceCounter(pieces)

    def run(rows, texts):
        return {"doc_id": rows[0], "n_tokens": [counter.count((t or b"").decode()) for t in texts]}

    return map_texts(docs, ["doc_id"], run, "doc_id bigint, n_tokens bigint")
