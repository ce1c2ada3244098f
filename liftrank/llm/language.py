"""Language identification by cross-parsing texts with suffix automata.

A text is read as phrases, each the longest that also occurs in a language's reference text.  A suffix
automaton of the reference tells after every letter whether the phrase still occurs there.  Text in the
reference's own language needs few, long phrases.  A phrase is named by its place in the reference, which
takes more bits in a longer one; counted in bits, languages with references of different lengths compare
fairly, and the one that needs the fewest wins.

Letters are read as UTF-8 bytes in lower case, so every script has the same small alphabet.  Long texts
are read whole, in pieces that all automata read side by side.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: A language's reference is made of so many of its labelled documents at most, and holds at most so many bytes.
REFERENCE_DOCS = 200
REFERENCE_BYTES = 20_000

#: Texts are read in pieces of so many bytes, and so many pieces at once.
PIECE = 512
_AT_ONCE = 8_192
_SPACE = 32
_LETTERS = np.full(256, _SPACE, np.uint8)  # digits and punctuation are no language's own
for _byte in [*range(ord("a"), ord("z") + 1), *range(128, 256)]:
    _LETTERS[_byte] = _byte


def letters(text: str) -> np.ndarray:
    """The bytes of a text's letters in lower case, with one space for all that lies between words."""
    read = _LETTERS[np.frombuffer(text.lower().encode("utf-8", "replace"), np.uint8)]
    kept = np.ones(len(read), bool)
    kept[1:] = (read[1:] != _SPACE) | (read[:-1] != _SPACE)
    return read[kept]


def suffix_automaton(reference: bytes) -> list[dict[int, int]]:
    """The transitions of the least automaton that accepts every substring of ``reference``; state 0 is the start."""
    steps: list[dict[int, int]] = [{}]
    longest, link, last = [0], [-1], 0
    for byte in reference:
        new = len(steps)
        steps.append({})
        longest.append(longest[last] + 1)
        link.append(0)
        at = last
        while at >= 0 and byte not in steps[at]:
            steps[at][byte] = new
            at = link[at]
        if at >= 0:
            reached = steps[at][byte]
            if longest[reached] == longest[at] + 1:
                link[new] = reached
            else:  # the state also stands for longer substrings, which do not end here: part them
                parted = len(steps)
                steps.append(dict(steps[reached]))
                longest.append(longest[at] + 1)
                link.append(link[reached])
                while at >= 0 and steps[at].get(byte) == reached:
                    steps[at][byte] = parted
                    at = link[at]
                link[reached] = link[new] = parted
        last = new
    return steps


class PhraseCounter:
    """Counts the phrases of many pieces of text at once.

    ``table`` holds, for each state and symbol, twice the place of the next state's row, plus one where
    a phrase ends and the next one starts with this symbol.  Symbol 0 fills short pieces up.
    """

    def __init__(self, reference: bytes) -> None:
        steps = suffix_automaton(reference)
        known = sorted(steps[0])
        self.symbols = np.full(256, len(known) + 1, np.int32)
        self.symbols[known] = np.arange(1, len(known) + 1)
        width = len(known) + 2
        start = np.ones(width, np.int32)  # a byte that the reference lacks only ends a phrase
        for byte, state in steps[0].items():
            start[self.symbols[byte]] = 2 * width * state + 1
        table = np.tile(start, (len(steps), 1))
        table[:, 0] = 2 * width * np.arange(len(steps))
        ways = np.array([(state, byte, to) for state, known in enumerate(steps) for byte, to in known.items()], np.int64).reshape(-1, 3)
        table[ways[:, 0], self.symbols[ways[:, 1]]] = 2 * width * ways[:, 2]
        self.table = table.ravel()
        self.bits = np.log2(max(2, len(reference)))

    def count(self, pieces: np.ndarray) -> np.ndarray:
        """Phrases in each column of ``pieces``, which holds bytes from top to bottom and zeros at the end."""
        row, phrases = np.zeros(pieces.shape[1], np.int32), np.ones(pieces.shape[1], np.int32)
        symbols = np.where(pieces > 0, self.symbols[pieces], 0)
        for column in symbols:
            step = self.table[row + column]
            phrases += step & 1
            row = step >> 1
        return phrases


@lru_cache(maxsize=1)
def _counters(references: tuple[tuple[str, bytes], ...]) -> list[PhraseCounter]:
    """Built once in each Python process."""
    return [PhraseCounter(reference) for _, reference in references]


def code_lengths(texts: list[str], references: tuple[tuple[str, bytes], ...]) -> np.ndarray:
    """Bits that each text takes in each language."""
    counters, bits = _counters(references), np.zeros((len(texts), len(references)))
    pieces: list[np.ndarray] = []
    of: list[int] = []

    def read() -> None:
        order = sorted(range(len(pieces)), key=lambda k: -len(pieces[k]))
        for first in range(0, len(order), _AT_ONCE // 8):  # pieces of like lengths need little filling
            some = order[first : first + _AT_ONCE // 8]
            block = np.zeros((len(pieces[some[0]]), len(some)), np.uint8)
            for k, piece in enumerate(some):
                block[: len(pieces[piece]), k] = pieces[piece]
            for language, counter in enumerate(counters):
                np.add.at(bits[:, language], [of[k] for k in some], counter.count(block) * counter.bits)
        pieces.clear()
        of.clear()

    for doc, text in enumerate(texts):
        found = letters(text)
        for start in range(0, len(found), PIECE):
            pieces.append(found[start : start + PIECE])
            of.append(doc)
        if len(pieces) >= _AT_ONCE:
            read()
    read()
    return bits


def fit_languages(docs: DataFrame, lang_col: str = "lang", text_col: str = "text", id_col: str = "doc_id") -> tuple[tuple[str, bytes], ...]:
    """Each language's name and reference text, from a bounded sample of the labelled documents.

    Documents without a label or without a letter teach nothing.
    """
    order = F.xxhash64(id_col)
    labelled = docs.where(F.col(lang_col).isNotNull()).withColumns({"__lang": F.col(lang_col), "__order": order})
    rank = F.row_number().over(Window.partitionBy("__lang").orderBy("__order"))
    first = labelled.select("__lang", "__order", rank.alias("rank")).where(F.col("rank") <= REFERENCE_DOCS)  # reads no text
    until = first.groupBy(F.col("__lang").alias("of")).agg(F.max("__order").alias("until"))
    # One row for each language, whose reference every task holds anyway.
    chosen = labelled.join(F.broadcast(until), (F.col("__lang") == F.col("of")) & (F.col("__order") <= F.col("until")))
    rows = chosen.select(F.col("__lang").alias("lang"), F.left(F.coalesce(text_col, F.lit("")), F.lit(REFERENCE_BYTES)).alias("text"), "__order")
    texts: dict[str, list[bytes]] = {}
    lengths: dict[str, int] = {}
    for row in rows.orderBy("lang", "__order", "text").toLocalIterator():
        if lengths.get(row.lang, 0) < REFERENCE_BYTES:
            read = letters(row.text).tobytes()
            texts.setdefault(row.lang, []).append(read)
            lengths[row.lang] = lengths.get(row.lang, 0) + len(read)
    return tuple((lang, b" ".join(parts)[:REFERENCE_BYTES]) for lang, parts in sorted(texts.items()))


def identify_language(text: Column, references: tuple[tuple[str, bytes], ...]) -> Column:
    """``struct<lang string, score double>``: the language in which a text takes the fewest bits.

    ``score`` is the language's probability if all were equally likely before, each bit halving it.
    Null texts and texts without a letter are ``und``, with score 0; so are all without a reference.
    """
    if not references:
        return F.struct(F.lit("und").alias("lang"), F.lit(0.0).alias("score"))
    names = np.array([lang for lang, _ in references], object)

    @F.arrow_udf("lang string, score double")
    def identify(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            bits = code_lengths([t.as_py() or "" for t in texts], references)
            chances = np.exp2((bits.min(1, keepdims=True) - bits).clip(-1000, 0))
            yield pa.StructArray.from_arrays([pa.array(names[bits.argmin(1)], pa.string()), pa.array(1 / chances.sum(1))], ["lang", "score"])

    unknown = F.struct(F.lit("und").alias("lang"), F.lit(0.0).alias("score"))
    return F.when(F.coalesce(text.rlike(r"\p{L}"), F.lit(False)), identify(text)).otherwise(unknown)
