"""Language of documents by cross-parsing entropy.

For each language a suffix automaton recognises every substring of a sample of
its text.  A document is parsed into the longest phrases that each automaton
knows, one after another; the better the sample predicts the document, the longer
and fewer the phrases.  The language that needs fewest phrases per character wins.

All automata lie in one table of next states, and the pieces of a batch of
documents advance together, one byte at a time.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from headway.llm.words import add_columns, text_bytes

#: Bytes of sample text for each language, shared evenly by its documents.
SAMPLE_BYTES = 15_000
#: Documents of each language that the sample is drawn from.
SAMPLE_ROWS = 50
#: Long documents are parsed in pieces of so many bytes, side by side.
PIECE = 256
#: The label of a text without letters.
UNDETERMINED = "und"

#: A-Z lower-cased; what is neither a letter nor beyond ASCII becomes a space.
FOLD = np.array([b if b >= 128 or chr(b).isalpha() else 32 for b in bytes(range(256)).lower()], np.uint8)


def suffix_automaton(text: bytes) -> list[dict[int, int]]:
    """Transitions of the smallest automaton that reads exactly the substrings of ``text``; state 0 is the start."""
    step, link, longest = [{}], [-1], [0]
    last = 0
    for byte in text:
        state = len(step)
        step.append({})
        longest.append(longest[last] + 1)
        link.append(0)
        at = last
        while at >= 0 and byte not in step[at]:
            step[at][byte] = state
            at = link[at]
        if at >= 0:
            target = step[at][byte]
            if longest[target] > longest[at] + 1:  # split the target: its shorter strings occur elsewhere too
                copy = len(step)
                step.append(dict(step[target]))
                longest.append(longest[at] + 1)
                link.append(link[target])
                while at >= 0 and step[at].get(byte) == target:
                    step[at][byte] = copy
                    at = link[at]
                link[target] = target = copy
            link[state] = target
        last = state
    return step


@dataclass
class CrossParser:
    """Automata of all languages in one flat table, with what a parse does next.

    A state is the offset of its row; ``table[state + letter]`` is twice the next
    state, plus one if the letter begins a phrase.  ``starts`` has the first state
    of each language.
    """

    languages: list[str]
    starts: np.ndarray
    table: np.ndarray
    letters: np.ndarray

    def phrases(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Phrases that each text needs in each language (texts x languages), and its length in bytes.

        Every piece is read twice: by itself, which tells where it leaves off, and again from
        where the piece before it left off, so that phrases run on from piece to piece.
        Parses that begin apart soon fall into step.
        """
        data, at = text_bytes(texts)
        sizes = np.diff(at) - 1
        counts = -(-sizes // PIECE)
        text = np.repeat(np.arange(len(texts)), counts)
        begin = at[text] + PIECE * (np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts, counts))
        end = np.minimum(begin + PIECE, at[text] + sizes[text])
        order = np.argsort(begin - end, kind="stable")  # longest pieces first: those still being read stay in front
        place = np.argsort(order)
        begin, end, text = begin[order], end[order], text[order]
        later = np.flatnonzero(begin > at[text])  # pieces with one before them in their text
        before = place[order[later] - 1]
        longest = int((end - begin).max(initial=0))
        read = np.minimum(begin + np.arange(longest)[:, None], len(data) - 1)
        letters = self.letters[FOLD[data]][read]
        letters_later = letters[:, later]
        live, live_later = (np.searchsorted(sizes, -np.arange(longest)) for sizes in (begin - end, (begin - end)[later]))
        needed = np.zeros((len(texts), len(self.languages)))
        for n, start in enumerate(self.starts):
            phrases, state = self.read(np.full(len(begin), start), letters, live)
            phrases[later], _ = self.read(state[before], letters_later, live_later)
            needed[:, n] = np.bincount(text, phrases, len(texts))
        return needed, sizes

    def read(self, state: np.ndarray, letters: np.ndarray, live: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Phrases begun in each piece (a column of ``letters``) when read from ``state``, and the state after it."""
        state, phrases = state.copy(), np.zeros(len(state), np.int32)
        for some, letter in zip(live, letters, strict=True):
            after = self.table[state[:some] + letter[:some]]
            phrases[:some] += after & 1
            state[:some] = after >> 1
        return phrases, state


def even_slices(texts: list[bytes], most_bytes: int) -> list[bytes]:
    """The middle of each text, all equally long but for texts that are shorter, ``most_bytes`` together at most."""
    left, share = most_bytes, 0
    for n, size in enumerate(sorted(map(len, texts))):  # what short texts leave over goes to the longer ones
        share = left // (len(texts) - n)
        if size > share:
            break
        left -= size
        share = size
    return [t[(start := max(0, len(t) - share) // 2) : start + share] for t in texts]


def learn(docs: DataFrame, key: str = "doc_id", text: str = "text", lang: str = "lang", sample_bytes: int = SAMPLE_BYTES) -> CrossParser:
    """Automata of every value of ``lang``, from a bounded sample of its documents.

    ``SAMPLE_ROWS`` documents of each language are drawn by a hash of ``key``, and equal
    slices of them make up its ``sample_bytes``, so no single document stands for a
    language.  Rows with a null language, key or text are left out; repeated ones count once.
    """
    known = docs.filter(F.col(lang).isNotNull() & F.col(key).isNotNull() & F.col(text).isNotNull())
    drawn = W.partitionBy(lang).orderBy(F.xxhash64(key), key)
    keys = known.select(key, lang).distinct().withColumn("__n", F.row_number().over(drawn)).filter(F.col("__n") <= SAMPLE_ROWS)
    chosen = known.select(key, text).join(F.broadcast(keys), key).dropDuplicates([lang, "__n"])
    middle = F.greatest(F.lit(1), F.floor((F.length(text) - sample_bytes) / 2)).cast("int")
    rows = chosen.select(lang, "__n", F.substr(text, middle, F.lit(sample_bytes))).collect()
    texts: dict[str, list] = {}
    for language, _, sample in sorted(map(tuple, rows)):
        texts.setdefault(language, []).append(sample.encode())

    folded = [FOLD[np.frombuffer(b"\n".join(even_slices(t, sample_bytes)), np.uint8)] for t in texts.values()]
    used = np.unique(np.concatenate([*folded, [32]]))
    automata = [suffix_automaton(t.tobytes()) for t in folded]
    starts = np.cumsum([0, *map(len, automata)])
    width = len(used) + 1  # the last letter stands for all that no sample has
    letters = np.full(256, len(used), np.int32)
    letters[used] = np.arange(len(used))
    table = np.zeros((starts[-1], width), np.int32)
    for start, states in zip(starts, automata, strict=False):
        known = np.full((len(states), width), -1, np.int32)
        for n, step in enumerate(states):
            for byte, after in step.items():
                known[n, letters[byte]] = after
        begins = known < 0
        begins[0] = True
        after = np.where(known < 0, np.maximum(known[0], 0), known)  # a phrase that can't go on gives way to a new one
        table[start : start + len(states)] = 2 * width * (start + after) + begins
    return CrossParser(list(texts), starts[:-1] * width, table.ravel(), letters)


def with_language(docs: DataFrame, parser: CrossParser, text: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``.

    ``score`` is how many phrases the winner saves over the runner-up, as a share
    of the latter's (1 where there is no other language).  Of equal languages the
    first by name wins, with score 0.  A null text and one without a letter are
    ``UNDETERMINED``, score 0, as is every text if no language was learned.
    """
    shared = docs.sparkSession.sparkContext.broadcast(parser.__dict__)

    def judge(texts):
        parser = CrossParser(**shared.value)
        lettered = pc.fill_null(pc.match_substring_regex(texts, r"\pL"), False).to_numpy(zero_copy_only=False)
        if not parser.languages:
            return [pa.array([UNDETERMINED] * len(texts)), np.zeros(len(texts))]
        needed, _ = parser.phrases(texts)
        ranked = np.sort(np.column_stack([needed, np.full(len(texts), np.inf)]), axis=1)
        score = np.where(lettered, 1 - ranked[:, 0] / np.maximum(ranked[:, 1], 1), 0.0)
        names = np.array([*parser.languages, UNDETERMINED], object)
        return [pa.array(names[np.where(lettered, needed.argmin(axis=1), -1)], pa.string()), score]

    return add_columns(docs, text, "lang_pred string, score double", judge)
