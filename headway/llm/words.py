"""Words of many texts at once, as NumPy arrays over their UTF-8 bytes.

The operators that need Python read Arrow batches.  Their texts already lie end
to end in one buffer, so lower-casing, splitting and hashing are a few array
operations per batch instead of a loop over words.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Bytes with A-Z lower-cased.
LOWER = np.frombuffer(bytes(range(256)).lower(), np.uint8)
#: Word bytes when words end at white space.
NOT_SPACE = ~np.isin(np.arange(256), list(b" \t\n\v\f\r"))
#: Word bytes when words are digits, letters and whatever lies beyond ASCII.
LETTER_OR_DIGIT = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])

#: Odd multipliers of the word hash and its last mixing step.
BASE, MIX = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts, a line feed after each, and the offset at which each begins (and the last ends)."""
    end, feed = (pa.scalar(x, pa.large_string()) for x in ("", "\n"))
    texts = pc.binary_join_element_wise(pc.fill_null(texts, "").cast(pa.large_string()), end, feed)
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    return np.frombuffer(data, np.uint8)[at[0] : at[-1]], at - at[0]


@dataclass
class Words:
    """Words of a run of texts: byte ranges, and each text's first byte and first word (the last entry ends the last text)."""

    data: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    @property
    def text_of(self) -> np.ndarray:
        """The text that each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)

    def hashes(self, *prefixes: int) -> list[np.ndarray]:
        """64-bit hashes of the words, then of their first ``n`` bytes for each of ``prefixes``.

        A polynomial over the bytes, summed once for the whole buffer: a word's
        sum is a difference of running totals, scaled back by its start.
        """
        n = len(self.data)
        power = np.multiply.accumulate(np.full(n + 1, BASE))
        scale = np.multiply.accumulate(np.full(n + 1, np.uint64(pow(int(BASE), -1, 2**64))))
        letters = np.random.default_rng(1).integers(1, 2**63, 256, dtype=np.uint64)
        total = np.zeros(n + 1, np.uint64)
        np.cumsum(letters[self.data] * power[:n], out=total[1:])
        out = []
        for end in [self.ends, *(np.minimum(self.starts + p, self.ends) for p in prefixes)]:
            out.append(mixed((total[end] - total[self.starts]) * scale[self.starts]))
        return out


def mixed(h: np.ndarray) -> np.ndarray:
    """Spreads the entropy of 64-bit hashes over all their bits."""
    h = (h ^ (h >> np.uint64(32))) * MIX
    return h ^ (h >> np.uint64(29))


def split_words(texts: pa.Array, word_bytes: np.ndarray) -> Words:
    """Lower-cases A-Z and splits each text into runs of ``word_bytes``, which hold no line feed."""
    data, at = text_bytes(texts)
    inside = np.concatenate([[False], word_bytes[data]])
    starts = np.flatnonzero(inside[1:] & ~inside[:-1])
    ends = np.flatnonzero(inside[:-1] & ~inside[1:])
    return Words(LOWER[data], at, starts, ends, np.searchsorted(starts, at))


def slices(batch, column: str, most_bytes: int) -> Iterator:
    """The batch or table in runs of rows with at most so many bytes of text, or numbers of four bytes, or one row."""
    values = batch.column(column)
    sizes = pc.multiply(pc.list_value_length(values), 4) if pa.types.is_list(values.type) else pc.binary_length(values)
    sizes = pc.fill_null(sizes, 0)
    total = np.concatenate([[0], np.cumsum(sizes.to_numpy(zero_copy_only=False) if isinstance(sizes, pa.Array) else sizes.to_numpy())])
    row = 0
    while row < batch.num_rows:
        end = max(row + 1, int(np.searchsorted(total, total[row] + most_bytes, "right")) - 1)
        yield batch.slice(row, end - row)
        row = end


def quoted(name: str) -> str:
    """A column name that may hold dots or backticks, as Spark's expressions take it."""
    return "`" + name.replace("`", "``") + "`"


def other_columns(df: DataFrame, replaced: Iterable[str]) -> list[str]:
    """The columns of ``df`` that none of ``replaced`` names; Spark tells names apart without regard to case."""
    gone = {n.lower() for n in replaced}
    return [n for n in df.columns if n.lower() not in gone]


def add_columns(
    docs: DataFrame,
    text: str,
    fields: str,
    compute: Callable[[pa.Array], list],
    most_bytes: int = 2 << 20,
) -> DataFrame:
    """``docs`` with the columns that ``compute`` makes of runs of texts.

    ``fields`` declares the new columns; ``compute`` gets an Arrow array of
    texts and returns one array for each.  Input columns with their names, in
    whatever case, are replaced.  Memory is bounded by ``most_bytes`` and the longest text.
    """
    new = T.StructType.fromDDL(fields)
    names = other_columns(docs, new.names)
    kept = [docs.schema[n] for n in names]
    needed = docs.select(*[F.col(quoted(n)).alias(f"__{at}") for at, n in enumerate(names)], docs[text].alias("__text"))

    def run(batches):
        for batch in batches:
            for part in slices(batch, "__text", most_bytes):
                made = compute(part.column("__text"))
                columns = [part.column(at) for at in range(len(names))] + [x if isinstance(x, pa.Array) else pa.array(x) for x in made]
                yield pa.RecordBatch.from_arrays(columns, names + new.names)

    return needed.mapInArrow(run, T.StructType(kept + new.fields))
