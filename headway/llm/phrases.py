"""Document fingerprints from Lempel-Ziv phrases.

A text is parsed as by a dictionary compressor: each phrase is the shortest run of
symbols that is not in the dictionary yet, and then enters it.  Texts that would
help to compress each other share many phrases.  The set of phrases is kept as a
MinHash signature, and the share of equal places in two signatures estimates how
many phrases two texts have in common.

Symbols are words; white space only parts them.  Long words, and text in scripts that
put no spaces between words, are cut after certain characters, wherever these stand, so
that a parse falls into step again soon after an edit.

Phrases are hashed by Python's own string hash, which Spark seeds alike in all of
its workers: fingerprints compare within one Python version.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from headway.llm.words import add_columns

#: Places of a signature, and hexadecimal digits of each.
PLACES, DIGITS = 64, 4
#: Characters that end a piece: about one in four, and all beyond the first 65,536.
ENDS = "".join(re.escape(chr(c)) for c in range(0x24, 0x10000, 4) if not chr(c).isspace() and not 0xD800 <= c < 0xE000) + "\U00010000-\U0010FFFF"
#: A whole word of up to 12 characters in a script below Thai, or a piece.
SYMBOL = re.compile(rf"(?<!\S)[^\s\u0E00-\U0010FFFF]{{1,12}}(?!\S)|[^\s{ENDS}]+[{ENDS}]?|[{ENDS}]")


def parse(text: str) -> set[str]:
    """The dictionary after reading ``text``; a last phrase that it already holds adds nothing."""
    known: set[str] = set()
    add, phrase = known.add, ""
    for symbol in SYMBOL.findall(text):
        phrase += symbol
        if phrase not in known:
            add(phrase)
            phrase = ""
    return known


def signatures(texts: list[str]) -> list[str]:
    """MinHash signature of each text's phrases, in hexadecimal; zeros for a text without words."""
    factors = np.random.default_rng(3).integers(1, 2**63, (PLACES, 1), dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    out = []
    for text in texts:
        phrases = parse(text)
        hashes = np.fromiter(map(hash, phrases), np.int64, len(phrases)).view(np.uint64)
        lowest = (hashes * factors).min(axis=1) if phrases else np.zeros(PLACES, np.uint64)
        # The low half of a smallest product is as good as random, its first digits are all zeros.
        out.append((lowest >> np.uint64(16)).astype(">u2").tobytes().hex())
    return out


def with_phrase_fingerprint(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with ``fingerprint``, the signature of its text; equal texts have equal ones."""
    return add_columns(docs, text, "fingerprint string", lambda t: [pa.array(signatures([x or "" for x in t.to_pylist()]), pa.string())])


def likeness(a: Column, b: Column) -> Column:
    """Share of equal places of two fingerprints, 0 to 1."""
    places = F.sequence(F.lit(1), F.lit(PLACES * DIGITS), F.lit(DIGITS))
    return F.size(F.filter(places, lambda n: F.substr(a, n, F.lit(DIGITS)) == F.substr(b, n, F.lit(DIGITS)))) / F.lit(PLACES)
