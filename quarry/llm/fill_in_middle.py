"""Fill-in-the-middle training texts: a document is cut twice and its middle moved last.

Where to cut is given in units (characters or words), but texts are bytes. A Fenwick
tree over fixed blocks of a text holds how many units start in each block and how many
characters it has. Its descent finds the block of a cut in a few steps, and only that
block is searched, so a very long text is never turned into a list of its units.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.shipping import ship_package
from quarry.llm.words import NOT_SPACE, text_slices
from quarry.sources.tables import read_table

#: Bytes of text that share one entry of the tree.
BLOCK_BYTES = 2048
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"


def character_starts(data: np.ndarray) -> np.ndarray:
    """True at the first byte of every UTF-8 character."""
    return (data & 0xC0) != 0x80


def word_starts(data: np.ndarray) -> np.ndarray:
    """True where a word begins; white space belongs to the word before it, and to the
    first word if the text begins with it."""
    inside = NOT_SPACE[data]
    starts = inside.copy()
    starts[1:] &= ~inside[:-1]
    if len(data):
        starts[int(np.argmax(starts))] = False
        starts[0] = True
    return starts


UNITS: dict[str, Callable[[np.ndarray], np.ndarray]] = {"character": character_starts, "word": word_starts}


class TextIndex:
    """Counts of units and characters of one text, by blocks, in a Fenwick tree."""

    def __init__(self, data: np.ndarray, starts: Callable[[np.ndarray], np.ndarray]):
        self.size = len(data)
        self.marks = np.stack([starts(data), character_starts(data)]) if self.size else np.zeros((2, 0), dtype=bool)
        counts = np.add.reduceat(self.marks, np.arange(0, self.size, BLOCK_BYTES), axis=1, dtype=np.int64) if self.size else np.zeros((2, 0), np.int64)
        self.units, self.characters = map(int, counts.sum(axis=1))
        self.tree = [(0, 0), *zip(*counts.tolist())]
        for at in range(1, len(self.tree)):
            above = at + (at & -at)
            if above < len(self.tree):
                self.tree[above] = (self.tree[above][0] + self.tree[at][0], self.tree[above][1] + self.tree[at][1])

    def cut(self, units: int) -> tuple[int, int]:
        """(bytes, characters) before the end of the first ``units`` units."""
        if units >= self.units:
            return self.size, self.characters
        block, characters, step = 0, 0, 1 << (len(self.tree) - 1).bit_length()
        while step:
            # Blocks are passed as long as they leave the wanted unit's start ahead.
            if block + step < len(self.tree) and self.tree[block + step][0] <= units:
                block += step
                units -= self.tree[block][0]
                characters += self.tree[block][1]
            step >>= 1
        first = block * BLOCK_BYTES
        near = self.marks[:, first: first + BLOCK_BYTES]
        at = int(np.flatnonzero(near[0])[units])
        return first + at, characters + int(near[1, :at].sum())


def draws(seed: int, doc_id: int) -> tuple[int, ...]:
    """Four numbers below 2^32 that depend on nothing but the seed and the doc_id."""
    digest = hashlib.sha256(f"{seed}:{doc_id}".encode()).digest()
    return tuple(int.from_bytes(digest[k: k + 4]) for k in (0, 4, 8, 12))


def fill_in_middle(docs: DataFrame, seed: int = 1, percent: int = 90, suffix_first_percent: int = 20, unit: str = "character") -> DataFrame:
    """Rearrange ``percent`` of the documents for fill-in-the-middle training.

    Returns one row for each input row: doc_id, n (units of the text), form, prefix_chars,
    middle_chars (NULL if plain) and text. Forms are ``psm`` (prefix, suffix, middle), ``spm``
    (suffix, prefix, middle, for ``suffix_first_percent`` of those rearranged) and ``plain``.
    Both cuts are uniform over the places between units and depend on seed and doc_id only,
    so repeated rows get equal results. NULL and empty texts, texts that hold one of the
    markers and rows without doc_id stay plain. Other columns are ignored.
    """
    ship_package(docs.sparkSession)
    starts = UNITS[unit]
    markers = [m.encode() for m in (PREFIX, SUFFIX, MIDDLE)]

    def rearrange(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_slices(batch.column("text")):
                content, rows = texts.data.tobytes(), []
                for doc_id, a, b in zip(batch.column("doc_id").slice(texts.first).to_pylist(), texts.bounds[:-1].tolist(), texts.bounds[1:].tolist()):
                    text, index = content[a:b], TextIndex(texts.data[a:b], starts)
                    h = draws(seed, doc_id) if doc_id is not None else (0, 0, 99, 0)
                    if not text or h[2] % 100 >= percent or any(m in text for m in markers):
                        rows.append((doc_id, index.units, "plain", None, None, text))
                        continue
                    low, high = sorted((h[0] % (index.units + 1), h[1] % (index.units + 1)))
                    (p, p_chars), (m, m_chars) = index.cut(low), index.cut(high)
                    form = "spm" if h[3] % 100 < suffix_first_percent else "psm"
                    ahead = [markers[0] + text[:p], markers[1] + text[m:]]
                    out = b"".join(ahead if form == "psm" else ahead[::-1]) + markers[2] + text[p:m]
                    rows.append((doc_id, index.units, form, p_chars, m_chars - p_chars, out))
                types = (pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.binary())
                columns = [pa.array(c, t) for c, t in zip(zip(*rows), types)]
                yield pa.RecordBatch.from_arrays([*columns[:-1], columns[-1].view(pa.string())],
                                                 names=["doc_id", "n", "form", "prefix_chars", "middle_chars", "text"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(rearrange, "doc_id long, n long, form string, prefix_chars long, middle_chars long, text string")


def original_text(text: Column, form: Column) -> Column:
    """The text as it was before it was rearranged."""
    parts = F.split(text, f"{PREFIX}|{SUFFIX}|{MIDDLE}")
    return (F.when(form == "psm", F.concat(parts[1], parts[3], parts[2]))
            .when(form == "spm", F.concat(parts[2], parts[3], parts[1])).otherwise(text))


def document_middles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rearrange all documents; return forms, sizes and checksums of the new and the restored texts."""
    rows = fill_in_middle(read_table(spark, sf_dir, "documents"))
    return rows.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2(F.col("text").cast("binary"), 256).alias("output_sha256"),
                       F.sha2(original_text(F.col("text"), F.col("form")).cast("binary"), 256).alias("restored_sha256"))
