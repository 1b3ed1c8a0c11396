"""Reading documents, storing intermediate tables, and walking Arrow batches of texts in bounded pieces."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from almanac.sources.tables import run_dir, table_path

#: ASCII white space: what separates words in most of these operators.
WORD = r"[^\x20\x09-\x0D]+"


def read_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, "documents"))


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the cluster's shared folder and read back, so that later steps and
    retried tasks read the same rows and nothing is computed twice."""
    spark = df.sparkSession
    path = f"{run_dir(spark, 'llm')}/{name}"
    # By default a page takes at least 100 rows, however long, and executors keep buffers of the largest page.
    df.write.option("parquet.page.size.row.check.min", 4).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


#: Bytes of rows that Spark sends to Python at a time; by default it counts rows only, and texts are long.
ARROW_BYTES = 1 << 20


def send_in_small_batches(spark: SparkSession) -> None:
    """From now on the session sends rows to Python in batches of ``ARROW_BYTES`` at most, which bounds the memory of
    executors and workers."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(ARROW_BYTES))


def ascii_lower(text: Column) -> Column:
    """``text`` with A to Z lower-cased and every other character as it is."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def remainder(key: str, modulus: int) -> Column:
    """CRC-32 of the key written as text, modulo ``modulus``: a fixed way to hold rows out."""
    return F.crc32(F.col(key).cast("string")) % modulus


def bounded(batches: Iterator[pa.RecordBatch], column: str = "text",
            limit: int = 2 << 20) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``limit`` bytes of text, or of a single longer text. ``column`` may name a field
    of a struct, as ``row.text``."""
    for batch in batches:
        name, _, field = column.partition(".")
        texts = batch.column(name).field(field) if field else batch.column(name)
        sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(sizes, dtype=np.int64)
        at = 0
        while at < batch.num_rows:
            before = ends[at - 1] if at else 0
            upto = max(at + 1, int(np.searchsorted(ends, before + limit, side="right")))
            yield batch.slice(at, upto - at)
            at = upto


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts' UTF-8 bytes in one array, and the offsets where each text starts (one more at the end).
    A null is an empty text."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    texts = pa.concat_arrays([texts])
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]]
    return data, offsets - offsets[0]


def sums_by_text(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum of ``values`` (one row per byte) over each text; zero for an empty text."""
    total = np.zeros((len(offsets) - 1, *values.shape[1:]), np.float64)
    filled = np.flatnonzero(np.diff(offsets))
    if len(filled):
        total[filled] = np.add.reduceat(values, offsets[filled], axis=0, dtype=np.float64)
    return total


def parts(texts: pa.Array, ends: str = " \n", limit: int = 2 << 20) -> Iterator[pa.Array]:
    """``texts`` as they are, or a single longer text piece by piece, so that memory is bounded whatever a text's length.

    Pieces end behind one of the ASCII characters ``ends``. What is counted in them adds up to the whole text, as long as
    nothing counted reaches across such a character. A stretch without one stays in one piece.
    """
    if len(texts) != 1 or not texts[0].is_valid or len(data := texts[0].as_buffer()) <= limit:
        yield texts
        return
    data, start = data.to_pybytes(), 0
    while start < len(data):
        found = [data.find(end.encode(), start + limit) for end in ends]
        stop = min((at + 1 for at in found if at >= 0), default=len(data))
        yield pa.array([data[start:stop]], pa.binary()).cast(pa.string())
        start = stop


def byte_set(characters: str, above_ascii: bool = True) -> np.ndarray:
    """Which of the 256 byte values belong to ``characters`` (ASCII) or, if so wished, to characters beyond ASCII."""
    inside = np.zeros(256, bool)
    inside[list(characters.encode("ascii"))] = True
    inside[128:] = above_ascii
    return inside


_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


@dataclass
class Words:
    """The words of some texts, one after another."""

    spelling: pa.Array  # their bytes
    text: np.ndarray  # the number of each word's text
    starts: np.ndarray  # where each starts in ``data``
    data: np.ndarray  # the bytes of all texts, each followed by a space


_SIGN = byte_set("!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~", above_ascii=False)
_LETTER = byte_set("abcdefghijklmnopqrstuvwxyz", above_ascii=False)


def split_words(texts: pa.Array, inside: np.ndarray, behind_letters: bool = False) -> Words:
    """Maximal runs of the bytes ``inside``, which doesn't include the space, after lower-casing A to Z. With
    ``behind_letters`` a run also ends between an unaccented letter and an ASCII sign behind it."""
    data, offsets = utf8_bytes(pc.binary_join_element_wise(pc.fill_null(texts, ""), " ", ""))
    data = _LOWER[data]
    own = inside[data]
    begins, ends = own.copy(), own.copy()
    begins[1:] &= ~own[:-1]
    ends[:-1] &= ~own[1:]
    if behind_letters:
        cut = _LETTER[data[:-1]] & _SIGN[data[1:]]
        begins[1:] |= cut
        ends[:-1] |= cut
    starts = np.flatnonzero(begins)
    bounds = np.concatenate([[0], np.cumsum(np.flatnonzero(ends) + 1 - starts)])
    spelling = pa.Array.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(bounds), pa.py_buffer(data[own])])
    return Words(spelling, np.repeat(np.arange(len(texts)), np.diff(np.searchsorted(starts, offsets))), starts, data)
