"""Arrow batches inside tasks: bounded slices, word hashes, and tables kept between jobs."""

from __future__ import annotations

import re
import tempfile
import unicodedata
import zipfile
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

import signalmill
from signalmill.session import job_dir

#: Rows that Spark hands to a Python worker at once; keeps batches of long texts small.
ROWS_PER_BATCH = 500
#: Text bytes that the vectorised helpers work on at once; one longer text goes alone.
SLICE_BYTES = 1 << 20
#: The column of row numbers, named so that no table has it already.
ROW = "signalmill_row"

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


_served: set[str] = set()


def prepare_workers(spark: SparkSession) -> None:
    """Let Python workers import this package, and keep batches of long texts small.

    The package's sources go to the executors as a Python archive, once per application.
    """
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(ROWS_PER_BATCH))
    context = spark.sparkContext
    if context.applicationId not in _served:
        package = Path(signalmill.__file__).parent
        archive = Path(tempfile.mkdtemp(prefix="signalmill-")) / "signalmill-package.zip"
        with zipfile.ZipFile(archive, "w") as out:
            for source in sorted(package.rglob("*.py")):
                out.write(source, source.relative_to(package.parent))
        context.addPyFile(str(archive))
        _served.add(context.applicationId)


@contextmanager
def shuffles_freed(spark: SparkSession) -> Iterator[None]:
    """Let each query that runs in here remove its shuffle files when it ends."""
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(setting, "false")
    spark.conf.set(setting, "true")
    try:
        yield
    finally:
        spark.conf.set(setting, before)


#: Lists that note the tables written by ``stored``, the innermost last.
_notes: list[list[str]] = []


@contextmanager
def noted_tables() -> Iterator[list[str]]:
    """The folders of all tables that ``stored`` writes in here, for ``drop_tables``."""
    _notes.append(made := [])
    try:
        yield made
    finally:
        _notes.pop()


def drop_tables(spark: SparkSession, made: list[str]) -> None:
    """Remove tables that ``noted_tables`` noted, once nothing reads them any more."""
    for folder in made:
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
    made.clear()


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new table in the cluster's shared folder and read it back.

    Later jobs then start from the files: losing an executor does not repeat the work, and
    every reader sees the same rows.
    """
    path = job_dir(df.sparkSession, name)
    if _notes:
        _notes[-1].append(path)
    with shuffles_freed(df.sparkSession):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def numbered(df: DataFrame) -> DataFrame:
    """``df`` with a number of its own for every row in the column ``ROW``.

    Rows are stored with their numbers, since a row read again could get another one.
    """
    return stored(df.withColumn(ROW, F.monotonically_increasing_id()), "rows")


def slices(column: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Consecutive row ranges of a text or binary column of at most ``max_bytes`` each."""
    sizes = pc.fill_null(pc.binary_length(column), 0).to_numpy(zero_copy_only=False)
    start, held = 0, 0
    for row, size in enumerate(sizes):
        if row > start and held + size > max_bytes:
            yield start, row
            start, held = row, 0
        held += int(size)
    if len(column):
        yield start, len(column)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a column in one array, and where each row begins; null is empty."""
    large = pa.large_binary() if pa.types.is_binary(column.type) else pa.large_string()
    column = pc.fill_null(column.cast(large), b"" if large == pa.large_binary() else "")
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    whole = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return whole[bounds[0] : bounds[-1]], bounds - bounds[0]


@lru_cache(1)
def byte_values() -> np.ndarray:
    """A random 64-bit value for every byte."""
    return np.random.default_rng(11).integers(1, 1 << 63, 256, np.uint64)


_held_powers: dict[np.uint64, np.ndarray] = {}


def _powers(base: np.uint64, size: int) -> np.ndarray:
    """The first powers of ``base``, at least ``size`` of them, kept for the next call."""
    if len(_held_powers.get(base, ())) < size:
        steps = np.full(2 * size, base, np.uint64)
        steps[0] = 1
        _held_powers[base] = np.cumprod(steps)
    return _held_powers[base]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(29))


def range_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Karp-Rabin hashes of ``values[start:end]`` for every given range, from prefix sums."""
    size = len(values) + 1
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _powers(_BASE, size)[: len(values)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * _powers(_BASE_INVERSE, size)[starts])


@dataclass
class Words:
    """The words of some rows, in order."""

    row: np.ndarray
    start: np.ndarray
    hash: np.ndarray
    text: np.ndarray
    bounds: np.ndarray


#: Scripts written without spaces between words, as Unicode names their characters.
_UNSPACED = re.compile(
    r"(HALFWIDTH )?(CJK|IDEOGRAPHIC|HIRAGANA|KATAKANA|BOPOMOFO|THAI|LAO|KHMER|MYANMAR|TAI|NEW TAI|BALINESE|JAVANESE|YI|NUSHU|TANGUT|KHITAN)\b"
)
#: What a byte is to words: no part, part of one, a word's first byte by itself, or the rest of such a word.
_OUTSIDE, _LETTER, _ALONE, _REST = range(4)


@lru_cache(1)
def _character_kinds() -> np.ndarray:
    """The kind of every character; those from the last entry on are no part of words."""
    kinds = np.zeros(0x323B1, np.uint8)
    for code in range(len(kinds) - 1):
        category = unicodedata.category(chr(code))
        if category[0] in "LMN":
            unspaced = category[0] != "N" and _UNSPACED.match(unicodedata.name(chr(code), ""))
            kinds[code] = _LETTER if not unspaced else _REST if category[0] == "M" else _ALONE
    return kinds


_ASCII_KINDS = bytes(_LETTER if b < 0x80 and chr(b).isalnum() else _OUTSIDE for b in range(256))


def _byte_kinds(data: np.ndarray) -> np.ndarray:
    """The kind of every byte of UTF-8 text."""
    kinds = np.frombuffer(bytearray(data.tobytes().translate(_ASCII_KINDS)), np.uint8)
    lead = np.flatnonzero(data >= 0xC0)
    if len(lead):
        padded = np.concatenate([data, np.zeros(3, np.uint8)])
        size = 2 + (data[lead] >= 0xE0) + (data[lead] >= 0xF0)
        code = data[lead].astype(np.int64) & (0x7F >> size)
        for k in range(1, 4):
            code = np.where(size > k, (code << 6) | (padded[lead + k] & 0x3F), code)
        found = _character_kinds()
        kind = found[np.minimum(code, len(found) - 1)]
        kinds[lead] = kind
        rest = np.where(kind == _ALONE, _REST, kind)
        for k in range(1, 4):
            more = (size > k) & (lead + k < len(data))
            kinds[lead[more] + k] = rest[more]
    return kinds


def words_of(column: pa.Array) -> Words:
    """Lower-cased runs of Unicode letters, marks and digits with a 64-bit hash each.

    In scripts without spaces every character is a word. Words never cross rows.
    """
    data, bounds = text_bytes(pc.utf8_lower(column.cast(pa.large_string())))
    kinds = np.zeros(len(data) + 2, np.uint8)
    kinds[1:-1] = _byte_kinds(data)
    here, before = kinds[1:-1], kinds[:-2]
    first = (here == _ALONE) | ((here != _OUTSIDE) & (before == _OUTSIDE)) | ((here == _LETTER) & (before > _LETTER))
    edges = bounds[1:-1]
    edges = edges[(edges > 0) & (edges < len(data))]
    first[edges] = here[edges] != _OUTSIDE
    # A word ends where the next begins or where no word is.
    last = (here != _OUTSIDE) & (np.append(first[1:], True)[: len(first)] | (kinds[2:] == _OUTSIDE))
    last[edges - 1] = here[edges - 1] != _OUTSIDE
    start, end = np.flatnonzero(first), np.flatnonzero(last) + 1
    row = np.repeat(np.arange(len(bounds) - 1), np.diff(np.searchsorted(start, bounds)))
    return Words(row, start, range_hashes(byte_values()[data], start, end), data, bounds)


def runs_of(column: pa.Array, members: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Row and 64-bit hash of every longest run of bytes that ``members`` (256 booleans) holds.

    Only A-Z are lower-cased. Runs never cross rows.
    """
    data, bounds = text_bytes(column)
    inside = members[data]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    edges = bounds[1:-1]
    edges = edges[(edges > 0) & (edges < len(data))]
    first[edges], last[edges - 1] = inside[edges], inside[edges - 1]
    start, end = np.flatnonzero(first), np.flatnonzero(last) + 1
    small = np.arange(256)
    small[65:91] += 32
    row = np.repeat(np.arange(len(column)), np.diff(np.searchsorted(start, bounds)))
    return row, range_hashes(byte_values()[small][data], start, end)
