"""Language identification with spans for mixed-language text.

Each word gets a score per language from hashed letter trigrams. The script of the word
narrows the candidates to languages learned in that script. A Viterbi pass with a penalty
for switching then labels the words, so that a quotation in another language becomes a span
of its own while single odd words do not.

Null texts and texts without a letter are ``und`` with score 0. Text in a script that no
learned language uses gets a learned language with score 0.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from signalmill.llm.batches import slices, prepare_workers

UNDETERMINED = "und"
#: Labelled documents that a model is fitted on, about; chosen by a hash of their id.
TRAINING_DOCUMENTS = 20_000
#: Log-likelihood that a change of language inside a text has to gain.
SWITCH_PENALTY = 30.0
#: Share of letters that a document's main language must hold for the document to be kept.
LEAST_SHARE = 0.5
FEATURES = 1 << 16
#: Where runs of one script begin, by code point.
SCRIPT_RANGES = (
    (0x0000, "latin"), (0x0370, "greek"), (0x0400, "cyrillic"), (0x0530, "armenian"),
    (0x0590, "hebrew"), (0x0600, "arabic"), (0x0900, "indic"), (0x0E00, "thai"),
    (0x0F00, "other"), (0x1100, "hangul"), (0x1200, "other"), (0x1E00, "latin"),
    (0x1F00, "greek"), (0x2000, "other"), (0x3040, "kana"), (0x3100, "other"),
    (0x3400, "han"), (0xA000, "other"), (0xAC00, "hangul"), (0xD800, "other"),
    (0xF900, "han"), (0xFB00, "other"), (0x20000, "han"),
)
SCRIPTS = tuple(dict.fromkeys(name for _, name in SCRIPT_RANGES))


@dataclass
class LanguageModel:
    """Scores of letter trigrams per language, and which scripts each language uses."""

    languages: list[str]
    scores: np.ndarray
    in_script: np.ndarray


@lru_cache(1)
def _is_letter() -> np.ndarray:
    return np.fromiter(map(str.isalpha, map(chr, range(0x110000))), bool, 0x110000)


@dataclass
class _Letters:
    """Letters of some texts: trigram, first letter and position of each word."""

    gram: np.ndarray
    first: np.ndarray
    start: np.ndarray
    end: np.ndarray
    script: np.ndarray
    bounds: np.ndarray


def _letters(texts: list[str | None]) -> _Letters:
    lowered = [low if len(low := t.lower()) == len(t) else t for t in (t or "" for t in texts)]
    codes = np.frombuffer("".join(f"\n{t}" for t in lowered + [""]).encode("utf-32-le", "surrogatepass"), np.uint32)
    codes = np.where(_is_letter()[codes], codes, 0).astype(np.uint64)
    inside = codes > 0
    at = np.flatnonzero(inside)
    gram = codes[at - 1] * np.uint64(0x9E3779B1) + codes[at] * np.uint64(0x85EBCA77) + codes[at + 1] * np.uint64(0xC2B2AE3D)
    gram = ((gram * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(48)).astype(np.int64)
    new = ~inside[at - 1]
    start, end = at[new], at[~inside[at + 1]] + 1
    ranges = np.searchsorted([r for r, _ in SCRIPT_RANGES], codes[start], "right") - 1
    script = np.array([SCRIPTS.index(name) for _, name in SCRIPT_RANGES])[ranges]
    bounds = np.cumsum([1] + [len(t) + 1 for t in lowered])
    return _Letters(gram, np.flatnonzero(new), start, end, script, bounds)


def _count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    grams: dict[str, np.ndarray] = {}
    for batch in batches:
        languages = np.array(batch.column("lang").to_pylist(), object)
        for a, b in slices(batch.column("text")):
            for lang in set(languages[a:b]):
                texts = [t for t, k in zip(batch.column("text")[a:b].to_pylist(), languages[a:b]) if k == lang]
                found = _letters(texts)
                total = grams.setdefault(lang, np.zeros(FEATURES + len(SCRIPTS), np.int64))
                total[:FEATURES] += np.bincount(found.gram, minlength=FEATURES)
                total[FEATURES:] += np.bincount(found.script, minlength=len(SCRIPTS))
    for lang, total in grams.items():
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays(
            [pa.array([lang] * len(used), pa.string()), pa.array(used), pa.array(total[used])],
            ["lang", "feature", "n"],
        )


def learn(labelled: DataFrame, documents: int = TRAINING_DOCUMENTS) -> LanguageModel:
    """Fit a model on about ``documents`` rows of ``doc_id, text, lang``, chosen by hash.

    Rows without a language or text are left out. The counts are summed by Spark; what comes
    to the driver is at most one number for each language and hashed trigram.
    """
    prepare_workers(labelled.sparkSession)
    rows = labelled.select("doc_id", "text", "lang").where("lang is not null and text is not null")
    share = int(1_000_000 * min(1.0, documents / max(1, rows.count())))
    counts = (
        rows.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share)
        .select("text", "lang")
        .mapInArrow(_count_grams, "lang string, feature long, n long")
        .groupBy("lang", "feature")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
    languages = sorted(pc.unique(counts.column("lang")).to_pylist())
    total = np.zeros((FEATURES + len(SCRIPTS), len(languages)))
    which = pc.index_in(counts.column("lang"), pa.array(languages, pa.string())).to_numpy()
    total[counts.column("feature").to_numpy(), which] = counts.column("n").to_numpy()
    grams, scripts = total[:FEATURES], total[FEATURES:]
    likely = np.log((grams + 0.5) / (grams.sum(0) + 0.5 * FEATURES))
    likely[grams.sum(1) == 0] = 0
    if languages:
        likely -= likely.mean(1, keepdims=True)
    return LanguageModel(languages, likely.astype(np.float32), scripts >= 0.01 * scripts.sum(0))


def viterbi(scores: np.ndarray, penalty: float) -> np.ndarray:
    """The labelling of words with the highest sum of scores less ``penalty`` per change."""
    best, back = scores[0].tolist(), []
    for row in scores[1:].tolist():
        top = max(best)
        leader, least = best.index(top), top - penalty
        back.append([leader if x < least else k for k, x in enumerate(best)])
        best = [(least if x < least else x) + s for x, s in zip(best, row)]
    path = [best.index(max(best))]
    for step in reversed(back):
        path.append(step[path[-1]])
    return np.array(path[::-1])


def label_words(scores: np.ndarray, penalty: float) -> np.ndarray:
    """As ``viterbi``, without its loop where no stretch of words could pay for a change."""
    top = int(scores.sum(0).argmax())
    lead = np.cumsum(scores - scores[:, top : top + 1], axis=0, dtype=np.float64)
    gain = lead - np.minimum(np.minimum.accumulate(lead, axis=0), 0)
    if gain.max() <= penalty:
        return np.full(len(scores), top)
    return viterbi(scores, penalty)


def identify_texts(texts: list[str | None], model: LanguageModel, penalty: float = SWITCH_PENALTY) -> list[tuple]:
    """Language, share of letters and spans ``(start, end, lang)`` in characters, per text."""
    found = _letters(texts)
    if not len(found.start) or not model.languages:
        return [(UNDETERMINED, 0.0, [])] * len(texts)
    scores = np.add.reduceat(model.scores[found.gram], found.first, axis=0)
    candidates = model.in_script[found.script]
    known = candidates.any(1)
    scores = np.where(candidates, scores, np.where(known[:, None], scores.min(1, keepdims=True) - 5, 0))
    letters = found.end - found.start
    out = []
    for row, (a, b) in enumerate(zip(*(np.searchsorted(found.start, x) for x in (found.bounds[:-1], found.bounds[1:])))):
        if a == b:
            out.append((UNDETERMINED, 0.0, []))
            continue
        path = label_words(scores[a:b], penalty)
        size = np.bincount(path, letters[a:b], len(model.languages))
        main = int(size.argmax())
        share = letters[a:b][(path == main) & known[a:b]].sum() / letters[a:b].sum()
        cuts = np.flatnonzero(np.diff(path)) + 1
        origin = found.bounds[row]
        spans = [
            (int(found.start[a + i] - origin), int(found.end[a + j - 1] - origin), model.languages[path[i]])
            for i, j in zip([0, *cuts], [*cuts, b - a])
        ]
        out.append((model.languages[main], float(share), spans))
    return out


def identify(docs: DataFrame, model: LanguageModel, penalty: float = SWITCH_PENALTY) -> DataFrame:
    """``doc_id, lang_pred, score, spans`` of every row of ``docs``, read from its text alone."""
    prepare_workers(docs.sparkSession)
    spans = T.ArrayType(T.StructType().add("start", "integer").add("end", "integer").add("lang", "string"))
    schema = T.StructType([docs.schema["doc_id"]]).add("lang_pred", "string").add("score", "double").add("spans", spans)
    kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("lang", pa.string())]))

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in slices(batch.column("text")):
                langs, scores, parts = zip(*identify_texts(batch.column("text")[a:b].to_pylist(), model, penalty))
                parts = [[dict(zip(("start", "end", "lang"), s)) for s in p] for p in parts]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id")[a:b], pa.array(langs, pa.string()), pa.array(scores, pa.float64()), pa.array(parts, kind)],
                    schema.names,
                )

    return docs.select("doc_id", "text").mapInArrow(label, schema)


def keep_identified(docs: DataFrame, model: LanguageModel, least: float = LEAST_SHARE) -> DataFrame:
    """The rows of ``docs`` whose text has a main language that holds at least ``least`` of its letters."""
    prepare_workers(docs.sparkSession)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in slices(batch.column("text")):
                found = identify_texts(batch.column("text")[a:b].to_pylist(), model)
                yield batch.slice(a, b - a).filter(pa.array([lang != UNDETERMINED and s >= least for lang, s, _ in found]))

    return docs.mapInArrow(keep, docs.schema)
