"""Licence scan: planted licences against a direct comparison with every run of sentences and lines."""

import random
import re
import textwrap

import pytest

from signalmill.llm.license_scan import LEAST_DICE, find_licenses
from signalmill.llm.license_texts import TEMPLATES

PROSE = "the old fence by the river was painted green last summer and nobody in the village knows who did it or why".split()
MIT, BSD = (max((t.text for t in TEMPLATES if t.license == name), key=len) for name in ("MIT", "BSD-3-Clause"))


def pairs(text):
    words = re.findall(r"[^\W_]+", text.lower())
    return set(zip(words, words[1:]))


WANTED = [(t.license, pairs(t.text)) for t in TEMPLATES]


def closest(text):
    """The licence most similar to any run of the text's sentences and lines, and its coefficient."""
    cut = [p for p in re.split(r"\n|(?<=[.!?])\s+", text) if re.search(r"[^\W_]", p)]
    best = (0.0, None)
    for start in range(len(cut)):
        for stop in range(start + 1, len(cut) + 1):
            found = pairs(" ".join(cut[start:stop]))
            for name, wanted in WANTED:
                best = max(best, (2 * len(found & wanted) / max(len(found) + len(wanted), 1), name), key=lambda b: b[0])
    return best


def test_planted_licences_are_found(spark):
    rng, texts = random.Random(5), []
    story = lambda: ". ".join(" ".join(rng.choice(PROSE) for _ in range(rng.randint(3, 12))).capitalize() for _ in range(3)) + "."
    for number, template in enumerate(TEMPLATES):
        words = template.text.split()
        if number % 3 == 1 and len(words) > 20:
            words[len(words) // 2] = "changed"
        body = textwrap.fill(" ".join(words), 70) if number % 2 else " ".join(words)
        texts += [f"{story()}\n\n{body}\n{story()}", story()]
    rows = find_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    found = {}
    for r in rows:
        found[r.doc_id] = max(found.get(r.doc_id, (0.0, None)), (r.dice, r.license), key=lambda b: b[0])
    for number, text in enumerate(texts):
        dice, name = closest(text)
        assert (number in found) == (dice >= LEAST_DICE), text
        if number in found:
            assert found[number][1] == name and dice - 0.1 <= found[number][0] <= dice + 1e-9


def test_licences_over_paragraphs_lines_and_inside_sentences(spark):
    # Documents made up for this test.
    apart = MIT.replace("conditions: The", "conditions:\n\nThe").replace("Software. THE", "Software.\n\nTHE")
    texts = [
        "A long tale. " * 2000 + "\n\n" + apart + "\n\nMore of it.", textwrap.fill(BSD, 72), (MIT + " ") * 5,
        "This project is licensed under the MIT License. See the LICENSE file for details.",
        MIT + "\n" + " ".join(PROSE) + "\n" + " ".join(PROSE[::-1]) + "\n" + BSD, None, "", " \n.\n", "The fence is old.",
    ]
    rows = find_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.license) for r in rows) == [(0, "MIT"), (1, "BSD-3-Clause"), (2, "MIT"), (3, "MIT"), (4, "BSD-3-Clause"), (4, "MIT")]
    assert all(r.dice == pytest.approx(1, abs=0.01) for r in rows)


def test_repeated_rows_ties_and_further_columns(spark):
    # Documents made up for this test: equal rows, two texts with one id, no id, and one passage twice.
    notice = "Released under the MIT License."
    rows = [(1, notice, "a", 1), (1, notice, "a", 1), (1, "Licensed under CC BY 4.0.", "b", 2), (None, notice + "\nNothing.\n" + notice, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, license string, dice int")
    found = find_licenses(docs)
    assert found.columns == ["doc_id", "license", "dice", "passage"]
    want = [(1, "CC-BY-4.0"), (1, "MIT"), (1, "MIT"), (None, "MIT")]
    assert sorted(((r.doc_id, r.license) for r in found.collect()), key=repr) == sorted(want, key=repr)
    assert find_licenses(docs.limit(0)).collect() == []
