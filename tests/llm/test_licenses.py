"""License texts are found and told apart, also after edits."""

import random
import re

import pytest

from tablekit.llm import licenses

FOUND = "doc_id long, text string"
HEADERS = [(name, text) for part in (licenses.PARAGRAPHS, licenses.CONDITIONS) for name, text in part.items()]


def runs(text: str) -> set[tuple]:
    found = re.findall("[a-z0-9]+", text.lower())
    return {tuple(found[k : k + 5]) for k in range(len(found) - 4)}


def names(spark, texts: list[str]) -> list[set[str]]:
    found: list[set[str]] = [set() for _ in texts]
    for row in licenses.find_licenses(spark.createDataFrame(list(enumerate(texts)), FOUND)).collect():
        found[row.doc_id].add(row.license)
    return found


def test_each_license_is_told_from_its_relatives(spark):
    found = names(spark, [f"mo ke\n * {text}, lo ka" for _, text in HEADERS])
    assert found == [{name} for name, _ in HEADERS]


@pytest.mark.parametrize("notice", ["Licensed under MIT License", "licensed under\n# MIT license.", "Released under the MIT License"])
def test_short_notices(spark, notice):
    assert names(spark, [notice, f"mo {notice} ke", notice[:-8], "MIT", ""]) == [{"MIT"}, {"MIT"}, set(), set(), set()]


def test_recall_of_edited_texts(spark):
    """Random words replace some of each text; by brute force, four fifths of its runs are still there."""
    draw, texts, expected = random.Random(5), [], []
    while len(texts) < 600:
        name, text = draw.choice(HEADERS)
        words = text.split(" ")
        for _ in range(draw.randint(0, 4)):
            words[draw.randrange(len(words))] = f"w{draw.randrange(99)}"
        around = [" ".join(f"w{draw.randrange(999)}" for _ in range(draw.randint(0, 300))) for _ in range(2)]
        edited = f"{around[0]} {' '.join(words)} {around[1]}"
        if len(runs(text) & runs(edited)) >= licenses.CONTAINED * len(runs(text)):
            texts.append(edited)
            expected.append(name)
    found = names(spark, texts)
    assert sum(bool(x) for x in found) >= 0.99 * len(texts)
    assert sum(x == {name} for x, name in zip(found, expected, strict=True)) >= 0.9 * len(texts)
