"""Passages of licences, and notices against a plain comparison of all windows."""

import random

import pytest

from lakeprep.llm.licenses import _FOLD, NOTICES, _Finder, bands_needed, license_texts


def words(text):
    return text.encode().translate(_FOLD).decode().split()


def shingles(own):
    return {tuple(own[i : i + 5]) for i in range(len(own) - 4)}


@pytest.fixture(scope="module")
def finder():
    return _Finder(NOTICES, 5, 0.8, 0.999, license_texts())


@pytest.mark.parametrize("name", ["GPL-3.0", "GPL-2.0", "LGPL-3.0", "LGPL-2.1", "Apache-2.0", "MPL-2.0", "CC0-1.0"])
def test_passages_from_the_body_of_a_licence_are_found(finder, name):
    rng, own = random.Random(name), words(license_texts()[name])
    for _ in range(25):
        first = rng.randrange(len(own) - 130)
        passage = own[first : first + 130]
        found = finder.find([" ".join([*["before"] * 50, *passage, *["behind"] * 70]).encode()])[0]
        # Some licences have passages of others word for word.
        holding = {other for other, text in license_texts().items() if len(shingles(passage) & shingles(words(text))) > 0.6 * 126}
        assert found and found[0][0] in holding and found[0][1] >= 49 and found[0][2] <= 181
        assert found[0][2] - found[0][1] >= 60


def test_a_whole_licence_is_one_result(finder):
    for name, text in license_texts().items():
        found = sorted(finder.find([b"x y z " * 40 + text.encode() + b" x y z" * 40])[0], key=lambda n: n[1] - n[2])
        assert found[0][0] == name and found[0][2] - found[0][1] > 0.9 * len(words(text))


def test_notices_equal_comparing_all_places(finder):
    rng, notices = random.Random(2), [(name, words(text)) for name, texts in NOTICES.items() for text in texts]
    texts, expected = [], []
    for _ in range(300):
        name, notice = rng.choice([(n, w) for n, w in notices if len(w) > 9])
        own = [w if rng.random() > rng.choice([0, 0, 0.05]) else "other" for w in notice]
        texts.append(" ".join([*rng.choices("abcde", k=rng.randrange(80)), *own, *rng.choices("abcde", k=rng.randrange(80))]).encode())
        expected.append({n for n, w in notices if len(shingles(own) & shingles(w)) >= 0.8 * len(shingles(w))})
    found = finder.find(texts)
    assert all({n for n, *_ in own} <= want for own, want in zip(found, expected, strict=True))
    assert sum(bool(own) != bool(want) for own, want in zip(found, expected, strict=True)) <= 3


def test_bands_fit_the_longest_window(finder):
    for (block, width), own in finder.shapes.items():
        longer = max(block * width / len(finder.sets[i]) for i in own)
        alike = 0.8 / (longer + 0.2)
        assert 1 - (1 - alike**2) ** finder.bands[block, width] >= 0.999
    assert bands_needed(0.8, 0.999, 1.5) > bands_needed(0.8, 0.999, 1.25)
