"""Languages, repetition and token alignment against plain Python versions, on odd rows too."""

import hashlib
import os
import random
import re
from itertools import product

import numpy as np
import pytest

from finmart.llm import language_id, queries, repetition

# Made-up words of three languages, two of them in one script.
LANGUAGES = {
    "aa": ["tolin", "marek", "sont", "velik", "dorast", "pelu"],
    "bb": ["qwixo", "zhuff", "jyxa", "wuzzi", "fyxoq", "huwy"],
    "cc": ["жопла", "ирвек", "дошта", "снега"],
}


def words_of(lang: str, n: int, seed: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(LANGUAGES[lang]) + rng.choice(["", "", ",", "a"]) for _ in range(n))


@pytest.fixture(scope="module")
def model(spark):
    rows = [(k, words_of(lang, 60, k), lang) for k, lang in enumerate(list(LANGUAGES) * 20)]
    rows += [(1000, None, "aa"), (1001, "no label", None), (None, "sont", "aa")]
    return language_id.fit_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"))


def test_path_equals_the_best_of_all_paths():
    rng = np.random.default_rng(5)
    for _ in range(50):
        sizes = rng.integers(0, 7, size=4)
        starts = np.concatenate([[0], np.cumsum(sizes)])
        scores = rng.normal(size=(int(starts[-1]), 3)) * 3
        labels = language_id.best_labels(scores, starts, 2.0)

        def value(path, first):
            return sum(scores[first + i, k] for i, k in enumerate(path)) - 2.0 * sum(a != b for a, b in zip(path, path[1:]))

        for first, n in zip(starts, sizes):
            best = max(value(p, first) for p in product(range(3), repeat=int(n)))
            assert value(labels[first : first + n], first) == pytest.approx(best)
    long = rng.normal(size=(1000, 2))
    whole = language_id.best_labels(long, np.array([0, 1000]), 1.5)
    total, back = long[0].copy(), []
    for row in long[1:]:
        back.append([k if total[k] >= total[1 - k] - 1.5 else 1 - k for k in (0, 1)])
        total = np.maximum(total, total[::-1] - 1.5) + row
    path = [int(total.argmax())]
    for step in reversed(back):
        path.append(step[path[-1]])
    assert whole.tolist() == path[::-1]


def plain_runs(words, min_words=6, min_periods=4):
    found = []
    for q in range(1, len(words) // min_periods + 1):
        i = 0
        while i + q < len(words):
            end = i
            while end + q < len(words) and words[end] == words[end + q]:
                end += 1
            smaller = any(q % d == 0 and words[i : end + q - d] == words[i + d : end + q] for d in range(1, q))
            if end + q - i >= max(min_words, min_periods * q) and not smaller:
                found.append((i, end + q - i, q))
            i = max(end, i + 1)
    return sorted(found, key=lambda r: (r[0], r[2]))


@pytest.fixture(scope="module")
def tokenizer_files():
    return [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
