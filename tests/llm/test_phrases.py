"""Collocations against a brute-force version, on made-up texts."""

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from plantwatch.llm import phrases
from plantwatch.llm.transducers import Counts, from_table, to_table

SCHEMA = "doc_id long, text string, lang string, words string, count string"


def made_up_texts():
    pick, out = random.Random(4), []
    words = ["sun", "Rain", "é", "tree", "x" * 300, " ", "it's"]
    for i in range(120):
        text = "".join(pick.choice(words) + pick.choice([" ", " ", " ", "  ", "\t", ", ", ".", "\n"]) for _ in range(60))
        out.append((i, text + " New York City hall" * pick.randint(0, 2), pick.choice(["en", "de", None, ""]), "", ""))
    return out + [(200, None, "en", "", ""), (201, "", None, "", ""), (202, " .\n", "fr", "", ""), out[0]]


def brute_force(rows, least, per_lang):
    f, n = Counter(), Counter()
    for _, text, lang, *_ in rows:
        lang = "und" if lang is None else lang
        text = re.sub("[A-Z]", lambda m: m.group().lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            n[lang] += len(words)
            f.update((lang, *words[i : i + k]) for k in range(1, 5) for i in range(len(words) - k + 1))
    found = {}
    for (lang, *words), a in f.items():
        if len(words) < 2 or a < least:
            continue
        cuts = [(2_000_000 * a // (f[lang, *words[:k]] + f[lang, *words[k:]]), k) for k in range(1, len(words))]
        score, k = min(cuts)
        inside = any(100 * f[q] >= 80 * a for q in f if q[0] == lang and len(words) < len(q) - 1 and f[q] >= least
                     and any(list(q[i : i + len(words)]) == words for i in range(1, len(q))))
        if not inside:
            found.setdefault(lang, []).append(
                (-score, -a, " ".join(words).encode(), f[lang, *words[:k]], f[lang, *words[k:]]))
    return sorted((lang, rank, phrase.decode(), -a, left, right, n[lang], -score)
                  for lang, rows in found.items()
                  for rank, (score, a, phrase, left, right) in enumerate(sorted(rows)[:per_lang], 1))


@pytest.mark.parametrize("least, per_lang", [(5, 2000), (30, 7)])
def test_collocations_equal_brute_force(spark, monkeypatch, least, per_lang):
    monkeypatch.setattr(phrases, "_RANGE_BYTES", 5000)
    rows = made_up_texts()
    found = phrases.collocations(spark.createDataFrame(rows, SCHEMA), least=least, per_lang=per_lang).collect()
    assert sorted(map(tuple, found)) == brute_force(rows, least, per_lang)
    assert found


def test_no_text_gives_no_phrase(spark):
    assert phrases.collocations(spark.createDataFrame([], SCHEMA)).count() == 0
    assert phrases.collocations(spark.createDataFrame([(1, None, None, "", "")], SCHEMA)).count() == 0


def test_automata_unite_split_and_look_up():
    words = pa.array(["a", "b", "c"])
    one = Counts.of(words, np.array([[0, 1, -1], [0, 1, 2], [0, 1, 2], [2, -1, -1]]), np.array([1, 1, 1, 5]))
    two = Counts.of(pa.array(["c", "d"]), np.array([[0, -1, -1], [1, 0, -1]]), np.array([2, 3]))
    both = Counts.union([one, *from_table(to_table([two]))], 3)
    asked = np.array([[0, 1, -1], [0, 1, 2], [2, -1, -1], [3, 2, -1], [0, -1, -1], [1, -1, -1], [0, 1, 3]])
    assert both.compose(pa.array(["a", "b", "c", "d"]), asked).tolist() == [1, 2, 7, 3, 0, 0, 0]
    behind = one.split()
    assert [part.compose(words, np.array([[1, -1], [1, 2]])).tolist() for part in behind[:1]] == [[1, 2]]
