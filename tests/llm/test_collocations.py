import collections
import random
import re

import numpy as np
from pyspark.sql import functions as F

from pressbox.llm.collocations import collocations, count_pairs, lowest_cut

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def expected(rows, least, top):
    counts, totals = collections.defaultdict(collections.Counter), collections.Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            counts[lang].update(tuple(words[i:i + k]) for k in (1, 2, 3) for i in range(len(words) - k + 1))
    for lang, count in counts.items():
        phrases = {p: a for p, a in count.items() if len(p) > 1 and a >= least}
        inside = {q for p, a in phrases.items() if len(p) == 3 for q in (p[:2], p[1:]) if 100 * a >= 50 * count[q]}
        found = []
        for p, a in phrases.items():
            if p not in inside:
                score, k = min((1_000_000 * a * a // (count[p[:k]] * count[p[k:]]), k) for k in range(1, len(p)))
                found.append((-score, -a, " ".join(p).encode(), count[p[:k]], count[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(found)[:top], 1):
            yield lang, rank, phrase.decode(), -a, left, right, totals[lang], -score


def test_phrases_equal_counts_by_a_plain_loop(spark):
    draw = random.Random(2)
    words = ["the", "The", "new", "york", "times", "é", "É", "ß", "of", "日本", "a-b", " ", "x"]
    join = [" ", " ", " ", " ", "  ", "\t", ", ", ".", "\n", "\r\n", "!"]
    text = lambda: "".join(w + s for w, s in zip(draw.choices(words, range(13, 0, -1), k=60), draw.choices(join, k=60)))
    rows = [(text(), draw.choice(["en", "de", None, "", "und"])) for _ in range(120)]
    rows += [(None, "en"), ("", "fr"), ("  .,", "fr"), ("lone", None), ("new york " * 4000, "en")] + rows[:9]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "text string, lang string, n int").repartition(5)
    found = collocations(docs, least=4, top=40).collect()
    assert sorted(map(tuple, found)) == sorted(expected(rows, 4, 40))
    assert collocations(docs.limit(0)).collect() == []


def test_dense_and_sparse_tiles_count_alike():
    draw = np.random.default_rng(1)
    left, right = draw.zipf(1.3, 5000) % 300, draw.zipf(1.3, 5000) % 300
    want = collections.Counter(zip(left.tolist(), right.tolist()))
    for tile in (8, 1024):
        assert {(a, b): n for a, b, n in zip(*(c.tolist() for c in count_pairs(left, right, tile)))} == want


def test_scores_are_exact_beyond_64_bits(spark):
    a, l, r = 90_000_000_000_007, 90_000_000_000_011, 90_000_000_000_013
    row = spark.range(1).select(lowest_cut(F.lit(a), [(F.lit(l), F.lit(r)), (F.lit(r), F.lit(l)), (F.lit(a), F.lit(a))]).alias("c")).first().c
    assert (row.score, row.k, row.l) == (1_000_000 * a * a // (l * r), 1, l)
