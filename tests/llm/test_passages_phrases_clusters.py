"""Benchmark passages, collocations and centroid clusters against brute-force versions, on made-up rows."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from limelight.llm import centroids, collocations, decontamination

ALNUM = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def lower(text: str | None) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def brute_passages(docs, items, window=10):
    cut = defaultdict(set)
    for item, text in items:
        words = re.findall(ALNUM, lower(text))
        for i in range(max(len(words) - window + 1, min(len(words), 1))):
            cut[tuple(words[i : i + window])].add(item)
    out = []
    for doc, text in docs:
        words, hit, found = re.findall(ALNUM, lower(text)), set(), set()
        for size in {len(w) for w in cut}:
            for i in range(len(words) - size + 1):
                held = cut.get(tuple(words[i : i + size]))
                if held:
                    hit |= set(range(i, i + size))
                    found |= {str(x) for x in held if x is not None}
        out.append((doc, len(words), len(hit), sorted(found)))
    return sorted(out, key=str)


def test_passages_equal_brute_force(spark):
    rng = random.Random(5)
    vocabulary = [f"w{i}" for i in range(30)] + ["Zürich", "ÉTÉ", "x1"]
    text = lambda n: "".join(rng.choice(vocabulary) + rng.choice([" ", ", ", "\n", "-", "\x00"]) for _ in range(n))
    items = [(i, text(rng.choice([1, 2, 3, 9, 10, 11, 25]) + 4 * (i > 3))) for i in range(25)]
    items += [(3, text(12)), (None, "alone here"), (90, None), (91, " .,"), (92, items[8][1]), (9, items[8][1])]
    docs = [(i, text(rng.choice([0, 3, 40]))) for i in range(30)]
    docs += [(100 + i, text(5) + (rng.choice(items)[1] or "").replace("w", "W") + text(5)) for i in range(25)]
    docs += [(200, None), (201, ""), (202, items[8][1]), (202, items[8][1]), (203, "Alone, HERE"), (204, items[10][1] * 300), (None, items[10][1])]
    rows = spark.createDataFrame([(i, t, 7, "s", "p") for i, t in docs], "doc_id long, text string, n_words int, row string, key string").repartition(3)
    got = decontamination.find_passages(rows, spark.createDataFrame(items, "item_id long, text string"))
    assert got.columns == ["doc_id", "n_words", "n_hit", "items"]
    assert sorted(map(tuple, got.collect()), key=str) == brute_passages(docs, items)


def test_passages_of_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert decontamination.find_passages(docs.limit(0), items).count() == 0
    assert [tuple(r) for r in decontamination.find_passages(docs, items.limit(0)).collect()] == [(1, 2, 0, [])]


def brute_collocations(docs, least, top):
    counts, sizes = defaultdict(Counter), Counter()
    for lang, text in docs:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower(text)):
            words = re.findall(r"[^\x20\x09]+", piece)
            sizes[lang] += len(words)
            for size in range(1, 5):
                counts[lang].update(" ".join(words[i : i + size]) for i in range(len(words) - size + 1))
    out = []
    for lang, f in counts.items():
        candidates = {p: a for p, a in f.items() if " " in p and a >= least}
        around = Counter()
        for p, a in candidates.items():
            words = p.split(" ")
            for size in range(2, len(words)):
                for i in range(len(words) - size + 1):
                    inner = " ".join(words[i : i + size])
                    around[inner] = max(around[inner], a)
        rows = []
        for p, a in candidates.items():
            if 100 * around[p] >= 80 * a:
                continue
            words = p.split(" ")
            cuts = [(f[" ".join(words[:k])], f[" ".join(words[k:])], k) for k in range(1, len(words))]
            score, _, left, right = min((2_000_000 * a // (x + y), k, x, y) for x, y, k in cuts)
            rows.append((-score, -a, p.encode(), p, a, left, right, sizes[lang], score))
        out += [(lang, i, *r[3:]) for i, r in enumerate(sorted(rows)[:top], 1)]
    return sorted(out)


@pytest.mark.parametrize("part_suffixes", [1_000_000, 300])
def test_collocations_equal_brute_force(spark, monkeypatch, part_suffixes):
    """With small parts some words are so frequent that their suffixes are spread over several tasks."""
    monkeypatch.setattr(collocations, "PART_SUFFIXES", part_suffixes)
    rng = random.Random(3)
    vocabulary = ["the", "The", "of", "né", "cat"] * 6 + [f"w{i}" for i in range(40)] + ["rare one", "\x00", "New York", "in the end of"]
    text = lambda n: "".join(rng.choice(vocabulary) + rng.choice([" "] * 8 + ["\t", ". ", "\n"]) for _ in range(n))
    docs = [(rng.choice(["en", "en", "de", None]), text(rng.choice([1, 50, 200]))) for _ in range(80)]
    docs += [("en", None), ("fr", ""), ("de", "the of " * 3000), ("en", "new york in the end of " * 5)] + [docs[2]] * 6
    rows = spark.createDataFrame([(l, t, 1, "k") for l, t in docs], "lang string, text string, n int, phrase string").repartition(4)
    got = collocations.mine_collocations(rows, least=7, top=60)
    assert got.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert sorted(map(tuple, got.collect())) == brute_collocations(docs, 7, 60)
    assert collocations.mine_collocations(rows.limit(0)).count() == 0


def brute_clusters(vectors, k, rounds):
    kept = [(i, [math.floor(64 * x) for x in v]) for i, v in vectors
            if v is not None and len(v) == 64 and all(x is not None and math.isfinite(x) for x in v)]
    centres = [v for _, v in sorted(kept, key=lambda r: (hashlib.sha256(f"1:{r[0]}".encode()).hexdigest(), r[1]))[:k]]
    distance = lambda v, c: sum((a - b) ** 2 for a, b in zip(v, c))
    assign = lambda: [min((distance(v, c), j) for j, c in enumerate(centres)) for _, v in kept]
    for _ in range(rounds):
        held = defaultdict(list)
        for (_, v), (_, j) in zip(kept, assign()):
            held[j].append(v)
        for j, members in held.items():
            centres[j] = [sum(x) // len(members) for x in zip(*members)]
    found = assign()
    inertia = Counter()
    for d, j in found:
        inertia[j] += d
    name = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centres]
    return sorted((i, j, d, inertia[j], sum(inertia.values()), name[j]) for (i, _), (d, j) in zip(kept, found))


def test_clusters_equal_brute_force(spark):
    rng = np.random.default_rng(2)
    vectors = [(i, (rng.normal(size=64) * 0.3 + i % 5).tolist()) for i in range(150)]
    vectors += [(200 + i, vectors[7][1]) for i in range(40)] + [(7, vectors[7][1]), (8, vectors[9][1])]
    # Points on a grid are often equally far from two centroids.
    vectors += [(300 + i, [float(i % 3 == j % 3) for j in range(64)]) for i in range(30)]
    vectors += [(400, None), (401, []), (402, [1.0] * 63), (403, [None] + [1.0] * 63), (404, [math.nan] * 64), (405, [math.inf] + [0.0] * 63)]
    rows = spark.createDataFrame([(i, v, 3, 4) for i, v in vectors], "vec_id long, embedding array<double>, cluster int, inertia int").repartition(3)
    got = centroids.cluster_vectors(rows)
    assert sorted(map(tuple, got.collect())) == brute_clusters(vectors, 16, 3)
    few = rows.where("vec_id in (1, 2, 400)")
    assert sorted(map(tuple, centroids.cluster_vectors(few).collect())) == brute_clusters([v for v in vectors if v[0] in (1, 2, 400)], 16, 3)
    assert centroids.cluster_vectors(rows.limit(0)).count() == 0
    with pytest.raises(Exception, match="too large"):
        centroids.cluster_vectors(rows.select("vec_id", F.transform("embedding", lambda x: x * 1e9).alias("embedding"))).count()
