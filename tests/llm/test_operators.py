"""Corpus operators on small tables with NULLs, empty texts, copies and clashing column names."""

from __future__ import annotations

import os
import zlib
from collections import Counter, defaultdict
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from limelight.llm import (exact_dedup, fingerprints, language, maxent, mixing, near_dedup, packing, records, sharding,
                           tokens, url_filter)
from limelight.llm.components import components

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
SCHEMA = "doc_id long, text string, lang string, source string, key string, size string, place string"
LONG = " ".join(f"w{i}" for i in range(60))
# Made-up texts.
TEXTS = [None, "", " \t", "one", "One", "the cat sat on the mat", "the cat  sat on\nthe mat", "der Hund und die Katze", "x" * 70_000,
         LONG, LONG + " end", LONG.replace("w3 ", "v3 "), "¡ñandú é語!", "12 34"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "de" if t and "der" in t else "en" if i % 3 else None, None if i % 5 == 0 else f"s{i % 2}", "k", "z", "p")
            for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_exact_copies(docs, empty):
    groups = defaultdict(list)
    for i, t in enumerate(TEXTS):
        groups["".join(c for c in t or "" if c not in " \t\n\x0b\x0c\r")].append((-len(t or ""), i))
    got = {r.doc_id: (r.keep_id, r.group_size) for r in exact_dedup.find_copies(docs).collect()}
    assert got == {i: (min(g)[1], len(g)) for g in groups.values() for _, i in g}
    assert exact_dedup.drop_copies(docs).count() == len(groups)
    assert exact_dedup.find_copies(empty).count() == 0


def test_directory_splits_only_overfull_buckets():
    assert exact_dedup.directory({0: 5, 1: 5, 6: 1}, capacity=6, max_depth=3) == [0, 1, 2, 4]


def test_near_copies(docs, empty):
    got = {r.doc_id: r.component_id for r in near_dedup.find_near_copies(docs).collect()}
    assert got == {i: {4: 3, 6: 5, 10: 9, 11: 9 if similar(LONG, TEXTS[11]) else 11}.get(i, i) for i in range(len(TEXTS))}
    assert near_dedup.find_near_copies(empty).count() == 0


def similar(a: str, b: str) -> bool:
    x, y = ({tuple(t.split()[i : i + 5]) for i in range(len(t.split()) - 4)} for t in (a, b))
    return 100 * len(x & y) >= 85 * len(x | y)


def test_near_copies_in_crowds_equal_brute_force(spark):
    """Made-up texts: 1,500 share a template and are too different to link, but for pairs among them; 1,500 vary one text around the threshold."""
    rng = np.random.default_rng(11)
    template, texts = [f"t{i}" for i in range(400)], []
    for i in range(750):
        own = [*template[:353], *(f"a{i}_{j}" for j in range(47))]
        texts += [own, [*own[:374], *(f"b{i}_{j}" for j in range(26))]]
    for i in range(1500):
        varied = [f"v{j}" for j in range(204)]
        for j in rng.choice(204, rng.integers(1, 5), replace=False):
            varied[j] = f"c{i}_{j}"
        texts.append(varied)
    numbers: dict[tuple, int] = {}
    sets = [np.array([numbers.setdefault(tuple(t[i : i + 5]), len(numbers)) for i in range(len(t) - 4)]) for t in texts]
    uses = np.bincount(np.concatenate(sets))
    column = np.cumsum(uses > 1) - 1
    has = np.zeros((len(sets), column[-1] + 1), np.float32)
    for row, s in zip(has, sets):
        row[column[s[uses[s] > 1]]] = 1
    common, size = has @ has.T, np.array([len(s) for s in sets])
    near = 100 * common >= 85 * (size[:, None] + size - common)
    np.fill_diagonal(near, True)
    want = np.arange(len(sets))
    while (least := np.where(near, want, len(sets)).min(axis=1)).tolist() != want.tolist():
        want = least
    rows = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    got = {r.doc_id: r.component_id for r in near_dedup.find_near_copies(rows, percent=85).collect()}
    assert len(set(want[:1500].tolist())) == 750
    assert got == dict(enumerate(want.tolist()))


def test_near_copies_link_from_the_given_similarity(spark):
    base = [f"w{i}" for i in range(100)]
    rows = spark.createDataFrame([(1, " ".join(base)), (2, " ".join([*base[:48], "other", *base[49:78], "word", *base[79:]]))], "doc_id long, text string")
    assert near_dedup.drop_near_copies(rows).count() == 1  # 86 of 106 shingles: 81 %
    assert near_dedup.drop_near_copies(rows, percent=85).count() == 2


def test_minimax_cuts_against_all_partitions():
    from itertools import combinations
    rng = np.random.default_rng(3)
    for _ in range(40):
        sizes = rng.integers(0, 20, rng.integers(1, 8)).tolist()
        cuts = sharding.minimax_cuts(sizes, 3)
        worst = lambda c: max(sum(sizes[a:b]) for a, b in zip([0, *c], [*c, len(sizes)]))
        assert worst(cuts) == min(worst(sorted(c)) for c in combinations([*range(len(sizes) + 1)] * 2, 2))


def test_shards_keep_equal_texts_and_gapless_slots(docs, empty):
    rows = sharding.shard_documents(docs.unionByName(docs), shards=4).collect()
    slots = defaultdict(list)
    for r in rows:
        slots[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values()) and len(rows) == 2 * len(TEXTS)
    assert all(len({r.shard for r in rows if r.doc_id == i}) == 1 for i in range(len(TEXTS)))
    assert sharding.shard_documents(empty).count() == 0


def test_url_rules(spark):
    urls = [None, "", "no address", "http://a.org", "http://A.Org/x?q#f", "https://b.a.org/es/1", "ftp://xa.org/es/", "http://c/?://a.org/es/"]
    pages = spark.createDataFrame([(i, u, "old") for i, u in enumerate(urls)], "page_id int, url string, rule string")
    rules = spark.createDataFrame([("allow", "org", "/"), ("block", "a.org", "/es/")], "verdict string, host string, path string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_filter.judge_urls(pages, rules).collect()}
    assert got[0] == got[1] == got[2] == ("", "", None, "allow")
    assert got[3] == ("a.org", "", None, "allow")
    assert got[4] == ("a.org", "/x", "org/", "allow")
    assert got[5] == ("b.a.org", "/es/1", "a.org/es/", "block")
    assert got[6] == ("xa.org", "/es/", "org/", "allow")
    assert got[7] == ("c", "/", None, "allow")


def test_encoder_equals_library():
    rng = np.random.default_rng(5)
    parts = np.array([" ", "  ", "\n", "\t", "a", "the", "'s", "é", "1", ".", "\xa0", "\x85", "\x1c", "語", " the", "\r"])
    texts = ["".join(rng.choice(parts, rng.integers(0, 15))) for _ in range(5000)]
    library = Tokenizer.from_file(VOCABULARY).encode_batch(texts, add_special_tokens=False)
    assert tokens.Encoder(VOCABULARY).encode(texts) == [np.array(e.ids, "<u2").tobytes() for e in library]


def test_encoder_forgets_and_finds_added_tokens():
    rng = np.random.default_rng(6)
    parts = np.array([" ", "\n", "\n\n", "été", "×", "÷", "Ж", "word", " word", "\nWord", ",", "'ll", "“", "\u3000", "23", "²", "<|endoftext|>", "ʰ"])
    texts = ["".join(rng.choice(parts, rng.integers(0, 15))) for _ in range(3000)]
    library = Tokenizer.from_file(VOCABULARY).encode_batch(texts, add_special_tokens=False)
    encode = tokens.Encoder(VOCABULARY, remembered=20)
    found = [ids for i in range(0, len(texts), 100) for ids in encode.encode(texts[i : i + 100])]
    assert found == [np.array(e.ids, "<u2").tobytes() for e in library]


class Counted:
    """A vocabulary that counts the characters it is asked to encode."""

    def __init__(self, vocabulary: Tokenizer):
        self.vocabulary, self.characters = vocabulary, 0

    def encode_batch_fast(self, texts, **options):
        self.characters += sum(map(len, texts))
        return self.vocabulary.encode_batch_fast(texts, **options)


def test_encoder_encodes_a_word_once_whatever_marks_follow():
    words = [f"{a}{b}{c}word" for a in "abcdefgh" for b in "klmnopqr" for c in "stuvwxyz"]
    texts = [" ".join(w + mark for w in words) for mark in (",", ".", "!", "?", ";", ":", ")", "...")]
    encode = tokens.Encoder(VOCABULARY)
    counted = {name: Counted(value) for name, value in vars(encode).items() if isinstance(value, Tokenizer)}
    vars(encode).update(counted)
    encode.encode(texts)
    assert sum(c.characters for c in counted.values()) < 2 * len(" ".join(words))


def expected_ids(end: int) -> dict[int, np.ndarray]:
    library = Tokenizer.from_file(VOCABULARY).encode_batch([t or "" for t in TEXTS], add_special_tokens=False)
    return {i: np.array([*e.ids, end], "<u4") for i, e in enumerate(library)}


def test_records_round_trip(spark, docs, scratch):
    folder = os.path.join(scratch, "token_records")
    records.write_records(docs, folder, VOCABULARY)
    want, start = expected_ids(0), 0
    for r in sorted(records.index_records(spark, folder).collect(), key=lambda r: r.doc_id):
        assert (r.start, r.n_tokens, r.ids_crc32) == (start, len(want[r.doc_id]), zlib.crc32(want[r.doc_id].tobytes()))
        start += r.n_tokens
    with pytest.raises(ValueError):
        records.record_at(records.framed(1, b"\x01\x00", 2).replace(b"\x01\x00", b"\x02\x00", 1))


def test_chosen_records_are_read_through_the_stored_index(spark, docs, empty, scratch):
    folder, index_folder = (os.path.join(scratch, "chosen", x) for x in ("records", "offsets"))
    records.write_records(docs.unionByName(docs.where("doc_id = 5")), folder, VOCABULARY)
    records.write_index(spark, folder, index_folder)
    index, want = spark.read.parquet(index_folder), expected_ids(0)
    wanted = spark.createDataFrame([(8,), (0,), (5,), (8,), (None,), (999,)], "doc_id long")
    got = sorted((r.doc_id, r.ids) for r in records.read_records(index, wanted).collect())
    assert got == [(i, want[i].tolist()) for i in (0, 5, 5, 8)]
    assert records.read_records(index, empty).count() == 0
    # Records are found by the index alone: a wrong offset is noticed, not searched around.
    with pytest.raises(Exception, match="damaged record"):
        records.read_records(index.withColumn("offset", F.col("offset") + 1), wanted).collect()


def test_components_match_a_plain_search(spark):
    rng = np.random.default_rng(5)
    links = [*map(tuple, rng.integers(0, 300, (150, 2)).tolist()), *[(i, i + 1) for i in range(400, 440)], *[(500, i) for i in range(501, 600)],
             (7, 7), (401, 400), (401, 400)]
    least = {x: x for a, b in links if a != b for x in (a, b)}
    for _ in least:
        for a, b in links:
            if a != b:
                least[a] = least[b] = min(least[a], least[b])
    got = components(spark.createDataFrame(links, "a long, b long")).collect()
    assert sorted(map(tuple, got)) == sorted(least.items())
    assert components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_components_are_stored_in_few_files(spark):
    cores = spark.sparkContext.defaultParallelism
    settings = {"spark.sql.shuffle.partitions": str(8 * cores), "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {key: spark.conf.get(key) for key in settings}
    links = spark.range(100).selectExpr("id as a", "id + 1 as b").repartition(8 * cores)
    top = Path(urlparse(spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir")).path)
    earlier = set(top.rglob("part-*"))
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        assert components(links).where("component = 0").count() == 101
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    tables = Counter(file.parent for file in set(top.rglob("part-*")) - earlier)
    assert tables and max(tables.values()) <= 4 * cores


def test_packing_keeps_every_token_once(docs, empty):
    want, rows = expected_ids(1), packing.pack(docs, VOCABULARY, length=64).collect()
    for i, ids in want.items():
        assert b"".join(r.ids for r in sorted((r for r in rows if r.doc_id == i), key=lambda r: r.start)) == ids.tobytes()
    sizes = Counter()
    for r in rows:
        sizes[r.sequence_id] += r.length
    assert all(n & (n - 1) == 0 for n in sizes.values())
    assert packing.pack(empty, VOCABULARY).count() == 0


def test_packing_does_not_depend_on_the_text_encoded_at_once(docs):
    few = packing.pack(docs, VOCABULARY, length=64, text_bytes=100)
    assert sorted(map(tuple, few.collect())) == sorted(map(tuple, packing.pack(docs, VOCABULARY, length=64).collect()))


def test_hilbert_neighbours_touch():
    cube = np.array(np.meshgrid(*[np.arange(4)] * 4)).reshape(4, -1).T
    ordered = cube[np.argsort(packing.hilbert_keys(cube, 2))]
    assert (np.abs(np.diff(ordered, axis=0)).sum(axis=1) == 1).all()


def test_languages(docs, empty):
    learned = language.learn_languages(docs)
    got = {r.doc_id: r.lang_pred for r in language.identify(docs, learned).collect()}
    assert all(got[i] == "und" for i in (0, 1, 2, 13)) and got[7] == "de" and got[5] == "en"
    assert {r.lang_pred for r in language.identify(docs, {}).collect()} == {"und"}
    assert language.learn_languages(empty) == {}


def test_letter_junk_goes_and_clean_texts_stay(spark, docs, data_dir):
    clean = spark.read.parquet(os.path.join(data_dir, "sf0.01", "documents.parquet")).select("doc_id", "text", "lang")
    rng = np.random.default_rng(2)
    # Made-up junk: random letters in no language.
    junk = [(-1 - i, "".join(rng.choice(list("abcdefghijklmnopqrstuvwxyz    "), 300)), None) for i in range(50)]
    kept = language.drop_unrecognised(clean.unionByName(spark.createDataFrame(junk, clean.schema)))
    assert kept.where("doc_id < 0").count() == 0 and kept.count() == clean.where(F.col("text").rlike(r"\p{L}")).count()
    unlabelled = docs.withColumn("lang", F.lit(None).cast("string"))
    assert {r.doc_id for r in language.drop_unrecognised(unlabelled).collect()} == set(range(len(TEXTS))) - {0, 1, 2, 13}


def test_mix_reaches_targets(docs, empty):
    placed, sources = mixing.lay_out(docs)
    rows = mixing.words_taken(placed, sources, block_words=7).collect()
    for source in {r.source for r in rows}:
        own = [r for r in rows if r.source == source]
        assert abs(sum(r.taken for r in own) - own[0].target) <= 1 and all(r.taken <= 2 * r.size for r in own)
    assert mixing.plan_targets([100, 1000, 1000], [3, 1, 2])[0] == 200
    assert mixing.words_taken(*mixing.lay_out(empty)).count() == 0
    assert mixing.repeat_documents(docs).columns == docs.columns


def test_fingerprints_follow_edits():
    near = lambda a, b: fingerprints.likeness(fingerprints.fingerprint(a), fingerprints.fingerprint(b))
    assert near(LONG, LONG) == near("", "") == 1 and near("", LONG) == 0
    assert near(LONG, LONG + " more") > near(LONG, "".join(reversed([LONG[i : i + 20] for i in range(0, len(LONG), 20)]))) > near(LONG, "other text " * 30)


def test_text_scores(docs, empty):
    rows = {r.doc_id: r for r in maxent.score_texts(docs, F.col("doc_id") == 9).collect()}
    words = {i: [w.lower() for w in (t or "").split()] + ["\n"] for i, t in enumerate(TEXTS)}
    counts = Counter(w for i, ws in words.items() if i != 9 for w in ws)
    total = sum(counts.values())
    for i, ws in words.items():
        base = sum(np.log10((counts[w] + 0.5) / (total + 0.5 * (len(counts) + 1))) for w in ws)
        assert rows[i].base_score == pytest.approx(base) and rows[i].n_known == sum(counts[w] > 0 for w in ws) and rows[i].score < 0
    assert maxent.score_texts(empty, F.lit(False)).count() == 0


def test_word_hashes_ignore_case_and_position():
    from limelight.llm.words import word_hashes
    hashes, before = word_hashes(pa.array([None, "The cat", "a cat\tTHE"]))
    assert before.tolist() == [0, 0, 2, 5] and hashes[0] == hashes[4] and hashes[1] == hashes[3] != hashes[2]


def test_language_stage_keeps_the_documents_own_columns(spark):
    rows = [(1, "the cat sat on the mat and the dog too", "en", 7.0, "mine"), (2, "12 34", None, 8.0, "yours")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, score double, lang_pred string")
    kept = language.drop_unrecognised(docs)
    assert kept.columns == docs.columns and [tuple(r) for r in kept.collect()] == rows[:1]


def test_mixed_documents_follow_the_schedule(spark):
    rows = [(i, " ".join(f"w{j}" for j in range(i % 300)), "ab"[i % 2]) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    placed, sources = mixing.lay_out(docs)
    begun = Counter(r.doc_id for r in mixing.mix_sources(placed, sources).collect() if r.start == 0)
    begun.update(i for i, text, _ in rows if not text)
    assert Counter(r.doc_id for r in mixing.repeat_documents(docs).collect()) == begun


def test_copies_are_packed_far_apart(spark):
    rng = np.random.default_rng(4)
    rows = [(i, " ".join(f"w{j}" for j in rng.integers(0, 500, 150))) for i in range(120) for _ in range(1 + i % 3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    found = packing.pack(docs, VOCABULARY).where("start = 0").groupBy("doc_id").agg(F.count("*").alias("n"), F.countDistinct("sequence_id").alias("apart"))
    assert all(r.n == r.apart == 1 + r.doc_id % 3 for r in found.collect())
