"""Substring dedup and near-duplicate groups against brute force."""

from __future__ import annotations

import random
import re

from llm_rows import COLUMNS, rows

from pulseframe.llm import near_dedup, substring_dedup

WINDOW = 6


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def removed(texts, window):
    """Places of the words of each text that are covered by a window which also starts earlier."""
    seen, out = {}, {}
    for doc, text in texts:
        for i in range(len(words(text)) - window + 1):
            seen.setdefault(tuple(words(text)[i : i + window]), (doc, i))
    for doc, text in texts:
        own = words(text)
        starts = [i for i in range(len(own) - window + 1) if seen[tuple(own[i : i + window])] < (doc, i)]
        out[doc] = {j for i in starts for j in range(i, i + window)}
    return out


def test_substring_dedup_equals_brute_force(plain, texts):
    got = {r.doc_id: r for r in substring_dedup.remove_repeated_spans(plain, WINDOW).collect()}
    expected = removed(list(enumerate(texts)), WINDOW)
    assert len(got) == len(texts) and sum(map(len, expected.values())) > 500
    for doc, text in enumerate(texts):
        kept = " ".join(w for i, w in enumerate(words(text)) if i not in expected[doc])
        assert (got[doc].n_words, got[doc].n_removed, got[doc].kept) == (len(words(text)), len(expected[doc]), kept)


def test_substring_dedup_of_odd_rows(docs, none):
    assert substring_dedup.remove_repeated_spans(docs, WINDOW).count() == docs.count()
    cut = substring_dedup.cut_repeated_spans(docs, WINDOW)
    assert cut.columns == docs.columns and cut.count() == docs.count()
    whole = {r.text for r in docs.collect()}
    assert {r.text for r in cut.where("doc_id = 0").collect()} <= whole  # nothing is earlier than the first
    assert substring_dedup.cut_repeated_spans(none, WINDOW).count() == 0


def shingles(text, size):
    own = words((text or "").translate({i: i + 32 for i in range(65, 91)}))
    return {tuple(own[i : i + size]) for i in range(len(own) - size + 1)} if len(own) >= size else {tuple(own)} if own else set()


def groups(texts, size, percent):
    """Smallest id that each text reaches over links between all pairs."""
    sets = [shingles(text, size) for text in texts]
    label = list(range(len(texts)))
    links = [
        (a, b)
        for b in range(len(sets))
        for a in range(b)
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])
    ]
    for _ in texts:
        for a, b in links:
            label[a] = label[b] = min(label[a], label[b])
    return sets, label


def test_near_duplicates_equal_brute_force(spark, texts):
    draw = random.Random(2)
    vocabulary = [f"w{i}" for i in range(500)]
    many = list(texts)
    for _ in range(6):
        base = [draw.choice(vocabulary) for _ in range(120)]
        for _ in range(25):  # copies with a few words changed, some of them copied once more
            copy = list(base)
            for _ in range(draw.randint(0, 6)):
                copy[draw.randrange(len(copy))] = draw.choice(vocabulary)
            many.append(" ".join(copy))
            if draw.random() < 0.2:
                base = copy
    docs = spark.createDataFrame(rows(many)).repartition(3).toDF("doc_id", "text", "lang", "source", "n_chars", "bucket", "linked")
    got = {r.doc_id: r for r in near_dedup.near_duplicates(docs, 3, 0.85).collect()}
    sets, label = groups(many, 3, 85)
    assert len(set(label)) < len(many) - 30
    for doc in range(len(many)):
        r = got[doc]
        assert (r.n_shingles, r.component_id, r.kept) == (len(sets[doc]), label[doc], label[doc] == doc), doc


def test_near_duplicates_among_mixes_of_stock_passages(spark):
    """Buckets are full of documents that only share passages, so most centres are unlike their members."""
    draw = random.Random(3)
    passages = [" ".join(f"p{i}w{j}" for j in range(12)) for i in range(60)]
    mixes = [[passages[i] for i in sorted(draw.sample(range(60), 30))] for _ in range(1500)]
    copies = [" ".join([*mix, "end"]) for mix in mixes[:300]]
    docs = spark.createDataFrame(rows([" ".join(mix) for mix in mixes] + copies)).toDF("doc_id", "text", "lang", "source", "n_chars", "bucket", "linked")
    got = {r.doc_id: r.component_id for r in near_dedup.near_duplicates(docs, 3, 0.99).collect()}
    assert [i for i in range(300) if got[i] != got[1500 + i]] == []


def test_near_duplicates_of_odd_rows(docs, none):
    assert near_dedup.near_duplicates(docs).count() == docs.count()
    kept = near_dedup.keep_first(docs)
    found = [tuple(r) for r in kept.collect()]
    assert kept.columns == docs.columns and len(found) == len(set(found)) and {None, 0, 7} <= {r[0] for r in found}
    assert near_dedup.keep_first(none).count() == 0


def test_unlike_documents_stay_whatever_their_ids(spark):
    unlike = [" ".join(f"d{i}w{j}" for j in range(30)) for i in range(6)]
    ids = [None, None, None, 4, 4, 9]
    docs = spark.createDataFrame([(i, text, "en", None, 1, "own", 2) for i, text in zip(ids, unlike)], COLUMNS)
    copies = docs.union(docs).union(spark.createDataFrame([(12, unlike[5], "en", None, 1, "own", 2)], COLUMNS))
    assert sorted(r.text for r in near_dedup.keep_first(copies).collect()) == sorted(unlike)


def test_components_follow_long_paths(spark):
    path = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 90)], "a long, b long")
    got = {r.node: r.component for r in near_dedup.components(path).collect()}
    assert got == {**{i: 0 for i in range(41)}, 90: 90, 100: 90}


def test_half_keys_grow_with_what_is_to_be_found():
    assert near_dedup.half_keys(0.85) == 8 and near_dedup.half_keys(0.8) == 10 and near_dedup.half_keys(1) == 1
