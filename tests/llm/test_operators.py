"""Rules, mixing, fingerprints, languages, tokens, licences, pages and the pipeline on small rows."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from pulseframe.llm import (
    bpe_automaton,
    fingerprints,
    language_id,
    license_scan,
    mixing,
    page_text,
    quality_rules,
    token_records,
)

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def test_quality_features(plain, texts, docs, none):
    got = {r.row.doc_id: r for r in quality_rules.judge(plain).collect()}
    for doc, text in enumerate(texts):
        text = text or ""
        words, lines = WORD.findall(text), [x for x in text.split("\n") if WORD.search(x)]
        runs = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        times = Counter(runs)
        repeated = {j for i, run in enumerate(runs) if times[run] > 1 for j in range(i, i + 3)}
        r = got[doc]
        assert (r.n_words, r.word_chars, r.n_dup_lines, r.n_repeat_words) == (
            len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(repeated),
        )
        assert r.base_failed == (len(words) < 50 or 2 * len(repeated) > len(words)) and not (r.base_failed and r.kept)
    assert quality_rules.judge(docs).count() == docs.count() and quality_rules.judge(none).count() == 0


def test_quality_verdict(spark):
    prose = " ".join(f"the river{i} of a town{i}" for i in range(24))
    texts = [(0, prose), (1, prose.replace(" of", " ### of")), (2, " ".join(f"word{i}" for i in range(80)))]
    got = quality_rules.judge(spark.createDataFrame(texts, "doc_id long, text string")).select("row.doc_id", "kept").collect()
    assert dict(map(tuple, got)) == {0: True, 1: False, 2: False}


def test_mix_meets_its_targets(spark, none):
    sizes = {"a": [5000, 3000, 10, 0], "b": [40], "c": [900] * 30, None: [7000, 1]}
    rows = [(i, source, size) for source, own in sizes.items() for i, size in enumerate(own)]
    got = mixing.mix_sources(spark.createDataFrame(rows, "doc long, source string, size long")).collect()
    total = sum(size for _, _, size in rows)
    level = (total - 3 * 40) / (1 + 3 + 1)  # "b" stops at three times its size
    targets = {"a": level, "b": 120, "c": 3 * level, None: level}
    assert len(got) == len(rows)
    for source, target in targets.items():
        own = [r for r in got if r.source == source]
        assert abs(own[0].target - target) < 1e-6 and abs(sum(r.taken for r in own) - target) <= 1
        assert all(r.taken <= 3 * r.size and r.source_size == sum(sizes[source]) for r in own)
    assert mixing.mixed_documents(none).count() == 0


def test_mixed_documents_hold_what_the_mix_takes(docs):
    mixed = mixing.mixed_documents(docs)
    size = F.sum(mixing.count_words(F.col("text"))).alias("size")
    total, taken = docs.agg(size).first()[0], mixed.agg(size).first()[0]
    assert mixed.columns == docs.columns and abs(taken - total) < 0.05 * total


def test_fingerprints_find_the_changed_paragraphs():
    draw = random.Random(1)
    lines = [" ".join(f"w{draw.randrange(10**6)}" for _ in range(9)) for _ in range(200)]
    a, b = "\n".join(lines), "\n".join([*lines[:150], *[f"new {x}" for x in lines[150:]]])
    pairs = [(a, a), (a, b), (a, lines[0]), ("", ""), ("", a), (b, a)]
    first, second = (fingerprints.paragraphs(pa.array(x)) for x in zip(*pairs))
    sets = [[set(d[o == i].tolist()) for i in range(len(pairs))] for o, d in (first, second)]
    expected = [len(x & y) / len(x | y) if x | y else 1.0 for x, y in zip(*sets)]
    assert fingerprints.likeness(first, second, len(pairs)).tolist() == pytest.approx(expected)
    prints = fingerprints.fingerprints(first, len(pairs))
    assert prints[0] == prints[1] == prints[2] and prints[5] != prints[0]


def test_edited_versions_take_from_the_next_document(plain, texts, docs, none):
    got = {r.doc_id: r for r in fingerprints.compare_with_next(plain).collect()}
    for doc, text in enumerate(texts):
        text, after = text or "", texts[doc - 1] or ""
        half = len(text) // 2
        edited = text[: len(text) - half] + after[:half]
        assert (got[doc].n_chars, got[doc].edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
    assert fingerprints.compare_with_next(docs).count() == docs.count()
    assert fingerprints.compare_with_next(none).count() == 0


def test_language_of_held_out_documents(spark, sf_mid):
    docs = spark.read.parquet(f"{sf_mid}/documents.parquet")
    held_out = F.col("doc_id") % 3 == 0
    found = language_id.identify(docs.where(held_out), language_id.fit(docs.where(~held_out))).join(docs, "doc_id")
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97


def test_language_of_odd_texts(spark, docs, none):
    model = language_id.fit(docs)
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "12 !?"), (4, "the")], "doc_id long, text string")
    got = {r.doc_id: (r.lang_pred, r.score) for r in language_id.identify(odd, model).collect()}
    assert got == {1: ("und", 0.0), 2: ("und", 0.0), 3: ("und", 0.0), 4: ("en", 1.0)}
    assert {r.lang_pred for r in language_id.identify(docs, language_id.fit(none)).collect()} == {"und"}


ODD_TEXTS = [
    "", "aaaa aaa aaaaaaaaaaaaaa", "ΑΣ İstanbul ß straße", "don't  I'll 'S", "<|endoftext|> hi<|startoftext|>there <|x|>",
    "😀😁 日本語 テスト", "é ́x ﬁ", "======== !!!! ...", "1234 ½ ²", "the the" * 50, "a  b   c \n d\t e ", " \n", "x\x1cy",
]


def test_automaton_equals_the_library(spark, texts):
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], bpe_automaton.TOKENIZER_FILE))
    draw = random.Random(4)
    many = [*texts, *ODD_TEXTS, *("".join(draw.choices("aabbinthe'.,!3 éÉ", k=60)) for _ in range(300))]
    docs = spark.createDataFrame(list(enumerate(many)), "doc_id long, text string")
    for r in bpe_automaton.decode(bpe_automaton.encode(docs)).collect():
        ids = library.encode(many[r.doc_id] or "", add_special_tokens=False).ids
        assert np.frombuffer(r.ids, "<u4").tolist() == ids, many[r.doc_id]
        assert r.text == library.decode(ids, skip_special_tokens=False)


def test_small_automaton():
    tokens = bpe_automaton.TokenAutomaton({"a": 0, "b": 1, "aa": 2, "ab": 3, "aab": 4}, [("a", "a"), ("a", "b"), ("a", "ab")])
    assert tokens.encode("aaa") == [2, 0] and tokens.encode("aab") == [2, 1] and tokens.encode("ab") == [3]
    assert not tokens.allows("a", "a") and tokens.allows("aa", "a")


def test_records_round_trip(spark, texts, docs, none, tmp_path):
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], token_records.TOKENIZER_FILE))
    many = dict(enumerate([*texts, *ODD_TEXTS]))
    rows = spark.createDataFrame(list(many.items()), "doc_id long, text string").repartition(5)
    index = token_records.with_starts(token_records.write_records(rows, str(tmp_path / "a")))
    got = {r.doc_id: r for r in token_records.read_records(index.orderBy(F.rand(1)), str(tmp_path / "a")).collect()}
    start = 0
    for doc, text in many.items():
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 0]
        assert (got[doc].start, np.frombuffer(got[doc].ids, "<u4").tolist()) == (start, ids)
        start += len(ids)
    assert token_records.write_records(docs, str(tmp_path / "b")).count() == docs.count()
    assert token_records.with_starts(token_records.write_records(none, str(tmp_path / "c"))).count() == 0


def test_damaged_records_are_refused():
    record = token_records.frame(b"some ids")
    assert token_records.unframe(record) == b"some ids"
    assert token_records.masked_checksum(b"") == 0xA282EAD8 and zlib.crc32(b"") == 0
    for at in (0, 9, 14, len(record) - 1):
        with pytest.raises(ValueError):
            token_records.unframe(record[:at] + bytes([record[at] ^ 1]) + record[at + 1 :])
    with pytest.raises(ValueError):
        token_records.unframe(record[:-1])


def test_licences(spark, docs):
    mit = "Copyright (c) 2020 A. Nyone\n\n" + license_scan.KNOWN[0][1].replace("\n", "  ").replace("sublicense", "sub-licence")
    texts = [(0, mit), (1, "Some code.\nreleased under the mit licence"), (2, "Not a license."), (3, None), (4, "")]
    got = license_scan.find_licenses(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    assert {(r.doc_id, r.license, r.whole_text, r.n_lines) for r in got} == {(0, "MIT", True, 1), (1, "MIT", False, 1)}
    assert license_scan.find_licenses(docs).count() == 0


def test_stop_words_are_asked_for_only_where_they_are_known(spark):
    text = " ".join(f"słowo{i}" for i in range(60))  # made up for this test
    docs = spark.createDataFrame([(0, text, "pl"), (1, text, "en"), (2, text, None)], "doc_id long, text string, lang string")
    assert {r.row.doc_id: r.kept for r in quality_rules.judge(docs).collect()} == {0: True, 1: False, 2: False}


def test_full_license_texts(spark):
    folder = Path(license_scan.__file__).parent / "licenses"
    texts = {file.stem: file.read_text() for file in folder.iterdir()}
    assert {"Apache-2.0", "GPL-3.0-only", "LGPL-3.0-only", "MPL-2.0", "Unlicense", "CC-BY-SA-4.0"} <= set(texts)
    texts["BSD-3-Clause"] = "Copyright (c) 2020 A. Nyone\nAll rights reserved.\n\n" + dict(license_scan.KNOWN[:9])["BSD-3-Clause"]
    header = 'Some code.\n# Licensed under the Apache License, Version 2.0 (the "License");\n# you may not use this file'
    docs = spark.createDataFrame([*enumerate(texts.values()), (100, header)], "doc_id long, text string")
    got = {(r.doc_id, r.license) for r in license_scan.find_licenses(docs).where("whole_text or doc_id = 100").collect()}
    assert got == {*enumerate(texts), (100, "Apache-2.0")}


def test_page_text(spark):
    def page(body, extra=""):
        return (
            "<html><head><title>t</title><style>p{}</style></head><body><header><h1>Site</h1></header><nav><a>Home</a></nav>"
            f'{extra}<div class="layout"><div class="sidebar"><p>Other</p></div><div class="text">{body}</div>'
            '<section id="comments"><p>Nice!</p></section></div><form><p>Mail</p></form><footer>&copy;</footer></body></html>'
        )

    pages = [
        (1, "http://a.example/1", page("<h2>One</h2><p>Two &lt;b&gt;\n <i>three</i><p>Four<br>five")),
        (2, "http://a.example/2", page("<p>Six</p>", '<div id="cookie-notice">Cookies</div>')),
        (3, "http://b.example/", "<article>A<script>var p = '</article>';</script><p>B &amp; C</article><p>D"),
        (4, None, None), (5, "x", ""), (6, "http://a.example/3", "no markup < at all"),
    ]
    got = {r.page_id: r.text for r in page_text.page_texts(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert got == {1: "One\nTwo <b> three\nFour five", 2: "Six", 3: "A\nB & C", 4: "", 5: "", 6: "no markup < at all"}


def test_wrappers_have_slots_and_repeated_and_optional_groups():
    one, two = (page_text.stream(x).split("\n") for x in ("<h2>Shop</h2><div><p>a<p>b<p>c</div>", "<h2>Shop</h2><div><p>d<p>e</div><ul><li>x</ul>"))
    assert [page_text.form(x) for x in one] == ["<h2>", "#", "</h2>", "<div>", "(<p> #)+", "</div>"]
    both = page_text.align(one, two)
    assert [page_text.form(x) for x in both] == ["<h2>", "#", "</h2>", "<div>", "(<p> #)+", "</div>", "<ul>?", "<li>?", "#?", "</ul>?"]
    assert both[1] == one[1] and both[4] == "(<p> #*:3)+"


def test_main_parts_without_telling_names(spark):
    def host(name, template, count=4):
        return [(f"http://{name}.example/{i}", template.replace("@", f"{i} {'word ' * (20 + i)}end")) for i in range(count)]

    pages = [
        *host("menu", "<div class=x1>Home</div><div class=x2><p>A@</p><p>B@</p></div>"),
        *host("blocks", "<div class=x1>Home</div><div class=a>A@</div><div class=b>B@<div class=share-price-table>1@</div></div>"),
        *host("single", "<div class=x1>Home</div><div class=x2><p>A@</p><p>B@</p></div>", 1),
        *host("titled", "<div>Menu</div><article><h1>A@</h1><div class=x><p>B@</p></div></article><div class=article-comments>C@</div>"),
    ]
    df = spark.createDataFrame([(i, *page, "own") for i, page in enumerate(pages + pages)], "page_id long, url string, html string, main string")
    got = {}
    for row in page_text.page_texts(df).collect():
        got.setdefault(row.url, set()).add(row.text)

    def text(letters, i):
        return {"\n".join(f"{letter}{i} {'word ' * (20 + i)}end" for letter in letters)}

    for i in range(4):
        assert got[f"http://menu.example/{i}"] == text("AB", i)
        assert got[f"http://blocks.example/{i}"] == text("AB1", i)
        assert got[f"http://titled.example/{i}"] == text("AB", i)
    assert got["http://single.example/0"] == text("AB", 0)
    assert page_text.page_texts(df.where("false")).collect() == []


def test_broken_markup_is_read_once():
    for broken in ("<script x", '<a "', "<b", "<p class='", "<!--", "</"):
        assert page_text.extract("<p>Text</p>" + broken * (1_000_000 // len(broken)), None).startswith("Text")


def test_pipeline_stages(spark, sf_small):
    docs = spark.read.parquet(f"{sf_small}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        found = stage(spark, docs, sf_small)
        assert found.columns == docs.columns and 0 < found.count()
    assert corpus_pipeline.run(spark, sf_small).count() > 0
