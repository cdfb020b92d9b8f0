"""The text operators against plain Python on small hand-made rows.  All texts are made up for the tests."""

from __future__ import annotations

import os
import random
from collections import Counter
from datetime import date

import numpy as np
import pytest
import tiktoken

from campaignlens.llm import (byte_pair, license_scan, line_dedup, mixing, page_text, quality_rules,
                              shingle_join, url_lists, vector_join)

DOCS = "doc_id long, text string, lang string, keys string, doc string"
ODD_TEXTS = [None, "", " \n\t ", "É", "a b a b a b a b", "x" * 50_000, "same text here\n" * 3, "same text here\n" * 3]


def documents(spark, texts):
    return spark.createDataFrame([(i, t, "en", None, "extra") for i, t in enumerate(texts)], DOCS)


def words(text):
    return [w for w in (text or "").translate({i: 32 for i in range(9, 14)}).split(" ") if w]


def test_quality_measures(spark):
    texts = [*ODD_TEXTS, "one two three x one two three $ | y"]
    found = quality_rules.measure_quality(documents(spark, texts), []).collect()
    for row, text in zip(sorted(found, key=lambda r: r["doc_id"]), texts):
        w = words(text)
        windows = [tuple(w[i:i + 3]) for i in range(len(w) - 2)]
        counts = Counter(windows)
        repeated = {i + k for i, x in enumerate(windows) if counts[x] > 1 for k in range(3)}
        assert (row["n_words"], row["word_chars"], row["n_repeat_words"]) == (len(w), sum(map(len, w)), len(repeated))
        assert row["base_failed"] and not row["kept"]
    assert quality_rules.measure_quality(documents(spark, []), []).count() == 0


def test_quality_verdict_follows_the_references(spark):
    draw = random.Random(1)
    common = "the of and to a in is it".split()

    def prose():
        return " ".join(draw.choice(common) if draw.random() < 0.4 else "".join(draw.choices("abcdeilnorst", k=5))
                        for _ in range(200))

    good, fine = [prose() for _ in range(30)], prose()
    bad = " ".join(f"%%{i}##" for i in range(120))
    rows = documents(spark, [*good, bad, fine])
    references = quality_rules.fit_references(rows, rows.where("doc_id < 30").select("doc_id"))
    kept = {r["doc_id"]: r for r in quality_rules.measure_quality(rows, references).collect()}
    assert not kept[30]["kept"] and kept[31]["kept"]


def test_line_dedup(spark):
    texts = [f"own line {i}\n  Shared LINE \n\nend {i}" for i in range(10)] + ODD_TEXTS
    found = {r["doc_id"]: r for r in line_dedup.drop_shared_lines(documents(spark, texts)).collect()}
    assert found[3]["text"] == "own line 3\n\nend 3"
    assert (found[3]["n_lines"], found[3]["n_dropped"]) == (4, 1)
    assert [found[10 + i]["text"] for i in range(len(ODD_TEXTS))] == [t or "" for t in ODD_TEXTS]
    assert line_dedup.drop_shared_lines(documents(spark, [])).count() == 0


def test_byte_pairs_equal_the_library(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    vocabulary = byte_pair.Vocabulary.read(path)
    library = tiktoken.Encoding("own", pat_str=byte_pair.SPLIT_PATTERN, mergeable_ranks=vocabulary.ranks,
                                special_tokens={})
    texts = [*ODD_TEXTS, "<|endoftext|> it's 1234  \n\n ok", "中文 👩‍👧 ½\x85\x1c", "aaaa" * 999]
    rows = byte_pair.decode_ids(byte_pair.encode_texts(documents(spark, texts), vocabulary), vocabulary).collect()
    for row in rows:
        assert np.frombuffer(row["ids"], "<u4").tolist() == library.encode_ordinary(row["text"] or "")
        assert bytes(row["decoded"]) == (row["text"] or "").encode()


def test_shingle_join_is_exact(spark):
    base = [f"w{i}" for i in range(60)]
    texts = [*ODD_TEXTS, *(" ".join([*base[:k], "new", *base[k + 1:]]) for k in (0, 1, 2, 57, 58, 59)),
             " ".join(base), " ".join(base[30:]), "a b c d", "A  b\tc d", "a b c"]
    sets = [{tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if (w := words((t or "").lower())) else set()
            for t in texts]
    low = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= 80 * len(a | b):
                    low[i] = low[j] = min(low[i], low[j])
    found = {r["doc_id"]: r for r in shingle_join.near_duplicates(documents(spark, texts)).collect()}
    assert [found[i]["n_shingles"] for i in range(len(texts))] == list(map(len, sets))
    assert [found[i]["component_id"] for i in range(len(texts))] == low
    assert shingle_join.near_duplicates(documents(spark, [])).count() == 0


def test_chain_of_texts_beyond_the_reach_of_hubs_is_one_component(spark):
    texts = [" ".join(f"w{i}" for i in range(4 * start, 4 * start + 100)) for start in range(40)]
    found = shingle_join.near_duplicates(documents(spark, texts)).collect()
    assert {r["component_id"] for r in found} == {0}


def test_vector_join(spark):
    random = np.random.default_rng(3)
    vectors = [v.tolist() for v in random.standard_normal((40, 8))]
    vectors += [[x * 2 + 0.05 for x in vectors[0]], vectors[1], None, [0.0] * 8, [float("nan")] * 8, [None] * 8, [1.0]]
    rows = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<double>")
    found = {r["vec_id"]: r for r in vector_join.near_vectors(rows, chunk_rows=10).collect()}
    unit = [np.array(v) / np.linalg.norm(v) for v in vectors[:42]]
    links = [sum(i != j and a @ b >= 0.9 for j, b in enumerate(unit)) for i, a in enumerate(unit)]
    assert [found[i]["n_links"] for i in range(len(vectors))] == links + [0] * 5
    assert found[41]["component_id"] == 1 and not found[41]["kept"] and found[43]["kept"]


def test_page_text(spark):
    page = ("<title>t</title><nav>menu</nav><div class='post-{0} body'><h1>Head &amp; tail</h1><p>First<br>para {0}<p>"
            "Second  one<div class='comments'><p>nice</div></div><div class=sidebar>more</div><footer>end</footer>")
    rows = spark.createDataFrame([(i, "http://a.example.org/x", page.format(i)) for i in range(3)]
                                 + [(3, None, None), (4, "http://b.example.org", "")],
                                 "page_id long, url string, html string")
    found = {r["page_id"]: r["main_text"] for r in page_text.extract_main_text(rows).collect()}
    assert found == {**{i: f"Head & tail\n\nFirst para {i}\n\nSecond one" for i in range(3)}, 3: "", 4: ""}


def test_url_lists_as_of_the_fetch_day(spark):
    entries = spark.createDataFrame(
        [("spam", "bad.example.org", date(2025, 1, 10), True), ("spam", "bad.example.org", date(2025, 2, 1), False),
         ("ads", "ok.example.org/ads/", date(2025, 1, 1), True)],
        "list string, pattern string, changed_on date, listed boolean")
    captures = spark.createDataFrame(
        [(1, "http://x.bad.example.org/a", date(2025, 1, 9)), (2, "http://x.bad.example.org/a", date(2025, 1, 10)),
         (3, "http://bad.example.org", date(2025, 2, 1)), (4, "https://OK.example.org/ads/b/c", date(2025, 3, 1)),
         (5, "https://ok.example.org/adsense", date(2025, 3, 1)), (6, None, None)],
        "id long, url string, fetched_on date")
    found = {r["id"]: r["blocked_by"] for r in url_lists.apply_url_lists(captures, entries).collect()}
    assert found == {1: [], 2: ["spam"], 3: [], 4: ["ads"], 5: [], 6: []}


def test_licences(spark):
    prose = [f"the weather was fine on day {i} and we went home\nversion {i} of the song" for i in range(60)]
    notices = ["intro\nReleased under the MIT License.", "All rights reserved.", None, "no licence at all"]
    rows = documents(spark, prose + notices)
    found = {r["doc_id"]: r["licenses"] for r in license_scan.scan_licenses(rows, license_scan.fit_licenses(rows)).collect()}
    assert [found[60 + i] for i in range(4)] == [["mit"], ["all-rights-reserved"], [], []]
    assert not any(found[i] for i in range(60))


def test_mixing_reaches_the_targets(spark):
    rows = documents(spark, ["red apple tree"] * 30 + ["blue water fish"] * 10 + [None])
    labels = spark.createDataFrame([(i, "a" if i < 30 else "b") for i in range(40)], "doc_id long, domain string")
    domains = mixing.fit_domains(rows, labels)
    measured = mixing.domain_posteriors(rows, domains)
    steps = mixing.fit_rates(measured, domains.names, {"a": 0.5, "b": 0.5})
    reached = mixing.words_by_domain(measured, 2, mixing.rate(measured["posterior"], steps, 0.0))
    assert reached == pytest.approx([60, 60], rel=0.01)
    assert mixing.fit_domains(documents(spark, []), labels) is None
