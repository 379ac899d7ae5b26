"""Corpus operators against plain versions on small made-up tables, odd rows included."""

import functools
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from laborlake.llm import decontamination, impact_search, language, licenses, line_chunks, mixing, near_duplicates, page_text, secrets, suffix_tree

DOCS = "doc_id long, text string, lang string, source string, n_chars long, hash string, size int"


def documents(spark, texts, langs=None, sources=None):
    """Documents numbered from 0, with columns that operators might use themselves."""
    rows = [
        (i, text, langs[i] if langs else "en", sources[i] if sources else "web", len(text or ""), "own", 7) for i, text in enumerate(texts)
    ]
    return spark.createDataFrame(rows, DOCS)


def words(rng, n):
    return ["".join(rng.choices("abcdefghij", k=5)) for _ in range(n)]


def test_near_duplicates_match_all_pairs(spark):
    rng = random.Random(1)
    texts = [None, "", " \n", "two words", "Two  WORDS", "lone"]
    for _ in range(12):
        original = words(rng, 60)
        for changes in (0, 0, 1, 2, 3):
            copy = list(original)
            for at in rng.sample(range(60), changes):
                copy[at] = "changed" + str(rng.random())
            texts.append(" ".join(copy))
    sets = [{tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if (w := (t or "").lower().split()) else set() for t in texts]
    group = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = [new if x == old else x for x in group]
    docs = documents(spark, texts)
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates.near_duplicate_groups(docs).collect()}
    assert found == {i: (len(sets[i]), group[i]) for i in range(len(texts))}
    kept = near_duplicates.keep_first_of_groups(docs.unionByName(docs.limit(1).withColumn("doc_id", F.lit(None).cast("long"))))
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {None, *group}


def test_groups_among_texts_around_the_limit(spark):
    rng = random.Random(5)
    original = words(rng, 200)
    texts = []
    for at in range(90):
        copy = list(original)
        for place in rng.sample(range(200), 2 + at % 3):
            copy[place] = f"changed{at}x{place}"
        texts.append(" ".join(copy))
    sets = [{tuple(w[i : i + 5]) for i in range(len(w) - 4)} for w in map(str.split, texts)]
    group, linked = list(range(90)), 0
    for a in range(90):
        for b in range(a):
            if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                old, new, linked = max(group[a], group[b]), min(group[a], group[b]), linked + 1
                group = [new if x == old else x for x in group]
    assert 100 < linked < 3000 and len(set(group)) > 5
    found = near_duplicates.near_duplicate_groups(documents(spark, texts)).collect()
    assert {r.doc_id: r.component_id for r in found} == dict(enumerate(group))


def test_languages_of_held_out_texts(spark):
    rng = random.Random(2)
    make = lambda letters: " ".join("".join(rng.choices(letters, k=6)) for _ in range(40))
    texts = [make("aeiost") for _ in range(20)] + [make("uüöxyz") for _ in range(20)] + [None, "", "12 !"]
    docs = documents(spark, texts, ["aa"] * 20 + ["bb"] * 20 + [None, "aa", "bb"])
    profiles = language.language_profiles(docs.where("doc_id % 2 = 0"))
    rows = language.predict_language(docs, profiles).orderBy("doc_id").collect()
    assert [r.lang_pred for r in rows] == ["aa"] * 20 + ["bb"] * 20 + ["und"] * 3
    assert all(0 <= r.score <= 1 for r in rows)
    assert language.keep_known_languages(docs).count() == 40
    assert language.keep_known_languages(docs.limit(0)).count() == 0


def test_repeated_chunks_go_and_the_rest_stays(spark):
    long = " ".join(f"word{i}" for i in range(60))
    texts = [f"first\n{long}\nlast", f"other\n{long}\nend", "short", "short", None, "", f"{long}\n{long}"]
    docs = documents(spark, texts)
    rows = {r.doc_id: r for r in line_chunks.drop_repeated_chunks(docs).collect()}
    assert [rows[i].text for i in range(7)] == [texts[0], "other\nend", "short", "short", None, "", ""]
    assert rows[1].n_chars == len("other\nend") and rows[1].hash == "own"
    assert {r.doc_id for r in line_chunks.keep_new_lines(docs).collect()} == {0, 1, 2, 3, 4, 5}
    assert line_chunks.drop_repeated_chunks(docs.limit(0)).count() == 0


def test_shifted_passage_is_cut_alike(spark):
    lines = [f"line number {i} of the passage" for i in range(40)]
    docs = documents(spark, ["\n".join(["a", *lines]), "\n".join(["b", "c", "d", *lines, "e"])])
    left = line_chunks.drop_repeated_chunks(docs).where("doc_id = 1").first().text.split("\n")
    assert left == ["b", "c", "d", "e"]


def test_passages_of_short_lines_go(spark):
    rng = random.Random(6)
    pool = [" ".join(words(rng, n)) for n in (0, 1, 9, 20, 30, 30, 49, 50, 70)]
    passages = [rng.choices(pool, k=rng.randint(1, 5)) for _ in range(12)]
    texts = [[line for p in rng.choices(passages, k=3) for line in [*p, " ".join(words(rng, 8))]] for _ in range(40)]
    texts += [[pool[4], pool[5]] * 3, ["new", pool[4], pool[5], "other"]]

    def runs(lines):
        """Every run of lines with 50 words or more that has words in its first and last line."""
        for a in range(len(lines)):
            for b in range(a, len(lines)):
                if lines[a] and lines[b] and len(" ".join(lines[a : b + 1]).split()) >= 50:
                    yield a, b, tuple(lines[a : b + 1])

    seen, expected = set(), []
    for lines in texts:
        own, gone = {}, set()
        for a, b, run in runs(lines):
            own.setdefault(run, b)
            if run in seen or a > own[run]:
                gone |= set(range(a, b + 1))
        seen |= own.keys()
        expected.append(("\n".join(x for i, x in enumerate(lines) if i not in gone), len(gone)))
    found = line_chunks.drop_repeated_chunks(documents(spark, ["\n".join(lines) for lines in texts])).orderBy("doc_id").collect()
    assert [(r.text, r.removed_chunks) for r in found] == expected
    assert expected[-1] == ("new\nother", 2)


def test_items_inside_long_documents(spark):
    rng = random.Random(3)
    items = [words(rng, n) for n in (5, 12, 30, 100)]
    texts = [" ".join(words(rng, 300) + item + words(rng, 300)).upper().replace(" ", ", ") for item in items]
    partly = items[2][:20] + words(rng, 200) + items[2][20:]
    texts += [" ".join(words(rng, 500)), " ".join(partly), None, ""]
    benchmark = spark.createDataFrame([(i, " ".join(item)) for i, item in enumerate(items)] + [(9, "too short"), (10, None)], "item_id long, text string")
    docs = documents(spark, texts)
    found = {(r.doc_id, r.item_id): r.contained for r in decontamination.contained_items(docs, benchmark).collect()}
    assert found == {(i, i): 1.0 for i in range(4)} | {(5, 2): 22 / 26}
    assert {r.doc_id for r in decontamination.without_items(docs, benchmark).collect()} == {4, 6, 7}
    assert decontamination.contained_items(docs, benchmark.limit(0)).count() == 0


def test_scattered_items_match_plain_sets(spark):
    rng = random.Random(8)
    opening = words(rng, 12)
    items = [opening + words(rng, rng.randint(5, 40)) for _ in range(15)]
    texts = []
    for item in items * 4:
        cuts = sorted(rng.sample(range(len(item)), rng.randint(0, 3)))
        parts = [item[a:b] for a, b in zip([0, *cuts], [*cuts, len(item)])]
        texts.append([word for part in rng.sample(parts, len(parts)) for word in part + words(rng, 150)])
    sets = lambda x: {tuple(x[i : i + 5]) for i in range(len(x) - 4)}
    shares = {(d, i): len(sets(text) & sets(item)) / len(sets(item)) for d, text in enumerate(texts) for i, item in enumerate(items)}
    benchmark = spark.createDataFrame([(i, " ".join(item)) for i, item in enumerate(items)], "item_id long, text string")
    found = decontamination.contained_items(documents(spark, [" ".join(text) for text in texts]), benchmark).collect()
    assert {(r.doc_id, r.item_id): r.contained for r in found} == {pair: share for pair, share in shares.items() if share >= 0.8}
    assert any(0.8 <= share < 1 for share in shares.values())


def test_mix_reaches_targets(spark):
    docs = documents(spark, ["x" * 99] * 3000 + [None, ""], sources=["a"] * 2000 + ["b"] * 1000 + [None, None])
    mixed = mixing.mix_sources(docs, {"a": 1, "b": 3})
    counts = {r.source: r["count"] for r in mixed.groupBy("source").count().collect()}
    assert counts.keys() == {"a", "b"}
    assert counts["a"] == pytest.approx(750, rel=0.15) and counts["b"] == pytest.approx(2250, rel=0.1)
    assert mixed.select("doc_id", "copy").distinct().count() == mixed.count()
    assert mixing.mix_sources(docs.limit(0)).count() == 0


def test_small_source_reaches_its_target(spark):
    docs = documents(spark, ["x" * 99] * 4000, sources=["small"] * 40 + ["large"] * 3960)
    equal = {"small": 1, "large": 1}
    counts = {r.source: r["count"] for r in mixing.mix_sources(docs, equal).groupBy("source").count().collect()}
    assert counts["small"] == pytest.approx(2000, rel=0.1) and counts["large"] == pytest.approx(2000, rel=0.1)
    rates = {r.source: r.rate for r in mixing.repetition_rates(docs, equal, most_repeats=16).collect()}
    assert rates == {"small": 16, "large": pytest.approx(2000 / 3960)}


def test_license_phrases_and_notices(spark):
    notice = licenses.NOTICES[5].words.split()
    texts = ["All rights reserved, ALL-rights/reserved. cc by", None, "", "rights reserved", " ".join(notice[:9] + ["really"] + notice[9:])]
    spans = {r.doc_id: r for r in licenses.license_spans(documents(spark, texts), licenses.PHRASES + licenses.NOTICES).collect()}
    assert [(s.label, s.start, s.end) for s in spans[0].spans] == [("cc-by", 6, 8), ("reserved", 0, 3), ("reserved", 3, 6)]
    assert [spans[i].n_words for i in range(4)] == [8, 0, 0, 2] and not spans[3].spans
    assert [(s.label, s.start, s.end) for s in spans[4].spans] == [("mit", 0, len(notice) + 1)]


def test_license_versions_and_headers(spark):
    header = "under the terms of the GNU {}General Public License as published by\nthe Free Software Foundation, either version {} of the License"
    texts = {
        "licensed under the GNU General Public License version 2": "gpl-2.0",
        "licensed under the GNU General Public License version 3.": "gpl-3.0",
        "licensed under the GNU General Public License": "",
        header.format("", 2): "gpl-2.0",
        header.format("", 3): "gpl-3.0",
        header.format("Lesser ", "2.1"): "lgpl-2.1",
        header.format("Affero ", 3): "agpl-3.0",
        "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby granted, "
        "provided that the above copyright notice and this permission notice appear in all copies.": "isc",
        "Creative Commons Attribution-ShareAlike 4.0 International Public License": "cc-by-sa-4.0",
        "GNU GENERAL PUBLIC LICENSE\n  Version 2, June 1991": "gpl-2.0",
    }
    found = licenses.license_spans(documents(spark, list(texts)), licenses.NOTICES).orderBy("doc_id").collect()
    assert [",".join(sorted({s.label for s in r.spans})) for r in found] == list(texts.values())


# These credentials are made up for the test.
SECRETS = ['é password = "hunter22" token=abc', "AKIA" + "A1" * 9, "f" * 24 + "g" + "0" * 23, None, "", "Api_Key:abcdef api_key:ghijkl"]


def test_each_blob_is_scanned_once_per_rule_version(spark, tmp_path):
    docs = documents(spark, [*SECRETS, SECRETS[0]])
    found = {r.doc_id: [tuple(s) for s in r.spans] for r in secrets.find_secrets(docs, f"{tmp_path}/1", secrets.BASE_RULES).collect()}
    assign = re.compile(secrets.BASE_RULES[0].pattern)
    expected = [(m.start(), 0, m.end()) for m in assign.finditer(SECRETS[0]) if len(m[2]) >= 6]
    assert found[0] == found[6] == expected and len(expected) == 1
    assert found[1] == [(0, 1, 22)] and found[2] == [(0, 2, 24)] and found[3] == found[4] == [] and len(found[5]) == 2
    ledger = spark.read.parquet(f"{tmp_path}/1")
    assert ledger.count() == 5  # null and empty texts are one blob
    more = secrets.BASE_RULES + secrets.MORE_RULES[:1]
    again = documents(spark, [*SECRETS, "new"])
    secrets.find_secrets(again, f"{tmp_path}/2", more, ledger).collect()
    scans = sorted(len(r.rules) for r in spark.read.parquet(f"{tmp_path}/2").collect())
    assert scans == [1, 1, 1, 1, 1, 4]


def test_top_vectors_match_brute_force(spark):
    rng = np.random.default_rng(4)
    vectors = np.floor(rng.standard_normal((700, 12)) * 40)
    vectors[10] = vectors[11] = vectors[12]
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)] + [(900, None), (901, [1.0, None])], "vec_id long, vector array<double>")
    found = {(r.query_id, r.rank): (r.vec_id, r.score) for r in impact_search.top_inner_products(table.where("vec_id < 20"), table).collect()}
    expected = {}
    for q in range(20):
        scores = sorted((-int(vectors[q] @ vectors[i]), i) for i in range(700) if i != q)
        expected |= {(q, rank): (i, -score) for rank, (score, i) in enumerate(scores[:5], 1)}
    assert found == expected
    assert impact_search.top_inner_products(table.limit(0), table).count() == 0


def test_rows_of_the_same_vector_take_no_places(spark):
    rng = np.random.default_rng(9)
    vectors = np.floor(rng.standard_normal((700, 12)) * 40)
    ids = np.arange(700)
    vectors[:30] = vectors[0] * 3 + np.arange(30)[:, None]
    ids[:30] = 0
    table = spark.createDataFrame([(int(i), v.tolist()) for i, v in zip(ids, vectors)], "vec_id long, vector array<double>")
    query = spark.createDataFrame([(0, vectors[0].tolist())], "vec_id long, vector array<double>")
    found = [(r.vec_id, r.score) for r in impact_search.top_inner_products(query, table).orderBy("rank").collect()]
    best = sorted((-int(vectors[0] @ vectors[i]), i) for i in range(30, 700))[:5]
    assert found == [(i, -score) for score, i in best]


PAGE = """<html><head><title>t</title><script>var x="</p>";</script></head><body><nav><ul><li><a href=/>Home</a><li>News</ul></nav>
<div class="ad">Buy now.</div><article><h1>Title {0}</h1><p>One &amp; two<br>three  &lt;b&gt;.<p>More <b>bold</b> text {0}.</article>
<div class="comments"><p>I disagree.</p></div><footer>&copy; Me</footer>"""


def test_main_text_of_pages(spark):
    pages = [(i, "u", PAGE.format(i)) for i in range(60)] + [(98, None, None), (99, "u", "")]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    texts = {r.page_id: r.text for r in page_text.extract_main_text(table, page_text.train_block_labeller(table)).collect()}
    assert texts == {i: f"Title {i}\nOne & two three <b>.\nMore bold text {i}." for i in range(60)} | {98: "", 99: ""}


def test_text_scores(spark):
    rng = random.Random(5)
    common = words(rng, 30)
    texts = [" ".join(rng.choices(common, k=50)) for _ in range(40)] + ["zzzz qqqq", None, ""]
    rows = {r.doc_id: r for r in suffix_tree.score_texts(documents(spark, texts), F.col("doc_id") < 30).collect()}
    assert len(rows) == 43
    assert rows[0].train_tokens == 30 * 51 and rows[35].n_known == rows[35].n_tokens == 51
    assert (rows[40].n_tokens, rows[40].n_known) == (3, 1) and rows[41].score == rows[42].score
    bottom = 30 * 51 + 0.5 * 32
    assert rows[40].base_score == pytest.approx(2 * np.log10(0.5 / bottom) + np.log10(30.5 / bottom))
    # Held-out texts like the training ones are likelier, byte by byte, than strange ones.
    assert rows[35].score / len(texts[35]) > rows[40].score / len(texts[40]) / 2


def test_words_of_many_texts_are_stored_once(spark, monkeypatch):
    unseen = " ".join(f"{i}" for i in range(300))
    stored, write = [], suffix_tree.write_parquet

    def counted(table, path):
        written = write(table, path)
        lists = [F.coalesce(F.size(f.name), F.lit(0)) for f in written.schema if f.dataType.typeName() == "array"]
        stored.append(written.agg(F.sum(sum(lists, F.lit(1)))).first()[0] or 0)
        return written

    monkeypatch.setattr(suffix_tree, "write_parquet", counted)
    rows = suffix_tree.score_texts(documents(spark, ["one two"] + [unseen] * 200), F.col("doc_id") == 0).collect()
    assert {(r.n_tokens, r.n_known) for r in rows} == {(3, 3), (301, 1)} and len(rows) == 201
    assert sum(stored) < 200 * 300


def test_suffix_tree_matches_a_plain_one(spark, tmp_path):
    rng = random.Random(8)
    common = words(rng, 12)
    learned = [" ".join(rng.choices(common, k=40)).encode() for _ in range(20)]
    depth = suffix_tree.DEPTH
    seen = {}
    for text in learned:
        symbols = [0xFE] * depth + [*text, 0xFF]
        for at in range(depth, len(symbols)):
            for length in range(depth + 1):
                follows = seen.setdefault(tuple(symbols[at - length : at]), {})
                follows[symbols[at]] = follows.get(symbols[at], 0) + 1

    @functools.cache
    def probability(context, symbol):
        shorter = probability(context[1:], symbol) if context else 1 / 256
        follows = seen.get(context, {})
        total, kinds = sum(follows.values()), len(follows)
        below = {s: probability(context[1:], s) if context else 1 / 256 for s in follows}
        gain = sum(n * np.log(n / total / below[s]) for s, n in follows.items())
        return (follows.get(symbol, 0) + kinds * shorter) / (total + kinds) if follows and gain >= suffix_tree.LEAST_GAIN else shorter

    contexts = [(0xFE,) * depth, tuple(learned[0][3 : 3 + depth]), tuple(learned[1][:depth]), tuple(b"zzzzzz"), tuple(b"zzz" + learned[2][4:7])]
    number = {int.from_bytes(bytes([*context, s]), "big"): (context, s) for context in contexts for s in range(256)}
    grams, n = np.unique(suffix_tree._grams(learned), return_counts=True)
    counts = dict.fromkeys(number, 0) | dict(zip(grams.tolist(), n.tolist(), strict=True))
    table = spark.createDataFrame(list(counts.items()), "gram long, n long")
    found = {r.gram: r.p for r in suffix_tree.gram_probabilities(table, str(tmp_path / "tree")).collect()}
    assert found.keys() == counts.keys()
    for gram, (context, symbol) in number.items():
        assert found[gram] == pytest.approx(probability(context, symbol))
    # What may follow a context adds up to 1.
    for context in contexts:
        assert sum(found[gram] for gram, (own, _) in number.items() if own == context) == pytest.approx(1)


def test_texts_without_letters_have_no_language(spark):
    docs = documents(spark, ["abc def", "½", "① 12", "٣"]).selectExpr("*", "0.25 as score", "'own' as lang_pred")
    rows = language.predict_language(docs, language.language_profiles(docs)).orderBy("doc_id").collect()
    assert [(r.lang_pred, r.score > 0) for r in rows] == [("en", True)] + [("und", False)] * 3
    assert [(r.doc_id, float(r.score), r.lang_pred) for r in language.keep_known_languages(docs).collect()] == [(0, 0.25, "own")]


def test_one_document_with_the_whole_benchmark(spark):
    rng = random.Random(10)
    items = [words(rng, 60) for _ in range(800)]
    benchmark = spark.createDataFrame([(i, " ".join(item)) for i, item in enumerate(items)], "item_id long, text string")
    docs = documents(spark, [" ".join(w for item in items for w in item), "clean text of a few words"])
    assert {(r.doc_id, r.item_id, r.contained) for r in decontamination.contained_items(docs, benchmark).collect()} == {(0, i, 1.0) for i in range(800)}


def test_long_text_that_only_starts_like_a_key(spark, tmp_path):
    # A made-up text, no credential.
    docs = documents(spark, ["-----BEGIN " + "WORD " * 20_000]).withColumn("blob", F.lit("own"))
    row = secrets.find_secrets(docs, f"{tmp_path}/ledger", secrets.BASE_RULES + secrets.MORE_RULES).first()
    assert row.spans == [] and row.blob == "own"


def test_results_can_be_put_in_again(spark):
    docs = documents(spark, ["x" * 99] * 50)
    again = mixing.mix_sources(mixing.mix_sources(docs))
    assert again.columns == [*docs.columns, "copy", "shuffle_key"] and again.count() > 0
    cleaned = line_chunks.drop_repeated_chunks(docs)
    assert line_chunks.drop_repeated_chunks(cleaned).columns == cleaned.columns
    assert line_chunks.keep_new_lines(cleaned).columns == cleaned.columns
