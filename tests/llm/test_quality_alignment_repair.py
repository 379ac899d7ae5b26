"""Quality rules, token alignment and conversation repair against plain versions on small made-up tables."""

import os
import random
import re
from collections import Counter
from functools import lru_cache
from hashlib import sha256
from math import inf

import pytest

from laborlake.llm import conversation_repair, divergence, token_alignment
from tests.llm.test_corpus_operators import documents, words

ALIGNED = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]


def test_measures_match_plain_counts(spark):
    rng = random.Random(1)
    texts = [None, "", " \n\t", "a b", "a a a a", "x y z\nx y z\n \n \nx y z q", "# 5 | <b> é"]
    texts += [" ".join(rng.choices("ab cd ef gh".split(), k=n)) + "\n" * (n % 3) for n in range(49, 80)]
    for row in divergence.judge_texts(documents(spark, texts)).collect():
        text = texts[row.doc_id] or ""
        found = re.findall(r"[^\x20\x09-\x0D]+", text)
        runs = [tuple(found[i : i + 3]) for i in range(len(found) - 2)]
        covered = {i + k for i, run in enumerate(runs) if Counter(runs)[run] > 1 for k in range(3)}
        lines = [line for line in text.split("\n") if line.split()]
        failed = len(found) < 50 or 100 * len(covered) > 50 * len(found)
        counts = len(found), sum(map(len, found)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered), failed
        assert tuple(row)[1:7] == counts, text
        assert not (failed and row.kept)


def test_texts_unlike_their_language_go(spark):
    rng = random.Random(2)
    usual = "the of and to in".split()

    def prose(n):
        return " ".join(word for w in words(rng, n) for word in (w, rng.choice(usual))).capitalize() + "."

    texts = [prose(60) for _ in range(200)]
    texts += [prose(60).upper(), " ".join(f"{w}###" for w in words(rng, 80)), " | ".join(words(rng, 80))]
    kept = {r.doc_id: r.kept for r in divergence.judge_texts(documents(spark, texts)).collect()}
    assert kept == {i: i < 200 for i in range(203)}
    # Without a language, or with too little text in it, only the fixed limits decide.
    alone = divergence.judge_texts(documents(spark, texts, [None] * 200 + ["xx"] * 3)).collect()
    assert all(r.kept and r.sign_distance is None for r in alone)
    assert divergence.judge_texts(documents(spark, texts).limit(0)).count() == 0


def plain_alignment(texts, first, second):
    """Every link of every text, one by one."""
    found = []
    for text in texts:
        groups, links = [], Counter()
        a, b = (first.encode(text), second.encode(text)) if text else ([], [])
        pieces = [[t.vocabulary.tokens[i] for i in ids] for t, ids in ((first, a), (second, b))]
        if a and all(b"".join(p) == f" {text}".encode() for p in pieces):
            at = [0, 0]
            group = [[], []]
            place = [0, 0]
            while place[0] < len(a) or place[1] < len(b):
                side = at[0] > at[1]
                at[side] += len(pieces[side][place[side]])
                group[side].append((a, b)[side][place[side]])
                place[side] += 1
                if at[0] == at[1]:
                    groups.append(group)
                    links.update((x, y) for x in group[0] for y in group[1])
                    group = [[], []]
            found.append((len(a), len(b), groups, links))
        else:
            found.append((0, 0, groups, links))
    counts = Counter(pair for *_, links in found for pair in links)
    best = {}
    for (x, _), n in counts.items():
        best[x] = max(best.get(x, 0), n)
    for n_a, n_b, groups, links in found:
        listed = ";".join("|".join(",".join(map(str, side)) for side in group) for group in groups)
        digest = sha256(listed.encode()).hexdigest() if groups else ""
        n_best = sum(n for pair, n in links.items() if counts[pair] == best[pair[0]])
        yield n_a, n_b, len(groups), links.total(), n_best, sum(n * counts[pair] for pair, n in links.items()), digest


@pytest.mark.parametrize("run_bytes, runs_per_share", [(1 << 21, 500), (300, 2)])
def test_alignment_matches_plain_links(spark, monkeypatch, run_bytes, runs_per_share):
    monkeypatch.setattr(token_alignment, "RUNS_PER_SHARE", runs_per_share)
    rng = random.Random(3)
    texts = [None, "", " ", "\n\n", "<|endoftext|> <s> </s>", "▁ is lost", "é é 日本語 😀", "a\x00b", "x" * 500, " " * 6000 + "end", "same text", "same text"]
    texts += [" ".join(words(rng, rng.randint(1, 40)) + ["the answer"]) for _ in range(30)]
    first, second = token_alignment._tokenizers(os.environ["TOKENIZER_DIR"])
    docs = documents(spark, texts).repartition(2, "doc_id")
    rows = {r.doc_id: tuple(r[c] for c in ALIGNED) for r in token_alignment.align_tokens(docs, run_bytes=run_bytes).collect()}
    assert rows == dict(enumerate(plain_alignment(texts, first, second)))
    assert rows[5] == (0,) * 6 + ("",) and rows[9][0] > 0


def test_fast_and_general_byte_encoders_agree(spark):
    first, _ = token_alignment._tokenizers(os.environ["TOKENIZER_DIR"])
    for text in ("It's  two\n\n spaces ", "日本 x9y8 <|endoftext|>", "\r\n\t'll 've"):
        assert first.encode(text) == first._general.encode(f" {text}", add_special_tokens=False).ids


def test_a_word_is_encoded_once_for_all_texts(monkeypatch):
    encoded, encode = [], token_alignment.ByteTokenizer.encode
    monkeypatch.setattr(token_alignment.ByteTokenizer, "encode", lambda self, text: encoded.append(text) or encode(self, text))
    token_alignment._run_rows(0, ["the cat saw the dog", "the dog saw the cat"] * 20, os.environ["TOKENIZER_DIR"])
    assert sorted(encoded) == ["cat", "dog", "saw", "the"]


def test_no_documents_align(spark):
    assert token_alignment.align_tokens(documents(spark, ["a"]).limit(0)).count() == 0


# Made-up turns with every kind of fault.
TURNS = [("user", "Hi."), ("assistant", "Yes?"), ("system", "Be kind!"), ("user", "cut off"), ("assistant", " \n"), ("tool", "ok."), (None, None), ("user", "Hi. ")]


def plain_repair(rows):
    """The cheapest edits by trying all of them."""
    faults, seen = "", set()
    for role, text in rows:
        last = text.strip(" \t\n\v\f\r")[-1:]
        faults += "b" if not last else "d" if (role, text) in seen else "-" if last in ".!?" else "t"
        seen.add((role, text))
    follows = {"": "su", "s": "u", "u": "a", "a": "u"}
    roles = {"u": "user", "a": "assistant"}

    @lru_cache(None)
    def best(at, last, inserted):
        found = [(0, "", ())] if at == len(rows) and last in ("", "a") else []
        speaker = follows[last][-1]
        if inserted < 3:
            cost, audit, lines = best(at, speaker, inserted + 1)
            found.append((cost + 5, "I" + audit, (f"{roles[speaker]}:", *lines)))
        if at < len(rows):
            role, text = rows[at]
            cost, audit, lines = best(at + 1, last, 0)
            found.append((cost + 2, "D" + audit, lines))
            if faults[at] in "-t":
                more = 5 * (faults[at] == "t")
                cost, audit, lines = best(at + 1, speaker, 0)
                found.append((cost + more + 1, "R" + audit, (f"{roles[speaker]}:{text}", *lines)))
                if role and role[0] in follows[last]:
                    cost, audit, lines = best(at + 1, role[0], 0)
                    found.append((cost + more, "K" + audit, (f"{role}:{text}", *lines)))
        return min(found, default=(inf, "", ()))

    pairs = zip(rows, rows[1:])
    illegal = sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in pairs)
    return (*(faults.count(f) for f in "bdt"), illegal, *best(0, "", 0))


def test_repairs_match_all_edits(spark):
    rng = random.Random(4)
    conversations = {i: rng.choices(TURNS, k=rng.randint(1, 12)) for i in range(150)}
    rows = [(i, 2 * t if t else None, *turn) for i, turns in conversations.items() for t, turn in enumerate(turns)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    plans = conversation_repair.plan_repairs(turns).cache()
    digests = {r.conv_id: r.repaired_sha256 for r in conversation_repair.repaired_digests(turns, plans).collect()}
    lines = {}
    for r in conversation_repair.repaired_turns(turns, plans).orderBy("conv_id", "place").collect():
        lines.setdefault(r.conv_id, []).append(f"{r.role}:{r.text}")
    found = {r.conv_id: r for r in plans.collect()}
    assert found.keys() == conversations.keys()
    for i, turns_of in conversations.items():
        *expected, repaired = plain_repair([(role or "", text or "") for role, text in turns_of])
        assert tuple(found[i])[2:] == tuple(expected)
        assert found[i].gaps == max(0, len(turns_of) - 2)
        assert lines.get(i, []) == list(repaired)
        assert digests[i] == sha256("\n".join(repaired).encode()).hexdigest()
    assert conversation_repair.plan_repairs(turns.limit(0)).count() == 0
