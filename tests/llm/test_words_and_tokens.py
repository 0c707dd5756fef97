"""Spelling variants, repeated stretches and byte-level ids against brute force."""

import base64
import hashlib
import os
import random
from array import array
from collections import Counter

import numpy as np
import pytest
import tiktoken

from spruce.llm import bytepairs, jobs, runs, spelling

DOCS = "doc_id long, text string, ids string, word string, runs long"


def documents(spark, texts):
    """Rows with further columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, "x", "y", 1) for i, t in enumerate(texts)], DOCS)


def near(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def expected_variants(texts, shortest=7, fewest=2, ratio=10):
    words = Counter()
    for text in texts:
        word = ""
        for c in (text or "") + " ":
            if c.isascii() and c.isalpha() or "À" <= c <= "ÿ":
                word += c.lower() if c.isascii() else c
            else:
                words[word] += 1
                word = ""
    words = {w: n for w, n in words.items() if len(w) >= shortest and n >= fewest}
    rows, forms = {}, {}
    for w, n in words.items():
        close = sorted((-m, v) for v, m in words.items() if near(v, w))
        if close and -close[0][0] >= ratio * n:
            forms[w] = close[0][1]
        rows[w] = (n, len(close), words[forms[w]] if w in forms else None)
    for w in rows:
        root = w
        while root in forms:
            root = forms[root]
        rows[w] = (forms.get(w), root, *rows[w])
    return rows


@pytest.fixture(scope="module")
def misspelt():
    """Made-up words, most with a few letters changed, some of them often."""
    rng = random.Random(7)
    stems = ["éclairage", "separate", "aaaaaaaa", "aaaaaaaaa", "naïvetés", "z" * 60, "z" * 61, "ÿÿÿÿÿÿÿ", "straßen", "short"]
    made = ["kitchen"] * 400 + ["kitchin"] * 30 + ["kitshin"] * 2
    for stem in stems:
        made += [stem] * rng.choice([2, 30, 400])
        for _ in range(12):
            at, new = rng.randrange(len(stem)), rng.choice("abezÀé")
            made += [rng.choice([stem[:at] + stem[at + 1 :], stem[:at] + new + stem[at:], stem[:at] + new + stem[at + 1 :]])] * rng.choice([1, 2, 25])
    rng.shuffle(made)
    return [None, "", "1 2 3", "SEPARATE Separate×separate", *(", ".join(made[i::40]) for i in range(40))]


@pytest.mark.parametrize("blocks", [1 << 22, 8])
def test_variants_match_all_pairs(spark, misspelt, blocks, monkeypatch):
    monkeypatch.setattr(spelling, "BLOCKS", blocks)  # 8: several rounds
    docs = documents(spark, misspelt)
    found = {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in spelling.variants(docs).collect()}
    assert found == expected_variants(misspelt)
    assert found["kitshin"][:2] == ("kitchin", "kitchen")


def test_texts_without_long_words_have_no_variants(spark):
    assert spelling.variants(documents(spark, [None, "a b", "only once separated"])).count() == 0
    assert spelling.variants(documents(spark, [])).count() == 0


def expected_runs(words):
    found = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        for end in range(period, len(words) + 1):
            if end == len(words) or words[end] != words[end - period]:
                if end - start >= max(12, 2 * period):
                    found.setdefault((start, end), period)
                start = end - period + 1
    return sorted((start, end - start, period) for (start, end), period in found.items())


@pytest.fixture(scope="module")
def looping():
    rng = random.Random(3)
    texts = [None, "", " \n", "la " * 11, "la " * 12, "la " * 5000, "é x y\x0bz " * 7, "tic tac " * 6 + "tac tic " * 6]
    for _ in range(150):
        words = [rng.choice("abcdefgh"[: rng.choice([1, 2, 3, 8])]) for _ in range(rng.choice([13, 60, 300]))]
        at, period = rng.randrange(len(words)), rng.randint(1, 60)
        texts.append(" ".join(words[:at] + [words[at + i % min(period, len(words) - at)] for i in range(len(words) - at)]))
    return [*texts, texts[20], texts[20]]


def test_runs_match_every_period(spark, looping, monkeypatch):
    monkeypatch.setattr(runs, "TEXT_BYTES", 3000)
    for row in runs.collapse_runs(documents(spark, looping)).collect():
        words = (looping[row.doc_id] or "").encode().split()
        expected = expected_runs(words)
        gone = {i for start, length, period in expected for i in range(start + period, start + length)}
        assert [tuple(r) for r in row.runs] == expected
        assert row.collapsed.encode() == b" ".join(w for i, w in enumerate(words) if i not in gone)


def test_convolution_finds_every_occurrence():
    words = np.random.default_rng(2).integers(0, 2, 400).astype("i4")
    words[7] = 2**31 - 1
    for block in (2, 4, 16):
        starts = np.arange(0, 300, block)
        found = set(zip(*map(np.ndarray.tolist, runs.occurrences(words, starts, block, 2 * block - 1, 4 * block - 2)), strict=True))
        blocks = {(a, d) for a in starts.tolist() for d in range(2 * block - 1, 4 * block - 1) if (words[a : a + block] == words[a + d : a + d + block]).all()}
        assert found == blocks


def test_run_digests_describe_the_longest_run(spark):
    rows = jobs.run_digests(documents(spark, ["a b " * 7 + "x " + "c " * 14, "no run", None])).collect()
    whole = hashlib.sha256(b"0,14,2\n15,14,1\n").hexdigest()
    assert rows[0][:7] == (0, 2, 0, 14, 2, 7000, whole) and rows[0].collapsed_sha256 == hashlib.sha256(b"a b x c").hexdigest()
    assert rows[1][1:6] == (0, None, None, None, None) and rows[2].runs_sha256 == rows[2].collapsed_sha256 == hashlib.sha256(b"").hexdigest()


@pytest.fixture(scope="module")
def ranks():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


@pytest.fixture(scope="module")
def library(ranks):
    with open(ranks, "rb") as lines:
        known = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("own", pat_str=bytepairs.PATTERN, mergeable_ranks=known, special_tokens={})


@pytest.fixture(scope="module")
def mixed():
    """Texts put together at random from pieces that are hard to split."""
    rng = random.Random(11)
    parts = [*" \n\t'rev", "  ", "'s", "'ll", "aaaa", "é", "日本語", "1", "½", "!", "...", "\x1c", "\xa0", "　", "\U0003d000", "՘", "the", " the", "<|endoftext|>", "👩‍🚀"]
    return [None, "", *("".join(rng.choices(parts, k=rng.randint(1, 15))) for _ in range(3000)), "a" * 3000, "ab" * 3000, " " * 3000, "=" * 3000]


def test_byte_ids_match_the_library_and_decode_to_the_text(spark, ranks, library, mixed):
    for row in bytepairs.decode(bytepairs.encode(documents(spark, mixed), ranks), ranks).collect():
        text = mixed[row.doc_id] or ""
        assert array("I", row.ids).tolist() == library.encode_ordinary(text), text
        assert row.data == text.encode()


def test_changed_texts_get_the_ids_of_the_new_text(spark, ranks, library, mixed):
    rng, rows = random.Random(5), []
    for i, text in enumerate(mixed[1:800]):
        start = rng.choice([None, rng.randint(0, len(text))])
        stop = rng.choice([None, rng.randint(start or 0, len(text))])
        rows.append((i, text, array("I", library.encode_ordinary(text)).tobytes(), start, stop, rng.choice([None, *mixed[2:20]])))
    changes = spark.createDataFrame(rows, "doc_id long, text string, ids binary, start int, stop int, new string")
    for row in bytepairs.revise(changes, ranks).collect():
        _, text, _, start, stop, new = rows[row.doc_id]
        start = len(text) if start is None else start
        assert row.text == text[:start] + (new or "") + text[max(start, stop or 0) :]
        assert array("I", row.ids).tolist() == library.encode_ordinary(row.text)


def test_last_tokens_settle_after_a_change(ranks):
    vocabulary = bytepairs.Vocabulary(ranks)
    piece = bytepairs.Prefixes(vocabulary, b"abcde" * 1000)
    assert piece.replace(100, 103, b"xy") < 100
    assert piece.last == bytepairs.Prefixes(vocabulary, piece.data).last
    piece.append(b"fgh")
    assert piece.ids() == bytepairs.Prefixes(vocabulary, piece.data).ids()


def test_byte_token_digests(spark, ranks, library, tmp_path):
    documents(spark, ["Two words", None]).write.parquet(str(tmp_path / "documents.parquet"))
    first, second = sorted(jobs.byte_token_digests(spark, str(tmp_path)).collect())
    ids = array("I", library.encode_ordinary("Two words"))
    assert first == (0, len(ids), hashlib.sha256(ids.tobytes()).hexdigest(), hashlib.sha256(b"Two words").hexdigest())
    assert second[1:] == (0, hashlib.sha256(b"").hexdigest(), hashlib.sha256(b"").hexdigest())
