"""Document operators against brute force, on small rows built here."""

import itertools
import os
import random
import re

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from spruce.llm import decontaminate, packing, repeats, simhash, tokenfile, toxicity
from spruce.llm.components import _stars, components
from spruce.llm.tokens import TextEncoder

DOCS = "doc_id long, text string, fingerprint string, component_id long, names string"


def documents(spark, texts):
    """Rows with further columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, "x", -1, None) for i, t in enumerate(texts)], DOCS)


def tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    words = ["the", "of", "Été", "straße", "x", "12", "don't", "end.", "tokens,", "日本", "a-b"]
    made = [" ".join(rng.choices(words, k=rng.choice([1, 3, 40, 400]))) for _ in range(60)]
    near = made[3] + " more"
    return [None, "", "  \n ", *made, made[3], near, "z" * 5000, "ab" * 300, made[10] + "\n\n" + made[12], made[12] + made[10]]


def test_components_reach_the_smallest_node(spark):
    edges = [(5, 4), (4, 9), (9, 1), (7, 8), (8, 7), (3, 3)] + [(100, i) for i in range(20, 60)] + [(i, i + 1) for i in range(200, 230)]
    found = dict(components(spark.createDataFrame(edges, "a long, b long")).collect())
    assert {found[i] for i in (1, 4, 5, 9)} == {1} and found[8] == 7 and 3 not in found
    assert found[100] == 20 and found[230] == 200
    assert components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_near_duplicates_match_all_pairs(spark, texts):
    found = {r.doc_id: r for r in simhash.near_duplicates(documents(spark, texts)).collect()}
    bits = {i: r.fingerprint & (2**64 - 1) for i, r in found.items()}
    group = {i: i for i in bits}
    for _ in bits:  # spread the least id until nothing changes
        group = {i: min(group[j] for j in bits if (bits[i] ^ bits[j]).bit_count() <= 3) for i in bits}
    assert {i: r.component_id for i, r in found.items()} == group
    assert len(found) == len(texts) and found[0].fingerprint == 0 == found[2].component_id


def test_fingerprints_match_a_plain_version(spark, texts):
    found = {r.doc_id: r.fingerprint & (2**64 - 1) for r in simhash.near_duplicates(documents(spark, texts)).collect()}
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate({c: c + 32 for c in range(65, 91)}))
        shingles = [" ".join(words[j : j + 3]) for j in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
        assert found[i] == sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_rows_without_an_id_join_the_class_of_their_text(spark):
    rows = [(3, "one two three four"), (None, "one two three four"), (None, "quite another text of its own"), (3, "one two three four")]
    found = simhash.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in found) == [(0, 0), (0, 3), (3, 3), (3, 3)]


def test_links_connect_a_dense_group_in_split_cells(spark, monkeypatch):
    monkeypatch.setattr(simhash, "CELL_ROWS", 7)
    rows = [(i, i) for i in range(64)] + [(1000, 1 << 40 | 1 << 41 | 1 << 42 | 1 << 43)]
    found = dict(components(simhash.links(spark.createDataFrame(rows, "node long, fingerprint long"))).collect())
    assert {found[i] for i in range(64)} == {0} and 1000 not in found


def test_tables_with_a_row_for_each_point_are_never_broadcast(spark, capsys):
    rows = spark.createDataFrame([(i, i) for i in range(9)], "node long, fingerprint long")
    edges = rows.selectExpr("node + 1 a", "node b")
    for found in (simhash.links(rows), _stars(edges, True), _stars(edges, False), simhash.near_duplicates(documents(spark, ["a b", "c"]))):
        found.explain()
        plan = capsys.readouterr().out
        assert "SortMergeJoin" in plan and "Broadcast" not in plan


@pytest.mark.parametrize(("part_bytes", "crowd"), [(repeats.PART_BYTES, repeats.CROWD), (3000, repeats.CROWD), (3000, 1), (20_000, 8)])
def test_repeated_passages_match_brute_force(spark, texts, monkeypatch, part_bytes, crowd):
    line = "A line that many documents hold and that each of them continues in its own way: "
    texts = texts + [f"{i % 7} {line}{i * i % 90} {'and so on' * (i % 3)}" for i in range(150)]
    monkeypatch.setattr(repeats, "CROWD", crowd)
    monkeypatch.setattr(repeats, "PART_BYTES", part_bytes)
    monkeypatch.setattr(repeats, "BUCKET_BYTES", part_bytes * 4)
    seen, want = set(), {}
    for i, text in enumerate(texts):
        data = (text or "").encode()
        windows = [data[a : a + 50] for a in range(len(data) - 49)]
        gone = {a + b for a, w in enumerate(windows) if w in seen for b in range(50)}
        want[i] = bytes(c for a, c in enumerate(data) if a not in gone)
        seen.update(windows)
    found = repeats.remove_repeats(documents(spark, texts)).collect()
    assert {r.doc_id: bytes(r.kept) for r in found} == want
    unnamed = documents(spark, texts).withColumn("doc_id", F.lit(None).cast("long"))
    assert {r.n_removed for r in repeats.remove_repeats(unnamed).collect()} == {0}
    assert repeats.remove_repeats(documents(spark, texts).limit(0)).count() == 0


def test_digests_tell_all_stretches_of_a_common_line_apart():
    data = b"".join(b"A line that very many documents continue in another way: %d. " % (i * i) for i in range(200_000))
    starts, ends, _, digests = repeats.stretches(data)
    assert len(np.unique(digests)) == len({data[a:b] for a, b in zip(starts.tolist(), ends.tolist(), strict=True)})


def test_passages_that_differ_in_a_few_letters_have_hashes_of_their_own():
    letters = b"abcdefghijklmnopqrstuvwxyz"
    passages = [b"number %c   %c   %c" % x + b"." * 34 for x in itertools.product(letters, repeat=3)]
    assert {len(p) for p in passages} == {repeats.LENGTH}
    assert len(np.unique(repeats.single_passages(passages)[2])) == len(passages)


def test_merged_transforms_keep_the_suffix_order():
    pieces = [b"banana\x00", b"ananas", b"nab", b"banana\x00"]
    order, _ = repeats.transform(pieces)
    text = b"\xff".join(pieces)
    ends = np.cumsum([len(p) + 1 for p in pieces])
    suffixes = [text[i : ends[ends > i][0] - 1] for i in order]
    assert suffixes == sorted(suffixes)


def test_merged_transforms_group_suffixes_that_share_a_passage():
    rng = random.Random(4)
    pieces = [bytes(rng.choices(b"ab", k=rng.choice([1, 5, 60]))) for _ in range(40)] * 2
    built = [repeats.transform(p) for p in (pieces[:9], pieces[9:50], pieces[50:])]
    rows, starts = repeats.merge([symbols for _, symbols in built], [9, 41, 30], 6)
    text = [p[i:] for p in pieces for i in range(len(p) + 1)]
    offsets = np.cumsum([0] + [len(order) for order, _ in built])
    suffixes = [text[i] for i in np.concatenate([order + at for (order, _), at in zip(built, offsets, strict=False)])[rows]]
    assert [s[:6] for s in suffixes] == sorted(s[:6] for s in text)
    pairs = zip(suffixes, suffixes[1:], strict=False)
    assert starts.tolist() == [True] + [len(a) < 6 or a[:6] != b[:6] for a, b in pairs]


def test_stretches_of_joined_texts_are_those_of_each():
    rng = random.Random(6)
    texts = [bytes(rng.choices(b"abc ", k=n)) for n in (70, 0, 49, 50, 300, 3, 1000)] + [b"x" * 400]
    cuts = np.cumsum([len(t) for t in texts])[:-1].tolist()
    joined = np.stack([x.astype("u8") for x in repeats.stretches(b"".join(texts), cuts)])
    alone = []
    for text, start in zip(texts, [0, *cuts], strict=True):
        starts, ends, *hashes = repeats.stretches(text)
        alone.append(np.stack([x.astype("u8") for x in (starts + start, ends + start, *hashes)]))
    assert (joined == np.concatenate(alone, axis=1)).all()


def test_encoder_equals_the_library(texts):
    rng = random.Random(1)
    marks = ["a", "Été", "the", ".", ",", "\n", " ", "  ", "\t", "'s", "'", "1", "Σ", "\r\n", "日", "$$$", "<|endoftext|>"]
    texts = [t or "" for t in texts] + ["".join(rng.choices(marks, k=8)) for _ in range(3000)]
    for name in ("byte_bpe_50k.json", "word_bpe_49k.json"):
        library, own = Tokenizer.from_file(tokenizer(name)), TextEncoder(tokenizer(name), remembered=100)
        library.encode_special_tokens = True
        for text in texts:
            assert own.encode(text) == np.array(library.encode(text, add_special_tokens=False).ids, "<u4").tobytes()


def test_packing_holds_every_id_once(spark, texts):
    found = packing.pieces(packing.pack(documents(spark, texts), tokenizer("byte_bpe_50k.json"), length=64)).collect()
    encode = TextEncoder(tokenizer("byte_bpe_50k.json")).encode
    for i, text in enumerate(texts):
        own = sorted((r for r in found if r.doc_id == i), key=lambda r: r.start)
        assert b"".join(r.ids for r in own) == encode(text or "") + bytes(4)
    sizes = {}
    for r in sorted(found, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == sizes.get(r.sequence_id, 0)
        sizes[r.sequence_id] = r.offset + r.length
    assert max(sizes.values()) == 64 and sum(n < 64 for n in sizes.values()) <= 8  # partitions


def test_token_file_round_trip(spark, texts, scratch_dir, monkeypatch):
    monkeypatch.setattr(tokenfile, "BLOCK_IDS", 500)
    path = os.path.join(scratch_dir, "tokens")
    tokenfile.write_tokens(documents(spark, texts), path, tokenizer("word_bpe_49k.json"), end_id=2)
    encode, start = TextEncoder(tokenizer("word_bpe_49k.json")).encode, 0
    for r in tokenfile.read_tokens(spark, path).orderBy("doc_id").collect():
        assert bytes(r.ids) == encode(texts[r.doc_id] or "") + b"\2\0\0\0" and r.start == start
        start += r.n_tokens


def test_token_file_of_odd_rows(spark, scratch_dir):
    rows = [(5, "b b"), (None, "a"), (5, "b b"), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    for name, table in (("odd", docs), ("empty", docs.limit(0))):
        tokenfile.write_tokens(table, os.path.join(scratch_dir, name), tokenizer("word_bpe_49k.json"), end_id=2)
    found = tokenfile.read_tokens(spark, os.path.join(scratch_dir, "odd")).orderBy("start").collect()
    assert [r.doc_id for r in found] == [None, None, 5, 5] and sorted(r.n_tokens for r in found) == [1, 2, 3, 3]
    assert tokenfile.read_tokens(spark, os.path.join(scratch_dir, "empty")).count() == 0


def test_code_lengths_are_limited_and_complete():
    counts = np.array([2**i for i in range(20)])
    for longest in (5, 8, 19):
        lengths = tokenfile.code_lengths(counts, longest)
        assert lengths.max() <= longest and sum(2.0**-n for n in lengths) == 1
    assert sorted(tokenfile.code_lengths(counts, 19)) == [*range(1, 20), 19]


def test_decontamination_finds_reordered_passages(spark):
    item = [f"word{i}" for i in range(30)]
    other = " ".join(f"other{i}" for i in range(500))
    docs = documents(spark, [None, "", other, " ".join([*item[15:], other, *item[:15]]), " ".join(item[:20]), " ".join(w.upper() + "," for w in item)])
    items = spark.createDataFrame([(7, " ".join(item)), (8, None), (9, "too short")], "item_id long, text string")
    found = decontaminate.contaminated(docs, items).collect()
    assert sorted((r.doc_id, r.item_id, r.coverage) for r in found) == [(3, 7, 1.0), (5, 7, 1.0)]
    assert decontaminate.contaminated(docs, items.limit(0)).count() == 0


def test_tiles_take_the_longest_match_first():
    item, text = np.arange(1, 21, dtype="u8"), np.r_[np.arange(1, 8), 99, np.arange(5, 21)].astype("u8")
    assert decontaminate.tiles(item, text, 4) == [(4, 8, 16), (0, 0, 4)]


def test_toxicity_tolerates_gaps_and_inserted_letters(spark):
    """The words and labels are made up for the test."""
    rng = random.Random(2)
    plain = ["".join(rng.choices("aeiounrst", k=rng.randint(2, 9))) for _ in range(400)]
    bad = ["grumblefink", "zwackbold", "pflumpkopf"]
    rows = []
    for i in range(600):
        words = rng.choices(plain, k=rng.randint(5, 60))
        toxic = i % 3 == 0
        rows.append((i, " ".join([*words, rng.choice(bad)] if toxic else words), int(toxic)))
    labelled = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit_sample(labelled.select("doc_id", "text"), labelled.select("doc_id", "toxic"))
    new = [None, "", "rain on stones", "you grumble-fink", "such a zwackkbold", "p f l u m p k o p f", " ".join(plain)]
    scores = [r.score for r in toxicity.score(documents(spark, new), model).orderBy("doc_id").collect()]
    assert max(*scores[:3], scores[6]) < 0.3 < min(scores[3:6])


def test_toxicity_without_labels(spark):
    model = toxicity.fit_sample(documents(spark, ["a"]), spark.createDataFrame([], "doc_id long, toxic int"))
    assert toxicity.score(documents(spark, ["a"]), model).filter(F.col("score") < 0.01).count() == 1


def test_toxic_words_of_other_scripts_can_be_learnt():
    """The words and labels are made up for the test."""
    rng = random.Random(8)
    plain = ["".join(rng.choices("аеиоунрстклм", k=rng.randint(3, 9))) for _ in range(300)]
    rows = [(" ".join(rng.choices(plain, k=20) + ["бзыгдюфщ"] * (i % 3 == 0)), int(i % 3 == 0)) for i in range(400)]
    model = toxicity.fit(rows, 1 / 3)
    bags = [toxicity.words_of(t) for t in ("рано утром", " ".join(plain), "ты бзы-гдюфщ", "ты бзыыгдюфщ")]
    strongest = np.array([toxicity.responses(b, model.triples).max() for b in bags]) + model.bias
    scores = model.score(strongest, np.array(list(map(len, bags))))
    assert scores[:2].max() < 0.3 < scores[2:].min()


@pytest.mark.parametrize("text", ["", "ab", "."])
def test_toxic_texts_without_words_teach_only_their_share(text):
    model = toxicity.fit([(text, 1), ("a clean text", 0)], 0.25)
    assert np.allclose(model.score(np.array([-1.0, 0.5]), np.array([0, 3])), 0.25)
