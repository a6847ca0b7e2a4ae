"""Corpus operators against brute force, exact round trips and libraries, on rows that the tests make.

The texts are made up; credentials among them are random or repeated characters.
"""

from __future__ import annotations

import hashlib
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tessera.llm import byte_pairs, fingerprints, near_duplicates, packing, page_text, pieces, repeated_passages, repetition, secrets, token_counts, toxicity

WORD = re.compile(r"[^\x20\x09-\x0D]+")
ODD_TEXTS = [None, "", " \n", "a", "é" * 3, "I'll  say 'tis\n\n it's 5's", "x" * 5000, "ab 12 " * 700, "<|endoftext|>a<|endoftext|>", "　a\x85b"]


def random_texts(count: int, parts: list[str], longest: int = 60) -> list[str]:
    rng = random.Random(5)
    return ["".join(rng.choice(parts) for _ in range(rng.randrange(longest))) for _ in range(count)]


def documents(spark, texts, extra="id"):
    """Rows with ids in order and a column whose name an operator uses inside."""
    return spark.createDataFrame([(i, text, "x") for i, text in enumerate(texts)], f"doc_id long, text string, {extra} string")


def shingles(text, width):
    words = WORD.findall(text or "")
    words = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in words]
    return {tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()


def test_near_duplicate_groups_equal_brute_force(spark, scratch):
    rng = random.Random(3)
    texts = [*ODD_TEXTS, "Only two", "only two"]
    for _ in range(12):
        base = [f"w{rng.randrange(400)}" for _ in range(rng.randrange(20, 300))]
        for _ in range(12):
            copy = [f"e{rng.randrange(99)}" if rng.random() < rng.choice([0, 0.01, 0.03, 0.06]) else w for w in base]
            texts.append(" ".join(copy))
    sets, root = [shingles(t, 3) for t in texts], list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if sets[i] and sets[j] and root[i] != root[j] and 100 * len(sets[i] & sets[j]) >= 85 * len(sets[i] | sets[j]):
                low, high = sorted((root[i], root[j]))
                root = [low if r == high else r for r in root]
    found = near_duplicates.group_near_duplicates(documents(spark, texts), scratch, shingle_words=3, percent=85).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == {i: (len(s), root[i]) for i, s in enumerate(sets)}


def test_texts_of_one_template_are_not_compared_with_each_other(spark, scratch):
    rng = random.Random(8)
    template = [f"t{i}" for i in range(300)]
    texts = [" ".join([*template, *(f"own{rng.randrange(10**9)}" for _ in range(100))]) for _ in range(400)]
    texts += [" ".join([*texts[i].split()[:-5], "a", "few", "other", "words", "here"]) for i in range(10)]
    rows = spark.createDataFrame([(i, text, i) for i, text in enumerate(texts)], "set_hash long, text string, root long")
    pairs = near_duplicates.pairs_by_rare_shingles(rows, f"{scratch}/pairs", width=3, percent=85).collect()
    assert {(r.a, r.b) for r in pairs} == {(400 + i, i) for i in range(10)}
    groups = near_duplicates.group_near_duplicates(rows, f"{scratch}/groups", id_column="set_hash", shingle_words=3, percent=85)
    assert {r.set_hash: r.component_id for r in groups.collect()} == {i: i % 400 for i in range(410)}


def test_many_edited_copies_of_one_text_are_not_compared_pair_by_pair(spark, scratch):
    rng = random.Random(4)
    base = [f"w{i}" for i in range(150)]
    texts = [" ".join(base)]
    for i in range(300):
        # Made-up edits: two words leave a copy near the base text, seven far from every other.
        words = base.copy()
        for place in rng.sample(range(5, 145), 7 if i % 2 else 2):
            words[place] = f"own{rng.randrange(10**9)}"
        texts.append(" ".join(words))
    roots = [i if i and i % 2 == 0 else 0 for i in range(len(texts))]
    rows = spark.createDataFrame([(i, text, roots[i]) for i, text in enumerate(texts)], "set_hash long, text string, root long")
    assert near_duplicates.pairs_by_rare_shingles(rows, f"{scratch}/pairs", width=3, percent=85).count() < len(texts)
    groups = near_duplicates.group_near_duplicates(rows, f"{scratch}/groups", id_column="set_hash", shingle_words=3, percent=85)
    assert {r.set_hash: r.component_id for r in groups.collect()} == dict(enumerate(roots))
    compared = spark.read.parquet(f"{scratch}/groups/buckets").select("set_hash", "hub").distinct()
    assert compared.count() < 5 * len(texts)


def test_shared_passages_are_cut_after_their_first_occurrence(spark, scratch):
    rng = random.Random(4)
    sentence = lambda: " ".join(f"word{rng.randrange(9999)}" for _ in range(12)) + "."
    passage = " ".join(sentence() for _ in range(5))
    own = [sentence() for _ in range(4)]
    rows = documents(spark, [f"{own[0]} {passage}", f"é {own[1]}\n{passage.upper()} {own[2]}", own[3], None, ""])
    found = repeated_passages.repeated_passages(rows, scratch)
    assert [(r.doc_id, r.kept_doc_id, r.n_words) for r in found.collect()] == [(1, 0, 60)]
    left = {r.doc_id: r.text for r in repeated_passages.remove_passages(rows, found).collect()}
    assert left == {0: f"{own[0]} {passage}", 1: f"é {own[1]}\n {own[2]}", 2: own[3], 3: None, 4: ""}


def test_shared_lists_and_texts_without_spaces_are_cut_whole(spark, scratch):
    rng = random.Random(7)
    items = [f"item{rng.randrange(99999)}" for _ in range(60)]
    signs = "".join(chr(rng.randrange(0x4E00, 0x9F00)) + "、" * (i % 9 == 8) for i in range(60))
    shared = [", ".join(items[:30]) + ".", "\n".join(items[30:]) + ".", ",".join(items[::-1]) + ".", signs + "。"]
    for i, passage in enumerate(shared):
        rows = documents(spark, [f"Here is one, first: {passage} Then more of it.", f"Another, {passage}\nIt ends in other words."])
        found = repeated_passages.repeated_passages(rows, f"{scratch}/{i}")
        left = {r.doc_id: r.text for r in repeated_passages.remove_passages(rows, found).collect()}
        assert left[1] == "Another, \nIt ends in other words."
    # Each item stands in the first text, but never beside the same ones.
    rows = documents(spark, [", ".join(items), ", ".join(items[::2] + items[1::2])])
    assert repeated_passages.repeated_passages(rows, f"{scratch}/mixed").count() == 0


def test_a_repeated_line_is_cut_without_repeated_lines_beside_it(spark, scratch):
    line = "All rights reserved by the makers of this."
    texts = [f"One begins.\n{line}\nOne ends.", f"Two begins.\n{line.upper()}\nTwo ends.", f"Three says: {line}", "Two ends."]
    rows = documents(spark, texts)
    found = repeated_passages.repeated_passages(rows, scratch)
    assert [(r.doc_id, r.start, r.n_words, r.kept_doc_id, r.kept_start) for r in found.collect()] == [(1, 12, 8, 0, 12)]
    left = {r.doc_id: r.text for r in repeated_passages.remove_passages(rows, found).collect()}
    assert left == {0: texts[0], 1: "Two begins.\n\nTwo ends.", 2: texts[2], 3: texts[3]}


def test_repetition_equals_brute_force(spark):
    texts = [*ODD_TEXTS, *random_texts(400, ["a ", "b ", "é ", "\n", "a b\n", "# "], 90)]
    for text, row in zip(texts, sorted(repetition.rate_repetition(documents(spark, texts)).collect()), strict=True):
        words = WORD.findall(text or "")
        windows = Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))
        inside = {j for i in range(len(words) - 4) if windows[tuple(words[i : i + 5])] > 1 for j in range(i, i + 5)}
        lines = [line for line in (text or "").split("\n") if WORD.search(line)]
        expected = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(inside))
        assert tuple(row)[1:6] == expected
        assert row.base_failed == (len(words) < 10 or 100 * len(inside) > 20 * len(words))


def test_each_repetition_limit_rejects_texts_that_pass_the_base_rule(spark):
    new = (f"w{i}" for i in range(9999))
    some = lambda count: [next(new) for _ in range(count)]
    passages = [some(8) for _ in range(3)]
    several = [w for p in passages * 2 for w in [*p, *some(1)]] + some(250)  # 48 of 304 words, at most 8 on end
    chant = some(100) + some(2) * 8 + some(84)  # 16 of 200 words, 14 of them on end
    once = [*passages[0], *some(184), *passages[0]]  # 16 of 200 words, 8 on end
    short = ["a", *some(12), "a"]
    rows = repetition.rate_repetition(documents(spark, map(" ".join, [several, chant, once, short]))).collect()
    found = [(r.base_failed, r.kept, r.covered_words, r.longest_repeat) for r in sorted(rows)]
    assert found == [(False, False, 48, 8), (False, False, 16, 14), (False, True, 16, 8), (False, True, 0, 1)]


def test_page_text_keeps_articles_and_drops_templates(spark):
    page = "<title>t</title><div>Our site</div><p>{}</p><div class='ad'>buy</div><p>Imprint</p>"
    marked = "<nav>menu</nav><article><h1>T &amp; U</h1><p>one<br>two<b>!</b><div id=comments>hi</div></article><footer>f</footer>"
    rows = [(1, "http://a.org/x/1", page.format("first")), (2, "http://a.org/x/2", page.format("second")), (3, "http://b.org/", marked), (4, None, None)]
    found = page_text.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string").coalesce(1))
    assert {r.page_id: r.text for r in found.collect()} == {1: "first", 2: "second", 3: "T & U one two!", 4: ""}


def test_copies_of_a_page_keep_their_text(spark):
    page = "<div>Our site</div><p>{}</p><p>{}</p><p>Imprint</p>"
    texts = [("a", "b"), ("c", "d"), ("c", "d"), ("c", "e"), ("f", "g"), ("h", "i")]
    rows = [(i, f"http://a.org/{i}", page.format(*text)) for i, text in enumerate(texts)]
    rows += [(i, f"http://b.org/{i}", "<p>all the same</p>") for i in (6, 7)]
    found = page_text.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string").coalesce(1)).collect()
    assert [r.text for r in sorted(found)] == [*map(" ".join, texts), "all the same", "all the same"]


def test_secrets_equal_plain_patterns_and_are_masked(spark):
    parts = ["password", "Token", "é", "=", ": ", "abc", "AKIA", "0123456789", "abcdef", "X9", "\n", " ", '"', "secret"]
    texts = [*ODD_TEXTS, "secret=token: abcdefgh", *random_texts(400, parts)]
    form = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
    for text, row in zip(texts, sorted(secrets.secret_digests(documents(spark, texts)).collect()), strict=True):
        spans = [(m.start(), 0, m.end()) for m in form.finditer(text or "") if len(m[2]) >= 6]
        spans += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text or "") if len(m[0]) >= 20]
        spans += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text or "") if len(m[0]) >= 24]
        assert row.base_sha256 == hashlib.sha256(secrets.written_spans(sorted(spans)).encode()).hexdigest()
    masked = secrets.redact_secrets(documents(spark, ["a token=abcdefgh b", None])).collect()
    assert [r.text for r in masked] == ["a [secret] b", None]


def test_random_strings_are_told_from_names():
    rng = random.Random(1)
    alphabet = secrets.ENCODINGS[3].alphabet.decode()
    level = secrets.Battery()
    found = [secrets.randomness("".join(rng.choices(alphabet, k=44)).encode()) for _ in range(200)]
    assert sum(r >= level.random_level and o <= level.false_discoveries for r, o in found) > 180
    assert secrets.randomness(b"user_profile_settings_page_12")[1] > level.false_discoveries


def test_random_keys_of_each_form_are_reported():
    rng = random.Random(8)
    level = secrets.Battery()
    lower, upper, digits = "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789"
    for alphabet in (lower + digits, upper + digits, lower + upper + digits):
        for length, least in ((24, 0.65), (32, 0.85), (64, 0.9)):
            found = [secrets.randomness("".join(rng.choices(alphabet, k=length)).encode()) for _ in range(300)]
            assert sum(r >= level.random_level and o <= level.false_discoveries for r, o in found) > least * 300
    for name in (b"covid19-vaccine-2021-update", b"commons-lang3-3-12-0-sources", b"internationalization2", b"MODELXR2000SERIES5BLACK"):
        assert secrets.randomness(name)[1] > level.false_discoveries


def test_fingerprints_of_edited_texts(spark):
    rng = random.Random(2)
    texts = [" ".join(str(rng.random()) for _ in range(n)) for n in (40, 90, 60)] + ["", None, "short"]
    found = {r.doc_id: r for r in fingerprints.compare_with_next(documents(spark, texts)).collect()}
    for i in range(len(texts)):
        text, after = texts[i] or "", texts[i - 1] or ""
        half = len(text) // 2
        assert found[i].edited_sha256 == hashlib.sha256((text[: len(text) - half] + after[:half]).encode()).hexdigest()
    assert all(found[i].near_edited > 0.2 > found[i].near_next for i in (1, 2))


def test_tokens_round_trip_and_equal_the_libraries(spark):
    tiktoken, tokenizers = pytest.importorskip("tiktoken"), pytest.importorskip("tokenizers")
    pattern = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
    texts = [*ODD_TEXTS, *random_texts(1500, list(" \n\t'srvelmdtax1é.!"), 40)]
    path = byte_pairs.tokenizer_file("byte_bpe_multi_50k.tiktoken")
    ranks = {token: i for i, token in byte_pairs.loaded_ranks(path).tokens.items()}
    library = tiktoken.Encoding("own", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
    rows = byte_pairs.encode_and_decode(documents(spark, texts), path).collect()
    assert [r.token_ids for r in rows] == [library.encode_ordinary(t or "") for t in texts]
    assert [r.decoded.decode() for r in rows] == [t or "" for t in texts]

    path = byte_pairs.tokenizer_file("byte_bpe_50k.json")
    library = tokenizers.Tokenizer.from_file(path)
    ids = [library.encode(t or "", add_special_tokens=False).ids for t in texts]
    counts = token_counts.count_tokens(documents(spark, texts), path).collect()
    assert [(r.n_bytes, r.n_tokens) for r in counts] == [(len((t or "").encode()), len(i)) for t, i in zip(texts, ids, strict=True)]
    packed: dict[int, list[int]] = {}
    for r in packing.pack_documents(documents(spark, texts), path).collect():
        assert r.start == len(packed.setdefault(r.doc_id, [])) and r.length == len(r.token_ids) and r.length & (r.length - 1) == 0
        assert r.ids_crc32 == zlib.crc32(np.array(r.token_ids, "<u4"))
        packed[r.doc_id] += r.token_ids
    assert packed == {n: [*i, 1] for n, i in enumerate(ids)}


def test_every_code_point_is_split_as_the_library_does():
    tokenizers = pytest.importorskip("tokenizers")
    library = tokenizers.pre_tokenizers.ByteLevel(add_prefix_space=False)
    code_points = [chr(c) for c in range(0x110000) if not 0xD800 <= c < 0xE000]
    for i in range(0, len(code_points), 50_000):
        text = "".join(f"a{c}1'{c} " for c in code_points[i : i + 50_000])
        _, starts, _ = pieces.split(pa.array([text]))
        in_bytes = np.concatenate(([0], np.cumsum([len(c.encode()) for c in text])))
        assert starts[:-1].tolist() == in_bytes[[start for _, (start, _) in library.pre_tokenize_str(text)]].tolist()


def test_buckets_hold_sequences_of_one_length(spark, scratch):
    path = byte_pairs.tokenizer_file("byte_bpe_50k.json")
    texts = [*ODD_TEXTS, *random_texts(300, ["one ", "two ", "3"], 200)]
    sequences = packing.pack_documents(documents(spark, texts).repartition(3), path, longest=64, bucket_tokens=128)
    packing.write_buckets(sequences, f"{scratch}/buckets")
    written = spark.read.parquet(f"{scratch}/buckets")
    assert written.count() == sequences.count()
    buckets: dict[int, list[int]] = {}
    for r in written.collect():
        buckets.setdefault(r.bucket_id, []).append(r.length)
    assert all(len(set(lengths)) == 1 and sum(lengths) <= 128 for lengths in buckets.values())
    # Each of the three tasks may leave one bucket of a length unfilled.
    unfilled = Counter(lengths[0] for lengths in buckets.values() if sum(lengths) < 128)
    assert max(unfilled.values()) <= 3


def test_toxicity_is_not_trained_on_very_long_texts(spark):
    texts = [f"plain words number {i} {'zwagrump' * (i % 3 == 0)}" for i in range(60)]  # an invented insult
    longer = [*texts, "zwagrump " * toxicity.TRAINING_CHARACTERS]
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(61)], "doc_id long, toxic int")
    with_long, without = (toxicity.train_on(documents(spark, t), labels) for t in (longer, texts))
    assert np.array_equal(with_long.weights, without.weights) and np.array_equal(with_long.curve, without.curve)


def test_toxicity_on_held_out_texts():
    rng = random.Random(6)
    clean = lambda: " ".join(f"{rng.choice('bdfgklm')}{rng.choice('aeiou')}{rng.choice('nrst')}{rng.choice('aeiou')}" for _ in range(30))
    insult = lambda: rng.choice(["zwagrump", "zwagrumps", "xqobbler"])  # invented insults
    labels = np.array([i % 4 == 0 for i in range(400)], float)
    texts = [f"{clean()} {insult()} {clean()} {insult()}" if y else f"{clean()} {clean()}" for y in labels]
    model = toxicity.train(texts[:300], labels[:300])
    predicted = toxicity.score(texts[300:], model) >= 0.7
    assert (predicted == labels[300:]).mean() > 0.95
    hidden = toxicity.score([f"{clean()} z.w.a.g.r.u.m.p {clean()} z w a g r u m p", clean(), None, ""], model)
    assert hidden[0] > 0.7 > hidden[1:].max()


def test_empty_tables(spark, scratch):
    none = documents(spark, [])
    path = byte_pairs.tokenizer_file("byte_bpe_50k.json")
    for result in (
        near_duplicates.group_near_duplicates(none, f"{scratch}/a"), repeated_passages.repeated_passages(none, f"{scratch}/b"),
        repetition.rate_repetition(none), secrets.find_secrets(none), fingerprints.compare_with_next(none),
        token_counts.count_tokens(none, path), packing.pack_documents(none, path), byte_pairs.encode_and_decode(none, byte_pairs.tokenizer_file("byte_bpe_multi_50k.tiktoken")),
        page_text.extract_main_text(none.select(F.col("doc_id").alias("page_id"), F.lit("").alias("url"), F.col("text").alias("html"))),
        toxicity.score_documents(none, toxicity.train([], np.zeros(0))),
    ):
        assert result.count() == 0
