"""Corpus operators against brute force on small tables with odd rows. All texts are made up."""

import hashlib
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from epiframe.llm import byte_pairs, languages, line_rules, mixing, near_duplicates, preferences, repeated_passages, sharding, token_files, vectors

DOCS = "doc_id long, text string, lang string, source string, n_chars long, node int, size int"


def _docs(spark, texts, source="s"):
    """Documents with columns whose names the operators use inside."""
    return spark.createDataFrame([(k, text, None, source, None, 1, 2) for k, text in texts], DOCS)


@pytest.fixture(scope="module")
def texts():
    """Copies with a few changed words, exact copies, short, empty and NULL texts, and one long text."""
    pick, words = random.Random(4), [f"w{k}" for k in range(3000)]
    base = [[pick.choice(words) for _ in range(120)] for _ in range(12)]
    found = []
    for k in range(150):
        own = list(base[k % 12])
        for _ in range(pick.randrange(6)):
            own[pick.randrange(120)] = pick.choice(words)
        found.append(" ".join(own))
    found += [None, "", " \n\t", "One two", "one  TWO", found[3], found[3], " ".join(pick.choice(words) for _ in range(30_000)), "é" * 150, "x" + "é" * 150]
    return list(enumerate(found))


def _shingles(text, size):
    words = re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if c.isascii() else c for c in text or ""))
    return {tuple(words[k : k + size]) for k in range(max(1, len(words) - size + 1))} if words else set()


def _groups(texts, words, percent):
    """Each text's shingles, and the smallest id that it reaches by links, from all pairs."""
    sets, group = {k: _shingles(text, words) for k, text in texts}, {k: k for k, _ in texts}

    def root(k):
        while group[k] != k:
            k = group[k]
        return k

    for a in sets:
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                high, low = sorted((root(a), root(b)), reverse=True)
                group[high] = low
    return sets, {k: root(k) for k in sets}


def test_near_duplicates_equal_all_pairs(spark, texts):
    sets, root = _groups(texts, 3, 85)
    found = near_duplicates.near_duplicates(_docs(spark, texts), words=3, percent=85, node_size=8).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in found} == {k: (len(sets[k]), root[k], root[k] == k) for k in sets}


def test_copies_that_resemble_only_their_original_are_linked(spark):
    pick = random.Random(5)
    original = [f"w{k}" for k in range(120)]
    copies = [[f"new{k}-{at}" if at in places else word for at, word in enumerate(original)] for k in range(400) for places in [pick.sample(range(5, 115, 5), 3)]]
    texts = [(k, " ".join(text)) for k, text in enumerate([*copies, original])]
    found = near_duplicates.near_duplicates(_docs(spark, texts), words=3, percent=85, node_size=16).collect()
    assert {r.component_id for r in found} == {0}


@pytest.mark.parametrize("keep_first", [True, False])
@pytest.mark.parametrize("together", [2, 5000])
def test_repeats_equal_brute_force(spark, texts, keep_first, together, monkeypatch):
    monkeypatch.setattr(repeated_passages, "TOGETHER", together)
    small = [(k, text) for k, text in texts if len(text or "") < 5000][-70:]
    count, seen, want = Counter(), set(), {}
    strings = {k: [(text or "").encode()[at : at + 200] for at in range(len((text or "").encode()) - 199)] for k, text in small}
    for own in strings.values():
        count.update(own)
    for k, text in small:
        data = (text or "").encode()
        gone = np.zeros(len(data), bool)
        for at, string in enumerate(strings[k]):
            if string in seen or (not keep_first and count[string] > 1):
                gone[at : at + 200] = True
            seen.add(string)
        want[k] = (len(data), int(gone.sum()), hashlib.sha256(np.frombuffer(data, np.uint8)[~gone].tobytes()).hexdigest())
    found = repeated_passages.removal_digests(_docs(spark, small), 200, keep_first).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.kept_sha256) for r in found} == want


def test_removal_keeps_rows_columns_and_whole_characters(spark):
    docs = _docs(spark, [(1, "é" * 150), (2, "x" + "é" * 150), (3, None), (None, "é" * 150)])
    left = {r.doc_id: r.text for r in repeated_passages.without_repeats(docs).collect()}
    assert repeated_passages.without_repeats(docs).columns == docs.columns
    assert left[2].startswith("x") and len(left[2]) < 151 and left[3] is None and left[None] == "é" * 150


def test_token_files_and_byte_pairs_equal_the_library(spark, texts, scratch):
    odd = [(900, "a<|endoftext|> b\x01c 'S it's"), (901, "  \t\n x ́ Σ 日本 👩‍👧"), (902, "aaaaaaaaaaaaaaaaaaa")]
    docs = _docs(spark, texts + odd)
    words = Tokenizer.from_file(token_files.default_tokenizer())
    token_files.write_token_files(docs, f"{scratch}/ids")
    found, start = {r.doc_id: r for r in token_files.read_token_files(spark, f"{scratch}/ids").collect()}, 0
    for k, text in texts + odd:
        ids = [*words.encode(text or "", add_special_tokens=False).ids, 1]
        assert (found[k].start, found[k].n_tokens, found[k].ids_crc32) == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
    library = Tokenizer.from_file(byte_pairs.default_vocabulary())
    for r in byte_pairs.with_token_ids(docs).collect():
        assert r.exact and r.token_ids == library.encode(dict(texts + odd)[r.doc_id] or "", add_special_tokens=False).ids


def test_token_ranges_equal_the_whole_sequence(spark, texts, scratch, monkeypatch):
    monkeypatch.setattr(token_files, "SEGMENT_IDS", 700)
    token_files.write_token_files(_docs(spark, texts), f"{scratch}/ids")
    words = Tokenizer.from_file(token_files.default_tokenizer())
    whole = [one for _, text in texts for one in [*words.encode(text or "", add_special_tokens=False).ids, 1]]
    ranges = [(k, k + 512) for k in range(0, len(whole), 512)] + [(0, 1), (699, 2101), (699, 2101), (5, 5), (len(whole) - 3, len(whole) + 9), (len(whole), len(whole) + 5)]
    found = {(r.begin, r.end): r.ids for r in token_files.read_token_ranges(spark, f"{scratch}/ids", spark.createDataFrame(ranges, "begin long, end long")).collect()}
    assert found == {(begin, end): whole[begin:end] for begin, end in ranges if whole[begin:end]}


@pytest.mark.parametrize("change", [repeated_passages.without_repeats, line_rules.without_frequent_lines, mixing.mixed_documents])
def test_columns_of_any_name_pass_through(spark, change):
    names = ("own_id", "Spans", "lost_lines", "copies", "copy", "_copies")
    docs = spark.createDataFrame([(k, f"some text {k}", "en", "s", 9, *names) for k in range(4)], f"doc_id long, text string, lang string, source string, n_chars long, {', '.join(f'{name} string' for name in names)}")
    found = change(docs)
    assert found.columns == docs.columns
    assert {tuple(row)[5:] for row in found.collect()} == {names}


def test_direct_codes_give_any_part():
    ids = np.random.default_rng(1).choice([3, 255, 256, 70_000, 2**32 - 1], 5000).astype(np.uint32)
    codes = token_files.DirectCodes.of(ids)
    for begin, end in ((0, 5000), (511, 513), (4999, 5000), (77, 77), (1000, 3001)):
        assert (codes.part(begin, end) == ids[begin:end]).all()


def test_shards_are_even_and_stable(spark):
    names = [f"s{k}" for k in range(10)]
    before, after = sharding.slot_owners(names), sharding.slot_owners(names[:-1])
    assert max(Counter(before).values()) - min(Counter(before).values()) <= 1
    assert sum(a != b for a, b in zip(before, after) if a != 9) < 0.1 * len(before)
    docs = _docs(spark, [(1, "a"), (1, "a"), (None, None)]).withColumn("_slot", F.lit("own")).withColumn("shard", F.lit("old"))
    placed = sharding.with_shards(docs, F.col("doc_id"), names).collect()
    assert len(placed) == 3 and {r["_slot"] for r in placed} == {"own"} and {r.shard for r in placed} <= set(names)
    assert len({r.shard for r in placed if r.doc_id == 1}) == 1


def test_frequent_lines_stay_in_the_first_document_only(spark):
    own = [" ".join(chr(97 + k) * (j + 1) for j in range(60)) for k in range(8)]
    docs = _docs(spark, [(k, f"Accept  cookies {k}\n{own[k]}") for k in range(8)] + [(8, None), (9, f"Accept  cookies 0\n{own[0]}")])
    left = {r.doc_id: r.text for r in line_rules.without_frequent_lines(docs, limit=5).collect()}
    assert left[0].startswith("Accept") and left[9].startswith("Accept") and left[8] is None
    assert all(left[k] == own[k] for k in range(1, 8))
    judged = {r.doc_id: r for r in line_rules.quality_verdicts(docs, limit=5).collect()}
    assert judged[1].kept and judged[1].lost_words == 3 and not judged[8].kept


def test_mix_meets_targets(spark):
    docs = _docs(spark, [(k, "w " * (k % 7)) for k in range(300)], "a").union(_docs(spark, [(k, "w " * 5) for k in range(300, 900)], "b")).union(_docs(spark, [(k, "w w") for k in range(900, 910)], None))
    plan = mixing.mix_plan(docs).collect()
    assert len(plan) == 910 and max(r.copies for r in plan) <= 3
    total = sum(r["size"] for r in plan)
    targets = {r.source: r.target for r in plan}
    assert targets[None] == 60 and sum(targets.values()) == pytest.approx(total) and targets["b"] == pytest.approx(2 * targets["a"])
    for source, target in targets.items():
        assert abs(sum(r.copies * r["size"] for r in plan if r.source == source) - target) <= 12
    assert mixing.mixed_documents(docs).columns == docs.columns


def test_preferences_share_one_prompt(spark):
    # Made-up chat turns.
    turns = [(1, True, 0, "user", "hi"), (1, False, 0, "user", "hi"), (1, True, 1, "assistant", "yes"), (1, False, 1, "assistant", None), (1, True, 2, None, "ok"), (2, True, 0, "user", "same"), (2, False, 0, "user", "same")]
    rows = preferences.preference_turns(spark.createDataFrame(turns + turns[:1], "pair_id long, chosen boolean, turn long, role string, text string")).collect()
    assert sorted((r.pair_id, r.part, r.turn, r.trained) for r in rows) == [(1, "chosen", 1, True), (1, "chosen", 2, False), (1, "prompt", 0, False), (1, "rejected", 1, True), (2, "prompt", 0, False)]


def test_preference_records_hold_both_completions(spark):
    # Made-up chat turns.
    turns = [(1, True, 0, "user", "hi"), (1, False, 0, "user", "hi"), (1, True, 2, None, "why"), (1, True, 1, "assistant", "yes"), (1, False, 1, "assistant", "no"), (2, True, 0, "user", "same"), (2, False, 0, "user", "same")]
    found = preferences.preference_records(spark.createDataFrame(turns, "pair_id long, chosen boolean, turn long, role string, text string")).collect()
    turn = lambda role, text: f"<|{role}|>\n{text}<|end|>\n"
    assert {r.pair_id: (r.prompt, list(map(tuple, r.chosen)), list(map(tuple, r.rejected))) for r in found} == {
        1: (turn("user", "hi"), [(turn("assistant", "yes"), True), (turn("user", "why"), False)], [(turn("assistant", "no"), True)]),
        2: (turn("user", "same"), [], []),
    }


def test_languages_are_told_apart_on_held_out_documents(spark, data_root):
    docs = spark.read.parquet(os.path.join(data_root, "sf0.01", "documents.parquet"))
    model = languages.fit_text_model(docs.where("doc_id % 2 = 0"))
    found = languages.identify_languages(docs.where("doc_id % 2 = 1 and text != ''"), model).join(docs.select("doc_id", F.col("lang").alias("truth")), "doc_id")
    assert found.where("lang = truth").count() >= 0.98 * found.count()
    odd = languages.identify_languages(_docs(spark, [(1, None), (2, "12 34"), (3, "the and of this")]), model).collect()
    assert {r.doc_id: r.kept for r in odd} == {1: False, 2: False, 3: True}


def test_a_rare_language_is_in_the_model(spark):
    docs = _docs(spark, [(k, f"some words {k}") for k in range(300)] + [(300, "μερικές λέξεις")])
    model = languages.fit_text_model(docs.withColumn("lang", F.when(F.col("doc_id") == 300, "el").otherwise("en")), rows=10)
    assert model.languages == ["el", "en"]


def test_without_labels_any_text_is_undetermined_and_kept(spark):
    docs = _docs(spark, [(1, "some words"), (2, "12 34"), (3, None)])
    found = languages.identify_languages(docs, languages.fit_text_model(docs)).collect()
    assert {r.doc_id: (r.lang, r.kept) for r in found} == {1: ("und", True), 2: (None, False), 3: (None, False)}


def test_pipeline_keeps_one_of_each_group_and_passes_columns_on(spark, texts):
    docs = _docs(spark, [*texts, texts[3], (None, "a text without an id")])
    left = docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        left = stage(spark, left, "")
        assert left.columns == docs.columns, name
    _, root = _groups(texts, 5, 80)
    # The mix of a single source takes every document once. Texts that are NULL or have no letters went first.
    firsts = Counter(k for k, text in texts if root[k] == k and (text or "").strip())
    repeated = Counter([3] if root[3] == 3 else [])
    ids = Counter(r.doc_id for r in left.collect())
    assert ids == firsts + repeated + Counter([None])
    last = corpus_pipeline.STAGES[-1][1](spark, left, "")
    assert last.where("exact").count() == sum(ids.values())


def test_near_vectors_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(vectors, "BLOCK", 16)
    random_ = np.random.default_rng(2)
    centres = random_.normal(size=(8, 64))
    rows = [(k, (centres[k % 8] + random_.normal(size=64) * 0.1 * (k % 3)).tolist(), int(k % 2)) for k in range(400)]
    rows += [(400, None, 0), (401, [0.0] * 64, 0), (402, rows[0][1], None), (403, [float("nan")] * 64, 0), (404, [None] * 64, 0), (405, [], 0)]
    units = {k: np.array(v) / np.linalg.norm(v) for k, v, _ in rows[:400]}
    matrix = np.array([units[k] for k in range(400)])
    near = (matrix @ matrix.T >= 0.98) & (np.arange(400)[:, None] % 2 == np.arange(400)[None, :] % 2)
    found = {r.vec_id: r for r in vectors.near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()}
    links = near.sum(axis=1) - 1
    assert sum(found[k].n_links for k in range(400)) >= 0.99 * links.sum()
    assert all(found[k].n_links <= links[k] for k in range(400))
    assert all(found[k].n_links == 0 and found[k].kept for k in range(400, 406))


def test_vectors_linked_through_a_third_share_a_component(spark):
    """Chains in which only the greatest id is near both others."""
    random_, rows = np.random.default_rng(4), []
    for chain in range(150):
        axes = np.linalg.qr(random_.normal(size=(64, 2)))[0]
        rows += [(3 * chain + k, (axes @ [np.cos(turn), np.sin(turn)]).tolist(), 1) for k, turn in enumerate(np.radians([0.0, 18.0, 9.0]))]
    found = {r.vec_id: r for r in vectors.near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()}
    whole = [chain for chain in range(150) if [found[3 * chain + k].n_links for k in range(3)] == [1, 1, 2]]
    assert len(whole) >= 148
    assert all(found[3 * chain + k].component_id == 3 * chain for chain in whole for k in range(3))


@pytest.mark.parametrize("rows", [1, 10**5, 10**8, 10**12])
def test_more_vectors_get_wider_keys_and_more_tables(rows):
    rotations, keys = vectors.table_plan(rows, 0.98)
    width = -(-vectors.BITS // keys)
    assert width >= min(rows.bit_length(), 32) and (1 - (1 - np.arccos(0.98) / np.pi) ** width) ** (rotations * keys) <= vectors.MISSED


def test_crowded_nodes_are_compared_within_memory(spark, monkeypatch):
    """Copies of one text, each with edits of its own, of which only some resemble each other."""
    pick, base = random.Random(8), [f"w{k}" for k in range(90)]
    texts = [" ".join(f"x{pick.random()}" if pick.random() < 0.02 * (k % 5) else word for word in base) for k in range(260)]
    texts = list(enumerate(texts))
    _, groups = _groups(texts, 3, 85)
    monkeypatch.setattr(near_duplicates, "CELL_SHINGLES", 5_000)
    found = near_duplicates.near_duplicates(_docs(spark, texts), words=3, percent=85).collect()
    assert {row.doc_id: row.component_id for row in found} == groups


def test_empty_tables(spark, scratch):
    docs = _docs(spark, [])
    token_files.write_token_files(docs, f"{scratch}/none")
    empty = [near_duplicates.near_duplicates(docs), repeated_passages.removal_digests(docs), repeated_passages.without_repeats(docs), mixing.mixed_documents(docs), line_rules.quality_verdicts(docs), byte_pairs.token_digests(docs), token_files.read_token_files(spark, f"{scratch}/none")]
    empty.append(vectors.near_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")))
    empty.append(sharding.with_shards(docs, F.col("doc_id"), ["a", "b"]))
    empty.append(preferences.preference_turns(spark.createDataFrame([], "pair_id long, chosen boolean, turn long, role string, text string")))
    empty += [stage(spark, docs, "") for _, stage in corpus_pipeline.STAGES]
    assert [one.count() for one in empty] == [0] * len(empty)
