"""Each corpus operator against a brute-force version on small made-up documents."""

import collections
import hashlib
import itertools
import math
import os
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from lodgewise.llm import (byte_bpe, licences, minhash, packing, passages, ppm, quality, sharding, spotsigs, suffixes)
from lodgewise.llm.components import connected_components

WORDS_FILE = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
BYTES_FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def words_of(text):
    return WORD.findall(text or "")


def by_id(df):
    return {r["doc_id"]: r for r in df.collect()}


@pytest.mark.parametrize("job", [
    quality.quality_verdicts, quality.keep_good, lambda d: sharding.shard_by_bytes(d, 5), spotsigs.with_next_text,
    lambda d: packing.pack_documents(d, WORDS_FILE), lambda d: byte_bpe.round_trips(d, BYTES_FILE), minhash.near_duplicates,
    minhash.keep_one_of_each, passages.repeated_passages, passages.without_repeats, ppm.score_documents,
    licences.licence_notices, suffixes.without_repeated_strings])
def test_empty_table_gives_empty_result(no_docs, job):
    assert job(no_docs).count() == 0


def test_quality_measures(odd_docs, odd_rows):
    got = by_id(quality.quality_verdicts(odd_docs))
    for doc_id, text, *_ in odd_rows:
        words = words_of(text)
        windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
        times = collections.Counter(windows)
        covered = {j for i, w in enumerate(windows) if times[w] > 1 for j in range(i, i + 5)}
        lines = [x for x in (text or "").split("\n") if WORD.search(x)]
        r = got[doc_id]
        assert (r["n_words"], r["word_chars"], r["n_repeat_words"], r["n_dup_lines"]) == (
            len(words), sum(map(len, words)), len(covered), len(lines) - len(set(lines)))
        assert r["base_failed"] == (len(words) < 10 or 100 * len(covered) > 20 * len(words))
        assert not (r["base_failed"] and r["kept"])
    assert got[0]["kept"]


def test_short_clean_texts_are_kept(spark):
    few_words = "Fresh bread, ripe tomatoes, cold milk, green apples, brown eggs today"
    few_lines = "Notes\nNotes\n" + " ".join(f"the word{i}" for i in range(60))
    no_stop_words = " ".join(f"word{i}" for i in range(60))
    rows = [(0, few_words), (1, few_lines), (2, no_stop_words)]
    got = by_id(quality.quality_verdicts(spark.createDataFrame(rows, "doc_id bigint, text string")))
    assert [got[i]["broken_rules"] for i in range(3)] == [[], [], ["stop_words"]]


def test_shards_are_near_equal_and_gapless(spark):
    rows = [(i, "a" * (i % 50) if i % 3 else "the same text") for i in range(3000)]
    got = sharding.shard_by_bytes(spark.createDataFrame(rows, "doc_id bigint, text string"), 7).toPandas()
    size = got.groupby("shard")["size"].sum()
    assert len(got) == 3000 and len(size) == 7 and size.max() - size.min() <= 0.02 * size.mean() + 2 * got["size"].max()
    for _, slots in got.groupby("shard")["slot"]:
        assert sorted(slots) == list(range(len(slots)))


def test_fingerprints(odd_docs, odd_rows):
    d = spotsigs.with_next_text(odd_docs)
    got = by_id(d.select("doc_id", "next_text", spotsigs.fingerprint(F.col("sigs")).alias("print"),
                         spotsigs.likeness(F.col("sigs"), F.col("sigs")).alias("self")))
    order = sorted(odd_rows, key=lambda r: -r[0])
    for r, after in zip(order, [*order[1:], order[0]]):
        assert got[r[0]]["next_text"] == after[1] and got[r[0]]["self"] == 1.0
    same = [r[0] for r in odd_rows if r[1] == odd_rows[0][1]]
    assert len({got[i]["print"] for i in same}) == 1


def test_near_pairs_of_fingerprints(odd_docs):
    prints = odd_docs.select("doc_id", spotsigs.signatures(F.col("text")).alias("sigs")).cache()
    sets = {tuple(r["sigs"]): r["doc_id"] for r in sorted(prints.collect(), key=lambda r: -r["doc_id"]) if r["sigs"]}
    want = set()
    for (a, i), (b, j) in itertools.combinations(sets.items(), 2):
        if len(set(a) & set(b)) >= 0.8 * len(set(a) | set(b)):
            want.add((min(i, j), max(i, j)))
    assert {(r["id_a"], r["id_b"]) for r in spotsigs.near_pairs(prints).collect()} == want and want


def test_packing_holds_every_token_once(odd_docs, odd_rows):
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(WORDS_FILE)
    tokenizer.encode_special_tokens = True
    got = packing.pack_documents(odd_docs, WORDS_FILE).toPandas()
    ids = {r[0]: np.array([*tokenizer.encode(r[1] or "", add_special_tokens=False).ids, 2], "<u4") for r in odd_rows}
    for doc_id, pieces in got.groupby("doc_id"):
        pieces = pieces.sort_values("start")
        assert list(pieces["start"]) == [0, *np.cumsum(pieces["length"])[:-1]]
        assert pieces["length"].sum() == len(ids[doc_id]) == pieces["doc_tokens"].iloc[0]
        assert all(zlib.crc32(ids[doc_id][s:s + n]) == c for s, n, c in zip(pieces["start"], pieces["length"], pieces["ids_crc32"]))
    assert set(got["doc_id"]) == set(ids)
    for _, window in got.sort_values("offset").groupby("sequence_id"):
        assert list(window["offset"]) == [0, *np.cumsum(window["length"])[:-1]] and window["length"].sum() <= 4096


def test_differencing_balances_windows():
    sizes = np.random.default_rng(1).integers(100, 512, 2000)
    placed = packing.pack_pieces(sizes, 4096)
    loads = np.bincount(placed, sizes)
    assert len(placed) == 2000 and loads.max() <= 4096 and loads.min() >= 0.97 * loads.max()


def test_bpe_equals_tiktoken(odd_rows):
    import tiktoken
    bpe = byte_bpe.ByteBPE(BYTES_FILE)
    want = tiktoken.Encoding("own", pat_str=byte_bpe.PATTERN, mergeable_ranks=bpe.ranks, special_tokens={})
    texts = [r[1] or "" for r in odd_rows] + ["  two  spaces \n\n x \n y ", "'s 'll don't", "a \n", " ", "　 z"]
    for text, ids in zip(texts, bpe.encode_batch(pa.array(texts, pa.large_string()))):
        assert ids.tolist() == want.encode_ordinary(text)
        assert bpe.decode(ids) == text.encode()


@pytest.mark.parametrize("length", [2, 5])
def test_near_duplicates_equal_all_pairs(odd_docs, odd_rows, length):
    sets = {}
    for doc_id, text, *_ in odd_rows:
        w = [re.sub("[A-Z]", lambda m: m[0].lower(), x) for x in words_of(text)]
        sets[doc_id] = {tuple(w[i:i + length]) for i in range(max(1, len(w) - length + 1))} if w else set()
    group = {i: i for i in sets}
    for a, b in itertools.combinations(sorted(sets), 2):
        both = len(sets[a] & sets[b])
        if both and 100 * both >= 80 * len(sets[a] | sets[b]):
            low, high = sorted((group[a], group[b]))
            group = {i: low if g == high else g for i, g in group.items()}
    got = by_id(minhash.near_duplicates(odd_docs, length))
    assert {i: (r["n_shingles"], r["component_id"], r["kept"]) for i, r in got.items()} == {
        i: (len(s), group[i], group[i] == i) for i, s in sets.items()}


def test_components_of_a_long_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101)], "u bigint, v bigint")
    got = {r["id"]: r["component"] for r in connected_components(edges).collect()}
    assert got == {**{i: 0 for i in range(41)}, 100: 100, 101: 100}


def test_passages_exact_and_edited(odd_docs, odd_rows):
    found = passages.repeated_passages(odd_docs).collect()
    texts = {r[0]: r[1] for r in odd_rows}
    for r in found:
        here = words_of(texts[r["doc_id"]])[r["first_word"]:r["first_word"] + r["n_words"]]
        there = words_of(texts[r["source_id"]])[r["source_first_word"]:r["source_first_word"] + r["source_words"]]
        assert r["source_id"] < r["doc_id"] and len(here) == r["n_words"] and (r["identity"] < 1 or here == there)
    # Copies and the edited copy of the first text, and the passage put into two texts.
    assert {r["doc_id"] for r in found} >= {90, 93, 96, 99, 102}
    left = by_id(passages.without_repeats(odd_docs))
    assert left[90]["text"] == "" and left[0]["text"] == texts[0] and left[90]["n_chars"] == 0


def test_cut_words_of_many_texts():
    rng = np.random.default_rng(2)
    texts = [" ".join(made_up_words(rng, 200 + i % 7)) for i in range(600)]
    wanted = [[{"chain": 2 * i + k, "is_source": bool(k), "first": 90 + k, "last": 99} for k in range(i % 3)] for i in range(600)]
    kind = pa.list_(pa.struct([("chain", pa.int64()), ("is_source", pa.bool_()), ("first", pa.int64()), ("last", pa.int64())]))
    batch = pa.RecordBatch.from_arrays([pa.array(wanted, kind), pa.array(texts)], ["wanted", "text"])
    got = {r["chain"]: r["words"] for b in passages._cut_words(iter([batch])) for r in b.to_pylist()}
    for i, text in enumerate(texts):
        hashes = passages.word_hashes(pa.array([text], pa.large_string()))[0].astype(np.uint32)
        for k in range(i % 3):
            assert got[2 * i + k] == hashes[90 + k - passages.REACH:99 + passages.REACH].tobytes()


def test_passage_that_repeats_itself(spark):
    period = " ".join(f"word{i}" for i in range(34))
    rows = [(1, f"an opening {period} {period} {period}"), (2, f"{period} {period} {period}"), (3, f"other words {period}")]
    found = passages.repeated_passages(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    covered = {w for r in found if r["doc_id"] == 2 for w in range(r["first_word"], r["first_word"] + r["n_words"])}
    assert covered == set(range(102)) and {r["doc_id"] for r in found} == {2}


def made_up_words(rng, n):
    return [f"w{k}" for k in rng.integers(0, 10**9, n)]


def test_passages_around_other_text_are_found_apart(spark):
    rng = np.random.default_rng(4)
    header, footer = made_up_words(rng, 60), made_up_words(rng, 100)
    rows = [(i, " ".join(header + made_up_words(rng, 150) + footer)) for i in (1, 2)]
    found = passages.repeated_passages(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert sorted((r["doc_id"], r["first_word"], r["n_words"], r["identity"]) for r in found) == [(2, 0, 60, 1.0), (2, 210, 100, 1.0)]


def test_edited_passages_are_found(spark):
    rng = np.random.default_rng(5)
    rows = []
    for i in range(100):  # every tenth word is replaced
        passage = made_up_words(rng, 60)
        edited = [f"changed{k}" if k % 10 == i % 10 else w for k, w in enumerate(passage)]
        rows += [(2 * i + k, " ".join(made_up_words(rng, 40) + p + made_up_words(rng, 40))) for k, p in enumerate((passage, edited))]
    found = passages.repeated_passages(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert len({r["doc_id"] for r in found}) >= 98 and all(r["source_id"] == r["doc_id"] - 1 and r["n_words"] >= 58 for r in found)


def test_passage_of_sentences_known_from_other_documents(spark):
    rng = np.random.default_rng(6)
    rows = []
    for i in range(0, 500, 5):
        sentences = [made_up_words(rng, 20) for _ in range(3)]
        rows += [(i + k, " ".join(made_up_words(rng, 40) + s + made_up_words(rng, 40))) for k, s in enumerate([*sentences, *[sum(sentences, [])] * 2])]
    found = passages.repeated_passages(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert {(r["doc_id"], r["source_id"], r["first_word"], r["n_words"]) for r in found} == {(i + 4, i + 3, 40, 60) for i in range(0, 500, 5)}


def test_repeated_seeds_equal_brute_force(spark, monkeypatch):
    rng = np.random.default_rng(8)
    lines = [made_up_words(rng, 12) for _ in range(2)]
    # Frequent lines, also many times in one text, over many small batches.
    rows = [(int(i), " ".join(sum((lines[k] for k in rng.integers(0, 2, rng.integers(1, 9))), made_up_words(rng, 9)))) for i in rng.permutation(300)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").repartition(3)
    monkeypatch.setattr(passages, "BUCKET_BYTES", 10_000)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 50)
    got = passages.repeated_seeds(docs).collect()
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    seeds = passages.seed_rows([i for i, _ in rows], pa.array([t for _, t in rows], pa.large_string()))
    seeds = [dict(zip(seeds.dtype.names, x)) for x in seeds.tolist()]
    assert sum(r["stands"] for r in seeds) > 5
    first, holders = {}, collections.defaultdict(set)
    for r in seeds:
        holders[r["seed"]].add(r["doc_id"])
        if not r["again"]:
            first[r["seed"]] = min(first.get(r["seed"], (10**9, 0)), (r["doc_id"], r["place"]))
    want = {(r["seed"], r["doc_id"], r["place"], *first[r["seed"]]) for r in seeds
            if len(holders[r["seed"]]) > 1 and not (r["again"] and r["doc_id"] == first[r["seed"]][0])}
    found = {(r["seed"], r["doc_id"], r["place"], r["source_id"], r["there"]) for r in got if not (r["again"] and r["doc_id"] == r["source_id"])}
    assert want <= found and all(len(holders[x[0]]) == 1 for x in found - want)


def test_matches_in_step_make_the_same_chain():
    rng = np.random.default_rng(9)
    for _ in range(200):
        here = np.cumsum(rng.integers(1, 28, rng.integers(2, 30)))
        there = here + rng.integers(0, 50) + (rng.random(len(here)) < 0.03)
        if passages.even_chains(np.zeros(len(here), np.int64), here, there, 1)[0]:
            assert passages.chain_matches(here, there) == [(here[0], here[-1], there[0], there[-1])]


def test_repeated_strings_equal_brute_force(odd_docs, odd_rows):
    seen, want = set(), {}
    for doc_id, text, *_ in sorted(odd_rows):
        raw = (text or "").encode()
        gone = bytearray(len(raw))
        for i in range(len(raw) - 99):
            if raw[i:i + 100] in seen:
                gone[i:i + 100] = b"\1" * 100
            seen.add(raw[i:i + 100])
        rest = bytes(b for b, g in zip(raw, gone) if not g)
        want[doc_id] = (len(raw), sum(gone), len([x for x in bytes(gone).split(b"\0") if x]), hashlib.sha256(rest).hexdigest())
    got = by_id(suffixes.without_repeated_strings(odd_docs))
    assert {i: tuple(r)[1:] for i, r in got.items()} == want


def test_repeated_ids_are_compared_row_by_row(spark, odd_rows):
    a, b = odd_rows[0][1], odd_rows[1][1]
    rows = [(5, a), (5, a), (5, b), (7, "x " + b), (9, "short"), (9, "short"), (None, a)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").repartition(3)
    got = sorted(((r["doc_id"], r["n_bytes"], r["n_removed"], r["n_spans"]) for r in suffixes.without_repeated_strings(docs).collect()),
                 key=lambda x: (x[0] or 0, *x[1:]))
    n, m = len(a.encode()), len(b.encode())
    assert got == sorted([(None, n, 0, 0), (5, n, 0, 0), (5, n, n, 1), (5, m, 0, 0), (7, m + 2, m, 1), (9, 5, 0, 0), (9, 5, 0, 0)],
                         key=lambda x: (x[0] or 0, *x[1:]))


def test_blind_trie_sorts():
    rng = np.random.default_rng(3)
    strings = [bytes(rng.integers(97, 99, 12).astype(np.uint8)) for _ in range(300)]
    assert [strings[i] for i in suffixes._blind_order(strings)] == sorted(strings)


def test_scores(odd_docs, odd_rows):
    tokens = {r[0]: [*(re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in words_of(r[1])), ""] for r in odd_rows}
    counts = collections.Counter(w for i, t in tokens.items() if zlib.crc32(str(i).encode()) % 7 != 2 for w in t)
    total = sum(counts.values())
    got = by_id(ppm.score_documents(odd_docs))
    for i, t in tokens.items():
        r = got[i]
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(t), sum(counts[w] > 0 for w in t), total)
        assert math.isclose(r["base_score"], sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in t), rel_tol=1e-9)
        assert r["held_out"] == (zlib.crc32(str(i).encode()) % 7 == 2) and r["score"] < 0 and math.isfinite(r["score"])


def test_licence_notices(odd_docs):
    got = licences.licence_notices(odd_docs).collect()
    assert [(r["paragraph"], r["family"]) for r in got] == [(0, "mit")]


MIT_LINE = ("Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation "
            "files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, "
            "modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software "
            "is furnished to do so, subject to the following conditions:")


def test_frequent_notices_stay_known(spark, odd_rows):
    texts = [r[1] for r in odd_rows[:30]]
    rows = [(i, f"{MIT_LINE}\n{t}") for i, t in enumerate(texts)]
    found = licences.licence_notices(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert {(r["doc_id"], r["paragraph"], r["family"]) for r in found} == {(i, 0, "mit") for i in range(30)}


def test_notice_among_other_words(spark, odd_rows):
    # The author is made up for the test.
    line = "Copyright (c) 2020 Example Authors. Released under the MIT License. All rights reserved."
    rows = [(0, line), *[(i + 1, r[1]) for i, r in enumerate(odd_rows[:30])]]
    found = licences.licence_notices(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert [(r["doc_id"], r["family"]) for r in found] == [(0, "mit")]


HEADER = ("This {} is free software{} you can redistribute it and/or modify it under the terms of the GNU {}General Public License as published by "
          "the Free Software Foundation{} either version {} of the License, or (at your option) any later version.")


def test_families_with_nearly_the_same_notice(spark, odd_rows):
    lines = {
        HEADER.format("library", ":", "Lesser ", ",", "3"): "lgpl-3.0", HEADER.format("library", ";", "Lesser ", ";", "2.1"): "lgpl-2.1",
        HEADER.format("program", ":", "Affero ", ",", "3"): "agpl-3.0", HEADER.format("program", ";", "", ";", "2"): "gpl-2.0",
        HEADER.format("program", ":", "", ",", "3"): "gpl-3.0",
        "Distributed under the Boost Software License, Version 1.0.": "bsl-1.0", MIT_LINE: "mit",
        "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and accompanying documentation "
        "covered by this license (the \"Software\") to use, reproduce, display, distribute, execute, and transmit the Software": "bsl-1.0",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted": "isc",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:": "bsd",
        "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products": "bsd-3-clause",
        "Licensed under the BSD 2-Clause License.": "bsd-2-clause",
        "This work is licensed under a Creative Commons Attribution 3.0 Unported License.": "cc-by-3.0",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.": "cc-by-4.0",
        "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License.": "cc-by-nd-4.0"}
    rows = [(i, t) for i, t in enumerate(lines)] + [(100 + i, r[1]) for i, r in enumerate(odd_rows[:30])]
    found = licences.licence_notices(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    got = {list(lines)[r["doc_id"]]: r["family"] for r in found if r["doc_id"] < 100}
    assert got == lines and all(r["doc_id"] < 100 for r in found)


def test_shards_keep_equal_texts_together(spark):
    rng = np.random.default_rng(3)
    texts = ["".join(map(chr, rng.integers(97, 123, rng.integers(0, 60)))) for _ in range(4000)]
    rows = [(i, texts[i // 2] if i < 4000 else texts[i - 4000 + 2000] if i % 9 else None) for i in range(6000)]
    got = {r["doc_id"]: r for r in sharding.shard_by_bytes(spark.createDataFrame(rows, "doc_id bigint, text string"), 5).collect()}
    shards = collections.defaultdict(set)
    for i, text in rows:
        raw = (text or "").encode()
        assert (got[i]["size"], got[i]["text_crc32"]) == (len(raw) + 16, zlib.crc32(raw))
        shards[text or ""].add(got[i]["shard"])
    assert all(len(s) == 1 for t, s in shards.items() if t)
    size = np.bincount([r["shard"] for r in got.values()], [r["size"] for r in got.values()])
    assert size.max() - size.min() <= 0.03 * size.mean()


def test_rows_without_id(spark):
    docs = spark.createDataFrame([(None, "a b c d e f g h i j k"), (None, None), (1, "a b c d e f g h i j k")], "doc_id bigint, text string")
    assert minhash.near_duplicates(docs).filter("kept").count() == 3
    for job in (quality.quality_verdicts, suffixes.without_repeated_strings, spotsigs.with_next_text, lambda d: sharding.shard_by_bytes(d, 2)):
        assert job(docs).count() == 3
