"""Corpus jobs on small made-up texts, against plain Python versions of what they promise."""

import hashlib
import os
import random
import re
import textwrap
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from hashvault.llm.decontaminate import benchmark_leaks, tile, without_leaks
from hashvault.llm.fingerprints import fingerprint_edits
from hashvault.llm.graph import components
from hashvault.llm.hosts import judge_pages, propagate
from hashvault.llm.id_coder import decode, encode
from hashvault.llm.jaccard import near_duplicates, one_of_each_group
from hashvault.llm.language import forward_backward, in_known_languages, label_languages, learn_languages, train
from hashvault.llm.licenses import scan_licenses
from hashvault.llm.mixing import MIX_ORDER, mix, mixed_documents, shard_quotas, targets
from hashvault.llm.quotations import link_quotations
from hashvault.llm.repeats import remove_repeats
from hashvault.llm.rows import joined_with_counts
from hashvault.llm.token_files import WordTokenizer, read_token_files, write_token_files
from hashvault.llm.words import split_words

DOCUMENT = "doc_id long, text string, source string, id string, nodes int, band int"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def made_up(seed=1, families=12):
    """Random texts with copies, edited copies, shared passages and odd rows."""
    rng = random.Random(seed)
    words = [f"w{i}" for i in range(400)]
    text = lambda n: " ".join(rng.choice(words) for _ in range(n))
    shared, texts = text(60), []
    for _ in range(families):
        base = text(rng.randint(20, 160)).split()
        texts += [" ".join(base)] * rng.randint(1, 3)
        for _ in range(rng.randint(0, 4)):
            edited = list(base)
            for _ in range(rng.randint(1, 5)):
                edited[rng.randrange(len(edited))] = rng.choice(words)
            texts.append(" ".join(edited))
        texts.append(f"{text(rng.randint(0, 50))} {shared} {text(rng.randint(0, 50))}")
    texts += [None, "", " \n\t", "one", "One", "a b c d", "A b c\td", "x " * 500, "x " * 90, "é b " * 50, text(9000)]
    rows = [(i, t, rng.choice(["a", "b", None, "é"]), "clash", 1, 2) for i, t in enumerate(texts)]
    return [*rows, rows[0], rows[3], (5, "another text of a used id", "b", None, None, None), (None, texts[0], "a", None, None, None)]


@pytest.fixture(scope="module")
def rows():
    return made_up()


@pytest.fixture(scope="module")
def documents(spark, rows):
    return spark.createDataFrame(rows, DOCUMENT).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCUMENT)


def test_words_do_not_depend_on_their_place():
    words = split_words(pa.array(["a b", "b", None, "", "  x a b\n", "A\x0bb"]), lower=True)
    assert words.counts.tolist() == [2, 1, 0, 0, 3, 2]
    a, b, b2, _, a2, b3, a3, b4 = words.hashes.tolist()
    assert a == a2 == a3 != b == b2 == b3 == b4


def test_components_of_a_long_path(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101), (7, 7), (None, 3)], "a long, b long")
    found = {r["node"]: r["component"] for r in components(edges).collect()}
    assert found == {**dict.fromkeys(range(41), 0), 100: 100, 101: 100}


def shingle_set(text):
    words = [w.translate({c: c + 32 for c in range(65, 91)}) for w in WORD.findall(text or "")]
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_near_duplicates_equal_brute_force(rows, documents, empty):
    sets = [shingle_set(r[1]) for r in rows]
    group = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            if sets[i] and 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j]):
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    lowest = {g: min((r[0] for r, h in zip(rows, group) if h == g and r[0] is not None), default=None) for g in group}
    expected = sorted(((r[0], len(s), lowest[g]) for r, s, g in zip(rows, sets, group)), key=str)
    assert sorted(map(tuple, near_duplicates(documents).collect()), key=str) == expected
    assert near_duplicates(empty).count() == 0
    kept = one_of_each_group(documents)
    assert kept.columns == documents.columns
    with_words = [r for r in kept.collect() if WORD.search(r["text"] or "")]
    assert len(with_words) == len({g for g, s in zip(group, sets) if s})


def test_repeats_equal_brute_force(rows, documents, empty):
    words, seen = [WORD.findall(r[1] or "") for r in rows], {}
    for own in words:
        for i in range(len(own) - 34):
            seen[tuple(own[i : i + 35])] = seen.get(tuple(own[i : i + 35]), 0) + 1
    expected = []
    for row, own in zip(rows, words):
        gone = {k for i in range(len(own) - 34) if seen[tuple(own[i : i + 35])] > 1 for k in range(i, i + 35)}
        kept = " ".join(w for i, w in enumerate(own) if i not in gone)
        expected.append((row[0], len(own), len(gone), hashlib.sha256(kept.encode()).hexdigest(), kept))
    assert sorted(map(tuple, remove_repeats(documents).collect()), key=str) == sorted(expected, key=str)
    assert remove_repeats(empty).count() == 0


def test_frequent_keys_join_like_others(spark):
    rows = spark.range(3000).select(F.when(F.col("id") < 1000, 1).otherwise(F.col("id") % 900).alias("k"), "id")
    counted = rows.groupBy("k").count().where("k % 3 > 0")
    found = joined_with_counts(rows, counted, ["k"], part=0.1)
    assert found.columns == ["k", "id", "count"]
    assert sorted(found.collect()) == sorted(rows.join(counted, "k").collect())


def test_tiling_finds_reordered_passages():
    item = np.arange(1, 31, dtype=np.uint64)
    document = np.concatenate([np.arange(900, 950), item[15:], np.arange(950, 960), item[:15]]).astype(np.uint64)
    assert sorted(tile(document, item, 5)) == [(50, 15, 15), (75, 0, 15)]
    assert tile(np.full(3000, 7, np.uint64), np.full(40, 7, np.uint64), 5) == [(0, 0, 40)]
    assert tile(document[:3], item, 5) == []


def test_leaks_and_clean_documents(spark, documents, empty):
    item = [f"q{i}" for i in range(40)]
    made = [(1, " ".join(["t"] * 30 + item[20:] + ["u"] * 9 + item[:20])), (2, " ".join(item[:20])), (3, " ".join(item).upper()), (None, " ".join(item)), (0, " ".join(item)), (4, None), (5, "a Short\tone\nand more"), (6, "one short")]
    benchmark = spark.createDataFrame([(9, " ".join(item), 1), (9, " ".join(item), 1), (8, "short one", 1), (7, None, 1), (6, " ", 1)], "item_id int, text string, seed int")
    leaky = spark.createDataFrame(made, "doc_id long, text string").withColumn("item_key", F.lit(1))
    assert sorted(((r["doc_id"], r["item_id"], r["covered_words"]) for r in benchmark_leaks(leaky, benchmark).collect()), key=str) == [(0, 9, 40), (1, 9, 40), (3, 9, 40), (5, 8, 2), (None, 9, 40)]
    assert {r["doc_id"] for r in without_leaks(leaky, benchmark).collect()} == {2, 4, 6}
    assert benchmark_leaks(documents, benchmark).count() == 0
    assert without_leaks(documents, benchmark.limit(0)).count() == documents.count()
    assert benchmark_leaks(empty, benchmark).count() == 0


def test_fingerprints_of_edits(documents, rows, empty):
    ordered = [(i, t) for i, t in sorted(((r[0], r[1] or "") for r in rows if r[0] is not None and r[0] > 5), key=lambda r: r[0])]
    found = {r["doc_id"]: r for r in fingerprint_edits(documents.where("doc_id > 5")).collect()}
    for (doc_id, text), (_, after) in zip(ordered, ordered[1:] + ordered[:1]):
        part, row = len(text) // 4, found[doc_id]
        edited = text[: len(text) - part] + after[:part]
        assert (row["n_chars"], row["edited_sha256"]) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert 0 <= row["near_next"] <= 1 and 0 <= row["near_edited"] <= 1
        if text == edited:
            assert row["near_edited"] == 1 and row["fingerprint"] == row["edited_fingerprint"]
        elif len(set(text.split())) > 100:
            assert 0.5 < row["near_edited"] < 1
    assert fingerprint_edits(documents).count() == len(rows)
    assert fingerprint_edits(empty).count() == 0


@pytest.mark.parametrize("size", [0, 1, 300, 9000])
def test_id_coder_round_trip(size):
    ids = np.random.default_rng(size).integers(0, 50, size) ** 2 * 19
    section = encode(ids, 49408)
    assert (decode(section) == ids).all()
    if size:
        with pytest.raises(ValueError):
            decode(section[:-9] + bytes([section[-9] ^ 64]) + section[-8:])


def test_token_files_round_trip(spark, documents, rows, empty, tmp_path):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    odd = ["It's DON'T <|endoftext|> <|EndOfText|> H̱x İx ΣΣ. 12ab, \x1cA\x85B\xa0c 中文, ﬁn ½ x², l'a! ''s ..", "ªº, ⅷ."]
    tokenizer = WordTokenizer(path)
    whole = lambda text: [*tokenizer.tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
    ids, sizes = tokenizer.encode(odd, 1)
    assert ids.tolist() == whole(odd[0]) + whole(odd[1]) and len(sizes) == 2
    write_token_files(documents, str(tmp_path / "all"), path)
    found = sorted(read_token_files(spark, str(tmp_path / "all")).collect(), key=lambda r: r["start"])
    assert [r["doc_id"] for r in found] == sorted((r[0] for r in rows), key=lambda i: (i is not None, i))
    assert sorted(r["ids"] for r in found) == sorted(whole(r[1]) for r in rows)
    start = 0
    for r in found:
        assert (r["start"], r["n_tokens"], r["ids_crc32"]) == (start, len(r["ids"]), zlib.crc32(np.array(r["ids"], "<u4").tobytes()))
        start += r["n_tokens"]
    write_token_files(empty, str(tmp_path / "none"), path)
    assert read_token_files(spark, str(tmp_path / "none")).count() == 0


def test_mix_meets_targets(documents, rows, empty):
    assert targets([100, 100, 100], [5, 2, 1], 450, 2).tolist() == [200, pytest.approx(500 / 3), pytest.approx(250 / 3)]
    plan, draws = mix(documents)
    counts = {r["row_id"]: r["count"] for r in draws.groupBy("row_id").count().collect()}
    found = plan.collect()
    assert len(found) == len(rows)
    for target in {r["target"] for r in found}:
        own = [r for r in found if r["target"] == target]
        taken = sum(r["size"] * counts.get(r["row_id"], 0) for r in own)
        # Whole documents come as near as their sizes allow.
        assert abs(taken - target) <= max(0.02 * target, max(r["size"] for r in own) / 2)
        assert all(counts.get(r["row_id"], 0) <= 2 for r in own)
    assert sorted(plan.groupBy("target").sum("size").collect()) == sorted(mix(documents)[0].groupBy("target").sum("size").collect())
    mixed = mixed_documents(documents.where("doc_id > 5"), shard_words=2000)
    assert mixed.columns == documents.columns and mixed.count() > 0
    assert mixed_documents(empty).count() == 0


def test_shards_share_the_drawn_blocks_of_every_source():
    quotas, shards = np.array([700, 31, 0, 5]), 6
    own = [shard_quotas(quotas, shard, shards, seed=3) for shard in range(shards)]
    assert np.array_equal(sum(taken for taken, _ in own), quotas)
    assert {int(taken.sum()) for taken, _ in own} <= {736 // shards, 736 // shards + 1}
    # Every shard goes on where the one before it has ended.
    for (taken, first), (_, after) in zip(own, own[1:]):
        assert np.array_equal(first + taken, after)


def test_token_files_keep_the_order_of_the_mix(spark, documents, tmp_path):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    mixed = mixed_documents(documents.where("doc_id > 5"), with_order=True, shard_words=2000)
    mixed.write.parquet(str(tmp_path / "mixed"))
    stored = spark.read.parquet(str(tmp_path / "mixed"))
    write_token_files(stored, str(tmp_path / "tokens"), path, order=MIX_ORDER)
    found = [r["doc_id"] for r in sorted(read_token_files(spark, str(tmp_path / "tokens")).collect(), key=lambda r: r["start"])]
    drawn = sorted(stored.select(*MIX_ORDER, "doc_id").collect())
    assert found == [r["doc_id"] for r in drawn] and found != sorted(found)
    assert len({r[MIX_ORDER[0]] for r in drawn}) > 1


def test_forward_backward_equals_enumeration():
    rng = np.random.default_rng(3)
    scores, moves = rng.normal(size=(4, 2)), rng.normal(size=(2, 2))
    weights = {}
    for path in np.ndindex(2, 2, 2, 2):
        weights[path] = np.exp(sum(scores[i, label] for i, label in enumerate(path)) + sum(moves[a, b] for a, b in zip(path, path[1:])))
    exact = [[sum(w for p, w in weights.items() if p[i] == label) / sum(weights.values()) for label in (0, 1)] for i in range(4)]
    found, pairs = forward_backward(scores, moves, np.array([0, 4, 4]))
    assert np.allclose(found, exact) and pairs.sum() == pytest.approx(3)


def test_languages_of_switching_text(spark, empty):
    rng = random.Random(5)
    say = lambda ends, n: " ".join(rng.choice("bdfgklm") + rng.choice("aeiou") + rng.choice("nrst") + rng.choice(ends) for _ in range(n))
    model = train([say(["ung", "lich"], 60) for _ in range(40)] + [say(["tion", "ing"], 60) for _ in range(40)], ["de"] * 40 + ["en"] * 40)
    switch = say(["ung", "lich"], 30) + " " + say(["tion", "ing"], 20)
    made = [(1, say(["ung"], 9)), (2, say(["ing"], 9)), (3, switch), (4, None), (5, "12 %"), (6, ""), (None, say(["ing"], 9))]
    rows = spark.createDataFrame(made, "doc_id long, text string").withColumn("lang_pred", F.lit(0))
    found = {r["doc_id"]: r for r in label_languages(rows, model).collect()}
    assert {k: r["lang_pred"] for k, r in found.items()} == {1: "de", 2: "en", 3: "de", 4: "und", 5: "und", 6: "und", None: "en"}
    assert [(s["first_word"], s["words"], s["lang"]) for s in found[3]["spans"]] == [(0, 30, "de"), (30, 20, "en")]
    assert {r["doc_id"] for r in in_known_languages(rows, model).collect()} == {1, 2, 3, None}
    assert label_languages(empty, model).count() == 0


def test_evenly_mixed_languages_are_known(spark):
    rng = random.Random(6)
    say = lambda end, n: " ".join(rng.choice("bdfgklm") + rng.choice("aeiou") + rng.choice("nrst") + end for _ in range(n))
    ends = {"de": "ung", "en": "ing", "fr": "eux"}
    model = train([say(end, 60) for end in ends.values() for _ in range(40)], [lang for lang in ends for _ in range(40)])
    rows = spark.createDataFrame([(1, " ".join(say(end, 20) for end in ends.values()))], "doc_id long, text string")
    assert label_languages(rows, model).first()["score"] < 0.5
    assert in_known_languages(rows, model).count() == 1


def test_long_texts_leave_room_for_every_language(spark):
    words = {"de": "und nicht ", "en": "the thing ", "fr": "les jours ", "it": "della casa "}
    made = [(n, words[lang] * 2000, lang) for n, lang in enumerate(sorted(words) * 3)]
    model = learn_languages(spark.createDataFrame(made, "doc_id long, text string, lang string"), words=4000)
    assert model.languages == sorted(words)


def test_quotes_lead_to_their_messages(spark):
    # Made-up mails.
    mails = [
        (1, 0, "a", "Shall we meet?\nI have time on Monday."),
        (1, 1, "b", "On Friday a wrote:\n> Shall we  meet?\nYes."),
        (1, 2, "c", "> > Shall we meet?\n> Yes.\nMe too."),
        (1, 3, "a", ">> Shall we meet?\n>\n> I have time on MONDAY\n\nTuesday, then."),
        (1, 4, "d", "A new matter."), (2, 0, "a", "> Yes.\nNo source here."), (2, 1, "a", None), (None, None, None, "> x"),
    ]
    found = link_quotations(spark.createDataFrame(mails, "conv_id long, turn long, role string, text string").withColumn("lines", F.lit(1)))
    assert {(r["conv_id"], r["turn"]): (r["text"], r["parent"], r["thread"], r["depth"]) for r in found.collect()} == {
        (1, 0): ("Shall we meet?\nI have time on Monday.", None, 0, 0), (1, 1): ("Yes.", 0, 0, 1), (1, 2): ("Me too.", 1, 0, 2),
        (1, 3): ("Tuesday, then.", 0, 0, 1), (1, 4): ("A new matter.", None, 4, 0), (2, 0): ("No source here.", None, 0, 0),
        (2, 1): (None, None, 1, 0), (None, None): ("", None, None, 0),
    }
    assert link_quotations(found.select("conv_id", "turn", "role", "text").limit(0)).count() == 0


def test_deeper_quotes_lead_to_a_parent(spark):
    # Made-up mails.
    mails = [
        (1, 0, "a", "Shall we meet?"), (1, 1, "b", "> Shall we meet?\nYes."), (1, 2, "c", "Hello."), (1, 3, "d", ">> Shall we meet?\nMe too."),
        (2, 0, "a", "Is it raining?"), (2, 1, "b", "No."), (2, 2, "c", "> > Is it raining?\n> lost\nIt is."),
    ]
    found = link_quotations(spark.createDataFrame(mails, "conv_id long, turn long, role string, text string"))
    assert {(r["conv_id"], r["turn"]): (r["parent"], r["thread"], r["depth"]) for r in found.collect()} == {
        (1, 0): (None, 0, 0), (1, 1): (0, 0, 1), (1, 2): (None, 2, 0), (1, 3): (1, 0, 2), (2, 0): (None, 0, 0), (2, 1): (None, 1, 0), (2, 2): (0, 0, 1),
    }


def test_licenses_are_inherited_from_the_nearest_directory(spark):
    files = [
        ("p/LICENSE", "some words first\nReleased under the MIT license"), ("p/a.c", "int x;"), ("p/q/b.c", "# Licensed under the Apache License, Version 2.0\nx"),
        ("p/q/c.c", None), ("p/r/COPYING.txt", "This work is licensed under the GNU General Public License, version 3."), ("p/r/s/d.c", "the license of this work"),
        ("x/e.c", ""), ("p/a.c", "int x;"), (None, "x"),
    ]
    found = scan_licenses(spark.createDataFrame(files, "path string, text string").withColumn("license", F.lit("clash")))
    assert sorted(((r["path"], r["license"], r["found"]) for r in found.collect()), key=str) == sorted([
        ("p/LICENSE", "MIT", "header"), ("p/a.c", "MIT", "directory"), ("p/a.c", "MIT", "directory"), ("p/q/b.c", "Apache-2.0", "header"),
        ("p/q/c.c", "MIT", "directory"), ("p/r/COPYING.txt", "GPL-3.0-only", "header"), ("p/r/s/d.c", "GPL-3.0-only", "directory"), ("x/e.c", None, None), (None, None, None),
    ], key=str)
    assert scan_licenses(found.select("path", F.lit("x").alias("text")).limit(0)).count() == 0


def test_notices_among_other_words(spark):
    # Made-up headers.
    files = [
        ("a.js", "/*! tool v1.2 | Copyright (c) 2020 Acme. All rights reserved. | acme.test */ var x=1;"),
        ("b.sql", "-- Tool. This Source Code Form is subject to the\n-- terms of the Mozilla Public\n-- License, v. 2.0. If a copy was not distributed\nselect 1"),
        ("c.py", "# (c) Acme, released under the MIT\n# License. See the web page for more\nx = 1"), ("d.txt", "He has all the rights that were reserved for him"),
    ]
    found = scan_licenses(spark.createDataFrame(files, "path string, text string"))
    assert {r["path"]: r["license"] for r in found.collect()} == {"a.js": "Proprietary", "b.sql": "MPL-2.0", "c.py": "MIT", "d.txt": None}


def test_neighbouring_licenses_are_told_apart(spark):
    gnu = "it under the terms of the GNU {} Public License as published by\n * the Free Software Foundation; either version {} of the License, or\n * (at your option) any later version."
    bsd = "Copyright (c) 2020 Acme. All rights reserved.\nRedistribution and use in source and binary forms, with or without\nmodification, are permitted provided that"
    # Made-up headers and the licence of each.
    headers = [
        ("This work is licensed under the GNU General Public License, version 2.", "GPL-2.0-only"),
        (gnu.format("General", "2"), "GPL-2.0-or-later"),
        (gnu.format("Lesser General", "2.1"), "LGPL-2.1-or-later"),
        (gnu.format("General", "7"), None),
        ("This work is licensed under the GNU Lesser General Public License, version 3.", "LGPL-3.0-only"),
        ("licensed under the GNU General Public License, version 3 or any later version", "GPL-3.0-or-later"),
        (bsd, "BSD-2-Clause"),
        (f"{bsd}\nthe names may not be used to endorse or promote products derived from\nthis software without specific prior written permission.", "BSD-3-Clause"),
        ("Licensed under CC BY 3.0.", "CC-BY-3.0"),
        ("Licensed under CC BY-SA 4.0.", "CC-BY-SA-4.0"),
        ("Licensed under CC BY 9.0.", None),
        ("Permission is hereby granted, free of charge, to any person or organization\nobtaining a copy of the software and accompanying documentation", "BSL-1.0"),
        ("Permission is hereby granted, free of charge, to any person obtaining a copy\nof this software and associated documentation files", "MIT"),
        ("/* The Apache Software License, Version 1.1 */", "Apache-1.1"),
        ("// SPDX-License-Identifier: LGPL-2.1-only", "LGPL-2.1-only"),
        ("// SPDX-License-Identifier: Made-Up-1.0", None),
    ]
    files = [(f"f{i}.c", text) for i, (text, _) in enumerate(headers)]
    found = {r["path"]: r["license"] for r in scan_licenses(spark.createDataFrame(files, "path string, text string")).collect()}
    assert [found[path] for path, _ in files] == [name for _, name in headers]


def test_pages_by_rule_and_by_links(spark):
    link = '<a class="x" href="https://{}/p">x</a>'.format
    pages = [
        (1, "http://WWW.Example.com/en/1?x", None), (2, "https://m.example.com/en/", ""), (3, "ftp://a.net/es/#t", ""), (4, "http://a.net/fr/", ""),
        (5, "http://spam.org/x", link("a.net")), (6, "http://fan.org/", link("shop.com") + link("A.net") + '<a href="/own">'), (7, "http://shop.com/", link("good.org")),
        (8, "http://good.org/", link("a.net")), (9, None, None), (10, "no url", None), (11, "http://shop.com", None),
    ]
    found = judge_pages(spark.createDataFrame(pages, "page_id long, url string, html string").withColumn("host", F.lit("clash")))
    assert {r["page_id"]: tuple(r)[1:] for r in found.collect()} == {
        1: ("www.example.com", "/en/1", "www.example.com/en/", "allow"), 2: ("m.example.com", "/en/", "example.com/en/", "block"),
        3: ("a.net", "/es/", "net/es/", "block"), 4: ("a.net", "/fr/", "net/fr/", "block"), 5: ("spam.org", "/x", None, "block"),
        6: ("fan.org", "/", None, "block"), 7: ("shop.com", "/", "com/", "allow"), 8: ("good.org", "/", None, "allow"), 9: ("", "", None, "allow"),
        10: ("", "", None, "allow"), 11: ("shop.com", "", None, "allow"),
    }
    assert judge_pages(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0


def test_few_blocked_pages_still_spread_distrust(spark):
    link = '<a href="https://a.net/">x</a>'
    pages = [(1, "http://a.net/es/", "")] + [(n, f"http://a.net/en/{n}", "") for n in range(2, 12)] + [(12, "http://fan.org/", link), (13, "http://other.org/", "")]
    found = judge_pages(spark.createDataFrame(pages, "page_id long, url string, html string"))
    assert {r["page_id"] for r in found.collect() if r["verdict"] == "block"} == {1, 12}


def test_distrust_does_not_depend_on_the_number_of_hosts(spark):
    link = lambda *hosts: "".join(f'<a href="https://{h}/">x</a>' for h in hosts)
    verdicts = []
    for fans in (10, 3000):
        pages = [("http://a.net/es/", ""), ("http://careful.org/", link("a.net", *(f"h{i}.org" for i in range(5000))))]
        pages += [(f"http://fan{i}.org/", link("a.net", "b.org")) for i in range(fans)]
        found = judge_pages(spark.createDataFrame([(i, *p) for i, p in enumerate(pages)], "page_id long, url string, html string")).collect()
        verdicts.append({(r["host"][:3], r["verdict"]) for r in found})
    assert verdicts == [{("a.n", "block"), ("car", "allow"), ("fan", "block")}] * 2


def test_propagated_scores_equal_repeated_products(spark):
    rng = np.random.default_rng(3)
    edges = {(int(a), int(b)) for a, b in rng.integers(0, 12, (40, 2)) if a != b}
    out = {a: sum(x == a for x, _ in edges) for a, _ in edges}
    moves = np.zeros((12, 12))
    for a, b in edges:
        moves[a, b] = 1 / out[a]
    seeds, scores = np.array([1.0, 0.5] + [0] * 10), np.zeros(12)
    for _ in range(300):
        scores = 0.15 * seeds + 0.85 * scores @ moves
    links = spark.createDataFrame([(str(a), str(b), float(moves[a, b])) for a, b in edges], "source string, target string, weight double")
    found = propagate(spark.createDataFrame([("0", 1.0), ("1", 0.5)], "host string, score double"), links, tolerance=0.02).collect()
    found = {int(r["host"]): r["score"] for r in found}
    assert found.keys() == set(np.flatnonzero(scores)) and all(abs(found[h] - scores[h]) < 0.15 * scores[h] for h in found)


@pytest.mark.parametrize("width", [12, 30, 200])
def test_quotes_wrapped_anew_find_their_message(spark, width):
    # Made-up mails, quoted in full or in part by lines of another width.
    rng = random.Random(width)
    sentence = lambda: " ".join(rng.choice(["rain", "falls", "on", "every", "roof", "tonight", "again"]) + str(rng.randrange(30)) for _ in range(rng.randint(3, 9)))
    mails, parents = [], {}
    for conv in range(20):
        said = []
        for turn in range(5):
            own = [sentence() + rng.choice([".", "?", "!"]) for _ in range(3)]
            quote = ""
            if turn:
                parents[conv, turn] = rng.randrange(turn)
                kept = said[parents[conv, turn]][rng.randint(0, 2) :]
                quote = "".join(f"> {line}\n" for line in textwrap.wrap(" ".join(kept), width))
            said.append(own)
            mails.append((conv, turn, "a", quote + "\n".join(textwrap.wrap(" ".join(own), 72))))
    found = link_quotations(spark.createDataFrame(mails, "conv_id long, turn long, role string, text string")).collect()
    assert {(r["conv_id"], r["turn"]): r["parent"] for r in found if r["turn"]} == parents
