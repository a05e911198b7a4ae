"""Line quality, conversation repair and hard negatives against plain Python versions."""

import hashlib
import itertools
import math
import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from hashvault.llm import negatives, quality
from hashvault.llm.negatives import hard_negatives
from hashvault.llm.quality import judge_quality, learn_quality, train
from hashvault.llm.repair import cheapest_edits, repair_conversations, repair_reports

WORD = re.compile(r"[^\x20\x09-\x0D]+")

# Made-up prose and boilerplate lines.
PROSE = ["The river rose again in the night and took the lower bridge with it.", "Nobody in the village had seen such rain before, or so they said."]
MENU = ["HOME | SHOP | *** SALE *** | LOGIN", "### >> CLICK HERE << ### $$$", "A | B | C | D | E | F | G"]


def texts():
    rng = random.Random(4)
    line = lambda kind: " ".join(rng.sample(rng.choice(kind).split(), 6))
    good = ["\n".join(line(PROSE) for _ in range(12)) for _ in range(30)]
    bad = ["\n".join([line(PROSE), *(line(MENU) for _ in range(12))]) for _ in range(30)]
    return good, bad


def counts(text):
    words = WORD.findall(text or "")
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    repeated = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
    lines = [x for x in (text or "").split("\n") if WORD.search(x)]
    symbols = sum(c in "#*$%&|<>" for c in text or "")
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(repeated)


def test_quality_counts_and_verdicts(spark):
    good, bad = texts()
    odd = [None, "", " \n\r\n ", "é" * 70, "a b c " * 40, "one\n one\none\n\none \x0b two", "x\n" * 60, "# ü & |\n# ü & |", " ".join(f"w{i}" for i in range(60_000))]
    rows = [(i, t, "clash", 1.0) for i, t in enumerate([*good, *bad, *odd, good[0]])]
    table = spark.createDataFrame([*rows, (None, good[1], None, None), rows[3]], "doc_id long, text string, kept string, n_words double").repartition(3)
    labels = spark.createDataFrame([(i, int(i < 30)) for i in range(60)] + [(None, 1), (5, None)], "doc_id long, quality int")
    found = judge_quality(table, learn_quality(table, labels)).collect()
    assert len(found) == len(rows) + 2
    by_id = {r["doc_id"]: r for r in found}
    for i, text, *_ in rows:
        r, expected = by_id[i], counts(text) if i != 68 else (60_000, len(text.replace(" ", "")), 0, 0, 0)
        assert (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"]) == expected, text
        assert r["base_failed"] == (expected[0] < 50 or 100 * expected[4] > 50 * expected[0])
    assert all(by_id[i]["content_share"] == 1 for i in range(30))
    assert all(by_id[i]["content_share"] < 0.5 and not by_id[i]["kept"] for i in range(30, 60))


def test_most_likely_labels_of_all_lines():
    rng = np.random.default_rng(1)
    model = quality.Model(rng.normal(size=(quality._FIRST[-1], 2)), rng.normal(size=(2, 2)) * 2)
    lines = quality.read_lines(pa.array(["\n".join(t.split("\n")[:n]) for n, t in enumerate(texts()[1][:9])]))
    scores, labels = model.weights[lines.features].sum(axis=1), model.label(lines)
    for a, b in itertools.pairwise(lines.first):
        value = lambda way: sum(scores[a + i, k] for i, k in enumerate(way)) + sum(model.moves[p] for p in itertools.pairwise(way))
        assert tuple(labels[a:b]) == max(itertools.product((0, 1), repeat=b - a), key=value)


def test_quality_without_labels_or_documents(spark):
    documents = spark.createDataFrame([(1, "word " * 3 + " ".join(map(str, range(60))))], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    assert judge_quality(documents, learn_quality(documents, labels)).first()["kept"]
    assert judge_quality(documents.limit(0), train([], [])).count() == 0


def test_quality_of_documents_not_learned_from(spark, data_dir):
    documents, labels = (spark.read.parquet(os.path.join(data_dir, "sf0.01", f"{name}.parquet")) for name in ("documents", "labels"))
    model = learn_quality(documents, labels.where("doc_id % 2 = 0"))
    judged = judge_quality(documents, model).where("NOT base_failed").join(labels.where("doc_id % 2 = 1"), "doc_id")
    right = judged.agg(F.avg((F.col("kept") == (F.col("quality") == 1)).cast("int"))).first()[0]
    assert right > 0.95


def plain_edits(symbols):
    """Cost and least letters from every row and state on, by trying all edits."""
    best = {0: (0, ""), 1: (4, "II"), 2: (2, "I"), 3: (0, "")}
    for symbol in reversed(symbols):
        goals = {0: 2, 1: 2, 2: 3, 3: 2}
        here = {}
        for state, goal in goals.items():
            extra = int(symbol.isupper())
            ways = [(3 + best[state][0], "D" + best[state][1])]
            if symbol != "-":
                ways.append((2 + extra + best[goal][0], "R" + best[goal][1]))
                if symbol.lower() == "ua"[goal - 2]:
                    ways.append((extra + best[goal][0], "K" + best[goal][1]))
                if symbol.lower() == "s" and state == 0:
                    ways.append((extra + best[1][0], "K" + best[1][1]))
            here[state] = min(ways)
        for _ in range(3):
            here = {s: min(here[s], (2 + here[g][0], "I" + here[g][1])) for s, g in goals.items()}
        best = here
    return best[0]


def test_cheapest_edits_equal_trying_all():
    for size in range(5):
        for symbols in itertools.product("suaUAo-", repeat=size):
            assert cheapest_edits("".join(symbols)) == plain_edits(symbols)
    rng = random.Random(2)
    for _ in range(200):
        symbols = "".join(rng.choice("suaSUAo-") * rng.choice([1, 1, 2, 7, 40]) for _ in range(rng.randint(1, 12)))
        assert cheapest_edits(symbols) == plain_edits(symbols)
    assert cheapest_edits("u" * 100_000)[0] == 100_000


def plain_report(rows):
    """The report on one conversation of (turn, role, text) rows in order."""
    seen, symbols, faults, blank_chars = set(), "", [], " \t\n\x0b\x0c\r"
    for _, role, text in rows:
        end, initial = (text or "").rstrip(blank_chars)[-1:], (role or " ")[:1]
        fault = "blank" if not end else "duplicate" if (role, text) in seen else "truncated" if end not in ".!?" else None
        seen.add((role, text))
        faults.append(fault)
        symbol = initial if initial and initial in "sua" else "o"
        symbols += "-" if fault in ("blank", "duplicate") else symbol.upper() if fault else symbol
    cost, audit = plain_edits(symbols)
    out, left, expect = [], iter(rows), None
    for edit in audit:
        _, role, text = next(left) if edit != "I" else (None, None, "")
        if edit == "D":
            continue
        if edit == "K" and role[0] == "s":
            expect = "user"
        else:
            expect = expect or "user"
            role = role if edit == "K" else expect
            expect = "assistant" if expect == "user" else "user"
        out.append(f"{role}:{text}")
    turns = [t for t, *_ in rows if t is not None]
    gaps = max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0
    initials = [(r or " ")[0] for _, r, _ in rows]
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in itertools.pairwise(initials))
    number = [faults.count(name) for name in ("blank", "duplicate", "truncated")]
    return gaps, *number, illegal, cost, audit, hashlib.sha256("\n".join(out).encode()).hexdigest()


def test_repaired_conversations(spark):
    rng = random.Random(3)
    # Made-up chat turns.
    said = ["Hi.", "Hello!", "And then", "Why?  \n", "", " \t", None, "é.", "Fine.", "No", "Yes.", *(f"Turn {i}." for i in range(20))]
    conversations = {
        c: [(t if t or c % 3 else None, rng.choice(["user", "assistant", "user", "assistant", "system", "tool", "", None]), rng.choice(said)) for t in range(0, rng.randint(1, 9) * 2, rng.choice([1, 2]))]
        for c in range(60)
    }
    conversations[60] = [(t, "user" if t % 3 else "assistant", f"Long {t}." * 30) for t in range(30_000)]
    rows = [(c, *row, "clash", 0) for c, turns in conversations.items() for row in turns]
    rng.shuffle(rows)
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, edit string, step int").repartition(5)
    edits = repair_conversations(table)
    found = {r["conv_id"]: tuple(r)[1:] for r in repair_reports(edits).collect()}
    assert found == {c: plain_report(turns) for c, turns in conversations.items()}
    kept = edits.where("edit <> 'D' AND conv_id < 60").orderBy("conv_id", "step").groupBy("conv_id").agg(F.collect_list(F.substring("role", 1, 1)).alias("roles"))
    assert all(re.fullmatch("s?(ua)+", "".join(r["roles"])) for r in kept.collect())
    assert repair_reports(repair_conversations(table.limit(0))).count() == 0


def plain_negatives(rows, anchors):
    """Every list by scoring all pairs."""
    usable = {}
    for i, vector, label, *_ in rows:
        if i is not None and label is not None and vector is not None and all(x is not None and math.isfinite(x) for x in vector):
            row = (label, [math.floor(256 * x) for x in vector])
            usable[i] = min(usable.get(i, row), row)
    score = lambda a, b: sum(x * y for x, y in zip(usable[a][1], usable[b][1]))
    out = set()
    for a in filter(anchors, usable):
        ranked = sorted((-score(a, b), b) for b in usable if b != a)
        for positive, p in [x for x in ranked if usable[x[1]][0] == usable[a][0]][:5]:
            fits = [x for x in ranked if usable[x[1]][0] != usable[a][0] and 30 * -positive <= 100 * -x[0] <= 90 * -positive]
            out |= {(a, p, rank, n, -positive, -s) for rank, (s, n) in enumerate(fits[:10], 1)}
    return out


@pytest.mark.parametrize("tile", [500, 1_000_000])
def test_hard_negatives_equal_scoring_all_pairs(spark, monkeypatch, tile):
    monkeypatch.setattr(negatives, "TILE_VALUES", tile)
    monkeypatch.setattr(negatives, "PART_ANCHORS", 40)
    rng = np.random.default_rng(6)
    centres = rng.normal(size=(4, 6))
    rows = [(i, (centres[i % 4] + rng.normal(size=6) * 0.8).round(1).tolist(), int(rng.integers(3)), "clash") for i in range(700)]
    rows += [(700 + i, rows[0][1], i % 2, None) for i in range(150)]
    rows += [(900, None, 1, ""), (901, [1.0, None, 0.0], 1, ""), (902, [float("nan")] * 6, 1, ""), (903, [float("inf")] * 6, 1, "")]
    rows += [(904, [1.0] * 6, None, ""), (None, [1.0] * 6, 1, ""), (910, [], 1, ""), (920, [2.0], 1, ""), (930, [-9.0] * 8, 2, ""), rows[10], (20, rows[3][1], 0, "")]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int, score string").repartition(4)
    rows = [(i, None if v is None else [None if x is None else float(np.float32(x)) for x in v], label) for i, v, label, _ in rows]
    found = hard_negatives(table, F.col("vec_id") % 10 == 0).collect()
    assert len(found) == len(set(found))
    assert set(map(tuple, found)) == plain_negatives(rows, lambda i: i % 10 == 0)
    assert hard_negatives(table.limit(0), F.col("vec_id") % 10 == 0).count() == 0
    assert hard_negatives(table, F.col("vec_id") == -1).count() == 0
