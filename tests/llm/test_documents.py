"""Operators on whole documents, against brute-force versions on small made-up tables."""

from __future__ import annotations

import os
import re
from collections import defaultdict
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from daytally.llm import exact_dedup, line_dedup, minhash, simhash, suffix_dedup
from daytally.llm.components import connected_components

SPACE = re.compile(r"[\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, _at string"  # _at: a further column that operators must not mind
PROSE = " ".join(f"word{i * 7919 % 1000}" for i in range(400))

# Made up: nulls, empty and blank texts, repeated rows, near copies, characters of several bytes.
TEXTS = [
    None,
    "",
    " \n\t",
    "one short line",
    PROSE,
    PROSE,
    PROSE.replace("word7 ", "other "),
    "Shared line here\nown words é\nSHARED LINE HERE \n\nend",
    "  shared line here\nlast",
    "é" * 300 + PROSE[:500],
    "x" + "ab" * 400,
    PROSE[200:900] + "\n" + PROSE[200:900],
]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i * 3, text, "x") for i, text in enumerate(TEXTS)], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def test_lines_are_dropped_after_their_first_document(docs, nothing):
    key = lambda line: re.sub("[A-Z]", lambda c: c[0].lower(), line.strip(" \t\n\x0b\f\r"))
    found = defaultdict(set)
    for i, text in enumerate(TEXTS):
        for line in (text or "").split("\n"):
            found[key(line)].add(i * 3)
    expected = {}
    for i, text in enumerate(TEXTS):
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(key(x)) < 10 or min(found[key(x)]) == i * 3]
        expected[i * 3] = ("\n".join(kept), len(lines), len(lines) - len(kept), "x")
    rows = line_dedup.drop_shared_lines(docs).collect()
    assert {r["doc_id"]: (r["text"], r["n_lines"], r["n_dropped"], r["_at"]) for r in rows} == expected
    assert line_dedup.drop_shared_lines(nothing).count() == 0


def test_lines_in_several_documents_can_be_allowed(spark):
    docs = spark.createDataFrame([(i, "a line in all\n" + "a line in two" * (i < 2)) for i in range(3)], "doc_id long, text string")
    kept = line_dedup.drop_shared_lines(docs, max_documents=2)
    assert {r["doc_id"]: r["n_dropped"] for r in kept.collect()} == {0: 0, 1: 1, 2: 1}


@pytest.mark.parametrize("digest", [exact_dedup.sha256, lambda text: F.substring(text, 1, 2).cast("binary")])
def test_exact_copies_even_if_digests_collide(spark, scratch, docs, digest):
    more = spark.createDataFrame([(100, "one  short line ", "x"), (None, PROSE, "x"), (3, "", "x")], SCHEMA)
    docs.union(more).coalesce(2).write.parquet(f"{scratch}/docs")
    groups = defaultdict(list)
    rows = [(i * 3, text) for i, text in enumerate(TEXTS)] + [(100, "one  short line "), (None, PROSE), (3, "")]
    for doc_id, text in rows:
        groups[SPACE.sub("", text or "")].append((-len(text or ""), doc_id is None, doc_id or 0, doc_id))
    expected = sorted(str((x[3], min(g)[3], len(g))) for g in groups.values() for x in g)
    got = exact_dedup.copy_groups(spark, f"{scratch}/docs", digest).collect()
    assert sorted(str((r["doc_id"], r["keep_id"], r["group_size"])) for r in got) == expected
    assert sum(r["kept"] for r in got) == len(groups)


def test_digest_state_takes_later_files(spark, scratch, docs):
    docs.coalesce(1).write.parquet(f"{scratch}/docs")
    first = exact_dedup.record_digests(spark, f"{scratch}/docs", f"{scratch}/state").agg(F.sum("n_docs")).first()[0]
    known = set(Path(scratch, "docs").glob("*.parquet"))
    docs.coalesce(1).write.mode("append").parquet(f"{scratch}/docs")
    for later in set(Path(scratch, "docs").glob("*.parquet")) - known:
        os.utime(later, (1e9, 1e9))  # as if copied with its time kept
    both = exact_dedup.record_digests(spark, f"{scratch}/docs", f"{scratch}/state").agg(F.sum("n_docs")).first()[0]
    assert (first, both) == (len(TEXTS), 2 * len(TEXTS))


def test_close_fingerprints_link_like_all_pairs(spark):
    dice = np.random.default_rng(1)
    centres = dice.integers(-(2**63), 2**63 - 1, 30)
    values = {int(c) for c in centres}
    for c in centres:
        for _ in range(20):
            flipped = int(c)
            for bit in dice.integers(0, 63, dice.integers(1, 6)):
                flipped ^= 1 << int(bit)
            values.add(flipped)
    values = sorted(values)
    group = {v: v for v in values}
    for _ in range(12):
        for a in values:
            group[a] = min(group[b] for b in values if ((a ^ b) & (2**64 - 1)).bit_count() <= 3)
    links = simhash.close_links(spark.createDataFrame([(v,) for v in values], "simhash long"))
    got = {r["node"]: r["component"] for r in connected_components(links).collect()}
    assert {v: got.get(v, v) for v in values} == group


def test_near_duplicates_group_copies_and_blank_texts(docs, nothing):
    rows = {r["doc_id"]: r for r in simhash.near_duplicates(docs).collect()}
    assert {i: rows[i]["component_id"] for i in (0, 3, 6, 12, 15, 18)} == {0: 0, 3: 0, 6: 0, 12: 12, 15: 12, 18: 12}
    assert rows[0]["simhash"] == 0
    assert simhash.near_duplicates(nothing).count() == 0


def test_fingerprints_estimate_shared_shingles(docs, nothing):
    texts = [text or "" for text in reversed(TEXTS)]

    def shingles(text):
        words = [w for w in SPACE.split(text) if w]
        return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))}

    rows = {r["doc_id"]: r for r in minhash.edited_likeness(docs).collect()}
    for i, text in enumerate(texts):
        following, cut = texts[(i + 1) % len(texts)], len(text) // 3
        edited = text[: len(text) - cut] + following[:cut]
        row = rows[(len(texts) - 1 - i) * 3]
        assert row["edited"] == edited
        for other, likeness in ((edited, row["near_edited"]), (following, row["near_next"])):
            a, b = shingles(text), shingles(other)
            assert abs(likeness - len(a & b) / len(a | b)) < 0.12
    assert rows[12]["fingerprint"] == rows[15]["fingerprint"]
    assert minhash.edited_likeness(nothing).count() == 0


def test_neighbours_of_very_large_ids(spark, monkeypatch):
    monkeypatch.setattr(minhash, "_TOGETHER", 5)
    ids = [2**62 + i for i in range(20)] + [-(2**63), 0, None]
    docs = spark.createDataFrame([(i, f"{i} " * 9) for i in ids], "doc_id long, text string").repartition(3)
    order = sorted(ids, key=lambda i: (i is None, -(i or 0)))
    rows = {r["doc_id"]: r["edited"] for r in minhash.edited_likeness(docs).collect()}
    for i, following in zip(order, order[1:] + order[:1]):
        text = f"{i} " * 9
        cut = len(text) // 3
        assert rows[i] == text[: len(text) - cut] + (f"{following} " * 9)[:cut]


@pytest.mark.parametrize("together", [5000, 4])
def test_repeated_passages_are_cut_like_brute_force(docs, nothing, monkeypatch, together):
    monkeypatch.setattr(suffix_dedup, "SORTED_TOGETHER", together)
    seen, expected = set(), {}
    for i, text in enumerate(TEXTS):
        raw = (text or "").encode()
        gone = np.zeros(len(raw), bool)
        for at in range(len(raw) - 99):
            if raw[at : at + 100] in seen:
                gone[at : at + 100] = True
            seen.add(raw[at : at + 100])
        kept = bytes(np.frombuffer(raw, np.uint8)[~gone])
        expected[i * 3] = (len(raw), int(gone.sum()), int((np.diff(gone.astype(int), prepend=0) == 1).sum()), kept)
    rows = suffix_dedup.drop_repeated_passages(docs).collect()
    assert {r["doc_id"]: (r["n_bytes"], r["n_removed"], r["n_spans"], bytes(r["kept"])) for r in rows} == expected
    assert suffix_dedup.drop_repeated_passages(nothing).count() == 0
