"""Token counts, tokenizer alignment and dataset manifests against brute-force versions."""

from __future__ import annotations

import os
import re
from collections import Counter, defaultdict
from hashlib import sha256
from itertools import accumulate
from pathlib import Path
from random import Random

import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from daytally.llm import alignment, manifest, token_counts
from daytally.llm.wordids import byte_letters

# Made up: nulls, empty and blank texts, special tokens written out, code points of recent Unicode
# versions, characters that a tokenizer changes, repeated rows.
TEXTS = [
    None,
    "",
    " ",
    "  two  spaces \n\n  and lines \t end  ",
    "It's 12 o'clock, don't we'll 's",
    "an<|endoftext|>end <s></s>\r\nnext",
    "new letters ࢏\U00010940 ՘x",
    "a▁b is changed",
    "naïve café ½   x y 漢字かな 🙂",
    "It's 12 o'clock, don't we'll 's",
    "the same words the same words the same",
    "nul \0 and \x1c separators \x85 here",
    "x" * 3000 + " " * 500 + "long " * 2000,
]


def _file(name: str) -> Path:
    return Path(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def vocabularies():
    return _file("byte_bpe_50k.json").read_text(encoding="utf-8"), _file("piece_bpe_32k.model").read_bytes()


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i if i % 4 else None, text, i) for i, text in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, row long").repartition(3)


def test_tokens_are_counted_as_the_library_does(docs, vocabularies):
    tokenizer = Tokenizer.from_str(vocabularies[0])
    expected = Counter(
        (i if i % 4 else None, len((t or "").encode()), len(tokenizer.encode(t or "", add_special_tokens=False).ids))
        for i, t in enumerate(TEXTS)
    )
    for held_share in (1, 20, 100_000):
        assert Counter(map(tuple, token_counts.count_tokens(docs, vocabularies[0], held_share).collect())) == expected
    assert token_counts.count_tokens(docs.limit(0), vocabularies[0]).count() == 0


def test_tokens_of_stored_documents(spark, tables, vocabularies):
    stored = spark.read.parquet(f"{tables}/documents.parquet")
    tokenizer = Tokenizer.from_str(vocabularies[0])
    rows = stored.select("doc_id", "text").collect()
    coded = tokenizer.encode_batch_fast([r["text"] or "" for r in rows], add_special_tokens=False)
    expected = {r["doc_id"]: len(c.ids) for r, c in zip(rows, coded)}
    found = token_counts.count_tokens(stored, vocabularies[0]).collect()
    assert {r["doc_id"]: r["n_tokens"] for r in found} == expected


def _groups(text: str | None, a: Tokenizer, b: SentencePieceProcessor):
    """Groups of token ids by whole texts; None without tokens."""
    if not text:
        return None
    byte_of = {letter: byte for byte, letter in byte_letters().items()}
    ids_a, ids_b = a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)
    bytes_a = [bytes(byte_of[c] for c in a.id_to_token(i)) for i in ids_a]
    pieces = [b.id_to_piece(i) for i in ids_b]
    bytes_b = [bytes.fromhex(p[3:5]) if b.is_byte(i) else p.replace("▁", " ").encode() for i, p in zip(ids_b, pieces)]
    whole = (" " + text).encode()
    if b"".join(bytes_a) != whole or b"".join(bytes_b) != whole:
        return None
    ends = [[sum(map(len, parts[: i + 1])) for i in range(len(parts))] for parts in (bytes_a, bytes_b)]
    groups, last = [], 0
    for end in sorted(set(ends[0]) & set(ends[1])):
        groups.append(tuple([i for i, e in zip(ids, at) if last < e <= end] for ids, at in zip((ids_a, ids_b), ends)))
        last = end
    return groups


def _alignment(texts: list[str | None], vocabularies) -> list[tuple]:
    a, b = Tokenizer.from_str(vocabularies[0]), SentencePieceProcessor(model_proto=vocabularies[1])
    a.encode_special_tokens = True
    found = [_groups(text, a, b) for text in texts]
    links = [[(x, y) for xs, ys in groups or [] for x in xs for y in ys] for groups in found]
    held = Counter(pair for some in links for pair in set(some))
    best = defaultdict(int)
    for (x, _), n in held.items():
        best[x] = max(best[x], n)
    out = []
    for groups, some in zip(found, links):
        told = ";".join(",".join(map(str, xs)) + "|" + ",".join(map(str, ys)) for xs, ys in groups or [])
        numbers = [sum(len(g[side]) for g in groups or []) for side in (0, 1)]
        counts = [held[pair] for pair in some]
        most = sum(held[pair] == best[pair[0]] for pair in some)
        out.append((*numbers, len(groups or []), len(some), most, sum(counts), sha256(told.encode()).hexdigest() if groups else ""))
    return out


@pytest.mark.parametrize("fan_in", [2, 1024])
def test_alignment_of_two_tokenizers(docs, vocabularies, fan_in):
    texts = [t if t is None or len(t) < 5000 else t[:4000] for t in TEXTS]
    short = docs.withColumn("text", F.when(F.length("text") < 5000, F.col("text")).otherwise(F.substring("text", 1, 4000)))
    expected = Counter((i if i % 4 else None, *row) for i, row in enumerate(_alignment(texts, vocabularies)))
    assert Counter(map(tuple, alignment.align_tokenizers(short, *vocabularies, fan_in, together=30).collect())) == expected


def test_alignment_of_stored_documents(spark, tables, vocabularies):
    stored = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text").filter("length(text) < 3000")
    rows = stored.collect()
    expected = dict(zip([r["doc_id"] for r in rows], _alignment([r["text"] for r in rows], vocabularies)))
    found = {r[0]: tuple(r[1:]) for r in alignment.align_tokenizers(stored, *vocabularies).collect()}
    assert found == expected
    assert alignment.align_tokenizers(stored.limit(0), *vocabularies).count() == 0


def test_words_begin_at_spaces_that_follow_no_white_space():
    random = Random(5)
    texts = ["", *(" " + "".join(random.choices("  \n\t\x1c\x85\u2003\u3000abé漢", k=random.randrange(12))) for _ in range(3000)), ""]
    expected = [re.split(r"(?<=\S)(?= +[^ ])", text) if text else [] for text in texts]
    words, until = alignment.split_words(texts)
    assert words.to_pylist() == [word for some in expected for word in some]
    assert until.tolist() == list(accumulate(map(len, expected)))
    assert alignment.split_words(texts, apart=False)[0].to_pylist() == texts[1:-1]
    assert [len(some) for some in alignment.split_words([""])] == [0, 1]


def test_new_words_are_encoded_together(vocabularies):
    aligner = alignment.Aligner(*vocabularies)
    encode, lines = aligner.a.encode_batch_fast, []

    class Watched:
        def encode_batch_fast(self, texts, **options):
            lines.extend(texts)
            return encode(texts, **options)

    aligner.a = Watched()
    # Made up: one word is changed by a tokenizer, some end in white space.
    texts = [" ".join(f"word{i}x{k}" for i in range(500)) for k in range(4)] + ["odd a▁b word1x1", "line \n", "line \n \n next"]
    found = list(aligner.align(texts))
    assert len(lines) < 200
    alone = [next(alignment.Aligner(*vocabularies).align([text])) for text in texts[-3:]]
    assert found[-3:] == alone and found[-3] is None
    assert [one[:3] for one in found[:4]] == [tuple(map(len, _sides(text, vocabularies))) for text in texts[:4]]


def _sides(text: str, vocabularies) -> tuple[list, list, list]:
    """Tokens of both tokenizers in a text, and its groups."""
    groups = _groups(text, Tokenizer.from_str(vocabularies[0]), SentencePieceProcessor(model_proto=vocabularies[1]))
    return [x for xs, _ in groups for x in xs], [y for _, ys in groups for y in ys], groups


def _tree(nodes: list[str]) -> tuple[str, list[list[str]]]:
    """Root of a tree over digests, and the siblings of each leaf from its level upwards."""
    paths, under = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        pairs = [(nodes[i : i + 2], under[i : i + 2]) for i in range(0, len(nodes), 2)]
        for digests, leaves in pairs:
            if len(digests) == 2:
                for side in (0, 1):
                    for leaf in leaves[side]:
                        paths[leaf].append((1 - side, digests[1 - side]))
            else:
                for leaf in leaves[0]:
                    paths[leaf].append(None)
        nodes, under = [manifest.digest(*d) for d, _ in pairs], [sum(u, []) for _, u in pairs]
    return nodes[0], paths


@pytest.mark.parametrize("levels", [1, 2, 10])
def test_manifest(spark, levels):
    groups = [None, "", "b", "é", "a", "only"]
    rows = [(i, groups[i % 5] if i != 33 else "only", i * 3 if i % 6 else None) for i in range(60)]
    stored = spark.createDataFrame(rows, "id long, grp string, n long").repartition(4)
    leaf = manifest.row_digest(F.col("id"), F.col("grp"), F.col("n"))
    received = manifest.row_digest(F.col("id"), F.col("grp"), F.col("n") + (F.col("id") % 7 == 0).cast("int"))

    def written(*values):
        told = ["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values]
        return manifest.digest(*told)

    by_group = defaultdict(list)
    for row in rows:
        by_group[row[1]].append(row)
    order = sorted(by_group, key=lambda g: (g is not None, (g or "").encode()))
    trees = {g: _tree([written(*row) for row in by_group[g]]) for g in order}
    root, tops = _tree([trees[g][0] for g in order])
    expected = {}
    for g, top in zip(order, tops):
        for (i, _, n), path in zip(by_group[g], trees[g][1]):
            folded = written(i, g, None if n is None else n + (i % 7 == 0))
            for step in path + top:
                folded = manifest.digest(folded) if step is None else manifest.digest(*([step[1], folded] if step[0] == 0 else [folded, step[1]]))
            proof = manifest.digest(*(step[1] for step in path + top if step))
            expected[i] = (written(i, g, n), trees[g][0], root, proof, folded, folded == root)
    found = manifest.build_manifest(stored, "id", "grp", leaf, received, levels).collect()
    assert {r[0]: tuple(r[1:]) for r in found} == expected
    assert 0 < sum(r["verified"] for r in found) < len(found)


def test_manifest_of_odd_tables(spark):
    schema = "id long, grp string, leaf string"
    build = lambda df: manifest.build_manifest(df, "id", "grp", F.sha2("leaf", 256), F.sha2("leaf", 256))
    leaf = manifest.digest("x")
    assert build(spark.createDataFrame([], schema)).count() == 0
    alone = build(spark.createDataFrame([(None, None, "x")], schema)).first()
    assert (alone["id"], alone["subroot"], alone["root"], alone["folded_root"]) == (None, leaf, leaf, leaf)
    repeated = build(spark.createDataFrame([(1, "a", "x")] * 5, schema)).collect()
    assert len(repeated) == 5 and all(r["verified"] for r in repeated)
