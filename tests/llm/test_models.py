"""Packing, mixing, page extraction and the two trained models, on small tables."""

from __future__ import annotations

import os
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from daytally.llm import gru, html, lm_scoring, mixing, packing, quality, wordids
from daytally.llm.wordids import WordIds

SCHEMA = "doc_id long, text string, source string"


@pytest.fixture(scope="module")
def vocabulary():
    return Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json").read_text(encoding="utf-8")


def test_word_ids_are_those_of_the_tokenizer(vocabulary):
    # Made-up odd texts: contractions, digits, marks outside Latin, special tokens, control characters.
    texts = ["It's 5²x½ fooª_bar__ ŉ µ ß", "naïve “quoted” — dash…", "<|endoftext|> a<|endoftext|>b", "ΣΑΣ", "áb"]
    texts += ["\x1cfoo\x85bar\xa0baz\x00", "日本語 テスト 123", "", "  ", "we'll they'dx 'sea ''s\n\n" * 50]
    tokenizer = Tokenizer.from_str(vocabulary)
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [np.frombuffer(ids, "<u4").tolist() for ids in WordIds(vocabulary).ids(texts)] == expected


def test_parts_in_use_are_not_encoded_again(vocabulary, monkeypatch):
    monkeypatch.setattr(wordids, "REMEMBERED_PARTS", 3)
    parts, asked = WordIds(vocabulary).parts, []
    model = parts.model

    class Model:
        def encode_batch_fast(self, texts, **options):
            asked.extend(texts)
            return model.encode_batch_fast(texts, **options)

    parts.model = Model()
    first = parts.words("one\ntwo\nthree\nfour")
    assert parts.words("two,\nfour\nfive")[1] == first[3]
    assert parts.words("one") == first[:1]
    assert asked == ["one two three four", ", five", "one"]


def test_packed_pieces_restore_the_documents(spark, vocabulary):
    texts = {i: "word, and another " * (i * i % 37) for i in range(60)} | {60: None}
    docs = spark.createDataFrame([(i, text, "s") for i, text in texts.items()], SCHEMA)
    rows = packing.pack_documents(docs, vocabulary, end_id=2, capacity=64).collect()
    tokenizer, ids, places = Tokenizer.from_str(vocabulary), {}, {}
    for r in sorted(rows, key=lambda r: (r["doc_id"], r["start"])):
        assert r["start"] == len(ids.setdefault(r["doc_id"], []))
        ids[r["doc_id"]] += np.frombuffer(r["ids"], "<u4").tolist()
        places.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    assert ids == {i: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2] for i, text in texts.items()}
    for pieces in places.values():
        offsets, lengths = zip(*sorted(pieces))
        assert list(offsets) == [sum(lengths[:i]) for i in range(len(lengths))]
        assert sum(lengths) <= 64
    assert packing.pack_documents(docs.limit(0), vocabulary, end_id=2).count() == 0


def test_packing_fills_sequences():
    dice = np.random.default_rng(0)
    lengths, counts = np.unique(dice.integers(1, 513, 20_000), return_counts=True)
    histogram = dict(zip(lengths.tolist(), counts.tolist()))
    slots = packing.packing_slots(histogram, 512)
    sequences = max(s.sequence + (s.end - s.first) // s.together for s in slots)
    assert (lengths * counts).sum() > 0.98 * 512 * sequences


@pytest.mark.parametrize("others", [0, 2])
def test_pieces_of_one_length_share_sequences(others):
    # All pieces, or a third of them, have the same length, and no shorter ones fill the gaps.
    histogram = {100: 1001} | {length: others for length in range(101, 1102) if others}
    slots = packing.packing_slots(histogram, 4096)
    sequences = max(s.sequence + -(-(s.end - s.first) // s.together) for s in slots)
    assert sum(s.end - s.first for s in slots) == sum(histogram.values())
    assert sequences <= sum(length * n for length, n in histogram.items()) / 4096 * 1.03 + 1


def test_mixing_reaches_target_weights(spark):
    docs = spark.range(30_000).select(
        F.col("id").alias("doc_id"), F.lit("t").alias("text"), F.when(F.col("id") % 10 > 0, "big").alias("source")
    )
    counts = {r["source"]: r["count"] for r in mixing.mix_sources(docs, {"big": 1.0}).groupBy("source").count().collect()}
    assert set(counts) == {"big"} and abs(counts["big"] / 30_000 - 1) < 0.03
    named = docs.fillna("small", "source")
    mixed = mixing.mix_sources(named, {"big": 1, "small": 1}).cache()
    counts = {r["source"]: r["count"] for r in mixed.groupBy("source").count().collect()}
    assert all(abs(counts[s] / 15_000 - 1) < 0.05 for s in ("big", "small"))
    zero = 1 - mixed.filter("source = 'small'").select("doc_id").distinct().count() / 3000
    assert abs(zero - np.exp(-5)) < 0.01  # as a Poisson number with mean 5
    assert mixing.mix_sources(named.limit(0)).count() == 0
    unnamed = docs.select(F.lit(None).cast("long").alias("doc_id"), F.col("doc_id").cast("string").alias("text"), F.lit("s").alias("source"))
    assert abs(mixing.mix_sources(unnamed).count() / 30_000 - 1) < 0.03


def test_pages_lose_menus_and_what_their_site_repeats(spark):
    # Made-up site whose menu and notice have no telling names, and pages with odd markup.
    page = "<body><div><i>Home</i> About</div><div><p>Text {0} &amp; more<br>here</p></div><div>Call us now</div>"
    rows = [(i, "http://site.example/a", page.format(i)) for i in range(12)]
    rows += [(20, "http://other.example/", "<nav>menu</nav><article class=x><h1>A</h1><p>b <b>c</b>d<div class='ad'>buy</div><script>x</script> e</article>f")]
    rows += [(21, None, None), (22, "", "<p"), (23, "x", "plain < text")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    texts = {r["page_id"]: r["text"] for r in html.extract_main_text(pages).collect()}
    assert [texts[i] for i in range(12)] == [f"Text {i} & more here" for i in range(12)]
    assert [texts[i] for i in (20, 21, 22, 23)] == ["A b cd e", "", "<p", "plain < text"]
    assert html.extract_main_text(pages.limit(0)).count() == 0


@pytest.mark.parametrize(
    ("page", "text"),
    [
        # Made-up pages: parts to leave out, with end tags of inline elements or without optional ones.
        ('<article><a class="share">x</a><p>Body</p></article>', "Body"),
        ('<p>One <span class="ad">x <span>y</span> z</span> two</p>', "One two"),
        ('<p><a class="share"><div>x</div></a>Body</p>', "Body"),
        ('<div><a class="share">x<a href="/">Link</a> on</div>', "Link on"),
        ("<html><head><title>x</title><body><p>Body</p></html>", "Body"),
        ("<head><title>x</title><b>Body</b> on", "Body on"),
        ("<head><title>x</title>\nBody", "Body"),
        ('<p class="ad">x<p>Body', "Body"),
        ('<p class="ad">x<ul><li class="share">x<li>One<ul><li>Two</ul></ul>', "One Two"),
        ('<dl><dt class="ad">x<dd>One</dl><table><tr><td class="ad">x<td>Two<tr class="ad"><td>x<tr><td>Three</table>', "One Two Three"),
        # Names that only resemble those of such parts, and pictures within a line.
        ('<div class="share-story"><p>Whole article</p></div>', "Whole article"),
        ('<article><p>As <a class="related">the study</a> says.</article>', "As the study says."),
        ("<p>a word<img>, next</p>", "a word, next"),
        ('<div class="widget"><article>Body</article></div><ul class="comment-list"><li>x</ul>', "Body"),
        ("<form><p>Body text</p></form><p>on", "Body text on"),
    ],
)
def test_text_after_a_part_left_out_stays(page, text):
    assert html.read_page(page).text == text


def test_pages_stay_in_place_while_templates_are_few(spark):
    pages = spark.createDataFrame([(1, "http://a.example/", "<p>text")], "page_id long, url string, html string")
    plan = html.extract_main_text(pages)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


def test_menus_with_changing_links_are_found_by_their_elements(spark):
    # Made-up site without telling names; some of its pages hold copies of one article with a list.
    page = '<div class=x><ul><li><a>Link {0}</a><li>{0} on</ul></div><div class=y><p>{1}</p><ul><li>List of {1}</ul></div><div class=z>Tip {0}</div>'
    own, copied = "article number {0} with words of its own", "an article of which there are copies"
    rows = [(i, "http://a.example/", page.format(i, own.format(i))) for i in range(5)]
    rows += [(i, "http://a.example/", page.format(i, copied)) for i in range(5, 40)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    texts = {r["page_id"]: r["text"] for r in html.extract_main_text(pages, min_pages=6).collect()}
    assert texts[3] == f"{own} List of {own}".format(3)
    assert {texts[i] for i in range(5, 40)} == {f"{copied} List of {copied}"}


def test_quality_is_learned_from_labels(spark, tables):
    docs, labels = (spark.read.parquet(f"{tables}/{name}.parquet") for name in ("documents", "labels"))
    labels = labels.select("doc_id", F.col("quality").alias("label"))
    labelled = docs.join(labels, "doc_id")
    net = quality.fit_on(quality.sample_labelled(docs, labels.filter("doc_id % 4 > 0")))
    scored = quality.score_quality(labelled.filter("doc_id % 4 = 0"), net).collect()
    assert np.mean([(r["score"] >= 0.3) == r["label"] for r in scored]) > 0.85
    assert all(r["score"] >= 0.3 for r in scored if r["label"])
    odd = spark.createDataFrame([(1, None, "s"), (2, "", "s"), (3, "é" * 600_000, "s")], SCHEMA)
    assert all(0 <= r["score"] <= 1 for r in quality.score_quality(odd, net).collect())


def test_labelled_sample(spark):
    docs = spark.createDataFrame([(i // 2, f"text {i}", "s") for i in range(200)] + [(None, "x", "s"), (500, None, "s")], SCHEMA)
    labels = spark.createDataFrame([(i, i % 2) for i in range(90)] + [(None, 1), (95, None), (500, 1)], "doc_id long, label int")
    rows = quality.sample_labelled(docs, labels, rows=30).collect()
    assert len({r["doc_id"] for r in rows}) == len(rows) == 30
    whole = {r["doc_id"]: (r["text"], r["label"]) for r in quality.sample_labelled(docs, labels).collect()}
    assert whole[500] == ("", 1) and whole[4] == ("text 8", 0) and len(whole) == 91
    unlabelled = quality.fit_on(quality.sample_labelled(docs, labels.limit(0)))
    assert {r["score"] for r in quality.score_quality(docs, unlabelled).collect()} == {0.5}


def test_network_slopes_match_differences(monkeypatch):
    model = gru.new_model(2, 3)
    model = gru.Model(*[weights.astype(np.float64) for weights in model])
    # One lane, so that the second text starts where the first one ended.
    monkeypatch.setattr(gru, "_LANES", 1)
    texts = [np.array([5, 40, 66, 3, 0]), np.array([64, 0])]
    trainer = gru.Trainer(model, rate=0.0)
    slopes = []
    trainer._move = lambda found, tokens: slopes.append(found)
    trainer.read(texts)
    for weights, slope in zip(model, slopes[0]):
        place = np.unravel_index(np.abs(slope).argmax(), slope.shape)
        was = weights[place]
        sides = []
        for step in (1e-2, -1e-2):
            weights[place] = was + step
            sides.append(-gru.log_likelihoods(model, texts).sum())
        weights[place] = was
        assert (sides[0] - sides[1]) / 2e-2 == pytest.approx(slope[place], rel=0.02)


def test_training_takes_the_shares_of_all_classes_together(monkeypatch):
    exp, calls = np.exp, []
    monkeypatch.setattr(np, "exp", lambda *args, **options: calls.append(args) or exp(*args, **options))
    gru.Trainer(gru.new_model(8, 3)).read([np.append(np.arange(1, 256), 0)] * 4)
    assert len(calls) == 2 * 256 // gru._WINDOW


def test_likelihoods_do_not_depend_on_the_lanes(monkeypatch):
    dice = np.random.default_rng(0)
    texts = [np.append(dice.integers(1, 67, n), 0) for n in (0, 5, 90, 33, 1, 31, 32)]
    model = gru.new_model(2, 3)
    alone = [gru.log_likelihoods(model, [text])[0] for text in texts]
    for lanes in (1, 3, 128):
        monkeypatch.setattr(gru, "_LANES", lanes)
        assert gru.log_likelihoods(model, texts) == pytest.approx(alone, rel=1e-4)


def test_network_learns_from_every_training_text(spark):
    start = gru.new_model(lm_scoring.NETWORK_WORDS // gru.CLASS_WORDS, lm_scoring.OTHER_CLASSES)
    for text in ("one text", "another text", "a third one", None):
        docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
        trained = lm_scoring._trained_everywhere(docs, lm_scoring.read_lexicon(lm_scoring.count_words(docs)), start)
        assert not np.array_equal(trained.classes, start.classes)


def test_language_model_beats_word_counts_on_held_out_texts(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    docs = docs.union(spark.createDataFrame([(-1, None), (None, "")], "doc_id long, text string"))
    rows = lm_scoring.score_documents(docs, F.col("doc_id") % 4 == 1).collect()
    held = [r for r in rows if r["held_out"] and r["n_tokens"] > 1]
    assert len(rows) == docs.count()
    assert sum(r["score"] for r in held) > sum(r["base_score"] for r in held)
