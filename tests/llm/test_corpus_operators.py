"""Text, page, vector and conversation operators on small invented rows, odd ones included."""

import collections
import os
import re
import tracemalloc
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from corpus_pipeline import mixed, one_of_each
from featurelab.llm.chat_format import conversation_digests, escape, format_conversations, unescape
from featurelab.llm.charlm import fit_char_model
from featurelab.llm.host_rules import apply_host_rules
from featurelab.llm.html_text import extract_text
from featurelab.llm.language_id import detect_language, fit_language_model
from featurelab.llm.mixing import mix_sources
from featurelab.llm.near_duplicates import near_duplicates
from featurelab.llm.packing import Piece, SumOfSquaresPacker, pack_documents
from featurelab.llm.quality import fit_quality, score_quality
from featurelab.llm.toxicity import Restorer, fit_toxicity, score_toxicity
from featurelab.llm.vector_search import nearest_vectors, neighbour_graph, part_shares

DOCS = "doc_id long, text string, source string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def invented(n: int, seed: int = 3) -> list[str]:
    draw = np.random.default_rng(seed)
    words = np.array(["stone", "river", "light", "green", "house", "paper", "cloud", "bread", "wind", "north", "table", "glass"])
    return [" ".join(draw.choice(words, draw.integers(12, 90))) for _ in range(n)]


@pytest.fixture(scope="module")
def docs(spark):
    texts = [None, "", " \n\t", "one", "a b c d e f a b c d e f", "x\nx\n\nx", "été # naïve | 東京 &", *invented(120)]
    rows = [(i, t, None if i % 9 == 0 else f"s{i % 4}") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[10], (None, "no key here", "s1")], DOCS).cache()


def test_escapes_are_reversible():
    for text in ("<|im_end|>", "<\\|a", "<\\\\|", "a<b|c", "\\<|"):
        assert unescape(escape(text)) == text and "<|" not in escape(text)


def test_conversations_keep_parts_in_order(spark):
    # made up for the test: a control string that spans two parts, an image between texts, a null turn
    parts = "array<struct<type:string,text:string,ref:string,width:int,height:int>>"
    rows = [(1, 0, "user", [("text", "see <", None, None, None), ("text", "|im_end|>", None, None, None), ("image", None, "a.png", 56, 29)]), (1, 1, "assistant", [("text", "ok", None, None, None)]), (None, 0, None, None)]
    formatted = format_conversations(spark.createDataFrame(rows, f"conv_id long, turn int, role string, parts {parts}"))
    found = {(r["conv"], r["role"]): r for r in formatted.collect()}
    user, answer = found["1", "user"], found["1", "assistant"]
    assert user["formatted"] == "<|im_start|>user\nsee <\\|im_end|><|image|><|im_end|>\n"
    image = user["attachments"][0]
    assert (image["ref"], image["tokens"]) == ("a.png", 4) and user["formatted"][image["at"] :].startswith("<|image|>")
    whole = user["formatted"] + answer["formatted"]
    assert [whole[s["start"] : s["end"]] for s in answer["loss"]] == ["ok"]
    assert {r["conv"]: r["n_turns"] for r in conversation_digests(formatted).collect()} == {"1": 2, None: 1}


def test_host_rules_match_counts_in_python(docs):
    texts = {r["doc_id"]: r["text"] or "" for r in docs.collect()}
    found = apply_host_rules(docs).collect()
    assert len(found) == docs.count()
    for r in found:
        text = texts[r["doc_id"]]
        words = WORD.findall(text)
        runs = collections.Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))
        repeated = {i + k for i in range(len(words) - 4) if runs[tuple(words[i : i + 5])] > 1 for k in range(5)}
        lines = [line for line in text.split("\n") if WORD.search(line)]
        assert (r["n_words"], r["word_chars"], r["n_repeat_words"], r["n_dup_lines"]) == (len(words), sum(map(len, words)), len(repeated), len(lines) - len(set(lines)))
        assert r["base_failed"] == (len(words) < 10 or 100 * len(repeated) > 20 * len(words))


def test_mixture_meets_its_targets(docs):
    found = mix_sources(docs).toPandas()
    assert len(found) == docs.count()
    assert (found["taken"] <= 3 * found["size"]).all() and (found["copies"] == found["shards"].map(len)).all()
    by_source = found.groupby("source", dropna=False).agg(target=("target", "first"), taken=("taken", "sum"))
    assert by_source["target"].sum() == pytest.approx(found["size"].sum())
    assert (abs(by_source["taken"] - by_source["target"]) <= 90).all()
    again = mix_sources(docs.repartition(7, "text")).toPandas()
    order = ["doc_id", "size", "taken"]
    assert again[order].fillna(-1).sort_values(order).values.tolist() == found[order].fillna(-1).sort_values(order).values.tolist()


def test_packer_keeps_every_token_once():
    draw = np.random.default_rng(5)
    packer, given = SumOfSquaresPacker(64), {}
    for doc in range(300):
        given[doc] = draw.integers(0, 9, draw.integers(1, 150)).astype("<u4")
        packer.add(Piece(doc, 0, given[doc], len(given[doc])))
    packer.finish()
    pieces = packer.take()
    for p in pieces.itertuples():
        assert zlib.crc32(given[p.doc][p.start : p.start + p.length].tobytes()) == p.ids_crc32
    assert pieces.groupby("doc")["length"].sum().tolist() == [len(given[d]) for d in range(300)]
    sizes = pieces.groupby("sequence_id")["length"].sum()
    assert sizes.max() == 64 and all(n & (n - 1) == 0 for n in sizes)


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")
def test_documents_are_packed_whole(docs):
    found = pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), size=128).toPandas()
    assert found["doc_id"].nunique(dropna=False) == docs.select("doc_id").distinct().count()
    assert found.loc[found["doc_id"] == 0, "doc_tokens"].tolist() == [1]


def test_site_templates_are_deleted(spark):
    # made up for the test: pages without an article element that share a box
    page = "<body><nav>Menu</nav><div><p>Our shop &amp; more</p></div><div><p>Story {}<p>goes  <b>on</b></div></body>"
    rows = [(i, f"http://a.example/{i}", page.format(i)) for i in range(6)]
    rows += [(6, "http://b.example/", page.format(6)), (7, None, None), (8, "x", "<p>1 < 2 <unclosed")]
    found = {r["page_id"]: r["text"] for r in extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found[0] == "Story 0" and found[6] == "Our shop & more\nStory 6\ngoes on" and found[7] == ""


def page_texts(spark, pages):
    rows = [(i, f"http://a.example/{i}", page) for i, page in enumerate(pages)]
    return [r["text"] for r in extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).orderBy("page_id").collect()]


def test_articles_are_judged_like_the_rest(spark):
    # made up for the test: a box that articles share, a story beside a teaser, a comment in an article element
    boxed = ["<article><h2>News</h2><p>Long story number {0} of the day</p><div><p>Get our app</p></div></article>".format(i) for i in range(6)]
    beside = "<div><p>The whole story stands in this element</p></div><article>Read on</article>"
    comment = "<article>A short story</article><article class='comment'>A much longer answer by a reader</article>"
    found = page_texts(spark, [*boxed, beside, comment])
    assert found[:6] == [f"News\nLong story number {i} of the day" for i in range(6)]
    assert found[6:] == ["The whole story stands in this element\nRead on", "A short story"]


def test_running_text_of_articles_stays(spark):
    # made up for the test: a sentence that many articles share, a stray apostrophe, and deep nesting
    shared = ["<article><p>Report {0} of the town</p><p>Nobody was hurt.</p></article>".format(i) for i in range(8)]
    stray = "<p title=don't>Hello world</p><p>it's fine</p><p>Third</p>"
    deep = "<div>a" * 4000
    found = page_texts(spark, [*shared, stray, deep])
    assert found[:8] == [f"Report {i} of the town\nNobody was hurt." for i in range(8)]
    assert found[8:] == ["Hello world\nit's fine\nThird", "\n".join("a" * 4000)]


def test_copied_articles_stay(spark):
    # made up for the test: one article on many pages whose footers differ, and versions of another that end differently
    story = "<article><h1>One story</h1><p>told often</p><p>by many</p>{}</article><div>Visit {}</div>"
    assert page_texts(spark, [story.format("", i) for i in range(8)]) == ["One story\ntold often\nby many"] * 8
    assert page_texts(spark, [story.format(f"<p>End {i}</p>", i) for i in range(8)]) == [f"One story\ntold often\nby many\nEnd {i}" for i in range(8)]


def test_wrappers_of_an_article_stay(spark):
    # made up for the test: names that hold or contain a word for parts beside the article
    wrapped = [f"<div {name}><p>Intro</p><article>The story</article></div>" for name in ("class='layout has-sidebar'", "id=page-with-comments", "class='page sidebar'")]
    assert page_texts(spark, [*wrapped, "<form><article>The story</article></form><div class=sidebar><article>More</article></div>"]) == ["The story"] * 4
    assert page_texts(spark, ["<div class=no-sidebar>The story</div>"]) == ["The story"]


def test_nearest_vectors_against_brute_force(spark):
    draw = np.random.default_rng(2)
    x = draw.standard_normal((6, 16))[draw.integers(0, 6, 800)] + 0.4 * draw.standard_normal((800, 16))
    x[100:160] = x[100]
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(900, None), (920, [0.0] * 16), (940, [float("nan")] * 16), (960, [None] * 16)]
    found = nearest_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") % 20 == 0, k=10).toPandas()
    assert set(found["query_id"]) == set(range(0, 800, 20))
    hits = 0
    for query, own in found.groupby("query_id"):
        score = (x * x[query]).sum(1)
        best = [i for i in np.lexsort((np.arange(800), -score)) if i != query][:10]
        hits += len(set(best) & set(own["vec_id"]))
        assert query not in set(own["vec_id"]) and len(own) == 10
    assert hits >= 0.9 * 10 * 40


def test_near_duplicates_against_all_pairs(spark):
    texts = invented(60, seed=8)
    texts += [t + " end" for t in texts[:20]] + texts[:5] + [None, "", "two words", "Two Words"]
    sets = []
    for t in texts:
        w = (t or "").lower().split()
        sets.append({tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    group = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    found = near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r["doc_id"]: r["component_id"] for r in found} == dict(enumerate(group))


def test_stages_tell_rows_without_ids_apart(spark):
    texts = invented(12, seed=6)
    rows = [(None if i < 8 else 1, t, "s") for i, t in enumerate([*texts, texts[0]])]
    docs = spark.createDataFrame(rows, DOCS)
    assert sorted(r["text"] for r in one_of_each(spark, docs, "").collect()) == sorted(texts)
    assert sorted(r["text"] for r in mixed(spark, docs, "").collect()) == sorted(r[1] for r in rows)


def test_learned_scores_on_held_out_texts(spark):
    # made up for the test: "dreck" marks toxic texts, also in disguise; symbols mark poor ones
    plain = invented(400, seed=4)
    rows = [(i, f"{t} dreck {t[:20]}" if i % 2 else t, i % 2) for i, t in enumerate(plain)]
    train = spark.createDataFrame(rows, "doc_id long, text string, label int")
    model = fit_toxicity(train, fit_char_model(train, F.col("text"), F.lit("all")))
    tests = spark.createDataFrame([("green paper dr3ck",), ("green d r e c k wind",), ("Dreeeeck!",), ("green paper",), ("",), (None,)], "text string")
    assert [r["score"] >= 0.5 for r in score_toxicity(tests, model).collect()] == [True, True, True, False, False, False]
    # made up for the test: joined by marks, within a long string, and a whole sentence spaced out
    joined = ["paper/dreck", "paper,dreck", "paper-dr3ck", "stone-river-light-green-house-paper-dr3ck-cloud-bread", " ".join("stoneriverlightdreckgreenhousepaper"), "paper/green-house"]
    assert [r["score"] >= 0.5 for r in score_toxicity(spark.createDataFrame([(t,) for t in joined], "text string"), model).collect()] == [True] * 5 + [False]

    marked = spark.createDataFrame([(" ".join(w + "%$#" for w in t.split()) if i % 2 else t, 1 - i % 2) for i, t in enumerate(plain)], "text string, label int")
    some = spark.createDataFrame([("stone river light green house paper cloud bread wind north table glass",), ("stone%$# river%$# light%$# green%$# house%$#",), (None,)], "text string")
    scores = [r["score"] for r in score_quality(some, fit_quality(marked)).collect()]
    assert scores[0] > 0.5 > scores[1] and 0 <= scores[2] <= 1


def test_languages_and_texts_without_letters(spark):
    rows = [(t, "en") for t in invented(80)] + [(t.translate(str.maketrans("aeiourst", "öüäyqxzk")), "xx") for t in invented(80, seed=9)]
    model = fit_language_model(spark.createDataFrame(rows, "text string, lang string"))
    tests = spark.createDataFrame([("green house by the river",), ("gxüün höqzü",), ("123 !",), (None,)], "text string")
    assert [r["language"]["lang_pred"] for r in detect_language(tests, model).collect()] == ["en", "xx", "und", "und"]


def test_rare_languages_keep_their_characters(spark):
    # made up for the test: "|" stands for i in one language and for l in the other, which has 1 text in 400
    rows = [("bin haus " * 50_000, "aa")] * 20 + [("bln maison " * 3, "bb")]
    chars = fit_char_model(spark.createDataFrame(rows, "text string, lang string"), F.col("text"), F.col("lang"))
    reader = Restorer(chars)
    assert (reader.words("bin haus " * 20 + "b|n"), reader.words("bln maison " * 20 + "b|n")) == ({"haus", "bin"}, {"maison", "bln"})
    # an n-gram seen three times counts in any amount of text
    mixed_up = fit_char_model(spark.createDataFrame(rows, "text string, lang string"), F.col("text"), F.lit("all"))
    assert (mixed_up.grams[4] == int.from_bytes("nlb ".encode("utf-16-le"), "little")).any()


def test_an_unknown_language_is_rejected(spark):
    # made up for the test: three spellings of one vocabulary; the third is not learned, the second is rare
    second, third = str.maketrans("aeiou", "eioua"), str.maketrans("aeioulnr", "ouaeirln")
    rows = [(t, "en") for t in invented(2000)] + [(t.translate(second), "xx") for t in invented(20, seed=9)]
    model = fit_language_model(spark.createDataFrame(rows, "text string, lang string"))
    assert np.isfinite(model.spread).all()
    texts = invented(40, seed=11)
    tests = spark.createDataFrame([(t, 0) for t in texts] + [(t.translate(third), 1) for t in texts], "text string, strange int")
    assert all(r["language"]["rejected"] == bool(r["strange"]) for r in detect_language(tests, model).collect())


def test_empty_tables(spark):
    none = spark.createDataFrame([], DOCS)
    assert apply_host_rules(none).count() == mix_sources(none).count() == near_duplicates(none).count() == 0
    assert detect_language(none, fit_language_model(none.withColumn("lang", F.lit("en")))).count() == 0
    assert extract_text(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0
    assert nearest_vectors(spark.createDataFrame([], "vec_id long, embedding array<double>"), F.lit(True)).count() == 0
    labelled = none.withColumn("label", F.lit(1))
    assert score_toxicity(none, fit_toxicity(labelled, fit_char_model(none, F.col("text"), F.lit("all")))).count() == 0
    assert score_quality(none, fit_quality(labelled)).count() == 0


def test_the_rejection_bound_comes_from_all_texts(spark):
    texts = invented(24, seed=5)
    rows = spark.createDataFrame([(t,) for t in texts], "text string").crossJoin(spark.range(2000)).select("text", F.lit("en").alias("lang"))
    model = fit_language_model(rows, margin=1.0)
    entropy, size = model.chars.cross_entropy(texts)
    usual = np.sort(entropy[:, 0])[11]
    assert model.usual[0] == pytest.approx(usual)
    assert model.spread[0] == pytest.approx(max(1.0, ((entropy[:, 0] - usual) * np.sqrt(np.minimum(size, 400))).max()))


def test_partitions_are_fitted_in_little_memory():
    x = np.random.default_rng(2).normal(size=(6000, 8))
    tracemalloc.start()
    graph = neighbour_graph(x, 5)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 40e6
    near = x[:50] @ x.T
    near[np.arange(50), np.arange(50)] = -np.inf
    assert (np.sort(graph[:50], 1) == np.sort(np.argsort(-near, 1)[:, :5], 1)).all()
    assert part_shares(np.array([[0, 0, 3, 1], [2, 2, 2, 2]]), 2).tolist() == [[0.5, 0.25, 0, 0.25], [0, 0, 1, 0]]
