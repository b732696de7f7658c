import math
import os
import random
import time

import pytest
from pyspark.sql import functions as F

from pitchpulse.llm import language_crf, page_text, quality_mil, quality_rules

# Made-up web page: the article holds a heading, two paragraphs and a reference.
PAGE = """<html><head><title>T</title><style>p {}</style></head><body><nav><ul><li><a href="/">Home</a></li></ul></nav>
<article><h1>A  heading</h1><p>First words &amp; more\nwords of the article that go on for a while.</p><script>x = "<p>no</p>"</script>
<p>Second paragraph, with enough <b>words</b> to count as text.</p></article>
<div class="comments"><p>First reader comment</p></div><footer>Imprint and legal notes</footer></body></html>"""
TEXT = "A heading\nFirst words & more words of the article that go on for a while.\nSecond paragraph, with enough words to count as text."


def test_main_text_of_pages(spark):
    rows = [(1, "u", PAGE), (2, None, None), (3, "u", ""), (4, "u", "<div><p"), (4, "u", "<div><p"), (5, "u", "<" * 3000)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").withColumn("text", F.lit("other"))
    got = page_text.extract(pages).collect()
    assert len(got) == len(rows)
    by_id = {r["page_id"]: r for r in got}
    assert by_id[1]["text"] == TEXT and by_id[1]["n_chars"] == len(TEXT)
    assert by_id[2]["text"] == by_id[3]["text"] == ""
    assert page_text.extract(pages.limit(0)).count() == 0


def test_asides_within_an_article_cost_no_text(spark):
    links = lambda n: "<ul>" + "".join(f'<li><a href="/{i}">Other story {i}</a></li>' for i in range(n)) + "</ul>"
    # Made-up side content: an advert, a share box and a list of links.
    asides = ['<div class="advert"><p>Buy <b>now</b></p></div>', f'<div class="share">{links(3)}</div>', f'<aside>{links(10)}</aside>']
    rows = [(-1, "u", PAGE)]
    for i, aside in enumerate(asides):
        page = PAGE.replace("</h1>", f"</h1>{aside}").replace("<p>Second", f"{aside}<p>Second")
        rows += [(i, "u", page), (i, "u", page.replace("article>", "div>"))]
    rows.append((9, "u", PAGE.replace("<nav>", "<p>Site motto</p><nav>")))
    # The weights come from pages without such side content.
    weights = page_text.learn_weights(spark.createDataFrame(rows[:1] * 20, "page_id long, url string, html string"))
    got = page_text.extract(spark.createDataFrame(rows, "page_id long, url string, html string"), weights).collect()
    assert [r["text"] for r in got] == [TEXT] * len(rows)


@pytest.mark.parametrize("name", ["has-sidebar", "no-sidebar", "topic-social-media", "layout with-comments-open"])
def test_wrappers_named_after_asides_keep_the_article(name):
    page = PAGE.replace("<body>", f'<body><div class="{name}">').replace("</body>", "</div></body>")
    weights = {"tag": -0.1, "tag h1": -0.1, "tag p": -0.1}
    assert page_text.main_text(page, weights) == page_text.main_text(PAGE, weights) == TEXT


def test_unclosed_tags_take_linear_time():
    for page in ("<a " * 350_000, "words <b>here</b> " + "<!x <" * 200_000):
        start = time.process_time()
        page_text.main_text(page, {})
        assert time.process_time() - start < 1


def test_best_run_matches_all_runs():
    rng = random.Random(8)
    weights = {"word p": 2.0, "word ": 0.5, "tag p": -1.5, "tag div": -4.0, "tag": -0.7}
    for _ in range(200):
        page = "".join(rng.choice(["<p>", "</p>", "<div>", "</div>", "<b>", "one ", "two three ", "four"]) for _ in range(14))
        parsed = page_text.tokens(page)
        score = [weights.get(t.kind, 1.0) * t.words if t.kind.startswith("word") else weights.get(t.kind, -1.0) for t in parsed]
        best = max(sum(score[i:j]) for i in range(len(score) + 1) for j in range(i, len(score) + 1))
        found = page_text.main_text(page, weights).split()
        spans = [(i, j) for i in range(len(score) + 1) for j in range(i, len(score) + 1) if abs(sum(score[i:j]) - best) < 1e-9]
        texts = [[w for t in _joined(parsed[i:j]) for w in t.split()] for i, j in spans]
        assert found in texts


def _joined(parsed):
    return "".join("\n" if t.breaks else t.text for t in parsed).split("\n")


def _counts(text):
    """The base counts, by plain Python."""
    words = [w for w in "".join(" " if c in "\t\n\x0b\x0c\r" else c for c in text).split(" ") if w]
    lines = [x for x in text.split("\n") if x.strip(" \t\n\x0b\x0c\r")]
    places = {}
    for i in range(len(words) - 2):
        places.setdefault(tuple(words[i : i + 3]), []).append(i)
    repeated = {i + k for at in places.values() if len(at) > 1 for i in at for k in range(3)}
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(repeated)


def test_quality_counts(documents):
    rng = random.Random(4)
    texts = [None, "", " \t\n", "a", "a a a", "a a a a", "a b c a b c", "x y # $\n\nx y # $\n \nz", "é" * 5000, "same words here\n" * 900]
    texts += [" ".join(rng.choice("abcd") for _ in range(n)) + "\n" for n in (10, 40, 60, 200)]
    docs = documents([*enumerate(texts), (0, None)]).withColumn("n_words", F.lit("other")).withColumn("kept", F.lit(1))
    rows = quality_rules.judge(docs).collect()
    assert len(rows) == len(texts) + 1
    for r in rows:
        want = _counts(texts[r["doc_id"]] or "")
        assert (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"]) == want
        assert r["base_failed"] == (want[0] < 50 or 100 * want[4] > 50 * want[0])
        assert not (r["base_failed"] and r["kept"])
    assert quality_rules.judge(documents([])).count() == 0


def _made_up_prose(rng, common, n=300):
    """Made-up text: every other word is one of the language's common words."""
    return " ".join(rng.choice(common) if i % 2 else "".join(rng.choices("abdegilmnorstu", k=6)) for i in range(n))


def test_languages_with_a_small_share_keep_clean_documents(documents):
    rng = random.Random(6)
    large, small, rare = ["the", "of", "and", "to"], ["der", "die", "und", "nicht"], ["el", "los", "para", "con"]
    rows = [(i, _made_up_prose(rng, large), "en") for i in range(6000)]
    rows += [(10000 + i, _made_up_prose(rng, small), "de") for i in range(50)]
    rows += [(20000 + i, _made_up_prose(rng, rare), "es") for i in range(5)]
    # Made-up noise: numbers and signs, which no language's mean is near to.
    noise = " ".join(f"{i}|#{i * 7}" for i in range(300))
    rows += [(30000, noise, "de"), (30001, noise, "es"), (30002, noise, None)]
    kept = {r["doc_id"] for r in quality_rules.judge(documents(rows)).where("kept").select("doc_id").collect()}
    assert kept == {r[0] for r in rows if r[0] < 30000}


def test_one_more_document_changes_no_rule(documents):
    rng = random.Random(16)
    prose = [(i, _made_up_prose(rng, ["the", "of", "and", "to"]), "en") for i in range(200)]
    # Made-up lists: words without any common one, in a language of their own.
    lists = [(1000 + i, " ".join("".join(rng.choices("abdegilmnorstu", k=6)) for _ in range(300)), "xx") for i in range(41)]
    kept = [quality_rules.judge(documents(prose + lists[:n])).where("kept and lang = 'xx'").count() for n in (39, 40, 41)]
    assert kept == [39, 40, 41]


def test_jensen_shannon_distance(spark):
    row = spark.range(1).select(
        quality_rules._distance(F.array(F.lit(1.0), F.lit(0.0)), F.array(F.lit(0.0), F.lit(1.0))),
        quality_rules._distance(F.array(F.lit(0.5), F.lit(0.5)), F.array(F.lit(0.5), F.lit(0.5))),
    ).first()
    assert math.isclose(row[0], 1.0) and row[1] == 0.0


@pytest.fixture(scope="module")
def stored(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    return {name: spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "labels")}


def test_language_of_held_out_documents(documents, stored):
    docs, fold = stored["documents"], F.crc32(F.col("doc_id").cast("string")) % 4
    model = language_crf.learn(docs, fold != 2)
    truth = docs.where((fold == 2) & F.col("lang").isNotNull()).select("doc_id", "lang")
    right = language_crf.predict(docs, model).join(truth, "doc_id").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right >= 0.95
    odd = documents([(1, None), (2, ""), (3, "123 ... — £ 100 … \U0001f600 “”"), (4, "der Hund und die Katze " * 2000), (4, "x")])
    got = language_crf.predict(odd, model).collect()
    assert len(got) == 5 and all(0 <= r["score"] <= 1 for r in got)
    assert {r["doc_id"] for r in got if r["lang_pred"] == "und"} == {1, 2, 3}
    assert language_crf.learn(documents([]), F.lit(True)) is None
    assert {r["lang_pred"] for r in language_crf.predict(odd, None).collect()} == {"und"}


def test_quality_of_held_out_documents(documents, stored):
    docs, fold = stored["documents"], F.crc32(F.col("doc_id").cast("string")) % 3
    model = quality_mil.learn(docs, stored["labels"], fold != 1)
    truth = stored["labels"].where((fold == 1) & F.col("quality").isNotNull()).select("doc_id", "quality")
    scored = quality_mil.score(docs, model).join(truth, "doc_id")
    right = scored.agg(F.avg(((F.col("score") >= 0.5).cast("int") == F.col("quality")).cast("int"))).first()[0]
    assert right >= 0.85
    odd = documents([(1, None), (2, ""), (3, "word " * 20000), (3, "word " * 20000)]).withColumn("score", F.lit("other"))
    got = quality_mil.score(odd, model).collect()
    assert len(got) == 4 and all(0 <= r["score"] <= 1 for r in got)
    assert quality_mil.learn(documents([]), stored["labels"], F.lit(True)) is None
