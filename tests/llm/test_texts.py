import random

import pytest

from pyspark.sql import functions as F

from cuewise.llm.decontamination import benchmark_matches, remove_contaminated
from cuewise.llm.html_text import extract_main_text, page_lines, shared_lines
from cuewise.llm.language_id import identify_language, train_language_models
from cuewise.llm.licenses import license_report, scan_licenses
from cuewise.llm.toxicity import score_toxicity, train_toxicity


def test_license_places(documents):
    texts = {1: "All Rights  reserved, x all-rights reserved", 2: None, 3: "rights all reserved public license",
             4: "Licensed under CC BY-NC 4.0. GNU General Public License, version 3", 5: "all rights", 6: "éall rights reserved"}
    rows = {row["doc_id"]: row for row in license_report(documents(texts)).collect()}
    assert (rows[1]["n_words"], rows[1]["n_base"], rows[1]["first_word"], rows[1]["last_word"]) == (7, 2, 0, 4)
    assert (rows[4]["base_labels"], rows[4]["labels"]) == ("cc-by,gpl", "cc-by,cc-by-nc,gpl,gpl-3.0")
    assert all(rows[i]["n_base"] == 0 and rows[i]["labels"] == "" and rows[i]["first_word"] is None for i in (2, 3, 5, 6))
    assert scan_licenses(documents({}).withColumn("n_words", F.lit("x"))).count() == 0


def test_benchmark_items_are_found_where_they_stand(documents, spark):
    item = " ".join(f"item{i}" for i in range(40))
    edited = item.replace("item20", "other")
    items = spark.createDataFrame([(1, item), (2, None), (3, "too few"), (1, item)], "item_id long, text string")
    docs = documents({1: f"before it {item.upper()}, after", 2: edited, 3: item[:100], 4: None, 5: "too few", 6: "too few words here"})
    found = {(row["doc_id"], row["item_id"]): row for row in benchmark_matches(docs, items).collect()}
    assert set(found) == {(1, 1), (2, 1), (5, 3)}
    assert found[1, 1]["first_word"] == 2 and found[1, 1]["similarity"] == 1
    assert {row["doc_id"] for row in remove_contaminated(docs, items).collect()} == {3, 4, 6}
    assert benchmark_matches(docs, items.limit(0)).count() == 0


def test_page_text(spark):
    frame = "<div>Site of us</div>{}<div>Call now</div>"
    pages = [
        (1, "http://a.example/x/1", frame.format("<p>First &amp; <b>only</b>\n text<p>Next")),
        (2, "http://a.example/x/2", frame.format("<p>Second</p><div class='comments'>Nice!</div><script>var a='<p>';</script>")),
        (3, "http://b.example/", "<nav>Menu</nav><article><h1>Title</h1><p>Same</p></article><footer>Us</footer>"),
        (4, "http://b.example/?again", "<article><h1>Title</h1><p>Same</p></article><form>Name</form>"),
        (5, None, None), (6, "http://c.example", "<p>unclosed <i")]
    found = extract_main_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()
    assert {row["page_id"]: row["text"] for row in found} == {
        1: "First & only text\nNext", 2: "Second", 3: "Title\nSame", 4: "Title\nSame", 5: "", 6: "unclosed"}


@pytest.mark.parametrize("html, text", [
    ('<ul><li class="share">Share<li>Real point</ul>', "Real point"),
    ('<table><tr><td class="ad">Buy<td>42<tr><td>43</table>', "42\n43"),
    ('<p class="notice">Cookies<h2>Heading</h2>', "Heading"),
    ("<dl><dt class=ad>Offer<dd>Meaning</dl>", "Meaning"),
    ('<article><section id="related-work">Earlier work</section><div class="share x">Share</div></article>', "Earlier work"),
    ("<body><form><input><p>Text</p><button>Send</button></form></body>", "Text"),
    ("<form><main>Text</main>Name</form>", "Text"), ("<p>Text</p><form>Name</form>", "Text"),
    ('<ul><li class="menu"><ul><li>One<li>Two</ul><li>Three</ul>', "Three")])
def test_text_after_open_elements_and_in_forms(html, text):
    assert "\n".join(line for line, _ in page_lines(html)) == text


def test_copies_of_a_page_keep_their_text(spark):
    frame = "<div>Site of us</div><p>{}</p><div>Call now</div>"
    pages = [
        (1, "http://a.example/x/1", frame.format("First")), (2, "https://a.example/x/1", frame.format("First")),
        (3, "http://a.example/x/1?from=mail", frame.format("First")), (4, "http://a.example/x/2", frame.format("Second")),
        (5, "http://b.example/", "<p>Only"), (5, "http://b.example/", "<p>Only")]
    found = extract_main_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()
    assert sorted((row["page_id"], row["text"]) for row in found) == [
        (1, "First"), (2, "First"), (3, "First"), (4, "Second"), (5, "Only"), (5, "Only")]


def test_shared_lines_keep_their_order_at_any_size():
    table = [line for i in range(2500) for line in (f"row {i}", "yes")]
    other = ["top", *(f"entry {i}" for i in range(2500)), "yes", "end"]
    found = shared_lines(["top", *table, "end"], other)
    assert len(found) == 3 and {0, len(table) + 1} < found  # the neighbour has one "yes", so one goes


def test_shared_lines_are_a_longest_common_subsequence():
    draw = random.Random(5)
    for _ in range(300):
        one, other = ([draw.choice("abcd") for _ in range(draw.randint(0, 12))] for _ in range(2))
        longest = [[0] * (len(other) + 1) for _ in range(len(one) + 1)]
        for i, a in enumerate(one):
            for j, b in enumerate(other):
                longest[i + 1][j + 1] = longest[i][j] + 1 if a == b else max(longest[i][j + 1], longest[i + 1][j])
        found = [one[i] for i in sorted(shared_lines(one, other))]
        rest = iter(other)
        assert all(line in rest for line in found) and len(found) == longest[-1][-1]


def made_up_words(seed, letters, count):
    draw = random.Random(seed)
    return " ".join("".join(draw.choices(letters, k=draw.randint(2, 7))) for _ in range(count))


def test_languages_by_spelling(spark):
    letters = {"aa": "aeioulmn", "bb": "kzxrtuio", "cc": "aékstvoy"}
    rows = [(n, made_up_words(n, letters[lang], 60), lang) for n, lang in enumerate(list(letters) * 30)]
    docs = spark.createDataFrame([*rows, (900, None, "aa"), (901, "12 !", None)], "doc_id long, text string, lang string")
    models, limits = train_language_models(docs.where("doc_id % 5 != 0"))
    found = {row["doc_id"]: row for row in identify_language(docs, models, limits).collect()}
    held_out = [(found[i]["lang_pred"], lang) for i, _, lang in rows if i % 5 == 0]
    assert sum(a == b for a, b in held_out) >= 0.9 * len(held_out)
    assert found[900]["lang_pred"] == found[901]["lang_pred"] == "und" and found[900]["score"] == 0
    strange = identify_language(spark.createDataFrame([(1, "qqqq wwww " * 30)], "doc_id long, text string"), models, limits)
    assert not strange.head()["accepted"]


def test_languages_without_training(spark, documents):
    models, limits = train_language_models(documents({}).withColumn("lang", F.lit("aa")))
    assert identify_language(documents({1: "word"}), models, limits).head()["lang_pred"] == "und"


def test_toxicity_by_spelling(spark):
    # Made-up texts; the "insult" is an invented word with changing endings.
    rows = [(n, made_up_words(n, "aeioulmn", 80) + (f" zrukk{'aeiou'[n % 5]}" if n % 3 == 0 else ""), int(n % 3 == 0)) for n in range(300)]
    table = spark.createDataFrame([*rows, (900, None, None), (901, "", 0)], "doc_id long, text string, toxic int")
    docs, labels = table.select("doc_id", "text", F.lit("x").alias("toxicity")), table.select("doc_id", "toxic")
    model = train_toxicity(docs, labels.where("doc_id % 5 != 0"))
    scores = {row["doc_id"]: row["toxicity"] for row in score_toxicity(docs, model).collect()}
    held_out = [(scores[i] >= 0.5) == bool(toxic) for i, _, toxic in rows if i % 5 == 0]
    assert sum(held_out) >= 0.95 * len(held_out)
    assert scores[900] == scores[901]
    assert not train_toxicity(docs, labels.limit(0)).weights.any()
