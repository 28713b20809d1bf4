import html as entities
import re

from supplywise.llm.main_text import extract_main_text, page_text


def test_marked_articles_keep_all_their_blocks(spark, data_dir):
    pages = spark.read.parquet(f"{data_dir}/sf0.01/pages.parquet")
    rows = extract_main_text(pages).collect()
    assert len(rows) == pages.count()
    for r in rows:
        article = re.search(r"(?s)<article>(.*?)</article>", r.html)[1]
        blocks = [" ".join(entities.unescape(re.sub("<[^>]*>", " " if b == "<br>" else "", b)).split()) for b in re.split(r"</?(?:p|h1)>", article.replace("<br>", " "))]
        assert r.text == "\n".join(b for b in blocks if b)


PAGE = """<!doctype html><html lang=en><head><title>T</title></head><body class="home"><header>Site</header>
<div id="cookie-notice">We use cookies</div><div class="story">{menu}<p>First &amp; {n}\n  line<br>goes on<p>Second <b>bold</b>word &lt;{n}&gt;</div>
<div class="x7">Read our paper every day</div><aside>Side</aside><section class="reader comments"><p>Nice!</p></section>
<script>var a = "<p>no</p>";</script><form>Name</form><footer>Foot</footer></body></html>"""


def test_template_text_goes_where_no_article_is_marked(spark):
    rows = [(i, f"http://a.com/{i}", PAGE.format(n=i, menu="<nav>Menu</nav>")) for i in range(5)]
    rows += [(10 + i, "http://copies.com/", "<p>Same</p><p>text</p>") for i in range(4)]
    rows += [(20, None, None), (21, "x", ""), (22, "x", "plain &eacute; text"), (23, "x", "<div class='ad'>buy"), (24, "x", "<p>a<!-- <p>no --> b</p><p>c")]
    df = spark.createDataFrame(rows, "page_id int, url string, html string").repartition(3)
    got = {r.page_id: r.text for r in extract_main_text(df).collect()}
    for i in range(5):
        assert got[i] == f"First & {i} line goes on\nSecond boldword <{i}>"
        assert page_text(rows[i][2]) == got[i] + "\nRead our paper every day"
    assert [got[10 + i] for i in range(4)] == ["Same\ntext"] * 4
    assert [got[20 + i] for i in range(5)] == ["", "", "plain é text", "", "a b\nc"]
    assert extract_main_text(df.limit(0)).collect() == []


def test_long_and_broken_markup():
    assert page_text("<article>" + "<p>x " * 20_000).count("\n") == 19_999
    assert page_text("<article><p>a</article><article><p>b" + "<" * 1000) == "a\nb" + "<" * 1000
    assert page_text("<main><article><p>in</p><div class=comments><p>out</p></div></article></main><p>beside") == "in"


def test_template_text_inside_articles_and_main_text_outside_them(spark):
    story = "A long story that goes on and on. " * 10
    rows = [(i, "http://a.com/", f"<body><article><p>Story {i}</p><p>Read on with our app</p></article></body>") for i in range(4)]
    rows += [(10 + i, "http://b.com/", f"<body><article>Teaser {i}</article><div><p>{i} {story}</p></div></body>") for i in range(4)]
    rows += [(20 + i, "http://c.com/", f"<body><article>Same article</article><p>{i} visits</p></body>") for i in range(4)]
    got = {r.page_id: r.text for r in extract_main_text(spark.createDataFrame(rows, "page_id int, url string, html string")).collect()}
    for i in range(4):
        assert got[i] == f"Story {i}\nRead on with our app"
        assert got[10 + i] == f"Teaser {i}\n{i} {story.strip()}"
        assert got[20 + i] == "Same article"


def test_names_of_the_layout_do_not_empty_a_page():
    story = "A long story that goes on and on. " * 10
    comments = "<div class=comments><article>Nice!</article></div>"
    for page in ("<body class='has-sidebar'><p>{}</p>", "<html id=comments-open><main class='with-sidebar'><p>{}</p></main>",
                 "<article class='no-comments'>{}" + comments + "</article>", "<div class='content-sidebar-wrap'><p>{}</p>" + comments + "</div>",
                 "<p>1 May</p><div class='has-sidebar'><p>{}</p></div>"):
        assert story.strip() in page_text(page.format(story))
        assert "Nice!" not in page_text(page.format(story))
    assert page_text("<div class='has-sidebar'><article>Short</article></div>") == "Short"


def test_forgotten_ends_and_wrappers_do_not_empty_a_page():
    story = "A long story that goes on and on. " * 10
    article = f"<article><h1>Title</h1><p>{story}</p></article>"
    want = f"Title\n{story.strip()}"
    for page in (f"<html><head><title>T</title><meta name=x><body>{article}", f"<head><link rel=x>{article}", f"<body><form id=aspnet><nav>Menu</nav>{article}</form></body>",
                 f"<nav><ul><li>Menu</ul>{article}<footer>Foot</footer>", f"<button-group>x</button-group>{article}", f"<svg/>{article}", f"<svg viewbox='0 0' />{article}<svg><path/></svg>",
                 f"<header><div>Site{article}</div></header>", f"<aside><article>Teaser</article></aside>{article}"):
        assert page_text(page) == want, page
    assert page_text(f"<body><form><p>{story}</p><input name=q></form>") == story.strip()
    assert page_text(f"<p>{story}</p><form>Your name</form>") == story.strip()


def test_articles_keep_formulas_and_their_own_title(spark):
    page = "<article><header><h1>Title</h1><p>By someone</p></header><p>Let <math><mi>x</mi><mo>=</mo><mn>1</mn><annotation>x=1</annotation></math> hold</p></article>"
    assert page_text(page) == "Title\nLet x=1 hold"
    rows = [(i, "http://r.com/", f"<article><h1>Soup {i}</h1><h2>Ingredients</h2><p>{i} carrots</p><h2>Method</h2><p>Cook {i} minutes</p></article>") for i in range(4)]
    for r in extract_main_text(spark.createDataFrame(rows, "page_id int, url string, html string")).collect():
        i = r.page_id
        assert r.text == f"Soup {i}\nIngredients\n{i} carrots\nMethod\nCook {i} minutes"
