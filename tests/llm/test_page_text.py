"""Page templates of made-up sites: what is main text and what is not."""

from riskloom.llm import page_text

STORY = "<p>On day {i} the story number {i} went on for {i} hours and had many words</p><p>It ended at {i}</p>"
STORY_TEXT = "On day {i} the story number {i} went on for {i} hours and had many words\n\nIt ended at {i}"


def texts(spark, *layouts, pages=6):
    """Texts of ``pages`` pages of one host that uses the given layouts in turn."""
    rows = [(i, "http://a.example/x", layouts[i % len(layouts)].replace("STORY", STORY).replace("{i}", str(i)))
            for i in range(pages)]
    df = spark.createDataFrame(rows, "page_id long, url string, html string")
    return [r.text for r in page_text.extract_pages(df).orderBy("page_id").collect()]


def expected(text, pages=6):
    return [text.replace("STORY", STORY_TEXT).replace("{i}", str(i)) for i in range(pages)]


def test_headlines_beside_the_text_stay(spark):
    for page in ("<body><div class=content><h1>Title {i}</h1><div class=text>STORY</div></div></body>",
                 "<body><main><h1>Title {i}</h1><article>STORY</article></main></body>",
                 "<body><article><header class=entry-header><h1>Title {i}</h1></header>STORY</article></body>"):
        assert texts(spark, page) == expected("Title {i}\n\nSTORY")


def test_repeated_notices_and_page_headers_go(spark):
    page = ("<body><header>Top of page {i}</header><div class=x>We have moved</div>STORY"
            "<div class=user-reviews><p>Reader {i} liked it</p></div></body>")
    assert texts(spark, page) == expected("STORY")


def test_each_layout_of_a_host_has_its_template(spark):
    news = "<body><header>Day {i}</header><article><h1>News {i}</h1><div>Only for members</div>STORY</article></body>"
    blog = "<body><div class=post><h2>Blog {i}</h2>STORY<div>Thanks for reading</div></div><div class=menu>{i}</div></body>"
    got = texts(spark, news, blog, pages=8)
    assert got[::2] == expected("News {i}\n\nSTORY", 8)[::2]
    assert got[1::2] == expected("Blog {i}\n\nSTORY", 8)[1::2]


def test_copies_of_one_page_keep_their_text(spark):
    page = "<html><body><nav>{i}</nav><article><h1>Title</h1><p>The same long text on all pages</p></article></body></html>"
    assert texts(spark, page) == ["Title\n\nThe same long text on all pages"] * 6


def test_empty_table_and_long_page(spark):
    assert texts(spark, "x", pages=0) == []
    assert texts(spark, "<body>" + "<p>word {i}" * 20_000 + "</body>", pages=1) == ["\n\n".join(["word 0"] * 20_000)]
