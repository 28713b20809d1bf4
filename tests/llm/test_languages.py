from pyspark.sql import functions as F

from supplywise.llm.languages import document_evidence, in_known_language, page_evidence, page_languages, train


def test_held_out_accuracy_without_declared_language(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet").where("length(text) > 20")
    trained = train(docs.where("doc_id % 2 = 0").select(F.col("lang").alias("language"), "text"))
    rest = docs.where("doc_id % 2 = 1").withColumns({"url": F.lit("http://a.com/"), "html": F.lit("<html>")})
    rows = page_evidence(rest, trained, "found", F.col("text")).select("lang", "found.*").collect()
    assert sum(r.lang == r.language for r in rows) >= 0.98 * len(rows)
    assert all(r.kept for r in rows)


def test_markup_and_host_decide_short_texts(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    trained = train(docs.select(F.col("lang").alias("language"), "text"))
    french, spanish = (docs.where(f"lang = '{x}' and length(text) > 500").first().text for x in ("fr", "es"))
    # "en" is a word of both French and Spanish prose here.
    pages = [("http://a.fr/", "<html>", french), ("http://d.es/", "<html>", spanish)] * 60 + [("http://b.fr/x", "<html>", "en"), ("http://c.com/", '<html lang="es-MX">', "en")]
    rows = page_evidence(spark.createDataFrame(pages, "url string, html string, text string"), trained, "found", F.col("text")).collect()
    assert {r.url: r.found.language for r in rows} == {"http://a.fr/": "fr", "http://d.es/": "es", "http://b.fr/x": "fr", "http://c.com/": "es"}


def test_odd_rows(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/odd/documents.parquet")
    kept = in_known_language(docs)
    assert kept.columns == docs.columns
    assert kept.count() == docs.where("text rlike '\\\\p{L}'").count()
    rows = [(1, None, "en", "a"), (2, "", None, None), (3, "12 34 !!", "en", "a"), (4, "the cat and the dog", "en", None), (5, "Привет всем людям на свете", "en", "a")]
    made = spark.createDataFrame(rows, "found int, text string, lang string, source string")
    assert [r.found for r in in_known_language(made).collect()] == [4, 5]
    assert document_evidence(made.withColumn("lang", F.lit(None).cast("string")), "f").where("f.kept").count() == 5
    assert in_known_language(docs.limit(0)).count() == 0


def test_rare_languages_are_trained_in_large_tables(spark):
    common = spark.range(40_000).select(F.lit("en").alias("lang"), F.concat(F.lit("the cat sat on the mat and the dog saw number "), F.col("id")).alias("text"))
    copies = spark.range(5_000).select(F.lit("en").alias("lang"), F.lit("many copies of one and the same text").alias("text"))
    rare = [("el", "Η γάτα κάθεται στο χαλί και κοιτάζει τον σκύλο"), ("ru", "Кошка сидит на ковре и смотрит на собаку"), ("ka", "კატა ზის ხალიჩაზე და უყურებს ძაღლს")]
    docs = common.unionByName(copies).unionByName(spark.createDataFrame(rare, "lang string, text string")).withColumn("source", F.lit("a"))
    assert train(docs.select(F.col("lang").alias("language"), "text"))[0] == ["el", "en", "ka", "ru"]
    assert {r.lang for r in in_known_language(docs).where("lang <> 'en'").collect()} == {"el", "ru", "ka"}


def test_pages_are_identified_against_their_markup(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    found = page_languages(spark, root)
    told = spark.read.parquet(f"{root}/pages.parquet").select("page_id", F.regexp_extract("html", "<html[^>]* lang=.?([a-z]+)", 1).alias("told"))
    rows = found.join(told, "page_id").collect()
    assert len(rows) == told.count()
    assert sum(r.language == r.told for r in rows if r.told) >= 0.9 * sum(bool(r.told) for r in rows)
