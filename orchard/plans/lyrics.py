"""Song pages to a labelled lyrics corpus, term statistics and an artist classifier.

Table: lyric_pages (page_id, artist, kind 'index' or 'song', title, url,
fetched_at, html).  Documents are lyric elements: one row per kept song
page and element with id 'lyric-body-text', labelled by artist.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orchard.functions.expressions import normalize_text
from orchard.functions.html import elements_by_attr
from orchard.operators import features as fe
from orchard.operators import text as tx
from orchard.session import existing_paths, partition_folder, partitioned, scratch_path, stored
from orchard.sources.tables import read_table

DOC_IDS = ["page_id", "element_no"]
LINK_PREFIX = "https://lyrics.example"
SPLIT_SEED = 42
SAMPLE_SEED = 10


def latest_song_pages(pages: DataFrame) -> DataFrame:
    """Song pages, keeping per (artist, title) the latest fetch (ties: larger page_id)."""
    songs = pages.where(F.col("kind") == "song")
    latest = songs.groupBy("artist", "title").agg(F.max(F.struct("fetched_at", "page_id")).alias("_k"))
    return songs.join(latest.select(F.col("_k.page_id").alias("page_id")), "page_id", "left_semi")


def corpus_from_pages(pages: DataFrame) -> DataFrame:
    """(artist, title, page_id, element_no, text): one row per lyric element of kept pages."""
    kept = latest_song_pages(pages)
    elems = kept.select(
        "artist", "title", "page_id",
        F.posexplode(elements_by_attr(F.col("html"), "id", "lyric-body-text")).alias("_pos", "_element"),
    )
    return elems.select(
        "artist", "title", "page_id", (F.col("_pos") + 1).cast("int").alias("element_no"),
        normalize_text(F.col("_element.text")).alias("text"),
    )


def lyrics_corpus_build(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Labelled lyrics corpus, written with one folder per artist below ``out_dir``, by default in the shared folder."""
    return partitioned(corpus_from_pages(read_table(spark, data_dir, "lyric_pages")), "artist", out_dir or scratch_path(spark, "lyrics"))


def extract_song_links(spark: SparkSession, data_dir: str, limit: int = 20) -> DataFrame:
    """First twenty song links of each artist index page."""
    pages = read_table(spark, data_dir, "lyric_pages").where(F.col("kind") == "index")
    cells = F.slice(elements_by_attr(F.col("html"), "class", "tal qx"), 1, limit)
    return pages.select("page_id", "artist", F.posexplode(cells).alias("_pos", "_element")).select(
        "page_id", "artist", (F.col("_pos") + 1).cast("int").alias("position"),
        F.col("_element.text").alias("title"),
        F.concat(F.lit(LINK_PREFIX), F.col("_element.href")).alias("url"),
    )


def _corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    return corpus_from_pages(read_table(spark, data_dir, "lyric_pages"))


def tokenize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lower-case word tokens of each corpus document, less English stop words."""
    return tx.tokenize(_corpus(spark, data_dir), "text").select(*DOC_IDS, "tokens")


def _counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return tx.term_counts(tx.tokenize(_corpus(spark, data_dir), "text"), DOC_IDS)


def term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Document-term counts over the lyrics corpus."""
    return _counts(spark, data_dir)


def top_terms(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """The hundred most frequent words per artist."""
    docs = tx.tokenize(_corpus(spark, data_dir), "text")
    counts = tx.term_counts(docs, ["artist", *DOC_IDS])
    return tx.top_terms(counts, "artist", k)


def _tfidf(corpus: DataFrame) -> DataFrame:
    docs = tx.tokenize(corpus, "text")
    counts = tx.term_counts(docs, DOC_IDS)
    n_docs = corpus.agg(F.count(F.lit(1)).alias("N"))
    return tx.tfidf(counts, DOC_IDS, tx.idf_table(counts, DOC_IDS, n_docs))


def tfidf_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smoothed, L2-normalised TF-IDF weight of each term in each document."""
    return _tfidf(_corpus(spark, data_dir))


def naive_bayes_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Multinomial naive Bayes parameters per artist and vocabulary term (alpha 1).

    Texts and weights are stored, as each is read several times and pages are costly to parse.
    """
    corpus = stored(_corpus(spark, data_dir).select(*DOC_IDS, "artist", "text"), "lyrics-texts")
    weights = stored(_tfidf(corpus).join(corpus.select(*DOC_IDS, "artist"), DOC_IDS), "lyrics-weights")
    return tx.naive_bayes_fit(weights, corpus.select(*DOC_IDS, "artist"), "artist", 1.0)


def undersample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Corpus balanced to the smallest artist's document count by a seeded choice."""
    corpus = _corpus(spark, data_dir)
    return fe.undersample(corpus, "artist", DOC_IDS, SAMPLE_SEED).select("artist", "title", *DOC_IDS, "text")


# ------------------------------------------------------------------ classifier


def save_artist_model(train: DataFrame, path: str) -> None:
    """Fit naive Bayes over TF-IDF and write it as tables below `path`.

    Vocabulary and IDF come from all training documents; then each artist is cut
    to the smallest one's number of documents by a seeded choice.
    """
    counts = tx.term_counts(tx.tokenize(train, "text"), DOC_IDS)
    idf = tx.idf_table(counts, DOC_IDS, train.agg(F.count(F.lit(1)).alias("N")))
    idf.write.parquet(f"{path}/idf")
    idf = train.sparkSession.read.parquet(f"{path}/idf")
    kept = fe.undersample(train.select(*DOC_IDS, "artist"), "artist", DOC_IDS, SAMPLE_SEED)
    model = tx.sparse_bayes_fit(tx.tfidf(counts, DOC_IDS, idf).join(kept, DOC_IDS), kept, "artist", idf.count())
    model.labels.write.parquet(f"{path}/labels")
    model.gains.write.parquet(f"{path}/gains")


def score_texts(docs: DataFrame, path: str) -> DataFrame:
    """Predicted artist of each document (DOC_IDS, text) by the model saved below `path`."""
    idf, labels, gains = (docs.sparkSession.read.parquet(f"{path}/{part}") for part in ("idf", "labels", "gains"))
    weights = tx.tfidf(tx.term_counts(tx.tokenize(docs, "text"), DOC_IDS), DOC_IDS, idf)
    return tx.sparse_bayes_predict(weights, docs, tx.SparseBayes(labels, gains), DOC_IDS, "artist")


def lyrics_artist_classifier(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Train on 75% of the artists' pages and predict the artist of held-out documents.

    The model is saved below `path` or, by default, in the shared folder.
    """
    path = path or scratch_path(spark, "artist-model")
    corpus = stored(corpus_from_pages(read_table(spark, data_dir, "artist_pages")), "artist-texts")
    train, test = fe.train_test_split(corpus, ["page_id"], 0.25, SPLIT_SEED)
    save_artist_model(train, path)
    return test.select(*DOC_IDS, "artist").join(score_texts(test.select(*DOC_IDS, "text"), path), DOC_IDS)


# ------------------------------------------------------------------ corpus kept up to date

STORED_PAGES = "title string, page_id long, fetched_at timestamp_ntz, texts array<string>, artist string"


def _stored_pages(spark: SparkSession, path: str, artists: list[str]) -> DataFrame:
    """The stored pages of these artists; no other artist's folder below `path` is listed or read."""
    found = existing_paths(spark, [f"{path}/{partition_folder('artist', a)}" for a in artists])
    if not found:
        return spark.createDataFrame([], STORED_PAGES)
    return spark.read.schema(STORED_PAGES).option("basePath", path).parquet(*found)


def apply_song_pages(batch: DataFrame, path: str) -> DataFrame:
    """Put newly fetched song pages into the corpus below `path`; returns (artist, pages, added, replaced, songs).

    The corpus keeps one page per artist and title and is partitioned by artist;
    only the folders of artists in the batch are read and rewritten.  Applying
    a batch again leaves the corpus as it is.
    """
    spark, latest = batch.sparkSession, F.struct("fetched_at", "page_id")
    rows = batch.where("kind = 'song'").select("artist", "title", "page_id", "fetched_at", "html")
    texts = F.transform(elements_by_attr(F.col("html"), "id", "lyric-body-text"), lambda e: normalize_text(e["text"]))
    chosen = rows.groupBy("artist", "title").agg(F.max(latest)["page_id"].alias("page_id"), F.count("*").alias("pages"))
    new = stored(rows.join(chosen.drop("artist", "title"), "page_id").withColumn("texts", texts).drop("html"), "song-pages")
    before = _stored_pages(spark, path, [artist for (artist,) in new.select("artist").distinct().collect()])
    # Null titles are one title, so the join compares them as equal.
    known = before.select(F.col("artist").alias("_a"), F.col("title").alias("_t"))
    same = (F.col("artist") == F.col("_a")) & F.col("title").eqNullSafe(F.col("_t"))
    marked = new.join(known, same, "left").withColumn("old", F.col("_a").isNotNull()).drop("_a", "_t")
    taken = new.select(F.col("artist").alias("_a"), F.col("title").alias("_t"))
    merged = before.withColumn("state", F.lit("kept")).join(taken, same, "left_anti").unionByName(
        marked.withColumn("state", F.when(F.col("old"), "replaced").otherwise("added")).drop("old"), allowMissingColumns=True
    )
    merged = stored(merged, "song-corpus")
    # Rows of an artist come together first, or every task would write a file for every artist.  The number of tasks
    # is given, as the time goes into opening files and Spark would join tasks by their size.
    merged.drop("state", "pages").repartition(spark.sparkContext.defaultParallelism, "artist").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("artist").parquet(path)
    return merged.groupBy("artist").agg(
        F.coalesce(F.sum("pages"), F.lit(0)).alias("pages"), F.count_if(F.col("state") == "added").alias("added"),
        F.count_if(F.col("state") == "replaced").alias("replaced"), F.count("*").alias("songs"),
    )


def read_song_corpus(spark: SparkSession, path: str) -> DataFrame:
    """The corpus below `path` in the rows of `corpus_from_pages`."""
    pages = spark.read.schema(STORED_PAGES).parquet(path)
    return pages.select("artist", "title", "page_id", F.posexplode("texts").alias("_pos", "text")).select(
        "artist", "title", "page_id", (F.col("_pos") + 1).alias("element_no"), "text"
    )


def lyrics_corpus_refresh(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Apply the song pages day by day to a corpus below `path`; what each day did per artist."""
    path = path or scratch_path(spark, "song-corpus")
    pages = read_table(spark, data_dir, "lyric_pages").where("kind = 'song'").withColumn("fetched_on", F.to_date("fetched_at"))
    done = []
    for (day,) in pages.select("fetched_on").distinct().orderBy("fetched_on").collect():
        done.append(apply_song_pages(pages.where(F.col("fetched_on") == day), path).select(F.lit(day).alias("fetched_on"), "*"))
    return reduce(DataFrame.unionByName, done) if done else spark.createDataFrame([], "fetched_on date, artist string, pages long, added long, replaced long, songs long")
