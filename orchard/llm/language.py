"""Language identification by Bayesian fusion of several kinds of evidence.

For each language the log probability of a page is the sum of
- the likelihood of its text: character trigrams, trained on labelled rows;
- the likelihood of the language that its markup declares;
- a prior from its host, smoothed towards the host's domain, its address
  suffix and the whole corpus in turn.
Declarations and priors are learned from the pages themselves: one grouped
aggregation each sums what the texts alone say.  One more hypothesis, that the
text is in no language, gives every trigram the same probability.
"""

from __future__ import annotations

import re

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orchard.session import stored
from orchard.sources.tables import read_table

#: Trigrams are hashed to so many features.
FEATURES = 1 << 16
#: Labelled rows per language, on average, that the text model is trained on.
TRAINING_ROWS = 500
#: Neighbouring trigrams repeat each other's evidence; each counts as this much of an independent one.
INDEPENDENCE = 1 / 3
#: Prior of a text in no language.
NO_LANGUAGE = 1e-6
#: Pages' worth of trust in the level above when a host, domain or suffix has few pages.
SMOOTHING = 5.0
MARKUP = re.compile(r"<(script|style)\b.*?(?:</\1\s*>|$)|<!--.*?(?:-->|$)|<[^>]*(?:>|$)|&#?\w+;?", re.I | re.S)


def trigram_features(text: str) -> np.ndarray:
    """Feature numbers of the trigrams of lower-case letters, other runs of characters read as one space."""
    words = " ".join(re.findall(r"[^\W\d_]+", text.lower()))
    c = np.frombuffer(f" {words} ".encode("utf-32-le", "surrogatepass"), np.uint32)
    mixed = (c[:-2] * np.uint32(0x9E3779B1)) ^ (c[1:-1] * np.uint32(0x85EBCA77)) ^ (c[2:] * np.uint32(0xC2B2AE3D))
    return (mixed * np.uint32(0x27D4EB2F) >> np.uint32(16)) if words else np.zeros(0, np.uint32)


class TextModel:
    """Trigram log probabilities by language, of a fixed size whatever it was trained on."""

    def __init__(self, languages: list[str], log_probs: np.ndarray) -> None:
        self.languages, self.log_probs = languages, log_probs

    def log_likelihoods(self, text: str | None) -> np.ndarray:
        """One per language and, last, that of no language; all 0 without letters."""
        seen = trigram_features(text or "")
        total = np.append(self.log_probs[seen].sum(0, dtype=float), -len(seen) * np.log(FEATURES))
        return total * INDEPENDENCE


def train_text_model(labelled: DataFrame, text_col: str, label_col: str, rows: int = TRAINING_ROWS) -> TextModel:
    """Fit trigram probabilities on about `rows` rows of each label, drawn by a hash of the text.

    Rows without a text or label are ignored.  Tasks send feature counts, whose
    number is bounded by languages x FEATURES.
    """
    labelled = labelled.where(F.col(label_col).isNotNull() & F.col(text_col).isNotNull())
    sizes = {r[0]: r[1] for r in labelled.groupBy(label_col).count().collect()}
    languages = sorted(sizes)
    if not languages:
        return TextModel([], np.zeros((FEATURES, 0), np.float32))
    share = F.create_map(*[F.lit(x) for k in languages for x in (k, min(1.0, rows / sizes[k]))])
    draw = F.pmod(F.xxhash64(text_col), F.lit(1_000_003)) / 1_000_003
    drawn = labelled.where(draw < share[F.col(label_col)]).select(F.col(label_col).alias("label"), F.col(text_col).alias("body"))

    def count(batches):
        counts = np.zeros((len(languages), FEATURES), np.int64)
        for batch in batches:
            for label, text in zip(batch["label"], batch["body"], strict=True):
                counts[languages.index(label)] += np.bincount(trigram_features(text), minlength=FEATURES)
        which, feature = np.nonzero(counts)
        yield pd.DataFrame({"which": which, "feature": feature, "n": counts[which, feature]})

    sums = drawn.mapInPandas(count, "which long, feature long, n long").groupBy("which", "feature").agg(F.sum("n").alias("n")).toPandas()
    counts = np.full((FEATURES, len(languages)), 0.05)
    counts[sums["feature"], sums["which"]] += sums["n"]
    return TextModel(languages, np.log(counts / counts.sum(0)).astype(np.float32))


def declared_language(html: Column) -> Column:
    """Primary language tag in the html element's lang attribute, lower-case; empty if there is none."""
    return F.lower(F.regexp_extract(html, r"(?is)<html\b[^>]*?\slang\s*=\s*[\"']?([a-z]{2,3})\b", 1))


def host_of(url: Column) -> Column:
    """Host name of an address, lower-case, without user and port; empty if there is none."""
    return F.lower(F.regexp_extract(url, r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]+)", 1))


def _sums(table: DataFrame, level: str, column: str, wide: int) -> DataFrame:
    return table.groupBy(level).agg(F.array(*[F.sum(F.col(column)[k]) for k in range(wide)]).alias(f"{level}_sums"))


def _smoothed(sums: Column, parent: Column) -> Column:
    """Shares of the sums, drawn towards those of the level above."""
    total = F.aggregate(sums, F.lit(0.0), lambda s, x: s + x)
    return F.zip_with(sums, parent, lambda n, p: (F.greatest(n, F.lit(0.0)) + SMOOTHING * p) / (total + SMOOTHING))


def _host_priors(evidence: DataFrame, totals: Column, wide: int) -> DataFrame:
    """(host, host_sums, prior of its domain): each level smoothed towards the one above."""
    parts = F.split("host", r"\.")
    domain = F.array_join(F.slice(parts, F.greatest(F.size(parts) - 1, F.lit(1)), 2), ".")
    hosts = _sums(evidence, "host", "shares", wide).withColumn("domain", domain)
    domains = _sums(hosts, "domain", "host_sums", wide).withColumn("suffix", F.substring_index("domain", ".", -1))
    suffixes = _sums(domains, "suffix", "domain_sums", wide)
    uniform = F.transform(totals, lambda _: F.lit(1.0 / wide))
    suffixes = suffixes.select("suffix", _smoothed(F.col("suffix_sums"), _smoothed(totals, uniform)).alias("above"))
    domains = domains.join(suffixes, "suffix").select("domain", _smoothed(F.col("domain_sums"), F.col("above")).alias("above"))
    return hosts.join(domains, "domain").select("host", "host_sums", "above")


def identify_language(rows: DataFrame, model: TextModel, markup: bool = False) -> DataFrame:
    """Add language, probability and text_language to rows of (.., body, declared, host); body is left out.

    `declared` and `host` may be null or empty, which is no evidence.  With
    `markup`, tags, scripts and comments are cut from the body first.
    `language` is null where no language is as likely as none at all, and where
    the text is null or has no letters; `text_language` is what the text alone
    says.  A page's own text is taken out of the host's and declaration's sums,
    so it does not count twice.
    """
    names, none = model.languages, F.lit(None).cast("string")
    if not names:
        return rows.drop("body", "declared", "host").select("*", none.alias("language"), F.lit(0.0).alias("probability"), none.alias("text_language"))
    shared, wide = rows.sparkSession.sparkContext.broadcast(model), len(names)

    @F.pandas_udf("array<double>")
    def likelihoods(texts: pd.Series) -> pd.Series:
        return pd.Series([shared.value.log_likelihoods(MARKUP.sub(" ", t) if markup and t else t) for t in texts])

    declared = F.lower(F.coalesce("declared", F.lit("")))
    evidence = rows.select(
        *[c for c in rows.columns if c not in ("body", "declared", "host")],
        F.when(declared.isin(names), declared).otherwise("").alias("declared"),
        F.coalesce("host", F.lit("")).alias("host"),
        likelihoods("body").alias("fit"),
    )
    evidence = stored(evidence, "evidence")
    lettered = F.exists("fit", lambda x: x != 0)
    odds = F.transform(F.slice("fit", 1, wide), lambda x: F.exp(x - F.array_max(F.slice("fit", 1, wide))))
    shares = F.transform(odds, lambda x: F.when(lettered, x / F.aggregate(odds, F.lit(0.0), lambda s, y: s + y)).otherwise(0.0))
    evidence = evidence.withColumn("shares", shares)
    totals = F.array(*[F.lit(float(x or 0)) for x in evidence.select(*[F.sum(F.col("shares")[k]) for k in range(wide)]).first()])
    # How often pages in a language declare what this page declares.
    says = F.zip_with(
        F.zip_with("declared_sums", "shares", lambda n, own: F.greatest(n - own, F.lit(0.0)) + 0.1),
        F.zip_with(totals, "shares", lambda n, own: F.greatest(n - own, F.lit(0.0)) + 0.1 * (wide + 1)),
        lambda n, total: F.log(n / total),
    )
    prior = _smoothed(F.zip_with("host_sums", "shares", lambda n, own: F.greatest(n - own, F.lit(0.0))), F.col("above"))
    known = F.zip_with(says, F.transform(prior, lambda x: F.log(x)), lambda a, b: a + b)
    scores = F.zip_with("fit", F.concat(known, F.array(F.lit(float(np.log(NO_LANGUAGE))))), lambda a, b: a + b)
    fused = evidence.join(_host_priors(evidence, totals, wide), "host").join(_sums(evidence, "declared", "shares", wide), "declared")
    fused = fused.withColumn("scores", scores).withColumn("best", F.array_max("scores"))
    label = F.array(*[F.lit(n) for n in names], none)

    def most_likely(values: str) -> Column:
        return F.when(lettered, F.element_at(label, F.array_position(values, F.array_max(values)).cast("int")))

    return fused.select(
        *[c for c in evidence.columns if c not in ("declared", "host", "fit", "shares")],
        most_likely("scores").alias("language"),
        (1 / F.aggregate("scores", F.lit(0.0), lambda s, x: s + F.exp(x - F.col("best")))).alias("probability"),
        most_likely("fit").alias("text_language"),
    )


def page_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every page, from its text, markup, address suffix and host; the text model learns from labelled documents."""
    model = train_text_model(read_table(spark, folder, "documents"), "text", "lang")
    pages = read_table(spark, folder, "pages")
    rows = pages.select("page_id", "url", F.col("html").alias("body"), declared_language(F.col("html")).alias("declared"), host_of(F.col("url")).alias("host"))
    return identify_language(rows, model, markup=True)


def keep_documents_in_a_language(
    docs: DataFrame, text_col: str = "text", lang_col: str = "lang", source_col: str = "source"
) -> DataFrame:
    """The rows of `docs`, all columns, whose text is in a language; the source stands for a host, the label for a declaration.

    Rows go whose text is null, has no letters or fits no language that `lang_col` names.
    """
    held = stored(docs.select(F.monotonically_increasing_id().alias("row_tag"), F.struct("*").alias("doc")), "numbered")
    doc = F.col("doc")
    model = train_text_model(held.select(doc[text_col].alias("body"), doc[lang_col].alias("label")), "body", "label")
    rows = held.select("row_tag", doc[text_col].alias("body"), doc[lang_col].alias("declared"), doc[source_col].alias("host"))
    gone = identify_language(rows, model).where("language IS NULL").select("row_tag")
    return held.join(gone, "row_tag", "left_anti").select("doc.*")
