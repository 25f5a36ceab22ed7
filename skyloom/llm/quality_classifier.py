"""Document quality from two classifiers that teach each other.

One sees only the text, the other only facts about the page it came from.  Both start from the labelled
documents.  In each round, each gives the other its surest verdicts on unlabelled documents as new
labels.  At the end a third, small model calibrates both and combines them into one score.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyloom.llm.common import WORD, documents, stored
from skyloom.llm.quality_rules import measure

VIEWS = ("text", "page")


def text_view(docs: DataFrame) -> DataFrame:
    """(doc_id, lang, source, text_facts): how the text is written, and which words it uses, as one vector."""
    share = lambda n: F.coalesce(F.col(n) / F.greatest("n_words", F.lit(1)), F.lit(0.0))
    known = measure(docs.select("doc_id", "lang", "source", F.coalesce("text", F.lit("")).alias("text"))).select(
        "doc_id", "lang", "source", F.regexp_extract_all(F.lower("text"), F.lit(WORD), F.lit(0)).alias("words"),
        *[F.least(share(n), F.lit(12.0)).alias(n) for n in ("n_symbols", "n_dup_lines", "n_repeat_words", "n_doubled", "word_chars")],
        F.least(F.regexp_count("text", F.lit("[A-Z]{4}|!!")) / F.greatest("n_words", F.lit(1)), F.lit(2.0)).alias("loud"),
        F.log1p("n_words").alias("size"))
    hashed = HashingTF(inputCol="words", outputCol="hashed", numFeatures=1024, binary=True).transform(known)
    facts = ["n_symbols", "n_dup_lines", "n_repeat_words", "n_doubled", "word_chars", "loud", "size", "hashed"]
    return VectorAssembler(inputCols=facts, outputCol="text_facts").transform(hashed).select("doc_id", "lang", "source", "text_facts")


def page_tags(pages: DataFrame) -> DataFrame:
    """(doc_id, tags) from pages whose url ends in a document's number: parts of the host, and what follows the path.

    Of several pages of one document, the one with the smallest page_id counts.
    """
    host = F.regexp_extract("url", r"://([^/?#]*)", 1)
    number = F.regexp_extract("url", r"/(\d{1,18})(?:\.\w+|/)?(?:[?#].*)?$", 1)
    tags = F.concat(F.split(host, r"[.-]"), F.array(F.regexp_extract("url", r"[?#]([^=]*)", 0)))
    return pages.where(number != "").groupBy(number.cast("long").alias("doc_id")).agg(F.min_by(tags, "page_id").alias("tags"))


def page_view(docs: DataFrame, tags: DataFrame) -> DataFrame:
    """Adds page_facts: language, source and tags as a vector; documents without tags have the first two."""
    own = F.array(F.concat(F.lit("lang="), F.coalesce("lang", F.lit(""))), F.concat(F.lit("source="), F.coalesce("source", F.lit(""))))
    known = docs.withColumn("own", own).join(tags, "doc_id", "left").select(
        "doc_id", "text_facts", F.concat("own", F.coalesce("tags", F.array().cast("array<string>"))).alias("all"))
    return HashingTF(inputCol="all", outputCol="page_facts", numFeatures=2048, binary=True).transform(known).drop("all")


def chance(column: str) -> Column:
    return vector_to_array(column)[1]


@dataclass
class QualityModel:
    text: LogisticRegressionModel
    page: LogisticRegressionModel
    both: LogisticRegressionModel

    def views(self, rows: DataFrame) -> DataFrame:
        """Adds text_score and page_score, and their log-odds as the vector `odds`."""
        for view in VIEWS:
            model = getattr(self, view).setFeaturesCol(f"{view}_facts").setProbabilityCol("p").setRawPredictionCol("r").setPredictionCol("c")
            rows = model.transform(rows).withColumn(f"{view}_score", chance("p")).drop("p", "r", "c")
        odds = {f"{v}_odds": F.log((F.col(f"{v}_score") + 1e-4) / (1 - F.col(f"{v}_score") + 1e-4)) for v in VIEWS}
        return VectorAssembler(inputCols=list(odds), outputCol="odds").transform(rows.withColumns(odds)).drop(*odds)


def co_train(
    rows: DataFrame, rounds: int = 2, sure: float = 0.95, iterations: int = 40,
) -> QualityModel:
    """Trains on rows (doc_id, text_facts, page_facts, quality); quality is null for unlabelled documents.

    Each round judges all unlabelled documents, and every sure verdict teaches the other view.  A fifth of
    the labelled documents is kept for calibration.
    """
    fit = lambda data, facts: LogisticRegression(featuresCol=facts, labelCol="label", regParam=0.01, maxIter=iterations).fit(data)
    kept = F.pmod(F.xxhash64("doc_id"), F.lit(5)) == 0
    known = rows.where(F.col("quality").isNotNull() & ~kept)
    taught = {v: known.withColumn("label", F.col("quality").cast("double")) for v in VIEWS}
    for n in range(rounds + 1):
        models = {v: fit(taught[v], f"{v}_facts") for v in VIEWS}
        if n == rounds:
            break
        model = QualityModel(models["text"], models["page"], models["text"])
        judged = model.views(rows.where("quality is null")).drop("odds")
        for v, other in zip(VIEWS, reversed(VIEWS), strict=True):
            score = F.col(f"{other}_score")
            new = judged.where((score > sure) | (score < 1 - sure)).withColumn("label", (score > 0.5).cast("double"))
            taught[v] = known.withColumn("label", F.col("quality").cast("double")).unionByName(new.select(*known.columns, "label"))
    model = QualityModel(models["text"], models["page"], models["text"])
    checks = model.views(rows.where(F.col("quality").isNotNull() & kept)).withColumn("label", F.col("quality").cast("double"))
    model.both = fit(checks, "odds")
    return model


def quality_facts(docs: DataFrame, pages: DataFrame, labels: DataFrame) -> DataFrame:
    """(doc_id, text_facts, page_facts, quality) of every document; quality is null without a label."""
    labelled = labels.where("quality is not null and doc_id is not null").groupBy("doc_id").agg(F.max("quality").alias("quality"))
    return stored(page_view(text_view(docs), page_tags(pages)).join(labelled, "doc_id", "left"), "quality-facts")


def score_quality(docs: DataFrame, pages: DataFrame, labels: DataFrame, keep: float = 0.5) -> DataFrame:
    """Quality of every document: doc_id, score (0 to 1), kept (score of at least `keep`), text_score and page_score.

    The classifiers learn from all documents, with and without labels.  Null and empty texts are judged by
    their page and their lack of words.  An empty table gives no rows.  Without labels of both kinds there is
    nothing to learn from, and training fails.
    """
    rows = quality_facts(docs, pages, labels)
    if rows.isEmpty():
        return rows.select("doc_id", *[F.lit(None).cast(kind).alias(name) for name, kind in (
            ("score", "double"), ("kept", "boolean"), ("text_score", "double"), ("page_score", "double"))])
    model = co_train(rows)
    scored = model.both.setFeaturesCol("odds").transform(model.views(rows))
    return scored.select("doc_id", chance("probability").alias("score"), (chance("probability") >= keep).alias("kept"), "text_score", "page_score")


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, from its text and its page."""
    table = lambda name: spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
    return score_quality(documents(spark, folder), table("pages"), table("labels"))
