"""Text models that stand in for model calls: category and size from a site's visible text,
and which domains behave like e-mail services.

Training and scoring run as Spark ML pipelines (tokenizer, hashed term frequencies, then
naive Bayes for the category and IDF with multinomial logistic regression for the size),
distributed over the labelled domains. A fixed
fifth of the labelled domains, chosen by a hash of the domain string, is held out of
training so the quality can be measured.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, NaiveBayes
from pyspark.ml.feature import IDF, HashingTF, RegexTokenizer, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadforge.config import SIZES
from leadforge.functions.values import category_ok, domain_key, is_pending, size_rank
from leadforge.operators.leads import pending_domains
from leadforge.operators.probes import probe_texts, snippets
from leadforge.operators.results import latest_result_per_domain
from leadforge.session import materialize, run_folder

HOLDOUT_BUCKETS = 5
NUM_FEATURES = 1 << 14


def is_held_out(domain) -> F.Column:
    """The fixed fifth of domains kept out of training."""
    return F.pmod(F.xxhash64(domain), F.lit(HOLDOUT_BUCKETS)) == 0


def reachable_snippets(attempts: DataFrame) -> DataFrame:
    """4000-character snippets of reachable domains, checkpointed: training and scoring both read them."""
    s = snippets(probe_texts(attempts)).filter(F.col("website_status") == "reachable")
    return materialize(s.select("domain", F.col("snippet_4000").alias("text")))


@dataclass
class TextModel:
    """A fitted text classifier and the label of each class index."""

    model: PipelineModel
    labels: list[str]


# L2 strength of the size model: the size signal in the text is weak, so it stays close to the prior.
SIZE_REG_PARAM = 0.1


def reread(model: PipelineModel, spark: SparkSession) -> PipelineModel:
    """The model as written to a new run folder and read back, without the summary of its training.

    The summary of a model of two classes holds the session, which can't be sent to tasks once the
    session has observed a query's metrics.
    """
    path = run_folder(spark, "text_model")
    model.write().save(path)
    return PipelineModel.load(path)


def _tokens_and_counts() -> list:
    return [
        RegexTokenizer(inputCol="text", outputCol="words", pattern=r"[^\p{L}\p{N}]+", toLowercase=True),
        HashingTF(inputCol="words", outputCol="tf", numFeatures=NUM_FEATURES),
    ]


def _pipeline(target: str) -> Pipeline:
    """Category: multinomial naive Bayes on term counts, one pass over the data. Size: logistic
    regression on TF-IDF, whose calibrated probabilities give a good median bucket."""
    if target == "category":
        stages = _tokens_and_counts() + [NaiveBayes(featuresCol="tf", modelType="multinomial", smoothing=1.0)]
    else:
        stages = _tokens_and_counts() + [
            IDF(inputCol="tf", outputCol="features", minDocFreq=2),
            LogisticRegression(family="multinomial", maxIter=30, regParam=SIZE_REG_PARAM, elasticNetParam=0.0),
        ]
    return Pipeline(stages=stages)


def labelled_texts(results: DataFrame, attempts: DataFrame, label: str, snips: DataFrame | None = None) -> DataFrame:
    """Current 'ok' answers with a valid label, joined to the domain's reachable snippet."""
    cur = latest_result_per_domain(results).filter(F.col("outcome") == "ok")
    if label == "category":
        cur = cur.filter(category_ok(F.col("category"))).select("domain", F.col("category").alias("label_text"))
    else:
        cur = cur.filter(size_rank(F.col("company_size")).isNotNull()).select(
            "domain", F.col("company_size").alias("label_text")
        )
    return cur.join(snips if snips is not None else reachable_snippets(attempts), "domain")


def fit_text_model(labelled: DataFrame, target: str) -> TextModel:
    """Fit on the labelled domains outside the held-out fifth; ``target`` is 'category' or 'size'."""
    train = labelled.filter(~is_held_out(F.col("domain"))).cache()
    indexer = StringIndexer(inputCol="label_text", outputCol="label", stringOrderType="alphabetAsc").fit(train)
    model = _pipeline(target).fit(indexer.transform(train))
    return TextModel(reread(model, labelled.sparkSession), list(indexer.labelsArray[0]))


def _predict(tm: TextModel, texts: DataFrame) -> DataFrame:
    out = tm.model.transform(texts)
    probs = vector_to_array(F.col("probability"))
    names_col = F.array(*[F.lit(n) for n in tm.labels])
    return out.select("*", probs.alias("probs"), names_col.alias("names"))


def evaluate_category(model: TextModel, labelled: DataFrame) -> DataFrame:
    """Held-out accuracy against the share of the most common held-out label."""
    held = labelled.filter(is_held_out(F.col("domain")))
    pred = _predict(model, held).select("label_text", F.element_at("names", F.col("prediction").cast("int") + 1).alias("p"))
    acc = pred.agg(F.avg((F.col("p") == F.col("label_text")).cast("double")).alias("accuracy"), F.count(F.lit(1)).alias("n"))
    top = held.groupBy("label_text").count().agg(F.max("count").alias("top"))
    one = F.lit(0).alias("k")
    return acc.select("*", one).join(top.select("*", one), "k").select(
        "accuracy", (F.col("top") / F.col("n")).alias("majority_share"), "n"
    )


def _pending_reachable(leads: DataFrame, snips: DataFrame) -> DataFrame:
    return pending_domains(leads).select("domain").join(snips, "domain")


def learn_category_from_text(results: DataFrame, attempts: DataFrame, leads: DataFrame) -> DataFrame:
    """Predicted category and its probability for pending domains with a reachable site."""
    snips = reachable_snippets(attempts)
    model = fit_text_model(labelled_texts(results, attempts, "category", snips), "category")
    pred = _predict(model, _pending_reachable(leads, snips))
    idx = F.col("prediction").cast("int")
    return pred.select(
        "domain",
        F.element_at("names", idx + 1).alias("predicted_category"),
        F.element_at("probs", idx + 1).alias("score"),
    )


def _median_rank(names_col, probs_col):
    """Bucket rank at the median of the predicted distribution (it minimises expected absolute error)."""
    ranks = F.transform(names_col, lambda n: F.array_position(F.array(*[F.lit(s) for s in SIZES]), n))
    pairs = F.array_sort(F.arrays_zip(ranks.alias("r"), probs_col.alias("p")))
    cum = F.transform(pairs, lambda x, i: F.struct(x["r"].alias("r"), F.aggregate(F.slice(pairs, 1, i + 1), F.lit(0.0), lambda acc, y: acc + y["p"]).alias("c")))
    return F.filter(cum, lambda x: x["c"] >= 0.5)[0]["r"].cast("int")


def _size_predictions(model: TextModel, texts: DataFrame) -> DataFrame:
    pred = _predict(model, texts)
    rank = _median_rank(F.col("names"), F.col("probs"))
    sizes = F.array(*[F.lit(s) for s in SIZES])
    names_ranks = F.transform(F.col("names"), lambda n: F.array_position(sizes, n))
    score = F.aggregate(
        F.arrays_zip(names_ranks.alias("r"), F.col("probs").alias("p")), F.lit(0.0),
        lambda acc, x: acc + F.when(x["r"] == F.col("size_rank"), x["p"]).otherwise(F.lit(0.0)),
    )
    return pred.withColumn("size_rank", rank).withColumn("score", score)


def evaluate_size(model: TextModel, labelled: DataFrame) -> DataFrame:
    """Held-out mean absolute rank error against always predicting the held-out median bucket."""
    held = labelled.filter(is_held_out(F.col("domain"))).withColumn("true_rank", size_rank(F.col("label_text")))
    pred = _size_predictions(model, held)
    med = held.agg(F.percentile("true_rank", 0.5).alias("m")).select(F.floor("m").cast("int").alias("m"), F.lit(0).alias("k"))
    j = pred.select("true_rank", "size_rank", F.lit(0).alias("k")).join(med, "k")
    return j.agg(
        F.avg(F.abs(F.col("size_rank") - F.col("true_rank"))).alias("mae"),
        F.avg(F.abs(F.col("m") - F.col("true_rank"))).alias("median_mae"),
        F.count(F.lit(1)).alias("n"),
    )


def learn_size_from_text(results: DataFrame, attempts: DataFrame, leads: DataFrame) -> DataFrame:
    """Predicted size bucket, its rank and probability for pending domains with a reachable site."""
    snips = reachable_snippets(attempts)
    model = fit_text_model(labelled_texts(results, attempts, "size", snips), "size")
    pred = _size_predictions(model, _pending_reachable(leads, snips))
    sizes = F.array(*[F.lit(s) for s in SIZES])
    return pred.select(
        "domain", F.element_at(sizes, F.col("size_rank")).alias("predicted_size"), "size_rank", "score"
    )


def email_domain_features(leads: DataFrame, attempts: DataFrame) -> DataFrame:
    """Per domain key: lead volume, spread over countries, the stated flag and mail words on the site."""
    rows = leads.dropDuplicates(["lead_id"]).select(
        domain_key(F.col("domain")).alias("domain_key"), "country", "email_provider", "category"
    ).filter(F.col("domain_key").isNotNull() & (F.col("domain_key") != ""))
    per = rows.groupBy("domain_key").agg(
        F.count(F.lit(1)).alias("leads"),
        F.approx_count_distinct("country", 0.05).alias("countries"),
        F.avg(F.when(~is_pending(F.col("category")), (F.col("email_provider") == "Yes").cast("double"))).alias("stated_yes"),
    )
    text = reachable_snippets(attempts).select(
        domain_key(F.col("domain")).alias("domain_key"),
        F.size(F.regexp_extract_all(F.lower(F.col("text")), F.lit(r"\b(inbox|e-?mail|mailbox|webmail|spam)\b"), 0)).alias("mail_words"),
    ).groupBy("domain_key").agg(F.max("mail_words").alias("mail_words"))
    return per.join(text, "domain_key", "left").fillna({"mail_words": 0}).withColumn(
        "mail_name", F.col("domain_key").rlike("mail|post|inbox|letter|mbox").cast("double")
    )


def learn_email_provider_domains(leads: DataFrame, providers: DataFrame, attempts: DataFrame) -> DataFrame:
    """Score every domain key for behaving like an e-mail service, trained on the listed services.

    Listed services are the positives; classified company domains whose answer says
    they are not a mail service are the negatives. Unlisted domains scoring above 0.5
    are flagged for review.
    """
    feats = email_domain_features(leads, attempts).withColumn("log_leads", F.log1p("leads")).withColumn(
        "log_countries", F.log1p("countries")
    )
    listed = providers.select(F.lower("provider_domain").alias("domain_key"), F.lit(1.0).alias("listed")).distinct()
    data = feats.join(listed, "domain_key", "left").withColumn("is_listed", F.col("listed").isNotNull())
    label = F.when(F.col("is_listed"), F.lit(1.0)).when(F.col("stated_yes") == 0.0, F.lit(0.0))
    train = data.withColumn("label", label).filter(F.col("label").isNotNull())
    assembler = VectorAssembler(inputCols=["log_leads", "log_countries", "mail_name", "mail_words"], outputCol="features")
    lr = LogisticRegression(maxIter=50, regParam=0.01)
    model = reread(Pipeline(stages=[assembler, lr]).fit(train), leads.sparkSession)
    scored = model.transform(data).select(
        "domain_key", "leads", "countries", "stated_yes", "mail_words", "is_listed",
        vector_to_array(F.col("probability"))[1].alias("score"),
    )
    return scored.withColumn("flagged", ~F.col("is_listed") & (F.col("score") > 0.5))
