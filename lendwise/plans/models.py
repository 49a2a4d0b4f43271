"""Default models on ten application features: codes, feature vectors,
a keyed hold-out split, a decision tree and multinomial naive Bayes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lendwise.functions.columns import before_utc
from lendwise.operators.metrics import binary_metrics
from lendwise.operators.models import (CodeBook, as_array, assemble, category_codes, drop_incomplete,
                                       fit_naive_bayes, fit_tree, keyed_part, naive_bayes_parameters)
from lendwise.operators.versions import newest_rows
from lendwise.session import written
from lendwise.sources.tables import applications

KEY, LABEL = "SK_ID_CURR", "TARGET"
# The model features, in vector order.
FEATURES = ["NAME_EDUCATION_TYPE", "FLAG_CONT_MOBILE", "AMT_INCOME_TOTAL", "AMT_CREDIT",
            "NAME_INCOME_TYPE", "CNT_CHILDREN", "FLAG_OWN_CAR", "FLAG_OWN_REALTY",
            "NAME_HOUSING_TYPE", "OBS_30_CNT_SOCIAL_CIRCLE"]
TEXT_FEATURES = ["NAME_EDUCATION_TYPE", "NAME_INCOME_TYPE", "FLAG_OWN_CAR", "FLAG_OWN_REALTY",
                 "NAME_HOUSING_TYPE"]
SCORING_CUTOFF = "2023-12-01 00:00:00"


def _model_rows(df: DataFrame) -> DataFrame:
    return df.select(KEY, LABEL, *FEATURES)


def category_index_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Codes of the text features' values over every row, most frequent first."""
    return category_codes(applications(spark, folder), TEXT_FEATURES)


def feature_vector_assembly(spark: SparkSession, folder: str) -> DataFrame:
    """The ten features of each complete row as an array of doubles (codes fit on all rows)."""
    apps = applications(spark, folder)
    book = CodeBook.fit(apps, TEXT_FEATURES)
    encoded = book.encode(drop_incomplete(_model_rows(apps), FEATURES), FEATURES)
    return encoded.select(KEY, LABEL, F.array(*[F.col(c) for c in FEATURES]).alias("features"))


def keyed_holdout_split(spark: SparkSession, folder: str) -> DataFrame:
    """``train`` or ``test`` per row by a keyed hash of the application id (about 80/20)."""
    return applications(spark, folder).select(KEY, keyed_part(KEY).alias("part"))


def holdout_frames(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """Assembled training and test rows: complete rows, keyed split, codes fit on training rows.

    The coded rows are written once, by part; fitting reads them many times.
    """
    rows = drop_incomplete(_model_rows(applications(spark, folder)), FEATURES).withColumn("part", keyed_part(KEY))
    book = CodeBook.fit(rows.where(F.col("part") == "train"), TEXT_FEATURES)
    coded = written(book.encode(rows, FEATURES), "holdout")
    return tuple(assemble(coded.where(F.col("part") == part).drop("part"), FEATURES) for part in ("train", "test"))


def _predictions(model, test: DataFrame) -> DataFrame:
    return model.transform(test).select(KEY, LABEL, F.col("prediction").cast("int").alias("prediction"))


def decision_tree_holdout(spark: SparkSession, folder: str) -> DataFrame:
    """Hold-out predictions of a Gini tree (depth 5, 32 bins) fit on the training rows."""
    train, test = holdout_frames(spark, folder)
    return _predictions(fit_tree(train, LABEL), test)


def naive_bayes_holdout(spark: SparkSession, folder: str) -> DataFrame:
    """Hold-out predictions of multinomial naive Bayes (smoothing 1)."""
    train, test = holdout_frames(spark, folder)
    return _predictions(fit_naive_bayes(train, LABEL), test)


def holdout_accuracy(predictions: DataFrame) -> DataFrame:
    """``n_test`` and ``accuracy`` of a prediction table."""
    return predictions.agg(
        F.count(F.lit(1)).alias("n_test"),
        F.avg((F.col(LABEL) == F.col("prediction")).cast("double")).alias("accuracy"))


def class_one(scored: DataFrame) -> DataFrame:
    """Scored rows with ``score``, the model's probability of label 1 (0 if it never saw one)."""
    return scored.withColumn("score", F.coalesce(F.get(as_array("probability"), 1), F.lit(0.0)))


def threshold_table(scores: DataFrame, label: str = LABEL) -> DataFrame:
    """What each cut-off on ``score`` flags and catches, highest score first.

    Rows are counted per distinct score before the running sums; a tree has
    one score per leaf, so those run over a handful of rows.
    """
    counts = scores.groupBy("score").agg(F.count(F.lit(1)).alias("_rows"),
                                         F.count(F.when(F.col(label) == 1, 1)).alias("_positive"))
    down = Window.orderBy(F.col("score").desc())
    so_far = down.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    table = counts.select(
        F.row_number().over(down).alias("step"), "score", F.sum("_rows").over(so_far).alias("flagged"),
        F.sum("_positive").over(so_far).alias("caught"), F.sum("_positive").over(Window.partitionBy()).alias("_all"))
    return table.select("step", "score", "flagged", "caught", (F.col("caught") / F.col("flagged")).alias("precision"),
                        F.try_divide("caught", "_all").alias("recall"))


def default_threshold_table(spark: SparkSession, folder: str) -> DataFrame:
    """Held-out applications flagged and defaults caught at every cut-off of the tree's score."""
    train, test = holdout_frames(spark, folder)
    return threshold_table(class_one(fit_tree(train, LABEL).transform(test)))


def tree_binary_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Confusion counts, precision, recall, F1 and accuracy of the tree, label 1 positive."""
    pred = decision_tree_holdout(spark, folder)
    return binary_metrics(pred, F.col(LABEL) == 1, F.col("prediction") == 1, with_accuracy=True)


def naive_bayes_binary_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Confusion counts, precision, recall, F1 and accuracy of naive Bayes, label 1 positive."""
    pred = naive_bayes_holdout(spark, folder)
    return binary_metrics(pred, F.col(LABEL) == 1, F.col("prediction") == 1, with_accuracy=True)


def naive_bayes_class_parameters(spark: SparkSession, folder: str) -> DataFrame:
    """Naive Bayes class priors and per-feature log weights from the training rows."""
    rows = drop_incomplete(_model_rows(applications(spark, folder)), FEATURES)
    train = rows.where(keyed_part(KEY) == "train")
    book = CodeBook.fit(train, TEXT_FEATURES)
    return naive_bayes_parameters(book.encode(train, FEATURES), LABEL, FEATURES)


def majority_share(train: DataFrame, test: DataFrame) -> DataFrame:
    """One row: share of test rows whose label is the training rows' most frequent label.

    Built from per-label counts of both sides (a handful of rows); label
    count ties go to the smaller label.
    """
    train_n = train.groupBy(LABEL).agg(F.count(F.lit(1)).alias("_n_train"))
    test_n = test.groupBy(LABEL).agg(F.count(F.lit(1)).alias("_n_test"))
    both = train_n.join(test_n, LABEL, "full").fillna(0, ["_n_train", "_n_test"])
    return both.agg((F.max_by("_n_test", F.struct(F.col("_n_train"), -F.col(LABEL)))
                     / F.sum("_n_test")).alias("majority_share"))


def model_accuracy_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Hold-out accuracy of both models on one split, beside the majority-class share."""
    train, test = holdout_frames(spark, folder)
    share = majority_share(train, test).scalar()
    rows = []
    for name, model in (("decision_tree", fit_tree(train, LABEL)),
                        ("naive_bayes", fit_naive_bayes(train, LABEL))):
        acc = holdout_accuracy(_predictions(model, test))
        rows.append(acc.select(F.lit(name).alias("model"), "n_test", "accuracy",
                               share.alias("majority_share")))
    return rows[0].unionByName(rows[1])


def fit_and_score_new(spark: SparkSession, folder: str):
    """Fit the tree on latest versions received before the cutoff; score the later ones.

    Returns ``(code_book, tree_model, scores)``.
    """
    latest = newest_rows(applications(spark, folder), KEY, ["RECEIVED_AT", "AMT_INCOME_TOTAL", "AMT_CREDIT"],
                         [LABEL, *FEATURES])
    rows = (drop_incomplete(latest, FEATURES)
            .select(KEY, LABEL, before_utc("RECEIVED_AT", SCORING_CUTOFF).alias("old"), *FEATURES))
    rows = written(rows, "latest")
    book = CodeBook.fit(rows.where("old"), TEXT_FEATURES)
    coded = assemble(written(book.encode(rows, FEATURES), "scoring"), FEATURES)
    model = fit_tree(coded.where("old"), LABEL)
    scored = model.transform(coded.where("NOT old"))
    scores = class_one(scored).select(KEY, F.col("score").alias("probability"))
    scores = scores.select(KEY, (F.col("probability") > 0.5).cast("int").alias("prediction"), "probability")
    return book, model, scores


def default_scoring_new_applications(spark: SparkSession, folder: str) -> DataFrame:
    """Class-1 probability and prediction for applications received after the cutoff."""
    return fit_and_score_new(spark, folder)[2]


def score_new_applications(spark: SparkSession, folder: str, model_dir: str, scores_out: str) -> None:
    """Save the fitted tree and its code book, and write the scores as a parquet table."""
    book, model, scores = fit_and_score_new(spark, folder)
    model.write().save(f"{model_dir}/tree")
    book.table.select("column_name", "value", "code").write.mode("errorifexists").parquet(f"{model_dir}/codes")
    scores.write.mode("errorifexists").parquet(scores_out)


def decision_tree_model_export(spark: SparkSession, folder: str) -> DataFrame:
    """Split rules and feature importances of the tree fit on every complete row.

    ``kind`` is ``importance`` (one row per feature, ``position`` its vector
    index) or ``rule`` (one row per line of the tree's rule listing).
    """
    apps = applications(spark, folder)
    book = CodeBook.fit(apps, TEXT_FEATURES)
    coded = written(book.encode(drop_incomplete(_model_rows(apps), FEATURES), FEATURES), "training")
    model = fit_tree(assemble(coded, FEATURES), LABEL)
    importances = model.featureImportances.toArray()
    listing = model.toDebugString.splitlines()[1:]
    for j, name in enumerate(FEATURES):
        listing = [line.replace(f"feature {j} ", f"{name} ") for line in listing]
    out = ([("importance", j, name, float(importances[j]), None) for j, name in enumerate(FEATURES)]
           + [("rule", i, None, None, line.strip()) for i, line in enumerate(listing)])
    schema = T.StructType([T.StructField("kind", T.StringType()), T.StructField("position", T.IntegerType()),
                           T.StructField("feature", T.StringType()), T.StructField("importance", T.DoubleType()),
                           T.StructField("rule", T.StringType())])
    return spark.createDataFrame(out, schema)


# Reference SQL.
_SPLIT = "CASE WHEN (('0x' || substr(md5('45:' || SK_ID_CURR::VARCHAR), 1, 8))::BIGINT % 100) >= 80 " \
         "THEN 'test' ELSE 'train' END"


def _complete(prefix: str = "") -> str:
    return " AND ".join(f"{prefix}{c} IS NOT NULL" for c in FEATURES)


def _codes_sql(source: str) -> str:
    values = " UNION ALL ".join(f"SELECT '{c}' AS column_name, {c}::VARCHAR AS value FROM {source}"
                                for c in TEXT_FEATURES)
    return (f"v AS ({values}), c AS (SELECT column_name, value, count(*)::BIGINT AS n FROM v "
            "WHERE value IS NOT NULL GROUP BY ALL), codes AS (SELECT column_name, value, n, "
            "(row_number() OVER (PARTITION BY column_name ORDER BY n DESC, value) - 1)::INT AS code FROM c), "
            "ncodes AS (SELECT column_name, count(*)::INT AS k FROM codes GROUP BY 1)")


def _encoded_sql(source: str) -> str:
    joins = " ".join(f"LEFT JOIN codes k{i} ON k{i}.column_name = '{c}' AND k{i}.value = r.{c}::VARCHAR"
                     for i, c in enumerate(TEXT_FEATURES))
    exprs = []
    for c in FEATURES:
        if c in TEXT_FEATURES:
            i = TEXT_FEATURES.index(c)
            exprs.append(f"coalesce(k{i}.code, (SELECT k FROM ncodes WHERE column_name = '{c}'), 0)::DOUBLE AS {c}")
        else:
            exprs.append(f"r.{c}::DOUBLE AS {c}")
    return f"SELECT r.rid, r.SK_ID_CURR, r.TARGET, r.part, {', '.join(exprs)} FROM {source} r {joins}"


CATEGORY_INDEX_CODES_SQL = "WITH " + _codes_sql("loan_applications") + " SELECT column_name, value, n, code FROM codes"
KEYED_HOLDOUT_SPLIT_SQL = f"SELECT SK_ID_CURR, {_SPLIT} AS part FROM loan_applications"
FEATURE_VECTOR_ASSEMBLY_SQL = (
    "WITH a AS (SELECT *, row_number() OVER () AS rid, 'all' AS part FROM loan_applications), "
    + _codes_sql("loan_applications") + f", e AS ({_encoded_sql('a')} WHERE {_complete('r.')}) "
    "SELECT SK_ID_CURR, TARGET, [" + ", ".join(FEATURES) + "] AS features FROM e")
_NB_BASE = (
    f"WITH a AS (SELECT *, row_number() OVER () AS rid, {_SPLIT} AS part FROM loan_applications "
    f"WHERE {_complete()}), t AS (SELECT * FROM a WHERE part = 'train'), " + _codes_sql("t")
    + f", e AS ({_encoded_sql('a')}), "
    "cls AS (SELECT TARGET::INT AS class, count(*)::BIGINT AS n_c, "
    + ", ".join(f"sum({c}) AS s{j}" for j, c in enumerate(FEATURES)) + " FROM e WHERE part = 'train' GROUP BY 1), "
    "tot AS (SELECT sum(n_c) AS n, count(*) AS nc FROM cls), "
    "par AS (SELECT class, n_c, ln((n_c + 1) / (n + nc)) AS lp, "
    + ", ".join(f"ln((s{j} + 1) / (" + " + ".join(f"s{i}" for i in range(10)) + f" + 10)) AS w{j}"
                for j in range(10)) + " FROM cls, tot) ")
NAIVE_BAYES_HOLDOUT_SQL = (
    _NB_BASE + ", score AS (SELECT e.rid, e.SK_ID_CURR, e.TARGET, p.class, p.lp + "
    + " + ".join(f"e.{c} * p.w{j}" for j, c in enumerate(FEATURES)) + " AS s FROM e, par p WHERE e.part = 'test') "
    "SELECT SK_ID_CURR, TARGET, class AS prediction FROM score "
    "QUALIFY row_number() OVER (PARTITION BY rid ORDER BY s DESC, class) = 1")
NAIVE_BAYES_BINARY_METRICS_SQL = (
    "WITH p AS (" + NAIVE_BAYES_HOLDOUT_SQL + "), "
    "c AS (SELECT count(*) FILTER (WHERE TARGET = 1 AND prediction = 1)::BIGINT AS tp, "
    "count(*) FILTER (WHERE TARGET <> 1 AND prediction = 1)::BIGINT AS fp, "
    "count(*) FILTER (WHERE TARGET <> 1 AND prediction <> 1)::BIGINT AS tn, "
    "count(*) FILTER (WHERE TARGET = 1 AND prediction <> 1)::BIGINT AS fn FROM p), "
    "m AS (SELECT *, CASE WHEN tp + fp = 0 THEN 1.0 ELSE tp / (tp + fp) END::DOUBLE AS precision, "
    "CASE WHEN tp + fn = 0 THEN 1.0 ELSE tp / (tp + fn) END::DOUBLE AS recall FROM c) "
    "SELECT tp, fp, tn, fn, precision, recall, CASE WHEN precision + recall = 0 THEN 0.0 "
    "ELSE 2 * precision * recall / (precision + recall) END AS f1, "
    "CASE WHEN tp + fp + tn + fn = 0 THEN 0.0 ELSE (tp + tn) / (tp + fp + tn + fn) END::DOUBLE AS accuracy FROM m")
NAIVE_BAYES_CLASS_PARAMETERS_SQL = (
    _NB_BASE + "SELECT c.class, j.feature::INT AS feature, c.n_c, p.lp AS log_prior, "
    "[" + ", ".join(f"c.s{j}" for j in range(10)) + "][j.feature + 1]::DOUBLE AS feature_sum, "
    "[" + ", ".join(f"p.w{j}" for j in range(10)) + "][j.feature + 1] AS log_weight "
    "FROM cls c JOIN par p USING (class), range(10) j(feature)")
