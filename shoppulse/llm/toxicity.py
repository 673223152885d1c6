"""Toxicity by a chain of linear classifiers.

The categories are predicted one after another, and each model also sees the
probabilities of the categories before it.  For training, those come from
models that did not see the row (out-of-fold), so that later models learn how
reliable they are on new texts.  Features are word beginnings that labelled
rows show to matter; a text has one or it has not, however long it is.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoppulse.llm.tables import materialise, read_table, temporary_tables
from shoppulse.llm.textbytes import sliced, text_bytes, words

#: Label columns in the order of the chain; the last one decides.
CATEGORIES = ("quality", "toxic")
#: Labelled rows used for training, at most, picked by a hash of their id.
TRAINING_ROWS = 20_000
#: Features kept for each category, at most, and the evidence (G statistic) each needs.
FEATURES, LEAST_EVIDENCE = 1000, 15.0
#: A word counts by its first characters, an end mark included.
BEGINNINGS = (4, 5, 6, 7, 8)
FOLDS = 3
THRESHOLD = 0.5
BATCH_BYTES = 1 << 20

#: ASCII bytes that are neither digits nor letters stand between words.
SEPARATES = np.array([b < 0x80 and not chr(b).isalnum() for b in range(256)])


def _features(column: pa.Array, known: pa.Array | None = None) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """The word beginnings of a batch, or the ``known`` ones, and sorted pairs
    (row, number of the beginning), each once."""
    data, starts = text_bytes(column)
    found, row = words(data, starts, SEPARATES)
    coded = found.dictionary_encode()
    marked = pc.binary_join_element_wise(pc.utf8_lower(coded.dictionary.cast(pa.string())), "$", "")
    cuts = pa.chunked_array([pc.utf8_slice_codeunits(marked, 0, n) for n in BEGINNINGS]).combine_chunks()
    cuts = cuts.dictionary_encode()
    names, numbers, word = cuts.dictionary, cuts.indices.to_numpy(), coded.indices.to_numpy()
    if known is not None:
        names, numbers = known, pc.index_in(names, known).fill_null(-1).to_numpy()[numbers]
    numbers = numbers.reshape(len(BEGINNINGS), -1).astype(np.int64)
    telling = (numbers >= 0).any(axis=0)[word]
    # Each text counts a word, and then a beginning, once.
    distinct, spread = max(numbers.shape[1], 1), max(len(names), 1)
    row, word = np.divmod(np.unique(row[telling] * distinct + word[telling]), distinct)
    pairs = (row * spread + numbers[:, word])[numbers[:, word] >= 0]
    return names, *np.divmod(np.unique(pairs), spread)


def _counted(labelled: DataFrame, categories) -> DataFrame:
    """Texts that have each feature: all of them, and the positive ones by category."""
    names = ["texts", *categories]

    def count(batches):
        for batch in sliced(batches, "text", BATCH_BYTES):
            features, row, feature = _features(batch.column("text"))
            columns = [np.bincount(feature, minlength=len(features))]
            for name in categories:
                positive = batch.column(name).to_numpy(zero_copy_only=False)
                columns.append(np.bincount(feature, weights=positive[row], minlength=len(features)))
            yield pa.RecordBatch.from_arrays(
                [features, *[pa.array(c.astype(np.int64)) for c in columns]], ["feature", *names])

    counts = labelled.select("text", *categories).mapInArrow(
        count, "feature string, " + ", ".join(f"`{n}` long" for n in names))
    return counts.groupBy("feature").agg(*[F.sum(n).alias(n) for n in names])


def _telling(counts: DataFrame, category: str, rows: int, positive: int) -> list[str]:
    """Features that split ``category`` best, by the G statistic of their 2 x 2 table."""
    has, both = F.col("texts"), F.col(category)

    def part(seen, expected):
        return F.when(seen > 0, seen * F.log(seen / expected)).otherwise(0.0)

    evidence = 2 * (
        part(both, has * positive / rows) + part(has - both, has * (rows - positive) / rows)
        + part(positive - both, (rows - has) * positive / rows)
        + part(rows - has - positive + both, (rows - has) * (rows - positive) / rows))
    best = counts.withColumn("evidence", evidence).where(F.col("evidence") >= LEAST_EVIDENCE)
    return [r.feature for r in best.orderBy(F.desc("evidence"), "feature").limit(FEATURES).collect()]


def train(labelled: DataFrame, categories=CATEGORIES) -> dict:
    """Fit the chain on ``labelled``: ``text`` and a 0/1 column per category.

    Returns the ``features`` and, per category, an intercept and weights: one
    for each feature, then one for each earlier category.  A category whose
    labels are all equal is predicted as that label.
    """
    rows = labelled.count()
    positives = labelled.agg(*[F.sum(c).alias(c) for c in categories]).first()
    mixed = [c for c in categories if rows and 0 < positives[c] < rows]
    chain = {c: (np.inf if rows and positives[c] == rows else -np.inf, None) for c in categories}
    if not mixed:
        return {"features": [], "chain": chain}
    counts = materialise(_counted(labelled, categories), "toxicity-counts")
    features = sorted({f for c in mixed for f in _telling(counts, c, rows, positives[c])}) or ["$"]

    def present(batches):
        for batch in sliced(batches, "text", BATCH_BYTES):
            names, row, feature = _features(batch.column("text"), pa.array(features, pa.string()))
            ends = np.searchsorted(row, np.arange(batch.num_rows + 1)).astype(np.int32)
            lists = pa.ListArray.from_arrays(ends, names.take(pa.array(feature)))
            yield pa.RecordBatch.from_arrays(
                [lists, batch.column("fold"), *[batch.column(c) for c in categories]],
                ["found", "fold", *categories])

    folded = labelled.select("text", F.pmod(F.xxhash64("text"), F.lit(FOLDS)).cast("int").alias("fold"),
                             *[F.col(c).cast("double").alias(c) for c in categories])
    found = folded.mapInArrow(present, "found array<string>, fold int, "
                              + ", ".join(f"`{c}` double" for c in categories))
    vectors = CountVectorizerModel.from_vocabulary(features, "found", "vector")
    vectors.setBinary(True)
    data = materialise(vectors.transform(found).drop("found"), "toxicity-training")
    earlier: list[str] = []
    for category in mixed:
        data = VectorAssembler(inputCols=["vector", *earlier], outputCol="input").transform(data)
        learner = LogisticRegression(featuresCol="input", labelCol=category, regParam=0.001,
                                     maxIter=40, probabilityCol="p")
        model = learner.fit(data)
        weights = np.zeros(len(features) + len(categories))
        weights[:len(features)] = model.coefficients.toArray()[:len(features)]
        for name, weight in zip(earlier, model.coefficients.toArray()[len(features):]):
            weights[len(features) + categories.index(name.removeprefix("p_"))] = weight
        chain[category] = (model.intercept, weights)
        if category != mixed[-1]:
            parts = [
                learner.fit(data.where(F.col("fold") != fold)).transform(data.where(F.col("fold") == fold))
                .withColumn(f"p_{category}", vector_to_array("p")[1])
                .drop("p", "rawPrediction", "prediction", "input") for fold in range(FOLDS)]
            data = materialise(parts[0].unionByName(parts[1]).unionByName(parts[2]), "toxicity-folds")
            earlier.append(f"p_{category}")
        else:
            data = data.drop("input")
    return {"features": features, "chain": chain}


def probabilities(column: pa.Array, model: dict) -> list[np.ndarray]:
    """The probability of every category for each text, in the order of the chain."""
    _, row, place = _features(column, pa.array(model["features"], pa.string()))
    n_features, earlier = len(model["features"]), []
    for intercept, weights in model["chain"].values():
        logit = np.full(len(column), intercept, float)
        if weights is not None:
            logit += np.bincount(row, weights=weights[place], minlength=len(column))
            for k, p in enumerate(earlier):
                logit += weights[n_features + k] * p
        earlier.append(1 / (1 + np.exp(-np.clip(logit, -500, 500))))
    return earlier


def train_on_labels(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    categories=CATEGORIES, training_rows: int = TRAINING_ROWS) -> dict:
    """Fit the chain on documents that ``labels`` covers.

    Rows with a null id or label are left out, and of several labels for an
    id the largest counts.  ``training_rows`` bounds the sample.
    """
    chosen = (
        labels.dropna(subset=[id_col, *categories]).groupBy(F.col(id_col).alias("_id"))
        .agg(*[F.max(c).cast("long").alias(c) for c in categories])
        .orderBy(F.xxhash64("_id"), "_id").limit(training_rows))
    texts = docs.select(F.col(id_col).alias("_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    # The sample is bounded, so it can go to every executor.
    sample = texts.join(F.broadcast(chosen), "_id").dropDuplicates(["_id"]).drop("_id")
    with temporary_tables(docs.sparkSession):
        return train(materialise(sample, "toxicity-sample"), categories)


def with_toxicity(docs: DataFrame, model: dict, text_col: str = "text") -> DataFrame:
    """``docs`` with ``p_<category>`` for every category of the chain.

    Null and empty texts have no features and get the model's base
    probabilities.
    """
    added = [f"p_{name}" for name in model["chain"]]
    kept = docs.drop(*added)
    schema = kept.select("*", *[F.lit(0.0).alias(name) for name in added]).schema
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches):
        for batch in sliced(batches, text_col, BATCH_BYTES):
            found = probabilities(batch.column(text_col), shared.value)
            yield pa.RecordBatch.from_arrays([*batch.columns, *map(pa.array, found)],
                                             [*batch.schema.names, *added])

    return kept.mapInArrow(score, schema)


def without_toxic(docs: DataFrame, labels: DataFrame, categories=CATEGORIES) -> DataFrame:
    """``docs`` less the texts that the last category rejects, all columns kept."""
    model = train_on_labels(docs, labels, categories=categories)
    # A column of the input may have the name of a score.
    numbered = docs.toDF(*[f"_{k}" for k in range(len(docs.columns))])
    scored = with_toxicity(numbered, model, f"_{docs.columns.index('text')}")
    clean = scored.where(F.col(f"p_{categories[-1]}") <= THRESHOLD)
    return clean.select(*[F.col(f"_{k}").alias(name) for k, name in enumerate(docs.columns)])


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its probabilities and whether it is toxic.

    Columns: ``doc_id``, ``p_quality``, ``p_toxic`` and ``toxic``.
    """
    docs = read_table(spark, tables_dir, "documents")
    model = train_on_labels(docs, read_table(spark, tables_dir, "labels"))
    return with_toxicity(docs.select("doc_id", "text"), model).select(
        "doc_id", "p_quality", "p_toxic", (F.col("p_toxic") > THRESHOLD).alias("toxic"))
