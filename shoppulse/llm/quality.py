"""Text quality by compression.

One zstandard dictionary holds snippets of good texts, the other of bad ones.
A text is compressed with each of them, piece by piece; the dictionary that
resembles it more saves more.  The difference of the two sizes, taken per
byte, becomes a probability by logistic regression on labelled texts that are
in neither dictionary.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoppulse.llm.tables import materialise, read_table, temporary_tables
from shoppulse.llm.textbytes import sliced, text_bytes

#: Labelled rows used for training, at most, picked by a hash of their id.
TRAINING_ROWS = 20_000
#: Bytes compressed at a time; each piece meets the whole dictionary afresh.
PIECE = 1000
#: Bytes of a dictionary and of each snippet in it.
DICTIONARY, SNIPPET = 220 << 10, 250
LEVEL = 6
#: Of so many labelled texts one calibrates and the others fill the dictionaries.
CALIBRATION_SHARE = 3
BATCH_BYTES = 4 << 20


def _compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    content = zstandard.ZstdCompressionDict(dictionary, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    content.precompute_compress(level=LEVEL)
    return zstandard.ZstdCompressor(level=LEVEL, dict_data=content, write_content_size=False)


def with_sizes(texts: DataFrame, good: bytes, bad: bytes) -> DataFrame:
    """``texts`` with ``n_bytes`` and the compressed sizes ``good_size`` and
    ``bad_size``, less what an empty piece takes.  The column ``text`` goes.

    Long texts are compressed whole, one piece after another.
    """
    others = [c for c in texts.columns if c != "text"]
    schema = texts.select(*others, *[F.lit(0).cast("long").alias(n) for n in ("n_bytes", "good_size", "bad_size")]).schema

    def measure(batches):
        compressors = [_compressor(good), _compressor(bad)]
        frames = [len(c.compress(b"")) for c in compressors]
        for batch in sliced(batches, "text", BATCH_BYTES):
            data, starts = text_bytes(batch.column("text"))
            content = memoryview(np.ascontiguousarray(data))
            sizes = np.zeros((2, batch.num_rows), np.int64)
            for row, (start, end) in enumerate(zip(starts[:-1].tolist(), starts[1:].tolist())):
                for at in range(start, end, PIECE):
                    piece = content[at:min(at + PIECE, end)]
                    for k in (0, 1):
                        sizes[k, row] += len(compressors[k].compress(piece)) - frames[k]
            yield pa.RecordBatch.from_arrays(
                [*[batch.column(n) for n in others], pa.array(np.diff(starts)), *map(pa.array, sizes)],
                [*others, "n_bytes", "good_size", "bad_size"])

    return texts.select(*others, "text").mapInArrow(measure, schema)


def _snippets(labelled: DataFrame) -> dict[int, bytes]:
    """A dictionary for each label, made of the beginnings of pieces from all
    over its texts.  Both get the same length, so that neither is favoured."""
    def cut(batches):
        for batch in sliced(batches, "text", BATCH_BYTES):
            data, starts = text_bytes(batch.column("text"))
            content = data.tobytes()
            cuts = [(label, content[at:min(at + SNIPPET, end)])
                    for label, start, end in zip(batch.column("good").to_pylist(), starts[:-1].tolist(),
                                                 starts[1:].tolist())
                    for at in range(start, end, PIECE)]
            yield pa.RecordBatch.from_arrays(
                [pa.array([c[0] for c in cuts], pa.int32()), pa.array([c[1] for c in cuts], pa.binary())],
                ["good", "snippet"])

    cuts = materialise(labelled.select("good", "text").mapInArrow(cut, "good int, snippet binary"), "quality-snippets")
    order = [F.xxhash64("snippet"), F.col("snippet")]
    found = {label: b"".join(r.snippet for r in cuts.where(F.col("good") == label).select("snippet").distinct()
                             .orderBy(*order).limit(DICTIONARY // SNIPPET).collect()) for label in (0, 1)}
    length = min(map(len, found.values()))
    return {label: content[:length] for label, content in found.items()}


def _signs(good_size, bad_size, n_bytes) -> list:
    """What the score is a weighted sum of: the size difference per byte, how
    far the text can be compressed at all, and their products."""
    difference, rate = (bad_size - good_size) / n_bytes, good_size / n_bytes
    return [difference, rate, difference * difference, rate * rate, difference * rate]


def _calibrate(signs: np.ndarray, good: np.ndarray, ridge: float = 1e-3) -> np.ndarray:
    """Intercept and weights of a logistic regression, by Newton's method."""
    middle, spread = signs.mean(axis=0), signs.std(axis=0) + 1e-9
    x = np.column_stack([np.ones(len(signs)), (signs - middle) / spread])
    weights = np.zeros(x.shape[1])
    penalty = ridge * len(x) * np.eye(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        curve = (x * (p * (1 - p) + 1e-9)[:, None]).T @ x + penalty
        weights += np.linalg.solve(curve, x.T @ (good - p) - penalty @ weights)
    slopes = weights[1:] / spread
    return np.concatenate([[weights[0] - slopes @ middle], slopes])


def train(labelled: DataFrame) -> dict:
    """Fit the classifier on ``labelled``: ``text`` and ``good``, 0 or 1.

    The frame is read several times and its figures are gathered on the
    driver, so it should be a bounded sample.  Copies of a text are never
    both in a dictionary and in the calibration.  If a dictionary has no text
    or one label is missing, every text gets the share of good rows.
    """
    counts = labelled.agg(F.count("*").alias("n"), F.sum("good").alias("good")).first()
    share = counts.good / counts.n if counts.n else 0.5
    model = {"share": float(share), "good": b"", "bad": b"", "weights": None}
    turn = F.pmod(F.xxhash64("text"), F.lit(CALIBRATION_SHARE))
    found = _snippets(labelled.where(turn != 0))
    if not found[0]:
        return model
    model.update(good=found[1], bad=found[0])
    sizes = with_sizes(labelled.where((turn == 0) & (F.col("text") != "")), model["good"], model["bad"])
    known = np.array(sizes.select("good_size", "bad_size", "n_bytes", "good").collect(), float).reshape(-1, 4)
    if 0 < known[:, 3].sum() < len(known):
        model["weights"] = _calibrate(np.column_stack(_signs(*known[:, :3].T)), known[:, 3]).tolist()
    return model


def train_on_labels(docs: DataFrame, labels: DataFrame, label_col: str = "quality", id_col: str = "doc_id",
                    text_col: str = "text", training_rows: int = TRAINING_ROWS) -> dict:
    """Fit the classifier on documents that ``labels`` covers.

    Rows with a null id or label are left out, of several labels for an id
    the largest counts, and of several documents with one id any.
    ``training_rows`` bounds the sample.
    """
    chosen = (
        labels.dropna(subset=[id_col, label_col]).groupBy(F.col(id_col).alias("_id"))
        .agg((F.max(label_col) > 0).cast("int").alias("good"))
        .orderBy(F.xxhash64("_id"), "_id").limit(training_rows))
    texts = docs.select(F.col(id_col).alias("_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    # The sample is bounded, so it can go to every executor.
    sample = texts.join(F.broadcast(chosen), "_id").dropDuplicates(["_id"]).select("text", "good")
    with temporary_tables(docs.sparkSession):
        return train(materialise(sample, "quality-sample"))


def _score(model: dict) -> Column:
    base = F.lit(model["share"])
    if model["weights"] is None:
        return base
    signs = _signs(F.col("_good_size"), F.col("_bad_size"), F.nullif(F.col("_n_bytes"), F.lit(0)))
    logit = F.lit(model["weights"][0])
    for weight, sign in zip(model["weights"][1:], signs):
        logit = logit + F.lit(weight) * sign
    return F.coalesce(1 / (1 + F.exp(-logit)), base)


def quality_scores(docs: DataFrame, model: dict, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id`` and ``score`` of every row: the probability that its text is good.

    The score depends on the text alone.  Repeated rows are scored each.
    Null and empty texts get the share of good rows in the training sample.
    """
    sizes = with_sizes(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")),
                       model["good"], model["bad"])
    return sizes.toDF("id", "_n_bytes", "_good_size", "_bad_size").select("id", _score(model).alias("score"))


def document_quality(spark: SparkSession, tables_dir: str, threshold: float = 0.3) -> DataFrame:
    """Every document with its quality score.

    Columns: ``doc_id``, ``held_out`` (true for the fifth of the documents
    whose labels are kept for testing), ``score`` and ``predicted``.
    """
    docs, labels = read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = train_on_labels(docs, labels.where(~held_out))
    scores = quality_scores(docs, model).withColumnRenamed("id", "doc_id")
    return scores.select("doc_id", held_out.alias("held_out"), "score",
                         (F.col("score") >= threshold).cast("int").alias("predicted"))
