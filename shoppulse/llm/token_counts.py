"""Token counts of texts for a tokenizer file, without keeping the tokens.

Texts are cut at safe boundaries, the starts of white-space runs: a
pre-tokenizer that never joins a word with the space behind it gives the
same tokens for the pieces as for the whole.  The pieces of a batch repeat a
lot, so each distinct piece is encoded once and only its length is kept.
"""

from __future__ import annotations

import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoppulse.llm.tables import read_table
from shoppulse.llm.textbytes import IS_SPACE, row_sums, sliced, strings, text_bytes

#: Text bytes that are cut and encoded together.
BATCH_BYTES = 8 << 20
#: Pieces whose lengths a worker remembers from batch to batch; beyond this
#: it starts anew, which costs time only.
REMEMBERED = 400_000
#: Documents with more tokens than this are over the limit.
TOKEN_LIMIT = 2048


@lru_cache(maxsize=2)
def _tokenizer(path: str):
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark's tasks share the cores already
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer, {}


def count_tokens(column: pa.Array, tokenizer_path: str) -> np.ndarray:
    """Tokens of each text, without begin, end or other added tokens."""
    tokenizer, known = _tokenizer(tokenizer_path)
    data, starts = text_bytes(column)
    if not len(data):
        return np.zeros(len(column), np.int64)
    space = IS_SPACE[data]
    cut = space.copy()
    cut[1:] &= ~space[:-1]
    cut[starts[:-1][starts[:-1] < len(data)]] = True
    cuts = np.flatnonzero(cut)
    pieces = strings(data, np.append(cuts, len(data))).dictionary_encode()
    distinct = pieces.dictionary.to_pylist()
    if len(known) > REMEMBERED:
        known.clear()
    new = [piece for piece in distinct if piece not in known]
    for i in range(0, len(new), 10_000):
        part = new[i:i + 10_000]
        for piece, encoding in zip(part, tokenizer.encode_batch_fast(part, add_special_tokens=False)):
            known[piece] = len(encoding)
    lengths = np.fromiter((known[piece] for piece in distinct), np.int64, len(distinct))
    rows = np.searchsorted(starts, cuts, "right") - 1
    return row_sums(lengths[pieces.indices.to_numpy()], rows, len(column)).astype(np.int64)


def with_token_counts(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id",
                      text_col: str = "text") -> DataFrame:
    """``id``, ``n_bytes`` (UTF-8) and ``n_tokens`` of every text.

    ``tokenizer_path`` names a JSON file of the tokenizers library, present on
    every executor.  Its pre-tokenizer must not let a token span the start of
    a run of white space.  Null and empty texts have no tokens.
    """
    def count(batches):
        for batch in sliced(batches, "text", BATCH_BYTES):
            texts = batch.column(1)
            _, starts = text_bytes(texts)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.diff(starts)), pa.array(count_tokens(texts, tokenizer_path))],
                ["id", "n_bytes", "n_tokens"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    id_type = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(count, f"id {id_type}, n_bytes long, n_tokens long")


def document_tokens(spark: SparkSession, tables_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether it is over the limit.

    ``tokenizer_path`` defaults to ``word_bpe_49k.json`` in the folder that
    the environment variable ``TOKENIZER_DIR`` names.
    """
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return with_token_counts(read_table(spark, tables_dir, "documents"), path).select(
        F.col("id").alias("doc_id"), "n_bytes", "n_tokens",
        (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"))
