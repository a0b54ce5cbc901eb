"""Token counts kept by content: a text that was counted before is never encoded again.

The cache is a Parquet table of (version, digest, n_tokens).  `version` names the tokenizer by the
digest of its file, so a changed tokenizer starts afresh.  Appending is the only write: a run that
stops half-way leaves at worst counts that the next run finds there.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.columns import with_text_columns
from quarry.session import new_location, table_path

TOKENIZER_FILE = "byte_bpe_50k.json"
MAX_TOKENS = 1024
CACHE_SCHEMA = "version string, digest binary, n_tokens bigint"

_counters: dict = {}


def counter(path: str):
    """A function from texts to their numbers of tokens, by the library that the file is for."""
    if path not in _counters:
        if path.endswith(".model"):
            import sentencepiece

            encode = sentencepiece.SentencePieceProcessor(model_file=path).encode
            _counters[path] = lambda texts: [len(x) for x in encode(texts, num_threads=1)]
        else:
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            from tokenizers import Tokenizer

            tokenizer = Tokenizer.from_file(path)
            tokenizer.no_truncation()
            tokenizer.no_padding()
            _counters[path] = lambda texts: [len(x) for x in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
    return _counters[path]


def read_cache(spark: SparkSession, cache: str, version: str) -> DataFrame:
    """Each stored digest of one tokenizer version once; no rows where the cache does not exist yet."""
    try:
        stored = spark.read.schema(CACHE_SCHEMA).parquet(cache)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        stored = spark.createDataFrame([], CACHE_SCHEMA)
    return stored.where(F.col("version") == version).groupBy("digest").agg(F.max("n_tokens").alias("n_tokens"))


def count_tokens(docs: DataFrame, tokenizer: str, cache: str, column: str = "text") -> DataFrame:
    """docs with n_tokens: the tokens of each whole text, without added special tokens.

    tokenizer is the path of a .json or .model file on every machine; cache is the path of the
    counts, read first and appended to.  Content is the text as it is, with null counted as empty;
    equal texts are encoded once.  A column n_tokens of docs is replaced.
    """
    spark = docs.sparkSession
    with open(tokenizer, "rb") as file:
        version = hashlib.sha256(file.read()).hexdigest()
    content = F.coalesce(docs[column], F.lit(""))
    digest = F.unhex(F.sha2(content.cast("binary"), 256))
    new = (docs.select(digest.alias("digest"), content.alias("text"))
           .join(read_cache(spark, cache, version), "digest", "left_anti")
           .groupBy("digest").agg(F.first("text").alias("text")))

    def prepare():
        count = counter(tokenizer)
        return lambda texts: [count([x.decode("utf-8", "replace") for x in texts])]

    (with_text_columns(new, "text", "n_tokens bigint", prepare)
     .select(F.lit(version).alias("version"), "digest", "n_tokens").write.mode("append").parquet(cache))
    return (docs.drop("n_tokens").withColumn("__digest", digest)
            .join(read_cache(spark, cache, version).withColumnRenamed("digest", "__digest"), "__digest", "left")
            .drop("__digest"))


def document_token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document: bytes, tokens, and whether it exceeds a context of 1,024 tokens."""
    docs = spark.read.parquet(table_path(sf_dir, "documents")).select("doc_id", "text")
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    sized = docs.select("doc_id", "text", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"))
    return (count_tokens(sized, tokenizer, new_location(spark, "token-counts"))
            .select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > MAX_TOKENS).alias("over_limit")))
