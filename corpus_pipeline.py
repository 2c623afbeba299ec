"""Corpus preparation: from raw documents to token ids, stage by stage.

Each stage takes (spark, docs, tables folder) and returns the documents that it
keeps, with their columns; the last returns their token ids.  Between stages the
documents are written as Parquet, so a failure costs one stage at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from captionflow.llm.bpe import RANKS_FILE, round_trip
from captionflow.llm.decontamination import drop_contaminated
from captionflow.llm.near_dedup import drop_near_duplicates
from captionflow.llm.quality import keep_good_documents
from captionflow.llm.secrets import redact_documents
from captionflow.session import scratch_path, table_path


def encode_and_verify(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Per document its token ids (little-endian, 32 bits each), and digests of them and of what they decode to."""
    return round_trip(docs, os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE))


STAGES = [
    ("quality", keep_good_documents),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("secrets", redact_documents),
    ("encoding", encode_and_verify),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to the documents table; their outputs stay in a new folder under the checkpoint folder."""
    docs, folder = spark.read.parquet(table_path(tables, "documents")), scratch_path(spark, "corpus")
    for name, stage in STAGES:
        path = f"{folder}/{name}"
        stage(spark, docs, tables).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
