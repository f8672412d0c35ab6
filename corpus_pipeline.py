"""Five-stage pipeline that turns raw documents into a tokenized training mix.

Each stage takes a Spark session, the previous stage's output and the corpus directory. All stages
except the last preserve their input columns, regardless of column name. Long texts are not
truncated, and empty input produces empty output. See each stage's underlying operator for how it
handles nulls, empty texts, ties and duplicate rows.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import size

from tallyhouse.llm import byte_bpe
from tallyhouse.llm.corpus import MIXTURE_RECIPE, RANK_FILE, read_table, tokenizer_path
from tallyhouse.llm.exact_dedup import drop_duplicates
from tallyhouse.llm.frames import checkpoint_to_storage
from tallyhouse.llm.jaccard_join import drop_near_copies
from tallyhouse.llm.labels import resample_by_quality
from tallyhouse.llm.mixing import mix_sources
from tallyhouse.llm.resampling import filter_sampled


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents by importance resampling, targeting those labelled high quality."""
    return filter_sampled(
        docs, resample_by_quality(docs, read_table(spark, sf_dir, "labels"))
    )


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts, ignoring whitespace differences and keeping the smallest id."""
    return drop_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id per near-duplicate cluster (Jaccard threshold 0.8, 5-word shingles)."""
    return drop_near_copies(docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to the mixture weights, emitting each document zero, one or two times."""
    return mix_sources(docs, MIXTURE_RECIPE)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id``, token ``ids`` and ``n_tokens`` for every row, including duplicates."""
    encoded = byte_bpe.encode(
        docs, byte_bpe.Vocabulary.from_file(tokenizer_path(RANK_FILE))
    )
    return encoded.withColumn("n_tokens", size("ids").cast("long"))


PIPELINE_STAGES = [
    ("quality_classifier", keep_good_documents),
    ("exact_dedup", remove_exact_copies),
    ("jaccard_join", remove_near_copies),
    ("mix_sources", mix_to_weights),
    ("byte_bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, checkpointing each stage's output to Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in PIPELINE_STAGES:
        docs = checkpoint_to_storage(stage(spark, docs, sf_dir))
    return docs
