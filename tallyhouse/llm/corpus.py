"""Input paths and settings shared by the jobs and the pipeline."""

import os

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.llm.mixing import MixConfig, cyclic_weights

MIXTURE_RECIPE = MixConfig(cyclic_weights((3, 1, 2)), budget=1.5, max_epochs=2)

RANK_FILE = "byte_bpe_50k.tiktoken"
TOKENIZER_FILE = "byte_bpe_50k.json"


def table_path(corpus: str, name: str) -> str:
    """Return the path of a Parquet table in the ``corpus`` folder."""
    return f"{corpus}/{name}.parquet"


def read_table(spark: SparkSession, corpus: str, name: str) -> DataFrame:
    """Read a Parquet table from the ``corpus`` folder."""
    return spark.read.parquet(table_path(corpus, name))


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
