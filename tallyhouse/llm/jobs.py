"""Job entry points. Each runs one operator on a full table in a corpus folder and returns a report.

The folder contains the Parquet tables ``documents`` (``doc_id``, ``text``, ``lang``, ``source``),
``labels`` (``doc_id``, ``quality``, ``toxic``), ``pages`` (``page_id``, ``url``, ``html``) and
``conversations`` (``conv_id``, ``turn``, ``role``, ``text``).
"""

import zlib
from fractions import Fraction

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, lit, sha2, size

from tallyhouse.llm import byte_bpe, token_files
from tallyhouse.llm.arrays import Batches, RaggedArray, lengths_to_offsets
from tallyhouse.llm.corpus import (
    MIXTURE_RECIPE,
    RANK_FILE,
    TOKENIZER_FILE,
    read_table,
    table_path,
    tokenizer_path,
)
from tallyhouse.llm.exact_dedup import find_duplicates
from tallyhouse.llm.filter_audit import (
    Filters,
    count_masks,
    compute_filter_interactions,
)
from tallyhouse.llm.frames import checkpoint_to_storage, join_annotations
from tallyhouse.llm.jaccard_join import similarity_join
from tallyhouse.llm.labels import (
    MAX_TARGET_DOCS,
    sample_labelled_texts,
    resample_by_quality,
)
from tallyhouse.llm.line_dedup import LineIndex
from tallyhouse.llm.lm_scoring import score_documents, train_models
from tallyhouse.llm.mixing import plan_mix
from tallyhouse.llm.page_labels import fit_classifier, label_pages
from tallyhouse.llm.prefix_trie import BLOCK_TURNS, build_trie
from tallyhouse.llm.quality_rules import CalibrationGuarantee, evaluate_quality
from tallyhouse.llm.set_relations import Similarity
from tallyhouse.llm.substring_dedup import WINDOW_WORDS, remove_repeated_substrings
from tallyhouse.llm.url_filter import (
    ALLOW,
    BLOCK,
    UrlRule,
    classify_urls,
    learn_templates,
)
from tallyhouse.sources.storage import output_folder

URL_RULES = (
    UrlRule(ALLOW, "org", "/"),
    UrlRule(BLOCK, "example.org", "/es/"),
    UrlRule(BLOCK, "example.org", "/en/1"),
    UrlRule(ALLOW, "com", "/fr/"),
    UrlRule(BLOCK, "com", "/de/"),
)

# A: too short, B: repetitive, C: excessive uppercase, D: contains markup symbols, E: duplicate.
AUDITED_FILTERS = Filters(
    {
        "A": "n_words < 100",
        "B": "100 * n_distinct_words < 80 * n_words",
        "C": "100 * n_capitals > 10L * length(text)",
        "D": "text RLIKE '[#$%&*|]'",
    },
    copies="E",
)


def run_url_filter(
    spark: SparkSession,
    corpus: str,
    min_purity: float = 0.5,
    url_labels: str | None = None,
    max_training_docs: int = MAX_TARGET_DOCS,
) -> DataFrame:
    """Allow or block each page URL by rule, falling back to the purity of its path template.

    ``url_labels`` is the path of a Parquet table with ``url`` and boolean ``good`` columns. If it
    is omitted, all pages are labelled by a classifier trained on up to ``max_training_docs``
    labelled documents.
    """
    pages = read_table(spark, corpus, "pages")
    if url_labels:
        labelled_urls = spark.read.parquet(url_labels)
    else:
        docs = read_table(spark, corpus, "documents")
        labels = read_table(spark, corpus, "labels")
        classifier = fit_classifier(
            sample_labelled_texts(docs, labels, max_training_docs)
        )
        labelled_urls = checkpoint_to_storage(label_pages(pages, classifier))
    urls = pages.select("page_id", "url")
    return classify_urls(
        urls, learn_templates(labelled_urls), URL_RULES, min_purity
    ).drop("url")


def run_quality_resampling(
    spark: SparkSession,
    corpus: str,
    max_target_docs: int = MAX_TARGET_DOCS,
    seed: int = 0,
) -> DataFrame:
    """Weight documents by similarity to those labelled good, and flag the sampled ones."""
    docs = read_table(spark, corpus, "documents")
    labels = read_table(spark, corpus, "labels")
    sample = resample_by_quality(docs, labels, max_target_docs, seed)
    return sample.select("doc_id", "kept", "log_weight", "gumbel_key", "n_terms")


def run_near_dedup(
    spark: SparkSession,
    corpus: str,
    words: int = 3,
    threshold: Fraction = Fraction(9, 10),
    count_links: bool = False,
) -> DataFrame:
    """Assign each document to a near-duplicate cluster, and optionally count its matches."""
    docs = read_table(spark, corpus, "documents")
    return similarity_join(docs, Similarity(words, threshold), count_links=count_links)


def run_source_mixing(spark: SparkSession, corpus: str) -> DataFrame:
    """Compute how many words each document contributes to the training mix."""
    return plan_mix(read_table(spark, corpus, "documents"), MIXTURE_RECIPE)


def run_bpe_round_trip(
    spark: SparkSession, corpus: str, rank_file: str | None = None
) -> DataFrame:
    """Encode and decode each document, and return digests of its token ids and decoded bytes."""
    vocabulary = byte_bpe.Vocabulary.from_file(rank_file or tokenizer_path(RANK_FILE))
    encoded_df = byte_bpe.encode(
        read_table(spark, corpus, "documents"), vocabulary
    ).withColumns(
        {
            "n_tokens": size("ids").cast("long"),
            "ids_sha256": sha2(concat_ws(" ", col("ids").cast("array<string>")), 256),
        }
    )
    decoded_df = byte_bpe.decode(encoded_df, vocabulary)
    return checkpoint_to_storage(
        decoded_df.withColumn("decoded_sha256", sha2("decoded", 256)).drop("decoded")
    )


def run_quality_filter(
    spark: SparkSession,
    corpus: str,
    stratum: str = "lang",
    max_false_rejection: float = 0.05,
) -> DataFrame:
    """Apply quality rules to each document, with thresholds calibrated on labels per stratum."""
    docs = read_table(spark, corpus, "documents")
    labels = read_table(spark, corpus, "labels")
    evaluated_df = evaluate_quality(
        docs, labels, stratum, CalibrationGuarantee(max_false_rejection)
    )
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return evaluated_df.select(
        "doc_id", *count_cols, "base_failed", "kept", "broken_rules"
    )


def run_exact_dedup(spark: SparkSession, corpus: str) -> DataFrame:
    """Map each document to the canonical document among its exact duplicates."""
    return find_duplicates(read_table(spark, corpus, "documents"))


def run_line_dedup(
    spark: SparkSession, corpus: str, target: str | None = None
) -> DataFrame:
    """Add all documents to the line index in ``target``, and report dropped lines per document."""
    docs = read_table(spark, corpus, "documents")
    index = LineIndex(spark, output_folder(spark, target, corpus))
    index.insert(docs)
    return index.deduplicate(docs).select(
        "doc_id",
        "n_lines",
        size("dropped_lines").cast("long").alias("n_dropped"),
        sha2("text", 256).alias("kept_sha256"),
    )


def run_cross_entropy_scoring(spark: SparkSession, corpus: str) -> DataFrame:
    """Score each document with a target model (good, non-toxic) against a full-corpus model."""
    docs = read_table(spark, corpus, "documents").select("doc_id", "text")
    target_labels = read_table(spark, corpus, "labels").where(
        "quality = 1 AND toxic = 0"
    )
    target_labels = checkpoint_to_storage(
        target_labels.select("doc_id", lit(True).alias("is_target")).distinct()
    )
    annotated_df = join_annotations(docs, target_labels)
    models = train_models(annotated_df.where("is_target"), docs)
    return score_documents(
        annotated_df, models, in_target=col("is_target"), in_background=True
    )


def run_tokenization(
    spark: SparkSession,
    corpus: str,
    target: str | None = None,
    tokenizer_file: str | None = None,
    end_id: int = 2,
) -> DataFrame:
    """Write all token ids to ``target``, then read them back to report offsets and checksums."""

    def compute_checksums(batches: Batches) -> Batches:
        for batch in batches:
            ids = RaggedArray(
                batch["ids"].flatten().to_numpy(),
                lengths_to_offsets(batch["ids"].value_lengths()),
            )
            checksums = pa.array(
                [zlib.crc32(token_ids.astype("<u4")) for token_ids in ids], pa.int64()
            )
            yield batch.drop_columns("ids").append_column("ids_crc32", checksums)

    docs = read_table(spark, corpus, "documents")
    folder = output_folder(spark, target, corpus)
    token_files.write_tokens(
        docs, folder, tokenizer_file or tokenizer_path(TOKENIZER_FILE), end_id
    )
    schema = "doc_id long, start long, n_tokens long, ids_crc32 long"
    return token_files.read_tokens(spark, folder).mapInArrow(compute_checksums, schema)


def run_filter_audit(
    spark: SparkSession, corpus: str, target: str | None = None
) -> DataFrame:
    """Report removals and overlap per language for every ordering of the five audited filters.

    Reruns with the same ``target`` are incremental and read only new document files.
    """
    labels = read_table(spark, corpus, "labels")
    folder = output_folder(spark, target, corpus)
    counters = count_masks(
        table_path(corpus, "documents"), labels, AUDITED_FILTERS, folder
    )
    return compute_filter_interactions(counters, AUDITED_FILTERS.names)


def run_conversation_trie(
    spark: SparkSession, corpus: str, block_turns: int = BLOCK_TURNS
) -> DataFrame:
    """List every conversation prefix, with the conversations sharing it and the savings."""
    return build_trie(
        read_table(spark, corpus, "conversations"), block_turns=block_turns
    ).nodes


def run_substring_dedup(
    spark: SparkSession, corpus: str, words: int = WINDOW_WORDS
) -> DataFrame:
    """Remove previously seen word n-grams of length ``words``, and report removals per document."""
    deduplicated_df = remove_repeated_substrings(
        read_table(spark, corpus, "documents"), words
    )
    digest = sha2("text", 256).alias("kept_sha256")
    return checkpoint_to_storage(
        deduplicated_df.select("doc_id", "n_words", "n_removed", digest)
    )
