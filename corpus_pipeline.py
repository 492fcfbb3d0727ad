"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output and the data directory. Its result is
written to Parquet and read back, so losing an executor recomputes at most one stage.

Documents require the nullable columns ``doc_id``, ``text``, ``lang`` and ``source``. Any other
columns, regardless of name, pass through the first four stages. Every stage processes texts of any
length without truncation, and returns an empty result for empty input.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpace.llm.columns import columns_except
from fleetpace.llm.jaccard import JaccardJoin
from fleetpace.llm.language import LanguageIdentifier
from fleetpace.llm.queries import (
    END_OF_DOCUMENT,
    SEQUENCE_TOKENS,
    build_training_encoder,
    build_training_mix,
)
from fleetpace.llm.repeats import remove_repeats
from fleetpace.llm.sequences import pack_stream, with_positions
from fleetpace.storage import (
    fingerprint_files,
    list_folder,
    output_folder,
    read_file,
    write_file,
)

_INPUT_MARKER_FILE = "_INPUT"
# Executor heaps reach their maximum size by the last stage, leaving less memory for the tokenizer.
_WORD_CACHE_SIZE = 500_000


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that match none of the labelled languages or contain no letters.

    The model is fitted on the input's ``lang`` column; if there are no labels, all rows are kept.
    Predictions depend only on the text, so duplicate rows are kept or dropped together.
    """
    identifier = LanguageIdentifier.fit(docs)
    if not identifier.languages:
        return docs
    predictions_df = identifier.identify(
        docs.select("text", F.struct(*columns_except(docs)).alias("given"))
    )
    return predictions_df.filter(~F.col("rejected")).select("given.*")


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id in each cluster of near-duplicate documents.

    Documents are linked if the Jaccard similarity of their five-word shingles is at least 80%.
    All rows with the smallest id are kept, as are rows with a null id or no words.
    """
    return JaccardJoin(width=5, min_percent=80).deduplicate(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove every 50-byte substring found in an earlier document, and drop documents left empty.

    ``n_chars``, if present, is recomputed for modified texts. Null texts, empty texts and rows with
    a null id pass through unchanged. Rows sharing an id are not deduplicated against each other.
    """
    metadata_struct = F.struct(*columns_except(docs, "text")).alias("given")
    deduped_df = remove_repeats(
        docs.select("doc_id", "text", metadata_struct), min_bytes=50
    )
    metadata = F.col("given")
    is_unchanged = F.size("spans") == 0
    if "n_chars" in docs.columns:
        char_count = F.length("text").cast(docs.schema["n_chars"].dataType)
        metadata = F.when(is_unchanged, metadata).otherwise(
            metadata.withField("n_chars", char_count)
        )
    retained_df = deduped_df.filter(is_unchanged | (F.col("text") != "")).withColumn(
        "given", metadata
    )
    return retained_df.select("given.*", "text").select(columns_except(docs))


def mix_to_source_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Return the ordered training mix, in which each document appears zero, one or two times.

    Null is treated as its own source, texts with no words are excluded, duplicate rows count as
    separate documents, and ties are broken by source and id.
    """
    return build_training_mix(docs).stream().orderBy("position").select("document.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the mix in storage order and pack it into sequences of token ids.

    Each sequence segment carries its row's ``position`` in the mix and its ``epoch``, which
    distinguish copies of a document. A null or empty text encodes to one end-of-document token.
    """
    stream_df = with_positions(docs)
    encoder = build_training_encoder(max_words=_WORD_CACHE_SIZE)
    return pack_stream(
        stream_df, encoder, capacity=SEQUENCE_TOKENS, end_id=END_OF_DOCUMENT
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("source_mix", mix_to_source_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table and return the final result.

    Each stage is written under its name in ``output``, which defaults to a new shared directory.
    A rerun with the same ``output`` skips stages already completed for the same input files.
    """
    output_dir = output_folder(spark, output)
    current_path = f"{sf_dir}/documents.parquet"
    for name, stage in STAGES:
        compute = partial(stage, spark, spark.read.parquet(current_path), sf_dir)
        current_path = _materialize_stage(
            spark,
            f"{output_dir}/{name}",
            fingerprint_files(spark, current_path).encode(),
            compute,
        )
    return spark.read.parquet(current_path)


def _materialize_stage(
    spark: SparkSession, folder: str, stamp: bytes, compute: Callable[[], DataFrame]
) -> str:
    """Return the stage's output path for the input fingerprint ``stamp``.

    Reuses the latest attempt if it completed with that fingerprint, and otherwise writes a new one.
    Existing attempts are never modified.
    """
    attempt = len(list_folder(spark, folder))
    if read_file(spark, f"{folder}/attempt-{attempt}/{_INPUT_MARKER_FILE}") != stamp:
        attempt += 1
        compute().write.parquet(f"{folder}/attempt-{attempt}")
        write_file(spark, f"{folder}/attempt-{attempt}/{_INPUT_MARKER_FILE}", stamp)
    return f"{folder}/attempt-{attempt}"
