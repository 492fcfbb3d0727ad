"""Jobs that run the corpus operators on a data directory with production settings.

A data directory contains ``documents.parquet`` (``doc_id``, ``text``, ``lang``, ``source``),
``labels.parquet`` (``doc_id``, ``toxic``, ``quality``) and ``embeddings.parquet`` (``vec_id``,
``embedding``, ``label``). Each job reads its tables in full and returns digests instead of texts
and token ids.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpace.llm.divergence import DivergenceAudit
from fleetpace.llm.embeddings import ProjectionForest
from fleetpace.llm.infilling import FillInMiddle
from fleetpace.llm.jaccard import JaccardJoin
from fleetpace.llm.language import LanguageIdentifier
from fleetpace.llm.licenses import LicenseScanner
from fleetpace.llm.mixing import MixPlan, mix_sources, cyclic_weights
from fleetpace.llm.packing import split_into_pieces, pack_pieces
from fleetpace.llm.quality import QualityFilter
from fleetpace.llm.repeats import remove_repeats
from fleetpace.llm.text_statistics import with_text_statistics
from fleetpace.llm.token_counts import count_tokens, split_sections
from fleetpace.llm.tokenizing import (
    MAX_WORDS,
    SpanEncoder,
    WordEncoder,
    resolve_tokenizer_path,
)
from fleetpace.llm.toxicity import ToxicityScorer
from fleetpace.storage import checkpoint

SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT = 1


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def held_out() -> Column:
    """Return a boolean column marking the 25% holdout set, whose labels are never trained on."""
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False)
    )


def build_training_mix(documents: DataFrame) -> MixPlan:
    """Plan a mix of 1.5x the corpus with cyclic source weights 5, 2, 1 and at most two epochs."""
    return mix_sources(
        documents, cyclic_weights((5, 2, 1)), budget_share=1.5, max_epochs=2
    )


def build_training_encoder(
    tokenizer_dir: str | None = None, max_words: int = MAX_WORDS
) -> WordEncoder:
    """Build the tokenizer for training sequences, with a cache of about ``max_words`` words."""
    return WordEncoder(
        resolve_tokenizer_path("word_bpe_49k.json", tokenizer_dir), max_words
    )


def build_training_pieces(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize documents into pieces that fit a training sequence, and add their checksums."""
    encoder = build_training_encoder(tokenizer_dir)
    pieces = split_into_pieces(
        documents, encoder, capacity=SEQUENCE_TOKENS, end_id=END_OF_DOCUMENT
    )
    return pieces.withColumn("ids_crc32", F.crc32("ids"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents linked by a Jaccard similarity of at least 85% on four-word shingles."""
    return JaccardJoin(width=4, min_percent=85).groups(
        read_table(spark, data_dir, "documents")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each source's target in the training mix and the words sampled per document."""
    return build_training_mix(read_table(spark, data_dir, "documents")).allocation()


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, excluding the holdout set from training."""
    documents = read_table(spark, data_dir, "documents")
    identifier = LanguageIdentifier.fit(documents.filter(~held_out()))
    return identifier.identify(documents.select("doc_id", "text")).select(
        "doc_id",
        held_out().alias("held_out"),
        "lang_pred",
        "score",
        "cross_entropy",
        "rejected",
    )


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into sequences of 4,096 tokens and return each piece's placement."""
    pieces = build_training_pieces(
        read_table(spark, data_dir, "documents"), tokenizer_dir
    )
    return pack_pieces(pieces.drop("ids"), capacity=SEQUENCE_TOKENS)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-byte substrings found in earlier documents and summarize removals per document."""
    deduplicated_df = remove_repeats(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    zero = F.lit(0).cast("long")
    removed_bytes = F.aggregate(
        "spans", zero, lambda total, span: total + span.end - span.start
    )
    return deduplicated_df.select(
        "doc_id",
        "n_bytes",
        removed_bytes.alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def toxicity_scores(
    spark: SparkSession, data_dir: str, threshold: float = 0.3
) -> DataFrame:
    """Score each document for toxicity, excluding holdout labels from training."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    scorer = ToxicityScorer.fit(
        documents, read_table(spark, data_dir, "labels").filter(~held_out())
    )
    predicted = (F.col("score") >= threshold).cast("int")
    return scorer.score(documents).select(
        "doc_id", held_out().alias("held_out"), "score", predicted.alias("predicted")
    )


def paragraph_token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count tokens per document and per paragraph."""
    encoder = SpanEncoder(
        resolve_tokenizer_path("byte_bpe_50k.tiktoken", tokenizer_dir)
    )
    paragraphs = split_sections(F.col("text"), after="\n", name="paragraph")
    return count_tokens(read_table(spark, data_dir, "documents"), paragraphs, encoder)


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the license notices in each document and the license families they confirm."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return LicenseScanner.fit(documents).scan(documents).drop("text")


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group same-label vectors linked by cosine similarity >= 0.98, and keep one per group."""
    return ProjectionForest(min_cosine=0.98).groups(
        read_table(spark, data_dir, "embeddings")
    )


def infilled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply fill-in-the-middle to 90% of the texts, and restore each as a round-trip check."""
    infilling = FillInMiddle(
        percent=90, suffix_first_percent=20, unit="character", seed=1
    )
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    restored = infilling.restore(F.col("output"), F.col("form"))
    return infilling.transform(documents).select(
        *("doc_id", "n", "form", "prefix_chars", "middle_chars"),
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restored, 256).alias("restored_sha256"),
    )


def source_divergences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare word distributions per language and list each source's 200 most distinctive terms."""
    audit = DivergenceAudit(min_documents=3, top_terms=200)
    return audit.report(read_table(spark, data_dir, "documents"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each document with the base rules and an anomaly model fitted on good documents."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    statistics = checkpoint(with_text_statistics(documents).drop("text"))
    quality_filter = QualityFilter.fit(
        statistics, read_table(spark, data_dir, "labels")
    )
    return quality_filter.judge(statistics).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        *("base_failed", "kept", "anomaly_score"),
    )
