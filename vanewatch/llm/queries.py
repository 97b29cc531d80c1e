"""Predefined jobs over a corpus directory containing the Parquet tables ``documents``, ``labels`` and ``pages``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vanewatch.llm.exact_dedup import ExactDedup
from vanewatch.llm.examples import assign_fold, sample_labelled_documents
from vanewatch.llm.language import fit_language_profiles
from vanewatch.llm.mixing import DataMixture
from vanewatch.llm.near_dedup import find_near_duplicates
from vanewatch.llm.pieces import PieceModel
from vanewatch.llm.pii import find_personal_data
from vanewatch.llm.quality import QualityModel, fit_quality_model
from vanewatch.llm.toxicity import fit_lexicon
from vanewatch.llm.urls import ALLOW, BLOCK, Rule, fit_url_filter, has_host_word
from vanewatch.sources.archive import read_table

# Maximum number of labelled documents used to train each classifier.
QUALITY_EXAMPLES = 20_000
TOXICITY_EXAMPLES = 200_000

QUALITY_THRESHOLD = 0.3
TOXICITY_THRESHOLD = 0.5
TRAINING_MIX = DataMixture(weights=(5, 2, 1), budget=1.5, epochs=2)
PIECE_MODEL = "piece_bpe_32k.model"
URL_RULES = (
    Rule(ALLOW, "com", "/"),
    Rule(BLOCK, "example.com", "/en/"),
    Rule(ALLOW, "www.example.com", "/en/"),
    Rule(BLOCK, "net", "/es/"),
    Rule(BLOCK, "net", "/fr/"),
)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the quality of every document, holding out a fifth of them from training."""
    score = fit_corpus_quality_model(spark, data_dir).score()
    return _predict_labels(
        read_table(spark, data_dir, "documents"), score, QUALITY_THRESHOLD
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents into connected components by a Jaccard similarity of at least 0.75 on five-word shingles."""
    return find_near_duplicates(read_table(spark, data_dir, "documents"))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the PII spans in every document, and count and hash those detected without a classifier."""

    def serialise_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    def count_spans(kind: str) -> Column:
        return (
            F.size(F.filter(validated_spans, lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    validated_spans = F.filter("spans", lambda span: span["proven"])
    return find_personal_data(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *map(count_spans, ("email", "ip", "card", "phone")),
        F.sha2(serialise_spans(validated_spans), 256).alias("base_sha256"),
        serialise_spans(F.col("spans")).alias("spans"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every page by the URL rules, falling back to boosted trees trained to detect unwanted hosts."""
    pages = read_table(spark, data_dir, "pages")
    return fit_url_filter(
        pages.select("url", has_host_word("url").alias("label"))
    ).judge(pages, URL_RULES)


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents that are identical apart from whitespace, and select the one to keep from each group."""
    return (
        ExactDedup()
        .groups(read_table(spark, data_dir, "documents"))
        .withColumnRenamed("digest", "text_sha256")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the toxicity of every document, holding out a fifth of them when fitting the lexicon."""
    lexicon = fit_lexicon(
        _load_training_examples(spark, data_dir, "toxic", TOXICITY_EXAMPLES)
    )
    return _predict_labels(
        read_table(spark, data_dir, "documents"),
        lexicon.score("text"),
        TOXICITY_THRESHOLD,
    )


def piece_encodings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document into SentencePiece ids, and check that the round trip is lossless."""
    return encode_documents(read_table(spark, data_dir, "documents"))


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document, holding out a third of them when fitting the profiles."""
    docs = read_table(spark, data_dir, "documents")
    held_out = assign_fold("doc_id", 3) == 1
    prediction = fit_language_profiles(docs.filter(~held_out)).predict("text")
    return docs.select(
        "doc_id", held_out.alias("held_out"), prediction.alias("nearest")
    ).select(
        "doc_id",
        "held_out",
        F.col("nearest.language").alias("lang_pred"),
        "nearest.score",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words each document contributes to the training mix."""
    return TRAINING_MIX.shares(read_table(spark, data_dir, "documents"))


def fit_corpus_quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    """Fit a quality classifier on a corpus, with the log2 bucket of ``n_chars`` as its only metadata feature."""
    examples = _load_training_examples(spark, data_dir, "quality", QUALITY_EXAMPLES)
    return fit_quality_model(examples, metadata=["floor(log2(n_chars))"])


def encode_documents(docs: DataFrame) -> DataFrame:
    """Return each row's ``doc_id``, token ``ids``, token count and whether the ids decode to the original text."""
    encoded = docs.select(
        "doc_id", PieceModel.load(PIECE_MODEL).encode_checked("text").alias("encoded")
    )
    n_tokens = F.coalesce(F.array_size("encoded.ids"), F.lit(0)).cast("long")
    return encoded.select(
        "doc_id", "encoded.ids", n_tokens.alias("n_tokens"), "encoded.round_trip"
    )


def _is_held_out() -> Column:
    return assign_fold("doc_id", 5) == 0


def _load_training_examples(
    spark: SparkSession, data_dir: str, label: str, max_examples: int
) -> DataFrame:
    labels = read_table(spark, data_dir, "labels").filter(~_is_held_out())
    return sample_labelled_documents(
        read_table(spark, data_dir, "documents"), labels, label, max_examples
    )


def _predict_labels(docs: DataFrame, score: Column, threshold: float) -> DataFrame:
    scored = docs.select(
        "doc_id", _is_held_out().alias("held_out"), score.alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
