"""Queries that load, validate and mine the JSON segments exported by previous runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from playcut.analytics import sequences, stored
from playcut.analytics.patterns import mine_frequent_patterns
from playcut.analytics.similarity import find_similar
from playcut.functions.sequences import event_code
from playcut.models.embeddings import embed_codes
from playcut.models.next_code import predict_next_codes
from playcut.models.play_styles import cluster_segments, find_topics
from playcut.plans.segment_archive import SegmentArchive
from playcut.queries import inputs
from playcut.rules import PERSONAL
from playcut.sources.files import child
from playcut.sources.scratch import generate_output_path
from playcut.sources.segment_json import load_with_quarantine, select_valid_segments
from playcut.sources.tables import read_table


def stored_segments_load(
    spark: SparkSession, tables: str, out_dir: str | None = None
) -> DataFrame:
    """Load every stored line with its status and, if valid, its segment. Malformed lines are quarantined."""
    quarantine_path = child(
        out_dir or generate_output_path(spark, "stored"), "quarantine"
    )
    return load_with_quarantine(
        read_table(spark, tables, "stored_segments"), quarantine_path
    )


def stored_segment_events(spark: SparkSession, tables: str) -> DataFrame:
    """Explode the stored segments back into typed events."""
    return stored.unpack_events(inputs.stored_segments(spark, tables))


def stored_segment_checks(spark: SparkSession, tables: str) -> DataFrame:
    """Validate each stored segment against the segmentation rules."""
    return stored.check_segments(inputs.stored_segments(spark, tables))


def segment_store_merge(
    spark: SparkSession, tables: str, out_dir: str | None = None
) -> DataFrame:
    """Merge stored and current log segments into one archive and count each source's contribution per role."""
    out_dir = out_dir or generate_output_path(spark, "archive")
    archive = SegmentArchive(spark, child(out_dir, "segments"))
    archive.merge(
        select_valid_segments(stored_segments_load(spark, tables, out_dir)),
        source="stored",
    )
    archive.merge(inputs.history(spark, tables).segments(), source="log")
    return archive.summary(new_source="log")


def play_drift(spark: SparkSession, tables: str) -> DataFrame:
    """Measure event code drift between the current log and the stored segments, per grade and map."""
    marked_segments = (
        inputs.history(spark, tables).segments().filter("mark IS NOT NULL")
    )
    current_sequences = marked_segments.selectExpr(
        "kind", "mark", f"transform(seqs, text -> {event_code('text')}) AS codes"
    )
    return sequences.compute_code_drift(
        _load_code_sequences(spark, tables), current_sequences
    )


def segment_code_weights(spark: SparkSession, tables: str) -> DataFrame:
    """Compute TF-IDF weights for the event codes in each stored segment."""
    return sequences.compute_code_tfidf(_load_code_sequences(spark, tables))


def code_transitions(spark: SparkSession, tables: str) -> DataFrame:
    """Compute transition probabilities between event codes for personal and team play."""
    return sequences.compute_transition_probabilities(
        _load_code_sequences(spark, tables)
    )


def top_code_trigrams(spark: SparkSession, tables: str) -> DataFrame:
    """Find the top ten event code trigrams per grade and per team map."""
    return sequences.find_top_trigrams(_load_code_sequences(spark, tables))


def shared_sequences(spark: SparkSession, tables: str) -> DataFrame:
    """Find complete event sequences that are identical across multiple roles."""
    return sequences.find_identical_sequences(_load_code_sequences(spark, tables))


def similar_segments(spark: SparkSession, tables: str) -> DataFrame:
    """Find near-duplicate segments from different roles at the same grade or map."""
    return find_similar(_load_code_sequences(spark, tables))


def segment_edit_distances(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the edit distance between each role's consecutive segments."""
    return sequences.compute_successive_distances(_load_code_sequences(spark, tables))


def segment_surprise(spark: SparkSession, tables: str) -> DataFrame:
    """Compute each stored segment's surprisal, which measures how unusual its event order is."""
    return sequences.compute_surprisal(_load_code_sequences(spark, tables))


def frequent_code_patterns(spark: SparkSession, tables: str) -> DataFrame:
    """Mine sequential patterns of two to four events, gaps allowed, with a minimum support of 5% of segments."""
    return mine_frequent_patterns(_load_code_sequences(spark, tables))


def segment_clusters(spark: SparkSession, tables: str) -> DataFrame:
    """Cluster personal segments into eight play styles."""
    return cluster_segments(
        _load_code_sequences(spark, tables).filter(col("kind") == PERSONAL)
    )


def segment_topics(spark: SparkSession, tables: str) -> DataFrame:
    """Model recurring activities as topics over event codes and compute each segment's topic distribution."""
    return find_topics(_load_code_sequences(spark, tables))


def next_code_model(spark: SparkSession, tables: str) -> DataFrame:
    """Return the predicted and actual next event code at each step of the held-out segments."""
    return predict_next_codes(_load_code_sequences(spark, tables)).predictions


def code_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """Learn an embedding per event code, so that codes used in similar contexts have similar vectors."""
    return embed_codes(_load_code_sequences(spark, tables))


def _load_code_sequences(spark: SparkSession, tables: str) -> DataFrame:
    return stored.code_sequences(inputs.stored_segments(spark, tables))
