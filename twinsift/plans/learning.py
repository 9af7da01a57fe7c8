"""Evaluate and train record matching for the register, using clerical review verdicts as labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from twinsift.learning.field_weights import learn_field_weights
from twinsift.learning.model import PairModel
from twinsift.learning.profiles import (
    pack_profiles,
    build_person_profiles,
    unpack_profiles,
    with_comparison_pattern,
)
from twinsift.learning.resolution import resolve_persons, build_review_queue
from twinsift.learning.rules import learn_key_columns, learn_thresholds, evaluate_rules
from twinsift.learning.verdicts import build_judged_pairs
from twinsift.plans.register import (
    RECORD_ID_RENAMES,
    CONTACT_COLUMNS,
    IDENTITY_COLUMNS,
    read_clerk_verdicts,
    read_keyed_people,
    people,
)
from twinsift.storage import create_scratch_folder


def rule_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure precision and recall of the fixed match rules."""
    return evaluate_rules(
        build_judged_pairs(
            read_clerk_verdicts(spark, data_dir),
            read_keyed_people(spark, data_dir),
            "rec_id",
        )
    )


def learned_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn a match threshold for each of the two similarity scores."""
    return learn_thresholds(
        build_judged_pairs(
            read_clerk_verdicts(spark, data_dir),
            read_keyed_people(spark, data_dir),
            "rec_id",
        )
    )


def learned_key_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn which combination of names, date of birth and sex makes the best match key."""
    identities = people(spark, data_dir).select("rec_id", *IDENTITY_COLUMNS)
    return learn_key_columns(
        build_judged_pairs(read_clerk_verdicts(spark, data_dir), identities, "rec_id"),
        IDENTITY_COLUMNS,
    )


def learned_field_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each column's agreement weight from neighbouring record pairs, without labelled data."""
    columns = (*IDENTITY_COLUMNS, *CONTACT_COLUMNS)
    return learn_field_weights(
        read_keyed_people(spark, data_dir, also=columns), "rec_id", columns
    )


def learned_pair_classifier(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train and save the match model, and return its predictions for the held-out pairs."""
    profiles = build_person_profiles(people(spark, data_dir), "rec_id")
    labelled_pairs = _build_labelled_patterns(
        read_clerk_verdicts(spark, data_dir), profiles
    )
    model = PairModel.train(labelled_pairs)
    model.save(output_dir or create_scratch_folder(spark))
    probability = model.match_probability().alias("match_probability")
    predictions = labelled_pairs.filter("held_out").select(
        "low_id", "high_id", "verdict", probability
    )
    return predictions.withColumn(
        "predicted", col("match_probability") >= 0.5
    ).withColumnsRenamed(RECORD_ID_RENAMES)


def learned_entity_clusters(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Run entity resolution on the register, loading the model from ``model_dir`` if given or training a new one."""
    profiles = build_person_profiles(people(spark, data_dir), "rec_id")
    if model_dir:
        model = PairModel.load(model_dir)
    else:
        model = PairModel.train(
            _build_labelled_patterns(read_clerk_verdicts(spark, data_dir), profiles)
        )
    return resolve_persons(profiles, model).withColumnRenamed("id", "rec_id")


def learned_review_queue(
    spark: SparkSession, data_dir: str, length: int = 200
) -> DataFrame:
    """Build the next clerical review queue from the pairs most informative to the match model (active learning)."""
    profiles = build_person_profiles(people(spark, data_dir), "rec_id")
    verdicts = read_clerk_verdicts(spark, data_dir)
    labelled_pairs = _build_labelled_patterns(verdicts, profiles)
    return build_review_queue(
        profiles, PairModel.train(labelled_pairs), verdicts, labelled_pairs, length
    ).withColumnsRenamed(RECORD_ID_RENAMES)


def _build_labelled_patterns(verdicts: DataFrame, profiles: DataFrame) -> DataFrame:
    return with_comparison_pattern(
        unpack_profiles(build_judged_pairs(verdicts, pack_profiles(profiles), "id"))
    )
