"""Application features, profiling, the train/validation split and baseline model preprocessing."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from oddsmith.functions.sql import array_of, extend, literal, project
from oddsmith.operators import profile
from oddsmith.operators.application import FORM_FEATURES
from oddsmith.operators.preprocess import NumericScaler, Vocabulary, slot_column
from oddsmith.operators.split import SPLIT_COLUMN
from oddsmith.plans import portfolio
from oddsmith.plans.portfolio import (
    APPLICATION_NUMERIC_FEATURES,
    IS_TRAIN,
    LABELLED_SPLITS,
)
from oddsmith.runtime import run_concurrently
from oddsmith.sources.schemas import (
    APPLICANT_ID,
    APPLICATION_STRING_COLUMNS,
    LABELLED_TABLE,
    TARGET,
    UNLABELLED_TABLE,
)
from oddsmith.sources.tables import read_table


def application_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build model features for every application, labelled or not.

    These include durations in years, affordability ratios and external score statistics.
    """

    def load_features(table: str) -> DataFrame:
        df = portfolio.read_applications(spark, data_dir, table, FORM_FEATURES)
        return extend(df, source_table=literal(table))

    labelled, unlabelled = run_concurrently(
        spark,
        partial(load_features, LABELLED_TABLE),
        partial(load_features, UNLABELLED_TABLE),
    )
    combined = labelled.unionByName(unlabelled, allowMissingColumns=True)
    return project(combined, "source_table", TARGET, APPLICANT_ID, *FORM_FEATURES)


def modelling_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every application with its split and all 65 candidate features.

    History features are null for applicants with no history.
    """
    features = portfolio.ALL_CANDIDATES.names
    return portfolio.load_split_features(
        spark, data_dir, features, portfolio.ALL_SPLITS
    )


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the applicants who repaid and defaulted, and compute balanced class weights."""
    return profile.class_weights(
        read_table(spark, data_dir, LABELLED_TABLE, [TARGET]), TARGET
    )


def describe_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact counts, moments and quartiles per numeric feature of labelled applications."""
    df = portfolio.read_applications(
        spark, data_dir, LABELLED_TABLE, APPLICATION_NUMERIC_FEATURES
    )
    return profile.describe(df, APPLICATION_NUMERIC_FEATURES)


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deterministic 80/20 split of labelled applicants used by every model."""
    return portfolio.split_applications(spark, data_dir, (), LABELLED_SPLITS)


def impute_and_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median-impute and standardise the baseline's numeric inputs using training statistics."""
    df = portfolio.materialize_split_features(
        spark, data_dir, APPLICATION_NUMERIC_FEATURES
    )
    scaler = NumericScaler.fit(df.filter(IS_TRAIN), APPLICATION_NUMERIC_FEATURES)
    return project(
        scaler.transform(df), APPLICANT_ID, SPLIT_COLUMN, *APPLICATION_NUMERIC_FEATURES
    )


def one_hot_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the active one-hot index per applicant and categorical input of the baseline."""
    df = portfolio.load_split_features(spark, data_dir, APPLICATION_STRING_COLUMNS)
    vocabulary = Vocabulary.fit(df.filter(IS_TRAIN), APPLICATION_STRING_COLUMNS)
    feature_structs = array_of(
        f"struct('{name}' AS feature, {name} AS category, {slot_column(name)} AS slot, "
        f"{n_slots} AS n_slots)"
        for name, n_slots in vocabulary.sizes.items()
    )
    long_df = vocabulary.one_hot(df).selectExpr(
        APPLICANT_ID, SPLIT_COLUMN, f"inline({feature_structs})"
    )
    return project(
        long_df, APPLICANT_ID, "feature", SPLIT_COLUMN, "category", "slot", "n_slots"
    )
