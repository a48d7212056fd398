"""Candidate feature definitions and loaders for the feature table (one row per application)."""

from __future__ import annotations

import logging
from collections.abc import Collection, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, Row, SparkSession

from oddsmith.functions.sql import extend, literal, project
from oddsmith.operators import rollups
from oddsmith.operators.application import (
    DERIVED_FEATURES,
    EMPLOYMENT_ANOMALY_FLAG,
    FORM_FEATURES,
    get_source_fields,
    build_form_features,
)
from oddsmith.operators.binning import CandidateFeatures
from oddsmith.operators.refresh import IncrementalHistory
from oddsmith.operators.split import (
    SPLIT_COLUMN,
    TEST,
    TRAIN,
    VALIDATION,
    stratified_split,
)
from oddsmith.runtime import run_concurrently, materialize
from oddsmith.sources.schemas import (
    APPLICANT_ID,
    APPLICATION_NUMERIC_COLUMNS,
    APPLICATION_STRING_COLUMNS,
    HISTORY_COLUMNS,
    LABELLED_TABLE,
    TABLE_SCHEMAS,
    TARGET,
    UNLABELLED_TABLE,
)
from oddsmith.sources.storage import join_path, is_complete
from oddsmith.sources.tables import read_table, read_tables

logger = logging.getLogger(__name__)

# All non-string application features. The employment flag is numeric here but categorical below.
APPLICATION_NUMERIC_FEATURES = (*APPLICATION_NUMERIC_COLUMNS, *DERIVED_FEATURES)

APPLICATION_CANDIDATES = CandidateFeatures(
    numeric=tuple(
        name for name in APPLICATION_NUMERIC_FEATURES if name != EMPLOYMENT_ANOMALY_FLAG
    ),
    categorical=(*APPLICATION_STRING_COLUMNS, EMPLOYMENT_ANOMALY_FLAG),
)
ALL_CANDIDATES = CandidateFeatures(
    numeric=(*APPLICATION_CANDIDATES.numeric, *rollups.HISTORY_FEATURES),
    categorical=APPLICATION_CANDIDATES.categorical,
)
NUMERIC_CANDIDATES = CandidateFeatures(numeric=ALL_CANDIDATES.numeric)

# Minimum Information Value (IV) for feature selection in the application-only and full models.
APPLICATION_MIN_IV = 0.02
FULL_MIN_IV = 0.01

LABELLED_SPLITS = (TRAIN, VALIDATION)
ALL_SPLITS = (TRAIN, VALIDATION, TEST)
IS_TRAIN = f"{SPLIT_COLUMN} = '{TRAIN}'"
IS_VALIDATION = f"{SPLIT_COLUMN} = '{VALIDATION}'"

HISTORY_FEATURES_FILE = "history_features.parquet"

# Sentinel history path that forces the rollups to be recomputed even if a stored table exists.
RAW_HISTORY = "raw"


def read_applications(
    spark: SparkSession, data_dir: str, table: str, features: Collection[str]
) -> DataFrame:
    """Read the applicant ID, the target (if labelled) and the requested application features."""
    applications_df = read_table(
        spark, data_dir, table, get_required_columns(table, features)
    )
    return build_form_features(
        applications_df, [name for name in FORM_FEATURES if name in features]
    )


def get_required_columns(table: str, features: Collection[str]) -> list[str]:
    """Return the application table columns that ``read_applications`` needs."""
    required_columns = {APPLICANT_ID, TARGET, *features, *get_source_fields(features)}
    return [name for name in TABLE_SCHEMAS[table] if name in required_columns]


def split_applications(
    spark: SparkSession,
    data_dir: str,
    features: Collection[str],
    splits: Collection[str],
) -> DataFrame:
    """Return the applications in ``splits``, with ``split_name``. ``test`` is unlabelled."""

    def read_labelled() -> DataFrame:
        df = read_applications(spark, data_dir, LABELLED_TABLE, features)
        df = stratified_split(df, APPLICANT_ID, TARGET)
        for excluded_split in set(LABELLED_SPLITS) - set(splits):
            df = df.filter(f"{SPLIT_COLUMN} != '{excluded_split}'")
        return df

    def read_unlabelled() -> DataFrame:
        df = read_applications(spark, data_dir, UNLABELLED_TABLE, features)
        return extend(df, **{TARGET: "int(NULL)", SPLIT_COLUMN: literal(TEST)})

    readers = dict.fromkeys(
        read_unlabelled if name == TEST else read_labelled for name in splits
    )
    return reduce(DataFrame.unionByName, run_concurrently(spark, *readers))


def build_history_rollups(
    spark: SparkSession,
    data_dir: str,
    features: Collection[str] = rollups.HISTORY_FEATURES,
) -> list[DataFrame]:
    """Aggregate the requested history features per applicant, reading only the tables they need."""
    columns_by_table = {
        table: HISTORY_COLUMNS[table] for table in rollups.get_source_tables(features)
    }
    return rollups.build_rollups(
        read_tables(spark, data_dir, columns_by_table), features
    )


def read_stored_history(spark: SparkSession, path: str) -> DataFrame | None:
    """Read batch-written or incrementally refreshed history features, or None if incomplete."""
    if is_complete(spark, path):
        return spark.read.parquet(str(path))
    incremental_history = IncrementalHistory(spark, path)
    return incremental_history.read() if incremental_history.windows() else None


def resolve_history_path(
    spark: SparkSession, data_dir: str, history_path: str | None
) -> str | None:
    """Resolve the history path for training jobs that reuse stored history by default.

    Return ``history_path`` if given, otherwise the path of a complete ``history_features.parquet``
    in ``data_dir``, otherwise None.
    """
    if history_path:
        return history_path
    default_path = join_path(data_dir, HISTORY_FEATURES_FILE)
    return None if read_stored_history(spark, default_path) is None else default_path


def load_or_build_history(
    spark: SparkSession,
    data_dir: str,
    features: Collection[str],
    history_path: str | None = None,
) -> list[DataFrame]:
    """Load stored history features if given their path, otherwise use ``build_history_rollups``."""
    history_features = [name for name in rollups.HISTORY_FEATURES if name in features]
    if history_path in (None, RAW_HISTORY) or not history_features:
        return build_history_rollups(spark, data_dir, history_features)
    history_df = read_stored_history(spark, history_path)
    if history_df is None:
        raise FileNotFoundError(f"no complete history features at {history_path}")
    logger.info("using the history features stored at %s", history_path)
    return [
        project(
            history_df, **{name: name for name in (APPLICANT_ID, *history_features)}
        )
    ]


def load_table_features(
    spark: SparkSession,
    data_dir: str,
    table: str,
    features: Sequence[str],
    history_path: str | None = None,
) -> DataFrame:
    """Load the ID, target (if labelled) and features for every application in ``table``."""
    applications_df, history_dfs = run_concurrently(
        spark,
        lambda: read_applications(spark, data_dir, table, features),
        lambda: load_or_build_history(spark, data_dir, features, history_path),
    )
    return rollups.attach(applications_df, history_dfs)


def load_split_features(
    spark: SparkSession,
    data_dir: str,
    features: Sequence[str],
    splits: Collection[str] = LABELLED_SPLITS,
    history_path: str | None = None,
) -> DataFrame:
    """Load ``split_name``, ID, target and features for every application in ``splits``."""
    applications_df, history_dfs = run_concurrently(
        spark,
        lambda: split_applications(spark, data_dir, features, splits),
        lambda: load_or_build_history(spark, data_dir, features, history_path),
    )
    return project(
        rollups.attach(applications_df, history_dfs),
        SPLIT_COLUMN,
        APPLICANT_ID,
        TARGET,
        *features,
    )


def materialize_split_features(
    spark: SparkSession,
    data_dir: str,
    features: Sequence[str] = ALL_CANDIDATES.names,
    splits: Collection[str] = LABELLED_SPLITS,
    history_path: str | None = None,
) -> DataFrame:
    """Materialize ``load_split_features`` so training passes do not rescan the history tables."""
    return materialize(
        load_split_features(spark, data_dir, features, splits, history_path)
    )


def require_both_classes(sample_counts: Mapping[str, Row | None]) -> None:
    """Raise ``ValueError`` unless every named sample satisfies ``0 < n_bad < n_rows``."""
    for name, counts in sample_counts.items():
        if counts is None or not 0 < counts.n_bad < counts.n_rows:
            raise ValueError(f"the {name} rows lack a class")
