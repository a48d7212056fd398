"""CLI that exposes each job and report as a subcommand derived from its function signature."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import is_dataclass, replace
from typing import Any

from pyspark.sql import DataFrame

from oddsmith.plans import (
    applications,
    cards,
    evidence,
    history,
    house_card,
    intake,
    models,
    monitoring,
    review,
    screening,
    study,
    upkeep,
    validation,
    wide,
)
from oddsmith.runtime import build_session
from oddsmith.sources.storage import write_table
from oddsmith.streaming import jobs

Command = Callable[..., DataFrame]

COMMANDS = (
    intake.load_application_csv,
    intake.load_history_csv,
    intake.application_files_load,
    intake.undeclared_columns_load,
    intake.application_files_audit,
    intake.upsert_delivery,
    applications.application_features,
    applications.modelling_table,
    applications.class_balance,
    applications.describe_features,
    applications.stratified_split,
    applications.impute_and_scale,
    applications.one_hot_encode,
    history.history_features_job,
    history.history_features_refresh,
    history.bureau_balance_rollup,
    history.bureau_rollup,
    history.previous_application_rollup,
    history.pos_cash_rollup,
    history.credit_card_rollup,
    history.installments_rollup,
    history.history_missing_share,
    history.history_coverage,
    history.delinquency_roll_rates,
    history.key_integrity_audit,
    history.approx_history_profile,
    wide.wide_history_features,
    screening.average_rank,
    screening.cumulative_class_shares,
    screening.external_score_metrics,
    screening.approx_auc_ks,
    screening.monthly_discrimination,
    screening.gains_table,
    screening.feature_discrimination,
    screening.feature_psi,
    screening.category_psi,
    evidence.quantile_cuts,
    evidence.feature_bins,
    evidence.woe_tables,
    evidence.approx_woe_tables,
    evidence.woe_monotonicity,
    evidence.monotone_binning,
    evidence.iv_ranking,
    evidence.woe_encode,
    evidence.unseen_bin_audit,
    evidence.woe_correlations,
    evidence.top_correlated_pairs,
    evidence.correlation_pruning,
    models.baseline_model_job,
    models.application_woe_job,
    models.full_woe_job,
    models.logistic_fit,
    models.coefficient_gaps,
    models.class_weight_agreement,
    models.gradient_descent_trace,
    cards.scorecard_job,
    cards.score_with_card,
    cards.explain_applicant,
    cards.score_new_applicants_job,
    cards.custom_scorecard_job,
    cards.lender_scorecard_job,
    cards.scorecard_without_protected,
    study.model_study_job,
    review.coefficient_diagnostics,
    review.payment_leakage_audit,
    review.compare_cards,
    review.champion_challenger_job,
    validation.out_of_time_validation,
    validation.cross_validation,
    validation.iv_threshold_sweep,
    validation.history_source_lift,
    validation.boosted_tree_benchmark,
    house_card.scorecard_points,
    house_card.predict_default,
    house_card.score_applicants,
    house_card.reason_codes,
    house_card.example_per_outcome,
    monitoring.score_summary,
    monitoring.weighted_log_loss,
    monitoring.score_bands,
    monitoring.cutoff_strategy,
    monitoring.decline_reason_counts,
    monitoring.score_shift_by_feature,
    monitoring.monthly_score_psi,
    monitoring.segment_discrimination,
    upkeep.calibrate_base_odds,
    upkeep.rescore_after_payments,
    upkeep.retrain_point_shift,
    jobs.stream_installments_rollup,
    jobs.stream_bureau_delinquency,
    jobs.stream_category_woe,
    jobs.stream_score_drift,
    jobs.stream_score_applicants,
)


def build_parser(commands: Sequence[Command] = COMMANDS) -> argparse.ArgumentParser:
    """Build the parser, mapping required parameters to positionals and the rest to options."""
    parser = argparse.ArgumentParser(
        prog="oddsmith", description="Run one job on Spark."
    )
    subcommands = parser.add_subparsers(required=True, metavar="COMMAND")
    for command in commands:
        description = inspect.getdoc(command)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subcommands.add_parser(
            command.__name__, help=summary, description=description
        )
        _add_options(subparser, _get_parameter_defaults(command))
        subparser.add_argument(
            "--save", metavar="PATH", help="store the result at a new path"
        )
        subparser.add_argument(
            "--show", metavar="N", type=int, default=20, help="rows to print"
        )
        subparser.set_defaults(command=command)
    return parser


def _get_parameter_defaults(command: Command) -> dict[str, Any]:
    _session, *parameters = inspect.signature(command).parameters.values()
    return {parameter.name: parameter.default for parameter in parameters}


def _add_options(parser: argparse.ArgumentParser, defaults: Mapping[str, Any]) -> None:
    """Add an argument per parameter, expanding config dataclasses into one option per field."""
    for name, default in defaults.items():
        option = f"--{name.replace('_', '-')}"
        help_text = "default: %(default)s"
        if default is inspect.Parameter.empty:
            parser.add_argument(name)
        elif default is None:
            parser.add_argument(option)
        elif is_dataclass(default):
            _add_options(parser, vars(default))
        elif isinstance(default, bool):
            bool_action = argparse.BooleanOptionalAction
            parser.add_argument(
                option, action=bool_action, default=default, help=help_text
            )
        elif isinstance(default, tuple):
            item_type = type(default[0])
            parser.add_argument(
                option, nargs="+", type=item_type, default=default, help=help_text
            )
        else:
            parser.add_argument(
                option, type=type(default), default=default, help=help_text
            )


def _build_command_kwargs(
    options: argparse.Namespace, defaults: Mapping[str, Any]
) -> dict[str, Any]:
    return {
        name: (
            replace(x, **_build_command_kwargs(options, vars(x)))
            if is_dataclass(x)
            else vars(options)[name]
        )
        for name, x in defaults.items()
    }


def main(
    argv: Sequence[str] | None = None, commands: Sequence[Command] = COMMANDS
) -> None:
    """Run one command, log its reports and print the first rows of its result."""
    options = build_parser(commands).parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("oddsmith").setLevel(logging.INFO)
    command = options.command
    result = command(
        build_session(command.__name__),
        **_build_command_kwargs(options, _get_parameter_defaults(command)),
    )
    if options.save:
        result = write_table(result, options.save, replace=False)
    result.show(options.show, truncate=60)
