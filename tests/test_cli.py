"""Tests for the command-line interface."""

import math

import pandas as pd
import pytest

from oddsmith import cli


def test_parameters_become_typed_options():
    parse = cli.build_parser().parse_args
    assert parse(
        ["iv_threshold_sweep", "in", "--thresholds", "0.1", "2"]
    ).thresholds == [0.1, 2]
    assert parse(["cross_validation", "in", "--n-folds", "3"]).n_folds == 3
    assert parse(["load_application_csv", "in", "--splits", "test"]).splits == ["test"]
    assert parse(["score_with_card", "in", "card", "out"]).output_path == "out"


def test_every_command_has_help(capsys):
    parser = cli.build_parser()
    for args in ([], *([command.__name__] for command in cli.COMMANDS)):
        with pytest.raises(SystemExit, match="0"):
            parser.parse_args([*args, "--help"])
    assert "scorecard_job" in capsys.readouterr().out


@pytest.mark.usefixtures("spark")
def test_result_is_printed_and_saved(tiny_dir, tmp_path, capsys):
    cli.main(["class_balance", tiny_dir, "--save", str(tmp_path / "balance")])
    assert "balanced_weight" in capsys.readouterr().out
    assert pd.read_parquet(tmp_path / "balance").share.sum() == pytest.approx(1.0)


@pytest.mark.usefixtures("spark")
def test_scorecard_settings_are_exposed_as_options(tiny_dir, tmp_path):
    options = [
        "--n-bins",
        "2",
        "--points-to-double",
        "20",
        "--save",
        str(tmp_path / "card"),
    ]
    cli.main(["scorecard_points", tiny_dir, *options])
    bins = pd.read_parquet(tmp_path / "card").query("feature == 'ext_source_1'")
    assert sorted(bins.bin) == ["0", "1", "Missing"]
    assert list(bins.points) == pytest.approx(
        list(-20 / math.log(2) * bins.coef_raw * bins.woe)
    )
