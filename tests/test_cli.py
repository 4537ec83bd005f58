"""Tests that the CLI exposes every job and passes options with the correct types."""

import datetime as dt

import pytest

from staywise import cli
from tests.helpers import read_output


def parse_args(*args):
    return cli.build_parser().parse_args(map(str, args))


def test_parameter_without_default_is_required():
    with pytest.raises(SystemExit):
        parse_args("promote_model", "registry")


def test_passes_options_to_job(spark, awkward_data, tmp_path, capsys):
    cli.run(
        spark,
        parse_args(
            "retention_targeting",
            awkward_data,
            "--output",
            tmp_path,
            "--contact-cost",
            40,
        ),
    )
    output = read_output(tmp_path, "retention_targeting").set_index("model_name")
    assert output.expected_net_value["single"] == pytest.approx(0.9 * 0.25 * 200 - 40)
    assert "expected_net_value" in capsys.readouterr().out


def test_writes_result_when_job_does_not_write_output(spark, awkward_data, tmp_path):
    cli.run(spark, parse_args("class_balance", awkward_data, "--output", tmp_path))
    assert len(read_output(tmp_path, "class_balance")) == 6
