import json

import pytest

from actigrade import cli
from actigrade.sources.tables import read_csv


def test_cli_options_match_job_parameters():
    command_line = "train-stack --subjects in --output-folder out --models gbt_long random_forest --no-level2"
    options = cli.build_parser().parse_args(command_line.split())
    assert (options.models, options.level2, options.test_subjects) == (
        ["gbt_long", "random_forest"],
        False,
        None,
    )
