from datetime import date

import pytest

from monthwise.cli import build_parser, main
from monthwise.registry import discover_jobs
from monthwise.storage.tables import read_table
from tests.support.build import month


def test_as_of_argument_is_required(capsys):
    with pytest.raises(SystemExit):
        build_parser().parse_args(["inflation", "in"])
    assert "--as-of" in capsys.readouterr().err


def test_help_lists_every_job():
    assert set(discover_jobs()) <= set(build_parser().format_help().split())


@pytest.mark.parametrize("name", ["age_structure", "member_flows"])
def test_output_table_is_named_after_job(spark, small_data, folder, name):
    main([name, small_data, "--as-of", "2024-03-01", "--output-dir", folder.path])
    assert max(
        row.date for row in read_table(spark, folder.path, name).collect()
    ) == month("2023-12")
