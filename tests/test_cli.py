"""Tests for the command-line interface."""

from datetime import date
from fractions import Fraction

import pytest

from tallyhouse import cli
from tests.samples import DIRTY_EXPORT
from tests.support import make_export_lines, sql_rows, write_text_files


def test_every_job_has_unique_name_and_appears_in_help():
    job_names = [
        name
        for module in cli.JOB_MODULES
        for name, member in vars(module).items()
        if getattr(member, "__module__", None) == module.__name__
        and not name.startswith("_")
    ]
    assert sorted(job_names) == sorted(cli.discover_jobs())
    assert set(job_names) <= set(cli.build_parser().format_help().split())


@pytest.mark.parametrize(
    ("words", "name", "value"),
    [
        ("overdue_customers db --as-of 2023-06-30", "as_of", date(2023, 6, 30)),
        ("frequent_product_sets db --support 0.01", "support", Fraction(1, 100)),
        ("top_customers db", "places", 5),
        ("replace_database db --target copy --afresh", "afresh", True),
        ("replace_database db --target copy --tables a b", "tables", ["a", "b"]),
        ("answer_questions db --model builtins:repr", "model", repr),
    ],
)
def test_options_match_job_parameters(words, name, value):
    assert getattr(cli.build_parser().parse_args(words.split()), name) == value


@pytest.mark.usefixtures("spark")
def test_load_then_report(tmp_path, target, capsys):
    export = write_text_files(
        tmp_path / "export", make_export_lines("export.tsv", DIRTY_EXPORT)
    )
    cli.main(["normalize_export", export, "--target", target])
    cli.main(["customer_total", target, "--name", "Ana O'Neil"])
    assert "|Ana O'Neil| 19.5|" in capsys.readouterr().out
    cli.main(["sales_by_region", target, "--save", f"{tmp_path}/regions.parquet"])
    assert sql_rows(tmp_path, "FROM regions") == [("Americas", 30.5), ("Europe", 0.0)]


@pytest.mark.usefixtures("spark")
def test_rejected_query_prints_error_and_exits_nonzero(shop, capsys):
    with pytest.raises(SystemExit, match="1"):
        cli.main(["adhoc_sql", shop, "--sql", "DROP TABLE dim_region"])
    assert capsys.readouterr().err.startswith(
        "tallyhouse: Not a single read-only query"
    )
