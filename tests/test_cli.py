from dataclasses import replace

import pytest

from daycast.cli import build_parser, main
from daycast.sources.outputs import Outputs


@pytest.mark.parametrize(
    "arguments",
    [
        ["user_feature_table", "in"],
        ["fit_threshold", "in", "out", "--learner", "leaves=3"],
    ],
)
def test_rejects_missing_or_invalid_arguments(arguments):
    with pytest.raises(SystemExit):
        build_parser().parse_args(arguments)


def test_result_is_written_once_and_printed(spark, odd_data, tmp_path, capsys):
    main(["category_totals", odd_data, str(tmp_path), "--after-year", "2015"])
    main(["country_gdp_tiers", odd_data, str(tmp_path)])
    output_names = sorted(path.stem for path in tmp_path.iterdir())
    assert output_names == ["category_totals", "country_tiers", "unresolved_aliases"]
    assert Outputs(spark, str(tmp_path)).read("category_totals").count() == 8
    assert "sales_rank" in capsys.readouterr().out
