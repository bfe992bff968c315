import pytest

from tests.support import assert_matches_reference
from tillhouse.cli import main


def test_dashboard_applies_filter_arguments(
    spark, sample_warehouse, sample_source, tmp_path
):
    main(
        [
            "dashboard",
            sample_warehouse,
            "rows",
            "--period",
            "2025-12-31",
            "2025-01-01",
            "--channel",
            "Store",
            "eCommerce",
            "Mobile App",
            "--category",
            "Dairy",
            "Bakery",
            "Fresh Produce",
            "Pantry",
            "--membership",
            "Silver",
            "Gold",
            "Platinum",
            "--save",
            str(tmp_path / "out"),
        ]
    )
    assert_matches_reference(
        spark.read.parquet(str(tmp_path / "out")), sample_source, "dashboard_filters"
    )


def test_run_supports_incremental_and_skip_export_flags(
    spark, empty_source, tmp_path, capsys
):
    main(["run", empty_source, str(tmp_path), "--incremental", "--skip-export"])
    assert sorted(path.name for path in tmp_path.iterdir()) == ["reports", "warehouse"]
    main(["report", str(tmp_path / "warehouse"), "batch_history"])
    assert "INCREMENTAL|SUCCESS" in capsys.readouterr().out


def test_missing_warehouse_exits_with_error_message(spark, tmp_path):
    with pytest.raises(SystemExit, match="lacks dim_date"):
        main(["export", str(tmp_path), str(tmp_path / "export")])
