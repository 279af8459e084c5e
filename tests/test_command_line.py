"""Tests for settings files and the CLI commands that use them."""

import json
from pathlib import Path

import pytest

from tests.building import report, create_reports_df
from tests.comparing import collect_sorted_rows
from wakeline.cli import main
from wakeline.load.vessels import read_reports
from wakeline.plans import exploration
from wakeline.settings import STANDARD_LIMITS, Limits, SettingsError, read_settings


def write_text_file(path: Path, text: str) -> str:
    path.write_text(text)
    return str(path)


@pytest.mark.parametrize(
    ("name", "text"),
    [
        (
            "load.toml",
            'target = "hdfs:///fleet/silver"\n[limits]\nsog_max = 35\nlat_max = nan',
        ),
        (
            "load.json",
            '{"target": "hdfs:///fleet/silver", "limits": {"sog_max": 35, "lat_max": null}}',
        ),
        ("load.yaml", "target: hdfs:///fleet/silver\nlimits:\n  sog_max: 35"),
    ],
)
def test_settings_are_merged_with_defaults(spark, tmp_path, name, text):
    if name.endswith("yaml"):
        pytest.importorskip("yaml")
    settings = read_settings(spark, write_text_file(tmp_path / name, text))
    assert settings.limits == Limits(sog_max=35)
    assert (settings.source, settings.target) == (
        f"file:{tmp_path}/data/raw",
        "hdfs:///fleet/silver",
    )


def test_example_settings_use_standard_limits(spark):
    example_path = Path(__file__).parents[1] / "conf" / "load.toml"
    assert read_settings(spark, str(example_path)).limits == STANDARD_LIMITS


@pytest.mark.parametrize(
    "text",
    [
        "[1]",
        "{",
        '{"sauce": "x"}',
        '{"target": 3}',
        '{"limits": {"sog": 1}}',
        '{"limits": {"sog_max": "9"}}',
    ],
)
def test_rejects_malformed_settings(spark, tmp_path, text):
    with pytest.raises(SettingsError):
        read_settings(spark, write_text_file(tmp_path / "load.json", text))


@pytest.mark.parametrize("text", ["limits = 3", 'source = "absent"', 'source = "."'])
def test_invalid_config_fails_before_any_write(spark, tmp_path, capsys, text):
    with pytest.raises(SystemExit, match="2"):
        main(["load", write_text_file(tmp_path / "load.toml", text)])
    assert capsys.readouterr().err.startswith("wakeline: The ")
    assert [path.name for path in tmp_path.iterdir()] == ["load.toml"]


def test_load_prints_paths_and_row_counts(spark, tmp_path, capsys):
    create_reports_df(spark, report(1), report(2, lat=50)).write.parquet(
        str(tmp_path / "tonight")
    )
    settings_path = write_text_file(
        tmp_path / "load.toml", 'target = "silver"\n[limits]\nlat_max = 45'
    )
    main(
        [
            "load",
            settings_path,
            "--source",
            str(tmp_path / "tonight"),
            "--log-level",
            "ERROR",
        ]
    )
    assert json.loads(capsys.readouterr().out) == {
        "source": f"file:{tmp_path}/tonight",
        "target": f"file:{tmp_path}/silver",
        "run_no": 1,
        "delta_rows": 2,
        "clean_rows": 1,
        "rejected_rows": 1,
        "published_rows": 1,
        "appended_rows": 1,
        "lookback_rows": 0,
    }


def test_run_writes_builtin_job_output(spark, small_dir, tmp_path, capsys):
    main(["jobs"])
    assert "monitoring.target_audit" in capsys.readouterr().out
    main(
        [
            "run",
            "monitoring.target_audit",
            small_dir,
            "--output",
            str(tmp_path / "audit"),
        ]
    )
    assert spark.read.parquet(str(tmp_path / "audit")).count() == 2


def test_review_and_monitoring_run_on_loaded_target(spark, tmp_path):
    create_reports_df(
        spark, report(1), report(2, sog=4), report(3, lat=None)
    ).write.parquet(str(tmp_path / "tonight"))
    main(
        [
            "load",
            write_text_file(
                tmp_path / "load.toml", 'source = "tonight"\ntarget = "silver"'
            ),
        ]
    )
    main(["review", str(tmp_path / "silver"), "--output", str(tmp_path / "review")])
    main(
        [
            "run",
            "monitoring.table_counts",
            str(tmp_path / "silver"),
            "--output",
            str(tmp_path / "review/counts"),
        ]
    )
    profile_df, latest_df, counts_df = (
        spark.read.parquet(str(tmp_path / "review" / name))
        for name in ("profile", "newest_rows", "counts")
    )
    speed_stats = collect_sorted_rows(
        profile_df.filter("column_name = 'sog'"), "table_name", "n_rows", "mean_value"
    )
    assert speed_stats == [("rejects", 1, 8), ("silver", 2, 6)]
    assert collect_sorted_rows(latest_df, "table_name", "place", "time") == [
        ("rejects", 1, 3),
        ("silver", 1, 2),
        ("silver", 2, 1),
    ]
    assert collect_sorted_rows(counts_df, "n_rows") == [(1,), (2,)]


def test_job_accepts_list_numeric_and_output_location_arguments(
    spark, awkward_dir, tmp_path
):
    arguments = [
        "ships=Alba",
        "ships=Brisa",
        "features=lat",
        "k=0.5",
        f"location={tmp_path}/report",
    ]
    main(
        [
            "run",
            "exploration.watchlist_exploration",
            awkward_dir,
            *[f"--with={arg}" for arg in arguments],
        ]
    )
    box_plots_df, outliers_df = (
        spark.read.parquet(str(tmp_path / "report" / name))
        for name in ("box_plots", "odd_reports")
    )
    assert set(collect_sorted_rows(box_plots_df, "ship_name", "feature")) == {
        ("Alba", "lat"),
        ("Brisa", "lat"),
    }
    assert (
        collect_sorted_rows(outliers_df)
        == collect_sorted_rows(
            exploration.iqr_anomalies(spark, awkward_dir, ["Alba", "Brisa"], "lat", 0.5)
        )
        != []
    )
    assert exploration.boxplot_stats(spark, awkward_dir, ships="Alba").count() == 8


@pytest.mark.parametrize(
    "job", ["exploration.track_order", "publishing.rejects_compaction"]
)
def test_export_persists_at_requested_location(spark, awkward_dir, tmp_path, job):
    main(["run", job, awkward_dir, "--with", f"location={tmp_path}/export"])
    assert spark.read.parquet(str(tmp_path / "export")).count() > 100


@pytest.mark.parametrize("argument", ["n=five", "size=5"])
def test_rejects_invalid_job_argument(spark, awkward_dir, argument):
    with pytest.raises(SystemExit, match="2"):
        main(["run", "exploration.latest_rows", awkward_dir, "--with", argument])


def test_stream_restarted_at_same_location_does_not_reprocess_input(
    spark, small_dir, tmp_path
):
    command = [
        "run",
        "streams.stream_track_sessions",
        small_dir,
        "--with",
        f"location={tmp_path}/live",
    ]
    for output in ("first", "second"):
        main([*command, "--output", str(tmp_path / output)])
    first, second = (
        collect_sorted_rows(spark.read.parquet(str(tmp_path / name)))
        for name in ("first", "second")
    )
    assert first == second != []
    assert len(list((tmp_path / "live" / "runs").glob("*.json"))) == 2


@pytest.mark.parametrize(
    ("source_format", "text"),
    [
        ("csv", 'ship_name,time,lat,lon,sog,cog\n"Alba, ""II""",1,10,+20.,fast,90\n'),
        (
            "json",
            '{"ship_name": "Alba, \\"II\\"", "time": 1, "lat": 10, "lon": "20", "sog": "?", "cog": 90}',
        ),
    ],
)
def test_text_formats_null_only_the_unparseable_value(
    spark, tmp_path, source_format, text
):
    reports_df = read_reports(
        spark, write_text_file(tmp_path / "feed", text), source_format
    )
    assert collect_sorted_rows(reports_df) == [report(1, 'Alba, "II"', sog=None)]


@pytest.mark.parametrize("source_format", ["parquet", "orc"])
def test_columnar_formats_accept_floats_or_doubles(spark, tmp_path, source_format):
    df = create_reports_df(spark, report(1))
    df.withColumn("lat", df.lat.cast("float")).write.format(source_format).save(
        str(tmp_path / "feed")
    )
    assert collect_sorted_rows(
        read_reports(spark, str(tmp_path / "feed"), source_format)
    ) == [report(1)]
