import pytest

from tallyhouse.cli import build_parser, main
from tallyhouse.sources.profiles import Profile, save_profile
from tests.comparing import assert_matches_sql


@pytest.fixture
def run(spark, capsys):
    """Return a helper that runs a CLI command and parses the printed rows, skipping the header."""

    def run_command(*args):
        main([str(arg) for arg in args])
        lines = [
            line
            for line in capsys.readouterr().out.splitlines()
            if line.startswith("|")
        ]
        return [[cell.strip() for cell in line.split("|")[1:-1]] for line in lines[1:]]

    return run_command


def test_statistics_of_generated_values(run):
    ((count, *_),) = run("statistics", "--generate", 1000, "--parallelism", 3)
    assert count == "1000"


def test_feed_commands_end_to_end(run, tmp_path):
    (tmp_path / "games.csv").write_text(
        "casino,rtp,volatility,game_category,max_win\nRuby,98,Low,slots,5\nRuby,90,Low,slots,5\n"
    )
    csv_args = ("--csv", tmp_path / "games.csv")
    topic_args = ("--topic", tmp_path / "topic")
    sink_args = ("--sink-folder", tmp_path / "sink")
    checkpoint_args = ("--checkpoint", tmp_path / "state")
    assert run("feed", *csv_args, *topic_args, *sink_args, *checkpoint_args) == [
        ["slots", "low", "1", "98.0", "5.0"]
    ]
    assert run("feed", *csv_args, *topic_args, *sink_args, *checkpoint_args) == [
        ["slots", "low", "1", "98.0", "5.0"]
    ]
    run("publish", *csv_args, *topic_args)
    latest_rows = run(
        "ingest",
        *topic_args,
        *sink_args,
        *checkpoint_args,
        "--metrics",
        tmp_path / "metrics",
    )
    assert [row[0] for row in latest_rows] == ["1", "0"]
    assert run("compact", *sink_args) == [["slots", "2", "1"]]
    assert run("tiers", *sink_args) == [["low", "2", "2"]]
    assert run("latest", *sink_args, "--rows", 1) == latest_rows[:1]
    assert (
        run(
            "feed", *csv_args, *topic_args, *sink_args, *checkpoint_args, "--republish"
        )[0][2]
        == "3"
    )


def test_warehouse_commands_end_to_end(run, tmp_path, caplog):
    records = {
        "accounts.csv": "Acme,retail,,,,,",
        "products.csv": "Gear,G,10",
        "sales_teams.csv": "Ada,Max,East",
        "deals_1.csv": "1,Ada,Gear,Acme,Won,,,9.5",
        "deals_2.csv": "2,Ada,Gear,Acme,Won,soon,,1",
    }
    (tmp_path / "import").mkdir()
    for name, record in records.items():
        (tmp_path / "import" / name).write_text(f"header\n{record}\n")
    assert [row[4] for row in run("check-csv", "--csv", tmp_path / "import")] == [
        "bad_value"
    ]
    assert run("crm", "--csv", tmp_path / "import", "--location", tmp_path) == [
        ["funnel", "Won", "", "1", "9.50"],
        ["office_series", "East", "G", "1", "NULL"],
        ["top_groups", "Acme", "", "1", "9.50"],
    ]
    assert "1 refused for bad records" in caplog.text and "deals_2.csv" in caplog.text
    export_args = (
        "--csv",
        tmp_path / "import" / "deals_1.csv",
        "--location",
        tmp_path / "warehouse",
    )
    assert run("export-report", *export_args)[0][1:] == [
        "Won",
        "1",
        "1",
        "9.50",
        "4",
        "NULL",
    ]


def test_load_rekey_and_query_warehouse(spark, run, awkward_dir, folder, capsys):
    save_profile(spark, "exports", Profile(awkward_dir))
    location_args = ("--location", folder)
    run("load-warehouse", "--profile", "exports", *location_args, "--segments", 2)
    rekey_report = run(
        "rekey", *location_args, "--key", "sales_teams", "regional_office"
    )
    assert sum(int(row[3]) for row in rekey_report) == 4
    assert run("inspect", *location_args)[-1][:3] == [
        "sales_teams",
        "1",
        "regional_office",
    ]
    assert len(run("columns", *location_args)) >= 21
    assert run("sql", *location_args, "SELECT count(*) FROM sales_teams") == [["4"]]
    main(["sql", *location_args, "explain SELECT * FROM deals"])
    assert capsys.readouterr().out.startswith("== Physical Plan ==\n")
    run("--save", f"{folder}/reports", "report", *location_args)
    assert_matches_sql(
        spark.read.parquet(f"{folder}/reports"), awkward_dir, "all_reports"
    )


def test_runs_job_by_name(spark, run, awkward_dir, folder):
    run("--save", f"{folder}/result", "run", "sales_funnel", "--data", awkward_dir)
    assert_matches_sql(
        spark.read.parquet(f"{folder}/result"), awkward_dir, "sales_funnel"
    )
    with pytest.raises(SystemExit, match="takes no --output"):
        run("run", "sales_funnel", "--data", awkward_dir, "--output", folder)


@pytest.mark.parametrize("absent", ["--topic", "--sink-folder", "--checkpoint"])
def test_ingest_requires_topic_sink_and_checkpoint(absent):
    options = ("--topic", "--sink-folder", "--checkpoint")
    provided_args = [[option, "x"] for option in options if option != absent]
    with pytest.raises(SystemExit):
        build_parser().parse_args(["ingest", *provided_args[0], *provided_args[1]])
