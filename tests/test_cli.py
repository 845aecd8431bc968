import pytest

from lauter.cli import common, main
from lauter.plans import deliveries, ingest
from lauter.queries.audits import extract_completeness
from lauter.queries.reports import GROUPED_COUNT_SQL
from lauter.queries.streams import DAILY_COUNTS_SQL
from lauter.sources.web import HttpClient
from tests import awkward_tables
from tests.support import MON, TUE, assert_matches_sql, write_raw_file, rows, values


@pytest.fixture
def lauter(lake):
    return lambda command, *options: main([command, lake.root, *map(str, options)])


def test_run_command_executes_all_stages(lake, lauter, awkward_dir, capsys):
    day = awkward_tables.DAYS[2]
    for _ in range(2):
        assert lauter("run", "--date", day, "--recorded", awkward_dir) == 0
    assert lake.gold().labels() == {str(day)} and lake.gold().head.version == 0
    assert "count_id" in capsys.readouterr().out


def test_stages_run_individually_on_custom_dataset(lake, lauter):
    write_raw_file(
        lake, MON, "a.json", [{"sku": 1, "shop": "A"}, {"sku": 2, "shop": "A"}]
    )
    dataset_args = (
        "--name stock --partition-by shop --group-by shop --counted sku".split()
    )
    assert lauter("bronze", "--date", MON, *dataset_args) == 0
    for command in ("silver", "gold", "status", "reconcile"):
        assert lauter(command, *dataset_args) == 0
    assert rows(lake.table("gold", "stock").latest()) == [("A", 2)]


@pytest.mark.parametrize(
    "load", [["watch"], ["bronze", "--date", MON, "--schema", "declared"]]
)
def test_custom_dataset_supports_declared_schema(lake, lauter, load):
    write_raw_file(
        lake, MON, "a.json", [{"sku": 1, "shop": "A"}, {"sku": "none", "shop": "A"}]
    )
    dataset_args = (
        "--name stock --partition-by shop --group-by shop --counted sku".split()
    )
    assert lauter(*load, *dataset_args, "--declared", "sku:bigint") == 0
    for command in ("silver", "gold", "reconcile"):
        assert lauter(command, *dataset_args) == 0
    assert rows(lake.table("silver", "stock").latest(), "sku", "shop") == [
        (None, "A"),
        (1, "A"),
    ]
    with pytest.raises(ValueError, match="money"):
        lauter(*load, "--declared", "price:money")


def test_incomplete_work_returns_nonzero_exit_code(lake, lauter, awkward_dir):
    assert (
        lauter("ingest", "--date", awkward_tables.DAYS[4], "--recorded", awkward_dir)
        == 1
    )
    assert lauter("bronze", "--date", MON) == lauter("reload", "--date", MON) == 1
    assert lauter("history", "silver") == 1
    write_raw_file(lake, MON, "a.json", [{"id": "a"}])
    write_raw_file(lake, TUE, "a.json", [{"id": 1}])
    assert lauter("backfill", "--schema", "inferred") == 1
    assert lake.gold().labels() == {str(MON)}


@pytest.fixture
def run_while(lauter, monkeypatch):
    """Run all stages against two mock sources, with a given HTTP status for the second's pages."""

    def run(source_b_status):
        def get(url, timeout):
            if url.endswith("/meta"):
                return 200, '{"total": 1, "per_page": 1}'
            return (
                (source_b_status, '[{"id": "b"}]')
                if "b.example" in url
                else (200, '[{"id": "a"}]')
            )

        monkeypatch.setattr(ingest, "HttpClient", lambda: HttpClient(get=get))
        source_args = [
            "--source",
            "1=https://a.example",
            "--source",
            "2=https://b.example",
        ]
        return lauter("run", "--date", MON, *source_args)

    return run


def test_failed_source_blocks_date_until_rerun_succeeds(lake, run_while):
    assert run_while(500) == 1
    assert lake.bronze.head is None
    assert run_while(200) == 0
    assert values(lake.bronze.latest(), "id") == ["a", "b"]


@pytest.fixture
def two_extracts(lake, lauter):
    def make_brewery(brewery_id, brewery_type, country):
        location = {"country": country, "longitude": "4.5", "latitude": 50}
        return {
            "id": brewery_id,
            "name": f"{brewery_id} {brewery_type}",
            "brewery_type": brewery_type,
            **location,
        }

    write_raw_file(
        lake,
        MON,
        "a.json",
        [make_brewery("a", "micro", "velmora"), make_brewery("b", "micro", "")],
    )
    write_raw_file(
        lake,
        TUE,
        "a.json",
        [make_brewery("a", "closed", "velmora"), make_brewery("c", "micro", "7")],
    )
    assert lauter("backfill") == 0


@pytest.fixture
def aliases(awkward_dir):
    return ["--aliases", f"{awkward_dir}/country_aliases.parquet"]


def test_downstream_tables_are_derived_from_bronze(
    lake, lauter, two_extracts, aliases, capsys
):
    def read_rows(table, *columns):
        return rows(lake.table(*table.split("/")).latest(), *columns)

    assert lauter("curate", "--date", TUE, *aliases) == 0
    assert read_rows("silver/curated", "country", "longitude") == [("Velmora", 4.5)] * 2
    assert lauter("validate") == 0
    assert read_rows("quarantine/invalid", "id", "reasons") == [("b", "no_country")]
    assert lauter("upsert") == lauter("current") == 0
    current = deliveries.current_rows(deliveries.current_table(lake))
    assert rows(current, "id", "last_seen") == [("a", TUE), ("b", MON), ("c", TUE)]
    assert lauter("periods") == 0
    assert read_rows("silver/history", "valid_to") == [(None,), (None,), (TUE,), (TUE,)]
    assert lauter("changes", "--date", TUE) == 0
    assert read_rows("silver/changes", "change") == [
        ("delete",),
        ("insert",),
        ("update",),
    ]
    assert lauter("sketch") == lauter("distinct", "--since", MON, "--until", TUE) == 0
    assert "|velmora|1 " in capsys.readouterr().out


def test_model_commands_persist_predictions(
    lake, lauter, two_extracts, aliases, awkward_dir
):
    assert lauter("suggest-types") == lauter("suggest-countries", *aliases) == 0
    assert rows(lake.table("gold", "suggested_types").latest(), "id") == [("c",)]
    countries = lake.table("gold", "suggested_countries").latest()
    assert rows(countries, "id", "predicted_country") == [
        ("b", "Velmora"),
        ("c", "Velmora"),
    ]
    input_args = [
        f"--listings={awkward_dir}/listings.parquet",
        "--learn-before=2024-03-02",
    ]
    assert (
        lauter(
            "score-pairs",
            f"--pairs={awkward_dir}/duplicate_reviews.parquet",
            *input_args,
        )
        == 0
    )
    assert not lake.table("gold", "pair_scores").is_empty()


def test_silver_is_corrected_and_published(spark, lauter, two_extracts, aliases):
    assert lauter("respell", "bronze", *aliases) == 1
    assert lauter("respell", "silver", *aliases) == lauter("drop-closed", "silver") == 0
    assert lauter("publish", "silver", "--as", "open_breweries") == 0
    assert rows(spark.table("open_breweries"), "id", "country") == [
        ("b", None),
        ("c", "Velmora"),
    ]


def test_batch_and_streaming_listing_counts_match_sql(lake, lauter, awkward_dir):
    assert lauter("restate", "--listings", f"{awkward_dir}/listings.parquet") == 0
    assert lauter("stream", "extract-counts", "--inputs", awkward_dir) == 0
    for name in ("restated", "extract_counts"):
        assert_matches_sql(
            lake.table("gold", name).latest(), awkward_dir, DAILY_COUNTS_SQL
        )


def test_builtin_queries_run_on_exported_lake(lauter, two_extracts, tmp_path, capsys):
    assert lauter("export", "--to", tmp_path) == 0
    assert main(["query", "type_transitions", str(tmp_path)]) == 0
    assert "micro| closed|" in capsys.readouterr().out


def test_export_includes_fetch_logs_for_audits(spark, lauter, run_while, tmp_path):
    assert run_while(200) == lauter("export", "--date", MON, "--to", tmp_path) == 0
    assert (
        rows(extract_completeness(spark, tmp_path), "n_records", "shortfall")
        == [(1, 0)] * 2
    )


def test_drift_reports_schema_changes(lake, lauter, capsys):
    write_raw_file(lake, MON, "a.json", [{"steady": "a", "taps": 1, "note": None}])
    write_raw_file(lake, TUE, "a.json", [{"steady": "a", "taps": "1", "tags": []}])
    assert lauter("drift", "--date", TUE) == 0
    cells = [
        line.replace(" ", "").split("|")
        for line in capsys.readouterr().out.splitlines()
    ]
    changes = {row[2]: row[-2] for row in cells if str(TUE) in row}
    assert changes == {"note": "removed", "tags": "added", "taps": "retyped"}


def test_long_report_logs_truncation_and_can_be_written_in_full(
    spark, lake, lauter, tmp_path, caplog, monkeypatch
):
    monkeypatch.setattr(common, "SHOWN_LINES", 5)
    for n_rows in (0, 30):
        lake.bronze.write(spark.range(n_rows), "append")
    assert lauter("diff", "bronze", "--version", 0) == 0
    assert "Only the first 5 lines" in caplog.text
    assert lauter("diff", "bronze", "--version", 0, "--output", tmp_path / "diff") == 0
    assert spark.read.parquet(str(tmp_path / "diff")).count() == 30


def test_builtin_queries_are_listed_and_run_by_name(
    spark, awkward_dir, tmp_path, capsys
):
    assert main(["queries"]) == 0
    assert "grouped_count" in capsys.readouterr().out
    output = str(tmp_path / "counts")
    assert main(["query", "grouped_count", awkward_dir, "--output", output]) == 0
    assert_matches_sql(spark.read.parquet(output), awkward_dir, GROUPED_COUNT_SQL)
    assert main(["query", "no_such_thing", awkward_dir]) == 1
