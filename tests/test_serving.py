"""Test the nested overview, paginated listing, SQL views and CSV export."""

from __future__ import annotations

import csv
from pathlib import Path

import pytest

from smeltery import schemas as s
from smeltery.plans import serve
from smeltery.queries.inputs import read
from smeltery.reports import kpis, listing
from smeltery.reports.views import register_views
from tests.support import at_minute, by_key, seed_table, make_df, job, records


@pytest.fixture
def gold(spark, awkward_dir):
    return read(spark, str(awkward_dir), s.GOLD)


def values(rows):
    return [list(row.values()) for row in rows]


def test_overview_nests_kpi_status_and_size_aggregates(gold):
    (overview,) = records(kpis.overview(gold))
    assert [overview["kpis"]] == records(kpis.kpi_summary(gold))
    assert values(overview["distribuicao_status"]) == values(
        records(kpis.stats_by_status(gold).orderBy(s.STATUS))
    )
    assert values(overview["distribuicao_categoria"]) == values(
        records(kpis.stats_by_size(gold).drop("list_position"))
    )


def test_overview_returns_zeros_for_empty_gold_table(spark):
    (overview,) = records(kpis.overview(make_df(spark, s.GOLD, [])))
    assert list(overview["kpis"].values()) == [0] * 7
    assert overview["distribuicao_status"] == overview["distribuicao_categoria"] == []


@pytest.mark.parametrize("is_deep", [False, True])
def test_listing_page_returns_sorted_jobs_and_pagination_metadata(
    gold, awkward, monkeypatch, is_deep
):
    if is_deep:
        monkeypatch.setattr(listing, "MAX_TOP_ROWS", 1)
    matches = [
        row
        for row in awkward[s.GOLD.name]
        if row[s.WORKSPACE] == "hot" and row[s.STAMP] >= at_minute(90)
    ]
    matches.sort(key=lambda row: (at_minute(0) - row[s.STAMP], row[s.KEY]))
    (page,) = records(
        listing.listing_page(
            gold,
            page=2,
            limit=7,
            workspace="hot",
            status="",
            since=at_minute(90).isoformat(),
        )
    )
    assert page["data"] == matches[7:14]
    assert list(page["meta"].values()) == [
        2,
        7,
        len(matches),
        -(-len(matches) // 7),
        True,
        True,
    ]


@pytest.mark.parametrize(
    "parameters", [{"page": -1}, {"limit": -5}, {"until": "tomorrow"}]
)
def test_listing_page_rejects_invalid_parameters(gold, parameters):
    with pytest.raises(ValueError):
        listing.listing_page(gold, **parameters)


def test_ranking_view_is_sorted_by_rank(spark, gold):
    register_views(make_df(spark, s.BRONZE, []), gold)
    expected_df = kpis.top_workspaces(kpis.workspace_measures(gold), 5).drop("rank_no")
    assert records(spark.sql("SELECT * FROM vw_ranking_workspaces LIMIT 5")) == records(
        expected_df
    )


@pytest.mark.parametrize("measure", kpis.RANKING_MEASURES)
def test_workspaces_can_be_ranked_by_any_measure(gold, measure):
    measures_df = kpis.workspace_measures(gold)
    non_null_values = [
        row[measure] for row in records(measures_df) if row[measure] is not None
    ]
    assert [
        row[measure] for row in records(kpis.top_workspaces(measures_df, 5, measure))
    ] == sorted(non_null_values)[::-1][:5]


def test_export_overwrites_previous_output_and_preserves_special_characters(warehouse):
    seed_table(warehouse, s.GOLD, [job("from the first export")])
    serve.export_listing(warehouse)

    characters = [
        "",
        " ",
        '"',
        ",",
        "\\",
        "\n",
        "\r",
        "\t",
        "#",
        "\0",
        "\ufeff",
        "\u2028",
        "é",
    ]
    names = [
        None,
        "null",
        "\\N",
        *(a + b + c for a in characters for b in characters for c in characters),
    ]
    seed_table(
        warehouse,
        s.GOLD,
        [job(str(i), nome_workspace=name) for i, name in enumerate(names)],
    )
    export_dir = serve.export_listing(warehouse)
    assert by_key(serve.read_export(warehouse), s.NAME) == {
        str(i): name for i, name in enumerate(names)
    }

    positions = []
    for csv_path in sorted(Path(export_dir).glob("*.csv")):
        with csv_path.open(encoding="utf-8", newline="") as csv_file:
            positions += [int(row["list_position"]) for row in csv.DictReader(csv_file)]
    assert positions == list(range(1, len(names) + 1))
