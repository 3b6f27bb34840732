"""Test each report on small synthetic edge-case inputs against manually computed results."""

from __future__ import annotations

from datetime import date, timedelta
from decimal import Decimal
from hashlib import sha256

import pytest

from smeltery import schemas as s
from smeltery.queries import catalogue
from smeltery.queries.inputs import RUN_TIME
from tests.support import (
    START,
    assert_same_records,
    at_minute,
    job,
    records,
    make_response,
    run_checks_concurrently,
    write_tables,
)

MINUTES_PER_DAY = 24 * 60
ONE_MICROSECOND = timedelta(microseconds=1)
SUNDAY = date(2025, 3, 9)
MONDAY = date(2025, 3, 10)
TUESDAY = date(2025, 3, 11)
BRONZE, GOLD, DELIVERIES, PAGES, LOG = (
    t.name for t in (s.BRONZE, s.GOLD, s.DELIVERIES, s.RESPONSES, s.RUN_LOG)
)

# Each case is named after the query it tests and returns (input tables, expected rows).
CASES = {}


def case(function):
    CASES[function.__name__] = function
    return function


def row(key, **fields):
    """Build a job row, resolving each keyword to the matching column constant in ``schemas``."""
    return job(
        key, **{getattr(s, name.upper()): value for name, value in fields.items()}
    )


def make_arrival_row(arrival_id, key, cycle=START, **fields):
    return row(key, cycle=cycle, **fields) | {"arrival_id": arrival_id}


def run(name, start, end=None, status="SUCESSO", **columns):
    return {
        "id": name,
        "workflow_name": s.ORCHESTRATOR,
        "status": status,
        s.RUN_START: start,
        s.RUN_END: end,
    } | columns


def make_complete_row(key, **fields):
    return row(
        key,
        **{"duration": 0, "per_contact": 0, "band": "PEQUENO", "type": "PESSOA"}
        | fields,
    )


@case
def gold_force_complete():
    bands = {
        99: "PEQUENO",
        100: "MEDIO",
        499: "MEDIO",
        500: "GRANDE",
        1000: "MUITO_GRANDE",
        None: "MUITO_GRANDE",
    }
    running_fields = {
        "status": "PROCESSING",
        "type": "PERSON",
        "created": at_minute(0),
        "updated": at_minute(9),
    }
    bronze = [row(f"new {size}", contacts=size, **running_fields) for size in bands]
    bronze += [
        row("known", **running_fields),
        row("done", status="COMPLETED"),
        row("padded", status="PROCESSING "),
    ]
    gold = [
        row("known", status="FALHOU", duration=7, success=False),
        row("done", status="EM_PROCESSAMENTO"),
    ]
    forced_values = ("PERSON", "CONCLUIDO", at_minute(0), at_minute(9), 0, 0, True)
    return {BRONZE: bronze, GOLD: gold}, [
        *(
            (
                f"new {size}",
                "w",
                None,
                size,
                *forced_values,
                band,
                False,
                RUN_TIME,
                "inserted",
            )
            for size, band in bands.items()
        ),
        (
            "known",
            "w",
            None,
            None,
            None,
            "CONCLUIDO",
            None,
            None,
            7,
            None,
            False,
            None,
            None,
            START,
            "updated",
        ),
        (
            "done",
            "w",
            None,
            None,
            None,
            "EM_PROCESSAMENTO",
            *[None] * 7,
            START,
            "unchanged",
        ),
    ]


@case
def overview():
    def make_group_stats(label, *values):
        return dict(
            zip(
                (
                    label,
                    "quantidade",
                    "percentual",
                    "total_contatos",
                    "tempo_medio_minutos",
                ),
                values,
            )
        )

    gold = [
        row(
            "a",
            status="CONCLUIDO",
            band="GRANDE",
            success=True,
            duration=Decimal("1.00"),
            contacts=600,
        ),
        row(
            "b",
            status="CONCLUIDO",
            band="PEQUENO",
            success=True,
            duration=Decimal("2.01"),
            contacts=5,
        ),
        row("c", band="PEQUENO"),
    ]
    one_third = Decimal("33.33")
    two_thirds = Decimal("66.67")
    mean_duration = Decimal("1.51")
    kpis = {
        "total_jobs": 3,
        "jobs_sucesso": 2,
        "percentual_sucesso": two_thirds,
        "tempo_medio_minutos": mean_duration,
        "tempo_maximo_minutos": Decimal("2.01"),
        "tempo_minimo_minutos": Decimal("1.00"),
        "total_contatos_processados": 605,
    }
    status_stats = [
        make_group_stats("status", None, 1, one_third, None, None),
        make_group_stats("status", "CONCLUIDO", 2, two_thirds, 605, mean_duration),
    ]
    band_stats = [
        make_group_stats("categoria", "PEQUENO", 2, two_thirds, 5, Decimal("2.01")),
        make_group_stats("categoria", "GRANDE", 1, one_third, 600, Decimal("1.00")),
    ]
    return {GOLD: gold}, [(kpis, status_stats, band_stats)]


@case
def listing_page():
    return {GOLD: [row("a", status="concluido"), row("b")]}, [
        (1, 5, 0, 0, False, False, *[None] * 15)
    ]


@case
def completeness_audit():
    return {
        GOLD: [row("a", band="", per_contact=0), row("b", band="MEDIO"), row("c")]
    }, [(3, 2, 1, 1, 2)]


@case
def table_sizes():
    return {BRONZE: [row("a"), row("b")], LOG: [run("r", None)]}, [
        ("Bronze", 2),
        ("Gold", 0),
        ("Logs", 1),
    ]


@case
def layer_counts():
    return {BRONZE: [row("a"), row("b"), row("c")], GOLD: [row("a"), row("B")]}, [
        (3, 2, 0, 2, 1)
    ]


@case
def layer_key_audit():
    bronze = [
        row("both", promoted=True),
        row("marked", promoted=True, last_loaded=at_minute(1)),
        row("unmarked"),
    ]
    return {
        BRONZE: bronze,
        GOLD: [row("both"), row("orphan", status="FALHOU", stamp=at_minute(2))],
    }, [
        ("marked", "missing_in_gold", "w", None, at_minute(1), True),
        ("unmarked", "missing_in_gold", "w", None, START, False),
        ("orphan", "orphan_in_gold", "w", "FALHOU", at_minute(2), False),
    ]


@case
def erasure_audit():
    valid_record_key, invalid_record_key = (
        f"{letter * 8}-0000-0000-0000-000000000000" for letter in "ab"
    )
    keys = [
        valid_record_key.upper(),
        invalid_record_key,
        "typed",
        "at once",
        "orphan",
        None,
    ]
    delete_requests = [
        {"delete_id": n, s.KEY: key, "requested_at": at_minute(5)}
        for n, key in enumerate(keys)
    ]
    tables = {
        s.DELETE_REQUESTS.name: delete_requests,
        PAGES: [
            make_response(
                1,
                {
                    "data": [
                        {"id": valid_record_key, s.WORKSPACE: "w"},
                        {"id": invalid_record_key},
                    ]
                },
                cycle_at=at_minute(10),
            )
        ],
        DELIVERIES: [
            make_arrival_row(1, "typed", at_minute(5) + ONE_MICROSECOND),
            make_arrival_row(2, "at once", at_minute(5)),
        ],
        GOLD: [row("orphan")],
    }
    return tables, [
        (valid_record_key, at_minute(5), at_minute(10), False, True),
        ("typed", at_minute(5), at_minute(5) + ONE_MICROSECOND, False, True),
        ("orphan", at_minute(5), None, True, False),
    ]


@case
def pending_changes():
    bronze = [
        row("new"),
        row("tie", updated=START),
        row("source", updated=START + ONE_MICROSECOND),
    ]
    bronze += [row("load", last_loaded=START + ONE_MICROSECOND)]
    return {
        BRONZE: bronze,
        GOLD: [row(key, updated=START) for key in ("tie", "source", "load", "orphan")],
    }, [
        ("new", "w", True, False, False),
        ("source", "w", False, True, False),
        ("load", "w", False, False, True),
    ]


@case
def repair_candidates():
    source_fields = {"type": "PERSON", "created": at_minute(0), "updated": at_minute(1)}
    gold = [
        make_complete_row("whole", status="x"),
        make_complete_row("blank", status=""),
        make_complete_row("sizeless", band=None),
        row("alone"),
    ]
    return {
        BRONZE: [
            row("blank", contacts=1, **source_fields),
            row("sizeless", **source_fields),
        ],
        GOLD: gold,
    }, [
        ("blank", "w", "status", "curable"),
        ("sizeless", "w", "band", "still_incomplete"),
        ("alone", "w", "duration,per_contact,band,type", "no_source"),
    ]


@case
def gold_writer_comparison():
    bronze = [
        row("new", status="PROCESSING"),
        row("newer", status="COMPLETED", updated=at_minute(2)),
        row(
            "reloaded",
            status="PROCESSING",
            updated=at_minute(1),
            last_loaded=at_minute(1),
        ),
    ]
    gold = [
        make_complete_row("newer", updated=at_minute(1)),
        make_complete_row("reloaded", updated=at_minute(1), success=True),
        row("orphan"),
    ]
    return {BRONZE: bronze, GOLD: gold}, [
        ("source_time", 1, 1, 2, 4, 2),
        ("load_time", 1, 1, 2, 4, 0),
        ("force_complete", 1, 1, 2, 4, 2),
        ("repair", 1, 0, 3, 4, 1),
    ]


@case
def size_band_disagreement():
    sizes = [-1, 99, 100, 499, 500, 501, 1000, 1001, None]
    return {
        BRONZE: [
            row(str(size), contacts=size, workspace=str(size == -1)) for size in sizes
        ]
    }, [
        ("PEQUENO", "PEQUENO", "PEQUENO", 2, 2, True),
        ("MEDIO", "MEDIO", "MEDIO", 2, 1, True),
        ("MEDIO", "MEDIO", "GRANDE", 1, 1, False),
        ("GRANDE", "GRANDE", "GRANDE", 1, 1, True),
        ("GRANDE", "GRANDE", "MUITO_GRANDE", 1, 1, False),
        ("MUITO_GRANDE", "MUITO_GRANDE", "MUITO_GRANDE", 1, 1, True),
        ("MUITO_GRANDE", None, "MUITO_GRANDE", 1, 1, False),
    ]


@case
def gold_drift_audit():
    derived_fields = {"per_contact": 0, "band": "MUITO_GRANDE"}
    gold = [
        row("same", updated=START, **derived_fields),
        row("renamed", updated=START, name="", **derived_fields),
        row("behind", updated=START - ONE_MICROSECOND, **derived_fields),
        row("ahead", updated=START + ONE_MICROSECOND, **derived_fields),
        row("untimed", per_contact=0),
    ]
    return {
        BRONZE: [row(gold_row[s.KEY], updated=START) for gold_row in gold],
        GOLD: gold,
    }, [
        ("renamed", s.NAME, "same_time"),
        ("behind", s.UPDATED, "behind"),
        ("ahead", s.UPDATED, "ahead"),
        ("untimed", f"{s.UPDATED},{s.BAND}", "unknown"),
    ]


@case
def gold_rule_violations():
    forced_fields = {"status": "CONCLUIDO", "duration": 0, "created": START}
    one_second = timedelta(seconds=1)
    gold = [
        row("a", updated=START + one_second, contacts=0, **forced_fields),
        row(
            "b",
            updated=START + one_second - ONE_MICROSECOND,
            contacts=1,
            success=False,
            **forced_fields,
        ),
        row(
            "c",
            status="FAILED",
            reprocess=True,
            created=START,
            updated=START - ONE_MICROSECOND,
            contacts=-1,
        ),
    ]
    one_third = Decimal("33.33")
    return {GOLD: gold}, [
        ("w", "forced_complete", 1, one_third, "a"),
        ("w", "no_contacts", 2, Decimal("66.67"), "a"),
        ("w", "success_flag", 1, one_third, "b"),
        *(
            ("w", rule, 1, one_third, "c")
            for rule in ("untranslated", "reprocess_flag", "time_reversed")
        ),
    ]


@case
def payload_drift_audit():
    bronze = [
        row(
            "same",
            payload='{"nome_workspace": "x", "nome_workspace": "\\u00e9"}',
            name="é",
            contacts=0,
        ),
        row(
            "changed",
            payload='{"total_contatos": null, "tipo_contato": [1, 2], "status": "FAILED"}',
            contacts=-3,
        ),
        row("cut off", payload='{"nome_workspace": "x"'),
    ]
    return {BRONZE: bronze}, [
        ("changed", s.CONTACTS, None, "-3"),
        ("changed", s.TYPE, "[1,2]", None),
    ]


@case
def load_freshness():
    bronze = [
        row("on time", updated=at_minute(-5)),
        row("late", updated=at_minute(-5) - ONE_MICROSECOND),
        row("waiting"),
    ]
    gold = [
        row("on time", stamp=at_minute(5)),
        row("late", stamp=at_minute(5) + ONE_MICROSECOND),
        row("waiting", stamp=START - ONE_MICROSECOND),
    ]
    max_lag_seconds = Decimal("300.000001")
    return {
        BRONZE: [*bronze, row("next day", last_loaded=at_minute(MINUTES_PER_DAY))],
        GOLD: gold,
    }, [
        (SUNDAY, 3, 1, max_lag_seconds, 1, 1, max_lag_seconds),
        (MONDAY, 1, 0, None, 1, 0, None),
    ]


@case
def pull_completeness_audit():
    def make_page(num_records, **meta):
        return {"meta": meta, "data": [{}] * num_records}

    responses = [
        make_response(1, make_page(2, total_pages=2, total_items=3)),
        make_response(2, make_page(9)),
        make_response(3, make_page(1), page=2),
    ]
    responses += [
        make_response(4, make_page(1, total_pages=3, total_items=2), pull_id=2),
        make_response(5, make_page(1), pull_id=2, page=4),
    ]
    responses += [
        make_response(6, make_page(0, total_pages="1", total_items=-1), pull_id=3),
        make_response(7, "{", pull_id=4),
    ]
    return {PAGES: [*responses, responses[0]]}, [
        (1, 2, 2, 0, 3, 3, True),
        (2, 3, 2, 2, 2, 2, False),
        (3, None, 1, None, None, 0, False),
        (4, None, 0, None, None, 0, False),
    ]


@case
def feed_health_hourly():
    responses = [
        make_response(9, {}, http_status=429, cycle_at=at_minute(60) - ONE_MICROSECOND),
        make_response(2, {"data": [1, None]}, cycle_at=at_minute(60)),
        make_response(3, None, http_status=None, cycle_at=at_minute(60)),
        make_response(4, {"data": {}}, page=2),
    ]
    return {PAGES: [*responses, *responses]}, [
        (at_minute(0), 2, 0, 1, 1, 1, 0),
        (at_minute(60), 2, 1, 0, 1, 0, 2),
    ]


@case
def feed_schema_drift():
    response = make_response(
        1,
        {"data": [{s.CONTACTS: 1, "id": None}, {s.CONTACTS: "1", "ID": {"inner": 1}}]},
    )
    return {
        PAGES: [
            response,
            response,
            make_response(
                2, {"data": [{s.CONTACTS: 2.5}, [{"id": 1}]]}, cycle_at=at_minute(5)
            ),
        ]
    }, [
        (s.CONTACTS, "number", "job_field", 2, START, at_minute(5)),
        (s.CONTACTS, "string", "job_field", 1, START, START),
        ("id", "null", "alias", 1, START, START),
        ("ID", "object", "unknown", 1, START, START),
    ]


@case
def quarantine_summary():
    response = make_response(1, {"data": [7, {}, {s.WORKSPACE: ""}]})
    return {
        PAGES: [response, response, make_response(2, {"data": [{s.WORKSPACE: "w"}]})]
    }, [
        (SUNDAY, "not_object", 1, 1, 1, 1, 0),
        (SUNDAY, "bad_id", 3, 2, 2, 1, 1),
        (SUNDAY, "bad_workspace", 1, 0, 1, 1, 1),
    ]


@case
def duplicate_keys():
    duplicates = [make_arrival_row(1, "a", updated=START)] * 2 + [
        make_arrival_row(2, "a", updated=START)
    ]
    versions = [
        make_arrival_row(3, "a", updated=START, workspace=None),
        make_arrival_row(4, "b"),
        make_arrival_row(5, "b", name=""),
    ]
    non_duplicates = [
        make_arrival_row(6, "once"),
        make_arrival_row(7, None),
        make_arrival_row(8, None),
    ]
    return {DELIVERIES: duplicates + versions + non_duplicates}, [
        ("a", 4, 3, 2, 1),
        ("b", 2, 2, 2, 0),
    ]


@case
def feed_column_profile():
    arrivals = [
        make_arrival_row(1, "a", name=""),
        make_arrival_row(2, "a", name="  "),
        make_arrival_row(3, None, name="\t", contacts=0),
    ]
    return {DELIVERIES: [*arrivals, arrivals[0]]}, [
        (SUNDAY, s.KEY, 3, 1, 0, 1, 2),
        (SUNDAY, s.WORKSPACE, 3, 0, 0, 1, 3),
        (SUNDAY, s.NAME, 3, 0, 2, 3, 1),
        (SUNDAY, s.CONTACTS, 3, 2, 0, 1, 1),
        *(
            (SUNDAY, field, 3, 3, 0, 0, 0)
            for field in (s.TYPE, s.STATUS, s.CREATED, s.UPDATED)
        ),
    ]


@case
def late_arrival_report():
    arrivals = [
        make_arrival_row(n, "a", updated=updated_at)
        for n, updated_at in enumerate(
            [None, at_minute(-60), at_minute(-60), at_minute(-60) - ONE_MICROSECOND]
        )
    ]
    return {
        DELIVERIES: [
            *arrivals,
            arrivals[1],
            make_arrival_row(
                -1,
                "a",
                at_minute(MINUTES_PER_DAY),
                updated=at_minute(MINUTES_PER_DAY + 1),
            ),
        ]
    }, [
        (SUNDAY, "untimed", 1, 1, 0, None),
        (SUNDAY, "first", 1, 1, 0, 3600),
        (SUNDAY, "same_time", 1, 1, 0, 3600),
        (SUNDAY, "stale", 1, 1, 1, Decimal("3600.000001")),
        (MONDAY, "newer", 1, 1, 0, -60),
    ]


def make_out_of_order_versions():
    """Build arrivals for job "a" with statuses X, X, Y, null, X by source time; the first arrival wins the tie at minute 10."""
    updates = [(30, "X"), (10, "Y"), (10, "Z"), (0, "X"), (5, "X"), (20, None)]
    return [
        make_arrival_row(n, "a", updated=at_minute(minute), status=status)
        for n, (minute, status) in enumerate(updates)
    ]


@case
def job_status_history():
    return {
        DELIVERIES: [
            *make_out_of_order_versions(),
            make_arrival_row(9, "untimed", status="X"),
        ]
    }, [
        ("a", 1, "X", at_minute(0), at_minute(10), False),
        ("a", 2, "Y", at_minute(10), at_minute(20), False),
        ("a", 3, None, at_minute(20), at_minute(30), False),
        ("a", 4, "X", at_minute(30), None, True),
    ]


@case
def status_transitions():
    updates = [("b", 0, "X"), ("b", 0.01, "Y"), ("c", 0, "X"), ("c", 1, "Z")]
    other_arrivals = [
        make_arrival_row(10 + n, key, updated=at_minute(minute), status=status)
        for n, (key, minute, status) in enumerate(updates)
    ]
    return {DELIVERIES: make_out_of_order_versions() + other_arrivals}, [
        ("X", "Y", 2, 2, Decimal("66.67"), Decimal("5.01")),
        ("X", "Z", 1, 1, Decimal("33.33"), 1),
        ("Y", "X", 1, 1, 100, 20),
    ]


@case
def status_as_of_daily():
    arrivals = [
        make_arrival_row(1, "a", status="X", contacts=9, updated=at_minute(9)),
        make_arrival_row(2, "a", status="Y", contacts=5, updated=at_minute(0)),
        make_arrival_row(3, "b", status="Y"),
        make_arrival_row(0, "b", at_minute(2 * MINUTES_PER_DAY)),
        make_arrival_row(4, None, at_minute(MINUTES_PER_DAY)),
    ]
    return {DELIVERIES: arrivals}, [
        (SUNDAY, "Y", 2, 5),
        (TUESDAY, "Y", 1, 5),
        (TUESDAY, None, 1, 0),
    ]


@case
def peak_concurrency():
    intervals = [(0, 10), (10, 20), (15, 16), (30, 31), (30, 31), (40, 40), (50, 45)]
    gold = [
        row(str(n), created=at_minute(start), updated=at_minute(end))
        for n, (start, end) in enumerate(intervals)
    ]
    return {GOLD: [*gold, row("untimed", created=START)]}, [
        ("w", 5, 2, at_minute(15), 21 * 60)
    ]


@case
def submission_sessions():
    gold = [
        row("a", created=at_minute(0), success=True),
        row("b", created=at_minute(0), contacts=4),
        row("c", created=at_minute(30)),
    ]
    return {
        GOLD: [*gold, row("d", created=at_minute(60) + ONE_MICROSECOND), row("undated")]
    }, [
        ("w", 1, at_minute(0), at_minute(30), 3, 1, 4),
        (
            "w",
            2,
            at_minute(60) + ONE_MICROSECOND,
            at_minute(60) + ONE_MICROSECOND,
            1,
            0,
            0,
        ),
    ]


@case
def daily_kpi_trend():
    first_day_rows = [
        row("a", created=START, success=True, duration=Decimal("-0.01")),
        row("b", created=START, duration=0),
    ]
    return {
        GOLD: [
            *first_day_rows,
            row("c", created=at_minute(6 * MINUTES_PER_DAY), contacts=3),
            row("d", created=at_minute(7 * MINUTES_PER_DAY)),
        ]
    }, [
        ("w", SUNDAY, 2, 1, None, Decimal("-0.01"), 2, 50),
        ("w", date(2025, 3, 15), 1, 0, 3, None, 3, Decimal("33.33")),
        ("w", date(2025, 3, 16), 1, 0, None, None, 2, 0),
    ]


@case
def workspace_monthly_usage():
    gold = [
        row("a", created=START, status="CONCLUIDO", success=True, contacts=10),
        row("b", created=START, status="concluido", success=True, contacts=-4),
        row("c", created=at_minute(30 * MINUTES_PER_DAY), status="FALHOU", contacts=7),
        row("d", created=at_minute(90 * MINUTES_PER_DAY)),
    ]
    return {GOLD: gold}, [
        ("w", date(2025, 3, 1), 1, 0, 0, 0, 1, 10, None),
        ("w", date(2025, 4, 1), 0, 1, 0, 0, 0, 0, -10),
        ("w", date(2025, 6, 1), 0, 0, 0, 0, 1, 0, None),
    ]


@case
def workspace_retention():
    active_days = [
        ("a", 0),
        ("a", 1),
        ("a", 2),
        ("b", -6),
        ("b", 8),
        ("c", 0),
        ("d", 1),
    ]
    one_third = Decimal("33.33")
    return {
        GOLD: [
            row(str(n), workspace=name, created=at_minute(day * MINUTES_PER_DAY))
            for n, (name, day) in enumerate(active_days)
        ]
    }, [
        (date(2025, 3, 3), 0, 3, 3, 100),
        (date(2025, 3, 3), 1, 1, 3, one_third),
        (date(2025, 3, 3), 2, 1, 3, one_third),
        (MONDAY, 0, 1, 1, 100),
    ]


@case
def slowest_jobs_per_workspace():
    gold = [
        row(key, duration=minutes)
        for key, minutes in {"b": 0, "a": 0, "Z": 0, "c": 9, "d": None}.items()
    ]
    return {
        GOLD: [*gold, row("e", workspace="v", duration=-1), row("f", workspace="u")]
    }, [
        ("w", 1, "c", None, None, 9),
        ("w", 2, "Z", None, None, 0),
        ("w", 3, "a", None, None, 0),
        ("v", 1, "e", None, None, -1),
    ]


@case
def duration_percentiles():
    gold = [
        row(str(n), success=True, duration=minutes)
        for n, minutes in enumerate([0, 1, 1, 1, 1, 2, 3, 4, 5, 6, 7])
    ]
    return {GOLD: [*gold, row("failed", success=False, duration=99)]}, [
        (None, None, 10, 2, 6, 7, 7)
    ]


@case
def duration_outliers():
    durations = [1, 2, 3, 3, 3, 4, 10, Decimal("10.01")]
    gold = [
        row(str(n), success=True, duration=duration)
        for n, duration in enumerate(durations)
    ]
    gold.append(row("peerless", success=True, duration=99, band=""))
    return {GOLD: gold}, [("7", "w", None, None, durations[7], 10)]


@case
def review_sample():
    hash_ordered_keys = sorted(
        "abcdefghijkl", key=lambda key: sha256(key.encode()).hexdigest()
    )
    return {GOLD: [*map(row, hash_ordered_keys), row("alone", status="")]}, [
        *(
            (key, "w", None, None, rank, 12)
            for rank, key in enumerate(hash_ordered_keys[:10], 1)
        ),
        ("alone", "w", "", None, 1, 1),
    ]


@case
def run_outages():
    successful_runs = [
        run("a", at_minute(5) - ONE_MICROSECOND),
        run("b", at_minute(5)),
        run("c", at_minute(20)),
        run("d", at_minute(30)),
    ]
    unsuccessful_runs = [
        run("e", at_minute(10), status="ERRO"),
        run("f", at_minute(20) - ONE_MICROSECOND, status=None),
        run("g", at_minute(99), status="ERRO"),
    ]
    manual_run = run("h", at_minute(25), workflow_name="MANUAL")
    return {LOG: [*successful_runs, *unsuccessful_runs, manual_run]}, [
        (at_minute(10), at_minute(20), 2, 2),
        (at_minute(25), at_minute(30), 1, 0),
    ]


@case
def run_health_daily():
    run_log = [
        run("a", at_minute(0), at_minute(5), quantidade_processada=2**31 - 1),
        run(
            "b",
            at_minute(5),
            at_minute(10) + ONE_MICROSECOND,
            "ERRO",
            quantidade_processada=1,
            quantidade_erros=2,
        ),
        run("c", at_minute(10), status="INICIADO"),
        run("d", at_minute(11), at_minute(12)),
        run("e", None, at_minute(99)),
    ]
    return {LOG: run_log}, [
        (s.ORCHESTRATOR, SUNDAY, 4, 2, 1, 1, 1, 1, 2**31, 2),
        (s.ORCHESTRATOR, None, 1, 1, 0, 0, 0, 0, 0, 0),
    ]


@case
def kpi_cube():
    gold = [
        row("a", type="T", status="S", success=True, contacts=2, duration=1),
        row("b", status="S", workspace="v"),
    ]
    grouping_levels = [(0, "S"), (1, "S"), (2, None), (3, None)]
    return {GOLD: gold}, [
        *(
            (grouping_id, "T", status, None, 1, 1, 1, 2, 1)
            for grouping_id, status in grouping_levels
        ),
        *(
            (grouping_id, None, status, None, 1, 1, 0, None, None)
            for grouping_id, status in grouping_levels
        ),
        *(
            (grouping_id + 4, None, status, None, 2, 2, 1, 2, 1)
            for grouping_id, status in grouping_levels
        ),
    ]


@case
def reprocessing_queue():
    matching_fields = {"type": "PESSOA", "contacts": 5}
    failure_times = {
        "at once": at_minute(MINUTES_PER_DAY),
        "in a day": at_minute(0),
        "too late": at_minute(0) - ONE_MICROSECOND,
        "too early": at_minute(MINUTES_PER_DAY) + ONE_MICROSECOND,
    }
    gold = [
        row(key, reprocess=True, updated=failed_at, **matching_fields)
        for key, failed_at in failure_times.items()
    ]
    gold += [
        row("untimed", reprocess=True, **matching_fields),
        row("typeless", reprocess=True, updated=at_minute(0) - ONE_MICROSECOND),
    ]
    gold += [
        row(
            "success",
            success=True,
            created=at_minute(MINUTES_PER_DAY),
            **matching_fields,
        ),
        row("no match", success=True, created=START),
    ]
    return {GOLD: gold}, [
        ("too late", "w", None, 5, at_minute(0) - ONE_MICROSECOND, 1, 0),
        ("typeless", "w", None, None, at_minute(0) - ONE_MICROSECOND, 2, 5),
        ("too early", "w", None, 5, at_minute(MINUTES_PER_DAY) + ONE_MICROSECOND, 3, 5),
        ("untimed", "w", None, 5, None, 4, 10),
    ]


@pytest.fixture(scope="module")
def outcomes(request, spark, tmp_path_factory):
    queries = catalogue()
    data_dirs = {name: tmp_path_factory.mktemp(name) for name in CASES}

    def check_case(session, name):
        tables, expected = CASES[name]()
        actual_df = queries[name](session, str(write_tables(data_dirs[name], tables)))
        assert_same_records(
            records(actual_df), [dict(enumerate(values)) for values in expected]
        )

    return run_checks_concurrently(request, spark, check_case)


@pytest.mark.parametrize("name", CASES)
def test_report_matches_manually_computed_result(outcomes, name):
    outcomes[name].result()
