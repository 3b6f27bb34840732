"""Generators for small random tables with far more edge cases than real data.

All data is synthetic, including the deliberately corrupted response bodies. Values come from small pools,
so ties, nulls and boundary values are common. The data is skewed: one job, one workspace and one timestamp
each account for about a third of their table. Timestamps span a daylight-saving gap.
"""

from __future__ import annotations

import json
from datetime import datetime, timedelta
from decimal import Decimal
from random import Random
from typing import Any

from smeltery import schemas as s
from tests.support import START, Record, at_minute, job_key, make_response

NAMES = [
    None,
    "",
    "  ",
    "Café",
    "Café",
    " CAFÉ ",
    "null",
    'a,"b"\\\r\nc\n',
    "📇",
    "￮",
    "Zeta",
    "zeta",
]
COUNTS = [
    None,
    -5,
    0,
    1,
    7,
    7,
    7,
    7,
    7,
    7,
    7,
    99,
    100,
    499,
    500,
    501,
    999,
    1000,
    1001,
    2**31 - 1,
]
TYPES = [None, "", "person", "COMPANY", *["PERSON"] * 6]
STATUSES = [
    None,
    "",
    "FAILED ",
    "QUEUED",
    "CANCELED",
    *["PROCESSING", "COMPLETED", "FAILED"] * 3,
]
GOLD_STATUSES = [
    None,
    "",
    "COMPLETED",
    "CONCLUÍDO",
    "CANCELADO",
    "EM_PROCESSAMENTO",
    *["CONCLUIDO", "FALHOU"] * 3,
]
BANDS = [None, "", "ENORME", "MUITO_GRANDE", "GRANDE", "MEDIO", *["PEQUENO"] * 8]
FLAGS = [None, False, True, True]

TIME_TEXTS = [
    "2025-03-09",
    "2025-03-09T02:30:00Z",
    "2025-03-09 02:30:00.123456",
    "2025-03-09T03:00:00.5-03:00",
    "2025-03-10T01:00:00+14:00",
]
BAD_TIME_TEXTS = [
    "2025",
    "2025-02-30",
    "2025-03-09Z",
    "2025-03-09\n",
    " 2025-03-09",
    "2025-03-09T24:00:00",
    "2025-03-09T02:30",
    "2025-03-09T02:30:00.1234567",
]
EDGE_CASE_VALUES = [
    None,
    "",
    0,
    "0",
    False,
    "false",
    True,
    41.5,
    41.0,
    "+07",
    " 7",
    2**31,
    "x" * 51,
]
EDGE_CASE_VALUES += [[], {"b": 1, "a": ["é"]}]
EDGE_CASE_ELEMENTS = [
    None,
    0,
    True,
    "gone",
    '{"id_workspace": "w"}',
    "null",
    [{"id": 1}],
    {},
]
EDGE_CASE_BODIES = [None, "", "{}", "null", "[]", "<html></html>"]
EDGE_CASE_BODIES += ['{"data": {}}', '{"data": null, "meta": 1}', '{"data": []}']


def generate_edge_case_tables(seed: int) -> dict[str, list[Record]]:
    """Return generated rows keyed by table name."""
    rng = Random(seed)
    return {
        s.BRONZE.name: [_random_bronze_row(rng, job_key(i)) for i in range(400)],
        s.GOLD.name: [_random_gold_row(rng, job_key(i)) for i in range(80, 480)],
        s.DELIVERIES.name: _with_duplicates(
            rng, [_random_delivery(rng, i) for i in range(-50, 900)]
        ),
        s.RESPONSES.name: _with_duplicates(
            rng, [_random_response(rng, i) for i in range(-20, 280)]
        ),
        s.RUN_LOG.name: [_random_run(rng, i) for i in range(300)],
        s.DELETE_REQUESTS.name: [_random_delete_request(rng, i) for i in range(80)],
        s.LISTING_REQUESTS.name: [_random_listing_request(rng, i) for i in range(150)],
    }


def _with_duplicates(rng: Random, rows: list[Record]) -> list[Record]:
    rows = rows + rng.choices(rows, k=len(rows) // 5)
    rng.shuffle(rows)
    return rows


def _random_time(rng: Random) -> datetime:
    jitter = timedelta(microseconds=rng.choice([0, 0, 0, 0, 1, -1, 300_000]))
    days = rng.choice([0, 0, 0, 0, 0, 1, 1, 6, 7, -9, -40, -80])
    return (
        at_minute(30 * rng.randrange(14) + rng.choice([0, 0, 0, 5]))
        + timedelta(days)
        + jitter
    )


def _random_nullable_time(rng: Random) -> datetime | None:
    return rng.choices(
        [_random_time(rng), None, datetime(1725, 1, 1, 0, 7)], [40, 4, 1]
    )[0]


def _random_cycle(rng: Random) -> datetime:
    return at_minute(5 * rng.randrange(20)) + timedelta(rng.choice([0, 0, 1, 4]))


def _random_feed_key(rng: Random) -> str:
    return job_key(rng.choice([500, rng.randrange(350, 520), rng.randrange(60, 100)]))


def _random_job(rng: Random, key: str | None) -> Record:
    return {
        s.KEY: key,
        s.WORKSPACE: rng.choice(
            ["hot", "hot", "", "HOT", f"w{rng.randrange(8)}", f"w{rng.randrange(200)}"]
        ),
        s.NAME: rng.choice(NAMES),
        s.CONTACTS: rng.choice(COUNTS),
        s.TYPE: rng.choice(TYPES),
        s.STATUS: rng.choice(STATUSES),
        s.CREATED: _random_nullable_time(rng),
        s.UPDATED: _random_nullable_time(rng),
    }


def _random_bronze_row(rng: Random, key: str) -> Record:
    return _random_job(rng, key) | {
        s.PAYLOAD: rng.choice(
            [
                rng.choice(EDGE_CASE_BODIES),
                json.dumps(_random_record(rng)),
                '{"a": 1} x',
            ]
        ),
        s.PROMOTED: rng.choice(FLAGS),
        s.FIRST_LOADED: _random_time(rng),
        s.LAST_LOADED: _random_time(rng),
    }


def _random_gold_row(rng: Random, key: str) -> Record:
    duration_hundredths = rng.choice(
        [0, -101, 999_999, *(rng.randrange(300) for _ in range(12))]
    )
    return _random_job(rng, key) | {
        s.STATUS: rng.choice(GOLD_STATUSES),
        s.DURATION: rng.choices([Decimal(duration_hundredths) / 100, None], [9, 1])[0],
        s.PER_CONTACT: rng.choices([Decimal("0.1250"), None], [9, 1])[0],
        s.SUCCESS: rng.choice(FLAGS),
        s.BAND: rng.choice(BANDS),
        s.REPROCESS: rng.choice(FLAGS),
        s.STAMP: rng.choice([at_minute(90), _random_time(rng), _random_time(rng)]),
    }


def _random_delivery(rng: Random, arrival_id: int) -> Record:
    null_columns = rng.choices([[], [s.KEY], [s.WORKSPACE]], [20, 1, 1])[0]
    return _random_job(rng, _random_feed_key(rng)) | {
        "arrival_id": arrival_id,
        s.CYCLE: _random_cycle(rng),
        **dict.fromkeys(null_columns),
    }


def _random_record(rng: Random) -> Any:
    if rng.random() < 0.05:
        return rng.choice(EDGE_CASE_ELEMENTS)
    key = _random_feed_key(rng)
    fields = _random_job(
        rng, rng.choices([key, key.upper(), key + "\n"], [20, 4, 1])[0]
    )
    for column in (s.CREATED, s.UPDATED):
        fields[column] = rng.choice(
            BAD_TIME_TEXTS if rng.random() < 0.05 else TIME_TEXTS
        )
    record = {"extra": {"status": "inner"}} if rng.random() < 0.1 else {}
    for column, value in fields.items():
        alias = s.ALIASES.get(column, column.upper())
        edge_value = rng.choice([*EDGE_CASE_VALUES, "📇" * 500, "é" * 501])
        variants = [
            {column: value},
            {alias: value},
            {column: edge_value, alias: value},
            {column: edge_value},
            {alias: edge_value},
            {},
        ]
        record |= rng.choices(variants, [40, 2, 2, 1, 1, 1])[0]
    return record


def _random_response(rng: Random, response_id: int) -> Record:
    counts = [2, 2, 3, 5, 0, -1, "3", 2.0, None]
    meta = {name: rng.choice(counts) for name in ("page", "total_pages", "total_items")}
    meta |= {
        "limit": rng.choice([10, 2**31]),
        "has_next": rng.choice([True, False, "true", 1]),
    }
    envelope = {
        "meta": meta,
        "data": [_random_record(rng) for _ in range(rng.randrange(9))],
        "retry_after": 5,
    }
    body = json.dumps(
        envelope, indent=rng.choice([None, 1]), ensure_ascii=rng.random() < 0.5
    )
    malformed_bodies = [
        body[:-1],
        body[: len(body) // 2],
        body + body,
        f"{body}] x",
        f"[{body}]",
    ]
    bodies = [body, *malformed_bodies, rng.choice(EDGE_CASE_BODIES)]
    pull_id, page = rng.choice(
        [(0, 1), *((rng.randrange(40), rng.randrange(4)) for _ in range(2))]
    )
    return make_response(
        response_id,
        rng.choices(bodies, [24, 1, 1, 1, 1, 1, 3])[0],
        pull_id=pull_id,
        page=page,
        cycle_at=_random_cycle(rng),
        http_status=rng.choices([200, 429, 404, 500, None], [16, 2, 1, 1, 1])[0],
    )


def _random_run(rng: Random, run_number: int) -> Record:
    start = _random_time(rng)
    results = {"status": rng.choice(["SUCESSO", "", None, 1])}
    results |= {
        name: rng.choice([3, -3, "3", 3.0, 2**63])
        for name in ("registros_processados", "registros_gold")
    }
    details = json.dumps(
        {"ingestao": results, "processamento": rng.choice([results, [], None])}
    )
    duration = timedelta(
        minutes=rng.choice([-1, 0, 1, 5, 5.01, 30, 60, 30 * rng.randrange(60)])
    )
    return {
        "id": job_key(run_number),
        "workflow_name": rng.choice([s.ORCHESTRATOR, s.ORCHESTRATOR, "MANUAL"]),
        "status": rng.choice([s.RUN_SUCCEEDED, s.RUN_FAILED, "INICIADO", None]),
        s.RUN_START: rng.choices([start, None], [15, 1])[0],
        s.RUN_END: rng.choices([start + duration, None], [15, 1])[0],
        "quantidade_processada": rng.choice(COUNTS),
        "quantidade_erros": rng.choice(COUNTS),
        "mensagem_erro": rng.choice(NAMES),
        "detalhes": rng.choice(
            [details, details, details + "}", rng.choice(EDGE_CASE_BODIES)]
        ),
    }


def _random_delete_request(rng: Random, delete_id: int) -> Record:
    key = job_key(rng.randrange(520))
    return {
        "delete_id": delete_id,
        s.KEY: rng.choice([key, key.upper(), f" {key}", None]),
        "requested_at": START,
    }


def _random_listing_request(rng: Random, request_id: int) -> Record:
    def random_param(typical_values: list[str], edge_values: list[str]) -> str | None:
        return rng.choices(
            [None, rng.choice(typical_values), rng.choice(["", *edge_values])],
            [5, 5, 1],
        )[0]

    numeric_edge_cases = [
        "0",
        "-0",
        "-1",
        "x",
        "\t+2x",
        "7.9",
        "2147483647",
        "2147483648",
        "9" * 400,
    ]
    return {
        "request_id": request_id,
        "page_text": random_param(["1", "2", "3", "9"], numeric_edge_cases),
        "limit_text": random_param(["1", "5", "100", "250"], numeric_edge_cases),
        s.WORKSPACE: random_param(["hot"], ["HOT", "nobody"]),
        s.STATUS: random_param(["CONCLUIDO", "FALHOU"], ["concluido"]),
        "data_inicio": random_param(TIME_TEXTS[:3], BAD_TIME_TEXTS),
        "data_fim": random_param(TIME_TEXTS, BAD_TIME_TEXTS),
    }
