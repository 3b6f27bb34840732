"""HTTP client tests using scripted responses. The URL and token are fake, and no socket is opened."""

from __future__ import annotations

import io
import json
import time
import urllib.error
import urllib.request
import urllib.response
from collections import defaultdict
from operator import itemgetter

import pytest

from smeltery import schemas as s
from smeltery.plans import polls
from smeltery.reports.runs import run_outages, run_summary
from smeltery.sources.http_feed import FeedClient, PullOptions, Response, pull_feed
from smeltery.sources.recorded_feed import replay_pulls
from smeltery.streaming.polling import poll_once, start_polling
from smeltery.streaming.runner import Schedule
from tests.support import (
    START,
    at_minute,
    by_key,
    seed_table,
    make_df,
    job,
    job_key,
    records,
)

URL = "https://feed.invalid/jobs"
TOKEN = "made-up-token"


def make_page_response(total_pages, *keys):
    data = [{s.KEY: key, s.WORKSPACE: "w"} for key in keys]
    return 200, json.dumps({"meta": {"total_pages": total_pages}, "data": data})


def scripted_client(script, **options):
    """Build a stub client that returns each page's responses in order, then repeats the last one."""

    class StubFeedClient(FeedClient):
        waits = []

        def send(self, page):
            return Response(
                *(script[page].pop(0) if len(script[page]) > 1 else script[page][0])
            )

        def wait(self, seconds):
            self.waits.append(seconds)

    return StubFeedClient(URL, TOKEN, PullOptions(**options), connections=2)


def test_request_includes_pagination_params_and_bearer_token(monkeypatch):
    def fake_urlopen(request, timeout):
        assert (request.full_url, timeout) == (f"{URL}?page=3&limit=50", 30)
        assert request.unredirected_hdrs == {"Authorization": f"Bearer {TOKEN}"}
        return urllib.response.addinfourl(io.BytesIO('"é"'.encode()), {}, URL, 200)

    monkeypatch.setattr(urllib.request, "urlopen", fake_urlopen)
    client = FeedClient(URL, TOKEN, PullOptions(page_size=50))
    assert client.send(3) == Response(200, '"é"')
    assert TOKEN not in repr(client)


@pytest.mark.parametrize(
    ("error", "expected"),
    [
        (
            urllib.error.HTTPError(URL, 429, "slow down", {}, io.BytesIO(b"{}")),
            Response(429, "{}"),
        ),
        (urllib.error.URLError("unreachable"), Response(None, None)),
        (TimeoutError(), Response(None, None)),
    ],
)
def test_failed_request_returns_response_instead_of_raising(
    monkeypatch, error, expected
):
    def fake_urlopen(request, timeout):
        raise error

    monkeypatch.setattr(urllib.request, "urlopen", fake_urlopen)
    assert FeedClient(URL, TOKEN).send(1) == expected


@pytest.mark.parametrize(
    ("replies", "statuses", "waits"),
    [
        ([(429, '{"retry_after": 5}'), make_page_response(1)], [429, 200], [5]),
        ([(429, '{"retry_after": 86400}'), make_page_response(1)], [429, 200], [86400]),
        ([(200, '{"a": NaN}'), (200, '{"a": %s}' % ("1" * 5000))], [200, 200], [1]),
        (
            [(None, None), (200, '{"data": ['), (503, ""), make_page_response(1)],
            [None, 200, 503],
            [1, 2],
        ),
        ([(401, "{}"), make_page_response(1)], [401], []),
    ],
)
def test_retries_are_bounded_and_respect_retry_after(replies, statuses, waits):
    client = scripted_client({1: replies})
    assert [response.status for response in client.fetch(1)] == statuses
    assert client.waits == waits


@pytest.mark.parametrize(
    "options",
    [{"first_page": 0}, {"last_page": 0}, {"page_size": 101}, {"attempts": 0}],
)
def test_rejects_invalid_pull_options(options):
    with pytest.raises(ValueError):
        PullOptions(**options)


def test_pull_records_every_attempt_and_continues_after_failed_page(spark):
    script = {
        1: [(429, "{}"), make_page_response(9)],
        2: [(404, "{}")],
        3: [(None, None), make_page_response(9)],
    }
    responses = records(pull_feed(spark, scripted_client(script, last_page=3), START))
    responses.sort(key=lambda row: row["response_id"])
    assert [(row["page"], row["http_status"]) for row in responses] == [
        (1, 429),
        (1, 200),
        (2, 404),
        (3, None),
        (3, 200),
    ]
    assert len({row["response_id"] for row in responses}) == 5


def test_live_client_matches_replay_of_recorded_pulls(spark, awkward):
    recorded = defaultdict(dict)
    for row in sorted(
        awkward[s.RESPONSES.name], key=itemgetter(s.CYCLE, "response_id")
    ):
        recorded[row["pull_id"], row["page"]][row["response_id"]] = (
            row["http_status"],
            row["body"],
        )
    replayed_pages = records(
        replay_pulls(
            make_df(spark, s.RESPONSES, awkward[s.RESPONSES.name]), PullOptions()
        )
    )
    assert {page["attempts"] for page in replayed_pages} == {0, 1, 2, 3}
    for page in replayed_pages:
        responses = list(recorded[page["pull_id"], page["page"]].values())
        attempts = scripted_client({1: [*responses, (404, None)]}).fetch(1)
        assert (page["attempts"], page["fetched"]) == (
            min(len(attempts), len(responses)),
            attempts[-1].is_answer,
        )


def test_poll_runs_full_cycle(warehouse):
    poll_once(
        warehouse,
        scripted_client({1: [make_page_response(1, job_key(1), "no uuid")]}),
        START,
        "cycle",
    )
    assert by_key(warehouse.read(s.GOLD), s.STAMP) == {job_key(1): START}
    (log_entry,) = run_summary(
        warehouse.read(s.RUN_LOG).filter("quantidade_erros = 1")
    ).collect()
    assert tuple(log_entry)[2:6] == ("SUCESSO", 1, "SUCESSO", 1)


def test_next_poll_resumes_interrupted_load(warehouse, monkeypatch):
    def interrupt(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(polls, "staging", interrupt)
        poll_once(
            warehouse, scripted_client({1: [make_page_response(1, job_key(1))]}), START
        )
    assert (warehouse.read(s.RESPONSES).count(), warehouse.read(s.BRONZE).count()) == (
        1,
        0,
    )
    poll_once(warehouse, scripted_client({1: [(500, "")]}), at_minute(5))
    assert by_key(warehouse.read(s.BRONZE), s.LAST_LOADED) == {job_key(1): START}
    assert by_key(warehouse.read(s.RUN_LOG), "status", key=s.RUN_START) == {
        START: "SUCESSO",
        at_minute(5): "ERRO",
    }
    assert warehouse.read(s.RESPONSES).count() == 4


def test_auth_and_page_failures_are_logged_and_reported_as_outage(warehouse):
    scripts = [
        {1: [make_page_response(1)]},
        {1: [(401, "{}")]},
        {1: [make_page_response(2, job_key(1))], 2: [(None, None)]},
        {1: [make_page_response(1)]},
    ]
    for index, script in enumerate(scripts):
        poll_once(warehouse, scripted_client(script), at_minute(5 * index))
    assert by_key(
        warehouse.read(s.RUN_LOG).filter("status = 'ERRO'"),
        "mensagem_erro",
        key=s.RUN_START,
    ) == {
        at_minute(5): "1 of 1 pages unanswered; page 1: HTTP 401",
        at_minute(10): "1 of 2 pages unanswered; page 2: no answer",
    }
    assert [tuple(row) for row in run_outages(warehouse.read(s.RUN_LOG)).collect()] == [
        (at_minute(5), at_minute(15), 2, 2)
    ]
    assert warehouse.read(s.BRONZE).count() == 0


def test_loader_poll_requests_first_page_once_and_skips_gold_on_failure(warehouse):
    seed_table(warehouse, s.BRONZE, [job("running", status_processamento="PROCESSING")])
    client = scripted_client(
        {
            1: [
                (429, '{"retry_after": 5}'),
                make_page_response(9, job_key(1), job_key(1), "no uuid"),
            ]
        }
    )
    assert tuple(poll_once(warehouse, client, START, "loader").first())[2:] == (
        429,
        "ERRO",
        0,
        0,
        0,
        0,
        0,
    )
    assert warehouse.read(s.GOLD).count() == 0
    assert tuple(poll_once(warehouse, client, at_minute(5), "loader").first())[2:] == (
        200,
        "SUCESSO",
        1,
        1,
        1,
        1,
        0,
    )
    assert by_key(warehouse.read(s.GOLD), s.STAMP) == {"running": at_minute(5)}
    assert [row.page for row in warehouse.read(s.RESPONSES).collect()] == [1, 1]
    messages = by_key(warehouse.read(s.RUN_LOG), "mensagem_erro", key=s.RUN_START)
    assert messages == {START: "page 1: HTTP 429", at_minute(5): None}


def test_polling_repeats_and_loads_bronze(warehouse):
    client = scripted_client(
        {1: [make_page_response(2, job_key(1))], 2: [make_page_response(2, job_key(2))]}
    )
    stream = start_polling(warehouse, client, Schedule(interval_seconds=1))
    deadline = time.monotonic() + 120
    while (
        stream.isActive
        and len(warehouse.snapshot().folders(s.RESPONSES)) < 2
        and time.monotonic() < deadline
    ):
        time.sleep(0.2)
    failure = stream.exception()
    stream.stop()
    assert failure is None
    assert warehouse.read(s.RESPONSES).select("pull_id").distinct().count() >= 2
    assert by_key(warehouse.read(s.BRONZE), s.WORKSPACE) == {
        job_key(1): "w",
        job_key(2): "w",
    }
