import io
import json
import time

import pytest
import requests
from pyspark import TaskContext

from daybook.layouts import USER_SCHEMA
from daybook.plans.fetch import land_replies, plan_requests
from daybook.sources.landing import read_landing
from daybook.sources.service import Answer, HttpTransport, ReportService
from daybook.windows import LOADS, ROLLING_LOAD
from tests.builders import TODAY, at, row_counts, day, make_df

# Dummy URL and token for testing.
URL = "https://reports.invalid/api"
TOKEN = "made-up-token"


def echo(url, parameters, headers, timeout) -> Answer:
    is_authorized = headers["Authorization"] == f"Basic {TOKEN}"
    return Answer(200, json.dumps([url, parameters, is_authorized, timeout]))


def troubled(url, parameters, headers, timeout) -> Answer:
    if parameters["startDate"].startswith("24"):
        raise ConnectionError(f"refused {headers['Authorization']}")
    responses_by_day = {"25": Answer(401, f"bad {TOKEN}"), "26": Answer(None, None)}
    return responses_by_day.get(parameters["startDate"][:2], Answer(200, ""))


def naming_its_task(url, parameters, headers, timeout) -> Answer:
    task_context = TaskContext.get()
    return Answer(200, f"{task_context.stageId()} {task_context.partitionId()}")


def make_request_plan(spark, user_ids, loads=(ROLLING_LOAD,)):
    users = make_df(spark, USER_SCHEMA, [{"user_id": user_id} for user_id in user_ids])
    return plan_requests(users, [TODAY], loads)


def test_requests_each_day_once_with_expected_parameters(spark, tmp_path):
    service = ReportService(URL, TOKEN, transport=echo)
    replies = land_replies(
        make_request_plan(spark, [7], LOADS), service, str(tmp_path), at(30, 6)
    )
    assert row_counts(replies, "report_id") == {97: 8, 1: 31}
    body = (
        replies.filter((replies.report_id == 97) & (replies.query_date == day(23)))
        .first()
        .body
    )
    parameters = {"action": "report_json", "userId": "7", "reportId": "97"}
    dates = {"startDate": "23/01/2024", "endDate": "23/01/2024"}
    assert json.loads(body) == [URL, parameters | dates, True, 300]


def test_errors_are_stored_as_rows_with_token_redacted(spark, tmp_path):
    service = ReportService(URL, TOKEN, transport=troubled)
    replies = land_replies(
        make_request_plan(spark, [7]), service, str(tmp_path), at(30, 6)
    )
    assert row_counts(replies, "http_status", "body", "error") == {
        (None, None, "ConnectionError: refused Basic [token]"): 1,
        (401, "bad [token]", "HTTP 401"): 1,
        (None, None, "no reply"): 1,
        (200, "", None): 4,
    }
    assert TOKEN not in repr(service)


def test_restart_fetches_only_missing_replies(spark, tmp_path):
    call_count = spark.sparkContext.accumulator(0)

    def count_calls(*request) -> Answer:
        call_count.add(1)
        return Answer(200, "{}")

    service = ReportService(URL, TOKEN, transport=count_calls)
    path = str(tmp_path / "landing")
    land_replies(make_request_plan(spark, [1]), service, path, at(30, 6))
    for _ in range(2):
        assert (
            land_replies(
                make_request_plan(spark, [1, 2]), service, path, at(30, 6)
            ).count()
            == 14
        )
    assert call_count.value == 14

    land_replies(make_request_plan(spark, [1, 2]), service, path, at(30, 12))
    assert (
        call_count.value
        == len(row_counts(read_landing(spark, path), "payload_id"))
        == 28
    )


def test_crash_preserves_replies_from_completed_tasks(spark, tmp_path):
    def crash_after_other_task(url, parameters, headers, timeout) -> Answer:
        if parameters["userId"] == "1":
            return Answer(200, "before the stop")
        deadline = time.monotonic() + 60
        while (
            len(list(tmp_path.glob("report=1/*/part-*"))) < 7
            and time.monotonic() < deadline
        ):
            time.sleep(0.1)
        raise SystemExit("killed for the test")

    def fetch(transport):
        service = ReportService(URL, TOKEN, max_connections=2, transport=transport)
        return land_replies(
            make_request_plan(spark, [1, 2]), service, str(tmp_path), at(30, 6)
        )

    with pytest.raises(Exception, match="killed for the test"):
        fetch(crash_after_other_task)
    replies = fetch(lambda *request: Answer(200, "after the stop"))
    assert row_counts(replies, "user_id", "body") == {
        (1, "before the stop"): 7,
        (2, "after the stop"): 7,
    }


def test_crash_preserves_replies_from_completed_batches(spark, tmp_path):
    def crash_in_second_batch(*request) -> Answer:
        if any(tmp_path.glob("report=1/*/part-*")):
            raise SystemExit("killed for the test")
        return Answer(200, "before the stop")

    def fetch(transport):
        service = ReportService(URL, TOKEN, max_connections=1, transport=transport)
        return land_replies(
            make_request_plan(spark, [1, 2]),
            service,
            str(tmp_path),
            at(30, 6),
            share_size=7,
        )

    with pytest.raises(Exception, match="killed for the test"):
        fetch(crash_in_second_batch)
    replies = fetch(lambda *request: Answer(200, "after the stop"))
    assert len(row_counts(replies, "body")) == 2
    assert (
        len(row_counts(replies, "payload_id"))
        == len(row_counts(replies, "user_id", "query_date"))
        == 14
    )


def test_fetch_without_connection_limit_runs_in_single_stage(spark, tmp_path):
    n_users = spark.sparkContext.defaultParallelism
    service = ReportService(URL, TOKEN, transport=naming_its_task)
    request_plan = make_request_plan(spark, range(n_users))
    replies = land_replies(
        request_plan, service, str(tmp_path), at(30, 6), share_size=3
    )
    requests_per_task = row_counts(replies, "body")
    assert len({task.split()[0] for task in requests_per_task}) == 1
    assert max(requests_per_task.values()) == 3
    assert len(row_counts(replies, "payload_id")) == replies.count() == 7 * n_users
    assert row_counts(replies, "user_id", "query_date") == row_counts(
        request_plan, "user_id", "query_date"
    )


def test_batched_fetch_respects_connection_limit_and_limits_file_count(spark, tmp_path):
    service = ReportService(URL, TOKEN, max_connections=2, transport=naming_its_task)
    request_plan = make_request_plan(spark, range(20))
    replies = land_replies(
        request_plan, service, str(tmp_path), at(30, 6), share_size=20
    )
    assert len(list(tmp_path.glob("report=1/*/part-*"))) == 14
    requests_per_task = row_counts(replies, "body")
    assert {task.split()[1] for task in requests_per_task} == {"0", "1"}
    assert max(requests_per_task.values()) == 20
    assert len(row_counts(replies, "payload_id")) == 140
    assert row_counts(replies, "user_id", "query_date") == row_counts(
        request_plan, "user_id", "query_date"
    )


def test_fetch_reads_only_requested_date_partitions(spark, tmp_path):
    service = ReportService(URL, TOKEN, transport=echo)
    land_replies(
        make_request_plan(spark, [7], LOADS), service, str(tmp_path), at(30, 6)
    )
    (old_partition_file,) = tmp_path.glob("report=1/day=2024-01-02/part-*")
    old_partition_file.write_text("deliberately corrupted for the test")
    assert (
        land_replies(
            make_request_plan(spark, [7]), service, str(tmp_path), at(30, 12)
        ).count()
        == 7
    )


@pytest.mark.parametrize(
    ("content_type", "encoding"),
    [("text/html", "utf-8"), ("text/html; charset=latin-1", "latin-1")],
)
def test_http_transport_sends_get_and_decodes_response(
    monkeypatch, content_type, encoding
):
    sent_requests = []

    def fake_send(adapter, request, timeout, **kwargs):
        sent_requests.append(
            (request.method, request.url, request.headers["Authorization"], timeout)
        )
        response = requests.Response()
        response.status_code, response.raw = 503, io.BytesIO(
            "manutenção".encode(encoding)
        )
        response.headers["Content-Type"] = content_type
        response.encoding = requests.utils.get_encoding_from_headers(response.headers)
        return response

    monkeypatch.setattr(requests.adapters.HTTPAdapter, "send", fake_send)
    result = HttpTransport()(
        URL, {"startDate": "24/01/2024"}, {"Authorization": TOKEN}, 5
    )
    assert result == Answer(503, "manutenção")
    assert sent_requests == [("GET", f"{URL}?startDate=24%2F01%2F2024", TOKEN, 5)]
