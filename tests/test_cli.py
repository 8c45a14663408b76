import inspect
import json

import pytest
from daybook.cli.reports import REPORT_BUILDERS
from daybook.sources.service import Answer
from daybook.sources.stored import events_table, sessions_table
from tests.builders import (
    event_item,
    session,
    write,
)

RUN_COMMAND = "run --as-of 2024-01-30 --replies @replies --sessions @sessions --events @events --run-dir"


def respond_with_one_event(url, parameters, headers, timeout) -> Answer:
    events = [event_item(f"{parameters['startDate']} 09:00:00")]
    return Answer(200, json.dumps({"data": [{"ana": events}]}))


def fail_on_the_25th(url, parameters, headers, timeout) -> Answer:
    if parameters["startDate"].startswith("25"):
        return Answer(503, None)
    return respond_with_one_event(url, parameters, headers, timeout)


def test_cli_options_cover_all_required_report_parameters():
    options = {
        "replies",
        "users",
        "sessions",
        "staged",
        "events",
        "as_of",
        "window",
        "run",
    }
    for name, builder in REPORT_BUILDERS.items():
        parameters = inspect.signature(builder).parameters.values()
        assert {p.name for p in parameters if p.default is p.empty} <= options, name
