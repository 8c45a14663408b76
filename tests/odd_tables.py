"""Generate small synthetic input tables with many edge cases.

Values have low cardinality, so duplicate keys, timestamps and rows are common. Timestamps fall on
midnight, time slot boundaries and a DST transition, and many replies are deliberately corrupted.
"""

import json
import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

from daybook.functions.forms import COUNT, RATING, TIME
from daybook.layouts import EVENT_REPORT, SESSION_DURATIONS, SESSION_REPORT, Report
from daybook.sources.parquet import EVENTS, INTAKE, REPLIES, SESSIONS, STAGING, USERS
from tests.builders import at, day, write

DAYS = [date(2023, 12, 31), day(22), day(23), day(24), day(25), day(30), day(31)]
PEOPLE = ["ana", " Ana", "ÉVA ", "éva", "plantao", ""]
TEXTS = [
    None,
    "",
    " ",
    "a",
    "A ",
    " a",
    "ação",
    "AÇÃO",
    "ação",
    'a"\n\\/',
    "～",
    "😀",
]
LISTS = [None, "", "1", "1,2", " 1 , ,2,1", "2,2,007", "7,1,", "Ana,éva", "1,2,1,2"]
DURATIONS = [
    None,
    None,
    "0:00:00",
    "00:00:07",
    "0:01:30",
    "125:59:59",
    "",
    "0:60:00",
    " 0:00:01",
]
BAD_VALUES = [
    "",
    "n/d",
    "31/02/2024 10:00:00",
    "24/01/2024 24:00:00",
    "1.234",
    "7\n",
    True,
]
BAD_BODIES = [None, "", "<html>", "null", "7", "[]", '"x"']
BAD_BODIES += ['{"data":[[]]} x', '{"data":1,"data":2}']
EDGE_CASE_DATA = [None, [], {}, "", 0, False, "x", 5]
EDGE_CASE_DATA += [[[]], [None], [{}], [5], [[5]], {"p": None}, [{"p": [1]}]]


class EdgeCaseRowGenerator:
    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.sessions = [self.session() for _ in range(120)]
        self.events = [self.event() for _ in range(400)]

    def pick(self, *values):
        return self.random.choice(values)

    def rarely(self, probability: float = 0.08) -> bool:
        return self.random.random() < probability

    def time(self, base_date: date | None = None) -> datetime | None:
        if self.rarely():
            return None
        start = base_date or self.pick(*DAYS, date(2024, 3, 9), date(2024, 3, 10))
        hours = self.pick(0, 0, 2.5, 8, 8.25, 16, 24)
        seconds = self.pick(0, 0, 0, 1, -1)
        return datetime(*start.timetuple()[:3]) + timedelta(
            hours=hours, seconds=seconds
        )

    def session(self) -> dict:
        generators = {
            TIME: self.time,
            COUNT: lambda: self.pick(None, 0, 1, 2, 3, -1),
            RATING: lambda: self.pick(
                None, *map(Decimal, ("0.99", "1", "2.5", "5", "10"))
            ),
            None: lambda: self.pick(*TEXTS),
        }
        return {
            field.column: generators[field.form]() for field in SESSION_REPORT.fields
        } | {
            "protocolo": self.pick(None, "", "t", "T ", *(f"0{n}" for n in range(25))),
            "fila": self.pick(None, " ", "7", "007", "1", "1"),
            "filas": self.pick(*LISTS),
            "agentes": self.pick(*LISTS),
            "primeiro_agente": self.pick(None, *PEOPLE),
            "id_contato": self.pick(None, "", "anonimo", *(f"c{n}" for n in range(60))),
            "origem": self.pick(
                "gateway", self.pick(None, "", *(f"o{n}" for n in range(30)))
            ),
            **{column: self.pick(*DURATIONS) for column in SESSION_DURATIONS.values()},
        }

    def session_version(self) -> dict:
        """Return an existing session, a copy with one value changed, or a new session."""
        existing = self.pick(*self.sessions[:40])
        new = self.session()
        column = self.pick(*new)
        channel_variant = {
            "canal": existing["canal"] and existing["canal"].upper() + " "
        }
        return self.pick(
            existing,
            existing,
            existing | {column: new[column]},
            existing | channel_variant,
            new,
        )

    def event(self) -> dict:
        query_date = self.pick(*DAYS, day(2), day(9), day(16))
        return {
            "data_hora": self.time(None if self.rarely(0.2) else query_date),
            "evento": self.pick(
                "Login", " login", "LOGOUT", "Pausa", "Retorno ", "Triagem", None
            ),
            "ramal": self.pick(None, 7),
            "motivo": self.pick(None, None, ""),
            "pessoa": self.pick(*PEOPLE),
            "data_consulta": query_date,
            "user_id": self.pick(1, 2, 3),
        }

    def intake(self) -> dict:
        row = self.event()
        raw_values = {name: _as_text(row[name]) for name in ("data_hora", "ramal")}
        if self.rarely(0.05):
            raw_values[self.pick(*raw_values)] = str(self.pick(*BAD_VALUES))
        return row | raw_values

    def items(self, report: Report, rows: list[dict]) -> list[dict]:
        items = [
            {f.name: _as_json(row.get(f.column)) for f in report.fields} for row in rows
        ]
        if items and self.rarely():
            self.pick(*items)[self.pick(*report.converted_fields).name] = self.pick(
                *BAD_VALUES
            )
        if items and self.rarely(0.15):
            name = self.pick(
                "Extra", "extra", "evento", "a.b", "Pessoa", "Data_Consulta", "Fila"
            )
            self.pick(*items)[name] = self.pick(None, "x", 7, False, [1], {"k": "v"})
        if self.rarely():
            name, new_name = self.pick(
                ("Fila", "fila"), ("Fila", "Fila"), ("Protocolo", "Pessoa")
            )
            for item in items[self.pick(0, 1) :]:
                item[new_name] = item.pop(name)
        return items

    def data(self, report: Report, user_id: int, query_date: date) -> object:
        if self.rarely(0.15):
            return self.pick(*EDGE_CASE_DATA)
        if report is SESSION_REPORT:
            versions = [self.session_version() for _ in range(self.pick(1, 2, 4))]
            records = self.items(report, versions)
            columnar = {
                name: [record.get(name) for record in records] for name in records[0]
            }
            return self.pick([records], [records], [columnar], [records, "more"])
        existing = [
            e
            for e in self.events
            if (e["user_id"], e["data_consulta"]) == (user_id, query_date)
        ]
        rows = self.random.choices([*existing, self.event()], k=6)
        names = dict.fromkeys(row["pessoa"] for row in rows)
        items_by_person = {
            n: self.items(report, [row for row in rows if row["pessoa"] == n])
            for n in names
        }
        return self.pick(
            [items_by_person], items_by_person, [items_by_person | {"idle": []}, 5]
        )

    def replies(self) -> list[dict]:
        rows = []
        for payload_id in self.random.sample(range(1000), 260):
            report = self.pick(SESSION_REPORT, EVENT_REPORT)
            user_id = self.pick(1, 2, 3)
            query_date = self.pick(*DAYS)
            body = json.dumps(
                {"data": self.data(report, user_id, query_date)},
                ensure_ascii=self.rarely(0.3),
                indent=self.pick(None, None, 1),
            )
            row = {
                "user_id": user_id,
                "report_id": report.report_id,
                "query_date": query_date,
                "http_status": self.pick(
                    *((None, 400, 503) if self.rarely(0.25) else (200, 399))
                ),
                "body": self.pick(*BAD_BODIES, body[:-1]) if self.rarely() else body,
                "error": self.pick("", "reset") if self.rarely() else None,
            }
            if rows and self.rarely(0.3):
                row = rows[-1]
            fetched_at = at(
                self.pick(29, 30), self.pick(0, 11, 12), self.pick(0, 14, 15, 59)
            )
            rows.append(row | {"payload_id": payload_id, "fetched_at": fetched_at})
        return rows


def _as_json(value: object) -> object:
    if isinstance(value, datetime):
        return f"{value:%d/%m/%Y %H:%M:%S}"
    return float(value) if isinstance(value, Decimal) else value


def _as_text(value: object) -> str | None:
    return None if value is None else str(_as_json(value))


def write_edge_case_tables(output_dir: Path, seed: int = 1) -> str:
    generator = EdgeCaseRowGenerator(seed)
    duplicate_events = [
        e
        for e in generator.events
        if e["data_consulta"] == day(23) and e["user_id"] != 2
    ]
    subsecond_events = [
        row | {"data_hora": at(24, 9) + timedelta(seconds=0.75 * i)}
        for i, row in enumerate(generator.events[:20])
    ]
    tables = {
        USERS: [{"user_id": user_id} for user_id in (1, 2, 4)],
        REPLIES: generator.replies(),
        SESSIONS: generator.sessions + generator.sessions[:10],
        STAGING: [generator.session_version() for _ in range(70)],
        EVENTS: generator.events + duplicate_events * 2 + subsecond_events,
        INTAKE: [generator.intake() for _ in range(120)],
    }
    for table, rows in tables.items():
        write(Path(table.path(str(output_dir))), table.schema, rows)
    return str(output_dir)
