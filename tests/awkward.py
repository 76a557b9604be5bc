"""A small data folder full of awkward rows. All of it, the corrupted text included, is made up for the tests.

Values come from short lists, so that keys repeat, times tie and limits are met exactly. The first value of a
list is by far the most frequent, which gives every key a hot value. Times cluster around the night on which
New York's clocks skip an hour.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from datetime import UTC, date, datetime, timedelta
from pathlib import Path
from random import Random

from tests.builders import BAD, GOOD, write_tables

_DST_GAP_TIME = datetime(2024, 3, 10, 2, 30)
_MALFORMED_BODIES = (
    None,
    "",
    " ",
    "[]",
    "null",
    "7",
    "<html>Busy</html>",
    '{"data":[{"id":"1',
    '{"data":{},"answers":"[]"}',
    '{"data":[],"answers":[]} trailing',
    "{'data':[]}",
    '{"data":[],"answers":[]}]',
    '[{"data":[]}]',
)
_PARAM_NAMES = ("utm.term", "Метка", "a`b {c}", "", "answer_id", "x,y;z=1")
_TEXTS = (
    "долго ждал ответа",
    "Slow reply, SLOW!",
    " stock phrase ",
    "Stock Phrase",
    "",
    " ",
    "\t",
    None,
    "NULL",
    "#1",
    'a "quoted", cell\\',
    "line\nbreak\r\nand\rreturn",
    "ёж 😀 ﬀ",
    "～",
    "😀",
)


class EdgeCaseGenerator:
    """Draws the rows of all ten tables from one seed."""

    def __init__(self, seed: int) -> None:
        self._random = Random(seed)

    def write(self, folder: Path) -> str:
        return write_tables(
            folder,
            keyed_pages=self._numbered("fetch_id", "fetched_at", self._keyed_pages()),
            nested_pages=self._numbered("fetch_id", "fetched_at", self._nested_pages()),
            keyed_responses=self._numbered(
                "delivery_id", "received_at", self._several(self._form, 600)
            ),
            nested_responses=self._numbered(
                "delivery_id", "received_at", self._several(self._questionnaire, 400)
            ),
            rating_store=self._with_repeats(self._several(self._rating, 900)),
            answer_store=self._with_repeats(
                [row for rows in self._several(self._answers, 200) for row in rows]
            ),
            report_log=[
                self._line(number) for number in self._random.sample(range(1000), 120)
            ],
            file_manifest=self._several(self._request, 40),
            link_replies=self._numbered(
                "lookup_id", "replied_at", self._several(self._link, 40)
            ),
            download_replies=self._numbered(
                "download_id", "replied_at", self._several(self._download, 70)
            ),
        )

    def _pick(self, *values: object) -> object:
        return (
            values[0] if self._random.random() < 0.33 else self._random.choice(values)
        )

    def _or(self, usual: object, *odd: object) -> object:
        return usual if self._random.random() < 0.9 else self._random.choice(odd)

    def _several(self, make: Callable[[], object], count: int) -> list:
        return [make() for _ in range(count)]

    def _with_repeats(self, rows: list[dict]) -> list[dict]:
        return (
            rows
            + self._random.choices(rows, k=len(rows) // 5)
            + [rows[0]] * (len(rows) // 3)
        )

    def _numbered(
        self, id_column: str, time_column: str, rows: list[dict]
    ) -> list[dict]:
        ids = self._random.sample(range(-(2**61), 2**61), len(rows))
        return [
            {id_column: number, time_column: self._time(), **row}
            for number, row in zip(ids, rows, strict=True)
        ]

    def _time(self, last_step: int = 40) -> datetime:
        steps = self._pick(0, *range(-130, last_step))
        return _DST_GAP_TIME + timedelta(
            hours=6 * steps, seconds=self._or(0, 1, -1, 0.5, 3600, -28800)
        )

    def _start(self, last_step: int = 40) -> int:
        return int(self._time(last_step).replace(tzinfo=UTC).timestamp()) - 3 * 3600

    def _id(self) -> int:
        return self._pick(7, *range(400), -3, 2**63 - 1, -(2**63))

    def _ticket(self) -> str | None:
        return self._or(
            self._pick(*map(str, range(100, 160))), "", None, "100 ", "Т", "～", "😀"
        )

    def _agent(self) -> str | None:
        return self._or(
            self._pick("kim", "lee_jr", "lee", *"abcdefghijk"),
            "",
            None,
            "Kim",
            "😀" * 100,
            "x" * 101,
        )

    def _country(self) -> str | None:
        return self._or(
            self._pick("Aland", "Beland", "Ceeland"), "", " ", None, "aland", "c" * 101
        )

    def _verdict(self) -> str | None:
        return self._or(
            self._pick(BAD, GOOD, GOOD, "Отлично"), None, "", "плохо", "Плохо "
        )

    def _time_text(self, last_step: int = 40) -> str | None:
        text = f"{self._time(last_step) - timedelta(hours=8):%Y-%m-%d %H:%M:%S}"
        return self._or(
            text + self._pick(" EST", " EDT", "", " ", " GMT -5", " est"),
            *(
                None,
                "",
                text[:10],
                text + "Z",
                text + "\n",
                " " + text,
                text.replace(" ", "T"),
                text + ".5",
            ),
            *(
                "2024-02-30 10:00:00",
                "2024-03-10 24:00:00",
                "2024-03-10 10:00:60",
                "0000-01-01 00:00:00",
            ),
            *(
                "2024-03-10 02:30:00 EST",
                "2024-03-10 16:30:00 EDT",
                "1582-10-10 10:00:00",
            ),
        )

    def _form(self) -> dict:
        response = self._id()
        variable = "_".join(
            part for part in (self._ticket(), self._agent()) if part is not None
        )
        rating = self._verdict()
        reason = self._pick("Wait", "Tone", "", None)
        answers = {"22": rating, "28": reason, "30": self._pick(*_TEXTS), "": "x"}
        return {
            "id": self._or(
                str(response),
                f" +{response} ",
                f"00{response}",
                f"{response}.0",
                "\t7",
                "٧",
                "",
                "9" * 19,
            ),
            "status": self._or("Complete", "Partial", "complete", None, "s" * 101),
            "date_submitted": self._time_text(),
            "country": self._country(),
            "city": self._pick("Town", None, "", "Niš"),
            "url_variables": self._or(
                {"ticket": {"value": variable}},
                None,
                {},
                {"ticket": None},
                {"Ticket": {}},
            ),
            "survey_data": self._or(
                {
                    key: self._or({"answer": text}, None)
                    for key, text in answers.items()
                },
                None,
                {},
            ),
        }

    def _entry(self, straight: bool) -> dict | None:
        ticks = (
            ["true", "false", "false"]
            if straight
            else self._several(lambda: self._pick("false", "true"), 3)
        )
        options = [
            {
                "option_name": self._or(name, None, "", "A", "o" * 1000),
                "answer_value": self._literal(tick),
            }
            for name, tick in zip("ABC", ticks, strict=True)
        ] + self._or(
            [],
            [None],
            [{"option_name": "o" * 1001, "answer_value": self._pick("false", "true")}],
        )
        text = self._or(
            self._pick(None, *_TEXTS), "😀" * 2000, self._pick("t", "t" * 2001)
        )
        answer = {"answer_text": text, "options": self._or(options, None, [])}
        asked = {
            "question_id": self._or(self._random.randrange(8, 13), None),
            "question_name": self._or("Why", None, "Why ", self._pick("", "n" * 1001)),
            "question_answer": self._or({"answer": answer}, None, {"answer": None}),
        }
        return self._or(asked, asked, None)

    def _literal(self, usual: str) -> str | None:
        return self._or(usual, "1", "1.0", '"true"', '"1"', "2", "0", None)

    def _questionnaire(self) -> dict:
        start = self._start()
        straight = self._random.random() < 0.3
        params = [
            {
                "name": self._or("ticket", "TICKET", " ticket", None),
                "value": self._ticket(),
            },
            {
                "name": self._or("ownerid", "OwnerId"),
                "value": self._or(self._pick("1", "2", " 3"), None, "", "1.5"),
            },
            self._or(None, {"name": "Ticket", "value": self._ticket()}),
            {"name": self._pick(*_PARAM_NAMES), "value": self._pick(*_TEXTS)},
        ]
        self._random.shuffle(params)
        return {
            "id": self._id(),
            "survey_id": self._pick(1, 2, -5),
            "start_date": self._or(
                start, None, start, -1, -(2**40), self._pick(start, 2**40)
            ),
            "finish_date": self._or(
                start + self._pick(300, 0, 10, 99, 100, 600), None, start - 1
            ),
            "status": self._or("done", "open", None, "0123456789", "interrupted"),
            "additional_params": self._or(params, None, []),
            "answer": self._or(
                self._several(lambda: self._entry(straight), self._random.randrange(8)),
                None,
            ),
        }

    def _on_the_wire(self, value: object, key: str = "") -> object:
        """The value as a page would hold it, now and then replaced by one of the wrong type."""
        if self._random.random() < 0.02:
            return self._random.choice(
                [
                    None,
                    [],
                    {},
                    True,
                    12,
                    "12",
                    [1, {"deep": [[None]]}],
                    {"a.b": {"": 1}},
                ]
            )
        if isinstance(value, dict):
            return {
                name: self._on_the_wire(member, name) for name, member in value.items()
            }
        if isinstance(value, list):
            return [self._on_the_wire(element) for element in value]
        return json.loads(value) if key == "answer_value" and value else value

    def _tries(self, make_body: Callable[[], dict]) -> list[dict]:
        bodies = self._several(
            lambda: self._or(
                json.dumps(make_body(), ensure_ascii=self._pick(False, True)),
                *_MALFORMED_BODIES,
            ),
            self._or(self._pick(1, 2), 0, 3, 3),
        )
        return [
            {"status_code": self._or(200, 500, None), "body": body} for body in bodies
        ]

    def _keyed_pages(self) -> list[dict]:
        def body() -> dict:
            total = self._or(self._pick(1200, 501, 500, 2), 0, -4, "7", 7.5, None)
            return {
                "total_count": total,
                "data": self._on_the_wire(
                    self._several(self._form, self._pick(6, 0, 1))
                ),
            }

        requests = [
            {"pull_id": pull, "page": page}
            for pull in range(14)
            for page in range(-1, 5)
        ]
        return [
            {**request, **reply} for request in requests for reply in self._tries(body)
        ]

    def _nested_pages(self) -> list[dict]:
        def body() -> dict:
            records = self._several(
                self._questionnaire, self._or(self._pick(2, 1, 3), 0)
            )
            return {
                "answer_count": self._or(self._pick(6, 2, 9), 0, "7", None),
                "answers": self._on_the_wire(records),
            }

        requests = [
            {"pull_id": pull, "survey_id": 1, "page_offset": at}
            for pull in range(14)
            for at in range(-1, 7)
        ]
        return [
            {**request, **reply} for request in requests for reply in self._tries(body)
        ]

    def _rating(self) -> dict:
        return {
            "id": self._id() // 3,
            "status": self._or("Complete", None, ""),
            "country": self._country(),
            "city": self._pick("Town", None, "", " Niš "),
            "survey": self._verdict(),
            "ticket_id": self._ticket(),
            "agent_name": self._agent(),
            "mscw_dttm": self._or(
                min(self._time(1), _DST_GAP_TIME),
                None,
                datetime(1969, 12, 31, 23, 59, 59, 500000),
            ),
        }

    def _answers(self) -> list[dict]:
        start = min(
            self._start(1),
            int(_DST_GAP_TIME.replace(tzinfo=UTC).timestamp()) - 3 * 3600,
        )
        response = {
            "id": self._id() // 2,
            "survey_id": self._pick(1, 1, 2, -5),
            "start_date": self._or(start, None, -(2**40)),
            "finish_date": self._or(
                start + self._random.randrange(300), None, start - 1
            ),
            "status": self._or("done", None),
            "ownerid_value": self._pick(1, 2, 3, None),
            "ticket_value": self._ticket(),
        }
        return self._several(
            lambda: {
                **response,
                "question_id": self._or(self._pick(9, 10, 11), None, -1),
                "question_name": self._or("Why", None, "Why ", ""),
                "answer_text": self._pick(None, *_TEXTS),
                "option_name": self._or(
                    self._pick("A", "A", "B:1"), None, "", "～", "😀"
                ),
            },
            self._random.randrange(1, 9),
        )

    def _line(self, number: int) -> dict:
        return {
            "id": self._or(str(self._id() // 3), None, "", "07"),
            "date_submitted": self._time_text(-60),
            "country": self._country(),
            "ticket_number": self._ticket(),
            "agent": self._agent(),
            "q22": BAD,
            "q28": self._pick("Wait", "Tone", "Bill", "Parcel", "", None),
            "q31": self._pick(*_TEXTS),
            "q30": self._pick(*_TEXTS),
            "load_date": self._pick(date(2024, 7, 31), date(2024, 8, 1), None),
            "batch_id": number // 400 - 1,
            "page": number // 20,
            "pos": number % 20,
        }

    def _path(self) -> str:
        return self._pick(
            "a/b/c.zip",
            "a/b/",
            "/a//x",
            "",
            "A/b/c.zip",
            "отчёты/a+b 100%.xlsx",
            "😀/x",
            *"pqrstuvw",
        )

    def _request(self) -> dict:
        return {"path": self._or(self._path(), None), "requested_at": self._time()}

    def _href(self) -> str:
        return f"https://files.invalid/{self._pick(*range(30))}"

    def _link(self) -> dict:
        body = json.dumps({"href": self._or(self._href(), "", None, 5, ["5"])}).replace(
            "/", self._pick("/", "\\/")
        )
        return {
            "path": self._path(),
            "status_code": self._or(200, 404),
            "body": self._or(body, *_MALFORMED_BODIES),
        }

    def _download(self) -> dict:
        content = self._pick(b"one", b"\x00\xff", b"", None)
        return {
            "href": self._or(self._href(), "5", ""),
            "status_code": self._pick(200, 404, None),
            "content": content,
        }
