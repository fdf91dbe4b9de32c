"""Generate an export full of edge cases: nulls, ties, duplicates, inconsistent formatting and malformed files.

All data is synthetic, including the deliberately corrupted JSON and CSV.
"""

import json
import random
from datetime import datetime, timedelta
from pathlib import Path

from hirelake.feeds import FEEDS, Feed
from tests.exports import file_text, to_epoch_millis, make_posting, write_export

_MILLIS_PER_DAY = 24 * 60 * 60 * 1000
_UNPARSEABLE_VALUES = [
    None,
    "",
    " ",
    "n/a",
    "NaN",
    "Infinity",
    "45,000",
    "1d",
    "0x10",
    "\t7",
]
_JOB_IDS = [*range(1, 45), -3, 0, 2**53 + 1, 2**53 + 2, 2**63 - 1]
_COMPANY_IDS = [*range(1, 16), 1, 1, 1, 1, 1, 1, -2, 2**40]
_TITLES = [
    "Cook",
    "Cook",
    "cook",
    " Cook ",
    "Nurse",
    "NURSE",
    "Café Host",
    "Café Host",
    "Ａ",
    "🚀",
    "\t",
]
_WORK_TYPES = ["Full-time", "Full-time", "full-time", "Contract", "", None]
_SPECIALITIES = [
    "design",
    "Design ",
    "print",
    "audit",
    "tax",
    "law",
    "ÉTUDES",
    "études",
    " ",
    None,
]


def write_edge_case_export(folder: Path, seed: int = 0) -> str:
    generator = _RandomRowGenerator(seed)
    row_counts = {"job_postings": 260, "companies": 30, "company_industries": 40}
    tables = {
        feed.name: generator.rows(feed, row_counts.get(feed.name, 200))
        for feed in FEEDS
    }
    for feed in FEEDS:
        if feed.is_json:
            valid_json = json.dumps(tables[feed.name][0])
            tables[feed.name] += ["", "null", "7", '"text"', "{}"]
            tables[feed.name] += [
                f"[{valid_json}]",
                valid_json[:-1],
                f"{valid_json} x",
                f" {valid_json}\n",
            ]
    return write_export(
        folder, [file for feed in FEEDS for file in generator.files(feed)], **tables
    )


class _RandomRowGenerator(random.Random):
    """Random row generator. Each method named after a feed generates one row for that feed."""

    def rows(self, feed: Feed, count: int) -> list:
        rows = [getattr(self, feed.name)() for _ in range(count)]
        if feed.is_json:
            rows = [
                {name: value for name, value in row.items() if self.random() > 0.05}
                for row in rows
            ]
        return rows + self.choices(rows, k=count // 10 + 1)

    def files(self, feed: Feed) -> list[tuple[str, datetime, str]]:
        base_text = file_text(feed, self.rows(feed, 12))
        contents = {
            f"a/{feed.file_name}": base_text,
            f"a again/{feed.file_name}": base_text,
            feed.file_name: file_text(feed, self.rows(feed, 8), "\r\n"),
            f"day=1/é+%20[x]{{y}}/{feed.file_name}": file_text(
                feed, self.rows(feed, 8)
            ),
            f"2024-07-01T10:30/{feed.file_name}": file_text(feed, self.rows(feed, 2)),
            f"_late/{feed.file_name}": file_text(feed, self.rows(feed, 4)),
            f"broken/{feed.file_name}": (
                base_text[:-3] if feed.is_json else f"{base_text}\nshort\n{'x,' * 30}\n"
            ),
            f"no_records/{feed.file_name}": file_text(feed, []),
            f"no_bytes/{feed.file_name}": "",
            f"a/{feed.file_name}.bak": base_text,
            f"a/{feed.file_name.upper()}": base_text,
        }
        start = datetime(2024, 7, 1)
        return [
            (path, start + timedelta(days=self.randrange(4) * 9), text)
            for path, text in contents.items()
        ]

    def job_postings(self) -> dict:
        def random_salary() -> str | None:
            valid = ["18.5", " 40000 ", "52000.0", "6.5E4", "9e5", ".5"]
            return self.choice([None] * 12 + valid * 3 + ["0", "-5", "NaN"])

        return make_posting(
            self._spelled(_JOB_IDS),
            company_name=self.choice(
                [self._spelled(_COMPANY_IDS + [99])] * 8 + ["Acme", " acme", "Solo"]
            ),
            title=self.choice(_TITLES * 3 + ["", "  ", None]),
            description=self.choice(
                [None, "", 'Say "hi",\nthen \\ leave.\r\n', "日本語 " * 40]
            ),
            min_salary=random_salary(),
            med_salary=random_salary(),
            max_salary=random_salary(),
            pay_period=self.choice(
                ["YEARLY", "YEARLY", " hourly", "MONTHLY", "WEEKLY", "ONCE", None]
            ),
            currency=self.choice(["USD", "USD", "usd", None]),
            formatted_work_type=self.choice(_WORK_TYPES),
            formatted_experience_level=self.choice(["Senior", "Entry", None]),
            location=self.choice(["Ashby, AB", "Ashby, AB", "ashby, ab", None]),
            applies=self._spelled([0, 1, 5, 40, -1]),
            views=self._spelled([0, 5, 5, 30, -2]),
            original_listed_time=self._time(),
            listed_time=self._time(),
            expiry=self._time(),
            closed_time=self.choice([None, self._time()]),
            remote_allowed=self.choice(["1", "0", "1.0", " 1", "true", None]),
            sponsored=self._flag(),
        )

    def benefits(self) -> tuple:
        return (
            self._spelled(_JOB_IDS),
            self._flag(),
            self.choice(["Dental", "dental", "Gym", "Meals", "", " ", None]),
        )

    def employee_counts(self) -> tuple:
        return (
            self._spelled(_COMPANY_IDS),
            self._spelled([0, 8, 90, -1]),
            self._spelled([0, 3, 70, -1]),
            self._time(),
        )

    def job_skills(self) -> tuple:
        return self._spelled(_JOB_IDS + [777]), self.choice(
            ["IT", "it", " IT", "SALE", "ENG", "", "Ａ", "🚀", None]
        )

    def companies(self) -> dict:
        return {
            "company_id": self._json_id(list(dict.fromkeys(_COMPANY_IDS))),
            "name": self.choice(
                ["Acme", "ACME ", "Solo", "Bravo", "Céleste", "Dune", "", None]
            ),
            "description": self.choice(["Line one\nline two", None]),
            "company_size": self.choice(
                [*range(8), 3.0, "3", 9, -1, 2.5, "large", 2**31, None]
            ),
            "country": self.choice(["FR", "0", None]),
            "city": self.choice(["Ashby", " ashby", "Brill", "", None]),
            "zip_code": self.choice(["00123", 123, None]),
            "url": self.choice(
                [
                    f"https://{self.randrange(25)}.example",
                    "HTTPS://1.example ",
                    "",
                    None,
                ]
            ),
            **self.choice(
                [
                    {},
                    {},
                    {"Name": "other"},
                    {"tags": ["a", 1]},
                    {"extra": {"company_id": 5}, "ok": True},
                ]
            ),
        }

    def company_industries(self) -> dict:
        return {
            "company_id": self._json_id(_COMPANY_IDS),
            "industry": self.choice(["Food", "food", "Care", "", None]),
        }

    def company_specialities(self) -> dict:
        return {
            "company_id": self._json_id(_COMPANY_IDS),
            "speciality": self.choice(_SPECIALITIES),
        }

    def job_industries(self) -> dict:
        return {
            "job_id": self._json_id(_JOB_IDS + [777]),
            "industry_id": self._json_id([1, 1, 2, 10, 2**33]),
        }

    def _spelled(self, numbers: list[int]) -> str | None:
        number = self.choice(numbers)
        if self.random() < 0.1:
            return self.choice([*_UNPARSEABLE_VALUES, f"{number}.5"])
        return self.choice(["{}", "{}", "{}.0", " {} ", "{}E0"]).format(number)

    def _json_id(self, numbers: list[int]) -> object:
        number = self.choice(numbers)
        return self.choice(
            [number] * 4
            + [self._spelled([number]), float(number) if number < 2**53 else number]
        )

    def _time(self) -> str | None:
        day = int(to_epoch_millis("2023-12-25")) + _MILLIS_PER_DAY * self.choice(
            [0, 0, 1, 6, 7, 14, 30, 31, 60, 61, 100]
        )
        extreme = int(
            to_epoch_millis(
                self.choice(["0001-01-01", "1582-10-10", "9999-11-30T23:59:59.999"])
            )
        )
        return self._spelled(
            [day, day, day, day - 1, day + 1, day + _MILLIS_PER_DAY // 2] * 3
            + [day // 1000, -1, extreme]
        )

    def _flag(self) -> str | None:
        return self.choice(["1", "0", " YES", "f", "1.0", "maybe", None])
