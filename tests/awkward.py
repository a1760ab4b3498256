"""Generators for small source tables covering the edge cases that the schemas allow.

All names, notes and malformed values are synthetic. Values are sampled from short lists, so ties,
duplicates and join matches are frequent. One hot key accounts for about a third of each table.
"""

from __future__ import annotations

import random
from datetime import datetime, timedelta

from pledgeline.sources.schemas import SHEET_CELL_COLUMNS

NBSP = "\N{NO-BREAK SPACE}"
IDEOGRAPHIC_SPACE = "\N{IDEOGRAPHIC SPACE}"
ZERO_WIDTH_SPACE = "\N{ZERO WIDTH SPACE}"
# The letter sorts first in code point order; the emoji sorts first in UTF-16 order.
FULLWIDTH_A = "\N{FULLWIDTH LATIN SMALL LETTER A}"
EMOJI = "\N{SLIGHTLY SMILING FACE}"
ARABIC_ONE = "\N{ARABIC-INDIC DIGIT ONE}"

IDS = [
    "",
    " 7",
    "7 ",
    "007",
    "0",
    "00",
    "7.0",
    "a",
    "A",
    FULLWIDTH_A,
    EMOJI,
    *map(str, range(1, 70)),
]
RECRUITERS = [
    *[
        "ann",
        "Ann",
        " ANN ",
        "anne",
        "an",
        "nan",
        "nna",
        "änn",
        f"an{EMOJI}",
        "ann\t",
        "a",
        "b",
    ],
    *["web form"] * 8,
    *["", "  "],
]
VALID_DATES = [
    *["22-12-2024", "23-12-2024", "24-12-2024", "30-12-2024", "1-1-2025", "01-01-2025"],
    *["2-12-2024", "3-12-2024", "9-12-2024", "10-12-2024", "16-12-2024", "17-12-2024"],
    *["5-01-2025", "10-1-2025", "20-01-2025", "31-3-2025", "1-1-2021", "29-2-2024"],
    *["01-01-0001", "10-10-1582", "31-12-9999"],
]
INVALID_DATES = [
    *[
        "",
        " ",
        "?",
        " 1-1-2025",
        "1-1-2025 ",
        "1-1-2025\n",
        "001-1-2025",
        "1-1-25",
        "1-1-02025",
    ],
    *[
        "29-2-2025",
        "0-1-2025",
        "1-13-2025",
        "1-1-0000",
        "1-1-+2025",
        f"{ARABIC_ONE}-1-2025",
    ],
    *[
        "3/4/2025",
        "3.4.2025",
        "3-4/2025",
        "2025-01-05",
        "2025-1-5",
        "0000-01-01",
        "\t3/4/2025",
    ],
    *[
        "45658",
        "45658.9",
        " 45658.75 ",
        "-1.9",
        "-0.5",
        "45658.",
        ".5",
        "+45658",
        "4e4",
        "1.2025",
    ],
    *[
        "-693593",
        "-693594",
        "2958465.99",
        "2958466",
        "9" * 30,
        "0" * 30 + "5",
        "45658." + "9" * 30,
    ],
]
SHEET_TIMES = [
    *[
        "",
        "?",
        "1-1-2025 9:5",
        "01-01-2025 09:05",
        "1-1-2025 9:05:00",
        "1-1-2025 24:00",
    ],
    *[
        "1-1-2025 9:60",
        "1-1-2025  9:05",
        "1-1-2025",
        "30-3-2025 2:30",
        "31-2-2025 9:05",
    ],
]
AMOUNTS = [
    *[
        "750",
        "7,50",
        "7,5",
        "4.99",
        "499",
        "500",
        "1.250,00",
        "",
        " ",
        ",",
        " 5 ",
        "5 0",
        ". 5",
    ],
    *["-5", "+600", "-", "abc", "1e3", "\t5", "5\n", ARABIC_ONE, "0" * 20 + "9"],
    *["2147483647", "2147483648", "-2147483648", "-2147483649"],
]
NOTES = [
    *[
        "",
        " ",
        f"\t{NBSP}",
        "too dear",
        "Too  dear\n",
        f"too{IDEOGRAPHIC_SPACE}dear",
        "too dear!",
        "ÉÉN",
    ],
    *[
        f"\x1fmoved{ZERO_WIDTH_SPACE}",
        'said "no", twice',
        "back\\slash\\",
        "two\r\nlines",
        "cr\ronly",
    ],
    *["NULL", "#hash", FULLWIDTH_A, EMOJI, "long " * 3000],
]
CODES = [
    *["100", "200", "200", "200", "201", "202", "202", "203", "204", "208", "300"],
    *["400", "401", "401", "402", "403", "404", "405", "999", " 100", "555"],
]
FILE_NAMES = [
    *[
        "20250110-0900-1",
        " 20250110-0900-1 ",
        "20250110-0900-2",
        "20250111-1",
        "20250110",
    ],
    *[
        "20250230-1",
        "00000101-1",
        "2025011-1",
        "abc",
        "-1",
        "",
        "  ",
        "\t",
        f"{EMOJI * 9}-1",
    ],
]
TIMESTAMPS = [
    *[datetime(2025, 1, 10, 9)] * 6,
    datetime(2024, 12, 23),
    datetime(2024, 12, 30, 23, 50),
    datetime(2025, 1, 18, 12),
    datetime(2025, 1, 21),
    datetime(2024, 3, 31, 2, 30),
    datetime(2024, 10, 27, 2, 30),
    datetime(1969, 12, 31, 23, 50),
]
ONE_MICROSECOND = timedelta(microseconds=1)
TIME_OFFSETS = [
    offset + jitter
    for offset in (
        timedelta(minutes=n) for n in (0, 0, 0, -10, 10, 30, 60, 24 * 60, 48 * 60)
    )
    for jitter in (-ONE_MICROSECOND, timedelta(0), timedelta(0), ONE_MICROSECOND)
]

RESULT_CODES = [
    *[
        (18, code, code, f"Outcome {code} ")
        for code in ("100", "200", "201", "202", "203", "204")
    ],
    (18, "208", "208 ", "Gives elsewhere"),
    (18, "300", "300", "Relative"),
    (18, "300", "300", "Housemate"),
    (18, "400", "VM ", " Machine "),
    (18, "401", " GG", "Rang out"),
    (18, "401", " GG", "Rang out"),
    (18, "402", "IG", "Engaged"),
    (18, "403", "TB", "Later"),
    (18, "403", "tb", "Later"),
    (18, "404", "gg", "Old list\t"),
    (18, "405", None, None),
    (18, "999", "999", "Used up"),
    (18, None, "XX", "Draft"),
    (19, "555", "TB", "Other campaign"),
    (None, "555", "TB", "No campaign"),
]
BRANCHES = [
    *[None, "", " ", "North", " North\t"],
    *[f"{NBSP}South\x1c", f"{ZERO_WIDTH_SPACE}East", FULLWIDTH_A, EMOJI],
]


class _ValueSampler(random.Random):
    def maybe(self, values, nulls: float = 0.08):
        return None if self.random() < nulls else self.choice(values)

    def skewed(self, hot_value, values, nulls: float = 0.08):
        return hot_value if self.random() < 1 / 3 else self.maybe(values, nulls)

    def moment(self):
        return self.maybe([self.choice(TIMESTAMPS) + self.choice(TIME_OFFSETS)])

    def date_text(self) -> str:
        return self.choice(VALID_DATES if self.random() < 0.7 else INVALID_DATES)

    def with_copies(self, rows: list[dict]) -> list[dict]:
        duplicates = [dict(row) for row in self.choices(rows, k=len(rows) // 4)]
        return self.sample(rows + duplicates, len(rows) + len(duplicates))

    def cell(self, col_name: str | None) -> str:
        if col_name == "result_id":
            return self.skewed("", IDS[:55] + ["only in a sheet"], nulls=0)
        if col_name == "recruited_on":
            return self.date_text()
        if col_name == "manual_note":
            return self.skewed("", NOTES, nulls=0)
        choices = {
            "recruiter": RECRUITERS,
            "last_called_at": SHEET_TIMES,
            "status": [*CODES, "VM", "GG", "IG", "TB", "gg", ""],
            "dropped": ["Ja", "Nee", "Loopt nog", "Loopt nog", "loopt nog"],
        }
        return self.choice(choices.get(col_name, ["", "750.0", "007", " x "]))


def _assign_keys(rows: list[dict], key: str, first: int, step: int = 1) -> list[dict]:
    return [{**row, key: first + i * step} for i, row in enumerate(rows)]


def _generate_grids(sampler: _ValueSampler) -> list[dict]:
    edge_case_headers = [
        None,
        "",
        "",
        "a",
        "a",
        "a",
        "a.1",
        "a.1",
        ".1",
        "Result_id",
        "status",
        "amount",
    ]
    rows = []
    for name, num_lines in {
        "big": 90,
        "B": 20,
        "": 20,
        FULLWIDTH_A: 20,
        EMOJI: 20,
        "bare": 0,
    }.items():
        header = [
            "result_id",
            "recruited_on",
            *sampler.sample([*SHEET_CELL_COLUMNS, *edge_case_headers], 22),
        ]
        sampler.shuffle(header)
        line_no = sampler.randint(-3, 3)
        rows.append({"sheet_name": name, "line_no": line_no, "cells": header})
        for _ in range(num_lines):
            line_no += sampler.choice([1, 1, 1, 7, 10**12])
            cells = [
                sampler.choice(IDS) if h == "result_id" else sampler.cell(h)
                for h in [*header, "x"]
            ]
            cells = [sampler.maybe([cell]) for cell in cells][
                : sampler.choice([0, 12, 20, 24, 24, 25])
            ]
            rows.append({"sheet_name": name, "line_no": line_no, "cells": cells})
    rows.append({"sheet_name": "headless", "line_no": 1, "cells": []})
    rows.append({"sheet_name": "headless", "line_no": 2, "cells": ["7", "1-1-2025"]})
    return sampler.sample(rows, len(rows))


def _apply_random_edits(sampler: _ValueSampler, sheet: list[dict]) -> list[dict]:
    """Simulate manual edits by overwriting cells and deleting, duplicating and reordering rows."""
    rows = []
    for row in sheet:
        edited_cols = sampler.sample(
            SHEET_CELL_COLUMNS, sampler.choice([0, 0, 0, 1, 3])
        )
        rows += [
            row | {name: sampler.cell(name) for name in edited_cols}
        ] * sampler.choice([0, 1, 1, 1, 2])
    return _assign_keys(sampler.sample(rows, len(rows)), "row_pos", first=2)


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate all source tables as lists of rows, keyed by table name."""
    sampler = _ValueSampler(seed)
    lead_keys = range(-2, 320)
    call_keys = range(-2, 520)
    projects = [41, 41, 41, 42]
    leads = [
        {
            "result_id": sampler.skewed("", IDS),
            "recruiter": sampler.maybe(RECRUITERS),
            "recruited_on_raw": sampler.maybe([sampler.date_text()]),
            "amount_raw": sampler.maybe(AMOUNTS),
            "amount_override_raw": sampler.maybe(AMOUNTS, nulls=0.5),
            "note": sampler.maybe(NOTES),
            "eligibility_marker": sampler.maybe(["", "1"]),
            "sys_status": sampler.maybe([1, 2, 2, 3, 0]),
            "last_result_code": sampler.maybe(CODES),
            "last_call_pk": sampler.skewed(5, [*range(120), 9_999]),
            "imported_at": sampler.moment(),
        }
        for _ in range(240)
    ]
    calls = [
        {
            "lead_pk": sampler.skewed(1, [*lead_keys, *list(range(12)) * 12]),
            "agent_pk": sampler.skewed(1, range(14)),
            "project_pk": sampler.maybe(projects),
            "finished_at": sampler.moment(),
        }
        for _ in range(400)
    ]
    recordings = [
        {
            "call_pk": sampler.skewed(5, [*call_keys[::5], *list(range(40)) * 4]),
            "project_pk": sampler.maybe(projects),
            "ended_at": sampler.skewed(TIMESTAMPS[0], [sampler.moment()]),
            "file_name": sampler.maybe(FILE_NAMES),
        }
        for _ in range(300)
    ]
    orders = [
        {
            "external_id": sampler.skewed("", [*IDS[:60], "manual"]),
            "branch_id": sampler.maybe(range(len(BRANCHES) + 1)),
            "client_project_id": sampler.maybe([1, 1, 1, 1, 2, 2, 3, 4, 5, 6]),
            "order_status_id": sampler.maybe(range(1, 8)),
            "ordered_at": sampler.moment(),
        }
        for _ in range(300)
    ]
    sheet = [
        {name: sampler.cell(name) for name in SHEET_CELL_COLUMNS} for _ in range(200)
    ]
    sheet += [dict.fromkeys(SHEET_CELL_COLUMNS, "") for _ in range(3)]
    agents = [
        {
            "first_name": sampler.maybe([" Eva", "Zoë\t", ""], nulls=0.2),
            "infix": sampler.maybe(["", "  ", "van der ", "\t"], nulls=0.3),
            "last_name": sampler.maybe(["Proef ", f"{NBSP}Test"], nulls=0.2),
        }
        for _ in range(16)
    ]
    code_columns = ("campaign_id", "result_code", "export_code", "caption")
    tables = {
        "leads": _assign_keys(sampler.with_copies(leads), "lead_pk", first=-2),
        "calls": _assign_keys(sampler.with_copies(calls), "call_pk", first=-2),
        "recordings": sampler.with_copies(recordings),
        "agents": _assign_keys(agents, "agent_pk", first=1),
        "result_codes": [dict(zip(code_columns, row)) for row in RESULT_CODES],
        "crm_orders": sampler.with_copies(orders),
        "branches": _assign_keys([{"name": name} for name in BRANCHES], "id", first=0),
        "client_projects": _assign_keys(
            [{"client_id": c} for c in (11, 11, 12, None, 99)], "id", 1
        ),
        "crm_clients": [{"id": 11}, {"id": 12}],
        "order_statuses": [{"id": status} for status in (1, 2, 4, 5, 6)],
        "report_sheet": _assign_keys(
            sampler.with_copies(sheet), "row_pos", first=2, step=3
        ),
        "sheet_grids": _generate_grids(sampler),
    }
    return tables | {
        "report_sheet_edited": _apply_random_edits(sampler, tables["report_sheet"])
    }
