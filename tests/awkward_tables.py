"""Generate small input tables in which nearly every row is an edge case.

All data, including the corrupted text, is synthetic.
"""

import csv
import io
import json
import random
from collections.abc import Iterator
from datetime import date, datetime, timedelta
from itertools import product
from pathlib import Path

from quotemill.defaults import BENCHMARK, DEFAULT_MACRO_SERIES
from quotemill.schemas import BAR_FIELDS
from quotemill.sources import cache_bundles as bundles
from tests.helpers import parse_utc_timestamp, month_end, write_table

EDGE_CASE_CODES = [
    "SH.000300",
    "sz.1 ",
    " ",
    'q"uo,te',
    "line\nbreak",
    "股票",
    "～",
    "\U0001f600",
]
STOCKS = [f"sz.{n}" for n in range(14)] + EDGE_CASE_CODES
SERIES = [*DEFAULT_MACRO_SERIES, "dgs10", "FLAT", "LINE", "SPARSE", "A.B", "利率"]
INDUSTRIES = ["K货币金融服务"] * 5 + ["Steel"] * 4 + ["steel", " ", "", None]
INVALID_NUMBERS = [
    None,
    "",
    " ",
    "--",
    "NaN",
    "Infinity",
    "12.5d",
    "3f",
    "1,204.5",
    "0x1p3",
    "1e999",
]
INVALID_NUMBERS += ["\t7", "7\n", "1_000", ".", "e5", "1e", "+-1", "１２", "停牌"]
INVALID_DATES = [
    None,
    "",
    "date",
    "2024-02-30",
    "2023-02-29",
    "2024-13-01",
    "2024-01",
    "2024",
    "待定",
]
INVALID_DATES += ["2024-01-02 09:30", "2024-01/02", "24-01-02", "2024012", "0000-01-01"]
INVALID_DATES += ["2024-01-02\n", "2024-01-02T", "+2024-01-02"]
INVALID_BODIES = [None, "", "null", "[]", "{}", "<html>", '{"observations":null}']
INVALID_BODIES += [
    '{"observations":{}}',
    '{"observations":"[]"}',
    '{"observations":[1]}',
]
INVALID_BODIES += ['{"observations":[]}', '{"observations":[null]}']
INVALID_BODIES += ['{"observations":[]} x', "{'observations':[]}"]
INVALID_BODIES += [
    '[{"observations":[]}]',
    '{"observations":[{"date":"2024-1-2","value":"1"}]}',
]

FIRST_DAY = date(2023, 10, 1)


def write_edge_case_tables(output_dir: Path, seed: int) -> None:
    generator = _EdgeCaseGenerator(seed)
    for name in (
        "stock_price",
        "stock_info",
        "macro_data",
        "update_log",
        "watchlist",
        "series_pairs",
        "raw_bars",
        "raw_profiles",
        "macro_payloads",
        "provider_responses",
        "cache_files",
    ):
        rows = list(getattr(generator, name)())
        generator.shuffle(rows)
        write_table(output_dir, name, rows)


class _EdgeCaseGenerator(random.Random):
    def sometimes(self, default, alternatives: list, probability: float = 0.1):
        return self.choice(alternatives) if self.random() < probability else default

    def landing_time(self) -> datetime:
        seconds = self.choice([0, 899, 900, 57_600, 86_399])
        return parse_utc_timestamp("2025-01-06") + timedelta(
            days=self.randrange(4), seconds=seconds
        )

    def date_text(self, day: date) -> str | None:
        y, m, d = day.timetuple()[:3]
        variants = [
            str(day),
            f" {day} ",
            f"{y}-{m}-{d}",
            f"{y}/{m}/{d}",
            f"{day:%Y%m%d}",
        ]
        return self.sometimes(self.choice(variants), INVALID_DATES)

    def number_text(self) -> str | None:
        n = self.randint(9, 12)
        variants = [f"{n}", f"{n}.", f" +{n}.0 ", f".{n}E2", f"{n}0e-1", "0", "-0"]
        return self.sometimes(self.choice(variants), INVALID_NUMBERS)

    def bar_cells(self, code: str | None) -> dict:
        day = FIRST_DAY + timedelta(days=self.randrange(200, 420))
        day = self.sometimes(
            day, [date(2009, 12, 31), date(2025, 1, 10), date(2025, 1, 11)], 0.02
        )
        record = {name: self.number_text() for name in BAR_FIELDS}
        return record | {
            "date": self.date_text(day),
            "code": self.sometimes(code, [None, "", "x"]),
        }

    def profile_cells(self, code: str | None) -> dict:
        names = [
            "银行",
            'say "hi", twice',
            " padded ",
            "two\r\nlines",
            "Crédit",
            "",
            None,
        ]
        values = (
            code,
            self.choice(names),
            self.date_text(FIRST_DAY),
            self.choice(INDUSTRIES),
        )
        return dict(zip(bundles.PROFILE_FIELDS, (*values, self.number_text())))

    def record_set(self, records: list[dict], fields) -> tuple[list, list]:
        header = self.sample([*fields, "extra"], len(fields) + 1)
        header = self.sometimes(header, [header[1:], [*header, header[0]]], 0.15)
        rows = [[record.pop(name, "other") for name in header] for record in records]
        return header, [
            self.sometimes(row, [row[:3], [*row, "surplus"]]) for row in rows
        ]

    def stock_price(self) -> Iterator[tuple]:
        market_returns = [self.gauss(0, 0.02) for _ in range(400)]
        for code in [BENCHMARK, "", *STOCKS[:-2]]:
            start = self.randrange(60)
            length = self.choice([1, 2, 25, 150, 300, 340, 340, 340])
            if code == BENCHMARK:
                start, length = 20, 330
            price = 10.0
            beta = self.choice([0, 0.5, 1, 1, 2, -1])
            for offset in range(start, start + length):
                day = FIRST_DAY + timedelta(days=offset)
                if code != STOCKS[0]:
                    daily_return = beta * market_returns[offset] + self.gauss(0, 0.012)
                    price *= self.sometimes(1 + daily_return, [0.5, 0.8, 1.2, 2], 0.02)
                if self.random() < (
                    0.95 if day.weekday() > 4 or 100 < offset < 112 else 0.07
                ):
                    continue
                prices = self.sometimes(
                    [price * 1.001, price * 1.01, price * 0.99], [[price] * 3]
                )
                measures = (*prices, price, float(self.randrange(1, 10_000)), price)
                yield code, day, *(
                    self.sometimes(m, [None, 0.0, -1.0], 0.03) for m in measures
                )

    def stock_info(self) -> Iterator[tuple]:
        for code in [BENCHMARK, "profile only", *STOCKS[:-4]]:
            list_date = date(2025, 1, 10) - timedelta(
                days=self.choice([3649, 3650, 3651])
            )
            name = self.choice(["名", "", None])
            industry = self.choice(INDUSTRIES)
            yield code, name, industry, self.sometimes(list_date, [None]), self.choice(
                [1e9, None]
            )

    def macro_data(self) -> Iterator[tuple]:
        for series in SERIES[:-1]:
            level = 2.0
            for month in range(self.randint(1, 12), self.randint(84, 96)):
                level += self.choice([-0.25, 0, 0, 0.25, self.gauss(0, 0.3)])
                value = {"FLAT": 1.1, "LINE": 0.1 * month}.get(series)
                if self.random() > (0.9 if series == "SPARSE" else 0.05):
                    value = value or self.sometimes(level, [None, 0.0], 0.06)
                    yield month_end(2017, month), series, value
        yield month_end(1999, 6), "ANCIENT", None

    def update_log(self) -> Iterator[tuple]:
        notes = ["fallback: x", "Fallback: x", " skip", "skipped", "fallback", "", None]
        for n in range(40):
            table_name = self.choice(["stock_price", "macro_data"])
            yield 3 * n, self.landing_time(), table_name, self.randrange(
                9
            ), self.choice(notes)

    def watchlist(self) -> Iterator[tuple]:
        return ((code,) for code in [BENCHMARK, "no data", *self.choices(STOCKS, k=40)])

    def series_pairs(self) -> Iterator[tuple]:
        for pair_id in range(40):
            series_a, series_b = self.choices([*SERIES, "FEDFUNDS", "FEDFUNDS"], k=2)
            yield pair_id - 3, self.sometimes(
                self.choice(["spread", "cycle"]), ["Cycle"]
            ), series_a, series_b

    def raw_bars(self) -> Iterator[tuple]:
        for seq in range(-5, 4_000):
            record = self.bar_cells(
                self.sometimes(self.choice(STOCKS), [BENCHMARK], 0.3)
            )
            yield seq, seq // 50, self.landing_time(), "stock", *record.values()

    def raw_profiles(self) -> Iterator[tuple]:
        for seq in range(50):
            yield seq, *self.profile_cells(
                self.choice([*STOCKS, None, "unlisted"])
            ).values()

    def macro_payloads(self) -> Iterator[tuple]:
        bodies = [(self.choice(SERIES), body) for body in INVALID_BODIES]
        for series in [*SERIES, "ANCIENT"] * 5:
            start = date(
                1999 if series == "ANCIENT" else self.choice([2024, 2024, 2025]), 3, 1
            )
            observations = [
                {
                    "date": str(start + timedelta(days=15 * self.randrange(36))),
                    "value": self.choice(
                        [self.number_text(), self.random(), ".", True, [1]]
                    ),
                }
                for _ in range(self.randint(1, 14))
            ]
            body = json.dumps(
                {"observations": observations, "count": len(observations)}
            )
            bodies.append(
                (series, self.sometimes(body, [body[:-1], body.replace("-16", "-32")]))
            )
        for payload_id, (series, body) in enumerate(bodies):
            yield from [(payload_id, series, self.landing_time(), body)] * self.randint(
                1, 2
            )

    def provider_responses(self) -> Iterator[tuple]:
        kinds = ["bars", "basic", "industry"]
        for run_id, code, kind in product(range(4), [BENCHMARK, *STOCKS], kinds):
            for attempt in self.sample(
                range(1, 5), 4 if code == BENCHMARK else self.randrange(4)
            ):
                error_code = self.choice(["0", "0", "0", "00", "9", "", None])
                if code == BENCHMARK:
                    error_code = "0" if attempt > run_id else "9"
                make_record = self.bar_cells if kind == "bars" else self.profile_cells
                header, records = self.record_set(
                    [make_record(code) for _ in range(self.choice([0, 2, 30]))],
                    make_record(code),
                )
                records = self.sometimes(
                    [self.sometimes(r, [None]) for r in records], [None]
                )
                message = self.choice(["忙", "", None])
                header = self.sometimes(header, [None])
                response = (self.landing_time(), error_code, message, header, records)
                row = (run_id, code, kind, attempt, *response)
                yield from [row] * self.randint(1, 2)

    def cache_files(self) -> Iterator[tuple]:
        for bundle_id in range(16):
            series = self.sample(SERIES, 3)
            records_by_file = {
                bundles.INDEX_FILE: [self.bar_cells(BENCHMARK) for _ in range(60)],
                bundles.STOCK_FILE: [
                    self.bar_cells(c) for c in [BENCHMARK, *STOCKS] * 9
                ],
                bundles.PROFILE_FILE: [
                    self.profile_cells(c) for c in self.choices(STOCKS, k=9)
                ],
                bundles.LOG_FILE: [
                    {"status": s} for s in ["failed", "Failed", "success", None]
                ],
                bundles.MACRO_FILE: [
                    {"date": self.date_text(month_end(2024, self.randint(1, 5)))}
                    | {name: self.number_text() for name in [*series, ""]}
                    for _ in range(8)
                ],
            }
            for file_name, records in records_by_file.items():
                header, rows = self.record_set(records, list(records[0]))
                buffer = io.StringIO()
                lines = self.sometimes(
                    [[], header, *rows[:2], [], *rows[2:]], [[], [header]], 0.06
                )
                csv.writer(
                    buffer, lineterminator=self.choice(["\n", "\r\n"])
                ).writerows(lines)
                encoding = self.choice(
                    ["utf-8", "utf-8-sig", "gbk", "gb18030", "latin1"]
                )
                if self.random() > 0.03:
                    yield bundle_id, file_name, buffer.getvalue().encode(
                        encoding, "replace"
                    )
