"""Generate a small dataset of edge cases.

All data is synthetic, including the malformed lines. Values are sampled from small pools so that
nulls, duplicates, ties and boundary values occur frequently.
"""

import csv
import io
import json
import random
from datetime import date
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from stridebeat import schemas
from stridebeat.functions.times import DAY_MS, HOUR_MS
from stridebeat.sources.datasets import DATASETS

DECEMBER_FIRST_MS = 1_733_011_200_000

TITLES = [
    "Velmora Tesk Undari",
    "VELMORA TESK UNDARI",
    " Velmora Tesk Undari ",
    "Écho",
    "écho",
    'Say "when", \\now',
    "～ wave",
    "\U0001f3b5 note",
    "1:2",
    "",
    None,
]
ARTISTS = ["Ash", "Ash", "Ash", "ASH ", "Birch", "#1", " ", "", None]
LENGTHS = [200.0, 200.0, 200.5, 199.5, 201.0, 201.25, 223.5, 224.0, 0.0, -3.0, None]
USER_IDS = ["7", "7", "7", "10", "10", "11", "12", "13", "010", "", None]
EMAILS = [f"{name}@example.test" for name in "aaabcdefgA"] + ["", None]
SERIALS = ["s1", "s1", "s2", "s3", "s4", "s5", "S1", " s1", "", None]
PAGES = ["NextSong"] * 9 + [
    "nextsong",
    "Home",
    "Login",
    "Upgrade",
    "Submit Upgrade",
    "Error",
    None,
]
LOG_DATES = [
    date(2024, 11, 14),
    date(2024, 11, 15),
    date(2024, 11, 30),
    date(2024, 12, 1),
    date(2024, 12, 15),
    date(2024, 12, 16),
    date(2025, 1, 1),
]
EVENT_TIMES = [None, 0, -1, -1500, 1_733_011_200] + [
    DECEMBER_FIRST_MS + days * DAY_MS + ms
    for days in (-16, 0, 1, 30)
    for ms in (-1, 0, 1, 999, 1000, HOUR_MS, 7 * HOUR_MS, 13 * HOUR_MS)
]
READING_TIMES = [None, 0, -1, -DAY_MS] + [
    DECEMBER_FIRST_MS + days * DAY_MS + ms
    for days in (-2, 0, 19)
    for ms in (-251, -250, -1, 0, 250, 500, 60_500, 120_501)
]


class _DataGenerator:
    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.pick = self.random.choice

    def many(self, make_row, count: int) -> list[dict]:
        rows = [make_row() for _ in range(count)]
        return rows + self.random.choices(rows, k=count // 5)

    def event(self) -> dict:
        pick = self.pick
        return {
            "artist": pick(ARTISTS),
            "auth": pick(["Logged In", None]),
            "firstname": pick(["Ida", "Ida", "Åke", "", None]),
            "gender": pick(["F", "F", "É", None]),
            "iteminsession": pick([0, 1, 2, 3, 4, 4, 10, 2**31 - 1, -(2**31), None]),
            "lastname": pick(["Roe", "Roe", "roe", None]),
            "length": pick(LENGTHS),
            "level": pick(["free", "free", "paid", "paid", "", None]),
            "location": pick(["Here, XX", "Here, XX", "é" * 128, "é" * 129, None]),
            "method": "PUT",
            "page": pick(PAGES),
            "registration": pick([1.7e12, None]),
            "sessionid": pick([182, 182, 338, 5, 2**40, -1, None]),
            "song": pick(TITLES),
            "status": pick([200, None]),
            "ts": pick(EVENT_TIMES),
            "useragent": pick(['"Agent/1"', None]),
            "userid": pick(USER_IDS),
            "log_date": pick(LOG_DATES),
        }

    def song(self) -> dict:
        pick = self.pick
        return {
            "num_songs": pick([1, 1, 2, None]),
            "artist_id": pick(["A1", "A1", "A2", "", None]),
            "artist_latitude": pick([1.5, 0.0, None]),
            "artist_longitude": pick([-1e-7, None]),
            "artist_location": pick(["There", "", None]),
            "artist_name": pick(ARTISTS),
            "song_id": pick(["S1", "S2", "S3", "s1", "", None]),
            "title": pick(TITLES[:-4] + TITLES[-2:]),
            "duration": pick(LENGTHS),
            "year": pick([0, 1999, None]),
        }

    def customer(self) -> dict:
        pick = self.pick
        return {
            "customername": pick(["Ida Roe", 'line\nbreak "quoted"', "", None]),
            "email": pick(EMAILS),
            "phone": pick(["5550100", None]),
            "birthday": pick(["1990-02-30", None]),
            "serialnumber": pick(SERIALS),
            "registrationdate": pick([1, None]),
            "lastupdatedate": pick(
                [1, 2, DECEMBER_FIRST_MS - 30 * DAY_MS, DECEMBER_FIRST_MS, None]
            ),
            "sharewithresearchasofdate": pick([DECEMBER_FIRST_MS] * 4 + [-5, 0, None]),
            "sharewithpublicasofdate": pick([9, 0, None]),
            "sharewithfriendsasofdate": pick([9, 0, None]),
        }

    def phone_reading(self) -> dict:
        axes = {axis: self.pick([0.1, -0.25, 0.0, 4.0, 1e-7, None]) for axis in "xyz"}
        user = self.pick([*EMAILS, "stranger@example.test"])
        return {"user": user, "timestamp": self.pick(READING_TIMES), **axes}

    def trainer_reading(self) -> dict:
        return {
            "sensorreadingtime": self.pick(READING_TIMES),
            "serialnumber": self.pick([*SERIALS, "unsold"]),
            "distancefromobject": self.pick([200, 250, 0, -1, None]),
        }

    def json_text(
        self,
        record: dict,
        source_field_names: dict[str, str],
        indent: int | None = None,
    ) -> str:
        """Serialize a record as JSON, randomly mutating or corrupting it about half of the time."""
        fields = {
            source_field_names.get(key, key): value for key, value in record.items()
        }
        key = self.pick(list(fields))
        mutation = self.random.randrange(14)
        if mutation == 0:
            fields[key] = self.pick(
                ["12", 12, 1.5, 1e30, 2**31, 2**63, True, [], {"page": "x"}]
            )
        elif mutation == 1:
            del fields[key]
        elif mutation == 2:
            fields[key.upper()] = fields.pop(key)
        elif mutation == 3:
            fields |= {
                "extra": {key: [1]},
                "flag": True,
                "tags": [],
                "size": self.pick([1, 1.5]),
            }
        text = json.dumps(fields, ensure_ascii=self.pick([True, False]), indent=indent)
        malformed = [
            text[:-1],
            text + text,
            text + " x",
            f"[{text}]",
            "null",
            "junk",
            "",
            " \t",
        ]
        return {4: self.pick(malformed), 5: f"  {text}\t"}.get(mutation, text)

    def csv_text(self) -> str:
        event = self.event()
        fields = [event[name] for name in schemas.CSV_EVENT.names]
        mutation = self.random.randrange(8)
        if mutation == 0:
            numeric_edge_cases = [
                "1.73080E+12",
                "1.5",
                "n/a",
                " 4",
                "+4",
                "004",
                "NaN",
                str(2**63),
            ]
            fields[self.pick([4, 6, 11, 12, 14, 15, 16])] = self.pick(
                numeric_edge_cases
            )
        buffer = io.StringIO()
        quoting = self.pick([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        csv.writer(buffer, quoting=quoting, lineterminator="").writerow(fields)
        text = buffer.getvalue()
        malformed = [text + ",", text[:20], 'a"b' + text, text + '"', "", "  "]
        return self.pick(malformed) if mutation == 1 else text

    def lines(
        self, paths: list[str], texts: list[str], header: str | None = None
    ) -> list[dict]:
        lines_by_path = {path: [] if header is None else [header] for path in paths}
        for text in texts:
            lines_by_path[self.pick(paths[1:])].append(text)
        return [
            {"file_path": path, "line_no": line_no, "line": line}
            for path, file_lines in lines_by_path.items()
            for line_no, line in enumerate(file_lines, start=1)
        ]


def make_edge_case_tables(seed: int = 0) -> dict[str, list[dict]]:
    generator = _DataGenerator(seed)
    events = generator.many(generator.event, 700)
    songs = generator.many(generator.song, 90)
    landing_records = {
        "customer": generator.many(generator.customer, 24),
        "accelerometer": generator.many(generator.phone_reading, 200),
        "step_trainer": generator.many(generator.trainer_reading, 150),
    }
    event_json_lines = [
        generator.json_text(
            {key: row[key] for key in schemas.EVENT.names},
            schemas.EVENT_SOURCE_FIELD_NAMES,
        )
        for row in events
    ]
    landing_lines = [{"file_path": "elsewhere/x.json", "line_no": 1, "line": "junk"}]
    for entity, rows in landing_records.items():
        paths = [
            f"{entity}/landing/2024-{month}/part {month}+.json"
            for month in (10, 11, 12)
        ]
        landing_lines += generator.lines(
            paths, [generator.json_text(row, {}) for row in rows * 2]
        )
    return {
        "log_events": events,
        "song_catalog": songs,
        **{
            f"{entity}_landing": [*rows, {}] for entity, rows in landing_records.items()
        },
        "log_json_lines": generator.lines(
            [f"log_data/{day:%Y/%m}/{day}-events-000.json" for day in LOG_DATES],
            event_json_lines,
        ),
        "song_json_files": [
            {
                "file_path": f"song_data/A/{generator.pick('AB')}/{generator.pick('AB')}/TR{index}.json",
                "body": generator.json_text(song, {}, indent=generator.pick([None, 2])),
            }
            for index, song in enumerate(songs)
        ],
        "landing_json_lines": landing_lines,
        "event_csv_lines": generator.lines(
            [
                f"event_data/{name}.csv"
                for name in ("empty", "a", "b 1%", "resent/a", "z")
            ],
            [generator.csv_text() for _ in range(600)],
            header=",".join(schemas.CSV_EVENT.names),
        ),
    }


def write_tables(output_dir: Path, tables: dict[str, list[dict]]) -> str:
    """Write one Parquet file per input dataset; those missing from `tables` are written empty."""
    output_dir.mkdir(parents=True, exist_ok=True)
    for name, schema in DATASETS.items():
        arrow_table = pa.Table.from_pylist(
            tables.get(name, []), to_arrow_schema(schema)
        )
        pq.write_table(arrow_table, output_dir / f"{name}.parquet")
    return str(output_dir)
