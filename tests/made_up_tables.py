"""Small recap tables that exercise edge cases. All names and values are synthetic."""

from __future__ import annotations

import csv
import io
import math
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from tabprep.recaps import COUNTS, FOLLOW_UPS, INDICATORS, RECAP_SCHEMA, TABLES

Tables = dict[str, list[dict]]

MAX_INT64 = 2**63 - 1
PROVINCES = ["A.B", "a b", "A B", " A B", "nan", "", "É", "\U0001f600", "＊", None]
CITIES = [
    "x,y",
    'say "no"',
    "a\nb",
    "c\r\nd",
    "e\rf",
    "back\\slash\\",
    " pad ",
    "",
    "${env:HOME}",
    "`",
    "#1",
    None,
]
REMARKS = [None] * 8 + ["nan", "", "late, again", "z" * 5000 + "a", "z" * 5000 + "b"]


def generate_recap(rng: random.Random) -> dict:
    """Generate a recap row with nulls, negatives, extremes and edge-case strings; a third of rows share a district."""
    village_id = rng.randrange(60)
    counts = {
        name: rng.choices(
            [int(rng.expovariate(0.15)), None, -rng.randrange(9), 4_000_000_000],
            [90, 6, 3, 1],
        )[0]
        for name in (*COUNTS, *FOLLOW_UPS)
    }
    return {
        "periode_data": rng.choices(
            [202003, 202004, 202013, 0, -202003, 20207, None], [40, 40, 4, 2, 1, 1, 4]
        )[0],
        "id_kel": rng.choices([str(village_id), None], [20, 1])[0],
        "nama_provinsi": rng.choice(PROVINCES),
        "nama_kota": rng.choice(CITIES),
        "nama_kecamatan": (
            "HOT"
            if village_id < 20
            else rng.choices([f"d{village_id // 3}", "hot", None], [12, 1, 1])[0]
        ),
        "nama_kelurahan": f"v{village_id}",
        "keterangan": rng.choice(REMARKS),
        **counts,
    }


def generate_village(rng: random.Random) -> dict:
    size = rng.lognormvariate(0, 0.7)
    row = {
        name: rng.gauss(size * (index % 4), 1) * 10.0 ** (index % 5 - 1)
        for index, name in enumerate(INDICATORS)
    }
    row.update(
        population=1000 * size,
        households=1000 * size,
        markets=float(rng.randrange(4)),
        form_version=2.1,
    )
    row.update(
        northing_m=rng.gauss(7.4e6, 300), aid_budget=1e9 * rng.lognormvariate(0, 1)
    )
    row.update(clinics=math.copysign(0, rng.gauss()))
    for name in ("density", "mobility_change", "aid_budget", "mask_pct"):
        row[name] = rng.choices(
            [row[name], None, math.nan, math.inf, -math.inf, -0.0, 0.0], [60, *[1] * 6]
        )[0]
    cases = int(10 * size + rng.random() * 3)
    return {
        "id_kel": "v",
        "positif": cases,
        "sembuh": rng.choice([cases // 2, None]),
        "meninggal": cases % 3,
        **row,
    }


def to_csv_text(recaps: list[dict], line_terminator: str = "\n") -> str:
    lines = []
    for row in [
        RECAP_SCHEMA.names,
        *([recap[name] for name in RECAP_SCHEMA.names] for recap in recaps),
    ]:
        buffer = io.StringIO()
        csv.writer(buffer).writerow(row)
        lines.append(buffer.getvalue().removesuffix("\r\n") + line_terminator)
    return "".join(lines)


def _build_tables(
    recaps: list[dict], feed: list[dict], villages: list[dict], rng: random.Random
) -> Tables:
    start = datetime(2021, 3, 1, 23, 59, 59)
    reports = [
        {
            **row,
            "report_id": index,
            "reported_at": rng.choice(
                [None, *(start + timedelta(hours=hours) for hours in (0, 0, 5, 30))]
            ),
            "received_at": start + timedelta(days=rng.randrange(3)),
        }
        for index, row in enumerate(feed)
    ]
    # Deliberately malformed records: too few or too many fields, text, a decimal, a sign, an overflow and padding.
    invalid_counts = "x", "1.0", "+1", 2**63, " 1", "NA"
    malformed_lines = [
        "1,2",
        "1," * 19,
        *(f"202003,a,b,c,d,e,{count}" + "," * 11 for count in invalid_counts),
    ]
    contents = [
        to_csv_text(recaps[:150]),
        "\ufeff\r\n"
        + to_csv_text(recaps[150:], "\r\n")
        + "\r\n\r\n"
        + "\r\n".join(malformed_lines),
        to_csv_text(recaps[:20]).rstrip("\n"),
        to_csv_text([]),
        "a;b\n1;2\n",
        "",
        None,
    ]
    return {
        "case_recaps": [
            {**row, "row_id": MAX_INT64 - 7 * index} for index, row in enumerate(recaps)
        ],
        "monitoring_recaps": recaps,
        "recap_feed": reports + reports[:10] + reports[:1] * (len(reports) // 2),
        "village_indicators": [
            {**row, "row_id": 3 * index - 50} for index, row in enumerate(villages)
        ],
        "recap_files": [
            {
                "file_id": -index,
                "file_name": "same.csv",
                "delivered_at": start,
                "content": content,
            }
            for index, content in enumerate(contents)
        ],
    }


def messy() -> Tables:
    """Build tables with edge-case values throughout, where about a third of the rows duplicate a single row."""
    rng = random.Random(1)
    recaps = [generate_recap(rng) for _ in range(300)]
    villages = [generate_village(rng) for _ in range(260)]
    recaps[1].update(
        proses_pemantauan=MAX_INT64,
        selesai_pemantauan=MAX_INT64,
        odp_proses=MAX_INT64,
        odp_selesai=1,
    )
    feed = [generate_recap(rng) for _ in range(200)] + [
        {**recaps[1], "nama_provinsi": "new", "nama_kecamatan": "new"}
    ]
    return _build_tables(
        recaps + recaps[:1] * 150, feed, villages + villages[:1] * 160, rng
    )


def hollow() -> Tables:
    """Build tables with all-null, sparse and constant columns."""
    rng = random.Random(2)

    def generate_sparse_recap() -> dict:
        sparse = {
            "dirawat": rng.choice([None, None, 4, None, 9]),
            "nama_kota": rng.choice([None, None, None, "c"]),
        }
        return {
            **generate_recap(rng),
            **sparse,
            "sembuh": None,
            "pdp": None,
            "id_kel": None,
            "keterangan": None,
            "odp": 7,
        }

    recaps = [generate_sparse_recap() for _ in range(200)]
    missing = {
        "meninggal": None,
        "aid_budget": float("nan"),
        "density": None,
        "mobility_change": float("inf"),
    }
    return _build_tables(
        recaps,
        [generate_sparse_recap() for _ in range(40)],
        [{**generate_village(rng), **missing} for _ in range(45)],
        rng,
    )


BUILDERS = {"messy": messy, "hollow": hollow}


def write_rows(rows: list[dict], table_name: str, path: Path) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(rows, to_arrow_schema(TABLES[table_name])), path
    )


def write(tables: Tables, output_dir: Path, files: int = 3) -> None:
    """Write each table as a directory of Parquet part files."""
    for name, rows in tables.items():
        for part in range(files):
            write_rows(
                rows[part::files],
                name,
                output_dir / f"{name}.parquet" / f"part-{part}.parquet",
            )
