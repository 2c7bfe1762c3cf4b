"""Generate a small synthetic version of every input table, with a high rate of malformed and edge-case values."""

import json
from datetime import date, timedelta
from pathlib import Path
from random import Random

from homelake.domain import CERT_FIELDS, CLASS_FIELD_SPELLINGS, SALES_HEADERS
from homelake.sources.registers import (
    CERT_PAGES,
    CERT_RECORDS,
    DEED_FILES,
    DEED_LINES,
    DEED_RECORDS,
    LAKE_OBJECTS,
)
from tests.builders import (
    HEADER,
    add_input_file,
    cert,
    make_page,
    sale,
    upload,
    parse_utc,
)

NULL_MARKERS = [None, "", " ", "NA", "N/A", " NaN", "None", "null\t", "NULL", "nan"]
EDGE_CASE_DEPTS = [
    "1",
    " 92",
    "92\t",
    "92.0",
    "2a",
    "971",
    "all",
    "a/b",
    "k=v",
    "é",
    "%2F",
    "x y",
    "x,y",
    'q"r',
    "_u",
    "*",
]
EDGE_CASE_TOWNS = ["0012", " 7 ", "12.0", "é", "\U0001f3e0", "\uff01"]
EDGE_CASE_NUMBERS = [
    "0",
    "-0",
    "-5,5",
    "1",
    "\t61.5\r",
    "+5",
    "5.",
    ",5",
    "1e3",
    "1d",
    "1 000,00",
    "40 m²",
    "٥٠",
    "\u00a050",
]
EDGE_CASE_SALE_DATES = [
    "1/2/2020",
    " 29/02/2020 ",
    "29/02/2021",
    "2020-01-07",
    "07/01/0220",
    "1/1/1678",
    "31/12/2261",
]
EDGE_CASE_SALE_DATES += [
    "1/1/2262",
    "07/01/20",
    "0/1/2020",
    "07/01/2020 10:00",
    "007/01/2020",
]
EDGE_CASE_ISSUE_DATES = [
    "2020-3-5",
    "\n2020-02-29",
    "2021-02-29",
    "2020-03-15T10:00:00",
    "15/03/2020",
    "0020-03-15",
    "2020",
]
EDGE_CASE_CODES = [
    "92012.0",
    "92012.00",
    ".0",
    "1012",
    " 59007\r\n",
    "2A012.0",
    "34",
    "é1",
]
EDGE_CASE_CLASSES = ["N", "d", " F ", "G\n", "A.0", "1.0", "H"]
EDGE_CASE_AREAS = [
    None,
    0.0,
    -0.0,
    -1.0,
    0.5,
    9999.0,
    float("nan"),
    float("inf"),
    float("-inf"),
]
EDGE_CASE_LINES = [
    "",
    " \t",
    "\r",
    "|",
    "|||||",
    "||||||",
    '"',
    '"a|b',
    'a"b|"c"d|""',
    HEADER,
    "x" * 5000,
]
EDGE_CASE_RESPONSE_BODIES = [
    "",
    "[]",
    " [ ] ",
    "[{}]",
    '{"error": "busy"}',
    "<html></html>",
    "[null]",
    '[{"a": 1}, 2]',
]
EDGE_CASE_RESPONSE_BODIES += ["[[]]", "null"]
EDGE_CASE_RESPONSE_BODIES += [
    '[{"numero_dpe": "1"}] and more',
    '[{"numero_dpe": "1"}],[]',
    '[{"NUMERO_DPE": "1", "x": {"y": [1]}}]',
]

DEPTS = ["92", "92", "59", "59", "59", "34", "01", "2A"]


class _RecordGenerator:
    def __init__(self, seed: int):
        self.random = Random(seed)

    def mostly(self, default, edge_cases: list, edge_case_rate: float = 0.08):
        return (
            self.random.choice(edge_cases)
            if self.random.random() < edge_case_rate
            else default
        )

    def day(self, start_date: date, n_days: int) -> date:
        return start_date + timedelta(self.random.randrange(n_days))

    def instant_after(self, day: date):
        return parse_utc(day.isoformat()) + timedelta(
            hours=self.random.choice([0, 23, 24 * 40, 24 * 91, 24 * 400])
        )

    def home(self) -> tuple[str, int, str, int]:
        choice = self.random.choice
        return (
            choice(DEPTS),
            choice([7, 7, 7, 12, 12, 305, 41]),
            choice(["Maison", "Appartement"]),
            choice([20, 40, 55, 90]),
        )

    def sale(self) -> dict:
        dept, commune, property_type, area = self.home()
        sale_date = self.day(date(2019, 12, 1), 760)
        return sale(
            value=self.mostly(
                f"{area * self.random.randrange(1500, 1500 + 10 * commune)},37",
                EDGE_CASE_NUMBERS + NULL_MARKERS,
            ),
            area=self.mostly(str(area), EDGE_CASE_NUMBERS + NULL_MARKERS),
            day=self.mostly(
                sale_date.strftime("%d/%m/%Y"), EDGE_CASE_SALE_DATES + NULL_MARKERS
            ),
            dept=self.mostly(dept, EDGE_CASE_DEPTS + NULL_MARKERS, 0.02),
            town=self.mostly(str(commune), EDGE_CASE_TOWNS + NULL_MARKERS),
            kind=self.mostly(
                property_type, ["MAISON", " Maison", "Dépendance", *NULL_MARKERS]
            ),
            parcelle=self.mostly(f"AB{self.random.randrange(60)}", NULL_MARKERS),
            loaded_at=self.mostly(
                self.instant_after(sale_date),
                [parse_utc("2021-10-01"), parse_utc("1969-12-31 23:59:59.5")],
            ),
        )

    def cert(self) -> dict:
        dept, commune, property_type, area = self.home()
        issue_date = self.day(date(2019, 6, 1), 800)
        return cert(
            rating=self.mostly(
                self.random.choice("ABCDDDEFG"), EDGE_CASE_CLASSES + NULL_MARKERS
            ),
            day=self.mostly(
                issue_date.isoformat(), EDGE_CASE_ISSUE_DATES + NULL_MARKERS
            ),
            dept=self.mostly(dept, EDGE_CASE_DEPTS + NULL_MARKERS, 0.02),
            town=self.mostly(f"{dept}{commune:03d}", EDGE_CASE_CODES + NULL_MARKERS),
            kind=self.mostly(
                property_type,
                ["maison", "Maison ", "Bâtiment collectif", *NULL_MARKERS],
            ),
            area=self.mostly(area + self.random.random(), EDGE_CASE_AREAS),
            numero_dpe=self.mostly(
                f"N{self.random.randrange(1200)}", ["17.0", "17", *NULL_MARKERS]
            ),
            classe_estimation_ges=self.mostly(
                self.random.choice("ABCDEFG"), EDGE_CASE_CLASSES + NULL_MARKERS
            ),
            annee_construction=self.mostly(
                self.random.randrange(1900, 2023), [None, 0, 1, -5, 2**31 - 1]
            ),
            updated_at=self.mostly(
                self.instant_after(issue_date),
                [parse_utc("2021-01-01"), parse_utc("2021-10-01")],
            ),
        )

    def line(self, columns: list[str]) -> str:
        row = self.sale()
        fields = [
            self.mostly(
                row.get(name) or "", ['"a|b"', '"say ""hi"""', '""', '"92"'], 0.02
            )
            for name in columns
        ]
        text = "|".join(fields)
        return self.mostly(
            text,
            [f"{text}|extra", text.rpartition("|")[0], f"{text}\r", *EDGE_CASE_LINES],
            0.15,
        )

    def body(self) -> str:
        dropped_field = self.mostly(None, list(CERT_FIELDS), 0.3)
        class_field = self.mostly(
            CLASS_FIELD_SPELLINGS[0], CLASS_FIELD_SPELLINGS[1:], 0.2
        )
        records = []
        for _ in range(self.random.randrange(1, 30)):
            row = self.cert()
            record = {
                name: row[name]
                for name in CERT_FIELDS
                if name != dropped_field and self.random.random() > 0.03
            }
            record[class_field] = record.pop(CLASS_FIELD_SPELLINGS[0], None)
            numeric_fields = {
                "tv016_departement_code": 92,
                "code_insee_commune_actualise": 92012.0,
                "_score": 0.125,
            }
            records.append(self.mostly(record, [{**record, **numeric_fields}]))
        text = json.dumps(
            records,
            indent=self.mostly(2, [None], 0.5),
            ensure_ascii=self.random.random() < 0.5,
        )
        return self.mostly(text, [text[:-1], text[: len(text) // 2]])

    def stored_object(self, index: int) -> dict:
        folders = [
            "bronze/dpe/92",
            "bronze/dvf/2020",
            "bronze//dvf",
            "Silver/dpe",
            "gold",
            "gold/market_indicators",
        ]
        folders += [
            f"silver/dpe/tv016_departement_code={dept}/annee=2020"
            for dept in ("92", "01", "", "a=b")
        ]
        folders += [
            "silver/dpe/x_tv016_departement_code=59",
            "silver/dvf/code_departement=34",
            "silver/dvf/é",
        ]
        name = self.mostly(
            f"{index}.parquet", [f"{index}/", f".{index}.crc", f"{index}.PARQUET"], 0.2
        )
        return {
            "object_path": self.mostly(
                f"{self.random.choice(folders)}/{name}", [str(index), f"/{index}"]
            ),
            "size_bytes": self.mostly(self.random.randrange(10**10), [0]),
            "modified_at": parse_utc("2022-03-01")
            + timedelta(hours=self.random.randrange(72)),
        }


def _generate_uploads(generator: _RecordGenerator) -> list[tuple[dict, list[dict]]]:
    default_columns = list(SALES_HEADERS)
    reordered_columns = ["other", *reversed(SALES_HEADERS), "date_mutation"]
    reordered_header = "|".join(
        f'"{SALES_HEADERS.get(name, "a|b")}"' for name in reordered_columns
    )
    base_lines = [generator.line(default_columns) for _ in range(300)]
    return [
        upload(7, "actes 2020.txt", base_lines + base_lines[:5]),
        upload(
            3,
            "actes-2020 révisé [2] 50%+.TXT",
            base_lines[20:] + [generator.line(default_columns)],
            received="2021-10-01",
        ),
        upload(
            9,
            "2023_2021.csv",
            [generator.line(default_columns) for _ in range(50)],
            received="2021-12-31 23:59:59",
        ),
        upload(
            -8,
            "2023_2021.csv",
            [generator.line(reordered_columns) for _ in range(200)],
            reordered_header,
            "2021-12-31 23:59:59",
        ),
        upload(1, "extrait.CSV", base_lines[:12], header=None),
        upload(2, "vide 2022.txt", header=""),
        upload(
            4,
            "tableur 2022.csv",
            base_lines[:3],
            HEADER.replace("|", ";"),
            "2023-01-01",
        ),
        upload(
            5,
            "brouillon 2020.Txt",
            base_lines[:3],
            HEADER.replace("Type local|", ""),
            "2020-01-01",
        ),
    ]


def write_edge_case_tables(data_dir: Path, seed: int = 1) -> None:
    """Generate edge-case data for every input table and write each as a multi-file directory."""
    generator = _RecordGenerator(seed)
    uploads = _generate_uploads(generator)
    sales = [generator.sale() for _ in range(2500)]
    certs = [generator.cert() for _ in range(1500)]
    extra_lots = [{**row, "row_id": -row["row_id"]} for row in sales[:200]]
    bodies = [generator.body() for _ in range(50)] + EDGE_CASE_RESPONSE_BODIES
    tables = {
        DEED_RECORDS: sales + extra_lots,
        CERT_RECORDS: certs + certs[:100],
        DEED_FILES: [file for file, _ in uploads],
        DEED_LINES: [
            row
            for _, rows in [*uploads, upload(99, "unknown.txt", ["a|b"])]
            for row in rows
        ],
        CERT_PAGES: [
            make_page(body, generator.mostly("92", ["59", "34", "75", "920"], 0.5))
            for body in bodies + bodies[::7]
        ],
        LAKE_OBJECTS: [generator.stored_object(index) for index in range(200)],
    }
    for table, rows in tables.items():
        generator.random.shuffle(rows)
        add_input_file(data_dir, table, rows[::2])
        add_input_file(data_dir, table, rows[1::2])


def write_empty_tables(data_dir: Path) -> None:
    for table in (
        DEED_RECORDS,
        CERT_RECORDS,
        DEED_FILES,
        DEED_LINES,
        CERT_PAGES,
        LAKE_OBJECTS,
    ):
        add_input_file(data_dir, table, [])
