"""Builders for the small input tables used in tests.

All values are synthetic, including the deliberately malformed text.
"""

import random
import unicodedata
from datetime import UTC, date, datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq

TEXT = pa.string()
AMOUNT = pa.float64()
KEY = pa.int64()
DAY = pa.date32()
MOMENT = pa.timestamp("us", "UTC")

CERTIFICATE_SCHEMA = {
    "numero_dpe": TEXT,
    "date_fin_validite_dpe": DAY,
    "etiquette_dpe": TEXT,
    "type_batiment": TEXT,
    "annee_construction": pa.int16(),
    "surface_habitable_logement": AMOUNT,
    "nom_commune_ban": TEXT,
    "code_postal_ban": TEXT,
    "code_departement_ban": TEXT,
    "conso_5_usages_par_m2_ep": AMOUNT,
    "cout_total_5_usages": AMOUNT,
}
TEXT_CERTIFICATE_SCHEMA = dict.fromkeys(CERTIFICATE_SCHEMA, TEXT)

TABLE_SCHEMAS = {
    "dpe_final": CERTIFICATE_SCHEMA,
    "dpe_staging": {**TEXT_CERTIFICATE_SCHEMA, "source_file": TEXT, "import_row": KEY},
    "dpe_portal": {
        "portal_row": KEY,
        **TEXT_CERTIFICATE_SCHEMA,
        "date_etablissement_dpe": DAY,
        "numero_dpe_remplace": TEXT,
        "adresse_ban": TEXT,
        "complement_adresse": TEXT,
        "code_insee_ban": TEXT,
        "x_m": AMOUNT,
        "y_m": AMOUNT,
        "energie_chauffage": TEXT,
        "isolation_murs": TEXT,
        "observations": TEXT,
    },
    "dpe_file_lines": {"file_name": TEXT, "line_no": KEY, "line_text": TEXT},
    "dpe_feed": {
        "message_id": KEY,
        "sent_at": MOMENT,
        "changed_at": MOMENT,
        "withdrawn": pa.bool_(),
        **CERTIFICATE_SCHEMA,
        "numero_dpe_remplace": TEXT,
    },
    "dwellings": {
        "dwelling_id": KEY,
        "landlord_id": KEY,
        "building_id": KEY,
        "numero_dpe": TEXT,
        "adresse": TEXT,
        "complement": TEXT,
        "code_postal": TEXT,
        "type_batiment": TEXT,
        "annee_construction": pa.int16(),
        "surface": AMOUNT,
    },
    "leases": {
        "lease_id": KEY,
        "dwelling_id": KEY,
        "start_date": DAY,
        "end_date": DAY,
        "monthly_rent": AMOUNT,
    },
    "renovations": {
        "work_id": KEY,
        "numero_dpe": TEXT,
        "completed_at": MOMENT,
        "etiquette_avant": TEXT,
        "type_batiment": TEXT,
        "annee_construction": pa.int16(),
        "surface": AMOUNT,
        "trades": pa.list_(TEXT),
        "invoiced_eur": AMOUNT,
        "conso_apres": AMOUNT,
    },
    "communes": {
        "code_insee": TEXT,
        "nom_commune": TEXT,
        "code_departement": TEXT,
        "codes_postaux": pa.list_(TEXT),
        "centre": pa.struct({"x_m": AMOUNT, "y_m": AMOUNT}),
        "voisins": pa.list_(TEXT),
    },
    "assumption_sets": {
        "scenario_id": KEY,
        "scenario_name": TEXT,
        **dict.fromkeys(
            ["cost_g", "cost_f", "rent", "target_conso", "price", "bonus_g"], AMOUNT
        ),
    },
}

COLUMN_ALIASES = dict(
    zip(
        [
            "id",
            "expiry",
            "label",
            "kind",
            "year",
            "area",
            "commune",
            "postcode",
            "department",
            "conso",
            "bill",
        ],
        CERTIFICATE_SCHEMA,
        strict=True,
    )
)


def certificate(numero_dpe, **values):
    """Build a valid typed certificate row (label G, 50 m²). ``values`` overrides defaults by column name or alias."""
    defaults = [
        numero_dpe,
        date(2031, 12, 31),
        "G",
        "appartement",
        1930,
        50.0,
        "Aubelle",
        "75011",
        "75",
        450.0,
        1800.5,
    ]
    return dict(zip(CERTIFICATE_SCHEMA, defaults)) | {
        COLUMN_ALIASES.get(name, name): value for name, value in values.items()
    }


def make_text_certificate(numero_dpe, **values):
    """Build the same row as ``certificate``, with values as raw import strings."""
    defaults = {
        "expiry": "31/12/2031",
        "year": "1930",
        "area": "50",
        "conso": "450",
        "bill": "1800,5",
    }
    return certificate(numero_dpe, **defaults | values)


def day_to_timestamp(day_offset):
    """Return the UTC timestamp ``day_offset`` days after 2025-01-01."""
    return datetime(2025, 1, 1, tzinfo=UTC) + timedelta(days=day_offset)


def make_message(message_id, numero_dpe, changed_day, sent_day=None, **values):
    """Build a change feed message, with change and send times given as day offsets from 2025-01-01."""
    timestamps = {
        "changed_at": day_to_timestamp(changed_day),
        "sent_at": day_to_timestamp(changed_day if sent_day is None else sent_day),
    }
    return {
        "message_id": message_id,
        "withdrawn": False,
        **timestamps,
        **certificate(numero_dpe, **values),
    }


def create_arrow_table(table_name, rows):
    return pa.Table.from_pylist(list(rows), pa.schema(TABLE_SCHEMAS[table_name]))


def create_df(spark, table_name, rows):
    """Create a DataFrame with the schema of input table ``table_name``. Columns missing from a row are null."""
    return spark.createDataFrame(create_arrow_table(table_name, rows))


def write_tables(data_dir, **tables):
    """Write every input table to ``data_dir`` as two Parquet files. Omitted tables are written empty."""
    for table_name in TABLE_SCHEMAS:
        rows = tables.get(table_name, [])
        (data_dir / f"{table_name}.parquet").mkdir(parents=True)
        for part in range(2):
            pq.write_table(
                create_arrow_table(table_name, rows[part::2]),
                data_dir / f"{table_name}.parquet" / f"part-{part}.parquet",
            )
    return str(data_dir)


class EdgeCaseTables:
    """Generate tables with nulls, near-duplicate strings, ties, duplicate rows, orphaned references and skewed keys."""

    IDS = [f"D{number:03}" for number in range(150)] + [
        "d001",
        "D001 ",
        "",
        "EN ATTENTE",
        "￮",
        "𝒟" * 50,
    ]
    NEW_IDS = [f"N{number:03}" for number in range(90)]
    LABELS = [*"FFFFFFGGGGGG", *"ABCDE", "g", "F ", "", "vierge", None]
    KINDS = [
        "maison",
        "maison",
        "appartement",
        "appartement",
        "appartement",
        "immeuble",
        "Maison",
        "",
        None,
    ]
    YEARS = [1900, 1930, 1948, 1965, 1969, 1970, 1988, 2015, 0, -5, 9999, None]
    AREAS = [
        50.0,
        50.0,
        31.25,
        80.0,
        45.5,
        20.3,
        112.7,
        33.33301,
        0.000001,
        250000.0,
        0.0,
        -12.5,
        None,
    ]
    CONSUMPTIONS = [
        450.0,
        450.0,
        450.0,
        380.1,
        420.0,
        420.1,
        495.6,
        330.0,
        70.0,
        0.0,
        -0.0,
        -800.1,
        99999.0,
        None,
    ]
    NAMES = ["Évry-le-Bœuf", "Aubelle", "Aubelle", "Saint-Ouël", "Aubelles"]
    POSTCODES = [
        "75011",
        "75011",
        "75011",
        "92130",
        "02100",
        "2100",
        "99999",
        "75011 ",
        "",
        None,
    ]
    DEPARTMENTS = [
        "75",
        "75",
        "75",
        "75",
        "92",
        "93",
        "02",
        "2",
        "2A",
        "75 ",
        "a/b=c%",
        "",
        None,
    ]
    STREETS = ["1 rue Haute"] * 2 + [
        " 1 RUE HAUTE",
        "2 allée Brève",
        "2 ALLÉE BRÈVE",
        "2 allee Breve",
        " ",
        None,
    ]
    BAD_DATES = [
        "31/02/2031",
        "2031-12-31",
        "31/12/31",
        "31/12/2031 00:00",
        "1/1/0000",
        "١/١/٢٠٣١",
        "1/2/2031\n",
    ]
    BAD_NUMBERS = [
        "1 234,5",
        "1.234,5",
        "45 m²",
        "NaN",
        "inf",
        "1e999",
        "12d",
        "0x10",
        "\t5",
        ",",
        "-",
        "",
        " ",
    ]

    def __init__(self, seed):
        self._random = random.Random(seed)
        self._pick = self._random.choice

    def all(self):
        return {table_name: getattr(self, table_name)() for table_name in TABLE_SCHEMAS}

    def _mostly(self, frequent_value, other_values):
        return (
            frequent_value
            if self._random.random() < 1 / 3
            else self._pick(other_values)
        )

    def _with_copies(self, rows):
        """Duplicate 10% of the rows, add 30 copies of one row and randomise the order."""
        rows = (
            rows + self._random.sample(rows, len(rows) // 10) + [self._pick(rows)] * 30
        )
        self._random.shuffle(rows)
        return rows

    def _name(self):
        name = self._pick(self.NAMES)
        return self._pick(
            [name] * 5
            + [
                name.upper(),
                unicodedata.normalize("NFD", name),
                f" {name[1:]}",
                "",
                None,
            ]
        )

    def _typed(self, numero_dpe):
        return certificate(
            numero_dpe,
            expiry=self._pick(
                [
                    date(1, 1, 1),
                    date(2024, 12, 31),
                    date(2025, 1, 1),
                    date(2031, 2, 28),
                    None,
                ]
            ),
            label=self._pick(self.LABELS),
            kind=self._pick(self.KINDS),
            year=self._pick(self.YEARS),
            area=self._pick(self.AREAS),
            commune=self._name(),
            postcode=self._pick(self.POSTCODES),
            department=self._pick(self.DEPARTMENTS),
            conso=self._mostly(
                self._random.randrange(3300, 7000) / 10, self.CONSUMPTIONS
            ),
            bill=self._pick(
                [self._random.randrange(5000, 40000) / 10] * 6 + [0.0, -3.0, 1e7, None]
            ),
        )

    def _spelt(self, number):
        if number is None:
            return None
        return self._pick(
            [str(number).replace(".", ",")] * 6
            + [f" {number} ", self._pick(self.BAD_NUMBERS)]
        )

    def _text(self, numero_dpe):
        row = self._typed(numero_dpe)
        row |= {
            COLUMN_ALIASES[alias]: self._spelt(row[COLUMN_ALIASES[alias]])
            for alias in ("year", "area", "conso", "bill")
        }
        valid_dates = [
            "31/12/2031",
            " 1/2/2032 ",
            "29/02/2032",
            "10/10/1582",
            "01/01/0001",
        ]
        return row | {
            "date_fin_validite_dpe": self._pick(
                valid_dates * 2 + self.BAD_DATES + ["", None]
            )
        }

    def _sometimes_too_long(self, row):
        return row | self._pick(
            [{}] * 20 + [{"nom_commune_ban": "é" * 101}, {"numero_dpe": "𝒟" * 51}]
        )

    def _moment(self):
        return day_to_timestamp(
            self._pick([0, 1, 4.999, 5, 90, 180, 180.001, 181, 270])
        )

    def dpe_final(self):
        return [self._typed(numero_dpe) for numero_dpe in self.IDS]

    def dpe_staging(self):
        rows = []
        for import_row in range(240):
            source_file = self._pick(
                ["sound.csv", "also sound.csv", "mixed.csv", "mixed.csv", ""]
            )
            if "sound" in source_file:
                row = self._text(self._pick(self.NEW_IDS))
            else:
                row = self._text(
                    self._mostly(
                        "EN ATTENTE", self.IDS[120:] + self.NEW_IDS + [None] * 20
                    )
                )
                row = self._sometimes_too_long(row)
            rows.append(
                row | {"source_file": source_file, "import_row": import_row**2 - 50}
            )
        return self._with_copies(rows)

    def dpe_portal(self):
        ids = self.IDS + self.NEW_IDS[:30]
        replacement_chain = {ids[i + 1]: ids[i] for i in range(20)}
        replacement_cycles = {
            ids[30]: ids[31],
            ids[31]: ids[32],
            ids[32]: ids[30],
            ids[33]: ids[32],
            ids[34]: ids[34],
        }
        portal_ids = ids + [
            self._mostly("EN ATTENTE", ids + [None] * 20) for _ in range(120)
        ]
        self._random.shuffle(portal_ids)
        return [
            self._sometimes_too_long(self._text(numero_dpe))
            | {
                "portal_row": portal_row,
                "date_etablissement_dpe": self._pick(
                    [date(2021, 7, 1), date(2022, 1, 19), date(2025, 3, 2), None]
                ),
                "numero_dpe_remplace": (replacement_chain | replacement_cycles).get(
                    numero_dpe
                )
                or self._pick([ids[40], self._pick(ids), "unknown", None, None, None]),
                "adresse_ban": self._mostly(f"{portal_row} rue Basse", self.STREETS),
                "complement_adresse": self._pick(
                    ["Porte 1", "porte 1 ", f"Porte {portal_row}", "", None]
                ),
                "code_insee_ban": self._mostly(
                    "C00", [f"C{number:02}" for number in range(14)] + ["c00", None]
                ),
                "x_m": self._pick(
                    [
                        0.0,
                        0.04,
                        90.0,
                        -150.0,
                        150.05,
                        self._random.uniform(-900, 900),
                        1e12,
                        None,
                    ]
                ),
                "y_m": self._pick(
                    [0.0, 120.0, *[self._random.uniform(-2000, 2000)] * 4, None]
                ),
                "energie_chauffage": self._pick(
                    ["gaz", "gaz", "électricité", "null", "", None]
                ),
                "isolation_murs": self._pick(
                    ["bonne", "insuffisante", "insuffisante", None]
                ),
                "observations": self._pick(['Deux\nlignes ; "citées"', None]),
            }
            for portal_row, numero_dpe in enumerate(portal_ids)
        ]

    def dpe_file_lines(self):
        columns = list(CERTIFICATE_SCHEMA)
        headers = {
            "plain.csv": ";".join(columns),
            "_with a mark+%20é.csv": "\ufeff" + ";".join(reversed(columns)),
            "two marks.csv": "\ufeff\ufeff" + ";".join(columns),
            "2025/quoted.csv": ";".join(
                f'"{column}"' for column in [*columns[:-1], "spare", "cout_annuel"]
            ),
            "repeats.csv": "numero_dpe;cout_annuel;numero_dpe;cout_total_5_usages",
            "é" * 150: "numero_dpe",
            "broken header.csv": 'numero_dpe;"etiquette_dpe',
            "blank header.csv": "",
            "no header.csv": None,
        }
        fields = [
            "D001",
            "45,5",
            " F ",
            "",
            "",
            '""',
            '"a;b"',
            '"dit ""le Clos"""',
            "Évry",
            "\ufeffx",
            "a\\",
            "#",
        ]
        rows = []
        for file_name, header in headers.items():
            num_columns = (header or "").count(";") + 1
            lines = [
                ";".join(self._random.choices(fields, k=num_columns)) for _ in range(15)
            ]
            padding = ";" * (num_columns - 1)
            lines += [
                lines[0],
                "",
                " ",
                lines[1] + ";extra",
                'a"b' + padding,
                '"open' + padding,
                '"a"b' + padding,
            ]
            lines += [
                "a\rb" + padding,
                '"' + "long;" * 5000 + '"' + padding,
                header or "",
                (header or "").lstrip("\ufeff"),
            ]
            rows += [
                {"file_name": file_name, "line_no": line_no, "line_text": line}
                for line_no, line in enumerate([header, *lines], 1)
                if line is not None
            ]
        self._random.shuffle(rows)
        return rows

    def dpe_feed(self):
        rows = []
        for message_id in self._random.sample(range(1000), 260):
            numero_dpe = self._mostly(
                "D001", self.IDS[:40] + self.NEW_IDS[:20] + [None] * 4
            )
            changed_at = self._moment()
            delay = timedelta(
                days=self._pick([0, 0, 7, 45, -1]), microseconds=self._pick([0, 1])
            )
            withdrawn = self._random.random() < 0.15
            payload = self._pick(
                [{"numero_dpe": numero_dpe}] * withdrawn + [self._typed(numero_dpe)]
            )
            metadata = {
                "message_id": message_id,
                "changed_at": changed_at,
                "sent_at": changed_at + delay,
            }
            replaced_id = self._mostly("D002", self.IDS[:30] + [None] * 30)
            rows.append(
                self._sometimes_too_long(payload)
                | metadata
                | {"withdrawn": withdrawn, "numero_dpe_remplace": replaced_id}
            )
        return self._with_copies(rows)

    def dwellings(self):
        return [
            {
                "dwelling_id": dwelling_id,
                "landlord_id": self._mostly(1, [1, 2, 2, 3, 3, 4, dwelling_id]),
                "building_id": self._mostly(7, [*range(50), *[None] * 6]),
                "numero_dpe": self._mostly(
                    self._pick(self.IDS[:4]), self.IDS + ["N001", "D0", None, None]
                ),
                "adresse": self._pick(self.STREETS),
                "complement": self._pick(["PORTE 1", "pte 2", "", None]),
                "code_postal": self._pick(self.POSTCODES),
                "type_batiment": self._pick(self.KINDS),
                "annee_construction": self._pick(self.YEARS),
                "surface": self._pick(self.AREAS),
            }
            for dwelling_id in range(-3, 300)
        ]

    def leases(self):
        dates = [
            date(2019, 5, 3),
            date(2024, 12, 31),
            date(2025, 1, 1),
            date(2025, 2, 28),
            date(2025, 6, 30),
        ]
        dates += [
            date(2025, 12, 31),
            date(2026, 1, 1),
            date(2026, 6, 30),
            date(2027, 12, 31),
            date(2028, 1, 1),
            None,
        ]
        return self._with_copies(
            [
                {
                    "lease_id": lease_id,
                    "dwelling_id": self._mostly(5, range(320)),
                    "start_date": self._mostly(
                        date(2025, 9, 1) - timedelta(lease_id * 3), dates
                    ),
                    "end_date": self._mostly(None, dates),
                    "monthly_rent": self._pick([640.5, 910.0, 1275.35, 0.0, None]),
                }
                for lease_id in range(450)
            ]
        )

    def renovations(self):
        year_boundaries = [
            datetime(2022, 12, 31, 23, 30, tzinfo=UTC),
            datetime(1969, 12, 31, 23, tzinfo=UTC),
            day_to_timestamp(365),
        ]
        return self._with_copies(
            [
                {
                    "work_id": work_id,
                    "numero_dpe": self._mostly("D002", self.IDS[:60] + ["D0", None]),
                    "completed_at": self._pick(
                        [self._moment()] * 8 + year_boundaries + [None]
                    ),
                    "etiquette_avant": self._pick(self.LABELS),
                    "type_batiment": self._pick(self.KINDS),
                    "annee_construction": self._pick(self.YEARS),
                    "surface": self._pick(self.AREAS),
                    "trades": self._pick(
                        [
                            ["murs"],
                            ["murs", "toiture", "murs"],
                            ["fenêtres", None],
                            [],
                            None,
                        ]
                    ),
                    "invoiced_eur": self._pick(
                        [self._random.randrange(10**6, 10**7) / 100] * 5
                        + [0.0, -900.0, None]
                    ),
                    "conso_apres": self._pick([106.5, 150.0, 150.1, 210.0, 0.0, None]),
                }
                for work_id in range(140)
            ]
        )

    def communes(self):
        codes = [f"C{number:02}" for number in range(12)]
        centres = [
            {"x_m": 10.0, "y_m": 20.0},
            {"x_m": -7.5, "y_m": 0.0},
            {"x_m": None, "y_m": 3.0},
            None,
        ]
        return [
            {
                "code_insee": code,
                "nom_commune": self._pick(self.NAMES),
                "code_departement": self._pick(["75", "75", "92", "02"]),
                "codes_postaux": self._pick(
                    [["75011"], ["75011", "92130", "75011"], ["02100", None], [], None]
                ),
                "centre": self._pick(centres[:2] + centres),
                "voisins": self._pick(
                    [self._random.choices(codes + ["C13", None], k=4)] * 3 + [None]
                ),
            }
            for code in codes
        ]

    def assumption_sets(self):
        overrides = [
            {},
            {},
            {"cost_f": 0.0},
            {"cost_g": 620.0, "bonus_g": 2.0},
            {"price": -0.1},
            {"cost_g": -5.0},
        ]
        return [
            {
                "scenario_id": scenario_id,
                "scenario_name": f"draft {scenario_id}",
                **values,
            }
            for scenario_id, values in enumerate(overrides)
        ]
