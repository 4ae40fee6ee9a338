"""Small synthetic input tables covering edge cases: nulls, duplicates, key collisions and corrupt files."""

import io
import random
import zipfile
from collections.abc import Mapping, Sequence
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from carepanel.sources.tables import SNAPSHOTS

SNAPSHOT_MONTHS = ("202311", "202312", "202401")
ARCHIVE_MONTHS = ("202401", "202402", "202403")

_FACILITIES = ("01", "1", "02", "02 ", "03", "04", "05", "", None)
_PERSONS = ("1A", "2B", "2b", "3C", "4A", "5D", "", None)
_OCCUPATIONS = ("0101", "0102", "0103", "9", None)
_MUNICIPALITY_CODES = ("350001", "350002", "0350002", "350003.0", "359999", "x", None)
_SERVICES = ("001", "002", "1", None)
_CLASSES = ("001", "002", None)
_NAMES = (
    'POSTO "A"; B',
    "CLÍNICA\nDUAS LINHAS",
    "C:\\POSTO\\",
    " PADDED ",
    "PREÇO – 5€",
    "",
    "NA",
    None,
)
_NULLABLE_COLUMNS = (
    "no_municipio",
    "populacao_mensal",
    "populacao",
    "growth_pct",
    "profissionais_por_1000",
)

# For each snapshot: the row count per month, followed by the candidate values for each column.
_SNAPSHOT_VALUE_CHOICES = {
    "facilities": (
        26,
        _FACILITIES,
        ("35", "35", "035", "35.0", " 35\t", "35d", "35.5", "61", None),
        _MUNICIPALITY_CODES,
        _NAMES,
        ("CENTRO", "ÁGUA", None),
        ("01000", "", None),
        ("01", "02", None),
    ),
    "municipalities": (
        14,
        _MUNICIPALITY_CODES,
        ("ALFA", "São Beta ", "ALFA", "Gama 2ª", None),
        ("VA", "VB", None),
    ),
    "assignments": (
        260,
        (*_FACILITIES, "77"),
        (*_PERSONS, "7F"),
        (*_OCCUPATIONS, "7"),
        ("S", "S", "S", "N", "s", "", None),
    ),
    "occupations": (
        9,
        _OCCUPATIONS,
        ("MEDICO CLINICO", "MEDICO PEDIATRA", "MEDICO X", "Medico", "MÉDICO", None),
    ),
    "professionals": (18, _PERSONS, ("ANA", "ZÉ", "", None)),
    "facility_services": (70, (*_FACILITIES, "77"), _SERVICES, _CLASSES),
    "service_classes": (16, _SERVICES, _CLASSES, ("EXAME", "CIRURGIA", None)),
}


def make_snapshot_rows(table_name: str, rng: random.Random) -> list[tuple]:
    n_rows, *column_choices = _SNAPSHOT_VALUE_CHOICES[table_name]
    rows = [
        tuple(rng.choice(values) for values in column_choices) for _ in range(n_rows)
    ]
    return rows + rows[:2]


def make_zip(members: Mapping[str, bytes]) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, content in members.items():
            archive.writestr(name, content)
    return buffer.getvalue()


def _make_csv_file(table_name: str, rng: random.Random) -> bytes:
    header = [column.upper() for column in SNAPSHOTS[table_name].columns] + ["EXTRA"]
    column_order = rng.sample(range(len(header)), len(header))
    column_order = [
        index
        for index in column_order
        if header[index] != "NO_BAIRRO" or rng.random() < 0.5
    ]

    def format_line(values: Sequence[str | None]) -> str:
        quoted_values = [
            '"' + value.replace('"', '""') + '"' if value is not None else ""
            for value in values
        ]
        unquoted_mask = [
            value and value.isalnum() and rng.random() < 0.3 for value in values
        ]
        return ";".join(
            value if is_unquoted else quoted
            for value, quoted, is_unquoted in zip(values, quoted_values, unquoted_mask)
        )

    lines = [format_line([header[index] for index in column_order])]
    for row in make_snapshot_rows(table_name, rng):
        fields = [(*row, "x")[index] for index in column_order]
        row_variants = [fields, fields[:-1], [*fields, None], [*fields, "more"], []]
        lines.append(format_line(rng.choices(row_variants, [40, 1, 1, 1, 1])[0]))
    line_ending = rng.choice(["\n", "\r\n"])
    return (line_ending.join(lines) + rng.choice([line_ending, ""])).encode(
        rng.choice(["cp1252", "utf-8-sig", "latin-1"]), "replace"
    )


def _make_archives_table(rng: random.Random) -> pa.Table:
    def make_archive(
        month: str, table_names: Sequence[str] = tuple(SNAPSHOTS)
    ) -> bytes:
        files = {
            rng.choice(["", "dados/"])
            + SNAPSHOTS[name].file_stem
            + month
            + rng.choice([".csv", ".CSV"]): (_make_csv_file(name, rng))
            for name in table_names
        }
        return make_zip(
            {
                **files,
                "LEIAME.txt": b"x",
                "avisos/vazio.csv": b"",
                "tbMunicipio199901.csv": b"A;B\n1;2;3\n",
            }
        )

    first_month, second_month, third_month = ARCHIVE_MONTHS
    archives = [
        (5, "V1.ZIP", first_month, 1, make_archive(first_month)),
        (2, "V1.ZIP", first_month, 2, make_archive(first_month)),
        (9, "V1.ZIP", first_month, 3, make_archive(first_month)[:400]),
        (
            3,
            "V2.ZIP",
            first_month,
            1,
            make_archive(first_month, ["assignments", "facilities"]),
        ),
        (4, "V1.ZIP", second_month, 4, make_archive(second_month)),
        (7, "V1.ZIP", second_month, 4, make_archive(second_month)),
        (8, "V2.ZIP", second_month, 4, b"never a ZIP file"),
        (
            1,
            "V3.ZIP",
            second_month,
            4,
            make_zip({f"tbMunicipio{second_month}.csv": b"CO_MUNICIPIO;NO_MUNICIPIO"}),
        ),
        (
            6,
            "V1.ZIP",
            third_month,
            5,
            make_archive(
                third_month, [name for name in SNAPSHOTS if name != "occupations"]
            ),
        ),
    ]
    rows = [
        (archive_id, name, month, datetime(2024, 5, day), content)
        for archive_id, name, month, day, content in archives
    ]
    return pa.table(
        list(zip(*rows)), ["archive_id", "file_name", "yyyymm", "landed_at", "content"]
    )


def _make_population_table() -> pa.Table:
    years = ("2019", "2020", "2022", "2024")
    rows = [
        ("3500011", " Álfa\t", "35", "60.000", "6.100", "62,5", "64 000*"),
        ("3500022", "Sa\u0303o Beta", "035", "...", "120.000", None, "123.450(1)"),
        ("3500033", None, "x", "9.990", "10.010", "0", "0"),
        ("3500044", "Vazia", None, None, "-", "", None),
        ("3500055", "Negativa", "35", "1.000", "-5", "2.000", "-7"),
        ("3500066", "Meia", "35.0", "2.500,5", "2.501,5", "12,345", "1,2,3"),
        ("3500077", "Única", "35", None, "7.000", None, None),
    ]
    codes, names, states, *yearly_populations = zip(*rows)
    columns = {
        "co_municipio_completo": codes,
        "co_municipio": codes,
        "no_municipio": names,
        "co_uf": states,
    }
    regions = {"no_uf": ["Vale"] * 6 + [None], "no_regiao": [None] + ["Planalto"] * 6}
    return pa.table(
        columns
        | regions
        | {f"ano_{year}": values for year, values in zip(years, yearly_populations)}
    )


def _make_rate_history_table(rng: random.Random) -> pa.Table:
    cities = [
        ("SAO PAULO", 7_000_000),
        ("JERIQUARA", 3_000),
        (" Sao Paulo", 250_000),
        ("ALFA", 180_000),
        ("ALFA", 55_000),
        ('D\'OESTE, "NOVA"\nLINHA \\', 420_000),
        (None, 130_000),
        ("LIMITE", 100_000),
        ("PEQUENA", 9_900),
        ("RENOMEADA", 1_490_000),
    ]
    base_rates = {
        "MEDICO CLINICO": 0.6,
        "MEDICO GINECOLOGISTA E OBSTETRA": 0.45,
        "MEDICO RARO": 0.1,
    }
    rows = []
    for code, (name, initial_population) in enumerate(cities, 350_001):
        populations = [initial_population]
        for _ in range(40):
            populations.append(populations[-1] + rng.randint(-10, 150))
        series_lengths = {
            specialty: rng.choice([40, 40, 40, 31, 9, 1]) for specialty in base_rates
        } | {"MEDICO SEM TAXA": 3}
        for specialty, n_months in series_lengths.items():
            level = base_rates.get(specialty, 0) * rng.uniform(0.8, 1.2)
            drift = rng.uniform(0.988, 1.012)
            for month_index in range(n_months):
                level *= drift * rng.uniform(0.98, 1.02)
                population = populations[month_index + 1]
                prev_population = populations[month_index]
                n_doctors = max(1, round(level * population / 1000))
                rate = 12.0 if name == "JERIQUARA" else n_doctors / population * 1000
                row = {
                    "co_municipio_sem_digito": code,
                    "no_municipio": (
                        f"{name} {month_index // 18}" if name == "RENOMEADA" else name
                    ),
                    "ds_atividade_profissional": specialty,
                    "tp_sus_nao_sus": "S",
                    "yyyy": 2013 + month_index // 12,
                    "mm": month_index % 12 + 1,
                    "total_profissionais": n_doctors,
                    "co_uf": 35,
                    "no_uf": rng.choice(["Vale", ""]),
                    "no_regiao": "Várzea",
                    "no_municipio_ibge": name,
                    "populacao_mensal": population,
                    "populacao": populations[month_index // 12 * 12],
                    "growth_abs": population - prev_population,
                    "growth_pct": population / prev_population - 1,
                    "profissionais_por_1000": rate if level else None,
                }
                if rng.random() < 0.05:
                    row[rng.choice(_NULLABLE_COLUMNS)] = None
                if rng.random() > 0.03:
                    rows.append(row)
    rng.shuffle(rows)
    table = pa.Table.from_pylist(rows)
    return table.cast(
        pa.schema(
            [
                f.with_type(pa.int32()) if f.name in ("yyyy", "mm") else f
                for f in table.schema
            ]
        )
    )


def write_edge_case_tables(output_dir: Path, seed: int = 7) -> None:
    rng = random.Random(seed)
    tables = {
        "landed_archives": _make_archives_table(rng),
        "population_wide": _make_population_table(),
        "rate_history": _make_rate_history_table(rng),
    }
    for name, snapshot in SNAPSHOTS.items():
        rows = [
            (*row, month)
            for month in SNAPSHOT_MONTHS
            for row in make_snapshot_rows(name, rng)
        ]
        rng.shuffle(rows)
        tables[name] = pa.table(list(zip(*rows)), [*snapshot.columns, "yyyymm"])
    for name, table in tables.items():
        pq.write_table(table, output_dir / f"{name}.parquet")
