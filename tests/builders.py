"""Test data builders. All names, counts and corrupt files here are synthetic."""

import io
import zipfile
from collections.abc import Iterable, Sequence
from datetime import UTC, datetime, timedelta
from math import inf, nan
from pathlib import Path
from xml.sax.saxutils import escape

import pyarrow as pa
import pyarrow.parquet as pq

DOSE_HEADERS = [
    "province",
    "district",
    "year",
    "Mês",
    "Total Rota 1ª Dose  (0-11 meses)",
    "Total Rota 2ª Dose  (0-11 meses)",
]
_SPREADSHEET_NAMESPACE = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_RELATIONSHIPS_NAMESPACE = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)


def make_timestamp(offset_days: float) -> datetime:
    """Return the timestamp ``offset_days`` days after 2020-01-01 UTC."""
    return datetime(2020, 1, 1, tzinfo=UTC) + timedelta(days=offset_days)


def load(data_dir: str | Path, name: str) -> pa.Table:
    """Read an input table from Parquet."""
    return pq.read_table(f"{data_dir}/{name}.parquet")


def append_input_file(data_dir: Path, name: str, table: pa.Table) -> None:
    """Append a Parquet part file to an input table."""
    table_dir = data_dir / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(table, table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet")


def write_edge_case_tables(sample_dir: str, output_dir: Path) -> None:
    """Write the sample tables with a skewed province-month and edge cases for every rule."""
    province_names = [
        None,
        "",
        " \t",
        "\u00a0ＮＯＶＡ Áﬁa\u3000",
        "nova afia",
        "CID. DE TAVRELO",
    ]
    numbers = [None, nan, inf, -inf, 0.0, -0.0, -3.0, 90.0, 100.0, 7.5, 0.0]
    remarks = [None, "", ' "a",\\b\n', "c\r\nd\re", "null", "#e"]
    landfall_dates = [
        "1/1/2017",
        "2/30/2020",
        "13/1/2017",
        "01/02/2017",
        "1/1/17",
        None,
        "1/1/2017 ",
    ]
    edge_cases_by_table = {
        "dose_reports": _generate_combination_rows(
            300,
            report_id=range(-150, 150),
            province=province_names,
            district_id=[None, -1, -2, -2, -3],
            year=[
                2017,
                2017,
                2022,
                1000,
                9999,
                999,
                None,
                2017,
                2016,
                2023,
                2017,
                2022,
                2017,
            ],
            mes=["Jan", "Feb", "Mar", "Apr", "Dec", "Jan,Feb", "May"],
            rota1=numbers,
            rota2=numbers[2:],
            remark=remarks,
            received_at=[
                make_timestamp(0),
                make_timestamp(0),
                make_timestamp(1e-11),
                make_timestamp(-30000),
            ],
        ),
        "weather_weeks": _generate_combination_rows(
            300,
            province=[*province_names, "Weather Only"],
            year=[2017, 2018, 2021, 2022, 2012, 1000, 10000, None],
            week=[0, 1, 52, 53, 54, -1, None, 5, 6],
            tmin=numbers,
            tmax=numbers[1:],
            tp=numbers[:5],
            rh=numbers,
            received_at=[make_timestamp(0), make_timestamp(2)],
        ),
        "cyclone_events": _generate_combination_rows(
            120,
            event_name=[None, "", "Zed"],
            affected_areas=[*province_names, "Storm Only"],
            month=["Jan", "01", "12", "0", "13", "001", "1\n", "١", None, "Dec", "2"],
            year=[2016, 2017, 2023, 17, None],
            period_of_occurring=[
                "30 to 31 February 2020",
                "28 December to 2 January 2017",
                "28 December 2016 to 2 January 2017",
                "1 to 2 may 2018",
                "01 to 02 January 2017",
                "1  to 2 May 2018",
            ],
            landfall=landfall_dates,
        ),
        "score_log": _generate_combination_rows(
            120,
            score_id=range(120),
            run_name=["full", "Full", "odd run"],
            repeat_no=[0],
            fold=[0, 7],
            province=["nova afia", "storm only"],
            year=[2017, 2016, 2**31 - 1, 2017, 2017],
            month=[0, 1, 12, 13, 2, 1, 3],
            actual=[0, 1, 2, None, 1],
            proba=[0.0, 0.07, 0.29, 0.5, 0.57, 0.58, 1.0, 1.5, -0.1, nan, None],
            contributions=[
                None,
                [],
                [None, *({"feature": "f", "amount": x} for x in (inf, -1.0))],
            ],
            scored_at=[
                make_timestamp(0),
                make_timestamp(-1e-11),
                make_timestamp(-20000.5),
            ],
        ),
        "province_aliases": [{"rule_id": 0, "old_text": "", "new_text": "never"}],
        "dose_corrections": [],
    }
    for name, edge_case_rows in edge_cases_by_table.items():
        table = load(sample_dir, name)
        sample_rows = table.to_pylist()
        if name == "dose_reports":
            for row in sample_rows[::3]:
                row.update(province="Cidade de Tavrelo", year=2019, mes="Feb")
        append_input_file(
            output_dir,
            name,
            pa.Table.from_pylist(sample_rows + edge_case_rows, table.schema),
        )


def build_workbook(rows: Iterable[Sequence], shared_strings: bool = False) -> bytes:
    """Build an .xlsx file from rows. Each cell is a number, a string, None, or raw XML bytes."""
    string_items = []

    def build_cell_xml(address: str, value: object) -> str:
        if value is None:
            return ""
        if isinstance(value, bytes):
            return f'<c r="{address}"{value.decode()}</c>'
        if not isinstance(value, str):
            return f'<c r="{address}"><v>{value}</v></c>'
        if not shared_strings:
            return f'<c r="{address}" t="inlineStr"><is><t>{escape(value)}</t></is></c>'
        string_items.append(f"<si><t>{escape(value)}</t></si>")
        return f'<c r="{address}" t="s"><v>{len(string_items) - 1}</v></c>'

    rows_xml = ""
    for row_number, row in enumerate(rows, start=1):
        cells = (
            build_cell_xml(f"{chr(ord('A') + col_index)}{row_number}", value)
            for col_index, value in enumerate(row)
        )
        rows_xml += f'<row r="{row_number}">{"".join(cells)}</row>'
    # The first tab points to sheet2.xml to simulate reordered tabs.
    parts = {
        "_rels/.rels": _build_relationships_xml(officeDocument=["xl/workbook.xml"]),
        "xl/_rels/workbook.xml.rels": _build_relationships_xml(
            worksheet=["worksheets/sheet1.xml", "/xl/worksheets/sheet2.xml"],
            sharedStrings=["sharedStrings.xml"],
        ),
        "xl/workbook.xml": f'<workbook xmlns="{_SPREADSHEET_NAMESPACE}" xmlns:r="{_RELATIONSHIPS_NAMESPACE}"><sheets>'
        '<sheet r:id="worksheet1"/><sheet r:id="worksheet0"/></sheets></workbook>',
        "xl/sharedStrings.xml": f'<sst xmlns="{_SPREADSHEET_NAMESPACE}">{"".join(string_items)}</sst>',
        "xl/worksheets/sheet1.xml": f'<worksheet xmlns="{_SPREADSHEET_NAMESPACE}"><sheetData/></worksheet>',
        "xl/worksheets/sheet2.xml": f'<worksheet xmlns="{_SPREADSHEET_NAMESPACE}"><sheetData>{rows_xml}</sheetData>'
        "</worksheet>",
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for part_path, part_xml in parts.items():
            archive.writestr(zipfile.ZipInfo(part_path), part_xml)
    return buffer.getvalue()


def _build_relationships_xml(**targets_by_type: list[str]) -> str:
    relationships = (
        f'<Relationship Id="{rel_type}{index}" Type="{_RELATIONSHIPS_NAMESPACE}/{rel_type}" Target="{target}"/>'
        for rel_type, paths in targets_by_type.items()
        for index, target in enumerate(paths)
    )
    return f"<Relationships>{''.join(relationships)}</Relationships>"


def _generate_combination_rows(
    num_rows: int, **values_by_column: Sequence
) -> list[dict]:
    """Generate rows by cycling through each column's values, covering many combinations."""
    return [
        {name: values[i % len(values)] for name, values in values_by_column.items()}
        for i in range(num_rows)
    ]
