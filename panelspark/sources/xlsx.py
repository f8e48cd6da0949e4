"""The cells of the first sheet of one .xlsx file (ECMA-376). This runs inside tasks."""

import io
import posixpath
import zipfile
from collections.abc import Iterator
from typing import NamedTuple
from xml.etree import ElementTree
from xml.etree.ElementTree import Element

_MAX_COLUMNS = 16_384


class SheetRow(NamedTuple):
    """A row's number, its cells as stored text, and the values of those that are number cells."""

    sheet_row: int
    texts: list[str | None]
    numbers: list[float | None]


def read_first_sheet_rows(content: bytes) -> Iterator[SheetRow]:
    """The rows with a non-empty cell, from the sheet that comes first in tab order."""
    with zipfile.ZipFile(io.BytesIO(content)) as package:
        workbook = _read_relationships(package, "")["officeDocument"]
        parts = _read_relationships(package, workbook)
        tab = ElementTree.fromstring(package.read(workbook)).find("{*}sheets/{*}sheet")
        sheet = parts[
            next(value for name, value in tab.items() if name.endswith("}id"))
        ]
        namespace = tab.tag.removesuffix("sheet")
        shared = []
        if "sharedStrings" in parts:
            items = ElementTree.fromstring(package.read(parts["sharedStrings"]))
            shared = [_extract_rich_text(item, namespace) for item in items]

        number = 0
        for _, element in ElementTree.iterparse(package.open(sheet)):
            if element.tag == f"{namespace}row":
                number = int(element.get("r", number + 1))
                row = _read_row(element, number, shared, namespace)
                element.clear()
                if any(row.texts):
                    yield row


def _read_row(
    element: Element, number: int, shared: list[str], namespace: str
) -> SheetRow:
    texts, numbers = [], []
    for cell in element.iter(f"{namespace}c"):
        if address := cell.get("r"):
            skipped = [None] * (_parse_column_number(address) - 1 - len(texts))
            texts += skipped
            numbers += skipped
        kind = cell.get("t", "n")
        text = cell.findtext(f"{namespace}v")
        if kind == "inlineStr":
            text = "".join(
                _extract_rich_text(item, namespace)
                for item in cell.iter(f"{namespace}is")
            )
        elif kind == "s" and text:
            text = shared[int(text)]
        elif kind == "b" and text:
            text = "TRUE" if text == "1" else "FALSE"
        texts.append(text or None)
        numbers.append(float(text) if kind == "n" and text else None)
    return SheetRow(number, texts, numbers)


def _read_relationships(package: zipfile.ZipFile, part: str) -> dict[str, str]:
    """The paths that a part links to, both by link id and by kind of link."""
    folder, name = posixpath.split(part)
    paths = {}
    links = package.read(posixpath.join(folder, "_rels", f"{name}.rels"))
    for link in ElementTree.fromstring(links):
        path = posixpath.normpath(posixpath.join(folder, link.get("Target"))).lstrip(
            "/"
        )
        paths[link.get("Id")] = paths[posixpath.basename(link.get("Type"))] = path
    return paths


def _extract_rich_text(item: Element, namespace: str) -> str:
    """A string item's text, joined over its formatted runs and without phonetic guides."""
    runs = (child for child in item if child.tag != f"{namespace}rPh")
    return "".join(
        piece.text or "" for run in runs for piece in run.iter(f"{namespace}t")
    )


def _parse_column_number(address: str) -> int:
    number = 0
    for letter in address.rstrip("0123456789"):
        number = number * 26 + ord(letter) - ord("A") + 1
    if number > _MAX_COLUMNS:
        raise ValueError(f"no such cell: {address}")
    return number
