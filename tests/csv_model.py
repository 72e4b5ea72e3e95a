"""Character-by-character reference implementation of the CSV rules, used to verify the distributed reader."""

from __future__ import annotations

import math
import re
from pathlib import Path

import pyarrow.parquet as pq

from cartlake.datasets import DATASETS
from cartlake.functions.text import MISSING_MARKERS


def parse_csv(text: str) -> list[list[str]] | None:
    """Return the header and records of a CSV file, or None if it cannot be parsed."""
    text = text.removeprefix("\ufeff") + "\n"
    records = []
    fields = []
    field = ""
    state = "start"
    for position, char in enumerate(text):
        if state == "quoted":
            state, field = ("closed", field) if char == '"' else (state, field + char)
        elif char == '"' and state != "plain":
            state, field = "quoted", field + ('"' if state == "closed" else "")
        elif char == ",":
            fields = [*fields, field]
            field = ""
            state = "start"
        elif char == "\n":
            if fields or state != "start":
                records.append([*fields, field])
            fields, field, state = [], "", "start"
        elif text[position : position + 2] != "\r\n":
            field, state = field + char, "plain"
    if state == "quoted" or not records or max(map(len, records)) > len(records[0]):
        return None
    return records


def dataset_of(path: str) -> str | None:
    name = re.split("[-.]", path)[0]
    return (
        name if name in DATASETS and "/" not in path and path.endswith(".csv") else None
    )


def value_at(record: list[str], position: int) -> str | None:
    return (
        record[position]
        if position < len(record) and record[position] not in MISSING_MARKERS
        else None
    )


def parse_id(text: str | None) -> int | None:
    is_integer = text is not None and re.fullmatch(r"\s*[+-]?\d+\s*", text, re.ASCII)
    return int(text) if is_integer and -(2**63) <= int(text) < 2**63 else None


def is_number(text: str) -> bool:
    if re.fullmatch(r"\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*", text, re.ASCII):
        return math.isfinite(float(text))
    return bool(re.fullmatch(r"[+-]?inf(inity)?", text, re.IGNORECASE))


def load(files: dict[str, str], dataset: str) -> list[dict]:
    """Load the records of a dataset's parseable files as dicts keyed by column name, including `file_path`."""
    rows = []
    for path, text in files.items():
        header, *records = (dataset_of(path) == dataset and parse_csv(text)) or [[]]
        for record in records:
            values = {name: value_at(record, header.index(name)) for name in header}
            ids = {
                name: parse_id(value)
                for name, value in values.items()
                if name.endswith("_id")
            }
            rows.append({"file_path": path} | values | ids)
    return rows


def expected_load_report(files: dict[str, str]) -> list[tuple]:
    report = []
    for path in filter(dataset_of, files):
        dataset = dataset_of(path)
        rows = parse_csv(files[path])
        missing_columns = rows and ",".join(
            sorted(set(DATASETS[dataset].required) - set(rows[0]))
        )
        report.append(
            (path, dataset, rows is not None, rows and len(rows) - 1, missing_columns)
        )
    return report


def infer_type(values: list[str | None]) -> str:
    if not values or not all(value is None or is_number(value) for value in values):
        return "string"
    return (
        "bigint" if all(parse_id(value) is not None for value in values) else "double"
    )


def column_types(files: dict[str, str]) -> list[tuple]:
    types = []
    for path in filter(dataset_of, files):
        header, *records = parse_csv(files[path]) or [[]]
        for position, name in enumerate(header):
            values = [value_at(record, position) for record in records]
            null_count = values.count(None)
            types.append(
                (
                    path,
                    position + 1,
                    name,
                    infer_type(values),
                    len(values) - null_count,
                    null_count,
                )
            )
    return types


def column_drift(old_files: dict[str, str], new_files: dict[str, str]) -> list[tuple]:
    def infer_column_type(tables: list, name: str) -> str | None:
        values = [
            value_at(record, header.index(name)) if name in header else None
            for header, *records in tables
            for record in records
        ]
        return infer_type(values) if any(name in table[0] for table in tables) else None

    report = []
    for dataset, spec in DATASETS.items():
        old_tables, new_tables = (
            [
                table
                for path in files
                if dataset_of(path) == dataset and (table := parse_csv(files[path]))
            ]
            for files in (old_files, new_files)
        )
        for name in {name for table in old_tables + new_tables for name in table[0]}:
            old_type = infer_column_type(old_tables, name)
            new_type = infer_column_type(new_tables, name)
            files_missing_column = sum(name not in table[0] for table in new_tables)
            change = (
                "added"
                if not old_type
                else (
                    "removed"
                    if not new_type
                    else "same" if old_type == new_type else "retyped"
                )
            )
            should_warn = name in spec.required and (
                change in ("removed", "retyped") or files_missing_column > 0
            )
            report.append(
                (
                    dataset,
                    name,
                    old_type,
                    new_type,
                    change,
                    files_missing_column,
                    should_warn,
                )
            )
    return report


def drop_files(snapshot: str, table: str = "drop_files") -> dict[str, str]:
    return {
        row["file_path"]: row["file_text"]
        for row in pq.read_table(f"{snapshot}/{table}.parquet").to_pylist()
    }


def write_files(folder: Path | str, files: dict[str, str]) -> str:
    for path, text in files.items():
        target = Path(folder, path)
        target.parent.mkdir(parents=True, exist_ok=True)
        target.write_bytes(text.encode())
    return str(folder)
