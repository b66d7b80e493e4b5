"""Parsing of user-defined data tests from YAML files stored alongside saved queries."""

import logging
from collections.abc import Iterator, Mapping
from typing import Any

from ledgerloom.operators.checks import DataTest

try:
    import yaml
except ImportError:
    yaml = None

log = logging.getLogger(__name__)


def parse_declared_tests(files: Mapping[str, str]) -> list[DataTest]:
    """Parse and deduplicate the tests in YAML schema files. Malformed files and entries are logged and skipped.

    Relations are listed under `models`, or under `tables` in a `sources` entry. Each has a `name` and `columns`,
    and each column has a `name` and a list of `tests`.
    """
    if yaml is None:
        raise RuntimeError("reading declared tests needs the package PyYAML")
    tests = []
    for file_name, text in files.items():
        try:
            # BaseLoader only builds strings, lists and mappings, so a column named `no` is not parsed as a boolean.
            tests += _iter_document_tests(yaml.load(text, yaml.BaseLoader), file_name)
        except yaml.YAMLError as error:
            log.warning("skipped %s, which is not YAML: %s", file_name, error)
    return list(dict.fromkeys(tests))


def _iter_document_tests(document: Any, file_name: str) -> Iterator[DataTest]:
    def iter_entries(
        parent: dict, key: str, expected_type: type = dict, require_name: bool = True
    ) -> Iterator:
        entries = parent.get(key) or []
        for entry in entries if isinstance(entries, list) else [None]:
            if (
                isinstance(entry, expected_type)
                and entry
                and (not require_name or isinstance(entry.get("name") or None, str))
            ):
                yield entry
            else:
                log.warning("skipped a malformed entry under %s in %s", key, file_name)

    for root in iter_entries({"the top": [document]}, "the top", require_name=False):
        tables = (
            table
            for source in iter_entries(root, "sources", require_name=False)
            for table in iter_entries(source, "tables")
        )
        for relation in (*iter_entries(root, "models"), *tables):
            for column in iter_entries(relation, "columns"):
                for test in iter_entries(column, "tests", str, require_name=False):
                    yield DataTest(relation["name"], column["name"], test)
