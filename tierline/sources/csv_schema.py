"""Versioned schemas for CSV folders, persisted between loads."""

from __future__ import annotations

import json
import re
from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from tierline.files import Location


@dataclass(frozen=True)
class CsvSchema:
    """Maps header names to data types, in order of first appearance."""

    types: Mapping[str, str]

    def column_names(self, taken: Iterable[str] = ()) -> dict[str, str]:
        """Map each header to a unique, sanitized, lowercase column name that does not collide with `taken`.

        Appending headers never changes existing column names.
        """
        used_names = {name.lower() for name in taken}
        names_by_header = {}
        for header in self.types:
            name = re.sub(r"\W", "_", header.lower()).lstrip("_") or "column"
            while name in used_names:
                name += "_"
            used_names.add(name)
            names_by_header[header] = name
        return names_by_header


@dataclass(frozen=True)
class SchemaStore:
    """Stores each version of a schema as a numbered JSON file in `folder`."""

    folder: Location

    def latest(self) -> CsvSchema | None:
        """Return the current schema, or None before the first load."""
        file = self.folder.last("[0-9]*.json")
        return CsvSchema(json.loads(file.read_text())["types"]) if file else None

    def versions(self) -> list[dict]:
        """Return each version's `types`, `added` columns and change `reason`, oldest first."""
        return [
            json.loads(file.read_text()) for file in self.folder.glob("[0-9]*.json")
        ]

    def widen(self, new_columns: Mapping[str, str], reason: str) -> CsvSchema:
        """Save a schema version with additional columns. Existing columns keep their types."""
        known_columns = (self.latest() or CsvSchema({})).types
        new_columns = {
            header: type_name
            for header, type_name in new_columns.items()
            if header not in known_columns
        }
        return self._store({**known_columns, **new_columns}, list(new_columns), reason)

    def retype(self, header: str, type_name: str) -> CsvSchema:
        """Save a schema version that changes the type of one column."""
        return self._store(
            {**(self.latest() or CsvSchema({})).types, header: type_name},
            [],
            f"{header} was widened",
        )

    def _store(
        self, types: Mapping[str, str], added_columns: list[str], reason: str
    ) -> CsvSchema:
        with (
            self.folder / f"{len(self.folder.glob('[0-9]*.json')):06d}.json"
        ).staged() as staging_file:
            staging_file.write_text(
                json.dumps({"types": types, "added": added_columns, "reason": reason})
            )
        return CsvSchema(types)
