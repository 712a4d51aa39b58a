"""Settings for the topic-graph job and a parser for its ``key = value`` properties file."""

from __future__ import annotations

import os
import posixpath
import re
from collections.abc import Callable, Mapping
from dataclasses import dataclass, fields
from datetime import date
from pathlib import Path
from typing import Any

from topicloom.functions.dates import Day
from topicloom.operators.modes import LEARNING, MODES
from topicloom.sources.graph_files import topic_list_path
from topicloom.sources.inputs import Locations
from topicloom.sources.tables import SCHEMAS, Database, table_path

OUTPUT_FORMATS = ("parquet", "text")


class InvalidSettings(ValueError):
    """Raised when settings fail validation. The message lists every error found."""


@dataclass(frozen=True)
class Settings:
    """What one run of the topic-graph job does. ``conf/daily.properties`` explains each setting."""

    locations: Locations
    result_path: str
    day: Day = None
    first_layer: int = 10
    second_layer: int = 5
    topics: str | None = None
    approximate: bool = False
    train: bool = False
    segment_mode: str = LEARNING
    lowest_article_id: int | None = None
    highest_article_id: int | None = None
    output_format: str = "parquet"
    single_file: bool = False

    def __post_init__(self) -> None:
        id_range = self.lowest_article_id, self.highest_article_id
        checks = {
            "first_layer and second_layer must be above zero": min(
                self.first_layer, self.second_layer
            )
            > 0,
            f"segment_mode must be one of {', '.join(MODES)}": self.segment_mode
            in MODES,
            f"output_format must be one of {', '.join(OUTPUT_FORMATS)}": self.output_format
            in OUTPUT_FORMATS,
            "lowest_article_id must not exceed highest_article_id": None in id_range
            or id_range[0] <= id_range[1],
            "training needs a model path to save to": not self.train
            or bool(self.locations.model),
            "a table of neighbors does not fit a newly trained model": not (
                self.train and self.locations.neighbors
            ),
            "an output would replace an input or another output": self._outputs_are_apart(),
        }
        if errors := [message for message, passed in checks.items() if not passed]:
            raise InvalidSettings("; ".join(errors))

    @property
    def missing_path(self) -> str:
        """The output directory for manually selected topics that are not in the model's vocabulary."""
        return self.result_path.rstrip("/") + "missing"

    def _outputs_are_apart(self) -> bool:
        locations = [getattr(self.locations, field.name) for field in fields(Locations)]
        outputs = [
            self.result_path,
            topic_list_path(self.result_path),
            self.missing_path,
        ]
        paths = [
            *outputs,
            *(location for location in locations if isinstance(location, str)),
        ]
        if isinstance(self.locations.tables, str):
            paths += [table_path(self.locations.tables, name) for name in SCHEMAS]
        if self.train and self.locations.model:
            outputs.append(self.locations.model)
        return all(
            sum(
                _normalize_dir_path(path).startswith(_normalize_dir_path(output))
                for path in paths
            )
            == 1
            for output in outputs
        )


def read_settings(path: str | os.PathLike) -> Settings:
    """Read and validate a UTF-8 settings file, expanding ``${NAME}`` environment variables in values."""
    values = {}
    for line_number, line in enumerate(
        Path(path).read_text(encoding="utf-8-sig").split("\n"), 1
    ):
        if line.strip() and not line.lstrip().startswith(("#", "!")):
            key, separator, value = line.partition("=")
            if not separator:
                raise InvalidSettings(
                    f"line {line_number} is not of the form key = value"
                )
            values[key.strip()] = re.sub(
                r"\$\{(\w+)}", _get_env_value, _unescape(value)
            )
    return parse_settings(values)


def parse_settings(raw: Mapping[str, str]) -> Settings:
    """Trim, convert and validate raw string settings. Empty values are treated as unset."""
    values = {key: value.strip(" \t\r\f") for key, value in raw.items()}
    values = {key: value for key, value in values.items() if value}
    errors = [
        f"{key} is missing" for key in ("tables", "result_path") if key not in values
    ]

    locations: dict[str, Any] = {
        field.name: values.pop(field.name, None) for field in fields(Locations)
    }
    if (locations["tables"] or "").startswith("jdbc:"):
        locations["tables"] = Database(
            locations["tables"],
            _pop_by_prefix(values, "jdbc."),
            _pop_by_prefix(values, "table."),
        )
    parsed = {}
    for key, value in values.items():
        try:
            parsed[key] = _CONVERTERS[key](value)
        except KeyError:
            errors.append(f"{key} is not a setting")
        except ValueError:
            errors.append(f"{key} cannot be {value!r}")
    if errors:
        raise InvalidSettings("; ".join(errors))
    if parsed.pop("use_current_date", False):
        parsed["day"] = date.today()
    return Settings(Locations(**locations), **parsed)


def _parse_boolean(text: str) -> bool:
    return bool(("false", "true").index(text.lower()))


_CONVERTERS: dict[str, Callable[[str], Any]] = {
    "result_path": str,
    "use_current_date": _parse_boolean,
    "day": date.fromisoformat,
    "first_layer": int,
    "second_layer": int,
    "topics": str,
    "approximate": _parse_boolean,
    "train": _parse_boolean,
    "segment_mode": str,
    "lowest_article_id": int,
    "highest_article_id": int,
    "output_format": str,
    "single_file": _parse_boolean,
}


def _pop_by_prefix(values: dict[str, str], prefix: str) -> dict[str, str]:
    return {
        key.removeprefix(prefix): values.pop(key)
        for key in list(values)
        if key.startswith(prefix)
    }


def _unescape(value: str) -> str:
    """Decode the UTF-16 escape sequences that Java properties files use for Han characters."""
    code_units = re.sub(
        r"\\u([0-9a-fA-F]{4})", lambda match: chr(int(match[1], 16)), value
    )
    return code_units.encode("utf-16", "surrogatepass").decode("utf-16")


def _get_env_value(name: re.Match) -> str:
    if name[1] not in os.environ:
        raise InvalidSettings(f"the environment variable {name[1]} is not set")
    return os.environ[name[1]]


def _normalize_dir_path(path: str) -> str:
    return posixpath.abspath(path.removeprefix("file:")).rstrip("/") + "/"
