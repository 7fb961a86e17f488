"""Parse the TOML config that defines the sources to load and their locations. See ``sources.example.toml``."""

import os
import tomllib
from collections.abc import Mapping
from pathlib import Path
from string import Template

from floodmark.datasets import LOAD_ORDER, Dataset
from floodmark.plans.loading.live import LiveSources
from floodmark.sources.database import Database
from floodmark.sources.document_store import DocumentStore


def read_datasets(path: str | Path) -> tuple[Dataset, ...]:
    """Read the ``[[sources]]`` entries in order, defaulting to users, transactions and plans."""
    return (
        tuple(
            Dataset(**entry)
            for entry in tomllib.loads(Path(path).read_text()).get("sources", ())
        )
        or LOAD_ORDER
    )


def read_sources(path: str) -> LiveSources:
    """Read connection settings, expanding ``${NAME}`` from the environment to keep secrets out of the file."""
    settings = tomllib.loads(Path(path).read_text())
    database = settings["database"]
    users = settings["users"]
    return LiveSources(
        Database(
            _expand_env_vars(database["url"]),
            _expand_options(database.get("options", {})),
        ),
        (
            _expand_env_vars(users["files"])
            if "files" in users
            else DocumentStore(_expand_options(users["options"]))
        ),
        database.get("connections", LiveSources.connections),
    )


def _expand_env_vars(value: object) -> str:
    return Template(str(value)).substitute(os.environ)


def _expand_options(options: Mapping[str, object]) -> dict[str, str]:
    return {name: _expand_env_vars(value) for name, value in options.items()}
