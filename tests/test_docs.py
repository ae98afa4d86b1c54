"""Tests that every query and CLI command is documented."""

import re
from pathlib import Path

import pytest

from stayscout.cli import main
from stayscout.plans import find_queries

ROOT = Path(__file__).parents[1]


def test_every_query_is_documented():
    documented = re.findall(
        r"^\| `(\w+)` \|", (ROOT / "docs/queries.md").read_text("utf-8"), re.M
    )
    assert sorted(documented) == sorted(find_queries())


def test_every_command_is_documented(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    commands = re.findall(r"^ {4}([a-z-]+)", capsys.readouterr().out, re.M)
    readme = (ROOT / "README.md").read_text("utf-8")
    assert commands and [name for name in commands if f"`{name}`" not in readme] == []
