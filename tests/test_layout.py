"""The library and its tests stand alone: neither imports the entry module or the check scripts."""

from __future__ import annotations

import ast
import pathlib

ROOT = pathlib.Path(__file__).resolve().parent.parent


def _imported_modules(path: pathlib.Path) -> set[str]:
    tree = ast.parse(path.read_text())
    names = set()
    for node in ast.walk(tree):
        if isinstance(node, ast.Import):
            names |= {alias.name.split(".")[0] for alias in node.names}
        elif isinstance(node, ast.ImportFrom) and node.module:
            names.add(node.module.split(".")[0])
    return names


def test_the_core_does_not_depend_on_the_text_operators():
    files = [f for f in (ROOT / "ackrelay").rglob("*.py") if "llm" not in f.relative_to(ROOT).parts]
    assert not [f.name for f in files if "ackrelay.llm" in f.read_text() or "corpus_pipeline" in f.read_text()]
