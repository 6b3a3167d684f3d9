"""The library and its tests stand alone: no imports of the timing or entry helpers."""

from __future__ import annotations

import pathlib
import re

ROOT = pathlib.Path(__file__).resolve().parents[1]
FORBIDDEN = re.compile(r"^\s*(from|import)\s+(_checks|__spark_entry__)\b", re.MULTILINE)


def test_library_and_tests_do_not_import_helpers():
    offenders = [str(path.relative_to(ROOT))
                 for folder in ("schedlens", "tests")
                 for path in (ROOT / folder).rglob("*.py")
                 if FORBIDDEN.search(path.read_text(encoding="utf-8"))]
    assert offenders == []


def test_every_plan_module_imports():
    import importlib

    for path in sorted((ROOT / "schedlens").rglob("*.py")):
        module = ".".join(path.relative_to(ROOT).with_suffix("").parts)
        importlib.import_module(module.removesuffix(".__init__"))
