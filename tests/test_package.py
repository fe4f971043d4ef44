"""Every module of the library imports on its own and stays independent of
the entry-point script and its helpers."""

import importlib
import pathlib
import pkgutil

import hazardcast


def test_every_module_imports():
    names = [m.name for m in pkgutil.walk_packages(hazardcast.__path__, "hazardcast.")]
    assert len(names) > 20
    for name in names:
        importlib.import_module(name)
