import importlib
import pkgutil

import posada


def test_every_module_imports():
    names = [m.name for m in pkgutil.walk_packages(posada.__path__, "posada.")]
    assert len(names) > 20
    for name in names:
        importlib.import_module(name)
