"""Every library module imports on its own, and none depends on code outside the package."""

import subprocess
import sys
from pathlib import Path

SCRIPT = """
import importlib, pkgutil, sys
import quarry
names = [m.name for m in pkgutil.walk_packages(quarry.__path__, "quarry.")]
assert len(names) > 20
for name in names:
    importlib.import_module(name)
assert not [m for m in sys.modules if m.split(".")[0] in ("_checks", "__spark_entry__")]
"""


def test_every_module_imports_without_outside_code():
    """Checked in a fresh interpreter, as other tests may have loaded more into this one."""
    done = subprocess.run([sys.executable, "-c", SCRIPT], cwd=Path(__file__).resolve().parents[1], capture_output=True, text=True)
    assert done.returncode == 0, done.stderr
