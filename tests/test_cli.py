"""The command-line runner lists every job without starting Spark."""

from __future__ import annotations

import subprocess
import sys

from quotebars.__main__ import jobs


def test_list_names_every_job():
    out = subprocess.run([sys.executable, "-m", "quotebars", "--list"], capture_output=True, text=True, check=True)
    listed = {line.split()[0] for line in out.stdout.splitlines() if line.strip()}
    assert listed == set(jobs())
    assert "public_spread_bars" in listed


def test_range_options_need_each_other():
    out = subprocess.run(
        [sys.executable, "-m", "quotebars", "public_spread_bars", "in", "out", "--start", "2024-01-01 00:00:00"],
        capture_output=True,
        text=True,
    )
    assert out.returncode != 0
