"""DuckDB statements that state what some batch jobs return, used to check them.

Each statement reads the stored tables registered as views under their names.
"""

from __future__ import annotations

from pathlib import Path

_DIR = Path(__file__).resolve().parent / "sql"


def _read(name: str) -> str:
    return (_DIR / f"{name}.sql").read_text().strip()


def statements() -> dict[str, str]:
    keyed = _read("series_keyed")
    aligned = _read("aligned_series")
    out = {name: _read(name) for name in
           ("registry_current", "series_cardinality", "partition_throughput", "hot_key_report")}
    for name in ("downsampled_series", "sample_dedup", "series_gaps", "stale_series"):
        out[name] = keyed + "\n" + _read(name)
    out["aligned_series"] = keyed + "\n" + aligned + "\nSELECT * FROM aligned"
    out["machine_trends"] = keyed + "\n" + aligned + "\n" + _read("machine_trends")
    return out
