"""Reference DuckDB SQL defining a corpus job's expected output. Tests compare the job's results against it."""

from importlib import resources

EXACT_DEDUP_SQL = (
    resources.files(__package__)
    .joinpath("exact_copies.sql")
    .read_text(encoding="utf-8")
)
