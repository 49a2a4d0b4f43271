"""Run one named job from the command line.

    python -m lendwise JOB FOLDER [--rows N] [--out PATH] [--master URL]
    python -m lendwise JOB PATH... [--master URL]

``JOB`` is a job function of :mod:`lendwise.plans`.  One that takes
``(spark, folder)`` reads the parquet tables in ``FOLDER``; its result is shown
(``--rows``), or written as parquet to ``--out``.  A publishing job writes files
itself: its paths are the function's arguments, in order.
"""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable

from lendwise.plans import (applicants, dedup, delivery_files, exposure, extracts, features, ingest, models, neighbours,
                            profiles, quality, reports, risk, sketches, tickers, validation)
from lendwise.session import build_session

_MODULES = (profiles, reports, exposure, applicants, extracts, tickers, dedup, quality, sketches, neighbours, models,
            validation, features, risk, delivery_files, ingest)
# Returns a row for every pair of vectors, which no shell user wants from a large table.
_LIBRARY_ONLY = {"train_query_distances"}


def _functions() -> dict[str, Callable]:
    return {name: fn for module in _MODULES for name, fn in inspect.getmembers(module, inspect.isfunction)
            if fn.__module__ == module.__name__ and not name.startswith("_") and name not in _LIBRARY_ONLY}


def _paths(fn: Callable) -> list[inspect.Parameter]:
    """The function's required arguments after the session."""
    return [p for p in list(inspect.signature(fn).parameters.values())[1:] if p.default is p.empty]


def jobs() -> dict[str, Callable]:
    """Every ``(spark, folder) -> DataFrame`` job, by name."""
    return {name: fn for name, fn in _functions().items()
            if list(inspect.signature(fn).parameters) == ["spark", "folder"]
            and inspect.signature(fn).return_annotation == "DataFrame"}


def publishers() -> dict[str, Callable]:
    """Every job that takes a session and paths and writes files, by name."""
    return {name: fn for name, fn in _functions().items()
            if next(iter(inspect.signature(fn).parameters), None) == "spark" and len(_paths(fn)) > 1
            and all(p.annotation in ("str", "list[str]") for p in _paths(fn))}


def arguments(fn: Callable, paths: list[str]) -> list:
    """``paths`` as arguments of a publishing job; a leading list takes all that the others leave."""
    wanted = _paths(fn)
    several = wanted[0].annotation == "list[str]"
    if len(paths) < len(wanted) or (len(paths) > len(wanted) and not several):
        raise ValueError(f"{fn.__name__} takes: {' '.join(p.name + ('...' if p.annotation == 'list[str]' else '') for p in wanted)}")
    extra = len(paths) - len(wanted) + 1
    return [paths[:extra] if several else paths[0], *paths[extra:]]


def main(argv: list[str] | None = None) -> int:
    tables, publishing = jobs(), publishers()
    parser = argparse.ArgumentParser(prog="lendwise", description="Run one lendwise job.")
    parser.add_argument("job", choices=sorted({*tables, *publishing}), metavar="JOB", help="job name, e.g. credit_histogram")
    parser.add_argument("paths", nargs="+", metavar="PATH",
                        help="folder holding the parquet tables, or all paths of a publishing job")
    parser.add_argument("--rows", type=int, default=20, help="rows to show (default 20)")
    parser.add_argument("--out", help="write the whole result as parquet to this new folder")
    parser.add_argument("--master", default=None, help="Spark master when no session is configured")
    args = parser.parse_args(argv)
    job = tables.get(args.job) or publishing[args.job]
    try:
        given = arguments(job, args.paths)
    except ValueError as wrong:
        parser.error(str(wrong))
    if args.out and args.job not in tables:
        parser.error(f"{args.job} writes to its own paths; --out is for jobs that return a table")
    spark = build_session(args.master) if args.master else build_session()
    result = job(spark, *given)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    elif result is not None:
        result.show(args.rows, truncate=False)
    return 0
