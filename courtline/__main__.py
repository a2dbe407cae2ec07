"""Run one named job over a landing folder and write its result.

    spark-submit --py-files courtline.zip courtline/__main__.py match_features /data/tennis /out/match_features
    python -m courtline score_matches /data/tennis /out/scores --set model_path=/models/win
    python -m courtline --list

The result is written as Parquet to a new output folder (the job fails if the
folder exists).  Jobs that write their own tables (backfills, exports,
streams) also keep those under the session's ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse
import inspect

from courtline.plans import catalog
from courtline.session import build_session


def job_names() -> list[str]:
    names = []
    for name, fn in inspect.getmembers(catalog, inspect.isfunction):
        params = list(inspect.signature(fn).parameters)
        if not name.startswith("_") and fn.__module__ == catalog.__name__ and params[:2] == ["spark", "folder"]:
            names.append(name)
    return sorted(names)


def job_options(job: str, settings: list[str]) -> dict[str, str | int]:
    """The job's own parameters from ``name=value`` texts; raises if one is unknown, missing or of the wrong type."""
    own = dict(list(inspect.signature(getattr(catalog, job)).parameters.items())[2:])
    given = dict(setting.partition("=")[::2] for setting in settings)
    missing = {name for name, p in own.items() if p.default is p.empty} - set(given)
    if missing or set(given) - set(own):
        raise ValueError(f"{job} takes the parameters {list(own)}, of which {sorted(missing)} are missing")
    return {name: int(value) if own[name].annotation == "int" else value for name, value in given.items()}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="courtline", description="Run a courtline job over a table folder.")
    parser.add_argument("job", nargs="?", help="job name, see --list")
    parser.add_argument("tables", nargs="?", help="folder holding the landed tables")
    parser.add_argument("output", nargs="?", help="new folder for the result (Parquet)")
    parser.add_argument("--set", action="append", default=[], metavar="NAME=VALUE", help="a parameter of the job")
    parser.add_argument("--list", action="store_true", help="list the job names and exit")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        print("\n".join(job_names()))
        return
    if args.job not in job_names():
        parser.error(f"unknown job {args.job!r}")
    if not args.tables or not args.output:
        parser.error("give the table folder and a new output folder")
    try:
        options = job_options(args.job, args.set)
    except ValueError as wrong:
        parser.error(str(wrong))
    spark = build_session(f"courtline-{args.job}")
    getattr(catalog, args.job)(spark, args.tables, **options).write.parquet(args.output)


if __name__ == "__main__":
    main()
