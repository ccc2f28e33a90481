"""Command-line entry points.

``python -m obsflow max-temperature <input> <output>`` computes yearly maxima of valid
readings from the tables or text files under ``<input>`` and writes 'year<TAB>maximum' lines to
``<output>``, with the record counters stored beside it.  ``missing-percentage <output>``
prints the missing share from the counters of such a finished run.  ``run <job> <input>
<output>`` runs any job of :mod:`obsflow.plans` and writes its rows as Parquet, and
``list`` prints the jobs with their descriptions.  ``stream <job> <landing> <sink>
<checkpoint>`` runs a streaming job over a landing folder, once over what has landed or,
with ``--continuous``, until stopped.
"""

from __future__ import annotations

import sys

USAGE = {
    "max-temperature": "max-temperature <input> <output>",
    "missing-percentage": "missing-percentage <output-of-a-finished-run>",
    "run": "run <job> <input> <output>",
    "stream": "stream <job> <landing> <sink> <checkpoint> [--continuous]",
    "list": "list",
}


def jobs() -> dict:
    """Every job of the plan modules: public functions of (spark, root) returning a DataFrame."""
    import inspect

    from obsflow.plans import changelog, climate, files, keyed, observations, sorting, stations

    found = {}
    for module in (observations, stations, sorting, keyed, climate, files, changelog):
        for name, fn in vars(module).items():
            if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != module.__name__:
                continue
            sig = inspect.signature(fn)
            params = list(sig.parameters.values())
            takes_tables = [p.name for p in params[:2]] == ["spark", "root"]
            optional_rest = all(p.default is not inspect.Parameter.empty for p in params[2:])
            if takes_tables and optional_rest and sig.return_annotation in ("DataFrame", "'DataFrame'"):
                found[name] = fn
    return found


def usage(out=None) -> None:
    """Print the command-line usage."""
    print("usage: python -m obsflow " + " | ".join(USAGE.values()), file=out or sys.stderr)


def main(argv: list[str] | None = None) -> int:
    """Run a command; returns the exit status, non-zero on wrong arguments."""
    args = list(sys.argv[1:] if argv is None else argv)
    arity = {"max-temperature": 3, "missing-percentage": 2, "run": 4, "list": 1, "stream": 5}
    continuous = args[-1:] == ["--continuous"] and args[:1] == ["stream"]
    if continuous:
        args = args[:-1]
    if not args or args[0] not in arity or len(args) != arity[args[0]]:
        usage()
        return -1
    if args[0] == "list":
        for name, fn in sorted(jobs().items()):
            print(f"{name}\t{(fn.__doc__ or '').strip().splitlines()[0] if fn.__doc__ else ''}")
        return 0
    if args[0] == "stream":
        from obsflow.streaming.jobs import STREAMING_JOBS
        if args[1] not in STREAMING_JOBS:
            print(f"unknown streaming job: {args[1]} (one of {', '.join(sorted(STREAMING_JOBS))})",
                  file=sys.stderr)
            return -1
    if args[0] == "run" and args[1] not in jobs():
        print(f"unknown job: {args[1]}", file=sys.stderr)
        usage()
        return -1

    from obsflow.session import build_session, size_shuffles

    spark = build_session("obsflow-" + args[0])
    if args[0] == "run":
        size_shuffles(spark, args[2])
        jobs()[args[1]](spark, args[2]).write.mode("errorifexists").parquet(args[3])
        return 0
    if args[0] == "stream":
        from obsflow.streaming.jobs import run_streaming_job

        run_streaming_job(spark, args[1], args[2], args[3], args[4], available_now=not continuous)
        return 0
    if args[0] == "max-temperature":
        from obsflow.plans.observations import run_max_temperature_by_year

        size_shuffles(spark, args[1])
        counters = run_max_temperature_by_year(spark, args[1], args[2])
        for name, value in counters.items():
            print(f"{name}\t{value}")
        return 0

    from obsflow.operators.aggregates import format_percentage, missing_percentage
    from obsflow.plans.observations import read_run_counters

    row = missing_percentage(read_run_counters(spark, args[1])).select(
        "missing", "total", format_percentage("pct").alias("pct")
    ).first()
    print(f"No air temperature on {row['missing']} of {row['total']} lines ({row['pct']})")
    return 0


if __name__ == "__main__":
    sys.exit(main())
