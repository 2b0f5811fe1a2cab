"""Command-line interface: ``dialbook JOB SOURCE [DESTINATION] [options]``."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from datetime import date, datetime, timedelta
from pathlib import Path

from dialbook import jobs
from dialbook.session import build_session
from dialbook.streaming.feed import Pace

# Passwords must only appear in the credentials export, never in terminal output or reports.
_SECRET_COLUMNS = ("contrasena", "contrasena_encriptada")


def _read_key(path: str) -> bytes:
    """Read a key from a file, since command-line arguments are visible to other users."""
    try:
        return Path(path).read_bytes().rstrip(b"\r\n")
    except OSError as error:
        raise argparse.ArgumentTypeError(
            f"cannot read {path}: {error.strerror}"
        ) from error


def _minutes(text: str) -> timedelta:
    return timedelta(minutes=float(text))


# Maps each job keyword argument to its CLI flag and argparse settings.
OPTIONS = {
    "attributes": ("--attributes", {"nargs": "*", "metavar": "NAME"}),
    "campaign": ("--campaign", {"type": int}),
    "cost": ("--cost", {"type": int}),
    "csv_file": ("--csv-file", {}),
    "csv_folder": ("--csv-folder", {}),
    "date_layouts": ("--date-layouts", {"nargs": "*", "metavar": "LAYOUT"}),
    "feature_slots": ("--feature-slots", {"type": int}),
    "inputs": ("--inputs", {"nargs": "+", "metavar": "TABLE"}),
    "key": ("--key-file", {"type": _read_key, "metavar": "FILE"}),
    "limit": ("--limit-minutes", {"type": _minutes}),
    "link_by_row": ("--link-by-row", {"action": "store_true"}),
    "load_id": ("--load-id", {}),
    "max_holders": ("--max-holders", {"type": int}),
    "min_probability": ("--min-probability", {"type": float}),
    "new_key": ("--new-key-file", {"type": _read_key, "metavar": "FILE"}),
    "now": ("--now", {"type": datetime.fromisoformat}),
    "scored_from": ("--scored-from", {"type": date.fromisoformat}),
    "share": ("--share", {"type": float}),
    "table": ("--table", {}),
    "threshold": ("--threshold", {"type": float}),
}


def _add_job_subcommand(subparsers: argparse._SubParsersAction, job: Callable) -> None:
    description = inspect.getdoc(job)
    subparser = subparsers.add_parser(
        job.__name__,
        help=description.partition("\n")[0],
        description=description,
        argument_default=argparse.SUPPRESS,
    )
    subparser.set_defaults(job=job)
    subparser.add_argument(
        "source", help="folder of <table>.parquet; it is never changed"
    )
    subparser.add_argument(
        "destination", nargs="?", help="folder of changes; omit for a trial run"
    )
    subparser.add_argument(
        "--result", help="new folder for the whole result, instead of a preview"
    )
    for name, parameter in inspect.signature(job).parameters.items():
        if name == "pace":
            subparser.add_argument("--files-per-batch", type=int)
            subparser.add_argument(
                "--every", help="keep running at an interval like '1 minute'"
            )
        elif name in OPTIONS:
            flag, settings = OPTIONS[name]
            required = parameter.default is parameter.empty
            subparser.add_argument(flag, dest=name, required=required, **settings)


def build_parser() -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(prog="dialbook", description="Run a job on Spark.")
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name in jobs.__all__:
        _add_job_subcommand(subparsers, getattr(jobs, name))
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the requested job and preview or save its result."""
    options = vars(build_parser().parse_args(argv))
    job = options.pop("job")
    result_dir = options.pop("result", None)
    trigger_options = {
        name: options.pop(name)
        for name in ("files_per_batch", "every")
        if name in options
    }
    if trigger_options:
        options["pace"] = Pace(**trigger_options)
    result_df = job(build_session(), **options).drop(*_SECRET_COLUMNS)
    if result_dir:
        result_df.write.parquet(result_dir)
    else:
        result_df.show(truncate=40)
